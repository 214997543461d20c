"""Removal of repeated word runs against a comparison of all windows."""

from __future__ import annotations

import re

import pytest

from bidwright.llm import repeated_phrases

SCHEMA = "doc_id long, text string, n_words int, kept string, replies int"
RUN = " ".join(f"w{k}" for k in range(30))


def by_all_windows(rows, length):
    """The rule itself: a window goes when (doc_id, start) is not the smallest that has it."""
    place = {}
    split = [(2**63 if i is None else i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    for i, words in split:
        for k in range(len(words) - length + 1):
            window = tuple(words[k : k + length])
            place[window] = min(place.get(window, (i, k)), (i, k))
    result = []
    for (doc_id, _), (i, words) in zip(rows, split):
        gone = set()
        for k in range(len(words) - length + 1):
            if place[tuple(words[k : k + length])] < (i, k):
                gone.update(range(k, k + length))
        result.append((doc_id, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return result


TEXTS = [
    (5, RUN),
    (3, f"before\t{RUN}\nafter the run"),
    (9, RUN.replace(" ", " \n ") + " " + RUN),  # twice in one text
    (4, "a b " * 40),
    (8, "a b " * 11 + "c"),
    (1, None),
    (2, " \n "),
    (6, "é ß 中文 " * 30),
    (7, " ".join(RUN.split()[:20])),
    (10, " ".join(RUN.split()[5:24])),  # one word short of a window
    (11, " ".join(f"x{k % 4001}" for k in range(20_000))),
    (None, f"{RUN} once more"),
    (None, f"and {RUN}"),
    (3, f"same id {RUN}"),
]


def order(rows):
    return sorted(rows, key=repr)


@pytest.mark.parametrize(("length", "shortest", "bucket_keys"), [(20, 5, 2_000_000), (20, 20, 300), (8, 1, 1000), (7, 3, 1000)])
def test_all_windows_are_compared(spark, monkeypatch, length, shortest, bucket_keys):
    monkeypatch.setattr(repeated_phrases, "BUCKET_KEYS", bucket_keys)
    docs = spark.createDataFrame([(i, t, 1, "x", None) for i, t in TEXTS], SCHEMA).repartition(3)
    found = repeated_phrases.remove_repeated_phrases(docs, length, shortest).collect()
    assert order(map(tuple, found)) == order(by_all_windows(TEXTS, length))


def test_nothing_repeated_and_no_rows(spark):
    rows = [(k, " ".join(f"v{k}x{j}" for j in range(50))) for k in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert order(map(tuple, repeated_phrases.remove_repeated_phrases(docs).collect())) == [(k, 50, 0, t) for k, t in rows]
    assert repeated_phrases.remove_repeated_phrases(docs.where("doc_id < 0")).count() == 0


def test_a_window_common_to_all_texts_is_kept_once(spark):
    rows = [(k, f"{RUN} t{k}") for k in range(500)]
    found = repeated_phrases.remove_repeated_phrases(spark.createDataFrame(rows, "doc_id long, text string").repartition(40)).collect()
    assert {r.doc_id: r.n_removed for r in found} == {k: 30 if k else 0 for k in range(500)}
