"""Language identification that labels spans of mixed-language text.

A word is scored under every language by its letters, each seen with its two
neighbours.  The ranges of its script narrow the languages first: one that
never wrote that script in the sample it was learned from is ruled out.  The
Viterbi path over the words, with a penalty for each switch, labels spans.

The model is learned from a bounded sample of labelled texts; every text is
labelled whole.  A document's language is that of most of its letters, and its
score the share of them; without a letter, or with a null text, it is ``und``
with score 0.  Equal shares go to the first language by name.  Rows without a
label teach nothing.  If nothing is learned, all is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwright.llm.chunks import slices
from bidwright.llm.storage import read_documents, text_or_empty

#: Distinct texts of each language to learn from, about.
SAMPLE_TEXTS = 1500
#: Cost of a switch, in natural logarithms of likelihood.
SWITCH_PENALTY = 14.0
GRAM_BITS = 18
SMOOTHING = 0.05
#: Share of a language's sample that a script needs to be one of its own.
SCRIPT_SHARE = 0.002
RULED_OUT = -100.0
UNKNOWN = "und"

#: First code point of ranges of scripts, each up to the next one; 0 is Latin and whatever has no range of its own.
SCRIPT_STARTS = (
    (0x0000, 0), (0x0370, 1), (0x0400, 2), (0x0530, 3), (0x0590, 4), (0x0600, 5), (0x0700, 0), (0x0900, 6),
    (0x0980, 7), (0x0A00, 8), (0x0E00, 9), (0x0E80, 0), (0x10A0, 10), (0x1100, 11), (0x1200, 12), (0x1380, 0),
    (0x1F00, 1), (0x2000, 0), (0x3040, 13), (0x3100, 0), (0x3400, 14), (0xA000, 0), (0xAC00, 11), (0xD7B0, 0),
    (0xF900, 14), (0xFB00, 0), (0x20000, 14), (0x32000, 0),
)
N_SCRIPTS = 15

RESULT_SCHEMA = "doc_id long, lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>"


@dataclass(frozen=True)
class Model:
    """Log-likelihoods per hashed gram and language, and which scripts each language writes."""

    languages: list[str]
    grams: np.ndarray
    scripts: np.ndarray


@dataclass(frozen=True)
class Words:
    """Runs of letters of several texts: their place in the joined text, grams by letter, script, first word of each text."""

    starts: np.ndarray
    ends: np.ndarray
    grams: np.ndarray
    scripts: np.ndarray
    texts: np.ndarray
    offsets: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case code point of every letter, 0 for anything else."""
    table = np.zeros(0x32000, np.uint32)
    for code in range(len(table)):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
    return table


def find_words(texts: list[str]) -> Words:
    table = _letters()
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
    lower = table[np.minimum(codes, len(table) - 1)]
    # A gap before each text keeps words from running on into the next one.
    place = np.arange(len(codes)) + np.repeat(np.arange(1, len(texts) + 1), np.diff(offsets))
    padded = np.zeros(len(codes) + len(texts) + 1, np.uint64)
    padded[place] = lower
    is_letter = padded > 0
    starts = np.flatnonzero(is_letter[1:] & ~is_letter[:-1]) + 1
    ends = np.flatnonzero(is_letter[:-1] & ~is_letter[1:]) + 1
    at = np.flatnonzero(is_letter)
    mixed = padded[at - 1] * np.uint64(0x9E3779B97F4A7C15) + padded[at] * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed = (mixed + padded[np.minimum(at + 1, len(padded) - 1)]) * np.uint64(0x165667B19E3779F9)
    bounds = np.array([s for s, _ in SCRIPT_STARTS])
    script = np.array([k for _, k in SCRIPT_STARTS])[np.searchsorted(bounds, padded[starts].astype(np.int64), "right") - 1]
    shift = offsets + np.arange(len(texts) + 1)
    words = np.searchsorted(starts, shift, "right")
    return Words(starts, ends, (mixed >> np.uint64(64 - GRAM_BITS)).astype(np.int64), script, words, shift + 1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Grams and scripts of labelled texts; scripts count as negative grams."""
    for batch in slices(batches, "text"):
        labels = np.array(batch.column("lang").to_pylist(), object)
        for language in sorted(set(labels)):
            texts = batch.column("text").filter(pa.array(labels == language)).to_pylist()
            words = find_words(texts)
            keys, counts = np.unique(np.concatenate([words.grams, -1 - words.scripts]), return_counts=True)
            yield pa.RecordBatch.from_pydict({"lang": [language] * len(keys), "gram": keys, "n": counts})


def learn(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> Model:
    """Learn from about ``sample_texts`` distinct texts of each language among rows with ``text`` and ``lang``.

    What reaches the driver is a fixed number of counts for each language.
    """
    known = labelled.where("lang is not null and text is not null")
    sizes = known.groupBy(F.col("lang").alias("of")).agg(F.approx_count_distinct("text", 0.02).alias("count"))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) * F.col("count") < F.lit(sample_texts << 20)
    # One row for each language is small; without the hint all texts would be dealt out by language.
    sample = known.join(F.broadcast(sizes), F.col("lang") == F.col("of")).where(drawn).select("lang", "text").distinct()
    counted = sample.mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rows = counted.toPandas()
    languages = sorted(rows["lang"].unique())
    codes = np.searchsorted(languages, rows["lang"]) if languages else np.zeros(0, np.int64)
    keys, counts = rows["gram"].to_numpy(np.int64), rows["n"].to_numpy(np.float64)
    grams, scripts = np.zeros((1 << GRAM_BITS, len(languages))), np.zeros((N_SCRIPTS, len(languages)))
    letters = keys >= 0
    grams[keys[letters], codes[letters]] = counts[letters]
    scripts[-1 - keys[~letters], codes[~letters]] = counts[~letters]
    totals = grams.sum(axis=0)
    seen = max(1, int((grams.sum(axis=1) > 0).sum()))
    likelihood = np.log((grams + SMOOTHING) / (totals + SMOOTHING * seen))
    writes = scripts >= SCRIPT_SHARE * scripts.sum(axis=0)
    # A script that no language wrote says nothing about any.
    ruled = np.where(writes | ~writes.any(axis=1, keepdims=True), 0.0, RULED_OUT)
    return Model(languages, likelihood.astype(np.float32), ruled.astype(np.float32))


def best_path(scores: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The language of each word (rows) on the best path; every switch costs ``penalty``."""
    n, k = scores.shape
    single = int(scores.sum(axis=0).argmax())
    if k == 1 or n == 0:
        return np.zeros(n, np.int64)
    gain = np.delete(scores, single, axis=1).max(axis=1) - scores[:, single]
    sums = np.concatenate([[0.0], np.cumsum(gain, dtype=np.float64)])
    if (sums - np.minimum.accumulate(sums)).max() <= penalty:
        return np.full(n, single)  # no stretch gains what a switch costs
    state = scores[0].astype(np.float64)
    back = np.zeros((n, k), np.int32)
    stay = np.arange(k, dtype=np.int32)
    for i in range(1, n):
        best = int(state.argmax())
        switch = state[best] - penalty
        moved = state < switch
        back[i] = np.where(moved, best, stay)
        state = np.where(moved, switch, state) + scores[i]
    path = np.empty(n, np.int64)
    path[-1] = state.argmax()
    for i in range(n - 1, 0, -1):
        path[i - 1] = back[i, path[i]]
    return path


def label_texts(model: Model, texts: list[str]) -> list[tuple[str, float, list[tuple[int, int, str]]]]:
    """Language, score and labelled spans (in code points) of each text."""
    words = find_words(texts)
    if not model.languages or not len(words.starts):
        return [(UNKNOWN, 0.0, []) for _ in texts]
    lengths = words.ends - words.starts
    firsts = np.cumsum(lengths) - lengths
    scores = np.add.reduceat(model.grams[words.grams], firsts, axis=0) + model.scripts[words.scripts]
    found = []
    for k in range(len(texts)):
        a, b = words.texts[k], words.texts[k + 1]
        if a == b:
            found.append((UNKNOWN, 0.0, []))
            continue
        path = best_path(scores[a:b])
        shares = np.bincount(path, lengths[a:b], minlength=len(model.languages))
        edges = np.concatenate([[0], np.flatnonzero(np.diff(path)) + 1, [b - a]])
        spans = [
            (int(words.starts[a + i] - words.offsets[k]), int(words.ends[a + j - 1] - words.offsets[k]), model.languages[path[i]])
            for i, j in zip(edges[:-1].tolist(), edges[1:].tolist())
        ]
        best = int(shares.argmax())
        found.append((model.languages[best], float(shares[best] / shares.sum()), spans))
    return found


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, lang_pred, score and spans of every row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size is fixed by the number of languages

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))
        for batch in slices(batches, "text"):
            found = label_texts(shared.value, batch.column("text").to_pylist())
            spans = [[{"start": a, "end": b, "lang": lang} for a, b, lang in row[2]] for row in found]
            columns = [batch.column("doc_id"), [r[0] for r in found], [r[1] for r in found], pa.array(spans, kind)]
            yield pa.RecordBatch.from_pydict(dict(zip(("doc_id", "lang_pred", "score", "spans"), columns)))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")).mapInArrow(
        label, RESULT_SCHEMA
    )


def is_held_out() -> Column:
    """A quarter of the documents, by a checksum of their doc_id, from which nothing is learned."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: predicted language, score and spans, learned from three quarters of the labelled texts."""
    docs = read_documents(spark, folder, "doc_id", "text", "lang")
    found = identify(docs, learn(docs.where(~is_held_out())))
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "spans")
