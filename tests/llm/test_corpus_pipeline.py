"""The corpus pipeline on a small made-up corpus whose outcome is known."""

from __future__ import annotations

import os

from tokenizers import Tokenizer

import corpus_pipeline
from bidwright.llm import word_bpe


def prose(k, n=120):
    return " ".join(f"w{(k + 3) * j % 997}x{j % 7}" for j in range(1, n))


def test_pipeline_keeps_one_of_each_good_text(spark, scratch):
    good = {k: prose(k) for k in range(60)}
    rows = [(k, t, "en", "web" if k % 3 else "books", len(t)) for k, t in good.items()]
    rows += [
        (100, good[5], "en", "web", 0),  # an exact copy
        (101, good[6].replace(" ", "  "), "en", "web", 0),  # a copy but for white space, and the longer one
        (102, good[7] + " end", "en", "web", 0),  # a near copy
        (103, "too short", "en", "web", 0),
        (104, "again and again we say " * 40, "en", "web", 0),
        (105, None, None, None, None),
        (106, "", "en", None, 0),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")

    found = corpus_pipeline.run(spark, scratch)
    assert found.columns == ["doc_id", "lang", "source", "n_chars", "ids", "decoded"]
    found = found.collect()
    assert {r.doc_id for r in found} == set(good) - {6} | {101}
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], word_bpe.TOKENIZER))
    texts = {r[0]: r[1] for r in rows}
    assert all(r.ids == library.encode(texts[r.doc_id], add_special_tokens=False).ids for r in found)


def test_pipeline_of_an_empty_table(spark, scratch):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
