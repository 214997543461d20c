"""From raw documents to token ids: the stages that make a training corpus.

Rows that fail the quality rules go, then exact copies, then near copies of
one another; what is left is mixed from its sources by temperature and
encoded.  Every stage is written as a table before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidwright.llm import exact_dedup, mixing, near_duplicates, quality, word_bpe
from bidwright.llm.storage import read_documents, stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.good_documents(docs)


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each text."""
    return exact_dedup.distinct_documents(docs)


def keep_one_of_similar_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each class of near duplicates."""
    return near_duplicates.one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, those of small sources in part twice."""
    return mixing.mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with token ids, and the text decoded from them, in place of their text."""
    return word_bpe.encode_documents(docs, word_bpe.tokenizer_file(word_bpe.TOKENIZER))


STAGES = [
    ("quality rules", keep_good_texts),
    ("exact dedup", keep_distinct_texts),
    ("near-duplicate join", keep_one_of_similar_texts),
    ("source mixing", mix_sources),
    ("word encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
