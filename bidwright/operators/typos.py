"""Keyword texts that are one typing error apart.

Two texts are one edit apart when leaving out one character of each, at the
same place, gives the same text, or when leaving out one character of the
longer gives the shorter.  So every text is indexed by what is left of it
without each of its characters, and texts meet by that.  No text is compared
with all others, and whatever meets is a pair, but for chance matches of
hashes, which are sorted out at the end.

The index has a row for each character of each text.  Spark takes it to be as
small as the texts and would send it whole to every executor, through the
driver's memory, so both joins are told to sort and merge instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidwright.functions.columns import keyword_key


def keyword_typos(keywords: DataFrame) -> DataFrame:
    """Pairs of case-folded keyword texts that differ by one character other than a digit.

    Digits are never left out of a text, since another digit is another year or
    model, not a typing error.  Changing two places, or swapping two letters,
    makes no pair.
    """
    texts = keywords.select(keyword_key().alias("text")).where("text is not null").distinct()
    places = texts.select("text", F.explode(F.sequence(F.lit(1), F.length("text"))).alias("place")).where("length(text) > 0")
    without = (
        places.where(~F.substr("text", F.col("place"), F.lit(1)).between("0", "9"))
        .withColumn("rest", F.concat(F.substr("text", F.lit(1), F.col("place") - 1), F.substr("text", F.col("place") + 1)))
        .select("text", "place", F.length("rest").alias("size"), F.xxhash64("rest").alias("rest_hash"))
    )
    other = without.select(F.col("text").alias("other"), "place", "size", "rest_hash")
    replaced = without.join(other.hint("merge"), ["rest_hash", "size", "place"]).where("text < other").select("text", "other", "place")
    rest = F.concat(F.substr("text", F.lit(1), F.col("place") - 1), F.substr("text", F.col("place") + 1))
    other_rest = F.concat(F.substr("other", F.lit(1), F.col("place") - 1), F.substr("other", F.col("place") + 1))
    replaced = replaced.where(rest == other_rest).select("text", "other")
    whole = texts.select(F.col("text").alias("other"), F.length("text").alias("size"), F.xxhash64("text").alias("rest_hash"))
    left_out = without.join(whole.hint("merge"), ["rest_hash", "size"]).where(rest == F.col("other")).select("text", "other").distinct()
    pairs = replaced.unionByName(left_out)
    return pairs.select(F.least("text", "other").alias("text_a"), F.greatest("text", "other").alias("text_b"))
