"""Mixing sources to target weights by temperature.

Source weights are the token shares raised to an exponent between 0 (all
sources equal) and 1 (as they are) and normalised.  The exponent is found by
bisection: the smallest one that repeats no source more often than
``max_repeats``, or the one whose weights have ``entropy`` (in nats).

The token budget is set so that the least repeated source is read exactly
once; no document is left out.  Each source is dealt into blocks.  A source
with 1.4 repeats gets all its blocks once and then, in a new random order,
as many whole blocks as fit 0.4 of its tokens, so that no source is read more
often than its repeats say.  ``position`` (0 to 1) orders the mixture so that
every source is spread evenly over it.

A null source is a source of its own, an empty or null text has no tokens and
is kept once, a repeated row is mixed like any other, an empty table gives an
empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bidwright.llm.storage import SPACE, read_documents, stored, text_or_empty

MAX_REPEATS = 1.5
BLOCK_TOKENS = 200_000
#: Blocks of a source at least, so that part of an epoch can be read of small ones too.
LEAST_BLOCKS = 16
#: Bits of a block's random number by which the order of a source is split among tasks.
ORDER_BITS = 10
BISECTIONS = 24


def count_tokens(text: Column) -> Column:
    """Words of a text, as the measure of its size."""
    trimmed = F.regexp_replace(text, f"^{SPACE}+", "")
    return F.regexp_count(F.concat(trimmed, F.lit(" ")), F.lit(rf"[^\x20\x09-\x0D]{SPACE}")).cast("long")


def _measures(sources: DataFrame, exponent: float) -> tuple[float, float]:
    """Repeats of the most repeated source, and the entropy of the weights."""
    power = F.pow("tokens", F.lit(exponent))
    row = sources.agg(
        F.max(power / F.col("tokens")).alias("most"),
        F.min(power / F.col("tokens")).alias("least"),
        F.sum(power).alias("total"),
        F.sum(power * F.log(power)).alias("logs"),
    ).first()
    return row["most"] / row["least"], math.log(row["total"]) - row["logs"] / row["total"]


def fit_exponent(sources: DataFrame, max_repeats: float = MAX_REPEATS, entropy: float | None = None) -> float:
    """Bisect the exponent over a table of ``tokens`` per source.

    Each step is one aggregation over the sources; only its sums reach the
    driver.  Repeats and entropy both fall as the exponent rises.  A target
    that no exponent meets gives the nearest end, 0 or 1.
    """
    sources = sources.where("tokens > 0")
    if sources.isEmpty():
        return 1.0

    def above(exponent: float) -> bool:
        repeats, spread = _measures(sources, exponent)
        return spread > entropy if entropy is not None else repeats > max_repeats

    low, high = 0.0, 1.0
    if not above(low):
        return low
    for _ in range(BISECTIONS):
        middle = (low + high) / 2
        low, high = (middle, high) if above(middle) else (low, middle)
    return high


def mix(
    docs: DataFrame,
    max_repeats: float = MAX_REPEATS,
    entropy: float | None = None,
    block_tokens: int = BLOCK_TOKENS,
    seed: int = 17,
) -> DataFrame:
    """One row per document and reading: doc_id, source, n_tokens, epoch, block, weight, repeats, position."""
    sizes = stored(
        docs.select("doc_id", "source", count_tokens(text_or_empty()).alias("n_tokens")), "document-sizes"
    )
    sources = stored(sizes.groupBy("source").agg(F.sum("n_tokens").alias("tokens")), "source-sizes")
    exponent = fit_exponent(sources, max_repeats, entropy)
    power = F.pow("tokens", F.lit(exponent))
    totals = sources.where("tokens > 0").agg(
        F.sum(power).alias("total"), F.min(power / F.col("tokens")).alias("least")
    )
    weighted = sources.crossJoin(totals).select(  # one row of totals
        F.col("source").alias("of"),
        "tokens",
        F.when(F.col("tokens") > 0, power / F.col("total")).otherwise(0.0).alias("weight"),
        F.when(F.col("tokens") > 0, power / F.col("tokens") / F.col("least")).otherwise(1.0).alias("repeats"),
        F.greatest(F.ceil(F.col("tokens") / block_tokens), F.lit(LEAST_BLOCKS)).alias("n_blocks"),
    )
    block = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("n_blocks"))
    dealt = sizes.join(weighted, F.col("source").eqNullSafe(F.col("of"))).withColumn("block", block)
    readings = _readings(dealt, seed)
    here = F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("b"))
    return (
        dealt.drop("of")
        .join(readings, here)
        .select("doc_id", "source", "n_tokens", "epoch", "block", "weight", "repeats", "position")
    )


def _readings(dealt: DataFrame, seed: int) -> DataFrame:
    """The epochs in which each block is read, and its place in the mixture."""
    blocks = dealt.groupBy("source", "block").agg(
        F.sum("n_tokens").alias("block_tokens"), F.first("tokens").alias("tokens"), F.first("repeats").alias("repeats")
    )
    epochs = blocks.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.ceil("repeats").cast("int") - 1)))
    drawn = epochs.withColumn("draw", F.xxhash64("source", "epoch", "block", F.lit(seed)))
    drawn = stored(drawn.withColumn("part", F.shiftright("draw", 64 - ORDER_BITS)), "mixture-blocks")

    # Tokens before each block: those of earlier parts of the order, and those before it in its own part.
    earlier = Window.partitionBy("source", "epoch").orderBy("part")
    parts = drawn.groupBy("source", "epoch", "part").agg(F.sum("block_tokens").alias("part_tokens"))
    parts = parts.select(
        F.col("source").alias("s"),
        F.col("epoch").alias("e"),
        F.col("part").alias("p"),
        (F.sum("part_tokens").over(earlier) - F.col("part_tokens")).alias("before_part"),
    )
    within = Window.partitionBy("source", "epoch", "part").orderBy("draw", "block")
    ordered = drawn.withColumn("before", F.sum("block_tokens").over(within) - F.col("block_tokens"))
    same_part = (F.col("epoch") == F.col("e")) & (F.col("part") == F.col("p")) & F.col("source").eqNullSafe(F.col("s"))
    ordered = ordered.join(parts, same_part).withColumn("before", F.col("before") + F.col("before_part"))

    placed = ordered.withColumn("at", F.col("epoch") + F.coalesce(F.col("before") / F.nullif("tokens", F.lit(0)), F.lit(0.0)))
    # A block of the last, partial epoch is read if all of it fits the budget, taken to the nearest token.
    budget = F.round((F.col("repeats") - F.col("epoch")) * F.col("tokens"))
    return placed.where((F.col("epoch") == 0) | (F.col("before") + F.col("block_tokens") <= budget)).select(
        F.col("source").alias("of"),
        F.col("block").alias("b"),
        "epoch",
        F.least(F.col("at") / F.col("repeats"), F.lit(1.0)).alias("position"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading of every document when no source is repeated more than ``MAX_REPEATS`` times."""
    return mix(read_documents(spark, folder, "doc_id", "source", "text"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mixture with their own columns; a document read twice has two rows."""
    readings = mix(docs, **options).groupBy("doc_id", "source").agg(F.count("*").alias("n_readings"))
    rows = docs.groupBy("doc_id", "source").agg(F.count("*").alias("n_rows"))
    times = readings.join(
        rows.select(F.col("doc_id").alias("d"), F.col("source").alias("s"), "n_rows"),
        F.col("doc_id").eqNullSafe(F.col("d")) & F.col("source").eqNullSafe(F.col("s")),
    ).select("d", "s", (F.col("n_readings") / F.col("n_rows")).cast("int").alias("times"))
    match = docs["doc_id"].eqNullSafe(times["d"]) & docs["source"].eqNullSafe(times["s"])
    reading = F.explode(F.sequence(F.lit(1), times["times"])).alias("bidwright_reading")
    return docs.join(times.hint("shuffle_hash"), match).select(*(docs[c] for c in docs.columns), reading).drop(
        "bidwright_reading"
    )
