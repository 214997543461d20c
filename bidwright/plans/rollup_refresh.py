"""Conversion rollups that follow the merged daily report, batch by batch.

There is one table for each level: ad group, vehicle, model and market.  A
refresh looks up which batches the report table took in since the last one,
and works out what each of them changed: the numbers of a replaced version
leave their group, those of the new version enter theirs.  Only groups that a
batch touches get a row, and only report dates in it are read.  A group's
totals are the sum of its changes; when many refreshes have piled up, they
are folded into one.

The marker of a refresh names the last batch in it.  A refresh that stopped
partway has no marker and is done again; one without new batches does nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwright.functions.columns import ad_group_fields, cvr
from bidwright.operators.daily import ad_group_changes
from bidwright.plans import merge
from bidwright.sources import publish

#: The columns that each level groups by.
LEVELS = {
    "ad_group": ("ad_group",),
    "vehicle": ("make", "model", "year"),
    "model": ("make", "model"),
    "market": ("market",),
}
#: Refreshes kept apart before they are folded into one.
FOLD_AFTER = 20
SUMS = ("facts", "clicks", "conversions")
CHANGES = (
    "batch string, ad_group string, market string, make string, model string, year int, "
    "facts long, clicks long, conversions long"
)


def _write_levels(changes: DataFrame, version: str) -> None:
    """Sum the changes of ad groups up to every level, and write one table for each."""
    fields = ("market", "make", "model", "year")

    def group(level: str) -> Column:
        own = [F.when(F.lit(c in LEVELS[level]), F.col(c)).alias(c) for c in ("ad_group", *fields)]
        return F.struct(F.lit(level).alias("rollup_level"), *own)

    parsed = changes.select("*", *ad_group_fields("ad_group"))
    rows = parsed.select("batch", *SUMS, F.explode(F.array(*map(group, LEVELS))).alias("g"))
    sums = rows.groupBy("batch", "g").agg(*[F.sum(c).alias(c) for c in SUMS])
    sums.select("batch", "g.*", *SUMS).write.partitionBy("rollup_level").parquet(version)


def _level_table(part: str, level: str) -> str:
    return f"{part}/rollup_level={level}"


def refresh_rollups(spark: SparkSession, report_table: str, target: str) -> int:
    """Bring the rollups under ``target`` up to the last batch merged into ``report_table``; returns the batches taken in."""
    done = publish.latest(spark, target) or {"upto": "", "parts": []}
    batches = merge.batches_after(spark, report_table, done["upto"])
    if not batches:
        return 0
    arrivals = merge.read_batches(spark, batches)
    dates = [r.report_date for r in arrivals.select("report_date").distinct().collect()]
    known = merge.read_dates(spark, report_table, dates, done["upto"], ["ad_group"])
    version = publish.new_version(target, "changes")
    _write_levels(ad_group_changes(known, arrivals), version)
    parts = [*done["parts"], version] if publish.exists(spark, _level_table(version, "ad_group")) else done["parts"]
    if len(parts) > FOLD_AFTER:
        version = publish.new_version(target, "totals")
        totals = _sums(spark, parts, "ad_group").select(F.lit("").alias("batch"), "ad_group", *SUMS)
        _write_levels(totals, version)
        parts = [version]
    publish.commit(spark, target, version.rsplit("-", 2)[1], {"upto": list(batches)[-1], "parts": parts})
    return len(batches)


def _sums(spark: SparkSession, parts: list[str], level: str) -> DataFrame:
    rows = spark.read.schema(CHANGES).parquet(*[_level_table(part, level) for part in parts])
    return rows.groupBy(*LEVELS[level]).agg(*[F.sum(c).alias(c) for c in SUMS])


def read_rollup(spark: SparkSession, target: str, level: str) -> DataFrame:
    """The groups of one level with clicks, conversions and cvr; a group without facts is gone."""
    found = publish.latest(spark, target)
    if found is None:
        raise FileNotFoundError(f"no rollups under {target}")
    sums = _sums(spark, found["parts"], level).where("facts > 0")
    return sums.select(*LEVELS[level], "clicks", "conversions", cvr("conversions", "clicks").alias("cvr"))


def read_rollups(spark: SparkSession, target: str) -> DataFrame:
    """All four levels in one table, one row per level and group."""
    columns = ["rollup_level", "ad_group", "market", "make", "model", "year", "clicks", "conversions", "cvr"]
    stacked = None
    for level in LEVELS:
        rows = read_rollup(spark, target, level).withColumn("rollup_level", F.lit(level))
        stacked = rows if stacked is None else stacked.unionByName(rows, allowMissingColumns=True)
    return stacked.select(*columns)
