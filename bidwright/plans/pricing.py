"""The pricing run: price, write the priced table, set issues aside, write the upload.

The priced table is written once and everything after it reads the written
table, so the plan is cut after pricing and a lost executor only repeats the
stage it was running.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwright.operators import coded, documented, reports
from bidwright.operators.dimensions import with_keyword_key
from bidwright.operators.policy import DEFAULT_POLICY, BidPolicy
from bidwright.plans.load import write_rollups
from bidwright.plans.upload import write_bid_upload
from bidwright.sources import publish
from bidwright.sources.tables import Inputs


@dataclass(frozen=True)
class PricingRun:
    priced: str
    issues: str | None
    bids: str
    upload: str


def _checkpoint(df: DataFrame) -> DataFrame:
    return df.checkpoint()


def fan_out(keywords: DataFrame, priced_texts: DataFrame) -> DataFrame:
    """Each keyword id of a text with that text's bid."""
    pairs = with_keyword_key(keywords).where(F.col("kw_id").isNotNull()).select("keyword_key", "kw_id").distinct()
    return pairs.join(priced_texts.select("keyword_key", "bid"), "keyword_key", "left").select(
        F.col("kw_id").alias("keyword_id"), "bid"
    )


def run_pricing(spark: SparkSession, inputs: Inputs, out_folder: str, rules: str = "coded",
                policy: BidPolicy = DEFAULT_POLICY, single_file: bool = False,
                levels: dict | None = None, drop_null: bool = True) -> PricingRun:
    """Price every keyword, keep unpriced ones aside and publish the upload.

    The session needs a checkpoint folder (``spark.checkpoint.dir``) for the
    intermediate bids.  ``levels`` are the rollups stored by a load run
    (``load.stored_levels``); without them the run builds and stores its own
    first, so the pricing plan reads them instead of recomputing them.  With
    ``drop_null=False`` a run that leaves any id without a bid publishes nothing.
    """
    version = publish.new_version(out_folder, f"run-{rules}")
    if levels is None:
        paths = write_rollups(inputs, f"{version}/rollups")
        levels = {name[: -len("_cvr")]: spark.read.parquet(path) for name, path in paths.items()}
    if rules == "coded":
        coded.price_texts(inputs, policy, cut=_checkpoint, levels=levels).write.parquet(f"{version}/priced")
        priced = spark.read.parquet(f"{version}/priced")
        reports.bid_issues(priced).write.parquet(f"{version}/issues")
        bids = fan_out(inputs.keywords, priced)
        issues = f"{version}/issues"
    elif rules == "documented":
        documented.price_ids(inputs, policy, cut=_checkpoint, levels=levels).write.parquet(f"{version}/priced")
        priced = spark.read.parquet(f"{version}/priced")
        bids = priced.select(F.col("kw_id").alias("keyword_id"), "bid")
        reports.documented_issues(priced).write.parquet(f"{version}/issues")
        issues = f"{version}/issues"
    else:
        raise ValueError(f"unknown rule set {rules!r}")
    bids.write.parquet(f"{version}/bids")
    upload = write_bid_upload(spark, spark.read.parquet(f"{version}/bids"), f"{out_folder}/upload",
                              single_file=single_file, drop_null=drop_null)
    publish.commit(spark, out_folder, version.rsplit("/", 1)[1], {"path": version, "upload": upload})
    return PricingRun(priced=f"{version}/priced", issues=issues, bids=f"{version}/bids", upload=upload)
