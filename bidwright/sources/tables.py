"""The input tables of a pricing run, read from a folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from bidwright import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's fixed schema."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    return joined_by_sorting(spark.read.schema(schemas.ALL_TABLES[name]).parquet(path))


def joined_by_sorting(df: DataFrame) -> DataFrame:
    """``df``, whose first join sorts and merges, also after filters and aggregations.

    Spark broadcasts a side whose files are small, but rows take about 20 times
    the room of their compressed files, and all of it passes through the driver.
    """
    return df.hint("merge")


@dataclass(frozen=True)
class Inputs:
    """The five inputs of a pricing run, plus the daily report when present."""

    keywords: DataFrame
    performance: DataFrame
    inventory_current: DataFrame
    inventory_history: DataFrame
    revenue: DataFrame
    daily_report: DataFrame | None = None

    def with_performance(self, performance: DataFrame) -> Inputs:
        return replace(self, performance=performance)

    @staticmethod
    def from_tables(tables: dict[str, DataFrame]) -> Inputs:
        return Inputs(
            keywords=tables["kw_attributes"],
            performance=tables["kw_performance"],
            inventory_current=tables["inventory_current_onsite"],
            inventory_history=tables["inventory_historical"],
            revenue=tables["make_model_asr"],
            daily_report=tables.get("kw_daily_report"),
        )


def read_inputs(spark: SparkSession, folder: str, daily_report: bool = False) -> Inputs:
    """Read the pricing inputs (and optionally the daily report) from a folder."""
    names = list(schemas.PRICING_INPUTS) + (["kw_daily_report"] if daily_report else [])
    return Inputs.from_tables({n: read_table(spark, folder, n) for n in names})
