"""How conversions of recent report days will grow until no more are reported."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidwright.functions.columns import deadline_micros
from bidwright.operators.daily import KEY, ORDER

DAY_MICROS = 86_400_000_000


def known_conversions_by_age(report: DataFrame) -> DataFrame:
    """Per report date and age in days: by how much its known conversions changed in the day before.

    An arrival counts from the first midnight UTC after it.  Of several rows of
    a fact that arrive in one day the last one counts, and it replaces what was
    known of the fact before.
    """
    age = F.floor((F.unix_micros("loaded_at") - deadline_micros(days=1)) / F.lit(DAY_MICROS)) + 1
    latest = report.groupBy(*KEY, F.greatest(age, F.lit(0)).cast("int").alias("age")).agg(
        F.max(F.struct(*ORDER)).alias("v")
    )
    history = Window.partitionBy(*KEY).orderBy("age")
    before = F.coalesce(F.lag("v.conversions").over(history), F.lit(0))
    change = latest.select("report_date", "age", (F.coalesce("v.conversions", F.lit(0)) - before).alias("change"))
    return change.groupBy("report_date", "age").agg(F.sum("change").alias("change"))


def conversion_forecast(report: DataFrame, cut_off: dt.date) -> DataFrame:
    """Each report date's conversions known at midnight UTC of ``cut_off``, and what they should grow to.

    The growth from one age to the next is that of all dates old enough to
    show it.  A date's forecast is what is known of it, times the growth at
    every age still ahead of it.  Beyond the first aggregation, the work is on
    one row per report date and age.
    """
    changes = known_conversions_by_age(report)
    end_age = F.datediff(F.lit(cut_off), F.date_add("report_date", 1))
    days = changes.groupBy("report_date").agg(
        end_age.alias("days"),
        F.sum("change").cast("long").alias("final_conversions"),
        F.sum(F.when(F.col("age") <= end_age, F.col("change")).otherwise(0)).cast("long").alias("known_conversions"),
    ).where("days >= 1")
    # What is known at each age up to today's, for ages without arrivals as well.
    ages = days.select("report_date", "days", F.explode(F.sequence(F.lit(0), "days")).alias("age"))
    until = Window.partitionBy("report_date").orderBy("age")
    known = ages.join(changes, ["report_date", "age"], "left").select(
        "report_date", "days", "age", F.sum(F.coalesce("change", F.lit(0))).over(until).alias("known")
    )
    pairs = known.withColumn("next", F.lead("known").over(until)).where("next is not null and age >= 1")
    growth = pairs.groupBy("age").agg(
        F.when(F.sum("known") == 0, 1.0).otherwise(F.try_divide(F.sum("next").cast("double"), F.sum("known"))).alias("growth")
    )
    ahead = growth.select("age", F.product("growth").over(Window.orderBy(F.desc("age"))).alias("ahead"))
    forecast = F.col("known_conversions") * F.coalesce("ahead", F.lit(1.0))
    return days.join(ahead, F.col("days") == F.col("age"), "left").select(
        "report_date",
        F.col("days").cast("int").alias("age"),
        "known_conversions",
        forecast.alias("forecast"),
        "final_conversions",
        (forecast - F.col("final_conversions")).alias("error"),
    )
