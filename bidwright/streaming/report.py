"""Streaming jobs over daily keyword report files as they land.

``start_ingest`` appends landing files to the report table exactly once.  Each
micro-batch is written to a folder of its own, the files that it came from are
checked against the report schema, and only then a marker makes its rows part
of the table.  A restarted stream skips a batch that has its marker.

``start_current_versions`` upserts the on-time rows into a table keyed by
(kw_id, report_date, device).  Nothing is kept in a state store: which version
of a fact is current is a maximum, so it is settled when the table is read or
compacted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bidwright import schemas
from bidwright.functions.columns import cvr, is_late, market_of
from bidwright.plans import merge
from bidwright.plans.rollup_refresh import refresh_rollups
from bidwright.sources import publish

FILE = "landing_file"
#: Days without a row after which a keyword id is silent.
SILENT_DAYS = 14
#: Days after its own for which a report row is on time.
ON_TIME_DAYS = 3


def read_landing(spark: SparkSession, landing: str, max_files_per_trigger: int = 1) -> DataFrame:
    """The landing folder as a stream of report rows, oldest file first, with the file of each row."""
    stream = (
        spark.readStream.schema(schemas.KW_DAILY_REPORT)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", "false")
        .parquet(landing)
    )
    return stream.select("*", F.col("_metadata.file_path").alias(FILE))


def check_landing_file(spark: SparkSession, path: str) -> None:
    """Raise unless the file has exactly the columns of the report schema, by name and type."""
    wanted = {f.name: f.dataType for f in schemas.KW_DAILY_REPORT.fields}
    found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    wrong = sorted(c for c in wanted.keys() | found.keys() if wanted.get(c) != found.get(c))
    if wrong:
        raise ValueError(f"{path} does not fit the report schema in {', '.join(wrong)}")


def _start(stream: DataFrame, checkpoint: str, available_now: bool,
           apply: Callable[[DataFrame, str], None]) -> StreamingQuery:
    """Run ``apply`` on each micro-batch with a name that is the same when the batch is repeated."""
    prefix = hashlib.sha256(checkpoint.encode()).hexdigest()[:12]
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, number: apply(batch, f"{prefix}-{number:012d}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_ingest(spark: SparkSession, landing: str, table: str, checkpoint: str,
                 max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Append every landing file to ``table`` once; restartable from ``checkpoint``.

    A file that does not fit the report schema fails the query, and no row of
    its micro-batch is appended.
    """

    def append(batch: DataFrame, name: str) -> None:
        session = batch.sparkSession
        if name in publish.commit_names(session, table):
            return
        version = publish.new_version(table, "rows")
        batch.write.option("compression", merge.COMPRESSION).parquet(version)
        for row in session.read.parquet(version).select(FILE).distinct().collect():
            check_landing_file(session, unquote(row[FILE]))  # Spark gives an encoded path
        publish.commit(session, table, name, {"path": version})

    return _start(read_landing(spark, landing, max_files_per_trigger), checkpoint, available_now, append)


def read_report_table(spark: SparkSession, table: str) -> DataFrame:
    """The ingested report table; only batches committed by the stream are read."""
    paths = [payload["path"] for _, payload in publish.commits(spark, table)]
    if not paths:
        return spark.createDataFrame([], schemas.KW_DAILY_REPORT)
    return spark.read.schema(schemas.KW_DAILY_REPORT).parquet(*paths)


def start_current_versions(spark: SparkSession, source: str, table: str, checkpoint: str,
                           max_files_per_trigger: int = 1, available_now: bool = True,
                           compact_every: int = 20, rollups: str | None = None) -> StreamingQuery:
    """Upsert each micro-batch's on-time rows into the keyed ``table``.

    Rows that arrived at or after midnight UTC of report_date + 4 days are
    dropped first.  Every ``compact_every`` batches are folded into the
    table's base, which rewrites only the report dates that they touch.  With
    ``rollups``, the conversion rollups under that folder take in each batch as
    well, so they are current while the stream runs.
    """

    def upsert(batch: DataFrame, name: str) -> None:
        session = batch.sparkSession
        merge.apply_batch(session, table, name, batch.where(~is_late()))
        if (int(name.rsplit("-", 1)[1]) + 1) % compact_every == 0:
            merge.compact(session, table)
        if rollups is not None:
            refresh_rollups(session, table, rollups)

    return _start(read_landing(spark, source, max_files_per_trigger), checkpoint, available_now, upsert)


def current_on_time(spark: SparkSession, table: str, columns: list[str] = merge.COLUMNS) -> DataFrame:
    """The current on-time version of every fact seen so far."""
    return merge.read_merged(spark, table, columns)


def keyword_totals(current: DataFrame) -> DataFrame:
    """Running totals per keyword id over counted facts."""
    return current.groupBy("kw_id").agg(
        F.sum("impressions").cast("long").alias("impressions"),
        F.sum("clicks").cast("long").alias("clicks"),
        F.sum("cost").alias("cost"),
        F.sum("conversions").cast("long").alias("conversions"),
    )


def market_daily_cvr(current: DataFrame) -> DataFrame:
    """Daily clicks, conversions and CVR per market parsed from the reported ad group."""
    sums = current.groupBy(market_of("ad_group").alias("market"), "report_date").agg(
        F.sum("clicks").cast("long").alias("clicks"), F.sum("conversions").cast("long").alias("conversions")
    )
    return sums.select("market", "report_date", "clicks", "conversions", cvr("conversions", "clicks").alias("cvr"))


def start_silences(spark: SparkSession, source: str, table: str, checkpoint: str,
                   max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Append to ``table`` every keyword id that fell silent, once for each silence.

    The days on which an id is reported form a session, which ends before
    ``SILENT_DAYS`` days without a row.  A row at the very end of a session
    would still extend it, hence the second more.  Rows that arrived at or after midnight
    UTC of report_date + 4 days are dropped first.  A session is given out when
    no on-time row can extend it any more.  Spark keeps one open session per
    id as state, and a restarted stream goes on from its checkpoint.
    """
    day = F.timestamp_seconds(F.unix_date("report_date").cast("long") * 86_400)
    rows = read_landing(spark, source, max_files_per_trigger).where(~is_late())
    sessions = (
        rows.select("kw_id", "report_date", day.alias("day"))
        .withWatermark("day", f"{ON_TIME_DAYS} days")
        .groupBy("kw_id", F.session_window("day", f"{SILENT_DAYS} days 1 second"))
        .agg(F.min("report_date").alias("first_date"), F.max("report_date").alias("last_date"))
        .select("kw_id", "first_date", "last_date")
    )

    def append(batch: DataFrame, name: str) -> None:
        session = batch.sparkSession
        if name not in publish.commit_names(session, table):
            version = publish.new_version(table, "silences")
            batch.write.parquet(version)
            publish.commit(session, table, name, {"path": version})

    return _start(sessions, checkpoint, available_now, append)


def read_silences(spark: SparkSession, table: str) -> DataFrame:
    """The silences listed so far: kw_id, and the first and last day before each of them."""
    paths = [payload["path"] for _, payload in publish.commits(spark, table)]
    schema = "kw_id long, first_date date, last_date date"
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
