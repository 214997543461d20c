"""The load run: five delivered CSV files in, five tables and four rollups out.

A load writes a fresh version folder and publishes it with a commit marker
only after every table and rollup is written.  A load that stopped partway
is therefore never read, and rerunning it simply writes and publishes a new
complete version: every input is loaded exactly once in what readers see,
and existing rollups never make a rerun fail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwright import schemas
from bidwright.operators import rollups
from bidwright.sources import publish
from bidwright.sources.csv import read_input_csv
from bidwright.sources.tables import Inputs

ROLLUP_TABLES = ("ad_group_cvr", "vehicle_cvr", "model_cvr", "market_cvr")


def _file_exists(spark: SparkSession, path: str) -> bool:
    return publish.exists(spark, path)


def write_rollups(inputs: Inputs, folder: str) -> dict[str, str]:
    """Build the four conversion rollups and write one table per level.

    The ad-group sums are written first and every level is read from them, so
    the join of performance and keywords runs once.
    """
    sums_path = f"{folder}/ad_group_sums"
    rollups.ad_group_sums(inputs.keywords, inputs.performance).write.parquet(sums_path)
    levels = rollups.levels_from_sums(inputs.keywords.sparkSession.read.parquet(sums_path))
    paths = {}
    for level, df in levels.items():
        name = f"{level}_cvr"
        paths[name] = f"{folder}/{name}"
        df.write.parquet(paths[name])
    return paths


def load_inputs(spark: SparkSession, source_folder: str, target: str, multi_line: bool = False) -> str:
    """Load the five files of one run from ``source_folder`` into a new version of ``target``.

    Fails before writing anything when a file is missing, and never publishes
    a version in which any value failed to parse.  The revenue file may also
    be named ``Make_Model_ARS.csv``; ``Make_Model_ASR.csv`` wins when both exist.
    ``multi_line`` allows line breaks inside quoted fields; a file is then read
    by a single task.
    """
    folder = source_folder.rstrip("/")
    files = {}
    for name, fname in schemas.INPUT_FILE_NAMES.items():
        candidates = [fname, *schemas.INPUT_FILE_ALTERNATIVES.get(name, ())]
        found = [f"{folder}/{c}" for c in candidates if _file_exists(spark, f"{folder}/{c}")]
        files[name] = found[0] if found else f"{folder}/{fname}"
    missing = [p for p in files.values() if not _file_exists(spark, p)]
    if missing:
        raise FileNotFoundError(f"missing input files: {missing}")
    version = publish.new_version(target, "load")
    tables = {}
    for name, path in files.items():
        df = read_input_csv(spark, path, schemas.PRICING_INPUTS[name], multi_line, validate=False)
        tables[name] = f"{version}/{name}"
        df.write.parquet(tables[name])
    loaded = Inputs.from_tables({n: spark.read.parquet(p) for n, p in tables.items()})
    rollup_paths = write_rollups(loaded, version)
    publish.commit(spark, target, version.rsplit("/", 1)[1], {"path": version, "tables": tables,
                                                              "rollups": rollup_paths})
    return version


def loaded_tables(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The tables and rollups of the last complete load under ``target``."""
    found = publish.latest(spark, target)
    if found is None:
        raise FileNotFoundError(f"no complete load under {target}")
    paths = {**found["tables"], **found["rollups"]}
    return {name: spark.read.parquet(path) for name, path in paths.items()}


def load_counts(spark: SparkSession, target: str) -> DataFrame:
    """Row counts of the five tables of the last complete load."""
    tables = loaded_tables(spark, target)
    parts = [tables[n].agg(F.count("*").alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n in schemas.PRICING_INPUTS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stored_levels(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The four rollups of the last complete load, keyed as pricing expects them."""
    tables = loaded_tables(spark, target)
    return {level: tables[f"{level}_cvr"] for level in ("ad_group", "vehicle", "model", "market")}


def loaded_inputs(spark: SparkSession, target: str) -> Inputs:
    """The five input tables of the last complete load."""
    tables = loaded_tables(spark, target)
    return Inputs.from_tables({n: tables[n] for n in schemas.PRICING_INPUTS})
