"""Where jobs write when the caller names no output folder.

The shared folder is the one the cluster names in ``spark.checkpoint.dir``.
Only a local session without that setting gets a temporary folder of its own;
on a cluster the setting is required, since a machine-local folder would not
be seen by the executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FOLDERS: dict[str, str] = {}


def shared_folder(spark: SparkSession) -> str:
    """The shared folder for job outputs; also set as the checkpoint folder."""
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None) or _LOCAL_FOLDERS.get(sc.applicationId)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        folder = tempfile.mkdtemp(prefix="bidwright-")
        _LOCAL_FOLDERS[sc.applicationId] = folder
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder and read it back, so that several uses compute it once."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
