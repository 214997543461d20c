"""Versioned folders published by commit markers, for restartable jobs.

A job writes each result into a fresh version folder under a base folder and
publishes it by creating a small commit file under ``<base>/_commits``.
Readers only follow commit files, so a run that stopped partway is never read
as complete, nothing is appended twice, and no earlier output has to be
deleted before a rerun.  Creating a new file is atomic on HDFS, object-store
committers and local disks alike.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import SparkSession

COMMITS = "_commits"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def new_version(base: str, label: str = "v") -> str:
    """A fresh, never-used version folder under ``base``; later versions sort last."""
    return f"{base.rstrip('/')}/{label}-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def commit(spark: SparkSession, base: str, name: str, payload: dict) -> None:
    """Publish ``payload`` under ``<base>/_commits/<name>``; fails if it already exists."""
    fs, path = _fs(spark, f"{base.rstrip('/')}/{COMMITS}/{name}")
    out = fs.create(path, False)
    try:
        out.write(bytearray(json.dumps(payload, sort_keys=True).encode("utf-8")))
    finally:
        out.close()


def commit_names(spark: SparkSession, base: str) -> list[str]:
    """Names of the published commits under ``base``, in order; no payload is read."""
    fs, path = _fs(spark, f"{base.rstrip('/')}/{COMMITS}")
    if not fs.exists(path):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(path)]
    return sorted(n for n in names if not n.startswith(".") and not n.startswith("_"))


def read_commit(spark: SparkSession, base: str, name: str) -> dict:
    """The payload of one commit marker."""
    fs, path = _fs(spark, f"{base.rstrip('/')}/{COMMITS}/{name}")
    stream = fs.open(path)
    try:
        jvm = spark.sparkContext._jvm
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        text = "".join(iter(reader.readLine, None))
    finally:
        stream.close()
    return json.loads(text)


def commits(spark: SparkSession, base: str, after: str | None = None) -> list[tuple[str, dict]]:
    """Published commits under ``base`` in name order, from ``after`` (inclusive) on."""
    names = commit_names(spark, base)
    if after is not None:
        names = [n for n in names if n >= after]
    return [(n, read_commit(spark, base, n)) for n in names]


def latest(spark: SparkSession, base: str) -> dict | None:
    """The payload of the last commit under ``base``, or None before the first."""
    names = commit_names(spark, base)
    return read_commit(spark, base, names[-1]) if names else None


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))
