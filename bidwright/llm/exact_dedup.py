"""Exact deduplication through a minimal perfect hash of known texts.

Texts are equal when they are identical without white space; their SHA-256
digests stand for them.  The index of known texts is split into buckets by
digest.  A bucket holds a minimal perfect hash, found level by level: a digest
takes the bit it hashes to if no other digest wants it, and the others go on
to the next, smaller level.  The rank of a digest's bit is its slot, and the
slot holds the whole digest and where the text that stays is found.  A lookup
compares the whole digest, so texts that are not in the index are told apart
for certain; those are grouped among themselves.

Of equal texts the longest stays (in code points), then the one with the
smallest doc_id, null last.  A null text counts as empty, and all texts
without a visible character are equal.  A row repeated as a whole counts as
many times as it occurs.  An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwright.llm.storage import SPACE, read_documents, stored, text_or_empty

#: Digests in one bucket of the index, and documents in one lookup task, about.
BUCKET_DIGESTS = 200_000
LOOKUP_ROWS = 200_000

INDEX_SCHEMA = (
    "bucket long, levels array<long>, bits binary, digests binary, "
    "keep_ids array<long>, group_sizes array<long>, n_rows long"
)
FOUND_SCHEMA = "doc_id long, digest binary, keep_id long, group_size long, known boolean"


def signatures(docs: DataFrame) -> DataFrame:
    """doc_id, length and digest of every text."""
    text = text_or_empty()
    bare = F.regexp_replace(text, f"{SPACE}+", "")
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.length(text).alias("n_chars"),
        F.unhex(F.sha2(bare, 256)).alias("digest"),
    )


def winners(signed: DataFrame) -> DataFrame:
    """One row per digest: the document that stays and the number of equal texts."""
    first = F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id")))
    return signed.groupBy("digest").agg(first["doc_id"].alias("keep_id"), F.count("*").alias("group_size"))


def _halves(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit numbers of each 32-byte digest, apart from the bytes that choose the bucket."""
    words = digests.view("<u8").reshape(-1, 4)
    return words[:, 1], words[:, 2] | np.uint64(1)


def _place(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    a, b = _halves(digests)
    mixed = (a + np.uint64(level) * b) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)


def build_hash(digests: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Level sizes, bits of all levels, and the slot of each of the distinct ``digests`` (n x 32 bytes)."""
    slots = np.zeros(len(digests), np.int64)
    left, sizes, levels, taken = np.arange(len(digests)), [], [], 0
    while len(left):
        size = max(8, 2 * len(left))
        at = _place(digests[left], len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        won = alone[at]
        slots[left[won]] = taken + np.cumsum(alone)[at[won]] - 1
        taken += int(won.sum())
        sizes.append(size)
        levels.append(alone)
        left = left[~won]
    return sizes, np.concatenate(levels) if levels else np.zeros(0, bool), slots


def find_slots(digests: np.ndarray, sizes: list[int], bits: np.ndarray) -> np.ndarray:
    """The slot each digest would have; -1 for some of those never put in."""
    slots = np.full(len(digests), -1, np.int64)
    ranks, base, left = np.cumsum(bits), 0, np.arange(len(digests))
    for level, size in enumerate(sizes):
        at = base + _place(digests[left], level, size)
        hit = bits[at]
        slots[left[hit]] = ranks[at[hit]] - 1
        left, base = left[~hit], base + size
    return slots


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, 32)


def _build_bucket(table: pa.Table) -> pa.Table:
    digests = _matrix(table["digest"])
    sizes, bits, slots = build_hash(digests)
    order = np.argsort(slots)
    put = pa.array(order)
    return pa.table(
        {
            "bucket": table["bucket"][:1],
            "levels": [sizes],
            "bits": [np.packbits(bits).tobytes()],
            "digests": [digests[order].tobytes()],
            "keep_ids": [table["keep_id"].take(put).to_pylist()],
            "group_sizes": [table["group_size"].take(put).to_pylist()],
            "n_rows": [int(np.sum(table["group_size"].to_numpy()))],
        }
    )


def _bucket(n_buckets: int):
    return F.pmod(F.conv(F.hex(F.substring("digest", 1, 7)), 16, 10).cast("long"), F.lit(n_buckets))


def build_index(signed: DataFrame, n_buckets: int | None = None) -> DataFrame:
    """The index of all texts in ``signed``, one row per bucket; keep it as a table for later runs."""
    known = winners(signed)
    if n_buckets is None:
        known = stored(known, "distinct-digests")
        n_buckets = known.count() // BUCKET_DIGESTS + 1
    keyed = known.withColumn("bucket", _bucket(n_buckets))
    built = keyed.groupBy("bucket").applyInArrow(_build_bucket, INDEX_SCHEMA)
    return built.withColumn("n_buckets", F.lit(n_buckets).cast("long"))


def _look_up(signed: pa.Table, index: pa.Table) -> pa.Table:
    n = len(signed)
    keep, sizes = pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64())
    known = np.zeros(n, bool)
    if n and len(index):
        row = {name: index[name][0].as_py() for name in ("levels", "bits", "digests", "keep_ids", "group_sizes")}
        digests = _matrix(signed["digest"])
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=sum(row["levels"])).astype(bool)
        slots = find_slots(digests, row["levels"], bits)
        kept = np.frombuffer(row["digests"], np.uint8).reshape(-1, 32)
        known = (slots >= 0) & (kept[slots] == digests).all(axis=1)
        at = pa.array(slots, mask=~known)
        keep = pa.array(row["keep_ids"], pa.int64()).take(at)
        sizes = pa.array(row["group_sizes"], pa.int64()).take(at)
    return pa.table(
        [signed["doc_id"], signed["digest"], keep, sizes, pa.array(known)],
        names=["doc_id", "digest", "keep_id", "group_size", "known"],
    )


def look_up(signed: DataFrame, index: DataFrame) -> DataFrame:
    """Find every row of ``signed`` in the index.

    A bucket that many rows ask for (one text may make up a third of them) is
    copied to as many tasks as its rows need, and the rows are dealt over them.
    """
    asked = index.agg(F.first("n_buckets").alias("n")).first()["n"] or 1
    keyed = signed.withColumn("bucket", _bucket(asked))
    tasks = keyed.groupBy("bucket").agg(F.ceil(F.count("*") / LOOKUP_ROWS).alias("tasks"))
    part = F.pmod(F.xxhash64("doc_id"), F.col("tasks"))
    rows = keyed.join(tasks, "bucket").withColumn("part", part).select("bucket", "part", "doc_id", "digest")
    copies = index.join(tasks, "bucket").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tasks") - 1)))
    return (
        rows.groupBy("bucket", "part")
        .cogroup(copies.drop("tasks", "n_buckets", "n_rows").groupBy("bucket", "part"))
        .applyInArrow(_look_up, FOUND_SCHEMA)
    )


def deduplicate(docs: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """Which text stays for each row of ``docs``: doc_id, digest, keep_id, group_size, known.

    With an ``index`` of earlier texts, rows found in it yield to the text it
    names (``known``), and the others are grouped among themselves.  Without
    one, the index is built from ``docs``.
    """
    signed = stored(signatures(docs), "signatures")
    found = stored(look_up(signed, stored(build_index(signed), "digest-index") if index is None else index), "found")
    new = signed.join(found.where(~F.col("known")).select("digest").distinct(), "digest", "left_semi")
    grouped = winners(new).withColumn("known", F.lit(False))
    return found.where("known").unionByName(
        new.join(grouped, "digest").select("doc_id", "digest", "keep_id", "group_size", "known")
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the document kept for its text, and whether that is itself."""
    return deduplicate(read_documents(spark, folder, "doc_id", "text")).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def distinct_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, one for each distinct text."""
    kept = deduplicate(docs).where(F.col("doc_id").eqNullSafe(F.col("keep_id"))).select("doc_id", "digest")
    ids = kept.groupBy("doc_id", "digest").agg(F.count("*").alias("n")).select(
        F.col("doc_id").alias("kept_id"), F.col("digest").alias("kept_digest"), "n"
    )
    bare = F.regexp_replace(text_or_empty(), f"{SPACE}+", "")
    # The row travels as one value, so its columns may have any name.
    keyed = docs.select(
        F.col("doc_id").alias("row_id"),
        F.unhex(F.sha2(bare, 256)).alias("row_digest"),
        F.length(text_or_empty()).alias("row_chars"),
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
    )
    same = keyed["row_id"].eqNullSafe(ids["kept_id"]) & (keyed["row_digest"] == ids["kept_digest"])
    rows = keyed.join(ids.hint("shuffle_hash"), same)
    # Of rows repeated under one doc_id with equal texts, the longest stays.
    repeated = rows.where("n > 1").groupBy("kept_id", "kept_digest").agg(F.max_by("row", "row_chars").alias("row"))
    return rows.where("n = 1").select("row").unionByName(repeated.select("row")).select("row.*")
