"""Compressing vectors to one byte-sized code for each of their parts.

Vectors are cut into equal parts, and each part is replaced by the number of
the nearest entry in the codebook of its position.  Codebooks are fitted to all
vectors in a few rounds of assigning and averaging, in whole numbers, so that
the result does not depend on how rows are spread over tasks.

Vectors are stored once, in blocks.  For every dimension a block has a
dictionary of the distinct numbers in it and a code for each vector.  A round
tabulates the squared difference of every dictionary entry to all codebook
entries; the distances of a part are then gathered from these tables by code
and added up.  No squared difference is worked out twice in a block.

Rows without a usable vector are dropped (see ``whole_vectors``).  Repeated
rows count as often as they occur, but start only one codebook entry.  With
fewer distinct vec_ids than entries, codebooks are smaller.  When vectors do
not split evenly, parts differ by one dimension; no part is empty.  A sum that does not fit a
long is null.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwright.llm.storage import stored
from bidwright.llm.vectors import exact, longs, matrix, read_embeddings, whole_vectors

#: Vector entries are multiplied by this and rounded down.
SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6

BLOCK_SCHEMA = "vec_ids array<long>, labels array<int>, sizes array<int>, numbers array<long>, codes binary"

#: For each part, its entries as rows.
Codebooks = list[np.ndarray]


def _store_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        pairs = [np.unique(column, return_inverse=True) for column in matrix(batch.column("x")).T]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([batch.column("vec_id").to_pylist()], pa.list_(pa.int64())),
                pa.array([batch.column("label").to_pylist()], pa.list_(pa.int32())),
                pa.array([[len(numbers) for numbers, _ in pairs]], pa.list_(pa.int32())),
                pa.array([np.concatenate([numbers for numbers, _ in pairs])], pa.list_(pa.int64())),
                pa.array([b"".join(codes.astype(np.uint32).tobytes() for _, codes in pairs)], pa.binary()),
            ],
            ["vec_ids", "labels", "sizes", "numbers", "codes"],
        )


def _edges(dimensions: int, parts: int) -> list[int]:
    """Where each part starts, and where the last one ends."""
    return [k * dimensions // parts for k in range(parts + 1)]


def _assign(block: dict, codebooks: Codebooks) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each part of a block's vectors: the part itself, its nearest entry and the squared distance to it."""
    numbers = exact(np.array(block["numbers"], np.int64), len(block["sizes"]))
    dictionaries = np.split(numbers, np.cumsum(block["sizes"])[:-1])
    codes = np.frombuffer(block["codes"], np.uint32).reshape(len(dictionaries), -1)
    edges = _edges(len(dictionaries), len(codebooks))
    for entries, start, end in zip(codebooks, edges, edges[1:]):
        entries, distances = exact(entries, len(dictionaries)), np.zeros((codes.shape[1], len(entries)), np.int64)
        for k in range(start, end):
            table = (dictionaries[k][:, None] - entries[None, :, k - start]) ** 2
            distances = distances + table[codes[k]]
        nearest = np.argmin(distances, axis=1)
        values = np.stack([dictionaries[k][codes[k]] for k in range(start, end)], axis=1)
        yield values, nearest, distances[np.arange(len(nearest)), nearest]


def _sum_parts(codebooks: Codebooks) -> Callable:
    """For each block: how many parts each entry is nearest to, and their sums."""
    schema = pa.schema(
        [("part", pa.int32()), ("entry", pa.int32()), ("place", pa.int32()), ("n", pa.int64()), ("total", pa.decimal128(38, 0))]
    )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                rows = []
                for part, (values, nearest, _) in enumerate(_assign(block, codebooks)):
                    for entry in np.unique(nearest).tolist():
                        own = values[nearest == entry]
                        rows += [
                            {"part": part, "entry": entry, "place": place, "n": len(own), "total": Decimal(int(total))}
                            for place, total in enumerate(own.sum(axis=0))
                        ]
                yield pa.RecordBatch.from_pylist(rows, schema)

    return add


def _encode(codebooks: Codebooks) -> Callable:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                found = [(nearest, error) for _, nearest, error in _assign(block, codebooks)]
                codes = np.stack([nearest for nearest, _ in found], axis=1).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(block["vec_ids"], pa.int64()),
                        pa.array(block["labels"], pa.int32()),
                        pa.array([row.tobytes().hex() for row in codes], pa.string()),
                        longs(sum(error for _, error in found)),
                    ],
                    ["vec_id", "label", "code", "error"],
                )

    return encode


def fit_codebooks(vectors: DataFrame, blocks: DataFrame, parts: int, entries: int, rounds: int) -> Codebooks:
    """Codebooks that start from the vectors of the smallest vec_ids and follow the averages of their parts.

    The Spark driver holds the codebooks alone; each round sums the parts of all vectors on the executors.
    """
    first = vectors.select("vec_id").distinct().orderBy(F.col("vec_id").asc_nulls_last()).limit(entries)
    chosen = vectors.join(first, vectors.vec_id.eqNullSafe(first.vec_id), "left_semi").groupBy("vec_id").agg(F.min("x").alias("x"))
    start = [row.x for row in chosen.orderBy(F.col("vec_id").asc_nulls_last()).collect()]
    if not start:
        return []
    edges = _edges(len(start[0]), min(parts, len(start[0])))
    codebooks = [np.array([x[a:b] for x in start], np.int64).reshape(len(start), b - a) for a, b in zip(edges, edges[1:])]
    for _ in range(rounds):
        sums = blocks.mapInArrow(_sum_parts(codebooks), "part int, entry int, place int, n long, total decimal(38, 0)")
        for row in sums.groupBy("part", "entry", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect():
            codebooks[row.part][row.entry, row.place] = int(row.total) // row.n
    return codebooks


def compress_vectors(
    rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, Codebooks]:
    """vec_id, label, code (two hex digits a part) and error of every usable row, and the codebooks.

    ``rows`` has vec_id, embedding and label; at most 256 ``entries`` are possible.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte, for 1 to 256 entries")
    vectors = whole_vectors(rows, SCALE, "label").withColumn("label", F.col("label").cast("int"))
    blocks = stored(vectors.mapInArrow(_store_blocks, BLOCK_SCHEMA), "vector-blocks")
    codebooks = fit_codebooks(vectors, blocks, parts, entries, rounds)
    return blocks.mapInArrow(_encode(codebooks), "vec_id long, label int, code string, error long"), codebooks


def codebooks_digest(codebooks: Codebooks) -> str:
    """SHA-256 of all entries' numbers, comma-joined, by part, entry and place in the part."""
    text = ",".join(str(int(number)) for entries in codebooks for entry in entries for number in entry)
    return hashlib.sha256(text.encode()).hexdigest()


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector its code and error, the error of all vectors with its label, and a digest of the codebooks."""
    coded, codebooks = compress_vectors(read_embeddings(spark, folder))
    coded = stored(coded, "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.expr("try_sum(error)").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256")
    )
