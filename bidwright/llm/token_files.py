"""Token ids of a collection in packed files.

Documents are encoded in the order of doc_id, an end id closes each, and all
ids follow one another in shards.  A segment (one row of the file) holds about
a million ids in blocks of 128.  A block stores its smallest id and the
differences to it, packed at the width that ``PACKED_PERCENT`` of them fit;
the high bits of the others go to a list of exceptions, with their places.
The start of each block in the segment's words is kept, so that a reader can
unpack any range of ids alone.

A null or empty text has only its end id.  Special tokens written out in a
text are encoded as themselves.  Rows repeated under one doc_id follow one
another; rows without doc_id come first.  An empty table gives empty files.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Encoding, Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from bidwright.llm.chunks import gather, slices, space_chunks
from bidwright.llm.storage import read_documents, text_or_empty
from bidwright.llm.word_bpe import byte_symbols, tokenizer_file
from bidwright.plans.workspace import run_folder

TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
BLOCK = 128
PACKED_PERCENT = 90

SEGMENT_SCHEMA = (
    "shard int, segment int, doc_ids array<long>, doc_sizes array<int>, n_ids long, "
    "lows binary, widths binary, block_starts binary, packed binary, exception_places binary, exception_values binary"
)


def pack(ids: np.ndarray) -> dict[str, np.ndarray]:
    """Pack 32-bit ids into blocks; the last block is filled up with its smallest id."""
    n_blocks = -(-len(ids) // BLOCK)
    blocks = np.resize(ids, (n_blocks, BLOCK)).astype(np.uint64) if len(ids) else np.zeros((0, BLOCK), np.uint64)
    if len(ids) % BLOCK:
        tail = len(ids) % BLOCK
        blocks[-1, tail:] = blocks[-1, :tail].min()
    lows = blocks.min(axis=1) if n_blocks else np.zeros(0, np.uint64)
    rest = blocks - lows[:, None]
    common = np.partition(rest, BLOCK * PACKED_PERCENT // 100, axis=1)[:, BLOCK * PACKED_PERCENT // 100]
    widths = np.frexp(common.astype(np.float64))[1]  # bits of the number, 0 for 0
    high = rest >> widths[:, None].astype(np.uint64)
    places = np.flatnonzero(high)
    starts = np.concatenate([[0], np.cumsum(widths * (BLOCK // 64))]).astype(np.uint32)
    words = np.zeros(int(starts[-1]), np.uint64)
    for width in np.unique(widths[widths > 0]).tolist():
        chosen = np.flatnonzero(widths == width)
        low_bits = rest[chosen] & np.uint64((1 << width) - 1)
        for half in range(BLOCK // 64):
            base = starts[chosen].astype(np.int64) + half * width
            for lane in range(64):
                word, shift = divmod(lane * width, 64)
                value = low_bits[:, half * 64 + lane]
                words[base + word] |= value << np.uint64(shift)
                if shift + width > 64:
                    words[base + word + 1] |= value >> np.uint64(64 - shift)
    return {
        "lows": lows.astype(np.uint32),
        "widths": widths.astype(np.uint8),
        "block_starts": starts[:-1],
        "packed": words,
        "exception_places": places.astype(np.uint32),
        "exception_values": high.ravel()[places].astype(np.uint32),
    }


def unpack(packed: dict[str, np.ndarray], n_ids: int) -> np.ndarray:
    """The ids that ``pack`` was given."""
    widths, starts, words = packed["widths"], packed["block_starts"].astype(np.int64), packed["packed"]
    rest = np.zeros((len(widths), BLOCK), np.uint64)
    for width in np.unique(widths[widths > 0]).tolist():
        chosen = np.flatnonzero(widths == width)
        for half in range(BLOCK // 64):
            base = starts[chosen] + half * width
            for lane in range(64):
                word, shift = divmod(lane * width, 64)
                value = words[base + word] >> np.uint64(shift)
                if shift + width > 64:
                    value |= words[base + word + 1] << np.uint64(64 - shift)
                rest[chosen, half * 64 + lane] = value & np.uint64((1 << width) - 1)
    places = packed["exception_places"].astype(np.int64)
    rest.ravel()[places] |= packed["exception_values"].astype(np.uint64) << widths[places // BLOCK].astype(np.uint64)
    return (rest + packed["lows"][:, None]).ravel()[:n_ids].astype(np.uint32)


_KINDS = {
    "lows": np.uint32,
    "widths": np.uint8,
    "block_starts": np.uint32,
    "packed": np.uint64,
    "exception_places": np.uint32,
    "exception_values": np.uint32,
}


#: A word with at most one white-space character before it and ASCII punctuation after it.  The
#: tokenizer's own pattern splits such a chunk into these three parts.
_PLAIN = r"^(\n?)( ?[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{24F}]+)([!-/:-@\[-`{-~]*)$"
#: Parts encoded as one text.
JOINED_PARTS = 5000


class ChunkEncoder:
    """A tokenizer that encodes the distinct parts of plain chunks many at a time.

    They are joined by spaces, which do not occur in a part (its own space is a
    symbol by then).  As each token stands for a known number of bytes, the bytes
    of the parts show where the ids of each end.  Any other chunk goes through the
    whole tokenizer.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks use all cores already
        self.whole = Tokenizer.from_file(path)
        self.whole.no_truncation()
        self.whole.no_padding()
        self.parts = Tokenizer(self.whole.model)
        self.parts.pre_tokenizer = CharDelimiterSplit(" ")
        self.parts.model._resize_cache(0)  # parts are distinct already, so looking them up only costs time
        symbols = byte_symbols() | {ord("\t"): " "}
        self.symbols = np.array([ord(symbols[b]) for b in range(256)], "<u4")
        vocabulary = self.whole.get_vocab()
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.n_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]

    def _encode_plain(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all chunks, and how many each has."""
        parts = pc.split_pattern(pc.replace_substring_regex(chunks, _PLAIN, "\\1\t\\2\t\\3"), "\t")
        coded = parts.flatten().dictionary_encode()
        codes, distinct = coded.indices.to_numpy(), coded.dictionary.cast(pa.string())
        groups = np.append(np.arange(0, len(distinct), JOINED_PARTS), len(distinct)).astype(np.int32)
        joined = pc.binary_join(pa.ListArray.from_arrays(groups, distinct), "\t").to_pylist()
        bodies = [np.frombuffer(text.encode(), np.uint8) for text in joined]
        texts = [self.symbols[body].tobytes().decode("utf-32-le") for body in bodies]
        ids = _joined_ids(self.parts.encode_batch_fast(texts, add_special_tokens=False))
        part_ends = np.cumsum(pc.binary_length(distinct).to_numpy(), dtype=np.int64)
        starts = np.append(0, np.searchsorted(np.cumsum(self.n_bytes[ids]), part_ends, "right"))
        return gather(codes, ids, starts), np.diff(starts)[codes].reshape(-1, 3).sum(axis=1)

    def encode(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all chunks, one after another, and where those of each chunk start (and the last end)."""
        plain = pc.match_substring_regex(chunks, _PLAIN)
        ids, sizes = self._encode_plain(chunks.filter(plain))
        others = self.whole.encode_batch_fast(chunks.filter(pc.invert(plain)).to_pylist(), add_special_tokens=False)
        ids = np.concatenate([ids, _joined_ids(others)])
        sizes = np.concatenate([sizes, np.array([len(c) for c in others], np.int64)])
        # Back from plain chunks first to the order given.
        place = np.argsort(np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable"))
        starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        return gather(place, ids, starts), np.concatenate([[0], np.cumsum(sizes[place])]).astype(np.int64)


def _joined_ids(encodings: list[Encoding]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint32), *(np.array(e.ids, np.uint32) for e in encodings)])


@lru_cache(maxsize=1)
def _load(path: str) -> ChunkEncoder:
    return ChunkEncoder(path)


def _encode_column(encoder: ChunkEncoder, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a column of texts with an end id after each, and the number of ids of each text."""
    chunks = space_chunks(texts)
    values, starts = encoder.encode(chunks.distinct)
    ids = gather(chunks.codes, values, starts)
    ends = np.concatenate([[0], np.cumsum(np.diff(starts)[chunks.codes])]).astype(np.int64)[chunks.rows]
    return np.insert(ids, ends[1:], END_ID), np.diff(ends) + 1


def write_token_files(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Encode ``docs`` and write its ids to a new folder ``path``.

    ``tokenizer`` is the path of the tokenizer file, present on every machine.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = _load(tokenizer), TaskContext.get().partitionId()
        for segment, batch in enumerate(slices(batches, "text")):
            ids, sizes = _encode_column(encoder, batch.column("text"))
            packed = {name: [values.tobytes()] for name, values in pack(ids).items()}
            row = {"shard": pa.array([shard], pa.int32()), "segment": pa.array([segment], pa.int32())}
            row["doc_ids"] = pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64()))
            row["doc_sizes"] = pa.array([sizes], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(row | {"n_ids": [len(ids)]} | packed)

    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    ordered.mapInArrow(encode, SEGMENT_SCHEMA).write.parquet(path)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            packed = {name: np.frombuffer(row[name], kind) for name, kind in _KINDS.items()}
            ids = unpack(packed, row["n_ids"]).astype("<u4")
            ends = np.cumsum(row["doc_sizes"], dtype=np.int64)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": pa.array(row["start"] + ends - row["doc_sizes"], pa.int64()),
                    "ids": pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), ids.view(np.int32)),
                }
            )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files: doc_id, start (ids of all documents before it) and ids, with the end id."""
    segments = spark.read.parquet(path)
    order = Window.partitionBy("shard").orderBy("segment")
    sizes = segments.select("shard", "segment", "n_ids")
    # One row per shard is summed in a single task; a shard holds a whole partition of text.
    shards = sizes.groupBy("shard").agg(F.sum("n_ids").alias("in_shard"))
    before = shards.select("shard", (F.sum("in_shard").over(Window.orderBy("shard")) - F.col("in_shard")).alias("first"))
    starts = (
        sizes.withColumn("within", F.sum("n_ids").over(order) - F.col("n_ids"))
        .join(before, "shard")
        .select("shard", "segment", (F.col("first") + F.col("within")).alias("start"))
    )
    return segments.join(starts, ["shard", "segment"]).mapInArrow(_read, "doc_id long, start long, ids array<int>")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        data = ids.flatten().to_numpy().astype("<i4")
        ends = (ids.offsets.to_numpy() - ids.offsets[0].as_py()).tolist()
        sums = [zlib.crc32(data[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:])]
        columns = [batch.column("doc_id"), batch.column("start"), pa.array(np.diff(ends), pa.int64()), pa.array(sums, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token files of all documents and return, as read back, each one's place, size and checksum."""
    path = run_folder(spark, "token-files")
    write_token_files(read_documents(spark, folder, "doc_id", "text"), path, tokenizer_file(TOKENIZER))
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return read_token_files(spark, path).mapInArrow(_checksums, schema)
