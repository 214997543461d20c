"""Removing runs of words that the collection already has.

A word goes when a window of ``length`` words that covers it also starts
earlier: in a document with a smaller doc_id, or further up in the same one.

Such windows are found level by level.  At first all short windows are
compared.  Only where two neighbouring windows each occur more than once, the
window of twice the length that they form is a candidate for the next level,
and so on, until the wanted length is reached or no candidates survive.

Texts are stored in slices, with their words as codes.  At each level a slice
sends the distinct keys of its candidates, each once however often it occurs,
to buckets by key.  A bucket tells each slice which of its keys are repeated.
At the last level keys come with the first place that has them in the slice,
and the bucket answers which of these places are not the first of all.

Windows are judged on the input.  A null text has no words.  A row without
doc_id comes after all others; of rows under one doc_id, a window is earlier
where it starts further up.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwright.llm.chunks import gather, slices, words_of
from bidwright.llm.near_duplicates import mix
from bidwright.llm.storage import read_documents, stored, text_or_empty

#: Words of a window.
LENGTH = 20
#: Words of the windows that are compared first, at least.
SHORTEST = 5
#: Bytes of text in a slice, unless a single text is longer.
SLICE_BYTES = 8_000_000
#: Keys that meet in a bucket, about.
BUCKET_KEYS = 2_000_000
LAST_ID = 2**63 - 1

_BASE = np.uint64(0x5851F42D4C957F2D)

SLICE_SCHEMA = "slice_id long, doc_ids array<long>, n_words array<int>, words binary, codes binary"
MESSAGE_SCHEMA = "bucket long, slice_id long, keys binary, places binary"
REPLY_SCHEMA = "slice_id long, bucket long, flags binary, n_repeated long"
KEPT_ARROW = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])


def _pack(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=3).compress(values.tobytes())


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), kind)


def _store_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    task = TaskContext.get().partitionId()
    for k, batch in enumerate(slices(batches, "text", SLICE_BYTES)):
        words, counts = words_of(batch.column("text"))
        coded = words.dictionary_encode()
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([(task << 32) + k], pa.int64()),
                pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                pa.array([counts], pa.list_(pa.int32())),
                pa.array([zstandard.ZstdCompressor(level=3).compress(b" ".join(coded.dictionary.to_pylist()))], pa.binary()),
                pa.array([_pack(coded.indices.to_numpy())], pa.binary()),
            ],
            ["slice_id", "doc_ids", "n_words", "words", "codes"],
        )


@dataclass(frozen=True)
class Level:
    """Windows of one length, and into how many buckets (a power of two) their keys go."""

    length: int
    bits: int


@dataclass(frozen=True)
class Candidates:
    """Windows of one level in a slice: where they start, their distinct keys, the key of each, and each key's first window."""

    starts: np.ndarray
    keys: np.ndarray
    key_of: np.ndarray
    first: np.ndarray


class Slice:
    """The words of a stored slice."""

    def __init__(self, row: dict) -> None:
        self.slice_id = row["slice_id"]
        self.words = zstandard.ZstdDecompressor().decompress(row["words"]).split(b" ")
        self.codes = _unpack(row["codes"], np.int32)
        self.doc_ids = row["doc_ids"]
        self.counts = np.array(row["n_words"], np.int64)
        self.ends = np.cumsum(self.counts)
        self.places = np.arange(len(self.codes)) - np.repeat(self.ends - self.counts, self.counts)
        self.owners = np.repeat(np.array([LAST_ID if i is None else i for i in self.doc_ids], np.int64), self.counts)
        self.replies = row.get("replies") or []

    def candidates(self, levels: list[Level]) -> Candidates:
        """The windows of the last level whose halves are repeated, by the replies to all levels before it."""
        numbers = np.array([xxhash.xxh3_64_intdigest(word) for word in self.words], np.uint64)[self.codes]
        left = np.repeat(self.counts, self.counts) - self.places
        in_order = np.lexsort((self.places, self.owners)) if np.any(np.diff(self.owners) < 0) or self._ids_repeat() else None
        repeated = part = None
        for k, level in enumerate(levels):
            fits, half = left >= level.length, level.length // 2
            if part is None:
                part = numbers[: max(0, len(numbers) - level.length + 1)]
                for j in range(1, level.length):
                    part = part * _BASE + numbers[j : j + len(part)]
                part = mix(part)
            else:  # a window's number comes from those of its halves
                fits[:-half] &= repeated[:-half] & repeated[half:]
                part = mix(part[:-half] * _BASE + part[half:])
            starts = np.flatnonzero(fits) if in_order is None else in_order[fits[in_order]]
            keys, key_of, first = _distinct(part[starts])
            if k < len(levels) - 1:
                repeated = np.zeros(len(fits), bool)
                repeated[starts] = self.flags(k)[key_of]
        return Candidates(starts, keys, key_of, starts[first])

    def _ids_repeat(self) -> bool:
        return len(set(self.doc_ids)) < len(self.doc_ids)

    def flags(self, level: int) -> np.ndarray:
        """The replies to the keys of a level, in the order of keys."""
        own = sorted((r["bucket"], r["flags"]) for r in self.replies if r["level"] == level)
        return np.concatenate([np.zeros(0, bool), *(_unpack(flags, bool) for _, flags in own)])


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys, sorted; which of them each key is; and where each comes first."""
    order = np.argsort(keys)
    starts = np.flatnonzero(np.append(True, keys[order[1:]] != keys[order[:-1]])[: len(keys)])
    key_of = np.empty(len(keys), np.int64)
    key_of[order] = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(keys)))
    return keys[order[starts]], key_of, np.minimum.reduceat(order, starts) if len(starts) else starts


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield batch.slice(k, 1).to_pylist()[0]


def _send(levels: list[Level], last: bool) -> Callable:
    """Each slice's distinct keys of the last of ``levels``, one row for each bucket.

    Before the last level of all, 32 bits of a key suffice: a chance match only
    keeps a candidate for longer.  Then all 64 bits go, with the first place.
    """
    bits = levels[-1].bits

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            part = Slice(row)
            found = part.candidates(levels)
            bucket = (found.keys >> np.uint64(63 - bits) >> np.uint64(1)).astype(np.int32)
            several = np.bincount(found.key_of, minlength=len(found.keys)) > 1
            cuts = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket)).tolist()
            rows = []
            for a, b in zip(cuts, cuts[1:]):
                if last:
                    keys, first = found.keys[a:b], found.first[a:b]
                    places = np.concatenate([part.owners[first], part.places[first]])
                else:
                    short = (found.keys[a:b] >> np.uint64(32 - bits)).astype(np.uint32)
                    keys, places = np.diff(short, prepend=np.uint32(0)), np.packbits(several[a:b])
                rows.append({"bucket": int(bucket[a]), "slice_id": part.slice_id, "keys": _pack(keys), "places": _pack(places)})
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    return send


def _reply(table: pa.Table, sizes: list[int], flags: np.ndarray) -> pa.Table:
    parts = np.split(flags, np.cumsum(sizes)[:-1])
    return pa.table(
        {
            "slice_id": table["slice_id"],
            "bucket": table["bucket"],
            "flags": pa.array([_pack(p) for p in parts], pa.binary()),
            "n_repeated": pa.array([int(np.count_nonzero(p)) for p in parts], pa.int64()),
        }
    )


def _find_repeated(table: pa.Table) -> pa.Table:
    """Which keys occur more than once, in one slice or in several."""
    keys = [np.cumsum(_unpack(k, np.uint32), dtype=np.uint32) for k in table["keys"].to_pylist()]
    sizes = [len(k) for k in keys]
    several = [np.unpackbits(_unpack(p, np.uint8), count=n) for p, n in zip(table["places"].to_pylist(), sizes)]
    _, codes, counts = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
    return _reply(table, sizes, np.concatenate(several).astype(bool) | (counts[codes] > 1))


def _find_later(table: pa.Table) -> pa.Table:
    """Which keys have an earlier place than the one sent."""
    keys = [_unpack(k, np.uint64) for k in table["keys"].to_pylist()]
    sizes = [len(k) for k in keys]
    places = [_unpack(p, np.int64).reshape(2, -1) for p in table["places"].to_pylist()]
    keys, (owners, starts) = np.concatenate(keys), np.concatenate(places, axis=1)
    order = np.lexsort((starts, owners, keys))
    new = np.diff(keys[order], prepend=~keys[order[0]]) != 0
    first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    later = np.empty(len(keys), bool)
    later[order] = (owners[order] != owners[first]) | (starts[order] != starts[first])
    return _reply(table, sizes, later)


def _remove(levels: list[Level]) -> Callable:
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            part = Slice(row)
            gone = np.zeros(len(part.codes) + 1, np.int64)
            if levels:
                found = part.candidates(levels)
                first = found.first[found.key_of]
                later = part.flags(len(levels) - 1)[found.key_of]
                later |= (part.owners[found.starts] != part.owners[first]) | (part.places[found.starts] != part.places[first])
                np.add.at(gone, found.starts[later], 1)
                np.add.at(gone, found.starts[later] + levels[-1].length, -1)
            kept = np.cumsum(gone[:-1]) == 0
            sizes = np.array([len(word) + 1 for word in part.words])
            spelled = np.frombuffer(b" ".join(part.words) + b" ", np.uint8)
            text = gather(part.codes[kept], spelled, np.concatenate([[0], np.cumsum(sizes)])).tobytes()
            before = np.concatenate([[0], np.cumsum(kept)])
            letters = np.concatenate([[0], np.cumsum(sizes[part.codes[kept]])])
            rows = []
            for doc_id, n, end in zip(part.doc_ids, part.counts.tolist(), part.ends.tolist()):
                a, b = before[end - n], before[end]
                own = text[letters[a] : max(letters[a], letters[b] - 1)].decode()
                rows.append({"doc_id": doc_id, "n_words": n, "n_removed": n - int(b - a), "kept": own})
            yield pa.RecordBatch.from_pylist(rows, KEPT_ARROW)

    return remove


def _with_replies(parts: DataFrame, replies: list[DataFrame]) -> DataFrame:
    """Slices with the replies to all levels so far."""
    if not replies:
        return parts
    every = replies[0].withColumn("level", F.lit(0))
    for k, reply in enumerate(replies[1:], 1):
        every = every.unionByName(reply.withColumn("level", F.lit(k)))
    own = every.groupBy("slice_id").agg(F.collect_list(F.struct("level", "bucket", "flags")).alias("replies"))
    return parts.join(own, "slice_id", "left")


def remove_repeated_phrases(docs: DataFrame, length: int = LENGTH, shortest: int = SHORTEST) -> DataFrame:
    """doc_id, n_words, n_removed and the remaining words (kept, joined by one space) of every row of ``docs``."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    parts = stored(texts.mapInArrow(_store_slices, SLICE_SCHEMA), "word-slices")
    keys = parts.agg(F.sum(F.aggregate("n_words", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    lengths = [length]
    while lengths[0] % 2 == 0 and lengths[0] >= 2 * shortest:
        lengths.insert(0, lengths[0] // 2)
    levels: list[Level] = []
    replies: list[DataFrame] = []
    for size in lengths:
        levels.append(Level(size, min(30, max(0, keys // BUCKET_KEYS).bit_length())))
        last = size == length
        sent = _with_replies(parts, replies).mapInArrow(_send(list(levels), last), MESSAGE_SCHEMA)
        matched = sent.groupBy("bucket").applyInArrow(_find_later if last else _find_repeated, REPLY_SCHEMA)
        replies.append(stored(matched, f"repeated-{size}-words"))
        keys = replies[-1].agg(F.sum("n_repeated")).first()[0] or 0
        if not keys and not last:  # no candidates are left, so nothing of the wanted length is repeated
            return parts.withColumn("replies", F.lit(None)).mapInArrow(_remove([]), KEPT_SCHEMA)
    return _with_replies(parts, replies).mapInArrow(_remove(levels), KEPT_SCHEMA)


KEPT_SCHEMA = "doc_id long, n_words long, n_removed long, kept string"


def repeated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, removed words, and a digest of the words that remain."""
    removed = remove_repeated_phrases(read_documents(spark, folder, "doc_id", "text"))
    return removed.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
