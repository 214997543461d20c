"""Removing passages that an earlier document already has, byte by byte.

A byte goes when a string of ``length`` bytes that covers it also starts in a
document with a smaller doc_id.  The search works on suffixes, in three steps
that each handle bounded pieces of the collection:

1.  Texts are stored in slices.  Every window of ``length`` bytes is keyed by
    the smallest hash in it, so equal windows have equal keys, and neighbours
    mostly share one: a text falls into segments of one key each.  The keys
    that only one document has are settled.
2.  The other segments meet by key in buckets.  A bucket sorts the suffixes of
    its distinct segments and takes their Burrows-Wheeler transform.  From the
    interval of all suffixes, intervals are extended backwards, breadth first;
    each new right end marks a common prefix of the current length, so these
    come out by increasing value.  At ``length`` the expansion stops: suffixes
    with no mark between them share that much.
3.  What is covered goes back to the slices, which drop it.

A segment key found in very many slices (the edge of a passage that everybody
quotes) is split: its windows then travel one by one, keyed by their content.

Strings are judged on the input.  A null text is empty.  Rows under one doc_id
do not take from each other; a row without doc_id comes after all others.  An
empty table gives an empty result.  Bytes that remain need not be valid UTF-8.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwright.llm.chunks import gather, slices, text_buffers
from bidwright.llm.near_duplicates import mix
from bidwright.llm.storage import read_documents, stored, text_or_empty

LENGTH = 50
#: Bytes hashed at each place of a window.
SEED_BYTES = 20
#: Bytes of text in a slice, unless a single text is longer.
SLICE_BYTES = 8_000_000
#: Buckets for each slice of text.
BUCKETS_PER_SLICE = 6
#: Slices that may send segments of one key to a bucket, by default.
HOT_SLICES = 2000
LAST_ID = 2**63 - 1
SEPARATOR = 0xFF  # never part of UTF-8

_BASE = 0x5851F42D4C957F2D
_BYTE_NUMBERS = mix(np.arange(1, 257, dtype=np.uint64))

SLICE_SCHEMA = "slice_id long, doc_ids array<long>, sizes array<int>, body binary"
REMOVED_SCHEMA = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def _store_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    packer, task = zstandard.ZstdCompressor(level=3), TaskContext.get().partitionId()
    for k, batch in enumerate(slices(batches, "text", SLICE_BYTES)):
        data, offsets = text_buffers(batch.column("text"))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([(task << 32) + k], pa.int64()),
                pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                pa.array([np.diff(offsets)], pa.list_(pa.int32())),
                pa.array([packer.compress(data.tobytes())], pa.binary()),
            ],
            ["slice_id", "doc_ids", "sizes", "body"],
        )


def _open(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and text ends of a stored slice."""
    size = int(np.sum(row["sizes"], dtype=np.int64))
    data = zstandard.ZstdDecompressor().decompress(row["body"], max_output_size=size) if size else b""
    return np.frombuffer(data, np.uint8), np.concatenate([[0], np.cumsum(row["sizes"], dtype=np.int64)]).astype(np.int64)


def _window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each place, by joining hashes of doubled widths."""
    whole, width, done, n = None, 1, 0, len(data) - size + 1
    part, power = _BYTE_NUMBERS[data], _BASE
    while True:
        if size & width:
            whole = part[:n] if whole is None else whole * np.uint64(power) + part[done : done + n]
            done += width
        if 2 * width > size:
            return mix(whole)
        part = part[:-width] * np.uint64(power) + part[width:]
        power = power * power % 2**64
        width *= 2


def segments(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one key: key, text, first window, number of windows."""
    empty = np.zeros(0, np.int64)
    span = length - SEED_BYTES + 1
    if len(data) < length:
        return empty.view(np.uint64), empty, empty, empty
    least = _window_hashes(data, SEED_BYTES)
    width = 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = span - width
    least = np.minimum(least[: len(least) - rest], least[rest:]) if rest else least
    new = np.ones(len(least), bool)
    np.not_equal(least[1:], least[:-1], out=new[1:])
    new[ends[ends < len(least)]] = True
    starts = np.flatnonzero(new)
    text = np.searchsorted(ends, starts, "right") - 1
    # The last windows of a text are cut where they would run over its end.
    counts = np.minimum(np.append(starts[1:], len(least)), ends[text + 1] - length + 1) - starts
    whole = counts > 0
    return least[starts[whole]], text[whole], starts[whole], counts[whole]


def _keys(data: np.ndarray, ends: np.ndarray, length: int, n_buckets: int):
    """Segments with their distinct keys, in order of bucket, and the first key of each bucket."""
    key, text, start, count = segments(data, ends, length)
    bucket = (mix(key) % np.uint64(n_buckets)).astype(np.int64)
    order = np.lexsort((key, bucket))
    distinct = np.ones(len(order), bool)
    distinct[1:] = key[order[1:]] != key[order[:-1]]
    place = np.empty(len(order), np.int64)
    place[order] = np.cumsum(distinct) - 1
    firsts = order[distinct]
    # Whether more than one text of the slice has the key.
    low, high = np.full(len(firsts), 2**62), np.full(len(firsts), -1)
    np.minimum.at(low, place, text)
    np.maximum.at(high, place, text)
    return (text, start, count, place), key[firsts], bucket[firsts], low < high


def _send_keys(length: int, n_buckets: int) -> Callable:
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                _, key, bucket, several = _keys(*_open(row), length, n_buckets)
                cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
                short = (key >> np.uint64(32)).astype(np.uint32)  # a chance match only sends a segment in vain
                yield pa.RecordBatch.from_pydict(
                    {
                        "bucket": pa.array(bucket[cuts], pa.int64()),
                        "slice_id": pa.array([row["slice_id"]] * len(cuts), pa.int64()),
                        "keys": pa.array([p.tobytes() for p in np.split(short, cuts[1:])][: len(cuts)], pa.binary()),
                        "several": pa.array([np.packbits(p).tobytes() for p in np.split(several, cuts[1:])][: len(cuts)], pa.binary()),
                    }
                )

    return send


def _match_keys(hot_slices: int) -> Callable:
    """For each slice, which of its keys (1) other texts have too, or (2) more than ``hot_slices`` slices have."""

    def match(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k, np.uint32) for k in table["keys"].to_pylist()]
        flags = [np.frombuffer(f, np.uint8) for f in table["several"].to_pylist()]
        several = np.concatenate([np.unpackbits(f, count=len(k)).astype(bool) for f, k in zip(flags, keys)])
        _, codes, counts = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
        shared = (several | (counts[codes] > 1)).astype(np.uint8) + (counts[codes] > hot_slices)
        parts = np.split(shared, np.cumsum([len(k) for k in keys])[:-1])
        return pa.table(
            {"slice_id": table["slice_id"], "bucket": table["bucket"], "shared": pa.array([p.tobytes() for p in parts], pa.binary())}
        )

    return match


def _send_segments(length: int, n_buckets: int) -> Callable:
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                data, ends = _open(row)
                (text, start, count, place), _, bucket, _ = _keys(data, ends, length, n_buckets)
                shared = np.frombuffer(b"".join(r["shared"] for r in sorted(row["replies"], key=lambda r: r["bucket"])), np.uint8)
                kind, to = shared[place], bucket[place]
                hot = np.flatnonzero(kind == 2)
                if len(hot):  # single windows, each to the bucket of its content
                    windows = np.repeat(start[hot], count[hot]) + _within(count[hot])
                    chosen = np.flatnonzero(kind == 1)
                    own = (_window_hashes(data, length)[windows] % np.uint64(n_buckets)).astype(np.int64)
                    text = np.concatenate([text[chosen], np.repeat(text[hot], count[hot])])
                    start, to = np.concatenate([start[chosen], windows]), np.concatenate([to[chosen], own])
                    count = np.concatenate([count[chosen], np.ones(len(windows), np.int64)])
                else:
                    text, start, count, to = (v[kind == 1] for v in (text, start, count, to))
                order = np.argsort(to, kind="stable")
                text, start, count, to = text[order], start[order], count[order], to[order]
                ids = np.array([LAST_ID if i is None else i for i in row["doc_ids"]], np.int64)
                cuts = np.append(np.flatnonzero(np.diff(to, prepend=-1)), len(to))
                rows = []
                for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                    sizes = count[a:b] + length - 1
                    body = data[np.repeat(start[a:b], sizes) + _within(sizes)]
                    rows.append(
                        {
                            "bucket": int(to[a]),
                            "slice_id": row["slice_id"],
                            "ids": packer.compress(ids[text[a:b]].tobytes()),
                            "starts": packer.compress(start[a:b].astype(np.int32).tobytes()),
                            "counts": packer.compress(count[a:b].astype(np.int32).tobytes()),
                            "body": packer.compress(body.tobytes()),
                        }
                    )
                if rows:
                    yield pa.RecordBatch.from_pylist(rows)

    return send


def _within(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... for each of the runs of the given sizes, joined."""
    return np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def sort_suffixes(text: np.ndarray, length: int) -> np.ndarray:
    """The places of ``text`` in the order of the ``length`` bytes (at least) that follow."""
    start, width = np.zeros(len(text), np.int64), 7
    for k in range(min(width, len(text))):
        start[: len(text) - k] |= text[k:].astype(np.int64) << (8 * (width - 1 - k))
    order = np.argsort(start)
    rows, keys = np.arange(len(text)), start[order]
    rank = np.zeros(len(text) + 1, np.int64)  # past the end comes first
    while True:
        # Suffixes that are equal so far share the rank of the first of them.
        new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        sizes = np.diff(new, append=len(keys))
        rank[order[rows]] = np.repeat(rows[new], sizes) + 1
        rows = rows[np.repeat(sizes > 1, sizes)]
        if width >= length or not len(rows):
            return order
        # Only those are sorted on, by the rank of what follows the bytes compared.
        tied = order[rows]
        keys = rank[tied] * (len(text) + 2) + rank[np.minimum(tied + width, len(text))]
        by_key = np.argsort(keys)
        order[rows], keys = tied[by_key], keys[by_key]
        width *= 2


def common_prefix_marks(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether suffix k, in order, shares less than ``length`` bytes with suffix k - 1.

    Interval expansion on the Burrows-Wheeler transform: an interval holds the
    suffixes that begin with one string.  The characters before them extend it
    by one to the left.  If the end of the new interval has no mark yet, the
    suffixes on both sides of it share exactly the length of the string that
    was extended, and only then is the new interval extended further.
    """
    n = len(order)
    before = text[order - 1]  # the text is taken as a circle
    step = np.empty(n, np.int32)  # from each row to that of the suffix one longer
    step[np.argsort(before, kind="stable")] = np.arange(n, dtype=np.int32)
    marks = np.zeros(n + 1, bool)
    marks[[0, n]] = True
    lows, highs = np.array([0], np.int32), np.array([n], np.int32)
    for _ in range(length):
        if not len(lows):
            break
        sizes = highs - lows
        starts = np.cumsum(sizes, dtype=np.int32) - sizes
        rows = np.repeat(lows - starts, sizes) + np.arange(starts[-1] + sizes[-1], dtype=np.int32)
        # Rows stand in the order of intervals, and a stable sort keeps that order for each character.
        letters = before[rows]
        by_letter = np.argsort(letters, kind="stable")
        letters, interval = letters[by_letter], np.repeat(starts, sizes)[by_letter]
        first = np.flatnonzero(np.append(True, (letters[1:] != letters[:-1]) | (interval[1:] != interval[:-1])))
        # The rows before one character go to neighbouring rows, in their order.
        lows = step[rows[by_letter[first]]]
        highs = lows + np.diff(first, append=len(rows)).astype(np.int32)
        new = ~marks[highs]
        marks[highs[new]] = True
        last = highs == n
        lows, highs = lows[new | last], highs[new | last]
    return marks[:-1]


def earliest_owner(strings: list[bytes], owners: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of each string, the smallest owner of a string that has it; and where each string's windows start."""
    sizes = np.array([len(s) for s in strings], np.int64)
    text = np.frombuffer(b"\xff".join(strings) + b"\xff", np.uint8)
    order = sort_suffixes(text, length)
    group = np.cumsum(common_prefix_marks(text, order, length)) - 1
    of = np.repeat(np.arange(len(strings)), sizes + 1)
    begins = np.cumsum(sizes + 1) - (sizes + 1)
    whole = np.arange(len(text)) - begins[of] + length <= sizes[of]
    rows = np.flatnonzero(whole[order])
    least = np.full(int(group[-1]) + 1, LAST_ID)
    np.minimum.at(least, group[rows], owners[of[order[rows]]])
    found = np.empty(len(text), np.int64)
    found[order] = least[group]
    return found[whole], np.concatenate([[0], np.cumsum(sizes - length + 1)])


def _match_segments(length: int) -> Callable:
    def match(table: pa.Table) -> pa.Table:
        opener = zstandard.ZstdDecompressor()
        opened = {name: [opener.decompress(x) for x in table[name].to_pylist()] for name in ("ids", "starts", "counts", "body")}
        ids = np.frombuffer(b"".join(opened["ids"]), np.int64)
        starts, counts = (np.frombuffer(b"".join(opened[n]), np.int32).astype(np.int64) for n in ("starts", "counts"))
        slice_ids = np.repeat(table["slice_id"].to_numpy(), [len(x) // 8 for x in opened["ids"]])
        body = np.frombuffer(b"".join(opened["body"]), np.uint8)
        offsets = np.concatenate([[0], np.cumsum(counts + length - 1)]).astype(np.int64)
        coded = pa.Array.from_buffers(
            pa.large_binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(body)]
        ).dictionary_encode()
        codes = coded.indices.to_numpy().astype(np.int64)
        owners = np.full(len(coded.dictionary), LAST_ID)
        np.minimum.at(owners, codes, ids)
        least, firsts = earliest_owner(coded.dictionary.to_pylist(), owners, length)
        covered = gather(codes, least, firsts) < np.repeat(ids, counts)
        windows = (np.repeat(starts, counts) + _within(counts))[covered]
        slice_of = np.repeat(slice_ids, counts)[covered]
        order = np.lexsort((windows, slice_of))
        windows, slice_of = windows[order], slice_of[order]
        new = np.append(True, (windows[1:] != windows[:-1] + 1) | (slice_of[1:] != slice_of[:-1]))
        begin = np.flatnonzero(new[: len(windows)])  # none, if nothing is to go
        end = np.append(begin[1:], len(windows))[: len(begin)] - 1
        runs = np.stack([windows[begin], windows[end] + length], axis=1).astype(np.int64)
        cuts = np.flatnonzero(np.diff(slice_of[begin], prepend=-1)) if len(begin) else begin
        return pa.table(
            {
                "slice_id": pa.array(slice_of[begin][cuts], pa.int64()),
                "runs": pa.array([r.tobytes() for r in np.split(runs, cuts[1:])][: len(cuts)], pa.binary()),
            }
        )

    return match


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1).to_pylist()[0]
            data, ends = _open(row)
            edges = np.zeros(len(data) + 1, np.int32)
            runs = np.frombuffer(b"".join(row["runs"] or []), np.int64).reshape(-1, 2)
            np.add.at(edges, runs[:, 0], 1)
            np.add.at(edges, runs[:, 1], -1)
            gone = np.cumsum(edges[:-1]) > 0
            results = []
            for doc_id, a, b in zip(row["doc_ids"], ends[:-1].tolist(), ends[1:].tolist()):
                own = gone[a:b]
                spans = int(np.count_nonzero(own[1:] & ~own[:-1])) + int(len(own) > 0 and own[0])
                kept = data[a:b][~own].tobytes()
                results.append({"doc_id": doc_id, "n_bytes": b - a, "n_removed": b - a - len(kept), "n_spans": spans, "kept": kept})
            yield pa.RecordBatch.from_pylist(results, REMOVED_ARROW)


REMOVED_ARROW = pa.schema(
    [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]
)


def remove_repeats(docs: DataFrame, length: int = LENGTH, hot_slices: int = HOT_SLICES) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and the remaining bytes (kept) of every row of ``docs``.

    Segments of a key that more than ``hot_slices`` slices have are split into
    windows; this changes where they meet, not the result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    parts = stored(texts.mapInArrow(_store_slices, SLICE_SCHEMA), "text-slices")
    n_buckets = BUCKETS_PER_SLICE * parts.count() + 1
    sent = parts.mapInArrow(_send_keys(length, n_buckets), "bucket long, slice_id long, keys binary, several binary")
    matched = sent.groupBy("bucket").applyInArrow(_match_keys(hot_slices), "slice_id long, bucket long, shared binary")
    replies = matched.groupBy("slice_id").agg(F.collect_list(F.struct("bucket", "shared")).alias("replies"))
    asked = parts.join(replies, "slice_id")
    schema = "bucket long, slice_id long, ids binary, starts binary, counts binary, body binary"
    meeting = asked.mapInArrow(_send_segments(length, n_buckets), schema)
    covered = meeting.groupBy("bucket").applyInArrow(_match_segments(length), "slice_id long, runs binary")
    runs = covered.groupBy("slice_id").agg(F.collect_list("runs").alias("runs"))
    return parts.join(runs, "slice_id", "left").mapInArrow(_remove, REMOVED_SCHEMA)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: bytes, removed bytes and spans, and a digest of what remains."""
    removed = remove_repeats(read_documents(spark, folder, "doc_id", "text"))
    return removed.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
