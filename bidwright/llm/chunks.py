"""Splitting Arrow columns of text into chunks that repeat, without a loop over rows.

Most words of a collection repeat, so work per word is done once per distinct
chunk and then looked up by code.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once, unless a single text is longer.
SLICE_BYTES = 4_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: First bytes that certainly begin a visible character: ASCII, or U+00C0 to U+07FF.  '<' may
#: begin a special token, before which white space is split differently.
_VISIBLE = np.zeros(256, bool)
_VISIBLE[[*range(0x21, 0x7F), *range(0xC3, 0xE0)]] = True
_VISIBLE[ord("<")] = False


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of the text column."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_buffers(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column without nulls, and where each text starts (and the last one ends)."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    first, last = int(offsets[0]), int(offsets[-1])
    body = np.frombuffer(data, np.uint8)[first:last] if last > first else np.zeros(0, np.uint8)
    return body, offsets - first


def words_of(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of a text column in order, and the number of words of each text."""
    data, offsets = text_buffers(column)
    visible = ~_SPACE[data]
    first = visible.copy()
    first[1:] &= ~visible[:-1]
    opening = offsets[:-1][offsets[1:] > offsets[:-1]]
    first[opening] = visible[opening]
    starts = np.append(np.flatnonzero(first[visible]), np.count_nonzero(visible)).astype(np.int64)
    body = pa.py_buffer(data[visible])
    words = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), body])
    return words, np.diff(np.searchsorted(np.flatnonzero(first), offsets))


@dataclass(frozen=True)
class Chunks:
    """``codes`` of all chunks in order, the distinct chunks, and the first chunk of each row."""

    codes: np.ndarray
    distinct: pa.Array
    rows: np.ndarray


def space_chunks(column: pa.Array) -> Chunks:
    """Cut texts before a white-space character that a visible character follows.

    A chunk is thus at most one white-space character, a word and, if more
    white space follows, all of that but its last character.  Patterns that
    take one leading space along with a word never cross such a cut.
    """
    data, offsets = text_buffers(column)
    if not len(data):
        return Chunks(np.zeros(0, np.int64), pa.array([], pa.large_string()), np.zeros(len(column) + 1, np.int64))
    cut = np.zeros(len(data), bool)
    cut[:-1] = _SPACE[data[:-1]] & _VISIBLE[data[1:]]
    full = offsets[1:] > offsets[:-1]
    cut[offsets[1:][full] - 1] = False  # what follows a text's last character is another text
    cut[offsets[:-1][full]] = True
    starts = np.append(np.flatnonzero(cut), len(data)).astype(np.int64)
    parts = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)])
    coded = parts.dictionary_encode()
    return Chunks(coded.indices.to_numpy(), coded.dictionary.cast(pa.large_string()), np.searchsorted(starts, offsets))


def gather(codes: np.ndarray, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Join the runs ``values[starts[c]:starts[c + 1]]`` of all ``codes`` in order."""
    lengths = np.diff(starts)[codes]
    ends = np.cumsum(lengths)
    shift = np.repeat(starts[codes] - (ends - lengths), lengths)
    return values[shift + np.arange(len(shift))]
