"""Vectorised work on the UTF-8 bytes of a text column inside Arrow batches.

Texts reach Python as Arrow buffers, so a batch is one byte array with row bounds and
words, shingles and q-grams of all its rows are found with a few numpy passes. Batches
are cut into slices of about ``SLICE`` bytes to bound the memory of the work arrays; a
slice always holds whole texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE = 1 << 20
_U64 = np.uint64

_rng = np.random.default_rng(20240229)
_TABLE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * _U64(2) + _U64(1)
_SPAN = 4096
POWERS = np.cumprod(np.full(_SPAN, 0x9E3779B97F4A7C15, np.uint64))

#: Space, tab, line feed, vertical tab, form feed and carriage return separate words.
WHITE = np.zeros(256, bool)
WHITE[[0x20, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def slices(column: pa.Array, limit: int = SLICE) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, bounds)`` for runs of whole texts; NULL counts as empty.

    ``bounds`` has one more entry than the run has rows.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "" if not pa.types.is_binary(column.type) else b"")
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    bounds = bounds.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        last = min(last, len(column))
        yield first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def lower(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case; other bytes unchanged."""
    return _LOWER[data]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (splitmix64)."""
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


def word_spans(data: np.ndarray, bounds: np.ndarray, gap: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; ``gap`` marks the bytes that separate words, and so
    do the bounds between texts."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = ~gap[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | cut[1:-1]
    ends = inside
    ends[:-1] &= gap[data[1:]] | cut[1:-1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit value for each word, equal for equal bytes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sizes = ends - starts
    firsts = np.cumsum(sizes) - sizes
    place = np.arange(int(sizes.sum()))
    within = place - np.repeat(firsts, sizes)
    inside = data[within + np.repeat(starts, sizes)]
    total = np.add.reduceat(_TABLE[inside] * POWERS[within & (_SPAN - 1)], firsts)
    return mix(total + sizes.astype(np.uint64))


def counts_per_text(positions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many of the sorted byte positions lie in each text."""
    return np.diff(np.searchsorted(positions, bounds))


def word_shingles(data: np.ndarray, bounds: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words (A-Z in lower case), text by text, and the
    bounds of each text's run in them.

    A text with fewer words has its whole word sequence as one shingle; one without
    words has none.
    """
    data = lower(data)
    starts, ends = word_spans(data, bounds)
    words = word_hashes(data, starts, ends)
    n = counts_per_text(starts, bounds)
    firsts = np.concatenate([[0], np.cumsum(n)])
    shingles = np.zeros(len(words), np.uint64)
    text_end = np.repeat(firsts[1:], n)
    place = np.arange(len(words))
    for k in range(size):
        # a short text's only shingle stops at the text's end
        at = place + k
        inside = at < text_end
        part = words[np.minimum(at, len(words) - 1)] if len(words) else words
        shingles = shingles * _U64(0xD6E8FEB86659FD93) + np.where(inside, part, _U64(k + 1))
    made = np.where(n > 0, np.maximum(n - size + 1, 1), 0)
    keep = place - np.repeat(firsts[:-1], n) < np.repeat(made, n)
    return mix(shingles[keep]), np.concatenate([[0], np.cumsum(made)])


def repeated(key: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that keeps, of rows sorted by the integer column
    ``key``, those whose key another row of the partition has too."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if held is not None:
                batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            if not len(batch):
                continue
            keys = batch.column(key).to_numpy()
            same = keys[1:] == keys[:-1]
            met = np.concatenate([[False], same]) | np.concatenate([same, [False]])
            # the last row waits for the next batch, with one of its run if it has met any
            last = len(batch) - 1 - bool(len(batch) > 1 and same[-1])
            held = batch.slice(last)
            if last:
                yield batch.slice(0, last).filter(pa.array(met[:last]))
        if held is not None and len(held) > 1:
            yield held

    return keep
