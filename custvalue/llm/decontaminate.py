"""Find benchmark passages in documents, exact or with a few edits.

The search follows the q-gram lemma: a stretch of ``WINDOW`` characters that differs by
at most ``EDITS`` edits still shares ``WINDOW + 1 - Q (EDITS + 1)`` q-grams with its
source, and their diagonals (place in the document less place in the item) lie within
``EDITS`` of each other. Shared q-grams are counted in overlapping bands of diagonals,
bands with enough of them are kept, and a banded alignment verifies each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custvalue.llm import textbytes as tb

Q = 12
WINDOW = 64
EDITS = 4
#: A band has so many diagonals of its own and ``EDITS`` more of its neighbour.
BAND = 16
#: An edit undoes this many matching characters in the alignment's score.
EDIT_COST = 4
_TABLE_BITS = 22
#: Characters of benchmark text that one pass over the documents searches for.
ITEMS_AT_ONCE = 16_000_000


def _keys(data: np.ndarray) -> np.ndarray:
    """A number for the ``Q`` bytes from every position on."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    eight = np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,))
    key = eight[:len(data) - Q + 1] * np.uint64(0x9E3779B97F4A7C15)
    key ^= eight[Q - 8:] * np.uint64(0xC2B2AE3D27D4EB4F)
    return key


def edits_allowed(size: int) -> int:
    """``EDITS`` for a whole window, fewer in proportion for a shorter item."""
    return EDITS * min(size, WINDOW) // WINDOW


def needed_grams(size: int) -> int:
    """Q-grams that a match of an item of ``size`` bytes shares at least."""
    return max(1, min(size, WINDOW) + 1 - Q * (edits_allowed(size) + 1))


def needed_score(size: int) -> int:
    """Alignment score of a match: a window with the allowed number of edits."""
    return min(size, WINDOW) - (1 + EDIT_COST) * edits_allowed(size)


def least_stretch(size: int) -> int:
    """Characters of a text that a match covers: a window, less what edits can take out."""
    return min(size, WINDOW) - edits_allowed(size)


def align(items: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best local alignment of each row of ``items`` to the same row of ``texts``.

    Character ``i`` of an item may meet characters ``i`` to ``i + band`` of its text, where
    ``band`` is how much wider ``texts`` is. Bytes from 254 on are padding and match
    nothing. Returns the scores (matches less ``EDIT_COST`` for each edit) and the
    stretches of the texts.
    """
    width = texts.shape[1] - items.shape[1] + 1
    steps = np.arange(width, dtype=np.int32)
    score = np.zeros((len(items), width), np.int32)
    start = np.zeros_like(score)
    best, best_start, best_end = (np.zeros(len(items), np.int32) for _ in range(3))
    rows = np.arange(len(items))
    for i in range(items.shape[1]):
        own = texts[:, i:i + width]
        equal = (own == items[:, i:i + 1]) & (own < 254)
        new = score + np.where(equal, 1, -EDIT_COST).astype(np.int32)
        came = np.where(score > 0, start, i + steps)
        # an item character without partner comes from the next diagonal of the row before
        up = score[:, 1:] - EDIT_COST
        came[:, :-1] = np.where(up > new[:, :-1], start[:, 1:], came[:, :-1])
        np.maximum(new[:, :-1], up, out=new[:, :-1])
        # text characters without partner: a run of them along the row
        lifted = new + EDIT_COST * steps
        top = np.maximum.accumulate(lifted, axis=1)
        source = np.maximum.accumulate(np.where(lifted == top, steps, 0), axis=1)
        new = np.maximum(top - EDIT_COST * steps, 0)
        score, start = new, np.take_along_axis(came, source, axis=1)
        k = new.argmax(axis=1)
        better = new[rows, k] > best
        best = np.where(better, new[rows, k], best)
        best_start = np.where(better, start[rows, k], best_start)
        best_end = np.where(better, i + k + 1, best_end)
    return best, best_start, best_end


class ItemIndex:
    """The q-grams of a set of benchmark items."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = [i for i, _ in items]
        self.texts = [tb.lower(np.frombuffer(t.encode(), np.uint8)) for _, t in items]
        keys = [_keys(t) for t in self.texts]
        grams = np.concatenate([*keys, np.zeros(0, np.uint64)])
        item = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
        place = np.concatenate([*(np.arange(len(k)) for k in keys), np.zeros(0, np.int64)]).astype(np.int64)
        order = np.argsort(grams, kind="stable")
        self.grams, self.item, self.place = grams[order], item[order], place[order]
        self.sizes = np.array([len(t) for t in self.texts], np.int64)
        self.needed = np.array([needed_grams(n) for n in self.sizes], np.int64)
        self.seen = np.zeros(1 << _TABLE_BITS, bool)
        self.seen[self._cell(self.grams)] = True

    @staticmethod
    def _cell(keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)

    def bands(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """``(text, item, first diagonal)`` of each band with enough shared q-grams."""
        keys = _keys(data)
        at = np.flatnonzero(self.seen[self._cell(keys)])
        low = np.searchsorted(self.grams, keys[at], "left")
        n = np.searchsorted(self.grams, keys[at], "right") - low
        at, low, n = at[n > 0], low[n > 0], n[n > 0]
        if not len(at):
            return np.zeros((0, 3), np.int64)
        source = np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())
        where, item, place = np.repeat(at, n), self.item[source], self.place[source]
        text = np.searchsorted(bounds, where, "right") - 1
        whole = where + Q <= bounds[text + 1]
        where, item, place, text = where[whole], item[whole], place[whole], text[whole]
        diagonal = where - bounds[text] - place + self.sizes[item]
        band = diagonal // BAND
        again = diagonal % BAND < EDITS  # also counts for the band before
        rows = np.column_stack([np.r_[text, text[again]], np.r_[item, item[again]], np.r_[band, band[again] - 1]])
        order = np.lexsort(rows.T[::-1])
        rows = rows[order]
        cut = np.flatnonzero(np.concatenate([[True], (rows[1:] != rows[:-1]).any(axis=1)]))
        shared = np.diff(np.append(cut, len(rows)))
        found = rows[cut]
        found = found[shared >= self.needed[found[:, 1]]]
        found[:, 2] = found[:, 2] * BAND - self.sizes[found[:, 1]]
        return found

    def matches(self, data: np.ndarray, bounds: np.ndarray, at_once: int = 256) -> dict[tuple[int, int], tuple[int, int, int]]:
        """Best match of each text and item: score and stretch in bytes."""
        data = tb.lower(data)
        out: dict[tuple[int, int], tuple[int, int, int]] = {}
        bands = self.bands(data, bounds)
        bands = bands[np.argsort(self.sizes[bands[:, 1]], kind="stable")]  # items of like size together
        width = BAND + 3 * EDITS
        for k in range(0, len(bands), at_once):
            part = bands[k:k + at_once].tolist()
            longest = max(len(self.texts[item]) for _, item, _ in part)
            items = np.full((len(part), longest), 254, np.uint8)
            texts = np.full((len(part), longest + width), 255, np.uint8)
            for row, (text, item, first) in enumerate(part):
                items[row, :len(self.texts[item])] = self.texts[item]
                low = bounds[text] + first - EDITS
                a, b = max(low, bounds[text]), min(low + texts.shape[1], bounds[text + 1])
                texts[row, a - low:b - low] = data[a:b]
            for (text, item, first), score, start, end in zip(part, *(x.tolist() for x in align(items, texts)), strict=True):
                size = len(self.texts[item])
                if score >= needed_score(size) and end - start >= least_stretch(size) and score > out.get((text, item), (0,))[0]:
                    out[text, item] = (score, start + first - EDITS, end + first - EDITS)
        return out


def _indexes(benchmark: DataFrame) -> Iterator[Broadcast]:
    """Indexes of parts of the benchmark with about ``ITEMS_AT_ONCE`` characters each, so
    that what tasks hold of it is bounded."""
    items = benchmark.where(F.length("text") >= Q).select(F.coalesce(F.col("item_id").cast("long"), F.lit(-1)).alias("item_id"), "text").distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + int(total) // ITEMS_AT_ONCE
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        yield benchmark.sparkSession.sparkContext.broadcast(ItemIndex(sorted((r["item_id"], r["text"]) for r in rows)))


def benchmark_matches(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, score, start, end)`` for every document and benchmark item that
    share a passage; ``start`` and ``end`` count the document's characters.

    A passage is a stretch that an alignment covers with at least ``WINDOW`` less ``EDITS``
    characters and the score of a window with ``EDITS`` edits (of a shorter item, in
    proportion); A-Z count as lower case. Items of fewer than ``Q`` characters and
    NULL texts match nothing; an item without an id is number -1.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def search(index: Broadcast) -> DataFrame:
        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, out = batch.column("doc_id"), []
                for first, data, bounds in tb.slices(batch.column("text")):
                    for (text, item), (score, start, end) in index.value.matches(data, bounds).items():
                        own = data[bounds[text]:bounds[text + 1]]
                        a, b = (int(((own[:k] & 0xC0) != 0x80).sum()) for k in (start, end))
                        out.append((ids[first + text].as_py(), index.value.ids[item], score, a, b))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)],
                                                     names=["doc_id", "item_id", "score", "start", "end"])

        return documents.mapInArrow(found, "doc_id long, item_id long, score long, start long, end long")

    return reduce(DataFrame.union, map(search, _indexes(benchmark)))


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents``, with all their columns, without those that hold a benchmark passage."""

    def search(left: DataFrame, index: Broadcast) -> DataFrame:
        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(len(batch), bool)
                for first, data, bounds in tb.slices(batch.column("text")):
                    keep[[first + text for text, _ in index.value.matches(data, bounds)]] = False
                yield batch.filter(pa.array(keep))

        return left.mapInArrow(clean, left.schema)

    return reduce(search, _indexes(benchmark), documents)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, and where."""
    return benchmark_matches(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
