"""Pack token sequences of any length into as few training sequences as possible.

The packing depends on piece lengths alone, and there are at most ``capacity`` of them,
so the driver solves it on the histogram: a configuration linear program whose columns
are ways to fill one sequence. Multiplicative weights raise the price of lengths that lag
behind, a knapsack by dynamic programming finds the filling of highest price, and the
solution is rounded down. What rounding leaves is packed by the same program again, and
the last pieces one sequence at a time. Spark then deals every piece its place by its
rank among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custvalue.llm import textbytes as tb
from custvalue.llm.tokens import WordTokenizer
from custvalue.sources.storage import materialize

CAPACITY = 2048
#: Ranks of one length are counted in so many parts, so that a frequent length is spread.
PARTS = 256


def best_filling(prices: np.ndarray, counts: np.ndarray, capacity: int) -> dict[int, int]:
    """The filling of highest total price: how many pieces of each length, at most
    ``counts`` of it and ``capacity`` tokens together."""
    value = np.zeros(capacity + 1)
    steps = []
    for length in np.flatnonzero(counts)[::-1].tolist():
        left, size = min(int(counts[length]), capacity // length), 1
        while left > 0:
            size = min(size, left)
            weight = length * size
            with_it = value[:-weight] + prices[length] * size
            taken = with_it > value[weight:]
            value[weight:] = np.where(taken, with_it, value[weight:])
            steps.append((length, size, weight, taken))
            left, size = left - size, size * 2
    room, out = int(value.argmax()), {}
    for length, size, weight, taken in reversed(steps):
        if room >= weight and taken[room - weight]:
            out[length] = out.get(length, 0) + size
            room -= weight
    return out


def fullest_filling(counts: np.ndarray, capacity: int) -> dict[int, int]:
    """The filling with most tokens: the same knapsack with every token at one price, so a
    bit for each reachable sum is enough."""
    sums, steps = 1, []
    keep = (1 << (capacity + 1)) - 1
    for length in np.flatnonzero(counts[:capacity + 1])[::-1].tolist():
        left, size = min(int(counts[length]), capacity // length), 1
        while left > 0:
            size = min(size, left)
            steps.append((length, size, sums))
            sums |= (sums << (length * size)) & keep
            left, size = left - size, size * 2
        if sums >> capacity:
            break
    room, out = sums.bit_length() - 1, {}
    for length, size, before in reversed(steps):
        if not before >> room & 1:
            out[length] = out.get(length, 0) + size
            room -= length * size
    return out


def fractional_fillings(counts: np.ndarray, capacity: int, rounds: int = 60, rate: float = 3.0) -> list[tuple[dict[int, int], float]]:
    """Approximate solution of the linear program: fillings and how often to use each."""
    lengths = np.arange(len(counts))
    packed = np.zeros(len(counts))
    some = counts > 0
    total = float((counts * lengths).sum())
    out, progress = [], 0.0
    for _ in range(rounds):
        lag = np.where(some, progress - packed / np.maximum(counts, 1), 0)
        # long pieces are hard to place late, so they cost a little more
        prices = np.where(some, lengths * (1 + 0.05 * lengths / capacity) * np.exp(rate * lag), 0)
        open_now = np.where(packed < counts, np.ceil(counts - packed), 0).astype(np.int64)
        if not open_now.any():
            break
        filling = best_filling(prices, open_now, capacity)
        times = min((counts[k] - packed[k]) / n for k, n in filling.items())
        times = max(min(times, max(total / capacity / rounds * 4, 1.0)), 0.0)
        for k, n in filling.items():
            packed[k] += n * times
        out.append((filling, times))
        progress = float((packed * lengths).sum()) / total
    return out


def solve(counts: np.ndarray, capacity: int = CAPACITY) -> list[tuple[dict[int, int], int]]:
    """``(filling, times)``: fillings that hold every piece of the histogram
    (``counts[k]`` pieces of length ``k``) exactly once."""
    left = counts.astype(np.int64).copy()
    plan: list[tuple[dict[int, int], int]] = []

    def use(filling: dict[int, int], times: int) -> None:
        for k, n in filling.items():
            left[k] -= n * times
        plan.append((filling, times))

    if left[capacity]:
        use({capacity: 1}, int(left[capacity]))
    while left.sum() > 2000:
        before = left.sum()
        for filling, times in fractional_fillings(left, capacity):
            whole = min(int(times + 1e-9), *(int(left[k] // n) for k, n in filling.items()))
            if whole:
                use(filling, whole)
        if left.sum() > 0.8 * before:
            break
    while left.any():
        # the longest piece goes first, with the filling that leaves the least room beside it
        longest = int(np.flatnonzero(left)[-1])
        left[longest] -= 1
        beside = fullest_filling(left, capacity - longest)
        left[longest] += 1
        filling = dict(beside)
        filling[longest] = filling.get(longest, 0) + 1
        use(filling, min(int(left[k] // n) for k, n in filling.items()))
    return plan


class Places:
    """Sequence and offset for the ``rank``-th piece of a length."""

    def __init__(self, plan: list[tuple[dict[int, int], int]]):
        rows, used, base = [], {}, 0
        for filling, times in plan:
            offset = 0
            for length, n in sorted(filling.items(), reverse=True):
                rows.append((length, used.get(length, 0), base, times, offset))
                used[length] = used.get(length, 0) + n * times
                offset += n * length
            base += times
        self.sequences = base
        self.length, self.rank, self.base, self.times, self.offset = np.array(sorted(rows), np.int64).reshape(-1, 5).T
        self._key = (self.length << 44) + self.rank

    def of(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row = np.searchsorted(self._key, (length << 44) + rank, "right") - 1
        own = rank - self.rank[row]
        return self.base[row] + own % self.times[row], self.offset[row] + own // self.times[row] * length


def token_pieces(documents: DataFrame, tokenizer: str | Path, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: every document's ids, ``end_id``
    behind them, in one piece or, beyond ``capacity``, in full pieces behind a first one
    that takes the rest. NULL and empty texts are the end id alone."""
    path = str(tokenizer)

    def encode(batches):
        words = WordTokenizer(path)
        for batch in batches:
            doc_ids, out = batch.column("doc_id").to_pylist(), []
            for first, data, bounds in tb.slices(batch.column("text")):
                for i, ids in enumerate(words.encode(data, bounds)):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                    out += [(doc_ids[first + i], k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)],
                                                 names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(encode, "doc_id long, piece long, start long, length long, ids_crc32 long"))


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``. ``length`` is from 1 to
    ``capacity``; ``doc_id`` and ``piece`` tell pieces apart, and rows that repeat both
    get places of their own."""
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(PARTS)).cast("int")
    pieces = materialize(pieces.withColumn("part", part), "token-pieces")
    sizes = pieces.groupBy("length", "part").count()
    histogram = np.zeros(capacity + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect():
        histogram[row["length"]] = row["n"]
    places = pieces.sparkSession.sparkContext.broadcast(Places(solve(histogram, capacity)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    order = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    ranked = pieces.withColumn("rank", F.row_number().over(order) - 1).join(firsts, ["length", "part"])

    def place(batches):
        for batch in batches:
            sequence, offset = places.value.of(batch.column("length").to_numpy(), batch.column("rank").to_numpy() + batch.column("first").to_numpy())
            kept = batch.select(["doc_id", "piece", "start", "length", "ids_crc32"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(sequence), pa.array(offset)], names=[*kept.schema.names, "sequence_id", "offset"])

    return (ranked.select("doc_id", "piece", "start", "length", "ids_crc32", F.col("rank").cast("long").alias("rank"), "first")
            .mapInArrow(place, "doc_id long, piece long, start long, length long, ids_crc32 long, sequence_id long, offset long")
            .withColumn("piece", F.col("piece").cast("int")))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token sequences of at most 2048 ids, packed."""
    tokenizer = Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"
    return pack(token_pieces(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer))
