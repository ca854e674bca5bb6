"""Nearest neighbours by multi-index hashing of learned binary codes.

A vector is turned by learned rotations so that the signs of its components keep as much
of its direction as possible; the signs form its code. Codes are cut into 16-bit
substrings, each with its own index. Two codes within Hamming radius ``r`` have a
substring within ``r // parts`` of each other, so probing each index with that smaller
radius finds every code within ``r``. The codes found are ranked by the distance of the
original vectors.

Index rows and queries are both cut into blocks of bounded size, and every block of
queries meets every block of the index once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SUBSTRING = 16
_ONES = np.array([bin(i).count("1") for i in range(1 << SUBSTRING)], np.uint8)


@dataclass
class BinaryCodes:
    """Learned rotations and the radius that holds a vector's near neighbours."""

    mean: np.ndarray
    rotations: np.ndarray  # dimensions x bits
    radius: int = 0

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Codes as 16-bit substrings, one row for each vector."""
        bits = (vectors - self.mean) @ self.rotations > 0
        return np.packbits(bits, axis=1).view(np.uint16)

    @classmethod
    def fit(cls, sample: np.ndarray, bits: int, neighbours: int, share: float = 0.99, steps: int = 30, seed: int = 11) -> BinaryCodes:
        """Rotations by alternating codes and best rotation (iterative quantisation); the
        radius holds ``share`` of the sample's own near neighbours."""
        rng = np.random.default_rng(seed)
        mean, d = sample.mean(axis=0), sample.shape[1]
        centred = sample - mean
        turns = []
        for _ in range(-(-bits // d)):
            turn = np.linalg.qr(rng.normal(size=(d, d)))[0]
            for _ in range(steps):
                u, _, v = np.linalg.svd(np.where(centred @ turn > 0, 1.0, -1.0).T @ centred)
                turn = (u @ v).T
            turns.append(turn)
        codes = cls(mean, np.concatenate(turns, axis=1)[:, :bits])
        asked = rng.choice(len(sample), min(len(sample), 500), replace=False)
        own = codes.of(sample)
        distance = ((sample[asked, None] - sample[None, :2_000]) ** 2).sum(-1) if len(sample) <= 2_000 else (
            (sample[asked] ** 2).sum(1)[:, None] + (sample ** 2).sum(1) - 2 * sample[asked] @ sample.T)
        distance[np.arange(len(asked)), asked] = np.inf
        near = np.argpartition(distance, min(neighbours, len(sample) - 1) - 1, axis=1)[:, :neighbours]
        apart = _ONES[own[asked][:, None] ^ own[near]].sum(axis=2, dtype=np.int64)
        codes.radius = int(np.quantile(apart, share))
        return codes


class SubstringIndex:
    """An index of each substring of a block of codes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.tables = []
        for k in range(codes.shape[1]):
            order = np.argsort(codes[:, k], kind="stable")
            values, firsts = np.unique(codes[order, k], return_index=True)
            self.tables.append((values, firsts, np.append(firsts[1:], len(order)), order))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows whose code is within the Hamming radius."""
        parts = len(self.tables)
        found = np.zeros(len(self.codes), bool)
        for k, (values, firsts, ends, order) in enumerate(self.tables):
            # if all of the first substrings are beyond this, the others sum up to less
            reach = radius // parts - (k > radius % parts)
            if reach < 0:
                continue
            hit = np.flatnonzero(_ONES[values ^ code[k]] <= reach)
            sizes = ends[hit] - firsts[hit]
            found[order[np.repeat(firsts[hit] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]] = True
        rows = np.flatnonzero(found)
        return rows[_ONES[self.codes[rows] ^ code].sum(axis=1, dtype=np.int64) <= radius]


def usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, v)`` with vectors as doubles; without NULL, empty and zero vectors and
    those with a NULL or non-finite component."""
    v = F.transform("embedding", lambda x: x.cast("double"))
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), v.alias("v"))
            .where("vec_id is not null and size(v) > 0")
            .where(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)))


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 10, bits: int = 256, sample_rows: int = 20_000,
            query_block: int = 1_024, index_block: int = 16_384) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest vectors of each query by
    Euclidean distance, ties to the smaller id, the query's own id left out.

    Codes are learned on at most ``sample_rows`` vectors, those with the smallest hash of
    their id. A query with fewer than ``k`` codes in the radius is compared with all
    vectors of the block, so it gets ``k`` neighbours if there are so many. Vectors of
    other lengths than the first are left out.
    """
    spark: SparkSession = vectors.sparkSession
    vectors, queries = usable(vectors), usable(queries)
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).collect()
    schema = "query_id long, vec_id long, score double"
    width = len(rows[0]["v"]) if rows else 0
    sample = np.array([r["v"] for r in rows if len(r["v"]) == width])
    codes = spark.sparkContext.broadcast(BinaryCodes.fit(sample, bits, k) if len(sample) > k else None)
    blocks = {name: 1 + df.where(F.size("v") == width).count() // size for name, df, size in (("q", queries, query_block), ("i", vectors, index_block))}

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        return (df.where(F.size("v") == width).withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks[own])).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(blocks[other] - 1)))))

    def search(asked: pa.Table, index: pa.Table) -> pa.Table:
        ids, query_ids = index.column("vec_id").to_numpy(), asked.column("vec_id").to_numpy()
        if not len(ids) or not len(query_ids):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        floats, wanted = (np.array(t.column("v").combine_chunks().flatten()).reshape(-1, width) for t in (index, asked))
        table = SubstringIndex(codes.value.of(floats)) if codes.value else None
        out = []
        for i, own in enumerate(codes.value.of(wanted) if table else wanted):
            near = table.within(own, codes.value.radius) if table else np.arange(len(ids))
            if len(near) <= k:
                near = np.arange(len(ids))
            near = near[ids[near] != query_ids[i]]
            score = np.sqrt(((floats[near] - wanted[i]) ** 2).sum(axis=1))
            first = np.lexsort((ids[near], score))[:k]
            out.append((np.full(len(first), query_ids[i]), ids[near[first]], score[first]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out, strict=True)), strict=True)))

    found = (dealt(queries, "q", "i").groupBy("q", "i").cogroup(dealt(vectors, "i", "q").groupBy("q", "i")).applyInArrow(search, schema))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth vector."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding")
    return nearest(vectors.where("vec_id % 100 = 0"), vectors)
