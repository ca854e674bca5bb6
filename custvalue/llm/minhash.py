"""Near-duplicate documents by MinHash signatures.

Every set of word 4-shingles is reduced to ``BANDS * ROWS`` minima of universal hash
functions. Two sets agree in a minimum with a probability that equals their similarity,
so sets that agree in all minima of a band are candidates: of pairs with a similarity of
0.8, one in twenty million meets in no band. Candidates whose signatures agree in too few
minima are dropped; the others are confirmed on their full sets.

Groups of near copies are not expanded into pairs. Documents with equal sets are one
class. Then, in each of a few rounds, the documents of a bucket try one central document
of the bucket's largest group, and connected components unite what was found. Documents
of buckets that still hold several groups are compared with all others of them at the end,
so no link between groups is lost. Those pairs aren't listed either: linked sets share one
of the rarest fifth of their shingles, and the place of the first one bounds how much more
they can share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custvalue.llm import textbytes as tb
from custvalue.llm.components import connected_components
from custvalue.llm.idfilter import frequencies, needed_rows
from custvalue.llm.skew import split_join
from custvalue.sources.storage import materialize

BANDS = 32
ROWS = 4
#: Words of a shingle.
SIZE = 4
#: Rounds in which documents try central ones, at most.
ROUNDS = 4

_rng = np.random.default_rng(8191)
_FACTORS = _rng.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
_TERMS = _rng.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)


def signatures(shingles: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """One row of minima for each run of shingles; ``runs`` holds the bounds of the runs.

    Of each 32-bit minimum the lower half is kept. Empty runs have zeros.
    """
    out = np.zeros((len(runs) - 1, len(_FACTORS)), np.uint16)
    some = np.diff(runs) > 0
    if some.any():
        values, firsts = (shingles >> np.uint64(32)).astype(np.uint32), runs[:-1][some]
        for k, (factor, term) in enumerate(zip(_FACTORS, _TERMS, strict=True)):
            out[some, k] = np.minimum.reduceat(values * factor + term, firsts).astype(np.uint16)
    return out


def least_agreement(percent: int) -> int:
    """Minima in which two sets of this similarity agree but for one pair in a billion."""
    n, p = BANDS * ROWS, percent / 100
    return int(n * p - 6 * (n * p * (1 - p)) ** 0.5)


def _distinct(shingles: np.ndarray) -> np.ndarray:
    own = np.sort(shingles)
    return own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, digest and signature of every document's set."""
    for batch in batches:
        for first, data, bounds in tb.slices(batch.column("text")):
            shingles, runs = tb.word_shingles(data, bounds, SIZE)
            sets = [_distinct(shingles[a:b]) for a, b in zip(runs[:-1], runs[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                 pa.array([s.tobytes() for s in signatures(shingles, runs)], pa.binary())],
                names=["doc_id", "n_shingles", "digest", "signature"])


def _band_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(bucket, doc_id)``: a document's bucket in every band."""
    for batch in batches:
        if len(batch):
            bands = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint64).reshape(len(batch), BANDS)
            # a band's four minima fill 64 bits; its number tells equal values of bands apart
            keys = tb.mix(tb.mix(bands) + np.arange(BANDS, dtype=np.uint64))
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(np.repeat(ids, BANDS))], names=["bucket", "doc_id"])


def _beside(pairs: DataFrame, rows: DataFrame, column: str) -> DataFrame:
    """``pairs`` with both documents' value of ``column``."""
    of_a = rows.select(F.col("doc_id").alias("a"), F.col(column).alias("of_a"))
    of_b = rows.select(F.col("doc_id").alias("b"), F.col(column).alias("of_b"))
    return split_join(pairs, of_b, "b").join(of_a, "a")


def _alike(pairs: DataFrame, heads: DataFrame, least: int) -> DataFrame:
    """The pairs whose signatures agree in at least so many minima."""

    def check(batches):
        for batch in batches:
            if len(batch):
                x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(len(batch), -1) for c in ("of_a", "of_b"))
                yield batch.select(["a", "b"]).filter(pa.array((x == y).sum(axis=1) >= least))

    return _beside(pairs, heads, "signature").select("a", "b", "of_a", "of_b").mapInArrow(check, "a long, b long")


def _sets_of(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """``(doc_id, shingles)``: the full sets of the documents in ``ids`` and maybe others."""
    needed = needed_rows(ids)

    def sets(batches):
        for batch in batches:
            batch = batch.filter(needed(batch.column("doc_id")))
            for first, data, bounds in tb.slices(batch.column("text")):
                shingles, runs = tb.word_shingles(data, bounds, SIZE)
                made = [_distinct(shingles[a:b]).tobytes() for a, b in zip(runs[:-1], runs[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(made)), pa.array(made, pa.binary())], names=["doc_id", "shingles"])

    return documents.mapInArrow(sets, "doc_id long, shingles binary")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets reach the similarity."""

    def check(batches):
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("of_a"), batch.column("of_b"), strict=True):
                x, y = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                common = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return _beside(pairs, sets, "shingles").select("a", "b", "of_a", "of_b").mapInArrow(check, "a long, b long")


def _rest_pairs(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of documents of different groups that may reach the similarity.

    Shingles are ordered from rare to frequent. Behind the first one that two sets share,
    they have at most as many in common as the shorter rest holds; that excludes nearly
    all pairs of a large group's outsiders, whose own changes come first.
    """
    frequency = frequencies(sets.select("shingles"))

    def rarest(batches):
        for batch in batches:
            for doc_id, own in zip(batch.column("doc_id").to_pylist(), batch.column("shingles"), strict=True):
                own = np.frombuffer(own.as_buffer(), np.uint64)
                n = len(own)
                first = own[np.argsort(frequency(own), kind="stable")[:n - -(-percent * n // 100) + 1]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(first.view(np.int64)), pa.array(np.full(len(first), doc_id)), pa.array(np.full(len(first), n)), pa.array(n - np.arange(len(first)))],
                    names=["shingle", "doc_id", "n", "left"])

    rows = sets.mapInArrow(rarest, "shingle long, doc_id long, n long, left long")
    rows = materialize(rows.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")), "rare-shingles")
    main = (rows.groupBy("shingle", "component").count().groupBy("shingle")
            .agg(F.max(F.struct("count", "component")).alias("main"), F.count("*").alias("groups")).where("groups > 1").select("shingle", F.col("main.component").alias("main")))
    rows = materialize(rows.join(main, "shingle"), "open-shingles")
    # one end of a pair is outside the shingle's largest group; where both are, the pair is taken from the smaller id only
    other = rows.select("shingle", *[F.col(c).alias(f"{c}2") for c in ("doc_id", "n", "left", "component")], (F.col("component") == F.col("main")).alias("in_main"))
    return (rows.where("component != main").join(other, "shingle").where("component != component2 and (in_main or doc_id < doc_id2)")
            .where(f"least(left, left2) * {100 + percent} >= {percent} * (n + n2)")
            .select(F.greatest("doc_id", "doc_id2").alias("a"), F.least("doc_id", "doc_id2").alias("b")).distinct())


def _open_rows(buckets: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Rows of buckets that hold several groups, each with its group ``component``, the
    bucket's largest group ``main`` and that group's central document ``hub``."""
    own = F.col("doc_id")
    if groups is None:
        grouped = buckets.withColumn("component", own)
    else:
        grouped = buckets.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", own))
    sizes = grouped.groupBy("bucket", "component").agg(F.count("*").alias("size"), F.max(F.struct("met", "doc_id")).alias("hub"))
    main = (sizes.groupBy("bucket").agg(F.max(F.struct("size", "hub", "component")).alias("main"), F.count("*").alias("groups"))
            .where("groups > 1").select("bucket", F.col("main.component").alias("main"), F.col("main.hub.doc_id").alias("hub")))
    return grouped.join(main, "bucket")


def near_duplicate_groups(documents: DataFrame, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every document.

    Two documents are linked when ``100 * common >= percent * united`` over their distinct
    word 4-shingles (A-Z in lower case; of fewer words, the whole sequence).
    ``component_id`` is the smallest id that links lead to, and ``kept`` marks that
    document. NULL and empty texts and those without words have ``n_shingles`` 0 and stand
    alone. Rows without ``doc_id`` are left out; other columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    seen = materialize(documents.mapInArrow(_scan, "doc_id long, n_shingles long, digest binary, signature binary"), "signatures")
    filled = seen.where("n_shingles > 0")
    first = materialize(filled.groupBy("digest").agg(F.min("doc_id").alias("class_id")), "first-of-set")
    heads = materialize(filled.join(first.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi").select("doc_id", "signature"), "set-heads")

    met = (heads.mapInArrow(_band_rows, "bucket long, doc_id long").repartition("bucket").sortWithinPartitions("bucket")
           .mapInArrow(tb.repeated("bucket"), "bucket long, doc_id long"))
    met = materialize(met, "met-in-bands")
    buckets = materialize(met.join(met.groupBy("doc_id").agg(F.count("*").alias("met")), "doc_id"), "buckets")

    sets = materialize(_sets_of(documents, buckets.select("doc_id")), "candidate-sets")
    least = least_agreement(percent)
    links = groups = None
    for _ in range(ROUNDS):
        tries = _open_rows(buckets, groups).where("component != main").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")).distinct()
        alike = materialize(_alike(materialize(tries, "central-pairs"), heads, least), "alike-pairs")
        found = materialize(_confirmed(alike, sets, percent), "central-links")
        links = found if links is None else links.union(found)
        before, groups = groups, materialize(connected_components(links), "groups-so-far")
        if before is not None and found.count() * 20 < groups.count():
            break  # few documents still find a group this way

    apart = sets.join(_open_rows(buckets, groups).select("doc_id").distinct(), "doc_id", "left_semi")
    pairs = _rest_pairs(materialize(apart, "sets-apart"), groups, percent)
    links = links.union(_confirmed(materialize(_alike(materialize(pairs, "rest-pairs"), heads, least), "alike-pairs"), sets, percent))
    joined = materialize(connected_components(links), "groups")

    classes = split_join(filled.select("doc_id", "n_shingles", "digest"), first, "digest").select("doc_id", "n_shingles", "class_id")
    of_class = first.select("class_id").join(joined.withColumnRenamed("node", "class_id"), "class_id", "left")
    grouped = split_join(materialize(classes, "classes"), of_class, "class_id").select("doc_id", "n_shingles", F.coalesce("component", "class_id").alias("component_id"))
    alone = seen.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.union(alone).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def unique_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word 4-shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
