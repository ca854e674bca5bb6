"""Exact Jaccard self-join of documents over their sets of word 5-shingles.

Shingles are ordered from rare to frequent. Two sets with a similarity of at least ``t``
then share one of the first ``n - ceil(t n) + 1`` shingles of each, so only those
prefixes are shuffled. Pairs that meet in a shingle pass a length filter and a
positional filter; the remaining ones are verified once, behind a suffix filter.

Groups of near copies are not expanded into all pairs. The first rounds verify one
promising partner for each document, which links most of a group; the last round
verifies every remaining pair whose ends are still in different groups. No link between
groups is lost, so the components are those of the full join. Documents with equal sets
are one class and stand for one another.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custvalue.llm import textbytes as tb
from custvalue.llm.components import connected_components
from custvalue.sources.storage import materialize

#: Shingle frequencies are counted in a table of so many cells, whatever the corpus size.
CELLS = 1 << 20
_BLOCK = 1 << 12
#: Rounds in which each document tries one promising partner, at most.
FIRST_ROUNDS = 4
#: Bits of the table that tells which sets are needed.
FILTER_BITS = 1 << 23


def _cell(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(44)).astype(np.int64)


def _sets(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingles of every text."""
    for first, data, bounds in tb.slices(batch.column("text")):
        shingles, runs = tb.word_shingles(data, bounds)
        for i in range(len(bounds) - 1):
            own = np.sort(shingles[runs[i]:runs[i + 1]])
            yield first + i, own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own


def _combined(rows: DataFrame, kind: type, out: type, how: np.ufunc) -> Iterator[tuple[int, np.ndarray]]:
    """Blocks of a table of fixed size that each task filled for its own rows, combined on
    the executors; the driver gets one row for each block."""

    def combine(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                own = np.frombuffer(counts, kind).astype(out)
                total[block] = how(total[block], own) if block in total else own
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([c.tobytes() for c in total.values()], pa.binary())],
                                         names=["block", "counts"])

    for row in rows.repartition("block").mapInArrow(combine, "block int, counts binary").toLocalIterator():
        yield row["block"], np.frombuffer(row["counts"], out)


def shingle_classes(documents: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """``(doc_id, n_shingles, class_id)`` and the frequency of shingles by cell.

    ``class_id`` is the smallest id among documents with the same set. One pass over the
    texts yields both; the frequencies are added up block by block on the executors.
    """

    def scan(batches):
        cells = np.zeros(CELLS, np.uint32)
        for batch in batches:
            ids, sizes, digests = batch.column("doc_id"), [], []
            for _, own in _sets(batch):
                sizes.append(len(own))
                digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                np.add.at(cells, _cell(own), 1)
            nothing = pa.nulls(len(ids), pa.int32()), pa.nulls(len(ids), pa.binary())
            yield pa.RecordBatch.from_arrays([ids, pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), *nothing],
                                             names=["doc_id", "n_shingles", "digest", "block", "counts"])
        n = CELLS // _BLOCK
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.binary()), pa.array(range(n), pa.int32()),
             pa.array([c.astype(np.uint16).tobytes() for c in np.minimum(cells, 65_535).reshape(n, _BLOCK)], pa.binary())],
            names=["doc_id", "n_shingles", "digest", "block", "counts"])

    seen = materialize(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, n_shingles long, digest binary, block int, counts binary"), "shingle-sets")
    cells = np.zeros((CELLS // _BLOCK, _BLOCK), np.uint32)
    for block, counts in _combined(seen.where("block is not null").select("block", "counts"), np.uint16, np.uint32, np.add):
        cells[block] = counts
    sets = seen.where("block is null and doc_id is not null").select("doc_id", "n_shingles", "digest")
    first = sets.groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("class_id"))
    classes = sets.join(first, ["digest", "n_shingles"]).select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("class_id")).otherwise(F.col("doc_id")).alias("class_id"))
    return materialize(classes, "shingle-classes"), cells.ravel()


def _prefix_rows(documents: DataFrame, cells: np.ndarray, percent: int) -> DataFrame:
    """``(shingle, doc_id, n)``: the rare-first prefix of every set of ``n`` shingles."""
    shared = documents.sparkSession.sparkContext.broadcast(cells)

    def prefixes(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            parts, docs, sizes = [], [], []
            for row, own in _sets(batch):
                if n := len(own):
                    rare_first = np.argsort(shared.value[_cell(own)], kind="stable")
                    parts.append(own[rare_first[:n - -(-percent * n // 100) + 1]])
                    docs.append(ids[row])
                    sizes.append(n)
            if parts:
                lengths = np.array([len(p) for p in parts])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(parts).view(np.int64)), pa.array(np.repeat(np.array(docs, np.int64), lengths)),
                     pa.array(np.repeat(np.array(sizes, np.int32), lengths))], names=["shingle", "doc_id", "n"])

    return documents.mapInArrow(prefixes, "shingle long, doc_id long, n int")


def _similar_sizes(percent: int) -> str:
    """Length filter for two sets of ``n`` and ``n2`` shingles."""
    return f"least(n, n2) * 100 >= {percent} * greatest(n, n2)"


def _may_link(percent: int, common: str) -> str:
    """Positional filter for two documents with so many shingles in common among their
    prefixes. Of the one whose prefix ends first, all other common shingles are behind the
    prefix, so their number bounds the overlap."""
    behind = [f"({percent} * {n} + 99) div 100 - 1" for n in ("n", "n2")]
    return f"({common} + greatest({', '.join(behind)})) * {100 + percent} >= {percent} * (n + n2)"


def overlap_at_least(x: np.ndarray, y: np.ndarray, needed: int, depth: int = 2) -> bool:
    """Whether two sorted sets share ``needed`` values. The suffix filter comes first:
    both are split at the middle value of one, and the parts' sizes bound the overlap."""

    def bound(x: np.ndarray, y: np.ndarray, depth: int) -> int:
        if depth == 0 or not len(x) or not len(y):
            return min(len(x), len(y))
        half = len(y) // 2
        at = int(np.searchsorted(x, y[half]))
        return bound(x[:at], y[:half], depth - 1) + bound(x[at:], y[half:], depth - 1)

    if needed <= 0:
        return True
    if bound(x, y, depth) < needed:
        return False
    at = np.searchsorted(y, x)
    return int((y[np.minimum(at, len(y) - 1)] == x).sum()) >= needed


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sets reach the similarity."""

    def check(batches):
        for batch in batches:
            keep = [overlap_at_least(x := np.frombuffer(a.as_buffer(), np.uint64), y := np.frombuffer(b.as_buffer(), np.uint64),
                                     math.ceil(percent * (len(x) + len(y)) / (100 + percent)))
                    for a, b in zip(batch.column("set_a"), batch.column("set_b"), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b")), "b")
            .select("a", "b", "set_a", "set_b").mapInArrow(check, "a long, b long"))


def _sets_of(documents: DataFrame, pairs: DataFrame) -> DataFrame:
    """``(doc_id, shingles)`` of the documents in the pairs ``(a, b)``. Texts aren't shuffled: a bit table of
    fixed size tells, while they are read, which sets may be needed. Sets that it lets
    through needlessly fall away in later joins."""

    def cell(doc_ids: pa.Array) -> np.ndarray:
        return (tb.mix(doc_ids.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)) % np.uint64(FILTER_BITS)).astype(np.int64)

    def mark(batches):
        bits = np.zeros(FILTER_BITS, bool)
        for batch in batches:
            bits[cell(batch.column("doc_id"))] = True
        blocks = np.packbits(bits).reshape(-1, _BLOCK)
        some = np.flatnonzero(blocks.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array([blocks[k].tobytes() for k in some], pa.binary())],
                                         names=["block", "counts"])

    bits = np.zeros((FILTER_BITS // 8 // _BLOCK, _BLOCK), np.uint8)
    for block, found in _combined(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).mapInArrow(mark, "block int, counts binary"), np.uint8, np.uint8, np.bitwise_or):
        bits[block] = found
    needed = documents.sparkSession.sparkContext.broadcast(np.unpackbits(bits.ravel()).astype(bool))

    def sets(batches):
        for batch in batches:
            batch = batch.filter(pa.array(needed.value[cell(batch.column("doc_id"))]))
            made = [own.tobytes() for _, own in _sets(batch)]
            for k in range(0, len(made), 1000):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(k, 1000), pa.array(made[k:k + 1000], pa.binary())],
                                                 names=["doc_id", "shingles"])

    return materialize(documents.mapInArrow(sets, "doc_id long, shingles binary"), "candidate-sets")


def _open_rows(rows: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Rows of shingles that documents of several groups share, with each row's
    ``component``, the shingle's largest group ``main``, the document ``hub`` of that group
    with most shared shingles, and the shingle's number of rows ``met``."""
    own = F.col("doc_id")
    if groups is None:
        grouped = rows.withColumn("component", own)
    else:
        grouped = rows.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", own))
    sizes = grouped.groupBy("shingle", "component").agg(F.count("*").alias("size"), F.max(F.struct("shared", "doc_id", "n")).alias("hub"))
    main = (sizes.groupBy("shingle").agg(F.max(F.struct("size", "hub", "component")).alias("main"), F.count("*").alias("groups"), F.sum("size").alias("met"))
            .where("groups > 1").select("shingle", F.col("main.component").alias("main"), "main.hub", "met"))
    return grouped.join(main, "shingle")


def near_duplicate_groups(documents: DataFrame, percent: int = 75) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every document.

    Two documents are linked when ``100 * common >= percent * united`` over their distinct
    word 5-shingles; ``component_id`` is the smallest id that links lead to. Documents
    without words have ``n_shingles`` 0 and stand alone, as do NULL texts. Rows without
    ``doc_id`` are left out.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    classes, cells = shingle_classes(documents)
    heads = classes.where("doc_id = class_id and n_shingles > 0").select("doc_id")
    met = (_prefix_rows(documents, cells, percent).repartition("shingle").sortWithinPartitions("shingle")
           .mapInArrow(tb.repeated("shingle"), "shingle long, doc_id long, n int"))
    met = materialize(met.join(heads, "doc_id", "left_semi"), "prefix-shingles")
    rows = materialize(met.join(met.groupBy("doc_id").agg(F.count("*").alias("shared")), "doc_id"), "shared-shingles")

    # first rounds: documents outside a shingle's largest group try the document of that
    # group that shares most shingles, which is the original where there is one
    links = tried = groups = sets = None
    for _ in range(FIRST_ROUNDS):
        outside = _open_rows(rows, groups).where("component != main").withColumns({"doc_id2": F.col("hub.doc_id"), "n2": F.col("hub.n")})
        best = (outside.where(_similar_sizes(percent)).groupBy(F.col("doc_id").alias("a"), F.col("doc_id2").alias("b"), "n", "n2").count()
                .where(_may_link(percent, "2 * count"))  # a pair may have other shingles, too
                .groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b")))
        if sets is None:
            pairs = materialize(best, "first-pairs")
            sets = _sets_of(documents, pairs)
        else:
            known = sets.select("doc_id")
            pairs = materialize(best.join(known.withColumnRenamed("doc_id", "a"), "a", "left_semi")
                                .join(known.withColumnRenamed("doc_id", "b"), "b", "left_semi").select("a", "b"), "first-pairs")
        found = materialize(_verified(pairs, sets, percent), "first-links")
        links = found if links is None else links.union(found)
        tried = pairs if tried is None else tried.union(pairs)
        groups = materialize(connected_components(links), "first-groups")
        if found.count() * 20 < groups.count():
            break  # few documents still find a group this way

    # last round: all pairs that meet in shingles but are in different groups so far. Of the
    # shingles that both have, the rarest shows how many more there can be.
    rest = materialize(_open_rows(rows, groups), "open-shingles")
    own = Window.partitionBy("doc_id")
    ranked = rest.withColumn("left", F.count("*").over(own) - F.row_number().over(own.orderBy("met", "shingle")) + 1)
    # one end of such a pair is outside the shingle's largest group; where both are, the
    # pair is taken from the smaller id only
    outside = ranked.where("component != main").select("shingle", "doc_id", "n", "component", "left")
    other = ranked.select("shingle", *[F.col(c).alias(f"{c}2") for c in ("doc_id", "n", "component", "left")], (F.col("component") == F.col("main")).alias("in_main"))
    pairs = (outside.join(other, "shingle").where("component != component2 and (in_main or doc_id < doc_id2)").where(_similar_sizes(percent))
             .where(_may_link(percent, "least(left, left2)"))
             .select(F.greatest("doc_id", "doc_id2").alias("a"), F.least("doc_id", "doc_id2").alias("b")).distinct())
    done = tried.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs = materialize(pairs.join(done, ["a", "b"], "left_anti"), "last-pairs")
    joined = materialize(connected_components(links.union(_verified(pairs, _sets_of(documents, pairs), percent))), "groups")

    of_class = classes.join(joined.withColumnRenamed("node", "class_id"), "class_id", "left")
    return of_class.select("doc_id", "n_shingles", F.coalesce("component", "class_id").alias("component_id"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their word 5-shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
