"""Merkle audit of web archives: find damaged records by comparing two replicas.

Every record's bytes are hashed. The hashes of an ordered range of offsets are hashed
into a node, the nodes of a range of ranges into the next one, up to one root for each
archive file. Replicas with equal roots are equal; where roots differ, the audit goes
down, level by level, only into ranges whose hashes differ, to the records themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custvalue.sources.storage import materialize

#: Bytes of an archive that a node of the lowest level covers, and nodes below each node.
RANGE_BYTES = 1 << 18
FANOUT = 8
RECORDS_PER_FILE = 512


def archive_records(pages: DataFrame) -> DataFrame:
    """``(archive, offset, length, page_id, digest)`` of the WARC records of web pages.

    A record is a response header and the page's bytes; ``RECORDS_PER_FILE`` consecutive
    page numbers share a file, where records follow each other by page number. A NULL page
    is a record without content. Page contents aren't shuffled, only their hashes.
    """
    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")),
                    F.lit("\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n")).cast("binary")
    record = F.concat(head, body, F.lit("\r\n\r\n").cast("binary"))
    order = Window.partitionBy("archive").orderBy("page_id", "digest")
    return (pages.select(F.floor(F.col("page_id") / RECORDS_PER_FILE).alias("archive"), "page_id", F.octet_length(record).cast("long").alias("length"),
                         F.sha2(record, 256).alias("digest"))
            .withColumn("offset", F.sum("length").over(order) - F.col("length"))
            .select("archive", "offset", "length", "page_id", "digest"))


def _nodes(rows: DataFrame, covers: int) -> DataFrame:
    """One node for the rows of each range; their offsets are part of what is hashed."""
    own = F.array_sort(F.collect_list(F.struct("offset", "digest")))
    return (rows.groupBy("archive", (F.floor(F.col("offset") / covers) * covers).alias("start"))
            .agg(F.sha2(F.array_join(F.transform(own, lambda r: F.concat_ws(" ", r["offset"].cast("string"), r["digest"])), "\n"), 256).alias("digest"))
            .select("archive", F.col("start").alias("offset"), "digest"))


def levels_for(*records: DataFrame) -> int:
    """Levels that give every archive one root."""
    longest = max(r.agg(F.max("offset")).first()[0] or 0 for r in records)
    levels = 1
    while RANGE_BYTES * FANOUT ** (levels - 1) <= longest:
        levels += 1
    return levels


def hash_tree(records: DataFrame, levels: int) -> DataFrame:
    """``(level, archive, offset, digest)``: the nodes from level 1 up to the roots."""
    nodes = _nodes(records, RANGE_BYTES).withColumn("level", F.lit(1))
    out = nodes
    for level in range(2, levels + 1):
        nodes = _nodes(nodes, RANGE_BYTES * FANOUT ** (level - 1)).withColumn("level", F.lit(level))
        out = out.unionByName(nodes)
    return materialize(out.select("level", "archive", "offset", "digest"), "hash-tree")


def audit(first: DataFrame, second: DataFrame) -> DataFrame:
    """``(archive, offset, other_offset, page_id, length, other_length, problem)`` for every
    record that differs between two replicas, given by ``archive_records``.

    ``problem`` is ``changed``, ``missing`` (in the second replica), ``extra``, or ``shifted``
    for a sound record that stands at another offset, as all do behind a record that is
    missing, extra or of another length. Equal replicas, also empty ones, give no rows.
    """
    first, second = materialize(first, "replica"), materialize(second, "replica")
    levels = levels_for(first, second)
    trees = [hash_tree(r, levels) for r in (first, second)]
    key = ["archive", "offset"]
    differing = None
    for level in range(levels, 0, -1):
        sides = [t.where(F.col("level") == level).select(*key, "digest") for t in trees]
        if differing is not None:
            sides = [_within(s, differing, RANGE_BYTES * FANOUT ** level) for s in sides]
        a, b = (s.withColumnRenamed("digest", f"digest_{n}") for n, s in enumerate(sides))
        differing = a.join(b, key, "full").where(~F.col("digest_0").eqNullSafe(F.col("digest_1")))
    return _matched(*(_within(r, differing, RANGE_BYTES) for r in (first, second)))


def _within(rows: DataFrame, differing: DataFrame, covers: int) -> DataFrame:
    """Rows in the differing ranges, each of which covers so many bytes."""
    above = differing.select("archive", F.col("offset").alias("start"))
    return rows.withColumn("start", F.floor(F.col("offset") / covers) * covers).join(above, ["archive", "start"], "left_semi").drop("start")


def _matched(first: DataFrame, second: DataFrame) -> DataFrame:
    """Records of both sides that differ, matched by page and digest, then by page alone.

    Copies of a page with equal bytes are matched in their order. A record may have moved
    to another range; that range differs too, so both of its places are here.
    """
    def joined(a, b, keys):
        # NULL pages are matched with each other
        order = Window.partitionBy(*keys).orderBy("offset")
        a, b = (r.withColumn("copy", F.row_number().over(order)).select(*[F.col(c).alias(f"{c}_{n}") for c in (*r.columns, "copy")]) for n, r in enumerate((a, b)))
        same = [F.col(f"{k}_0").eqNullSafe(F.col(f"{k}_1")) for k in (*keys, "copy")]
        return a.join(b, same, "full").select(*[F.coalesce(f"{k}_0", f"{k}_1").alias(k) for k in keys], "offset_0", "offset_1", "length_0", "length_1")

    equal = materialize(joined(first, second, ["archive", "page_id", "digest"]), "matched-records")
    alone = [equal.where(F.col(f"offset_{1 - n}").isNull()).select("archive", "page_id", "digest", F.col(f"offset_{n}").alias("offset"), F.col(f"length_{n}").alias("length"))
             for n in (0, 1)]
    columns = ["archive", F.coalesce("offset_0", "offset_1").alias("offset"), F.col("offset_1").alias("other_offset"), "page_id",
               F.col("length_0").alias("length"), F.col("length_1").alias("other_length")]
    damaged = joined(*alone, ["archive", "page_id"]).select(
        *columns, F.when(F.col("offset_1").isNull(), "missing").when(F.col("offset_0").isNull(), "extra").otherwise("changed").alias("problem"))
    return damaged.unionByName(equal.where("offset_0 != offset_1").select(*columns, F.lit("shifted").alias("problem")))
