"""Joins whose key may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than this share of the rows is split; at most ``1 / SHARE`` keys are.
SHARE = 1 / 500
PARTS = 64


def split_join(rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` to ``lookup``, which has each ``key`` once.

    Rows of a frequent key are dealt over ``PARTS`` tasks, each with a copy of the key's
    row of ``lookup``. The list of frequent keys is short whatever the data, as each holds
    its share of the rows. ``rows`` is read twice, so it should be a stored table.
    """
    spark = rows.sparkSession
    counts = rows.groupBy(key).agg(F.count("*").alias("rows_of_key"))
    least = max(rows.count() * SHARE, PARTS)
    frequent = counts.where((F.col("rows_of_key") > least) & F.col(key).isNotNull()).select(key).collect()
    if not frequent:
        return rows.join(lookup, key, how)
    keys = F.broadcast(spark.createDataFrame(frequent, rows.select(key).schema).withColumn("split_key", F.lit(PARTS)))
    parts = F.coalesce("split_key", F.lit(1))
    dealt = (rows.join(keys, key, "left").withColumn("part", F.pmod(F.xxhash64(*rows.columns), parts).cast("int")).drop("split_key"))
    copies = (lookup.join(keys, key, "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("split_key"))
    return dealt.join(copies, [key, "part"], how).drop("part")
