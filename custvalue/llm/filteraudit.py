"""How text filters interact: what each removes, alone and behind others.

Every filter stores the ids of the documents that fail it. The survivors of a sequence of
filters are the documents left by anti joins with the tables of its filters, in any
order, so 2^5 sets of filters stand for all prefixes of the 120 orders. Documents that
fail no filter survive every set and are only counted; a semi join leaves the others.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations
from math import factorial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custvalue.sources.storage import materialize

#: One letter each: too short, repetitive, many capitals, symbols, copy of another text.
FILTERS = "ABCDE"
_COUNTS = ("kept", "good", "toxic")
_NO_WORD = r"[\x20\x09-\x0D]+"


def failing_ids(documents: DataFrame) -> dict[str, DataFrame]:
    """For each filter, a stored table ``doc_id`` of the documents that fail it.

    A: under 50 words. B: under 65 % distinct words. C: over 5 % of the characters are
    A-Z. D: holds one of ``#$%&*|``. E: a document with a smaller id has the same text.
    A NULL text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, _NO_WORD), "")
    measured = documents.select("doc_id", text.alias("text"), F.md5(text).alias("digest"), words.alias("words")).select(
        "doc_id", "digest", F.size("words").alias("n"), F.size(F.array_distinct("words")).alias("n_distinct"),
        F.length("text").alias("chars"), F.length(F.regexp_replace("text", "[^A-Z]+", "")).alias("capitals"), F.col("text").rlike("[#$%&*|]").alias("symbols"))
    facts = materialize(measured.select(
        "doc_id", "digest", (F.col("n") < 50).alias("A"), (100 * F.col("n_distinct").cast("long") < 65 * F.col("n").cast("long")).alias("B"),
        (100 * F.col("capitals").cast("long") > 5 * F.col("chars").cast("long")).alias("C"), F.col("symbols").alias("D")), "filter-facts")
    firsts = facts.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    failing = {name: facts.where(name).select("doc_id") for name in "ABCD"}
    failing["E"] = facts.select("doc_id", "digest").join(firsts, ["doc_id", "digest"], "left_anti").select("doc_id")
    return {name: materialize(ids.distinct(), f"failing-{name}") for name, ids in failing.items()}


def _counts(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy("part", *keys).agg(F.count("*").alias("kept"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))


def survivors(members: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """``(part, chosen, kept, good, toxic)``: what every set of filters leaves of each part.

    ``chosen`` has one bit for each filter, the first filter's lowest. ``members`` are
    ``(doc_id, part, good, toxic)``, stored, with every id once.
    """
    any_failing = reduce(DataFrame.union, failing.values()).distinct()
    left = members.join(any_failing, "doc_id", "left_semi")
    left = left.withColumn("chosen", F.lit(0))
    for k, ids in enumerate(failing.values()):
        # each row goes on without the filter and with it; the join takes the latter's failures
        left = left.withColumn("with", F.explode(F.array(F.lit(False), F.lit(True))))
        gone = ids.withColumnRenamed("doc_id", "failing_id")
        left = left.join(gone, (F.col("doc_id") == F.col("failing_id")) & F.col("with"), "left_anti")
        left = left.withColumn("chosen", F.col("chosen") + F.when(F.col("with"), 1 << k).otherwise(0)).drop("with")
    sets = F.explode(F.sequence(F.lit(0), F.lit(2 ** len(failing) - 1))).alias("chosen")
    clean = _counts(members.join(any_failing, "doc_id", "left_anti")).select("part", sets, *_COUNTS)
    # every part has every set, also where nothing is left
    none = members.select("part").distinct().select("part", sets, *[F.lit(0).cast("long").alias(c) for c in _COUNTS])
    counted = _counts(left, "chosen").union(clean).union(none)
    return counted.groupBy("part", "chosen").agg(*[F.sum(c).alias(c) for c in _COUNTS])


def audit(documents: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """What each step of every order of the filters does to each part of the documents.

    ``(part, filter_order, step, kept, removed, redundant, unique_fails, good_lost,
    toxic_lost, shapley)``. A part is a value of the column ``part``, NULL and empty being
    one. ``removed`` counts what this step removes, ``redundant`` what fails its filter but
    was removed before, ``unique_fails`` what fails no other filter, ``good_lost`` and
    ``toxic_lost`` the removed documents labelled so; ``shapley`` adds up the filter's
    removals over all orders. Rows that repeat a ``doc_id`` are one document, which fails
    what any of them fails and belongs to the smallest of their parts. Rows without
    ``doc_id`` are left out. Without documents there are no rows.
    """
    documents = documents.where("doc_id is not null").select("doc_id", "text", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"))
    failing = failing_ids(documents)
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    members = materialize(documents.groupBy("doc_id").agg(F.min("part").alias("part")).join(marks, "doc_id", "left")
                          .fillna(0, ["good", "toxic"]), "audited-documents")
    left = materialize(survivors(members, failing), "survivors")

    # one row for each filter and set of filters before it
    before, after = left.alias("before"), left.alias("after")
    steps, orders, everything = [], [], 2 ** len(FILTERS) - 1
    for chosen in range(everything):
        for k in range(len(FILTERS)):
            if not chosen >> k & 1:
                size = chosen.bit_count()
                steps.append((chosen, k, chosen | 1 << k, factorial(size) * factorial(len(FILTERS) - 1 - size)))
    for order in permutations(range(len(FILTERS))):
        for step, k in enumerate(order):
            orders.append(("".join(FILTERS[j] for j in order), step + 1, k, sum(1 << j for j in order[:step])))
    spark = documents.sparkSession
    step_rows = F.broadcast(spark.createDataFrame(steps, "chosen int, filter int, then int, weight long"))
    effects = (before.join(step_rows, "chosen").join(after, (F.col("before.part") == F.col("after.part")) & (F.col("then") == F.col("after.chosen")))
               .select("before.part", F.col("before.chosen").alias("chosen"), "then", "filter", "weight", F.col("after.kept").alias("kept"),
                       (F.col("before.kept") - F.col("after.kept")).alias("removed"), (F.col("before.good") - F.col("after.good")).alias("good_lost"),
                       (F.col("before.toxic") - F.col("after.toxic")).alias("toxic_lost")))
    of_filter = effects.groupBy("part", "filter").agg(
        F.sum(F.col("removed") * F.col("weight")).alias("shapley"), F.max(F.when(F.col("chosen") == 0, F.col("removed"))).alias("failing"),
        # behind all other filters, only what fails none of them is left to remove
        F.max(F.when(F.col("then") == everything, F.col("removed"))).alias("unique_fails"))
    order_rows = F.broadcast(spark.createDataFrame(orders, "filter_order string, step int, filter int, chosen int"))
    return (effects.join(of_filter, ["part", "filter"]).join(order_rows, ["filter", "chosen"])
            .select("part", "filter_order", "step", "kept", "removed", (F.col("failing") - F.col("removed")).alias("redundant"),
                    "unique_fails", "good_lost", "toxic_lost", "shapley"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five text filters' interaction for every source, in all 120 orders."""
    return audit(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/labels.parquet"))
