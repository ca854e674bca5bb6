"""Keeping a stored attribute table current without building it anew.

Between two runs most customers do nothing. ``refresh_customer_attributes`` rebuilds only
those with new rows and moves the others' recency on; ``publish_attribute_changes`` tells
other systems which values differ since the table was last stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from custvalue.operators import attributes as A
from custvalue.plans.attributes import DEFAULT_AS_OF, customer_attributes, source, spine
from custvalue.sources.storage import materialize, new_location, read_snapshot, write_snapshot
from custvalue.sources.tables import EVENT_TABLES, KEY, read_table

DAY = 86_400
#: Columns that count days up to the table's own time, and so change for everyone.
RECENCY_COLUMNS = [c for c in A.ATTRIBUTE_COLUMNS if c.startswith("days_since_")]


def known_before(time: int) -> dict[str, str]:
    """Filters, for ``customer_attributes``, of the rows that had arrived before ``time``
    (epoch seconds)."""
    arrived = f"ingest_time < timestamp_seconds({int(time)})"
    return {"profiles": f"updated_time < {int(time)}"} | {name: arrived for name in EVENT_TABLES}


def touched_customers(spark: SparkSession, tables_dir: str, since: int) -> DataFrame:
    """Profiled customers with an event row that arrived at or after ``since``, whenever it
    happened, and those without a profile row before. Rows without an arrival time count
    as new, since no earlier table holds them."""
    before = known_before(since)

    def new(name: str) -> Column:
        return ~F.coalesce(F.expr(before[name]), F.lit(False))

    everyone = spine(spark, tables_dir)
    active = [read_table(spark, tables_dir, name).where(new(name)).select(KEY) for name in EVENT_TABLES]
    ids = active[0].union(active[1]).union(active[2]).distinct()
    newcomers = everyone.join(spine(spark, tables_dir, before["profiles"]), KEY, "left_anti")
    return everyone.join(ids, KEY, "left_semi").union(newcomers).distinct()


def refreshed_attributes(spark: SparkSession, tables_dir: str, stored: DataFrame, since: int,
                         as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """The attribute table for ``as_of`` and ``rebuilt``, from a table ``stored`` at
    ``since`` with the rows known then.

    Event rows are joined to the touched customers before anything is aggregated, so the
    shuffles carry those customers' rows only. Everyone else keeps the stored values, with
    as many days more since the last event as have passed; that is exact for whole days
    only, so other distances between ``since`` and ``as_of`` are refused."""
    days, rest = divmod(as_of - since, DAY)
    if rest:
        raise ValueError(f"{since} and {as_of} are not whole days apart")
    touched = materialize(touched_customers(spark, tables_dir, since), "touched_customers")

    def rows(name: str) -> DataFrame:
        return source(spark, tables_dir, name).join(touched, KEY, "left_semi")

    rebuilt = A.customer_attributes(touched, [
        A.order_attributes(rows("order_events"), as_of),
        A.pageview_attributes(rows("pageviews"), as_of),
        A.email_attributes(rows("email_events"), as_of),
    ])
    kept = stored.join(touched, KEY, "left_anti").withColumns({c: F.col(c) + F.lit(days) for c in RECENCY_COLUMNS})
    return (rebuilt.withColumn("rebuilt", F.lit(True))
            .unionByName(kept.select(KEY, *A.ATTRIBUTE_COLUMNS).withColumn("rebuilt", F.lit(False))))


def attribute_changes(old: DataFrame, new: DataFrame, key: str = KEY) -> DataFrame:
    """One row per customer and column whose value differs between two attribute tables.

    Numbers are in ``old_number`` and ``new_number``, texts in ``old_text`` and
    ``new_text``. NULL equals NULL and NaN equals NaN. A customer whom one of the tables
    lacks has NULL for all of its values there, the key included."""
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.col(key).alias(f"_{name}_key"), F.struct(*new.columns).alias(name))

    def value(side: str, column: str, text: bool) -> Column:
        return F.col(f"{side}.{column}") if text else F.col(f"{side}.{column}").cast("double")

    nothing = {True: F.lit(None).cast("string"), False: F.lit(None).cast("double")}
    entries = []
    for field in new.schema:
        text = isinstance(field.dataType, StringType)
        columns = [F.lit(field.name).alias("column_name")]
        for kind, is_text in (("number", False), ("text", True)):
            columns += [(value(s, field.name, text) if text == is_text else nothing[is_text]).alias(f"{s}_{kind}")
                        for s in ("old", "new")]
        differs = ~F.col(f"old.{field.name}").eqNullSafe(F.col(f"new.{field.name}"))
        entries.append(F.when(differs, F.struct(*columns)))
    pairs = side(old, "old").join(side(new, "new"), F.col("_old_key") == F.col("_new_key"), "full")
    return (pairs.select(F.coalesce("_new_key", "_old_key").alias(key), F.explode(F.array(*entries)).alias("_change"))
            .where(F.col("_change").isNotNull()).select(key, "_change.*"))


def refresh_customer_attributes(spark: SparkSession, tables_dir: str, dest: str, since: int,
                                as_of: int = DEFAULT_AS_OF, audit: bool = False) -> DataFrame:
    """Bring the attribute table at ``dest``, last stored at ``since``, up to ``as_of`` and
    replace it as one snapshot; gives the new table with ``rebuilt``.

    With ``audit`` the result is also compared with a full rebuild, and every value that
    differs is stored under ``dest``/differences before the table is replaced."""
    fresh = materialize(refreshed_attributes(spark, tables_dir, read_snapshot(spark, dest), since, as_of), "refreshed_attributes")
    table = fresh.drop("rebuilt")
    if audit:
        # stored first, so that no task holds the rows of the rebuild and of the comparison at once
        rebuilt = materialize(customer_attributes(spark, tables_dir, as_of), "full_rebuild")
        write_snapshot(attribute_changes(table, rebuilt), f"{dest}/differences")
    write_snapshot(table, dest)
    return fresh


def publish_attribute_changes(spark: SparkSession, tables_dir: str, dest: str, feed: str | None = None,
                              as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Build the attribute table for ``as_of``, write what differs from the one stored at
    ``dest`` to ``feed``, and only then replace the stored one; gives the feed. A run that
    fails before its end is repeated with the same feed."""
    feed = feed or new_location(spark, "attribute_changes")
    current = materialize(customer_attributes(spark, tables_dir, as_of), "attributes")
    write_snapshot(attribute_changes(read_snapshot(spark, dest), current), feed)
    write_snapshot(current, dest)
    return read_snapshot(spark, feed)
