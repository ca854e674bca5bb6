"""Per-customer and global rankings: most frequent value, latest value, values at the
latest time, and top-k vocabularies.

Rankings never sort raw event rows per customer. Rows are first reduced to one row
per ``(key, value)`` with a count and the newest time; this shuffle spreads a hot
customer over many tasks because the value is part of the key, and map-side partial
aggregation shrinks it before it leaves the executor. Only the reduced table is then
grouped by customer. Tie rules are expressed as ``min``/``max`` over structs, which
are ordinary partial aggregates rather than windows over whole customers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custvalue.functions.columns import col_of


def value_frequencies(df: DataFrame, key: str, value: str | Column, time_col: str | None = "tstamp") -> DataFrame:
    """One row per ``(key, value)``, NULL value included: ``n`` rows and newest ``tmax``."""
    aggs = [F.count(F.lit(1)).alias("n")]
    if time_col is not None:
        aggs.append(F.max(time_col).alias("tmax"))
    return df.groupBy(F.col(key), col_of(value).alias("value")).agg(*aggs)


def mode_struct(value: str | Column = "value", n: str | Column = "n") -> Column:
    """Ordering struct whose minimum is the most frequent value; ties go to the
    smallest value in binary order and NULL loses every tie."""
    value, n = col_of(value), col_of(n)
    return F.struct((-n).alias("neg_n"), value.isNull().alias("is_null"), value.alias("value"))


def latest_struct(time: str | Column, value: str | Column, qualifies: Column | None = None) -> Column:
    """Ordering struct whose maximum is the newest qualifying row; time ties go to the
    largest non-NULL value. NULL (so ignored by ``max_by``) for rows that do not
    qualify or have no time."""
    time, value = col_of(time), col_of(value)
    keep = time.isNotNull() if qualifies is None else (time.isNotNull() & qualifies)
    return F.when(keep, F.struct(time.alias("t"), value.isNotNull().alias("present"), value.alias("v")))


def latest_value_expr(time: str | Column, value: str | Column, qualifies: Column | None = None) -> Column:
    """Aggregate: the value on the newest qualifying row, even if that value is NULL."""
    return F.max_by(col_of(value), latest_struct(time, value, qualifies))


def value_summaries(freq: DataFrame, key: str, prefix: str, latest_set: bool = True,
                    distinct: bool = True, sep: str = "_") -> DataFrame:
    """Per key, from a ``value_frequencies`` table:

    * ``<prefix>_mode`` and ``<prefix>_mode_n``: most frequent value (NULL can win);
    * ``<prefix>_distinct``: number of distinct non-NULL values;
    * ``<prefix>_latest_set``: distinct non-NULL values seen at the key's newest time,
      sorted and joined with ``sep`` (NULL when none).
    """
    count = f"{prefix}_distinct"
    best = F.min(mode_struct()).alias("_best")
    if latest_set:
        # Values are first grouped by (key, time), which spreads a customer with many
        # distinct values over its distinct times; then the newest time's list wins
        # in a partial aggregate, so no task ever holds all values of one customer.
        at_time = freq.groupBy(key, "tmax").agg(best, F.count("value").alias(count), F.collect_list("value").alias("_values"))
        out = at_time.groupBy(key).agg(F.min("_best").alias("_best"), F.sum(count).alias(count),
                                       F.max_by("_values", "tmax").alias("_at_last"))
    else:
        out = freq.groupBy(key).agg(best, F.count("value").alias(count))
    cols = [F.col(key), F.col("_best.value").alias(f"{prefix}_mode"), (-F.col("_best.neg_n")).alias(f"{prefix}_mode_n")]
    if distinct:
        cols.append(F.col(count))
    if latest_set:
        joined = F.array_join(F.array_sort("_at_last"), sep)
        cols.append(F.when(F.size("_at_last") > 0, joined).alias(f"{prefix}_latest_set"))
    return out.select(*cols)


def most_frequent_value(df: DataFrame, key: str, value: str | Column) -> DataFrame:
    """Per key, the value on the most rows (NULL is a value and can win; ties go to
    the smallest value, NULL losing) and its row count ``n_rows``."""
    freq = value_frequencies(df.where(F.col(key).isNotNull()), key, value, time_col=None)
    s = value_summaries(freq, key, "top", latest_set=False, distinct=False)
    return s.select(key, F.col("top_mode").alias("value"), F.col("top_mode_n").alias("n_rows"))


def latest_value(df: DataFrame, key: str, value: str | Column, time_col: str = "tstamp",
                 qualifies: Column | None = None) -> DataFrame:
    """Per key with any row, the value on the newest qualifying row (NULL if that value
    is NULL or nothing qualifies). Rows without a time never win."""
    return (df.where(F.col(key).isNotNull())
            .groupBy(key).agg(latest_value_expr(time_col, value, qualifies).alias("value")))


def latest_value_set(df: DataFrame, key: str, value: str | Column, time_col: str = "tstamp",
                     sep: str = "_") -> DataFrame:
    """Per key, all distinct non-NULL values at the key's newest time, sorted in
    binary order and joined by ``sep``; NULL when all of them are NULL."""
    freq = value_frequencies(df.where(F.col(key).isNotNull()), key, value, time_col)
    s = value_summaries(freq, key, "v", latest_set=True, distinct=False, sep=sep)
    return s.select(key, F.col("v_latest_set").alias("value"))


def top_k(freq: DataFrame, k: int, group_cols: list[str] | None = None) -> DataFrame:
    """Rank ``(value, n)`` rows by count descending, ties to the smaller value and NULL
    losing; keep ranks 1..k per group. The input is already one row per value, so
    the window holds at most the vocabulary of one column."""
    order = [F.col("n").desc(), F.col("value").isNull().asc(), F.col("value").asc()]
    if group_cols:
        # Catalyst adds a partial per-group limit before the shuffle (WindowGroupLimit).
        w = Window.partitionBy(*group_cols).orderBy(*order)
        return freq.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    # Global top-k: each partition keeps k rows (TakeOrderedAndProject); the rank is
    # then numbered over those k rows only.
    best = freq.orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_categories(train: DataFrame, cols: list[str], k: int) -> DataFrame:
    """The k most frequent values (NULL included) of each categorical column.

    All columns are counted in one pass: the columns are stacked into
    ``(column_name, value)`` pairs and grouped once, so the job count does not grow
    with the number of columns.
    """
    stacked = train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("p")).select("p.*")
    freq = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return (top_k(freq, k, ["column_name"])
            .select("column_name", F.col("rank").cast("int").alias("rank"), "value", F.col("n").alias("cnt")))


def top_elements(element_counts: DataFrame, k: int) -> DataFrame:
    """Top k of a ``(value, n)`` element-count table as ``rank, element, cnt``."""
    return (top_k(element_counts.where(F.col("value").isNotNull()), k)
            .select(F.col("rank").cast("int").alias("rank"), F.col("value").alias("element"), F.col("n").alias("cnt")))
