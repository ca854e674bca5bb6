"""Per-customer behaviour attributes: one row per customer per source.

Every function takes a scanned behaviour table (see ``sources.scan_source``: the
event time is ``tstamp``, epoch seconds) and groups by the customer key. Rows with a
NULL key are ignored; repeated rows count again. ``as_of`` is always an argument; no
operator reads the clock.

Plan shape: one ``groupBy(key)`` with partial aggregation for counters, sums, times
and latest values, plus one ``(key, value)`` frequency table for the mode and the
latest-time set of a text column. Both come out hash-partitioned by the key, so
joining them (and later the spine) adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from custvalue.functions.columns import MONEY, col_of, normalize, round_half_away, whole_days
from custvalue.operators.ranking import latest_value_expr, mode_struct, value_frequencies, value_summaries
from custvalue.sources.tables import ACTIVITY_SHARE_COLUMNS, KEY

# Order types counted as online orders.
ONLINE_ORDER_TYPES = ["Website", "Mobile App"]
# Order types counted as offline orders.
OFFLINE_ORDER_TYPES = ["In-Store"]
# Order statuses counted as cancelled orders.
CANCELED_ORDER_STATUSES = ["RETURN", "CANCEL"]
# Email event types with a counter, in output order.
EMAIL_COUNTED_TYPES = {
    "email_sends": "send",
    "email_clicks": "click",
    "email_unsubscribes": "unsubscribe",
    "email_bounces": "bounce",
}
# Email event types that show the customer opened a campaign.
EMAIL_OPENED_TYPES = ["open", "click"]

ORDER_ATTRIBUTE_COLUMNS = [
    "total_spend", "total_orders", "distinct_items_ordered", "distinct_categories_ordered", "coupons_used",
    "avg_order_value", "avg_order_size", "online_orders", "offline_orders", "canceled_orders",
    "days_since_last_order", "order_history_length", "most_ordered_category", "last_ordered_category",
]
PAGEVIEW_ATTRIBUTE_COLUMNS = [
    "days_since_last_pageview", "browsing_history_length", "total_pageviews", "distinct_paths_visited",
    "most_visited_path", "last_visited_path",
]
EMAIL_ATTRIBUTE_COLUMNS = [
    "email_sends", "email_clicks", "email_unsubscribes", "email_bounces", "days_since_last_email_event",
    "email_history_length", "distinct_emails_sent", "most_emailed_campaign", "last_email_campaign_opened",
]
ATTRIBUTE_COLUMNS = ORDER_ATTRIBUTE_COLUMNS + PAGEVIEW_ATTRIBUTE_COLUMNS + EMAIL_ATTRIBUTE_COLUMNS


def _keyed(df: DataFrame, key: str) -> DataFrame:
    return df.where(F.col(key).isNotNull())


def money_sum(price: str | Column) -> Column:
    """Exact decimal sum of a money column (NULL when every value is NULL)."""
    return F.sum(col_of(price).cast(MONEY))


def rounded_money(total: str | Column, places: int = 2) -> Column:
    return F.round(col_of(total), places).cast("double")


def decimal_ratio(num: str | Column, den: str | Column, places: int) -> Column:
    """``round(num / den, places)`` half away from zero in exact decimal arithmetic;
    NULL when the denominator is 0 or NULL."""
    n = col_of(num).cast(DecimalType(28, 6))
    d = col_of(den).cast(DecimalType(12, 0))
    return F.round(F.try_divide(n, d), places).cast("double")


# ---------------------------------------------------------------------------------
# Building blocks
# ---------------------------------------------------------------------------------

def recency_tenure(df: DataFrame, as_of: int, key: str = KEY, time_col: str = "tstamp") -> DataFrame:
    """Whole days from the last event to ``as_of`` and from the first to the last
    event. Rows without a time are ignored; NULL for a customer with no times."""
    agg = _keyed(df, key).groupBy(key).agg(F.max(time_col).alias("_last"), F.min(time_col).alias("_first"))
    return agg.select(
        key,
        whole_days(F.lit(as_of), "_last").alias("days_since_last"),
        whole_days("_last", "_first").alias("history_length"),
    )


def event_counts(df: DataFrame, conditions: dict[str, Column], key: str = KEY) -> DataFrame:
    """Row count (``total_events``) and one count per named predicate; a NULL
    predicate counts as false, so counters are 0 rather than NULL."""
    aggs = [F.count(F.lit(1)).alias("total_events")]
    aggs += [F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in conditions.items()]
    return _keyed(df, key).groupBy(key).agg(*aggs)


def distinct_counts(df: DataFrame, cols: dict[str, str | Column], key: str = KEY, exact: bool = True,
                    lg_config_k: int = 12) -> DataFrame:
    """Number of distinct non-NULL values per customer for each named column.

    ``exact=True`` counts exactly (Catalyst's distinct-aggregate rewrite: one shuffle
    on ``(key, column, value)`` then a partial aggregate by key, which keeps a hot
    customer spread out). ``exact=False`` merges HyperLogLog sketches instead, which
    are exact for very small sets and bounded in size for heavy keys.
    """
    if exact:
        aggs = [F.count_distinct(col_of(c)).alias(name) for name, c in cols.items()]
        return _keyed(df, key).groupBy(key).agg(*aggs)
    # a sketch ignores empty strings, so every value gets a prefix
    aggs = [F.hll_sketch_agg(F.concat(F.lit("="), col_of(c).cast("string")), lg_config_k).alias(name) for name, c in cols.items()]
    sk = _keyed(df, key).groupBy(key).agg(*aggs)
    return sk.select(key, *[F.coalesce(F.hll_sketch_estimate(name), F.lit(0)).cast("long").alias(name)
                            for name in cols])


def conditional_distinct_counts(df: DataFrame, value: str, conditions: dict[str, Column], key: str = KEY) -> DataFrame:
    """Distinct ``value`` among rows meeting each predicate (NULL matches nothing)."""
    return distinct_counts(df, {name: F.when(cond, F.col(value)) for name, cond in conditions.items()}, key)


def order_channel_conditions() -> dict[str, Column]:
    return {
        "online_orders": F.col("order_type").isin(ONLINE_ORDER_TYPES),
        "offline_orders": F.col("order_type").isin(OFFLINE_ORDER_TYPES),
        "canceled_orders": F.col("order_status").isin(CANCELED_ORDER_STATUSES),
    }


def spend_ratios(df: DataFrame, key: str = KEY, item: str | Column = "item_name") -> DataFrame:
    """Rounded total spend, spend per distinct order and distinct items per distinct
    order. Without an order both ratios are 0, without a price the spend per order is."""
    agg = _keyed(df, key).groupBy(key).agg(
        money_sum("unit_price").alias("_spend"),
        F.count_distinct("order_id").alias("_orders"),
        F.count_distinct(col_of(item)).alias("_items"),
    )
    no_orders = F.col("_orders") == 0
    return agg.select(
        key,
        F.coalesce(rounded_money("_spend"), F.lit(0.0)).alias("total_spend"),
        F.when(no_orders | F.col("_spend").isNull(), F.lit(0.0)).otherwise(decimal_ratio("_spend", "_orders", 2)).alias("avg_order_value"),
        F.when(no_orders, F.lit(0.0)).otherwise(decimal_ratio("_items", "_orders", 2)).alias("avg_order_size"),
    )


# ---------------------------------------------------------------------------------
# Per-source attribute tables
# ---------------------------------------------------------------------------------

def order_lines(df: DataFrame, key: str = KEY) -> DataFrame:
    """Order lines with normalised item and category, NULL keys removed."""
    return _keyed(df, key).select(
        key, "tstamp", "order_id", "order_status", "order_type", "coupon_used",
        normalize("item_name").alias("item"), normalize("item_category").alias("category"), "unit_price",
    )


def order_core_attributes(lines: DataFrame, as_of: int, key: str = KEY) -> DataFrame:
    """The scalar order attributes (all but the category ones) from ``order_lines``, for
    jobs that need a few of them: the distinct counts that nobody reads are pruned."""
    cond = order_channel_conditions()
    agg = lines.groupBy(key).agg(
        money_sum("unit_price").alias("_spend"),
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("item").alias("distinct_items_ordered"),
        F.count_distinct("coupon_used").alias("coupons_used"),
        *[F.count_distinct(F.when(c, F.col("order_id"))).alias(n) for n, c in cond.items()],
        F.max("tstamp").alias("_last"),
        F.min("tstamp").alias("_first"),
    )
    return _order_scalars(agg, as_of, key)


def order_totals(lines: DataFrame, key: str = KEY) -> DataFrame:
    """Spend, order counts and times per customer. Lines are first reduced to one row per
    order with a flag for each channel, so no line is copied for a distinct count."""
    cond = order_channel_conditions()
    orders = lines.groupBy(key, "order_id").agg(
        money_sum("unit_price").alias("_spend"), F.max("tstamp").alias("_last"), F.min("tstamp").alias("_first"),
        *[F.max(F.coalesce(c, F.lit(False))).alias(n) for n, c in cond.items()])
    numbered = F.col("order_id").isNotNull()
    return orders.groupBy(key).agg(
        F.sum("_spend").alias("_spend"), F.count("order_id").alias("total_orders"),
        *[F.count_if(F.col(n) & numbered).alias(n) for n in cond],
        F.max("_last").alias("_last"), F.min("_first").alias("_first"))


def ordered_values(lines: DataFrame, key: str = KEY) -> DataFrame:
    """Distinct items, categories and coupons per customer, the most frequent category and
    the distinct ones at the newest time.

    Items and coupons are only counted. The few distinct categories of a customer are kept
    apart from them, because an aggregate that holds texts has to sort its rows."""
    kinds = {"distinct_items_ordered": "item", "coupons_used": "coupon_used"}
    tags = F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("value")) for c in kinds.values()])
    values = lines.select(key, F.explode(tags).alias("_tag")).select(key, "_tag.*").where("value is not null").distinct()
    counts = values.groupBy(key).agg(*[F.count_if(F.col("kind") == kind).alias(name) for name, kind in kinds.items()])
    categories = value_summaries(value_frequencies(lines, key, "category"), key, "category")
    return categories.join(counts, key, "left").select(
        key, *[F.coalesce(name, F.lit(0)).alias(name) for name in kinds], F.col("category_distinct").alias("distinct_categories_ordered"),
        F.col("category_mode").alias("most_ordered_category"), F.col("category_latest_set").alias("last_ordered_category"))


def _order_scalars(agg: DataFrame, as_of: int, key: str, *more: Column) -> DataFrame:
    """Ratios, rounded money and days from a customer's order totals."""
    cond = order_channel_conditions()
    has_orders = F.col("total_orders") > 0
    return agg.select(
        key,
        F.coalesce(rounded_money("_spend"), F.lit(0.0)).alias("total_spend"),
        "total_orders",
        "distinct_items_ordered",
        "coupons_used",
        F.when(has_orders, F.coalesce(decimal_ratio(F.coalesce("_spend", F.lit(0)), "total_orders", 2), F.lit(0.0)))
        .otherwise(F.lit(0.0)).alias("avg_order_value"),
        F.when(has_orders, decimal_ratio("distinct_items_ordered", "total_orders", 2))
        .otherwise(F.lit(0.0)).alias("avg_order_size"),
        *cond.keys(),
        whole_days(F.lit(as_of), "_last").alias("days_since_last_order"),
        whole_days("_last", "_first").alias("order_history_length"),
        *more,
    )


def order_attributes(df: DataFrame, as_of: int, key: str = KEY) -> DataFrame:
    """The fourteen order attributes per customer (see ``ORDER_ATTRIBUTE_COLUMNS``)."""
    lines = order_lines(df, key)
    totals = order_totals(lines, key).join(ordered_values(lines, key), key)
    out = _order_scalars(totals, as_of, key, *[F.col(c) for c in ("distinct_categories_ordered", "most_ordered_category", "last_ordered_category")])
    return out.select(key, *ORDER_ATTRIBUTE_COLUMNS)


def pageview_attributes(df: DataFrame, as_of: int, key: str = KEY) -> DataFrame:
    """The six web attributes per customer (see ``PAGEVIEW_ATTRIBUTE_COLUMNS``)."""
    views = _keyed(df, key).select(key, "tstamp", normalize("path").alias("page"))
    pages = views.groupBy(key, "page").agg(F.count(F.lit(1)).alias("n"), F.max("tstamp").alias("tmax"), F.min("tstamp").alias("tmin"))
    out = pages.groupBy(key).agg(
        F.max("tmax").alias("_last"),
        F.min("tmin").alias("_first"),
        F.sum("n").alias("total_pageviews"),
        F.count("page").alias("distinct_paths_visited"),
        F.min(mode_struct("page")).alias("_mode"),
        latest_value_expr("tmax", "page").alias("last_visited_path"),
    )
    return out.select(
        key,
        whole_days(F.lit(as_of), "_last").alias("days_since_last_pageview"),
        whole_days("_last", "_first").alias("browsing_history_length"),
        "total_pageviews",
        "distinct_paths_visited",
        F.col("_mode.value").alias("most_visited_path"),
        "last_visited_path",
    )


def email_attributes(df: DataFrame, as_of: int, key: str = KEY) -> DataFrame:
    """The nine email attributes per customer (see ``EMAIL_ATTRIBUTE_COLUMNS``).

    The campaign of an event is its normalised campaign name, or its normalised
    email name when the campaign is NULL.
    """
    events = _keyed(df, key).select(
        key, "tstamp", "event_type",
        normalize("email_name").alias("mail"),
        F.coalesce(normalize("campaign_name"), normalize("email_name")).alias("campaign"),
    )
    opened = F.col("event_type").isin(EMAIL_OPENED_TYPES)
    main = events.groupBy(key).agg(
        *[F.count_if(F.coalesce(F.col("event_type") == lit, F.lit(False))).alias(name)
          for name, lit in EMAIL_COUNTED_TYPES.items()],
        F.max("tstamp").alias("_last"),
        F.min("tstamp").alias("_first"),
        F.count_distinct("mail").alias("distinct_emails_sent"),
    )
    # An aggregate that holds texts has to sort its rows, so it gets one row per campaign.
    campaigns = events.groupBy(key, "campaign").agg(F.count(F.lit(1)).alias("n"), F.max(F.when(opened, F.col("tstamp"))).alias("_opened")).groupBy(key).agg(
        F.min(mode_struct("campaign")).alias("_mode"), latest_value_expr("_opened", "campaign").alias("last_email_campaign_opened"))
    out = main.join(campaigns, key, "left")
    return out.select(
        key, *EMAIL_COUNTED_TYPES.keys(),
        whole_days(F.lit(as_of), "_last").alias("days_since_last_email_event"),
        whole_days("_last", "_first").alias("email_history_length"),
        "distinct_emails_sent",
        F.col("_mode.value").alias("most_emailed_campaign"),
        "last_email_campaign_opened",
    )


# ---------------------------------------------------------------------------------
# Spine and joins
# ---------------------------------------------------------------------------------

def identity_spine(profiles: DataFrame, key: str = KEY) -> DataFrame:
    """The customer universe: each distinct key of the identity table once."""
    return profiles.select(key).where(F.col(key).isNotNull()).distinct()


def identity_attributes(profiles: DataFrame, where: str | Column | None = None, key: str = KEY,
                        cols: tuple[str, ...] = ("customer_tier", "gender", "age")) -> DataFrame:
    """Filtered projection of the identity table, values exactly as stored."""
    if where is not None:
        profiles = profiles.where(where)
    return profiles.select(key, *cols)


def customer_attributes(spine: DataFrame, tables: list[DataFrame], key: str = KEY) -> DataFrame:
    """Left-join attribute tables onto the spine, in order, adding every column but
    the key and ``time``. Customers absent from a source get NULL in all of its
    columns, counters included."""
    out = spine
    for t in tables:
        out = out.join(t.drop("time"), key, "left")
    return out


def scoring_population(df: DataFrame, where: str | Column | None = None, key: str = KEY) -> DataFrame:
    """Distinct non-NULL keys of a filtered table."""
    if where is not None:
        df = df.where(where)
    return df.select(key).where(F.col(key).isNotNull()).distinct()


def fill_numeric(df: DataFrame, cols: list[str], value: float = 0.0) -> DataFrame:
    """Replace NULL in the given columns by ``value`` and cast them to double."""
    fill = set(cols)
    return df.select(*[
        F.coalesce(F.col(c).cast("double"), F.lit(float(value))).alias(c) if c in fill else F.col(c)
        for c in df.columns
    ])


def category_arrays(lines: DataFrame, key: str = KEY, value: str = "category") -> DataFrame:
    """Per customer, the sorted array of its non-NULL values with repeats.

    Rows are first counted per ``(customer, value)``; the array is rebuilt from those
    few pairs, so no task ever gathers a heavy customer's raw rows.
    """
    pairs = lines.groupBy(key, value).agg(F.count(F.lit(1)).alias("n"))
    per_customer = pairs.groupBy(key).agg(
        F.array_sort(F.collect_list(F.when(F.col(value).isNotNull(), F.struct(F.col(value).alias("v"), "n"))))
        .alias("_p"))
    return per_customer.select(
        key, F.flatten(F.transform("_p", lambda p: F.array_repeat(p["v"], p["n"].cast("int")))).alias("categories"))


def enrich_attributes(spine: DataFrame, lookups: list[tuple[DataFrame, list[str]]], key: str = KEY) -> DataFrame:
    """Left-join chosen columns of lookup tables onto the spine, on the exact key."""
    out = spine
    for table, cols in lookups:
        out = out.join(table.select(key, *cols), key, "left")
    return out


def assemble_scoring_features(population: DataFrame, tables: list[tuple[DataFrame, list[str]]],
                              how: str = "left", fill: float | None = 0.0, key: str = KEY) -> DataFrame:
    """Join a scoring population to several feature tables with the chosen join type;
    with ``fill`` set, NULL features become that value (NaN stays NaN) as doubles."""
    out = population
    names: list[str] = []
    for table, cols in tables:
        out = out.join(table.select(key, *cols), key, how)
        names += cols
    if fill is not None:
        out = fill_numeric(out, names, fill)
    return out


DEMOGRAPHIC_COLUMNS = ["us_resident_flag", "age"]
SHARE_COLUMNS = ACTIVITY_SHARE_COLUMNS
