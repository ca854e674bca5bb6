"""Attribute jobs over a folder of behaviour tables.

Each function takes a ``SparkSession`` and the folder holding the Parquet tables,
and returns a lazy DataFrame (jobs that write a table return the table read back).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custvalue.functions.columns import normalize
from custvalue.operators import attributes as A
from custvalue.operators.ranking import latest_value, latest_value_set, most_frequent_value
from custvalue.sources.storage import new_location, read_snapshot, write_snapshot
from custvalue.sources.tables import ACTIVITY_SHARE_COLUMNS, KEY, read_table, scan_source

# End of the observation window used by the attribute jobs: 2025-01-01 00:00 UTC.
DEFAULT_AS_OF = 1735689600


def source(spark: SparkSession, tables_dir: str, name: str, where=None) -> DataFrame:
    return scan_source(read_table(spark, tables_dir, name), "time", where)


def spine(spark: SparkSession, tables_dir: str, where=None) -> DataFrame:
    profiles = read_table(spark, tables_dir, "profiles")
    return A.identity_spine(profiles if where is None else profiles.where(where))


def order_attributes(spark: SparkSession, tables_dir: str, as_of: int = DEFAULT_AS_OF, where=None) -> DataFrame:
    return A.order_attributes(source(spark, tables_dir, "order_events", where), as_of)


def pageview_attributes(spark: SparkSession, tables_dir: str, as_of: int = DEFAULT_AS_OF, where=None) -> DataFrame:
    return A.pageview_attributes(source(spark, tables_dir, "pageviews", where), as_of)


def email_attributes(spark: SparkSession, tables_dir: str, as_of: int = DEFAULT_AS_OF, where=None) -> DataFrame:
    return A.email_attributes(source(spark, tables_dir, "email_events", where), as_of)


def customer_attributes(spark: SparkSession, tables_dir: str, as_of: int = DEFAULT_AS_OF,
                        filters: dict[str, str] | None = None) -> DataFrame:
    """The 30-column attribute table (lazy): the deduplicated spine left-joined to the
    order, pageview and email attributes, with optional raw filters per table, profiles
    included."""
    filters = filters or {}
    return A.customer_attributes(spine(spark, tables_dir, filters.get("profiles")), [
        order_attributes(spark, tables_dir, as_of, filters.get("order_events")),
        pageview_attributes(spark, tables_dir, as_of, filters.get("pageviews")),
        email_attributes(spark, tables_dir, as_of, filters.get("email_events")),
    ])


def build_customer_attributes(spark: SparkSession, tables_dir: str, dest: str | None = None,
                              as_of: int = DEFAULT_AS_OF, filters: dict[str, str] | None = None) -> DataFrame:
    """Whole attribute job: build the table and publish it as one atomic snapshot.

    Returns the committed snapshot read back. ``dest`` defaults to a fresh folder
    under the cluster's shared root.
    """
    dest = dest or new_location(spark, "customer_attributes")
    write_snapshot(customer_attributes(spark, tables_dir, as_of, filters), dest)
    return read_snapshot(spark, dest)


def normalized_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order line with its normalised item name and category."""
    df = read_table(spark, tables_dir, "order_events")
    return df.select("order_id", F.col("time").alias("line_time"),
                     normalize("item_name").alias("item_name"), normalize("item_category").alias("item_category"))


def email_recency_tenure(spark: SparkSession, tables_dir: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    return A.recency_tenure(source(spark, tables_dir, "email_events"), as_of)


def email_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    et = F.col("event_type")
    conditions = {name: et == lit for name, lit in
                  [("sends", "send"), ("opens", "open"), ("clicks", "click"),
                   ("bounces", "bounce"), ("unsubscribes", "unsubscribe")]}
    return A.event_counts(source(spark, tables_dir, "email_events"), conditions)


ORDER_DISTINCT_COLUMNS = {"orders": "order_id", "items": "item_name", "categories": "item_category",
                          "coupons": "coupon_used"}


def order_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.distinct_counts(source(spark, tables_dir, "order_events"), ORDER_DISTINCT_COLUMNS)


def order_approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.distinct_counts(source(spark, tables_dir, "order_events"), ORDER_DISTINCT_COLUMNS, exact=False)


def order_conditional_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.conditional_distinct_counts(source(spark, tables_dir, "order_events"), "order_id",
                                         A.order_channel_conditions())


def order_spend_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.spend_ratios(source(spark, tables_dir, "order_events"))


def order_type_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = most_frequent_value(source(spark, tables_dir, "order_events"), KEY, "order_type")
    return out.select(KEY, F.col("value").alias("top_order_type"), "n_rows")


def latest_website_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = latest_value(source(spark, tables_dir, "order_events"), KEY, "order_status",
                       qualifies=F.col("order_type") == "Website")
    return out.select(KEY, F.col("value").alias("latest_status"))


def latest_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = latest_value_set(source(spark, tables_dir, "pageviews"), KEY, normalize("path"))
    return out.select(KEY, F.col("value").alias("latest_paths"))


def customer_category_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = A.order_lines(source(spark, tables_dir, "order_events"))
    return A.category_arrays(lines)


def filtered_order_scan(spark: SparkSession, tables_dir: str,
                        where: str = "unit_price > 0 and order_type = 'Website'") -> DataFrame:
    return source(spark, tables_dir, "order_events", where)


def identity_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spine(spark, tables_dir)


def adult_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.identity_attributes(read_table(spark, tables_dir, "profiles"), F.col("age").between(18, 100))


def recent_buyers(spark: SparkSession, tables_dir: str, since: int = 1727740800) -> DataFrame:
    """Customers with an order at or after ``since`` (default 2024-10-01 UTC)."""
    return A.scoring_population(read_table(spark, tables_dir, "order_events"), F.col("time") >= since)


def filled_pageview_features(spark: SparkSession, tables_dir: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    cols = ["days_since_last_pageview", "browsing_history_length", "total_pageviews", "distinct_paths_visited"]
    joined = spine(spark, tables_dir).join(pageview_attributes(spark, tables_dir, as_of).select(KEY, *cols), KEY, "left")
    return A.fill_numeric(joined, cols, 0.0)


def enriched_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.enrich_attributes(spine(spark, tables_dir), [
        (read_table(spark, tables_dir, "demographics"), A.DEMOGRAPHIC_COLUMNS),
        (read_table(spark, tables_dir, "activity_shares"), A.SHARE_COLUMNS),
    ])


def recent_buyer_scoring_features(spark: SparkSession, tables_dir: str, since: int = 1727740800) -> DataFrame:
    spend = A.spend_ratios(source(spark, tables_dir, "order_events"))
    shares = read_table(spark, tables_dir, "activity_shares")
    return A.assemble_scoring_features(
        recent_buyers(spark, tables_dir, since),
        [(spend, ["total_spend", "avg_order_value"]), (shares, ["email_activity_perc", "cpc_activity_perc"])],
        how="left", fill=0.0)


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the attribute jobs return; tests compare the
# Spark results with it. Ratios are rounded half away from zero in exact integer
# arithmetic so that this SQL never suffers binary rounding.
# ---------------------------------------------------------------------------------

def normalized_sql(col: str) -> str:
    """SQL text of the normalisation of one column (trim Unicode space, lower-case,
    one '_' per code point outside a-z0-9)."""
    trimmed = f"regexp_replace({col}, '^[\\s\\pZ\\x0B\\x{{85}}]+|[\\s\\pZ\\x0B\\x{{85}}]+$', '', 'g')"
    return f"regexp_replace(lower({trimmed}), '[^a-z0-9]', '_', 'g')"


def _ratio2(num: str, den: str) -> str:
    """SQL text of round(num / den, 2) half away from zero for integer num and den > 0."""
    return (f"(sign({num}) * ((2 * abs({num}) * 100 + {den}) // (2 * {den})) / 100.0)")


RECENCY_TENURE_SQL = """
SELECT canonical_id,
  ((1735689600 - MAX(time)) // 86400)::BIGINT AS days_since_last,
  ((MAX(time) - MIN(time)) // 86400)::BIGINT AS history_length
FROM email_events WHERE canonical_id IS NOT NULL GROUP BY 1
"""

EVENT_COUNTS_SQL = """
SELECT canonical_id, COUNT(*)::BIGINT AS total_events,
  COUNT(*) FILTER (WHERE event_type = 'send')::BIGINT AS sends,
  COUNT(*) FILTER (WHERE event_type = 'open')::BIGINT AS opens,
  COUNT(*) FILTER (WHERE event_type = 'click')::BIGINT AS clicks,
  COUNT(*) FILTER (WHERE event_type = 'bounce')::BIGINT AS bounces,
  COUNT(*) FILTER (WHERE event_type = 'unsubscribe')::BIGINT AS unsubscribes
FROM email_events WHERE canonical_id IS NOT NULL GROUP BY 1
"""

DISTINCT_COUNTS_SQL = """
SELECT canonical_id, COUNT(DISTINCT order_id)::BIGINT AS orders, COUNT(DISTINCT item_name)::BIGINT AS items,
  COUNT(DISTINCT item_category)::BIGINT AS categories, COUNT(DISTINCT coupon_used)::BIGINT AS coupons
FROM order_events WHERE canonical_id IS NOT NULL GROUP BY 1
"""

SPEND_RATIOS_SQL = f"""
WITH a AS (
  SELECT canonical_id, SUM(unit_price::DECIMAL(38,6)) AS spend, COUNT(DISTINCT order_id) AS n_orders,
         COUNT(DISTINCT item_name) AS n_items
  FROM order_events WHERE canonical_id IS NOT NULL GROUP BY 1
), m AS (SELECT *, (COALESCE(spend, 0) * 1000000)::HUGEINT AS spend_micro FROM a)
SELECT canonical_id, COALESCE(ROUND(spend, 2), 0)::DOUBLE AS total_spend,
  CASE WHEN n_orders = 0 OR spend IS NULL THEN 0.0
       ELSE {_ratio2('spend_micro', '(n_orders * 1000000)')} END::DOUBLE AS avg_order_value,
  CASE WHEN n_orders = 0 THEN 0.0
       ELSE {_ratio2('n_items', 'n_orders')} END::DOUBLE AS avg_order_size
FROM m
"""

IDENTITY_SPINE_SQL = "SELECT DISTINCT canonical_id FROM profiles WHERE canonical_id IS NOT NULL"

IDENTITY_ATTRIBUTES_SQL = "SELECT canonical_id, customer_tier, gender, age FROM profiles WHERE age BETWEEN 18 AND 100"

SCORING_POPULATION_SQL = """
SELECT DISTINCT canonical_id FROM order_events WHERE canonical_id IS NOT NULL AND time >= 1727740800
"""

MOST_FREQUENT_VALUE_SQL = """
SELECT canonical_id, order_type AS top_order_type, n::BIGINT AS n_rows FROM (
  SELECT canonical_id, order_type, COUNT(*) AS n,
         ROW_NUMBER() OVER (PARTITION BY canonical_id ORDER BY COUNT(*) DESC, order_type IS NULL, order_type) AS rk
  FROM order_events WHERE canonical_id IS NOT NULL GROUP BY 1, 2)
WHERE rk = 1
"""

LATEST_VALUE_SQL = """
WITH c AS (SELECT DISTINCT canonical_id FROM order_events WHERE canonical_id IS NOT NULL),
q AS (
  SELECT canonical_id, order_status,
         ROW_NUMBER() OVER (PARTITION BY canonical_id
                            ORDER BY time DESC, order_status IS NULL, order_status DESC) AS rk
  FROM order_events
  WHERE canonical_id IS NOT NULL AND order_type = 'Website' AND time IS NOT NULL)
SELECT c.canonical_id, q.order_status AS latest_status
FROM c LEFT JOIN q ON c.canonical_id = q.canonical_id AND q.rk = 1
"""

LATEST_VALUE_SET_SQL = f"""
WITH b AS (SELECT canonical_id, time, {normalized_sql('path')} AS p FROM pageviews WHERE canonical_id IS NOT NULL),
m AS (SELECT canonical_id, MAX(time) AS t FROM b GROUP BY 1),
s AS (
  SELECT b.canonical_id, string_agg(DISTINCT b.p, '_' ORDER BY b.p) AS latest_paths
  FROM b JOIN m ON b.canonical_id = m.canonical_id AND b.time = m.t
  WHERE b.p IS NOT NULL GROUP BY 1)
SELECT m.canonical_id, s.latest_paths FROM m LEFT JOIN s ON m.canonical_id = s.canonical_id
"""

CATEGORY_ARRAYS_SQL = f"""
SELECT canonical_id,
  COALESCE(list_sort(list({normalized_sql('item_category')}) FILTER (WHERE item_category IS NOT NULL)), []::VARCHAR[])
    AS categories
FROM order_events WHERE canonical_id IS NOT NULL GROUP BY 1
"""

LABELLED_ROWS_SQL = """
WITH o AS (
  SELECT canonical_id, COALESCE(ROUND(SUM(unit_price::DECIMAL(38,6)), 2), 0)::DOUBLE AS total_spend
  FROM order_events WHERE canonical_id IS NOT NULL GROUP BY 1)
SELECT s.canonical_id, o.total_spend
FROM (SELECT DISTINCT canonical_id FROM profiles WHERE canonical_id IS NOT NULL) s
JOIN o ON s.canonical_id = o.canonical_id
WHERE o.total_spend <> 0 AND NOT isnan(o.total_spend)
"""

CONDITIONAL_DISTINCT_COUNTS_SQL = """
SELECT canonical_id,
  COUNT(DISTINCT CASE WHEN order_type IN ('Website', 'Mobile App') THEN order_id END)::BIGINT AS online_orders,
  COUNT(DISTINCT CASE WHEN order_type = 'In-Store' THEN order_id END)::BIGINT AS offline_orders,
  COUNT(DISTINCT CASE WHEN order_status IN ('RETURN', 'CANCEL') THEN order_id END)::BIGINT AS canceled_orders
FROM order_events WHERE canonical_id IS NOT NULL GROUP BY 1
"""

NORMALIZED_ORDER_LINES_SQL = f"""
SELECT order_id, time AS line_time, {normalized_sql('item_name')} AS item_name, {normalized_sql('item_category')} AS item_category
FROM order_events
"""

FILTERED_ORDER_SCAN_SQL = """
SELECT canonical_id, time AS tstamp, order_id, order_status, order_type, coupon_used, item_name, item_category,
       unit_price, ingest_time
FROM order_events WHERE unit_price > 0 AND order_type = 'Website'
"""

ENRICHED_SPINE_SQL = f"""
SELECT s.canonical_id, d.us_resident_flag, d.age, {', '.join(f'a.{c}' for c in ACTIVITY_SHARE_COLUMNS)}
FROM (SELECT DISTINCT canonical_id FROM profiles WHERE canonical_id IS NOT NULL) s
LEFT JOIN demographics d ON s.canonical_id = d.canonical_id
LEFT JOIN activity_shares a ON s.canonical_id = a.canonical_id
"""

SCORING_FEATURES_SQL = f"""
WITH pop AS ({SCORING_POPULATION_SQL}),
r AS ({SPEND_RATIOS_SQL})
SELECT pop.canonical_id,
  COALESCE(r.total_spend, 0.0)::DOUBLE AS total_spend,
  COALESCE(r.avg_order_value, 0.0)::DOUBLE AS avg_order_value,
  COALESCE(a.email_activity_perc, 0.0)::DOUBLE AS email_activity_perc,
  COALESCE(a.cpc_activity_perc, 0.0)::DOUBLE AS cpc_activity_perc
FROM pop LEFT JOIN r ON pop.canonical_id = r.canonical_id
LEFT JOIN activity_shares a ON pop.canonical_id = a.canonical_id
"""
