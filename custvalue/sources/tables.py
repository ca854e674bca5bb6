"""Declared schemas of the behaviour and lookup tables, and the source scan.

Sources are always read with their declared schema, never an inferred one, so a
malformed file fails loudly instead of silently changing column types. Filters and
projections are applied lazily, which lets Catalyst push them into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

KEY = "canonical_id"


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ACTIVITY_SHARE_COLUMNS = [
    "afternoon_activity_perc",
    "evening_activity_perc",
    "email_activity_perc",
    "morning_activity_perc",
    "social_activity_perc",
    "google_activity_perc",
    "search_activity_perc",
    "banner_activity_perc",
    "cpc_activity_perc",
    "affiliate_activity_perc",
    "referral_activity_perc",
]

SCHEMAS: dict[str, StructType] = {
    "profiles": _schema(
        (KEY, StringType()),
        ("customer_tier", StringType()),
        ("gender", StringType()),
        ("age", LongType()),
        ("updated_time", LongType()),
    ),
    "order_events": _schema(
        (KEY, StringType()),
        ("time", LongType()),
        ("order_id", LongType()),
        ("order_status", StringType()),
        ("order_type", StringType()),
        ("coupon_used", StringType()),
        ("item_name", StringType()),
        ("item_category", StringType()),
        ("unit_price", DoubleType()),
        ("ingest_time", TimestampType()),
    ),
    "pageviews": _schema(
        (KEY, StringType()),
        ("time", LongType()),
        ("path", StringType()),
        ("referrer", StringType()),
        ("ingest_time", TimestampType()),
    ),
    "email_events": _schema(
        (KEY, StringType()),
        ("time", LongType()),
        ("event_type", StringType()),
        ("email_name", StringType()),
        ("campaign_name", StringType()),
        ("ingest_time", TimestampType()),
    ),
    "demographics": _schema(
        (KEY, StringType()),
        ("us_resident_flag", StringType()),
        ("age", LongType()),
    ),
    "activity_shares": _schema((KEY, StringType()), *[(c, DoubleType()) for c in ACTIVITY_SHARE_COLUMNS]),
    "validation_customers": _schema(
        (KEY, StringType()),
        ("selected_time", LongType()),
    ),
}

EVENT_TABLES = ("order_events", "pageviews", "email_events")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of a folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def scan_source(df: DataFrame, time_col: str = "time", where: str | Column | None = None) -> DataFrame:
    """A behaviour table as the attribute jobs consume it.

    The optional filter is evaluated on the raw, unnormalised columns (rows where it
    is false or NULL are dropped), and the epoch-seconds time column is renamed to
    ``tstamp``. Without a filter every row passes. Column order is kept.
    """
    if where is not None:
        df = df.where(where)
    return df.withColumnRenamed(time_col, "tstamp")
