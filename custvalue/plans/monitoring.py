"""Run-over-run monitoring jobs: point-in-time attributes per run, feature
statistics and their history, KL drift of features and predictions, the alert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custvalue.operators import drift as D
from custvalue.plans.attributes import normalized_sql, source
from custvalue.plans.models import MODEL_FEATURES
from custvalue.plans.targets import TARGET, TARGET_CTES_SQL
from custvalue.sources.storage import append_history, new_location, read_history
from custvalue.sources.tables import KEY

# Cut-offs of three monitoring runs, by session id: 2024-01-01, 2024-07-01 and
# 2025-01-01, all 00:00 UTC.
DEFAULT_CUTOFFS = {1: 1704067200, 2: 1719792000, 3: 1735689600}
DRIFT_FEATURES = ["total_spend", "total_orders", "distinct_items_ordered"]
DEFAULT_DRIFT_LIMIT = 5.0


def attributes_as_of_cutoffs(spark: SparkSession, tables_dir: str,
                             cutoffs: dict[int, int] = DEFAULT_CUTOFFS) -> DataFrame:
    return D.attributes_as_of_cutoffs(source(spark, tables_dir, "order_events"), cutoffs)


def latest_attribute_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.latest_run(attributes_as_of_cutoffs(spark, tables_dir))


def feature_stats_by_run(spark: SparkSession, tables_dir: str, features: list[str] = DRIFT_FEATURES) -> DataFrame:
    """``session_id, column_name, avg_val, stdev_val`` over each run's customers."""
    return D.run_feature_stats(attributes_as_of_cutoffs(spark, tables_dir), features)


def paired_feature_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    stats = feature_stats_by_run(spark, tables_dir)
    paired = D.previous_run_values(stats, ["column_name"], {"avg_val": "mean_lag", "stdev_val": "stdev_lag"})
    return paired.select("session_id", "column_name", "avg_val", "mean_lag", "stdev_val", "stdev_lag")


def feature_drift(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """KL drift of each feature from its previous run, written as the drift history."""
    drift = D.kl_drift(paired_feature_stats(spark, tables_dir), "avg_val", "mean_lag", "stdev_val", "stdev_lag")
    drift = drift.select("session_id", "column_name", "avg_val", "mean_lag", "stdev_val", "stdev_lag",
                         "kld_drift_coeff")
    dest = dest or new_location(spark, "feature_drift_history")
    drift.write.mode("overwrite").parquet(dest)
    return spark.read.parquet(dest)


def labelled_feature_stats(spark: SparkSession, tables_dir: str, session_id: int = 1,
                           dest: str | None = None) -> DataFrame:
    """Mean and stddev of the model features over the labelled base (train and test),
    appended to the feature statistics history."""
    from custvalue.plans.targets import split_base
    rows = split_base(spark, tables_dir, order_columns=MODEL_FEATURES)
    stats = D.run_feature_stats(rows, MODEL_FEATURES, by=None)
    dest = dest or new_location(spark, "feature_stats_history")
    append_history(stats, dest, session_id)
    hist = read_history(spark, dest)
    return hist.where(F.col("session_id") == session_id).select("session_id", "column_name", "avg_val", "stdev_val")


def prediction_stats(predictions: DataFrame) -> DataFrame:
    """``session_id, dataset, predicted_value, mean, stdev`` of actual ('Original')
    and predicted ('Predicted') values of labelled customers per run."""
    long = predictions.select("session_id", "predicted_value", F.inline(F.array(
        F.struct(F.lit("Original").alias("dataset"), F.col("actual_target").cast("double").alias("v")),
        F.struct(F.lit("Predicted").alias("dataset"), F.col("predicted_target").cast("double").alias("v")))))
    return long.groupBy("session_id", "dataset", "predicted_value").agg(
        F.avg("v").alias("mean"), F.stddev_samp("v").alias("stdev"))


def prediction_drift(stats: DataFrame, spread_as_variance: bool = False) -> DataFrame:
    """KL drift of each (dataset, target) distribution from its previous run."""
    paired = D.previous_run_values(stats, ["dataset", "predicted_value"], {"mean": "mean_lag", "stdev": "stdev_lag"})
    drift = D.kl_drift(paired, "mean", "mean_lag", "stdev", "stdev_lag", spread_as_variance)
    return drift.select("session_id", "dataset", "predicted_value", "mean", "mean_lag", "stdev", "stdev_lag",
                        "kld_drift_coeff")


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the monitoring jobs return; tests compare the
# Spark results with it.
# ---------------------------------------------------------------------------------

def _sql_round(x: str, places: int) -> str:
    return f"ROUND(({x})::DECIMAL(38,10), {places})::DOUBLE"


ATTRIBUTES_AS_OF_CUTOFFS_SQL = f"""
WITH cut(session_id, cutoff) AS (VALUES {', '.join(f'({s}, {c})' for s, c in sorted(DEFAULT_CUTOFFS.items()))}),
seen AS (
  SELECT c.session_id, c.cutoff, o.canonical_id, o.time, o.order_id, o.unit_price,
         {normalized_sql('o.item_name')} AS item
  FROM order_events o JOIN cut c ON o.time < c.cutoff
  WHERE o.canonical_id IS NOT NULL AND o.time IS NOT NULL
)
SELECT session_id::BIGINT AS session_id, canonical_id,
  COALESCE(ROUND(SUM(unit_price::DECIMAL(38,6)), 2), 0)::DOUBLE AS total_spend,
  COUNT(DISTINCT order_id)::BIGINT AS total_orders,
  COUNT(DISTINCT item)::BIGINT AS distinct_items_ordered,
  ((MAX(cutoff) - MAX(time)) // 86400)::BIGINT AS days_since_last_order
FROM seen GROUP BY session_id, canonical_id
"""

LATEST_ATTRIBUTE_RUN_SQL = f"""
WITH runs AS ({ATTRIBUTES_AS_OF_CUTOFFS_SQL})
SELECT * FROM runs WHERE session_id = (SELECT MAX(session_id) FROM runs)
"""

PAIRED_FEATURE_STATS_SQL = f"""
WITH runs AS ({ATTRIBUTES_AS_OF_CUTOFFS_SQL}),
stats AS (
  {' UNION ALL '.join(f"SELECT session_id, '{c}' AS column_name, {_sql_round(f'AVG({c})', 3)} AS avg_val, "
                      f"{_sql_round(f'STDDEV_SAMP({c})', 3)} AS stdev_val FROM runs GROUP BY session_id"
                      for c in DRIFT_FEATURES)}
)
SELECT session_id, column_name, avg_val,
  LAG(avg_val) OVER (PARTITION BY column_name ORDER BY session_id) AS mean_lag, stdev_val,
  LAG(stdev_val) OVER (PARTITION BY column_name ORDER BY session_id) AS stdev_lag
FROM stats
"""

_KLD = ("CASE WHEN stdev_val = 0 OR stdev_lag = 0 THEN NULL ELSE "
        + _sql_round("ln(stdev_lag / stdev_val) + (stdev_val * stdev_val + (avg_val - mean_lag) * (avg_val - mean_lag))"
                     " / (2 * stdev_lag * stdev_lag) - 0.5", 4) + " END")

FEATURE_DRIFT_SQL = f"""
WITH paired AS ({PAIRED_FEATURE_STATS_SQL})
SELECT *, {_KLD} AS kld_drift_coeff FROM paired
WHERE avg_val IS NOT NULL AND mean_lag IS NOT NULL AND stdev_val IS NOT NULL AND stdev_lag IS NOT NULL
"""

LABELLED_FEATURE_STATS_SQL = f"""
WITH {TARGET_CTES_SQL},
attrs AS (SELECT * FROM customer_attributes),
rows AS (SELECT a.* FROM splits s JOIN attrs a ON s.canonical_id = a.canonical_id)
{' UNION ALL '.join(f"SELECT 1::BIGINT AS session_id, '{c}' AS column_name, {_sql_round(f'AVG({c})', 3)} AS avg_val, "
                    f"{_sql_round(f'STDDEV_SAMP({c})', 3)} AS stdev_val FROM rows" for c in MODEL_FEATURES)}
"""
