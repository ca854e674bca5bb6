"""Model jobs: fit, score and store importances and run summaries.

The default feature set is the order-history triple below; the target is
``total_spend``. Features come from one aggregation of the order lines, NULL
features count as 0, and the modelling rows are written once to the shared folder
before fitting so that the fit and every scoring pass reuse them.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from custvalue.operators import features as FE
from custvalue.operators import models as M
from custvalue.operators import reports as R
from custvalue.operators import targets as T
from custvalue.plans.targets import TARGET, scored_customers, split_base
from custvalue.sources.storage import append_history, materialize, new_location, read_history
from custvalue.sources.tables import KEY

MODEL_FEATURES = ["total_orders", "distinct_items_ordered", "days_since_last_order"]
# Run time stamped on the stored model outputs by default: 2025-01-01 00:00 UTC.
DEFAULT_RUN_TS = 1735689600

IMPORTANCE_SCHEMA = StructType([StructField("runtime", StringType()), StructField("session_id", LongType()),
                                StructField("feature", StringType()), StructField("weight", DoubleType())])


def utc_minutes(ts: int) -> str:
    return datetime.fromtimestamp(ts, tz=timezone.utc).strftime("%Y-%m-%d %H:%M")


def utc_date(ts: int) -> str:
    return datetime.fromtimestamp(ts, tz=timezone.utc).strftime("%Y-%m-%d")


def modelling_rows(spark: SparkSession, tables_dir: str, features: list[str] = MODEL_FEATURES) -> DataFrame:
    """Labelled customers with split, target and features, written once."""
    rows = split_base(spark, tables_dir, order_columns=features)
    return materialize(rows, "modelling_rows")


def scoring_rows(spark: SparkSession, tables_dir: str, features: list[str] = MODEL_FEATURES) -> DataFrame:
    """Every spine customer with its features (NULL without orders)."""
    return scored_customers(spark, tables_dir, order_columns=features)


def fit_linear(rows: DataFrame, features: list[str] = MODEL_FEATURES, label: str = TARGET) -> M.FittedModel:
    return M.train_linear(rows.where(F.col("split") == "train"), features, label)


def linear_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares predictions for the train and test customers."""
    rows = modelling_rows(spark, tables_dir)
    fitted = fit_linear(rows)
    return M.score_model(fitted, rows, KEY, keep=["split"]).select(KEY, "split", "predicted_target")


def linear_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The least-squares model applied to every customer, in the target's units."""
    fitted = fit_linear(modelling_rows(spark, tables_dir))
    return M.score_model(fitted, scoring_rows(spark, tables_dir), KEY, TARGET)


def importance_frame(spark: SparkSession, pairs: list[tuple[str, float]], session_id: int, run_ts: int) -> DataFrame:
    return spark.createDataFrame([(utc_minutes(run_ts), int(session_id), f, float(w)) for f, w in pairs],
                                 IMPORTANCE_SCHEMA)


def store_importances(spark: SparkSession, pairs: list[tuple[str, float]], session_id: int, run_ts: int,
                      dest: str) -> DataFrame:
    """Append a run's importances to the history; returns that run read back."""
    append_history(importance_frame(spark, pairs, session_id, run_ts).drop("session_id"), dest, session_id)
    hist = read_history(spark, dest)
    return hist.where(F.col("session_id") == session_id).select("runtime", "session_id", "feature", "weight")


def linear_importance_run(spark: SparkSession, tables_dir: str, session_id: int = 1,
                          run_ts: int = DEFAULT_RUN_TS, dest: str | None = None) -> DataFrame:
    fitted = fit_linear(modelling_rows(spark, tables_dir))
    return store_importances(spark, M.linear_importances(fitted), session_id, run_ts,
                             dest or new_location(spark, "importance_history"))


def boosted_tree_predictions(spark: SparkSession, tables_dir: str, preset: str = "lgb") -> DataFrame:
    """Gradient-boosted trees fitted on the training customers, scored on the test ones."""
    rows = modelling_rows(spark, tables_dir)
    fitted = M.train_boosted_trees(rows.where(F.col("split") == "train"), MODEL_FEATURES, TARGET, preset)
    return M.score_model(fitted, rows.where(F.col("split") == "test"), KEY).select(KEY, "predicted_target")


def tree_importance_run(spark: SparkSession, tables_dir: str, preset: str = "lgb", session_id: int = 1,
                        run_ts: int = DEFAULT_RUN_TS, dest: str | None = None) -> DataFrame:
    rows = modelling_rows(spark, tables_dir)
    fitted = M.train_boosted_trees(rows.where(F.col("split") == "train"), MODEL_FEATURES, TARGET, preset)
    return store_importances(spark, M.tree_importances(fitted), session_id, run_ts,
                             dest or new_location(spark, "importance_history"))


def scaled_training_vectors(spark: SparkSession, tables_dir: str, method: str = "minmax") -> tuple[DataFrame, str]:
    """Sparse feature maps with intercept and the scaled label for every labelled
    customer (``split`` kept); the label is scaled with training statistics."""
    rows = modelling_rows(spark, tables_dir)
    stats = T.target_stats(rows.where(F.col("split") == "train"), TARGET)
    label = f"{TARGET}_{method}"
    scaled = T.scale_target(rows, TARGET, stats, [method])
    vectors = FE.add_intercept(FE.vectorize_features(scaled, KEY, MODEL_FEATURES))
    return vectors.join(scaled.select(KEY, "split", label), KEY), label


def sgd_shard_weights(spark: SparkSession, tables_dir: str, rows_per_shard: int = 250_000) -> DataFrame:
    """Per-shard AdaGrad weights learned on the training customers' scaled target."""
    vectors, label = scaled_training_vectors(spark, tables_dir)
    return M.train_sgd_shards(vectors.where(F.col("split") == "train"), KEY, label,
                              rows_per_shard=rows_per_shard)


def model_summary_run(spark: SparkSession, tables_dir: str, session_id: int = 1, run_ts: int = DEFAULT_RUN_TS,
                      dest: str | None = None) -> DataFrame:
    """Fit the default linear model and append its one-row run summary to history."""
    rows = modelling_rows(spark, tables_dir)
    fitted = fit_linear(rows)
    sizes = {r["split"]: r["count"] for r in rows.groupBy("split").count().collect()}
    summary = R.model_run_summary(spark, session_id, utc_date(run_ts), TARGET, sizes.get("train", 0),
                                  sizes.get("test", 0), len(fitted.features), fitted.kind, fitted.describe(),
                                  scale_features=False)
    dest = dest or new_location(spark, "run_summary_history")
    append_history(summary.drop("session_id"), dest, session_id)
    return read_history(spark, dest).where(F.col("session_id") == session_id).select(*summary.columns)
