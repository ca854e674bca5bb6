"""Accuracy, labels and distribution reports of a model run.

All statistics are distributed aggregates grouped by a handful of labels (split or
dataset); exact quartiles use the bounded quantile search of ``operators.quantiles``.
Only the few resulting numbers reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from custvalue.functions.columns import round_half_away
from custvalue.operators.quantiles import exact_quantiles

ABOVE, BELOW = "Above AVG", "Below AVG"
QUARTILES = (0.25, 0.5, 0.75)


def actual_vs_predicted(predictions: DataFrame, actuals: DataFrame, key: str,
                        actual: str = "actual_target") -> DataFrame:
    """Pair each labelled customer's actual target with its prediction (inner join)."""
    return predictions.select(key, "predicted_target").join(actuals.select(key, F.col(actual).alias("actual_target")),
                                                            key, "inner")


def _quartile_map(df: DataFrame, value: str, by: str) -> dict:
    return exact_quantiles(df, value, list(QUARTILES), by=by)


def regression_metrics(pairs: DataFrame, session_id: int, split_col: str = "split") -> DataFrame:
    """Per split: RMSE, MAE, R^2 (against the population variance of the actuals),
    mean and population stddev of the actuals and RMSE/stddev, each rounded to 2
    places; min, quartiles and max of the actuals unrounded."""
    e = F.col("predicted_target") - F.col("actual_target")
    agg = pairs.groupBy(split_col).agg(
        F.sqrt(F.avg(e * e)).alias("_rmse"),
        F.avg(F.abs(e)).alias("_mae"),
        F.avg(e * e).alias("_mse"),
        F.var_pop("actual_target").alias("_var"),
        F.avg("actual_target").alias("_avg"),
        F.stddev_pop("actual_target").alias("_sd"),
        F.min("actual_target").alias("min_target"),
        F.max("actual_target").alias("max_target"),
    )
    q = _quartile_map(pairs, "actual_target", split_col)
    spark = pairs.sparkSession
    qdf = spark.createDataFrame([(g, v[0.25], v[0.5], v[0.75]) for g, v in q.items()],
                                StructType([StructField(split_col, StringType()), StructField("q1", DoubleType()),
                                            StructField("median_target", DoubleType()),
                                            StructField("q3", DoubleType())]))
    out = agg.join(F.broadcast(qdf), split_col, "left")
    return out.select(
        F.lit(int(session_id)).cast("long").alias("session_id"),
        F.col(split_col).alias("evaluation_table"),
        round_half_away("_rmse", 2).alias("rmse"),
        round_half_away("_mae", 2).alias("mae"),
        round_half_away(1 - F.try_divide("_mse", "_var"), 2).alias("r2"),
        round_half_away("_avg", 2).alias("avg_target"),
        F.col("median_target"),
        round_half_away("_sd", 2).alias("stddev_target"),
        round_half_away(F.try_divide("_rmse", "_sd"), 2).alias("rmse_stddev_ratio"),
        F.col("min_target").cast("double"), "q1", "q3", F.col("max_target").cast("double"),
    )


def label_predictions(rows: DataFrame, key: str, threshold: float | None, session_id: int, target: str) -> DataFrame:
    """``Above AVG`` when the prediction is at least the threshold, otherwise (NULL
    prediction included) ``Below AVG``."""
    above = F.coalesce(F.col("predicted_target") >= F.lit(threshold), F.lit(False))
    return rows.select(
        F.lit(int(session_id)).cast("long").alias("session_id"), key, F.lit(target).alias("target"),
        F.col("predicted_target").cast("double"), F.col("actual_target").cast("double"),
        F.when(above, F.lit(ABOVE)).otherwise(F.lit(BELOW)).alias("cltv_prediction_category"))


def label_counts(labelled: DataFrame, session_id: int | None = None) -> DataFrame:
    """Customers per prediction label of one run (the newest when not given)."""
    if session_id is None:
        session_id = labelled.agg(F.max("session_id")).first()[0]
    cur = labelled.where(F.col("session_id") == F.lit(session_id))
    return (cur.groupBy("session_id", "cltv_prediction_category")
            .agg(F.count(F.lit(1)).alias("cltv_counts")))


def _sample_kurtosis(n, g2):
    return F.when(n >= 4, ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)))


def distribution_summary(labelled: DataFrame, session_id: int, predicted_value: str) -> DataFrame:
    """Actual ('Original') and predicted ('Predicted') distributions of rows with an
    actual: count, mean, sample stddev, min, exact quartiles, max, IQR, population
    skewness and sample excess kurtosis (NULL below 4 rows). Unrounded."""
    rows = labelled.where(F.col("actual_target").isNotNull())
    long = rows.select(F.inline(F.array(
        F.struct(F.lit("Original").alias("dataset"), F.col("actual_target").cast("double").alias("v")),
        F.struct(F.lit("Predicted").alias("dataset"), F.col("predicted_target").cast("double").alias("v")),
    )))
    agg = long.groupBy("dataset").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("stdev"),
        F.min("v").alias("min_val"), F.max("v").alias("max_val"),
        F.skewness("v").alias("skew"), F.kurtosis("v").alias("_g2"))
    q = _quartile_map(long, "v", "dataset")
    spark = labelled.sparkSession
    qdf = spark.createDataFrame([(g, v[0.25], v[0.5], v[0.75]) for g, v in q.items()],
                                "dataset string, q1_25 double, q2_50 double, q3_75 double")
    out = agg.join(F.broadcast(qdf), "dataset", "left")
    n = F.col("count").cast("double")
    return out.select(
        "dataset", F.lit(predicted_value).alias("predicted_value"), "count", "mean", "stdev", "min_val",
        "q1_25", "q2_50", "q3_75", "max_val", (F.col("q3_75") - F.col("q1_25")).alias("iqr"),
        "skew", _sample_kurtosis(n, F.col("_g2")).alias("kurt"),
        F.lit(int(session_id)).cast("long").alias("session_id"))


def split_distribution_summary(pairs: DataFrame, session_id: int, run_time: str, split_col: str = "split") -> DataFrame:
    """Actual and predicted distributions per split (``<split>_actual``,
    ``<split>_predicted``): min, exact quartiles, mean, max, IQR, sample stddev and
    variance. Unrounded."""
    long = pairs.select(F.inline(F.array(
        F.struct(F.concat(F.col(split_col), F.lit("_actual")).alias("source"),
                 F.col("actual_target").cast("double").alias("v")),
        F.struct(F.concat(F.col(split_col), F.lit("_predicted")).alias("source"),
                 F.col("predicted_target").cast("double").alias("v")),
    )))
    agg = long.groupBy("source").agg(
        F.min("v").alias("min_val"), F.avg("v").alias("avg_val"), F.max("v").alias("max_val"),
        F.stddev_samp("v").alias("stdev"), F.var_samp("v").alias("var"))
    q = _quartile_map(long, "v", "source")
    spark = pairs.sparkSession
    qdf = spark.createDataFrame([(g, v[0.25], v[0.5], v[0.75]) for g, v in q.items()],
                                "source string, q1 double, median double, q3 double")
    out = agg.join(F.broadcast(qdf), "source", "left")
    return out.select(
        F.lit(run_time).alias("run_time"), F.lit(int(session_id)).cast("long").alias("session_id"), "source",
        "min_val", "q1", "avg_val", "median", "q3", "max_val", (F.col("q3") - F.col("q1")).alias("iqr"),
        "stdev", "var")


def binned_predictions(pairs: DataFrame, session_id: int, split_col: str = "split", bins: int = 10) -> DataFrame:
    """Predicted and actual averages by height of the prediction, for every split.

    A row is in bin ``floor(bins * s / n) + 1``, where ``s`` of the split's ``n`` rows have
    a smaller prediction; equal predictions share a bin, and a bin without rows is left
    out. That is one more than the number of the split's quantiles below the prediction,
    so rows needn't be ranked."""
    edges = exact_quantiles(pairs, "predicted_target", [k / bins for k in range(1, bins)], by=split_col)
    cuts = F.broadcast(pairs.sparkSession.createDataFrame([(split, [float(v) for v in own.values()]) for split, own in edges.items()], "_split string, _cuts array<double>"))
    bin_ = F.size(F.filter("_cuts", lambda c: c < F.col("predicted_target"))) + 1
    return (pairs.join(cuts, F.col(split_col) == F.col("_split")).groupBy(F.col(split_col).alias("evaluation_table"), bin_.cast("long").alias("bin"))
            .agg(F.count("*").alias("customers"), F.min("predicted_target").alias("min_predicted"), F.max("predicted_target").alias("max_predicted"),
                 F.avg("predicted_target").alias("avg_predicted"), F.avg("actual_target").alias("avg_actual"))
            .select(F.lit(int(session_id)).cast("long").alias("session_id"), "*"))


def prediction_histogram(labelled: DataFrame, session_id: int, bins: int = 10) -> DataFrame:
    """Adaptive-centroid histogram of the predictions (a mergeable, bounded
    aggregate): centre rounded to 1 place as a number and as plain decimal text,
    and the count of values nearest it."""
    value = F.col("predicted_target").cast("double")
    centres = labelled.agg(F.histogram_numeric(value, F.lit(bins)).alias("h")).select(F.array_distinct(F.col("h.x")).alias("centres"))
    # One row of at most `bins` centres goes to every prediction, which counts at the nearest.
    nearest = F.array_min(F.transform("centres", lambda c: F.struct(F.abs(F.col("value") - c).alias("gap"), c.alias("x"))))["x"]
    rows = (labelled.select(value.alias("value")).where("value is not null").crossJoin(F.broadcast(centres))
            .groupBy(nearest.alias("x")).agg(F.count("*").alias("y")))
    num = F.round(F.col("x"), 1)
    return rows.select(
        F.lit(int(session_id)).cast("long").alias("session_id"),
        num.cast("decimal(38,1)").cast("string").alias("label_str"),
        num.cast("double").alias("label_num"),
        F.col("y").cast("double").alias("bin_cnt"))


RUN_SUMMARY_SCHEMA = StructType([
    StructField("session_id", LongType()), StructField("rundate", StringType()), StructField("target", StringType()),
    StructField("train_size", LongType()), StructField("test_size", LongType()),
    StructField("features_count", LongType()), StructField("model_type", StringType()),
    StructField("model_params", StringType()), StructField("scale_features", StringType()),
])


def model_run_summary(spark: SparkSession, session_id: int, rundate: str, target: str, train_size: int,
                      test_size: int, features_count: int, model_type: str, model_params: str,
                      scale_features: bool) -> DataFrame:
    """One-row description of a model run."""
    return spark.createDataFrame([(int(session_id), rundate, target, int(train_size), int(test_size),
                                   int(features_count), model_type, model_params,
                                   "yes" if scale_features else "no")], RUN_SUMMARY_SCHEMA)


def run_index(metrics_history: DataFrame, time_zone: str) -> DataFrame:
    """Distinct ``(rundate, session_id)`` of a metrics history (``run_ts`` as UTC date)."""
    from custvalue.functions.columns import utc_text
    return metrics_history.select(utc_text("run_ts", "yyyy-MM-dd", time_zone).alias("rundate"),
                                  F.col("session_id").cast("long")).distinct()


def metrics_with_weights(metrics: DataFrame, weights: DataFrame, places: int = 4) -> DataFrame:
    """Each metrics row with its session's model as parallel ``features`` and
    ``weights`` arrays, by signed weight descending (ties by feature); NULL arrays
    when the session has no weights."""
    packed = weights.groupBy("session_id").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("weight")).alias("neg_w"), F.col("feature").alias("f"))))
        .alias("_p"))
    packed = packed.select(
        "session_id",
        F.transform("_p", lambda p: p["f"]).alias("features"),
        F.transform("_p", lambda p: F.round(-p["neg_w"], places)).alias("weights"))
    return metrics.join(packed, "session_id", "left")


def metrics_with_params(metrics: DataFrame, params: DataFrame) -> DataFrame:
    """Each metrics row with its session's hyperparameters (inner join)."""
    return metrics.join(params, "session_id", "inner")
