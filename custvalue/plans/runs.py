"""Whole jobs: a model run, the in-database linear run, batch scoring, the drift job
and the end-to-end launch.

Every stored output is a history table partitioned by ``session_id`` (a rerun of a
session replaces only that session) or an atomic snapshot, under one output folder
per deployment (``out_dir``; by default a fresh folder under the cluster's shared
root).
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custvalue.operators import drift as D
from custvalue.operators import features as FE
from custvalue.operators import models as M
from custvalue.operators import reports as R
from custvalue.operators import splits as S
from custvalue.operators import targets as T
from custvalue.plans import monitoring as MON
from custvalue.plans.attributes import DEFAULT_AS_OF, build_customer_attributes, source, spine
from custvalue.plans.features import prepare_features
from custvalue.plans.models import DEFAULT_RUN_TS, MODEL_FEATURES, importance_frame, utc_date, utc_minutes
from custvalue.plans.targets import TARGET
from custvalue.sources.storage import (
    append_history,
    intermediate_tables,
    materialize,
    new_location,
    read_history,
    read_snapshot,
    write_snapshot,
)
from custvalue.sources.tables import EVENT_TABLES, KEY, read_table

#: The model that is learned on parts of the rows and applied by joins with its weights.
IN_DATABASE = "in_database"


def _history(out_dir: str, name: str) -> str:
    return f"{out_dir}/{name}"


def _read_session(spark: SparkSession, out_dir: str, name: str, session_id: int) -> DataFrame:
    return read_history(spark, _history(out_dir, name)).where(F.col("session_id") == session_id)


def run_model(spark: SparkSession, tables: DataFrame, fitted: FE.FeatureTransform, out_dir: str,
              session_id: int, run_ts: int = DEFAULT_RUN_TS, model: str = "linreg",
              label_threshold: str = "median", max_iter: int | None = None,
              learner: M.LearnerOptions = M.LearnerOptions()) -> DataFrame:
    """Fit the chosen regressor on the training feature rows, score train, test and
    scoring rows, and store metrics, importances, labelled predictions, label counts,
    histogram, prediction statistics and the run summary for ``session_id``.

    ``tables`` holds the feature tables with a ``split`` column (train, test,
    score). ``model`` is ``linreg``, a boosting preset or ``in_database``, the averaged
    linear model of ``learner``. Scores of all scoring rows are stored, too; labelled are
    the scoring rows against the median, or train and test rows against the mean of the
    training target. Returns the run's metrics rows.
    """
    label = fitted.label or fitted.target
    features = fitted.feature_names()
    train = tables.where(F.col("split") == "train")
    carried = ["split", F.col(label).alias("actual_target")]
    if model == IN_DATABASE:
        vectors = materialize(FE.add_intercept(tables.select(KEY, *carried, FE.feature_map(features).alias("features"))), "model_vectors")
        weights = materialize(M.average_weights(M.train_sgd_shards(vectors.where("split = 'train'"), KEY, "actual_target", options=learner)), "weights")
        scored = M.score_linear(vectors, weights, KEY, keep=["split", "actual_target"])
        importances = weights.select(F.lit(utc_minutes(run_ts)).alias("runtime"), "feature", "weight")
        params = learner.describe()
    else:
        if model == "linreg":
            fm = M.train_linear(train, features, label)
            pairs = M.linear_importances(fm)
        else:
            fm = M.train_boosted_trees(train, features, label, model, max_iter=max_iter)
            pairs = M.tree_importances(fm)
        scored = M.score_model(fm, tables, KEY, label, carried)
        importances = importance_frame(spark, pairs, session_id, run_ts)
        params = fm.describe()
    scored = materialize(scored, "scored_rows")
    pairs = scored.where(F.col("split").isin("train", "test"))

    metrics = R.regression_metrics(pairs, session_id)
    append_history(metrics.drop("session_id"), _history(out_dir, "metrics"), session_id, run_ts)
    append_history(R.binned_predictions(pairs, session_id), _history(out_dir, "binned_predictions"), session_id)
    append_history(importances, _history(out_dir, "importances"), session_id)
    append_history(scored.where("split = 'score'").select(KEY, "predicted_target"), _history(out_dir, "scores"), session_id)

    stats = T.target_stats(train, label)
    if label_threshold == "median":
        rows, threshold = scored.where(F.col("split") == "score"), stats.median
    else:
        rows, threshold = pairs, stats.avg_val
    labelled = R.label_predictions(rows, KEY, threshold, session_id, label)
    append_history(labelled.drop("session_id"), _history(out_dir, "predictions"), session_id)
    labelled = _read_session(spark, out_dir, "predictions", session_id)

    append_history(R.label_counts(labelled, session_id).drop("session_id"), _history(out_dir, "label_counts"),
                   session_id)
    append_history(R.prediction_histogram(labelled, session_id).drop("session_id"), _history(out_dir, "histogram"),
                   session_id)
    append_history(R.distribution_summary(labelled, session_id, label).drop("session_id"),
                   _history(out_dir, "prediction_stats"), session_id, run_ts)

    sizes = {r["split"]: r["count"] for r in tables.groupBy("split").count().collect()}
    summary = R.model_run_summary(spark, session_id, utc_date(run_ts), label, sizes.get("train", 0),
                                  sizes.get("test", 0), len(features), model, params, fitted.scale)
    append_history(summary.drop("session_id"), _history(out_dir, "run_summary"), session_id)

    index = R.run_index(read_history(spark, _history(out_dir, "metrics")), spark.conf.get("spark.sql.session.timeZone"))
    write_snapshot(index, f"{out_dir}/run_index")
    return _read_session(spark, out_dir, "metrics", session_id)


def train_and_evaluate_model_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                 session_id: int = 1, run_ts: int = DEFAULT_RUN_TS, model: str = "linreg") -> DataFrame:
    """Feature job then model run for one session; returns the run's metrics."""
    out_dir = out_dir or new_location(spark, "model_runs")
    tables, fitted = prepare_features(spark, tables_dir, dest=f"{out_dir}/feature_tables/{session_id}")
    return run_model(spark, tables, fitted, out_dir, session_id, run_ts, model)


def rerun_model_session(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        session_id: int = 1, run_ts: int = DEFAULT_RUN_TS) -> DataFrame:
    """Run a session, then run it again as a retry would: every history keeps exactly
    one copy of the session. Returns the metrics history."""
    out_dir = out_dir or new_location(spark, "model_runs")
    train_and_evaluate_model_run(spark, tables_dir, out_dir, session_id, run_ts)
    train_and_evaluate_model_run(spark, tables_dir, out_dir, session_id, run_ts)
    return read_history(spark, _history(out_dir, "metrics"))


def in_database_linear_model_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                 session_id: int = 1, run_ts: int = DEFAULT_RUN_TS,
                                 learner: M.LearnerOptions = M.LearnerOptions()) -> DataFrame:
    """Sparse feature maps of all selected features with intercept, online learners on
    shards, averaged weights, scoring by the weight table, all reports on the min-max
    scaled target and mean-based labels. Returns the run's metrics."""
    out_dir = out_dir or new_location(spark, "linear_runs")
    with intermediate_tables(spark):
        tables, fitted = prepare_features(spark, tables_dir, "minmax", scale_features=False, dest=f"{out_dir}/feature_tables/{session_id}")
        return run_model(spark, tables, fitted, out_dir, session_id, run_ts, IN_DATABASE, "mean", learner=learner)


def score_population(spark: SparkSession, tables_dir: str, weights_dest: str, predictions_dest: str,
                     target: str = TARGET, features: list[str] = ("total_orders", "distinct_items_ordered"),
                     as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Batch scoring: read the stored weight table, build each population customer's
    sparse feature map from its order attributes, score it (intercept always added,
    no customer dropped) and replace the prediction table."""
    from custvalue.operators import attributes as A
    weights = read_snapshot(spark, weights_dest).select("feature", "weight")
    lines = A.order_lines(source(spark, tables_dir, "order_events"))
    feats = A.order_core_attributes(lines, as_of).select(KEY, *features)
    population = spine(spark, tables_dir).join(feats, KEY, "left")
    vectors = FE.vectorize_features(population, KEY, list(features))
    scored = M.score_linear(vectors, weights, KEY).withColumn("target", F.lit(target))
    write_snapshot(scored, predictions_dest)
    return read_snapshot(spark, predictions_dest)


def model_drift_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    cutoffs: dict[int, int] = MON.DEFAULT_CUTOFFS, top_n: int = 100,
                    limit: float = MON.DEFAULT_DRIFT_LIMIT) -> DataFrame:
    """Drift job over a sequence of point-in-time runs.

    Each run fits the default linear model on its own labelled customers and stores
    importances and prediction statistics; then the latest run's top features are
    monitored: their statistics per run are appended, feature and prediction KL drift
    are written, and prediction drift is tested against ``limit``. Returns the alert.
    """
    out_dir = out_dir or new_location(spark, "drift_runs")
    asof = materialize(MON.attributes_as_of_cutoffs(spark, tables_dir, cutoffs), "attributes_as_of")
    for sid, cut in sorted(cutoffs.items()):
        rows = S.random_split(S.labelled_rows(asof.where(F.col("session_id") == sid), TARGET))
        fm = M.train_linear(rows.where(F.col("split") == "train"), MODEL_FEATURES, TARGET)
        append_history(importance_frame(spark, M.linear_importances(fm), sid, cut).drop("session_id"),
                       _history(out_dir, "importances"), sid)
        preds = (M.score_model(fm, rows, KEY, keep=[F.col(TARGET).alias("actual_target")])
                 .withColumn("session_id", F.lit(sid).cast("long")).withColumn("predicted_value", F.lit(TARGET)))
        append_history(MON.prediction_stats(preds).drop("session_id"), _history(out_dir, "prediction_stats"), sid, cut)

    monitored = [r["feature"] for r in D.top_features(read_history(spark, _history(out_dir, "importances")), top_n)
                 .collect()]
    stats = D.run_feature_stats(S.labelled_rows(asof, TARGET), monitored)
    for sid, cut in sorted(cutoffs.items()):
        append_history(stats.where(F.col("session_id") == sid).drop("session_id"), _history(out_dir, "feature_stats"),
                       sid, cut)
    fstats = read_history(spark, _history(out_dir, "feature_stats"))
    paired = D.previous_run_values(fstats, ["column_name"], {"avg_val": "mean_lag", "stdev_val": "stdev_lag"})
    fdrift = D.kl_drift(paired, "avg_val", "mean_lag", "stdev_val", "stdev_lag")
    write_snapshot(fdrift, f"{out_dir}/feature_drift")
    pdrift = MON.prediction_drift(read_history(spark, _history(out_dir, "prediction_stats")))
    write_snapshot(pdrift, f"{out_dir}/prediction_drift")
    return D.drift_alert(read_snapshot(spark, f"{out_dir}/prediction_drift"), limit)


def customer_value_end_to_end(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              session_id: int = 1, run_ts: int = DEFAULT_RUN_TS, as_of: int = DEFAULT_AS_OF,
                              model: str = "linreg", drift_limit: float = MON.DEFAULT_DRIFT_LIMIT,
                              monitored_features: int = 100, validation_list: bool = True, target: str = TARGET,
                              filters: dict[str, str] | None = None, learner: M.LearnerOptions = M.LearnerOptions(),
                              **feature_options) -> DataFrame:
    """Launch job for one session: attribute table, feature tables, model run with
    reports, then drift of this session's predictions and of its most important
    features, indicators included, against the previous sessions stored in the same
    ``out_dir``, and the alert for prediction drift beyond ``drift_limit``. Intermediate
    tables are removed at the end. Returns the run's metrics.

    ``model`` is one of those of ``run_model``. ``filters`` select rows of the event tables
    by conditions on their raw columns. The analysts' ``validation_customers`` are the test
    rows; without ``validation_list`` the test rows are a seeded part of the labelled ones.
    ``feature_options`` are those of ``prepare_features``, such as ``scale_target`` or
    ``exclude``."""
    out_dir = out_dir or new_location(spark, "customer_value")
    with intermediate_tables(spark):
        attrs = build_customer_attributes(spark, tables_dir, f"{out_dir}/attributes", as_of, filters)
        validation = read_table(spark, tables_dir, "validation_customers") if validation_list else None
        tables, fitted = prepare_features(spark, tables_dir, dest=f"{out_dir}/feature_tables/{session_id}",
                                          attributes=attrs, validation=validation, target=target, **feature_options)
        metrics = run_model(spark, tables, fitted, out_dir, session_id, run_ts, model,
                            "mean" if model == IN_DATABASE else "median", learner=learner)
        stats = read_history(spark, _history(out_dir, "prediction_stats")).select(
            "session_id", "run_ts", "dataset", "predicted_value", "mean", F.col("stdev"))
        write_snapshot(MON.prediction_drift(stats), f"{out_dir}/prediction_drift")
        write_snapshot(D.drift_alert(read_snapshot(spark, f"{out_dir}/prediction_drift"), drift_limit), f"{out_dir}/drift_alert")
        top = {r["feature"] for r in D.top_features(read_history(spark, _history(out_dir, "importances")), monitored_features).collect()}
        monitored = [f for f in fitted.feature_names() if f in top]
        # statistics are those of unscaled features, so that they compare between sessions
        rows = replace(fitted, scale=False).apply(S.labelled_rows(attrs, target))
        append_history(D.run_feature_stats(rows, monitored, by=None), _history(out_dir, "feature_stats"), session_id, run_ts)
        paired = D.previous_run_values(read_history(spark, _history(out_dir, "feature_stats")), ["column_name"],
                                       {"avg_val": "mean_lag", "stdev_val": "stdev_lag"})
        write_snapshot(D.kl_drift(paired, "avg_val", "mean_lag", "stdev_val", "stdev_lag"), f"{out_dir}/feature_drift")
    return metrics


def repeated_launch_drift(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          launches: tuple[tuple[int, int], ...] = ((1, 1727740800), (2, DEFAULT_AS_OF))) -> DataFrame:
    """Launch the job for several sessions, each on the events before its own time, and
    give the last session's drift of every model feature from the session before."""
    out_dir = out_dir or new_location(spark, "launches")
    for session_id, as_of in launches:
        customer_value_end_to_end(spark, tables_dir, out_dir, session_id, as_of, as_of, validation_list=False,
                                  filters={name: f"time < {as_of}" for name in EVENT_TABLES})
    return read_snapshot(spark, f"{out_dir}/feature_drift").where(F.col("session_id") == launches[-1][0]).select(
        "session_id", "column_name", "avg_val", "stdev_val", "mean_lag", "stdev_lag", "kld_drift_coeff")


def launch_in_database_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None, session_id: int = 1) -> DataFrame:
    """Launch the job with the averaged linear model on unscaled features; gives the
    labelled predictions of the train and test customers."""
    out_dir = out_dir or new_location(spark, "launches")
    customer_value_end_to_end(spark, tables_dir, out_dir, session_id, model=IN_DATABASE, validation_list=False, scale_features=False)
    return _read_session(spark, out_dir, "predictions", session_id).select(
        "session_id", KEY, "target", "predicted_target", "actual_target", "cltv_prediction_category")
