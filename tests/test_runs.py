import tempfile

import pytest
from pyspark.sql import functions as F

from custvalue.plans import runs
from custvalue.sources.storage import read_history, read_snapshot
from custvalue.sources.tables import KEY, read_table


def test_launch_job_over_two_sessions(spark, odd):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/launch"
    days = 30
    for session, later in ((1, 0), (2, days * 86_400)):
        metrics = runs.customer_value_end_to_end(spark, odd, out, session, runs.DEFAULT_RUN_TS + later,
                                                 runs.DEFAULT_AS_OF + later, scale_target="minmax")
        rows = {r.evaluation_table: r for r in metrics.collect()}
        assert set(rows) == {"train", "test"} and {r.session_id for r in rows.values()} == {session}
        # scaled by the training rows, whose ends are then 0 and 1
        assert (rows["train"].min_target, rows["train"].max_target) == (0.0, 1.0)

    features = read_snapshot(spark, f"{out}/feature_tables/2")
    listed = read_table(spark, odd, "validation_customers").select(KEY).distinct()
    tested = features.where("split = 'test'").select(KEY)
    known = features.where("split = 'score'").select(KEY)
    assert sorted(tested.collect()) == sorted(listed.join(known, KEY, "left_semi").collect())

    # Same events, seen a month later: only the days since the last event drift. Every
    # feature has its row, indicators included.
    drift = {r.column_name: r for r in read_snapshot(spark, f"{out}/feature_drift").collect()}
    assert set(drift) == set(features.columns) - {KEY, "split", "total_spend_minmax"}
    assert {r.session_id for r in drift.values()} == {2}
    for name, row in drift.items():
        shift = days if name.startswith("days_since_") else 0
        assert row.avg_val - row.mean_lag == pytest.approx(shift)
        assert row.kld_drift_coeff == pytest.approx(shift ** 2 / (2 * row.stdev_val ** 2), abs=1e-4)
    assert drift["days_since_last_order"].kld_drift_coeff > 0
    predictions = read_snapshot(spark, f"{out}/prediction_drift").where(F.col("dataset") == "Predicted").collect()
    assert [(r.session_id, r.kld_drift_coeff) for r in predictions] == [(2, 0.0)]
    assert read_snapshot(spark, f"{out}/drift_alert").first().alert is False


def test_launch_with_the_averaged_linear_model(spark, odd):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/launch"
    rows = runs.launch_in_database_model(spark, odd, out).collect()
    assert len(rows) == len({r[KEY] for r in rows}) and {r.session_id for r in rows} == {1}
    metrics = {r.evaluation_table: r for r in read_history(spark, f"{out}/metrics").collect()}
    assert metrics["train"].rmse < metrics["train"].stddev_target
    mean = metrics["train"].avg_target
    assert all((r.cltv_prediction_category == "Above AVG") == (r.predicted_target >= mean) for r in rows if abs(r.predicted_target - mean) > 0.01)
    weights = read_history(spark, f"{out}/importances")
    assert {r.feature for r in weights.collect()} <= {"0", *read_snapshot(spark, f"{out}/feature_tables/1").columns}
    assert read_history(spark, f"{out}/scores").count() == read_snapshot(spark, f"{out}/attributes").count()
