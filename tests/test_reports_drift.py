from pyspark.sql import functions as F

from custvalue.operators import drift as D
from custvalue.operators import reports as R
from custvalue.sources import storage as ST


def test_regression_metrics_example(spark):
    pairs = spark.createDataFrame([("a", "test", 1.0, 1.0), ("b", "test", 2.0, 2.0), ("c", "test", 3.0, 3.0),
                                   ("d", "test", 6.0, 4.0)],
                                  "canonical_id string, split string, predicted_target double, actual_target double")
    r = R.regression_metrics(pairs, 7).first()
    assert (r.session_id, r.rmse, r.mae, r.r2, r.avg_target, r.stddev_target, r.rmse_stddev_ratio) == \
        (7, 1.0, 0.5, 0.2, 2.5, 1.12, 0.89)
    assert (r.min_target, r.q1, r.median_target, r.q3, r.max_target) == (1.0, 1.0, 2.0, 3.0, 4.0)


def test_labels_by_mean_and_median(spark):
    rows = spark.createDataFrame([("a", 35.0, 1.0), ("b", None, 2.0)],
                                 "canonical_id string, predicted_target double, actual_target double")
    by_mean = {r.canonical_id: r.cltv_prediction_category for r in
               R.label_predictions(rows, "canonical_id", 40.0, 1, "y").collect()}
    by_median = {r.canonical_id: r.cltv_prediction_category for r in
                 R.label_predictions(rows, "canonical_id", 30.0, 1, "y").collect()}
    assert by_mean == {"a": "Below AVG", "b": "Below AVG"} and by_median == {"a": "Above AVG", "b": "Below AVG"}
    counts = R.label_counts(R.label_predictions(rows, "canonical_id", 30.0, 1, "y")).collect()
    assert sum(r.cltv_counts for r in counts) == 2


def test_distribution_summary_example(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 10.0, 20.0]
    rows = spark.createDataFrame([(str(i), v, v) for i, v in enumerate(vals)] + [("x", None, 5.0)],
                                 "canonical_id string, actual_target double, predicted_target double")
    out = {r.dataset: r for r in R.distribution_summary(rows, 1, "y").collect()}
    o = out["Original"]
    assert (o["count"], o.q1_25, o.q2_50, o.q3_75, o.iqr) == (6, 2.0, 3.0, 10.0, 8.0)
    assert round(o.skew, 5) == 1.17827 and round(o.kurt, 5) == 2.19537
    assert out["Predicted"]["count"] == 6


def test_histogram_laws(spark):
    few = spark.createDataFrame([(float(v),) for v in [1, 1, 2, 3, 3, 3]], "predicted_target double")
    got = sorted((r.label_num, r.bin_cnt, r.label_str) for r in R.prediction_histogram(few, 1).collect())
    assert got == [(1.0, 2.0, "1.0"), (2.0, 1.0, "2.0"), (3.0, 3.0, "3.0")]
    many = spark.range(1000).select((F.col("id") * 12345.678).alias("predicted_target"))
    h = R.prediction_histogram(many, 1).collect()
    assert len(h) <= 10 and sum(r.bin_cnt for r in h) == 1000 and all("E" not in r.label_str for r in h)


def test_metrics_with_weights_order(spark):
    metrics = spark.createDataFrame([(1, "train"), (2, "test")], "session_id long, evaluation_table string")
    weights = spark.createDataFrame([(1, "0", 10.0), (1, "total_orders", 20.0), (1, "items", 0.5), (1, "neg", -3.0)],
                                    "session_id long, feature string, weight double")
    out = {r.session_id: r for r in R.metrics_with_weights(metrics, weights).collect()}
    assert out[1].features == ["total_orders", "0", "items", "neg"] and out[1].weights == [20.0, 10.0, 0.5, -3.0]
    assert out[2].features is None


def test_drift_pairs_alert_and_top_features(spark):
    stats = spark.createDataFrame([(1, "a", 0.0, 1.0), (2, "a", 1.0, 2.0), (3, "b", 5.0, 1.0), (3, "a", 1.0, 2.0),
                                   (1, "b", 5.0, 1.0)], "session_id long, column_name string, avg_val double, stdev_val double")
    paired = D.previous_run_values(stats, ["column_name"], {"avg_val": "mean_lag", "stdev_val": "stdev_lag"})
    drift = {(r.session_id, r.column_name): r.kld_drift_coeff for r in
             D.kl_drift(paired, "avg_val", "mean_lag", "stdev_val", "stdev_lag").collect()}
    assert drift == {(2, "a"): 1.3069, (3, "a"): 0.0, (3, "b"): 0.0}

    schema = "session_id long, dataset string, kld_drift_coeff double"
    assert D.drift_alert(spark.createDataFrame([(1, "Predicted", 5.0)], schema), 5.0).first().alert is False
    assert D.drift_alert(spark.createDataFrame([(1, "Predicted", 9.0), (2, "Predicted", 5.5), (3, "Original", 99.0)],
                                               schema), 5.0).first().asDict() == \
        {"session_id": 2, "kld_drift_coeff": 5.5, "drift_limit": 5.0, "alert": True}
    assert D.drift_alert(spark.createDataFrame([(1, "Predicted", float("nan"))], schema), 5.0).first().alert is False
    empty = D.drift_alert(spark.createDataFrame([], schema), 5.0).first()
    assert (empty.session_id, empty.kld_drift_coeff, empty.alert) == (None, None, False)

    imp = spark.createDataFrame([(1, "x", 100.0), (2, "0", 1000.0), (2, "b", -3.0), (2, "a", 3.0), (2, "c", 1.0)],
                                "session_id long, feature string, weight double")
    assert [(r.rank, r.feature) for r in D.top_features(imp, 2).collect()] == [(1, "a"), (2, "b")]


def test_attributes_as_of_cutoffs_brute_force(spark):
    rows = [("a", 5, 1, "x", 1.0), ("a", 15, 2, "y", 2.0), ("a", None, 3, "z", 4.0), ("b", 25, 4, "x", 8.0),
            (None, 1, 5, "q", 16.0), ("a", 15, 2, "y", 2.0)]
    df = spark.createDataFrame(rows, "canonical_id string, tstamp long, order_id long, item_name string, unit_price double")
    got = {(r.session_id, r.canonical_id): (r.total_spend, r.total_orders, r.distinct_items_ordered)
           for r in D.attributes_as_of_cutoffs(df, {1: 10, 2: 20, 3: 30}).collect()}
    assert got == {(1, "a"): (1.0, 1, 1), (2, "a"): (5.0, 2, 2), (3, "a"): (5.0, 2, 2), (3, "b"): (8.0, 1, 1)}


def test_snapshot_and_history(spark, tmp_path):
    dest = str(tmp_path / "snap")
    ST.write_snapshot(spark.createDataFrame([("old",)], "k string"), dest)
    ST.write_snapshot(spark.createDataFrame([("new",), ("new2",)], "k string"), dest)
    assert sorted(r.k for r in ST.read_snapshot(spark, dest).collect()) == ["new", "new2"]
    hist = str(tmp_path / "hist")
    for sid, n in [(1, 10), (2, 20), (3, 30), (2, 21)]:
        ST.append_history(spark.createDataFrame([(n,)], "n long"), hist, sid, 1700000000 + sid)
    got = sorted((r.session_id, r.n) for r in ST.read_history(spark, hist).collect())
    assert got == [(1, 10), (2, 21), (3, 30)]


def test_equal_predictions_share_a_bin(spark):
    rows = [("test", p, 1.0) for p in (10.0, 10.0, 30.0, 40.0)] + [("train", float(k), k * 2.0) for k in range(25)]
    got = R.binned_predictions(spark.createDataFrame(rows, "split string, predicted_target double, actual_target double"), 3).collect()
    bins = {(r.evaluation_table, r.bin): (r.customers, r.min_predicted, r.max_predicted, r.avg_actual) for r in got}
    assert {k: v for k, v in bins.items() if k[0] == "test"} == {("test", 1): (2, 10.0, 10.0, 1.0), ("test", 6): (1, 30.0, 30.0, 1.0), ("test", 8): (1, 40.0, 40.0, 1.0)}
    for k in range(25):
        _, low, high, _ = bins["train", 10 * k // 25 + 1]
        assert low <= k <= high


def test_point_in_time_attributes_copy_no_line(spark):
    # Made-up lines: an order and an item that come back later, and a line without an order, item or price.
    rows = [("a", 5, 1, "Pen", 1.0), ("a", 15, 1, "Ink", 2.0), ("a", 25, 2, "pen ", 4.0), ("b", 15, None, None, None)]
    df = spark.createDataFrame(rows, "canonical_id string, tstamp long, order_id long, item_name string, unit_price double")
    out = D.attributes_as_of_cutoffs(df, {1: 10, 2: 20, 3: 30})
    assert sorted(map(tuple, out.collect())) == [
        (1, "a", 1.0, 1, 1, 0), (2, "a", 3.0, 1, 2, 0), (2, "b", 0.0, 0, 0, 0), (3, "a", 7.0, 2, 2, 0), (3, "b", 0.0, 0, 0, 0)]
    assert "Expand" not in out._jdf.queryExecution().optimizedPlan().toString()
