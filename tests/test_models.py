import math

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from custvalue.operators import features as FE
from custvalue.operators import models as M


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(3)
    x1, x2 = rng.integers(0, 50, 2000), rng.random(2000) * 10
    y = 3.0 + 0.5 * x1 - 2.0 * x2 + rng.normal(0, 0.1, 2000)
    rows = [(f"c{i}", int(a), float(b), float(t), "train" if i % 5 else "test")
            for i, (a, b, t) in enumerate(zip(x1, x2, y))]
    return spark.createDataFrame(rows, "canonical_id string, x1 long, x2 double, y double, split string")


def test_linear_matches_least_squares(planted):
    train = planted.where("split = 'train'")
    fit = M.train_linear(train, ["x1", "x2"], "y")
    pdf = train.toPandas()
    coef = np.linalg.lstsq(np.c_[np.ones(len(pdf)), pdf[["x1", "x2"]]], pdf["y"], rcond=None)[0]
    got = M.score_model(fit, planted, "canonical_id").toPandas().merge(planted.toPandas(), on="canonical_id")
    want = coef[0] + coef[1] * got.x1 + coef[2] * got.x2
    assert np.max(np.abs(got.predicted_target - want) / np.maximum(1, np.abs(want))) < 1e-6
    assert set(got.target) == {"y"}


def test_score_linear_paths_agree(spark):
    vec = spark.createDataFrame([("a", {"x": 3.0}), ("b", {}), ("c", {"x": 1.0, "u": 9.0, "0": 1.0})],
                                "canonical_id string, features map<string,double>")
    weights = spark.createDataFrame([("0", 1.0), ("x", 2.0)], "feature string, weight double")
    want = {"a": 7.0, "b": 1.0, "c": 3.0}
    for kw in ({}, {"salts": 1}, {"salts": 4}):
        got = {r[0]: r[1] for r in M.score_linear(vec, weights, "canonical_id", **kw).collect()}
        assert got == want


def test_sgd_shards_beat_the_mean(spark, planted):
    scaled = planted.withColumn("y", (F.col("y") - F.lit(-20.0)) / F.lit(50.0))
    vectors = FE.add_intercept(FE.vectorize_features(scaled, "canonical_id", ["x1", "x2"])).join(
        scaled.select("canonical_id", "y", "split"), "canonical_id")
    shards = M.train_sgd_shards(vectors.where("split = 'train'"), "canonical_id", "y", n_shards=3, options=M.LearnerOptions(epochs=3))
    rows = shards.collect()
    assert {r.shard for r in rows} == {0, 1, 2} and all(math.isfinite(r.weight) for r in rows)
    weights = M.average_weights(shards)
    pred = M.score_linear(vectors.where("split = 'test'"), weights, "canonical_id").join(vectors, "canonical_id")
    pdf = pred.toPandas()
    mean = scaled.where("split = 'train'").agg(F.avg("y")).first()[0]
    rmse = math.sqrt(((pdf.predicted_target - pdf.y) ** 2).mean())
    base = math.sqrt(((mean - pdf.y) ** 2).mean())
    assert rmse < base


def test_average_weights_ignores_missing_shards(spark):
    sw = spark.createDataFrame([(0, "a", 1.0), (1, "a", 3.0), (1, "b", 5.0)], "shard long, feature string, weight double")
    assert {r[0]: r[1] for r in M.average_weights(sw).collect()} == {"a": 2.0, "b": 5.0}


def test_boosted_trees(planted):
    with pytest.raises(ValueError):
        M.train_boosted_trees(planted, ["x1"], "y", "unknown")
    train, test = planted.where("split = 'train'"), planted.where("split = 'test'")
    fit = M.train_boosted_trees(train, ["x1", "x2"], "y", "lgb", max_iter=10)
    pdf = M.score_model(fit, test, "canonical_id").join(test, "canonical_id").toPandas()
    mean = train.agg(F.avg("y")).first()[0]
    assert math.sqrt(((pdf.predicted_target - pdf.y) ** 2).mean()) < math.sqrt(((mean - pdf.y) ** 2).mean())
    imp = M.tree_importances(fit)
    assert abs(sum(w for _, w in imp) - 1.0) < 1e-9 and all(w >= 0 for _, w in imp)


def test_boosted_trees_of_equal_rows(spark):
    """Rows with the same features are fitted as one, and the trees stay those of all rows."""
    rng = np.random.default_rng(7)
    rows = [(float(a), float(b), float(10 * a + b * b + rng.normal())) for a, b in zip(rng.integers(0, 6, 3000), rng.integers(0, 9, 3000))]
    rows += [(9.0, 9.0, 5000.0)] * 19  # too few for a leaf of their own
    train = spark.createDataFrame(rows, "a double, b double, y double")
    data, n_rows = M.weighted_rows(train, ["a", "b"], "y")
    assert (data.count(), n_rows) == (6 * 9 + 1, 3019)
    plain = GBTRegressor(featuresCol="_x", labelCol="y", seed=31, **M.BOOSTING_PRESETS["lgb"] | {"maxIter": 5}).fit(M.assembled(train, ["a", "b"]))
    fit = M.train_boosted_trees(train, ["a", "b"], "y", "lgb", max_iter=5)
    cells = M.assembled(data, ["a", "b"])
    want = [r.prediction for r in plain.transform(cells).orderBy("a", "b").collect()]
    got = [r.prediction for r in fit.model.transform(cells).orderBy("a", "b").collect()]
    assert np.allclose(got, want, rtol=1e-9)
    assert np.allclose(fit.model.featureImportances.toArray(), plain.featureImportances.toArray())


def test_more_customers_of_the_same_kinds_dont_enlarge_the_fit(spark, planted):
    more = planted.crossJoin(spark.range(20))
    sizes = [M.weighted_rows(df, ["x1"], "y")[0].count() for df in (planted, more)]
    assert sizes == [50, 50]
    once, often = (M.tree_importances(M.train_boosted_trees(df, ["x1"], "y", "xgb", max_iter=2)) for df in (planted, more))
    assert once == often == [("x1", 1.0)]


def test_repeated_ids_are_scored_row_by_row(spark):
    rows = spark.createDataFrame([("a", {"x": 1.0}), ("a", {"x": 3.0}), ("a", {"x": 3.0}), ("b", {})], "id string, features map<string,double>")
    for n in (1, 2_000):
        weights = spark.createDataFrame([("0", 1.0), ("x", 2.0)] + [(f"w{i}", 1.0) for i in range(n)], "feature string, weight double")
        got = sorted((r[0], r[1]) for r in M.score_linear(rows, weights, "id").collect())
        assert got == [("a", 3.0), ("a", 7.0), ("a", 7.0), ("b", 1.0)]


@pytest.mark.parametrize("option", [{"loss": k} for k in M.LOSS_SLOPES] + [{"optimizer": "adam", "eta": 0.03}, {"optimizer": "sgd", "eta": 0.5}]
                         + [{"regularizer": k} for k in M.REGULARIZERS])
def test_every_learner_option_beats_the_mean(option):
    rng = np.random.default_rng(5)
    x = np.column_stack([np.ones(600), rng.normal(size=600) * 1000, rng.uniform(size=600)])
    y = x @ [3.0, 0.02, 8.0] + rng.normal(size=600)
    error = x @ M.learn_weights(x, y, M.LearnerOptions(**option)) - y
    assert np.sqrt((error ** 2).mean()) < 0.5 * y.std()


def test_unknown_learner_options_are_refused():
    with pytest.raises(ValueError, match="unknown loss"):
        M.LearnerOptions(loss="cubic")
