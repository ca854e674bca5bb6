import math
import random

from pyspark.sql import functions as F

from custvalue.operators import splits as S
from custvalue.operators import targets as T
from custvalue.operators.quantiles import exact_quantiles


def _brute(values, p):
    s = sorted(values)
    return s[max(1, math.ceil(p * len(s))) - 1]


def test_exact_quantiles_against_brute_force(spark):
    rnd = random.Random(7)
    vals = [rnd.choice([1.0, -2.5, 3.25]) * rnd.randint(0, 500) for _ in range(5000)]
    df = spark.createDataFrame([(v, "g" if i % 3 else "h") for i, v in enumerate(vals)] + [(None, "g"), (float("nan"), "h")],
                               "x double, grp string")
    probs = [0.01, 0.25, 0.5, 0.75, 1.0]
    for bins in (4096, 5):  # few passes, or many
        got = exact_quantiles(df, "x", probs, bins=bins)[None]
        assert got == {p: _brute(vals, p) for p in probs}
        by = exact_quantiles(df, "x", probs, by="grp", bins=bins)
        for g in ("g", "h"):
            part = [v for i, v in enumerate(vals) if ("g" if i % 3 else "h") == g]
            assert by[g] == {p: _brute(part, p) for p in probs}


def test_exact_quantiles_of_ties_and_extremes(spark):
    # Two huge tie groups and a thin spread tail.
    vals = [5.0] * 3000 + [7.0] * 3000 + [5.0 + i / 1000 for i in range(1, 1000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    probs = [0.1, 0.4, 0.5, 0.55, 0.9, 1.0]
    got = exact_quantiles(df, "x", probs, bins=4)[None]
    assert got == {p: _brute(vals, p) for p in probs}
    vals = [float("-inf"), -1.7e308, -5e-324, 0.0, 5e-324, 1.5, 1.7e308, float("inf")]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    probs = [0.1, 0.25, 0.3, 0.5, 0.6, 0.75, 0.8, 1.0]
    assert exact_quantiles(df, "x", probs)[None] == {p: _brute(vals, p) for p in probs}
    assert exact_quantiles(df.where("x is null"), "x", [0.5]) == {None: {0.5: None}}


def test_target_stats_example(spark):
    df = spark.createDataFrame([(v,) for v in [10.0, 20.0, 30.0, 40.0, 100.0]], "y double")
    s = T.target_stats(df, "y")
    assert (s.min_val, s.max_val, s.avg_val, s.stdev_val, s.q1, s.median, s.q3) == (10, 100, 40, 35.355, 20, 30, 40)
    approx = T.target_stats(df, "y", exact=False)
    assert approx.q1 <= approx.median <= approx.q3


def test_scalings_example(spark):
    stats = T.TargetStats(10.0, 100.0, 40.0, 35.355, 20.0, 30.0, 40.0)
    df = spark.createDataFrame([(20.0,), (-5.0,), (-1.0,), (None,)], "y double")
    out = T.scale_target(df, "y", stats, ["minmax", "zscore", "ln", "robust"]).collect()
    assert tuple(out[0])[1:] == (0.11111, -0.56569, 3.04452, -0.5)
    assert out[1]["y_ln"] == 0.0 and out[2]["y_ln"] is None
    assert all(v is None for v in tuple(out[3])[1:])


def test_zero_spreads_give_null(spark):
    stats = T.TargetStats(5.0, 5.0, 5.0, 0.0, 5.0, 5.0, 5.0)
    out = T.scale_target(spark.createDataFrame([(5.0,)], "y double"), "y", stats, ["minmax", "zscore", "robust"])
    assert tuple(out.first())[1:] == (None, None, None)


def test_clip_outliers_example(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([10.0, 20.0, 30.0, 40.0, 100.0, None])], "k long, m double")
    got = [r.m for r in T.clip_outliers(df, "m", 1.5).orderBy("k").collect()]
    assert got == [10.0, 20.0, 30.0, 40.0, 60.0, None]


def test_labelled_rows(spark):
    df = spark.createDataFrame([("a", 10.0), ("b", 0.0), ("c", None), ("d", -5.0), ("e", float("nan"))],
                               "canonical_id string, y double")
    assert sorted(r[0] for r in S.labelled_rows(df, "y").collect()) == ["a", "d"]


def test_split_is_stable_disjoint_and_complete(spark):
    base = spark.range(5000).select(F.format_string("%016x", F.col("id") * 7919).alias("canonical_id"))
    a = {r[0]: r[1] for r in S.random_split(base).select("canonical_id", "split").collect()}
    b = {r[0]: r[1] for r in S.random_split(base.repartition(13).orderBy(F.rand(3))).collect()}
    assert a == b and len(a) == 5000 and set(a.values()) == {"train", "test"}


def test_holdout_split(spark):
    scored = spark.createDataFrame([("a", 1.0), ("b", None), ("c", 0.0)], "canonical_id string, y double")
    validation = spark.createDataFrame([("b", 1), ("b", 2), ("z", 3), ("a", 4)], "canonical_id string, t long")
    out = S.holdout_split(S.labelled_rows(scored, "y"), scored, validation).collect()
    assert sorted((r.canonical_id, r.split) for r in out) == [("a", "test"), ("a", "train"), ("b", "test")]
