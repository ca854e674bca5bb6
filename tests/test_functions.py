import hashlib
import math
import re

from pyspark.sql import functions as F

from custvalue.functions.columns import gaussian_kld, normalize, round_double, round_half_away, seeded_uniform, whole_days


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("x")).collect()]


def test_normalize_examples(spark):
    rows = [(" Café  X! ",), (None,), ("Pet\tCare",), ("  Books  ",), (" Toys ",), ("Seasonal 🎄",),
            ("HOME_GARDEN",), ("Beauty – Skin Care",)]
    got = _one(spark, normalize("v"), rows, "v string")
    assert got == ["caf___x_", None, "pet_care", "books", "toys", "seasonal__", "home_garden", "beauty___skin_care"]


def test_normalize_is_idempotent_and_safe(spark):
    rows = [("A-b c/ D",), ("ÉLAN",), ("x́y",), ("",)]
    df = spark.createDataFrame(rows, "v string").select(normalize("v").alias("a"))
    twice = df.select("a", normalize("a").alias("b")).collect()
    assert all(r["a"] == r["b"] for r in twice)
    assert all(r["a"] == "" or set(r["a"]) <= set("abcdefghijklmnopqrstuvwxyz0123456789_") for r in twice)


def test_round_half_away(spark):
    got = _one(spark, round_half_away("v", 2), [(1.005,), (-1.005,), (2.675,), (None,)], "v double")
    assert got == [1.01, -1.01, 2.68, None]


def test_round_double_is_round_half_away(spark):
    values = [k / 2000 for k in range(-3001, 3001)] + [k / 7 for k in range(-500, 500)] + [1.0005, 2.6745, -0.0, 1e15 + 0.3, 1e300, math.inf, -math.inf, None]
    df = spark.createDataFrame([(v,) for v in values], "v double").select("v", round_double("v", 3).alias("a"), round_half_away("v", 3).alias("b"))
    assert df.where("not (a <=> b)").collect() == []
    assert math.isnan(_one(spark, round_double("v", 3), [(math.nan,)], "v double")[0])


def test_normalize_trims_any_white_space_at_either_end(spark):
    ends = ["", " ", "  ", "\t", "\n ", " \u00a0", "\u3000", "\x85 ", "\x7f", "é", "!"]
    texts = [a + inner + b for a in ends for b in ends for inner in ("", "x", "A b", "ß-Z")]
    white = "".join(c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f")
    want = [re.sub("[^a-z0-9]", "_", t.strip(white).lower()) for t in texts]
    assert _one(spark, normalize("v"), [(t,) for t in texts], "v string") == want


def test_whole_days_counts_elapsed_days(spark):
    # 23:00 and 01:00 the next day: two hours apart, so zero whole days.
    got = _one(spark, whole_days("b", "a"), [(82800, 90000), (0, 86400 * 3 - 1), (None, 5)], "a long, b long")
    assert got == [0, 2, None]


def test_seeded_uniform_matches_md5_rule(spark):
    ids = ["a", "00ff", "460b3fe06741a988"]
    got = _one(spark, seeded_uniform("k", 31), [(i,) for i in ids], "k string")
    want = [int(hashlib.md5(f"31:{i}".encode()).hexdigest()[:8], 16) / 2**32 for i in ids]
    assert got == want


def test_seeded_split_of_integer_ids(spark):
    df = spark.range(1500).withColumnRenamed("id", "k")
    train = df.where(seeded_uniform("k", 31) <= 0.8).count()
    assert (train, 1500 - train) == (1188, 312)


def test_gaussian_kld(spark):
    df = spark.createDataFrame([(1.0, 2.0, 0.0, 1.0), (3.0, 2.0, 3.0, 2.0), (1.0, 0.0, 1.0, 1.0)],
                               "m1 double, s1 double, m0 double, s0 double")
    got = df.select(F.round(gaussian_kld("m1", "s1", "m0", "s0"), 4),
                    F.round(gaussian_kld("m1", "s1", "m0", "s0", spread_as_variance=True), 4)).collect()
    assert tuple(got[0]) == (1.3069, 0.6534)
    assert tuple(got[1]) == (0.0, 0.0)
    assert tuple(got[2]) == (None, None)
