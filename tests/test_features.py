from pyspark.sql import functions as F

from custvalue.operators import features as FE
from custvalue.operators.attributes import ATTRIBUTE_COLUMNS
from custvalue.operators.ranking import top_categories
from custvalue.plans import features as plans
from custvalue.plans.attributes import customer_attributes
from custvalue.sources.tables import KEY, read_table


def test_classify_attribute_table(spark, sf001):
    kinds = FE.classify_columns(customer_attributes(spark, sf001).schema, "canonical_id", "total_spend", "campaign")
    numeric = [c for c, k in kinds if k == "numeric"]
    categorical = [c for c, k in kinds if k == "categorical"]
    assert len(numeric) == 22 and len(ATTRIBUTE_COLUMNS) == 29
    assert categorical == ["most_ordered_category", "last_ordered_category", "most_visited_path", "last_visited_path"]


def test_classify_by_pattern():
    cols = ["canonical_id", "time", "total_spend", "most_ordered_category", "last_visited_path", "email_sends",
            "most_emailed_campaign"]
    got = FE.classify_by_pattern(cols, "_category$|_path$", "campaign|_category$|_path$|^total_spend$", "canonical_id")
    assert got == [("most_ordered_category", "categorical"), ("last_visited_path", "categorical"),
                   ("email_sends", "quantitative")]


def test_top_categories_null_slot(spark):
    df = spark.createDataFrame([(None,), (None,), (None,), ("a",), ("a",), ("b",)], "c string")
    got = [(r.rank, r.value, r.cnt) for r in top_categories(df, ["c"], 2).orderBy("rank").collect()]
    assert got == [(1, None, 3), (2, "a", 2)]


def test_one_hot_and_multi_hot(spark):
    df = spark.createDataFrame([("a b", ["axb"]), (None, ["a_b"]), ("zz", None)], "c string, arr array<string>")
    out = df.select(*FE.one_hot_columns("c", ["a b", "x-y"]), *FE.multi_hot_columns("arr", ["a_b"]),
                    *[col.alias("like_" + "a_b") for col in FE.multi_hot_columns("arr", ["a_b"], match="like")]).collect()
    assert out[0].asDict() == {"c_a_b": 1.0, "c_x_y": 0.0, "arr_a_b": 0.0, "like_a_b": 1.0}
    assert out[1].asDict() == {"c_a_b": 0.0, "c_x_y": 0.0, "arr_a_b": 1.0, "like_a_b": 1.0}
    assert out[2].asDict() == {"c_a_b": 0.0, "c_x_y": 0.0, "arr_a_b": 0.0, "like_a_b": 0.0}


def test_minmax_rescale_and_log(spark):
    df = spark.createDataFrame([(3, 1.0, "a"), (6, 1.0, "b"), (None, None, None), (-2, 1.0, "c")],
                               "x int, k double, t string")
    got = [r[0] for r in df.select(FE.minmax_column("x", 0, 4)).collect()]
    assert got == [0.75, 1.5, None, -0.5]
    r = FE.rescale_columns(df, ["x", "k"]).collect()
    assert [row.x for row in r] == [5 / 8, 1.0, None, 0.0] and [row.k for row in r] == [0.5, 0.5, None, 0.5]
    assert [row.t for row in r] == ["a", "b", None, "c"]
    logs = [row.x for row in FE.log_features(df.select("x"), ["x"]).collect()]
    assert logs[2] is None and logs[3] is None and abs(logs[0] - 1.3862943611198906) < 1e-12


def test_vectors_intercept_and_long_form(spark):
    df = spark.createDataFrame([("a", 2, 0), ("b", None, 0), ("c", 1, 5)], "canonical_id string, x int, y int")
    v = FE.add_intercept(FE.vectorize_features(df, "canonical_id", ["x", "y"]))
    got = {r[0]: r[1] for r in v.collect()}
    assert got == {"a": {"x": 2.0, "0": 1.0}, "b": {"0": 1.0}, "c": {"x": 1.0, "y": 5.0, "0": 1.0}}
    assert FE.explode_features(v, "canonical_id").count() == sum(len(m) for m in got.values())


def test_fitted_transform_serves_all_rows(spark):
    train = spark.createDataFrame([("a", 1.0, 0, "x"), ("b", 2.0, 4, "y"), ("c", 3.0, 2, "x")],
                                  "canonical_id string, total_spend double, n int, cat string")
    other = spark.createDataFrame([("d", None, 6, "q")], "canonical_id string, total_spend double, n int, cat string")
    fit = FE.fit_feature_transform(train, "canonical_id", "total_spend", None, k=4)
    a, b = fit.apply(train), fit.apply(other)
    assert a.columns == b.columns == ["canonical_id", "total_spend", "cat_x", "cat_y", "n"]
    assert b.first().asDict() == {"canonical_id": "d", "total_spend": None, "cat_x": 0.0, "cat_y": 0.0, "n": 1.5}
    assert all(0.0 <= r.n <= 1.0 for r in a.collect())


def test_feature_job_under_other_settings(spark, odd):
    rows = plans.feature_job_with_settings(spark, odd).toPandas()
    assert not rows.duplicated(["split", KEY, "feature"]).any()
    attributes = customer_attributes(spark, odd).toPandas().set_index(KEY)
    train = attributes[attributes["total_orders"].fillna(0) != 0]
    wide = {split: part.pivot(index=KEY, columns="feature", values="value") for split, part in rows.groupby("split")}
    assert set(wide["train"].index) == set(train.index) and set(wide["score"].index) == set(attributes.index)
    listed = set(read_table(spark, odd, "validation_customers").toPandas()[KEY])
    assert set(wide["test"].index) == listed & set(attributes.index)
    assert not [c for c in wide["score"] if "campaign" in c or "path" in c]
    for name, label in (("total_spend", "total_spend"), ("total_orders", "total_orders_minmax"), ("email_sends", "email_sends")):
        low, high = train[name].min(), train[name].max()
        want = ((attributes[name] - low) / (high - low)).reindex(wide["score"].index)
        assert ((wide["score"][label] - want).abs().fillna(0) <= 0.00051).all() and (wide["score"][label].isna() == want.isna()).all()
    top = train["most_ordered_category"].value_counts(dropna=False)
    shown = [c for c in wide["score"] if c.startswith("most_ordered_category_")]
    assert 2 <= len(shown) <= 3 and all(top[c.removeprefix("most_ordered_category_")] >= top.iloc[2] for c in shown)
