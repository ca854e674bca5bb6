import pytest

from pyspark.sql import functions as F

from custvalue.operators import reports as R
from custvalue.sources.storage import (
    append_history, current_version, intermediate_tables, materialize, new_location, publish_session, read_history, read_if_written, read_published,
    short_methods, write_snapshot,
)


def test_a_rerun_without_rows_leaves_none(spark):
    dest = new_location(spark, "history")
    rows = spark.range(3).toDF("v")
    for session in (1, 2):
        append_history(rows, dest, session)
    append_history(rows.limit(0), dest, 2)
    assert {r["session_id"] for r in read_history(spark, dest).collect()} == {1}


def test_only_a_missing_path_counts_as_nothing_written(spark):
    dest = new_location(spark, "nothing")
    assert read_if_written(spark, dest) is None and current_version(spark, dest) is None
    write_snapshot(spark.range(1), dest)
    assert current_version(spark, dest) is not None
    spark.createDataFrame([("x",)], "v string").write.text(f"{dest}/text")
    with pytest.raises(Exception, match="parquet|Parquet|PARQUET|UNABLE_TO_INFER"):
        read_if_written(spark, f"{dest}/text").count()


def test_histogram_counts_values_at_their_nearest_centre(spark):
    values = [1.0] * 5 + [2.0, 3.0, 10.0, 11.0, 12.0, 50.0, 51.0, 90.0, 400.0, 401.0, 900.0, 1000.0, 5000.0]
    df = spark.createDataFrame([(v,) for v in values], "predicted_target double")
    bins = {r["label_num"]: r["bin_cnt"] for r in R.prediction_histogram(df, 1, bins=4).collect()}
    want = dict.fromkeys(bins, 0)
    for v in values:
        want[min(bins, key=lambda c: abs(c - v))] += 1
    assert bins == want and sum(bins.values()) == len(values)


def test_a_failed_rerun_leaves_all_tables_of_the_session_as_they_were(spark):
    root = new_location(spark, "results")
    rows = spark.range(3).toDF("v")
    for session in (1, 2):
        publish_session({"a": rows, "b": rows}, root, session)
    failing = rows.select(F.raise_error(F.lit("made up for the test")).cast("long").alias("v"))
    with pytest.raises(Exception, match="made up"):
        publish_session({"a": rows.limit(1), "b": failing}, root, 2)
    assert [read_published(spark, root, t).groupBy("session_id").count().sort("session_id").collect() for t in "ab"] == [[(1, 3), (2, 3)]] * 2
    publish_session({"a": rows.limit(1), "b": rows.limit(2)}, root, 2)
    assert [read_published(spark, root, t).where("session_id = 2").count() for t in "ab"] == [1, 2]


def test_intermediate_tables_go_when_their_block_ends(spark):
    outside = materialize(spark.range(2), "kept")
    with intermediate_tables(spark):
        path = materialize(spark.range(2), "gone").inputFiles()[0].rsplit("/", 1)[0]
        assert read_if_written(spark, path) is not None
    assert read_if_written(spark, path) is None and outside.count() == 2


def test_short_methods_hold_for_their_block_only(spark):
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name)
    with pytest.raises(ValueError), short_methods(spark):
        assert spark.conf.get(name) == "8000"
        raise ValueError
    assert spark.conf.get(name) == before
