import datetime as dt
import tempfile

import pytest

from custvalue.plans import refresh
from custvalue.plans.attributes import build_customer_attributes, customer_attributes
from custvalue.sources.storage import read_snapshot
from custvalue.sources.tables import KEY, SCHEMAS, table_path

DAY = 86_400
STORED, NOW = 100 * DAY, 110 * DAY


def _at(day):
    return dt.datetime.fromtimestamp(day * DAY, dt.timezone.utc)


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up rows: a has a late order, b only old rows, c is new, d has no events; one
    order has no customer and one no profile."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = {
        "profiles": [(c, None, None, None, day * DAY) for c, day in (("a", 1), ("b", 1), ("b", 105), ("c", 104), ("d", 1))],
        "order_events": [(c, day * DAY, n, "COMPLETE", "Website", None, "Pen", "Office", 2.0, _at(arrived))
                         for c, day, n, arrived in (("a", 50, 1, 50), ("a", 20, 2, 101), ("b", 60, 3, 60), ("c", 70, 4, 70),
                                                    (None, 101, 5, 101), ("x", 101, 6, 101))],
        "pageviews": [("b", 61 * DAY, "/home", None, _at(61))],
        "email_events": [],
    }
    for name, values in rows.items():
        spark.createDataFrame(values, SCHEMAS[name]).write.parquet(table_path(folder, name))
    return folder


@pytest.fixture
def dest(spark, tables):
    dest = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/attributes"
    build_customer_attributes(spark, tables, dest, STORED, refresh.known_before(STORED))
    return dest


def _rows(df):
    return sorted(df.collect(), key=lambda r: r[KEY])


def test_only_touched_customers_are_rebuilt(spark, tables, dest):
    got = refresh.refresh_customer_attributes(spark, tables, dest, STORED, NOW)
    assert {r[KEY]: r.rebuilt for r in got.collect()} == {"a": True, "b": False, "c": True, "d": False}
    want = _rows(customer_attributes(spark, tables, NOW))
    assert _rows(got.drop("rebuilt")) == want == _rows(read_snapshot(spark, dest))
    again = refresh.refresh_customer_attributes(spark, tables, dest, NOW, NOW)
    assert _rows(again.drop("rebuilt")) == want and not any(r.rebuilt for r in again.collect())


def test_refresh_is_compared_with_a_stored_rebuild(spark, tables, dest, monkeypatch, capsys):
    compare = refresh.attribute_changes

    def stored_only(old, new):
        new.explain()
        assert "Aggregate" not in capsys.readouterr().out
        return compare(old, new)

    monkeypatch.setattr(refresh, "attribute_changes", stored_only)
    refresh.refresh_customer_attributes(spark, tables, dest, STORED, NOW, audit=True)
    assert read_snapshot(spark, f"{dest}/differences").count() == 0


def test_refresh_needs_whole_days(spark, tables, dest):
    with pytest.raises(ValueError, match="whole days"):
        refresh.refresh_customer_attributes(spark, tables, dest, STORED, NOW + 1)


def test_changes_since_the_stored_table(spark, tables, dest):
    feed = refresh.publish_attribute_changes(spark, tables, dest, as_of=NOW)
    changed = {(r[KEY], r.column_name): r[2:] for r in feed.collect()}
    assert len(changed) == feed.count()
    assert {c for k, c in changed if k == "b"} == {"days_since_last_order", "days_since_last_pageview"}
    assert changed["a", "total_orders"] == (1.0, 2.0, None, None)
    assert changed["c", KEY] == (None, None, None, "c")
    assert not any(k == "d" for k, _ in changed)


def test_equal_values_and_missing_customers(spark):
    schema = f"{KEY} string, amount double, name string"
    old = spark.createDataFrame([("a", float("nan"), None), ("b", 1.0, "x"), ("gone", None, "y")], schema)
    new = spark.createDataFrame([("a", float("nan"), None), ("b", None, "X")], schema)
    got = sorted(tuple(r) for r in refresh.attribute_changes(old, new).collect())
    assert got == [("b", "amount", 1.0, None, None, None), ("b", "name", None, None, "x", "X"),
                   ("gone", KEY, None, None, "gone", None), ("gone", "name", None, None, "y", None)]
    assert refresh.attribute_changes(old, old).isEmpty()
