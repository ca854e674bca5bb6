from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
import regex
from pyspark.sql import functions as F

from custvalue.operators import attributes as A
from custvalue.operators.ranking import latest_value, latest_value_set, most_frequent_value
from custvalue.plans import attributes as P

ORDER_SCHEMA = ("canonical_id string, tstamp long, order_id long, order_status string, order_type string, "
                "coupon_used string, item_name string, item_category string, unit_price double")


def test_spend_ratios_example(spark):
    rows = [("c", 1, 1, "COMPLETE", "Website", None, "a", "x", 10.0),
            ("c", 1, 1, "COMPLETE", "Website", None, "b", "x", 20.0),
            ("c", 2, 2, "COMPLETE", "Website", None, "a", "x", 5.0)]
    out = A.spend_ratios(spark.createDataFrame(rows, ORDER_SCHEMA)).collect()[0]
    assert (out.total_spend, out.avg_order_value, out.avg_order_size) == (35.0, 17.5, 1.0)
    unpriced = [("c", 1, 1, None, None, None, item, "x", None) for item in "ab"]
    out = A.spend_ratios(spark.createDataFrame(unpriced, ORDER_SCHEMA)).collect()[0]
    assert (out.total_spend, out.avg_order_value, out.avg_order_size) == (0.0, 0.0, 2.0)


def test_order_attributes_rules(spark):
    rows = [
        ("c", 100, 1, "RETURN", "Website", "S1", " Toys ", "Toys", 1.005),
        ("c", 100, 1, "COMPLETE", "Mobile App", "s1", "Books", "books", None),
        ("c", 100, 2, "CANCEL", "In-Store", None, "x", "toys", 2.0),
        ("c", 50, 3, "Return", "website", None, None, "garden", 3.0),
        ("c", None, 4, None, None, None, "y", None, None),
        (None, 10, 9, "RETURN", "Website", None, "z", "z", 99.0),
    ]
    out = A.order_attributes(spark.createDataFrame(rows, ORDER_SCHEMA), as_of=100 + 86400 * 2).collect()
    assert len(out) == 1
    r = out[0]
    assert r.total_spend == 6.01 and r.total_orders == 4 and r.distinct_items_ordered == 4
    assert r.distinct_categories_ordered == 3 and r.coupons_used == 2
    assert (r.online_orders, r.offline_orders, r.canceled_orders) == (1, 1, 2)
    assert r.avg_order_value == 1.5 and r.avg_order_size == 1.0
    assert (r.days_since_last_order, r.order_history_length) == (2, 0)
    assert r.most_ordered_category == "toys"
    assert r.last_ordered_category == "books_toys"


def test_no_aggregate_sorts_the_event_rows(spark, capsys):
    """Aggregates that hold texts sort their input, so they get rows that are counted already."""
    orders = spark.createDataFrame([], ORDER_SCHEMA)
    views = spark.createDataFrame([], "canonical_id string, tstamp long, path string")
    emails = spark.createDataFrame([], "canonical_id string, tstamp long, event_type string, email_name string, campaign_name string")
    for table in (A.order_attributes(orders, 0), A.pageview_attributes(views, 0), A.email_attributes(emails, 0)):
        table.explain()
        aggregates = [line for line in capsys.readouterr().out.splitlines() if "Aggregate(" in line or "Scan" in line]
        first = [above for above, line in zip(aggregates, aggregates[1:]) if "Scan" in line]
        assert first and all(" HashAggregate(" in f" {line.split('- ')[-1]}" for line in first)


def test_most_frequent_value_ties(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("a", "x"), ("b", "b"), ("b", "a"), ("c", None), ("c", "z")],
                               "canonical_id string, v string")
    got = {r[0]: (r[1], r[2]) for r in most_frequent_value(df, "canonical_id", "v").collect()}
    assert got == {"a": (None, 2), "b": ("a", 1), "c": ("z", 1)}


def test_latest_value_rules(spark):
    df = spark.createDataFrame([
        ("a", 5, "x", True), ("a", 5, "y", True), ("a", 9, None, False), ("a", None, "late", True),
        ("b", 3, None, True), ("b", 3, "q", True), ("c", 1, "p", False), ("d", 7, None, True)],
        "canonical_id string, tstamp long, v string, ok boolean")
    got = {r[0]: r[1] for r in latest_value(df, "canonical_id", "v", qualifies=F.col("ok")).collect()}
    assert got == {"a": "y", "b": "q", "c": None, "d": None}


def test_latest_value_set(spark):
    df = spark.createDataFrame([("a", 2, "toys"), ("a", 2, "books"), ("a", 2, "toys"), ("a", 1, "garden"),
                                ("b", 4, None), ("b", 3, "x")], "canonical_id string, tstamp long, v string")
    got = {r[0]: r[1] for r in latest_value_set(df, "canonical_id", "v").collect()}
    assert got == {"a": "books_toys", "b": None}


def test_recency_and_event_counts(spark):
    df = spark.createDataFrame([("a", 82800, "send"), ("a", 90000, " click"), ("a", 90000, "send"),
                                ("b", None, None), (None, 1, "send")], "canonical_id string, tstamp long, t string")
    rec = {r[0]: (r[1], r[2]) for r in A.recency_tenure(df, as_of=90000 + 86400).collect()}
    assert rec == {"a": (1, 0), "b": (None, None)}
    counts = A.event_counts(df, {"sends": F.col("t") == "send", "clicks": F.col("t") == "click"}).collect()
    assert {r[0]: (r[1], r[2], r[3]) for r in counts} == {"a": (3, 2, 0), "b": (1, 0, 0)}


def test_customer_without_source_rows_gets_nulls(spark):
    spine = spark.createDataFrame([("a",), ("b",)], "canonical_id string")
    emails = spark.createDataFrame([("a", 1, "send", "M", None)],
                                   "canonical_id string, tstamp long, event_type string, email_name string, "
                                   "campaign_name string")
    out = A.customer_attributes(spine, [A.email_attributes(emails, as_of=86400)])
    rows = {r[0]: r for r in out.collect()}
    assert all(rows["b"][c] is None for c in A.EMAIL_ATTRIBUTE_COLUMNS)
    assert rows["a"]["email_sends"] == 1 and rows["a"]["most_emailed_campaign"] == "m"


def test_category_arrays_keep_repeats(spark):
    df = spark.createDataFrame([("a", "b"), ("a", "a"), ("a", "b"), ("a", None), ("c", None)],
                               "canonical_id string, category string")
    got = {r[0]: r[1] for r in A.category_arrays(df).collect()}
    assert got == {"a": ["a", "b", "b"], "c": []}


DAY = 86_400
_EDGE = regex.compile(r"^[\t\n\v\f\r\x85\p{Z}]+|[\t\n\v\f\r\x85\p{Z}]+$")


def plain(value):
    """The identifier-safe form of a text, by hand."""
    return None if value is None else "".join(c if c in "abcdefghijklmnopqrstuvwxyz0123456789" else "_" for c in _EDGE.sub("", value).lower())


def rounded(value):
    return float(Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP))


def days(rows, as_of=P.DEFAULT_AS_OF):
    times = [r["time"] for r in rows if r["time"] is not None]
    return ((as_of - max(times)) // DAY, (max(times) - min(times)) // DAY) if times else (None, None)


def commonest(values):
    """Most rows first, then values before NULL, then the smallest."""
    return min(Counter(values).items(), key=lambda x: (-x[1], x[0] is None, x[0] or ""))[0]


def newest(pairs):
    """The value at the latest time; there, the largest one."""
    pairs = [(t, v) for t, v in pairs if t is not None]
    at_last = [v for t, v in pairs if t == max(t for t, _ in pairs) and v is not None]
    return max(at_last) if at_last else None


def by_hand_orders(rows):
    orders = {r["order_id"] for r in rows}
    spend = sum((Decimal(repr(r["unit_price"])) for r in rows if r["unit_price"] is not None), Decimal(0))
    items = {plain(r["item_name"]) for r in rows} - {None}
    last = max((r["time"] for r in rows if r["time"] is not None), default=None)
    latest = sorted({plain(r["item_category"]) for r in rows if r["time"] == last and last is not None} - {None})

    def having(column, *values):
        return len({r["order_id"] for r in rows if r[column] in values})

    return (rounded(spend), len(orders), len(items), len({plain(r["item_category"]) for r in rows} - {None}), len({r["coupon_used"] for r in rows} - {None}),
            rounded(spend / len(orders)), rounded(Decimal(len(items)) / len(orders)),
            having("order_type", "Website", "Mobile App"), having("order_type", "In-Store"), having("order_status", "RETURN", "CANCEL"),
            *days(rows), commonest([plain(r["item_category"]) for r in rows]), "_".join(latest) or None)


def by_hand_pageviews(rows):
    paths = [plain(r["path"]) for r in rows]
    return (*days(rows), len(rows), len(set(paths) - {None}), commonest(paths), newest([(r["time"], plain(r["path"])) for r in rows]))


def by_hand_emails(rows):
    campaign = [plain(r["campaign_name"] if r["campaign_name"] is not None else r["email_name"]) for r in rows]
    kinds = Counter(r["event_type"] for r in rows)
    opened = [(r["time"], c) for r, c in zip(rows, campaign, strict=True) if r["event_type"] in ("open", "click")]
    return (kinds["send"], kinds["click"], kinds["unsubscribe"], kinds["bounce"], *days(rows),
            len({plain(r["email_name"]) for r in rows} - {None}), commonest(campaign), newest(opened))


def by_customer(spark, tables_dir, table):
    rows = defaultdict(list)
    for r in spark.read.parquet(f"{tables_dir}/{table}.parquet").collect():
        if r["canonical_id"] is not None:
            rows[r["canonical_id"]].append(r)
    return rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize(("job", "table", "by_hand"), [
    (P.order_attributes, "order_events", by_hand_orders),
    (P.pageview_attributes, "pageviews", by_hand_pageviews),
    (P.email_attributes, "email_events", by_hand_emails)])
def test_attributes_equal_a_calculation_by_hand(spark, job, table, by_hand, folder, request):
    tables_dir = request.getfixturevalue(folder)
    want = {k: by_hand(rows) for k, rows in by_customer(spark, tables_dir, table).items()}
    got = {r[0]: tuple(r)[1:] for r in job(spark, tables_dir).collect()}
    assert got.keys() == want.keys()
    bad = [(k, got[k], want[k]) for k in got if got[k] != want[k]]
    assert not bad, (len(bad), bad[:3])


def test_every_profiled_customer_has_one_row_of_all_attributes(spark, odd):
    got = {r[0]: tuple(r)[1:] for r in P.customer_attributes(spark, odd).collect()}
    parts = [{r[0]: tuple(r)[1:] for r in job(spark, odd).collect()} for job in (P.order_attributes, P.pageview_attributes, P.email_attributes)]
    ids = {r[0] for r in spark.read.parquet(f"{odd}/profiles.parquet").select("canonical_id").collect()} - {None}
    assert got == {k: sum((part.get(k, (None,) * n) for part, n in zip(parts, (14, 6, 9), strict=True)), ()) for k in ids}


def test_approximate_counts_include_empty_strings(spark):
    df = spark.createDataFrame([("a", ""), ("a", None), ("b", None), ("c", ""), ("c", "x")], "canonical_id string, v string")
    assert {r[0]: r[1] for r in A.distinct_counts(df, {"n": "v"}, exact=False).collect()} == {"a": 1, "b": 0, "c": 2}
