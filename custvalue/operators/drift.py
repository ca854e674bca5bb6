"""Run-over-run monitoring: point-in-time attributes, run statistics, KL drift and
the drift alert.

Runs are ordered by ``session_id`` (and ``run_ts`` when present). Windows here are
partitioned by feature or dataset name over run-level statistics, a table of
(runs x features) rows, never by customer.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custvalue.functions.columns import MONEY, gaussian_kld, normalize, round_half_away, whole_days
from custvalue.sources.tables import KEY

log = logging.getLogger(__name__)


def attributes_as_of_cutoffs(orders: DataFrame, cutoffs: dict[int, int], key: str = KEY) -> DataFrame:
    """Point-in-time order attributes for several runs in one pass.

    Session ``s`` sees only rows with a time before ``cutoffs[s]`` and uses that
    cutoff as ``as_of``. Late-arriving rows count by event time.

    A value counts for every session whose cutoff is later than the value's first time, so
    lines are reduced to one row per order and one per item, and none is copied for a
    session or for a distinct count.
    """
    sessions = sorted(cutoffs)
    lines = (orders.where(F.col(key).isNotNull() & F.col("tstamp").isNotNull())
             .select(key, "tstamp", "order_id", F.col("unit_price").cast(MONEY).alias("price"), normalize("item_name").alias("item")))

    def seen(s: int, time: str) -> Column:
        return F.col(time) < F.lit(cutoffs[s])

    by_order = lines.groupBy(key, "order_id").agg(
        F.min("tstamp").alias("_first"),
        *[F.sum(F.when(seen(s, "tstamp"), F.col("price"))).alias(f"_spend_{s}") for s in sessions],
        *[F.max(F.when(seen(s, "tstamp"), F.col("tstamp"))).alias(f"_last_{s}") for s in sessions])
    totals = by_order.groupBy(key).agg(
        *[F.sum(f"_spend_{s}").alias(f"_spend_{s}") for s in sessions],
        *[F.max(f"_last_{s}").alias(f"_last_{s}") for s in sessions],
        *[F.count(F.when(seen(s, "_first"), F.col("order_id"))).alias(f"_orders_{s}") for s in sessions])
    items = lines.groupBy(key, "item").agg(F.min("tstamp").alias("_first")).groupBy(key).agg(
        *[F.count(F.when(seen(s, "_first"), F.col("item"))).alias(f"_items_{s}") for s in sessions])
    runs = F.array(*[F.struct(
        F.lit(s).cast("long").alias("session_id"),
        F.coalesce(F.round(f"_spend_{s}", 2).cast("double"), F.lit(0.0)).alias("total_spend"),
        F.col(f"_orders_{s}").alias("total_orders"), F.col(f"_items_{s}").alias("distinct_items_ordered"),
        whole_days(F.lit(cutoffs[s]), f"_last_{s}").alias("days_since_last_order")) for s in sessions])
    # A session has the customers with a line before its cutoff, and only those have a last one.
    return (totals.join(items, key).select(key, F.explode(runs).alias("_run"))
            .where(F.col("_run.days_since_last_order").isNotNull())
            .select("_run.session_id", key, "_run.total_spend", "_run.total_orders", "_run.distinct_items_ordered",
                    "_run.days_since_last_order"))


def latest_run(history: DataFrame) -> DataFrame:
    """Rows of the highest ``session_id``; the filter is a literal, so a history
    partitioned by session reads only that partition."""
    top = history.agg(F.max("session_id")).first()[0]
    return history.where(F.col("session_id") == F.lit(top))


def run_feature_stats(rows: DataFrame, features: list[str], by: str | None = "session_id",
                      places: int | None = 3) -> DataFrame:
    """Long form ``(session_id, column_name, avg_val, stdev_val)``: mean and sample
    stddev of each feature over non-NULL values, all features in one aggregate."""
    long = rows.select(*([F.col(by)] if by else []), F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in features])))
    groups = ([by] if by else []) + ["column_name"]
    agg = long.groupBy(*groups).agg(F.avg("v").alias("avg_val"), F.stddev_samp("v").alias("stdev_val"))
    if places is not None:
        agg = agg.select(*groups, round_half_away("avg_val", places).alias("avg_val"),
                         round_half_away("stdev_val", places).alias("stdev_val"))
    return agg


def previous_run_values(history: DataFrame, by: list[str], cols: dict[str, str]) -> DataFrame:
    """Put the previous run's values beside each row: ``cols`` maps a column to the
    name of its lagged copy. A group missing from a run pairs with its last
    appearance; the first run gets NULL."""
    w = Window.partitionBy(*by).orderBy("session_id")
    return history.select("*", *[F.lag(c).over(w).alias(lag) for c, lag in cols.items()])


def kl_drift(paired: DataFrame, mean: str, mean_lag: str, stdev: str, stdev_lag: str,
             spread_as_variance: bool = False, places: int = 4) -> DataFrame:
    """Gaussian KL divergence of each run from the previous one, rounded half away
    from zero; rows with a NULL moment (first runs) are dropped."""
    complete = paired.where(F.col(mean).isNotNull() & F.col(mean_lag).isNotNull()
                            & F.col(stdev).isNotNull() & F.col(stdev_lag).isNotNull())
    kld = gaussian_kld(mean, stdev, mean_lag, stdev_lag, spread_as_variance)
    return complete.withColumn("kld_drift_coeff", round_half_away(kld, places))


def drift_alert(drift: DataFrame, limit: float, dataset: str = "Predicted") -> DataFrame:
    """One row: the newest session with a ``dataset`` drift row, its coefficient, the
    limit, and ``alert`` when the coefficient is strictly above the limit (NULL or NaN
    never alert). The outcome is also logged."""
    newest = (drift.where(F.col("dataset") == dataset)
              .agg(F.max_by(F.struct("session_id", "kld_drift_coeff"), "session_id").alias("n")))
    coeff = F.col("n.kld_drift_coeff")
    out = newest.select(
        F.col("n.session_id").cast("long").alias("session_id"),
        coeff.cast("double").alias("kld_drift_coeff"),
        F.lit(float(limit)).alias("drift_limit"),
        F.coalesce((coeff > F.lit(limit)) & ~F.isnan(coeff), F.lit(False)).alias("alert"))
    row = out.first()
    if row is not None and row["alert"]:
        log.warning("prediction drift %.4f in session %s is above the limit %.4f",
                    row["kld_drift_coeff"], row["session_id"], limit)
    else:
        log.info("prediction drift within the limit %.4f", limit)
    return out


def top_features(importances: DataFrame, n: int, intercept: str = "0") -> DataFrame:
    """The latest run's n most important features by absolute weight (ties by name),
    the intercept excluded, with their rank."""
    latest = latest_run(importances).where(F.col("feature") != intercept)
    order = [F.abs("weight").desc(), F.col("feature").asc()]
    best = latest.orderBy(*order).limit(n)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "feature", F.col("weight").cast("double"))
