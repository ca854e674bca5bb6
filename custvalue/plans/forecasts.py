"""Models that are kept and applied later, and models of what customers will do next.

``score_with_stored_model`` applies a feature fit and a linear model read from tables.
``future_spend_backtest`` and ``purchase_propensity`` learn from what customers did after
a past moment, using only what was known of them before it.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custvalue.operators import attributes as A
from custvalue.operators import features as FE
from custvalue.operators import models as M
from custvalue.operators import reports as R
from custvalue.plans.attributes import DEFAULT_AS_OF, customer_attributes, source
from custvalue.plans.features import split_attributes
from custvalue.plans.models import importance_frame
from custvalue.plans.targets import TARGET
from custvalue.sources.storage import append_history, intermediate_tables, materialize, new_location, read_snapshot, write_snapshot
from custvalue.sources.tables import EVENT_TABLES, KEY

DAY = 86_400
TEXT_ATTRIBUTES = ["most_ordered_category", "last_ordered_category", "most_visited_path", "last_visited_path",
                   "most_emailed_campaign", "last_email_campaign_opened"]
NUMERIC_ATTRIBUTES = [c for c in A.ATTRIBUTE_COLUMNS if c not in TEXT_ATTRIBUTES]
# 2024-07-01 and 2024-10-01 00:00 UTC
SUMMER, AUTUMN = 1719792000, 1727740800


# ---------------------------------------------------------------------------------
# Stored models
# ---------------------------------------------------------------------------------

def store_linear_model(spark: SparkSession, attributes: DataFrame, dest: str, target: str = TARGET) -> None:
    """Fit features and a least-squares model on the training customers of an attribute
    table, and store both as snapshots under ``dest``."""
    train = materialize(split_attributes(attributes).where("split = 'train'").drop("split"), "training_attributes")
    fitted = FE.fit_feature_transform(train, KEY, target)
    write_snapshot(FE.transform_rows(spark, fitted), f"{dest}/features")
    model = M.train_linear(materialize(fitted.apply(train), "training_features"), fitted.feature_names(), target)
    weights = spark.createDataFrame(M.linear_weights(model), "feature string, weight double")
    write_snapshot(weights, f"{dest}/weights")


def score_with_stored_model(spark: SparkSession, attributes: DataFrame, model: str, dest: str) -> DataFrame:
    """Apply the feature fit and the weights stored at ``model`` to every customer of an
    attribute table and replace the predictions at ``dest``. Nothing is fitted here, so a
    prediction doesn't depend on who else is scored. NULL features count as 0."""
    fitted = FE.transform_from_rows(read_snapshot(spark, f"{model}/features"))
    weights = {r["feature"]: r["weight"] for r in read_snapshot(spark, f"{model}/weights").collect()}  # one per feature
    terms = [F.coalesce(F.col(f), F.lit(0.0)) * F.lit(weights[f]) for f in fitted.feature_names()]
    prediction = sum(terms, F.lit(weights[FE.INTERCEPT_FEATURE]))
    write_snapshot(fitted.apply(attributes).select(KEY, prediction.alias("predicted_target"), F.lit(fitted.target).alias("target")), dest)
    return read_snapshot(spark, dest)


def score_with_feature_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store a model of the training customers' spend, then score everyone with it."""
    out_dir = out_dir or new_location(spark, "stored_models")
    with intermediate_tables(spark):
        attributes = materialize(customer_attributes(spark, tables_dir), "attributes")
        store_linear_model(spark, attributes, f"{out_dir}/model")
        return score_with_stored_model(spark, attributes, f"{out_dir}/model", f"{out_dir}/predictions")


# ---------------------------------------------------------------------------------
# Forecasts
# ---------------------------------------------------------------------------------

def attributes_at(spark: SparkSession, tables_dir: str, moment: int) -> DataFrame:
    """The numeric attributes of every profiled customer from the events before ``moment``;
    NULL is 0. ``ordered`` tells who had an order with a time by then."""
    rows = customer_attributes(spark, tables_dir, moment, {name: f"time < {int(moment)}" for name in EVENT_TABLES})
    ordered = F.col("days_since_last_order").isNotNull().alias("ordered")
    return A.fill_numeric(rows.select(KEY, ordered, *NUMERIC_ATTRIBUTES), NUMERIC_ATTRIBUTES)


def orders_between(spark: SparkSession, tables_dir: str, start: int, end: int) -> DataFrame:
    """``spend`` of each customer with an order line in ``[start, end)``."""
    lines = source(spark, tables_dir, "order_events", f"time >= {int(start)} and time < {int(end)}")
    spend = lines.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(A.money_sum("unit_price").alias("_spend"))
    return spend.select(KEY, F.coalesce(A.rounded_money("_spend"), F.lit(0.0)).alias("spend"))


def future_spend_backtest(spark: SparkSession, tables_dir: str, out_dir: str | None = None, train_at: int = SUMMER,
                          test_at: int = AUTUMN, horizon_days: int = 92, session_id: int = 1) -> DataFrame:
    """Test the value model as a forecast. It learns the spend of the days after
    ``train_at`` from the behaviour before, predicts that after ``test_at`` and is compared
    with what happened. Only customers who had ordered by the moment take part. The accuracy
    joins the metrics history; the result has one row per customer of ``test_at``."""
    out_dir = out_dir or new_location(spark, "backtests")

    def customers(moment: int) -> DataFrame:
        future = orders_between(spark, tables_dir, moment, moment + horizon_days * DAY)
        rows = attributes_at(spark, tables_dir, moment).where("ordered").join(future, KEY, "left")
        return materialize(rows.withColumn("actual_target", F.coalesce("spend", F.lit(0.0))), "customers_at_moment")

    with intermediate_tables(spark):
        model = M.train_linear(customers(train_at), NUMERIC_ATTRIBUTES, "actual_target")
        scored = M.score_model(model, customers(test_at), KEY, keep=["actual_target"])
        write_snapshot(scored.select(KEY, "predicted_target", "actual_target"), f"{out_dir}/predictions")
    scored = read_snapshot(spark, f"{out_dir}/predictions")
    metrics = R.regression_metrics(scored.withColumn("split", F.lit("test")), session_id)
    append_history(metrics, f"{out_dir}/metrics", session_id, test_at)
    return scored


def signed_log(x: str) -> Column:
    return F.signum(x) * F.log1p(F.abs(x))


def purchase_propensity(spark: SparkSession, tables_dir: str, out_dir: str | None = None, train_at: int = AUTUMN,
                        score_at: int = DEFAULT_AS_OF, penalty: float = 0.01, session_id: int = 1) -> DataFrame:
    """Each profiled customer's probability of ordering in the period after ``score_at``,
    learned from who ordered between ``train_at`` and ``score_at``.

    The logistic model has ``penalty`` times the sum of squared weights added to its mean
    log loss. The weights are stored as importances, the training accuracy (share of
    customers on the right side of one half, and mean log loss) joins the metrics history,
    and the probabilities replace those of the run before."""
    out_dir = out_dir or new_location(spark, "propensity")
    logs = [signed_log(c).alias(c) for c in NUMERIC_ATTRIBUTES]
    with intermediate_tables(spark):
        buyers = orders_between(spark, tables_dir, train_at, score_at).select(KEY, F.lit(1.0).alias("bought"))
        known = attributes_at(spark, tables_dir, train_at).select(KEY, *logs).join(buyers, KEY, "left")
        train = M.assembled(materialize(known.fillna(0.0, ["bought"]), "training_customers"), NUMERIC_ATTRIBUTES)
        # the learner halves the penalty of squared weights
        learner = LogisticRegression(featuresCol="_x", labelCol="bought", regParam=2 * penalty, elasticNetParam=0.0,
                                     standardization=False, maxIter=1000, tol=1e-12)
        model = learner.fit(train)
        bought = vector_to_array("probability")[1]

        weights = list(zip(NUMERIC_ATTRIBUTES, model.coefficients.toArray()))
        append_history(importance_frame(spark, weights, session_id, score_at), f"{out_dir}/importances", session_id)
        right = F.when(F.col("bought") == 1.0, bought).otherwise(1 - bought)
        accuracy = model.transform(train).select(right.alias("right")).agg(
            F.avg((F.col("right") > 0.5).cast("double")).alias("accuracy"), F.avg(-F.log("right")).alias("log_loss"))
        append_history(accuracy, f"{out_dir}/metrics", session_id, score_at)
        current = M.assembled(attributes_at(spark, tables_dir, score_at).select(KEY, *logs), NUMERIC_ATTRIBUTES)
        write_snapshot(model.transform(current).select(KEY, bought.alias("purchase_probability")), f"{out_dir}/probabilities")
    return read_snapshot(spark, f"{out_dir}/probabilities")
