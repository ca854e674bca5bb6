"""Distributed training and scoring of customer-value regressors.

* ``train_linear``: exact least squares with intercept (MLlib's normal-equation
  solver: one distributed pass builds the small Gram matrix).
* ``train_boosted_trees``: MLlib gradient-boosted trees with named presets, fitted on
  one weighted row for each combination of features.
* ``train_sgd_shards`` + ``average_weights``: online linear learning with a choice of
  loss, optimizer and regularizer, run independently per shard, then parameter averaging. This is the only
  Python-side code in the hot path: shards are bounded in size, each shard's rows go
  to one pandas task through Arrow, and the shard count grows with the data.
* ``score_linear``: scores sparse feature maps with a weight table, joined by feature and
  a salt, because every customer carries the same few feature names.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custvalue.functions.columns import seeded_uniform
from custvalue.operators.features import INTERCEPT_FEATURE
from custvalue.sources.storage import materialize

# Boosting presets named after the single-machine boosters they stand in for:
# rounds, learning rate and tree depth, and each booster's default smallest leaf
# (20 rows for lgb; one row, the squared-loss weight of 1, for xgb and cb).
BOOSTING_PRESETS = {
    "lgb": {"maxIter": 100, "stepSize": 0.1, "maxDepth": 5, "minInstancesPerNode": 20},
    "xgb": {"maxIter": 100, "stepSize": 0.3, "maxDepth": 6},
    "cb": {"maxIter": 1000, "stepSize": 0.03, "maxDepth": 6},
}


@dataclass
class FittedModel:
    """An MLlib model with the feature order it was trained on."""
    model: object
    features: list[str]
    label: str
    kind: str
    params: dict

    def describe(self) -> str:
        opts = ", ".join(f"{k}={v}" for k, v in sorted(self.params.items()))
        return f"{self.kind}({opts})"


def assembled(df: DataFrame, features: list[str], out: str = "_x") -> DataFrame:
    filled = df.select("*", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"_f_{c}") for c in features])
    return VectorAssembler(inputCols=[f"_f_{c}" for c in features], outputCol=out).transform(filled)


def train_linear(train: DataFrame, features: list[str], label: str) -> FittedModel:
    """Unpenalised least squares with intercept; NULL features count as 0."""
    params = {"solver": "normal", "regParam": 0.0, "elasticNetParam": 0.0, "fitIntercept": True,
              "standardization": False}
    lr = LinearRegression(featuresCol="_x", labelCol="_y", **params)
    data = assembled(train, features).withColumn("_y", F.col(label).cast("double"))
    return FittedModel(lr.fit(data), list(features), label, "linreg", params)


def train_boosted_trees(train: DataFrame, features: list[str], label: str, preset: str = "lgb",
                        seed: int = 31, max_iter: int | None = None) -> FittedModel:
    """Gradient-boosted regression trees with a named preset (``lgb``, ``xgb``, ``cb``);
    other names are rejected."""
    if preset not in BOOSTING_PRESETS:
        raise ValueError(f"unknown boosting preset {preset!r}; choose one of {sorted(BOOSTING_PRESETS)}")
    params = dict(BOOSTING_PRESETS[preset])
    if max_iter is not None:
        params["maxIter"] = max_iter
    data, n_rows = weighted_rows(train, features, label)
    gbt = GBTRegressor(featuresCol="_x", labelCol="_y", weightCol="_n", seed=seed, **params | smallest_leaf(params, n_rows))
    return FittedModel(gbt.fit(assembled(data, features)), list(features), label, preset, params)


def weighted_rows(train: DataFrame, features: list[str], label: str) -> tuple[DataFrame, int]:
    """``[features], _y, _n``: one row for all that have the same features, with their mean
    label and their number; also the number of rows in ``train``.

    Trees can't tell such rows apart, and with squared loss their mean label weighted by
    their number gives the same splits and leaves. Boosting passes over its rows hundreds
    of times, so it gets the few combinations of counts and days that customers have."""
    values = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in features]
    rows = train.select(*values, F.col(label).cast("double").alias("_label"))
    # A missing label stays missing, so that the fit refuses it.
    mean = F.when(F.count("_label") == F.count("*"), F.avg("_label"))
    data = materialize(rows.groupBy(*features).agg(mean.alias("_y"), F.count("*").cast("double").alias("_n")), "weighted_rows")
    return data, int(data.agg(F.sum("_n")).first()[0] or 0)


def smallest_leaf(params: dict, n_rows: int) -> dict:
    """The settings that keep ``minInstancesPerNode`` training rows in a leaf when rows are
    weighted: MLlib counts weighted rows once, so the limit has to be a part of all weight."""
    least = params.get("minInstancesPerNode", 1)
    if least == 1 or n_rows < 2 * least:  # too few rows for any split
        return {}
    return {"minInstancesPerNode": 1, "minWeightFractionPerNode": (least - 0.5) / n_rows}


def score_model(fitted: FittedModel, df: DataFrame, key: str, target_name: str | None = None,
                keep: list[str | Column] = ()) -> DataFrame:
    """``key, [keep], predicted_target, target``: predictions in the label's units, plus
    the label's name; ``keep`` carries other columns of the rows along."""
    scored = fitted.model.transform(assembled(df, fitted.features))
    return scored.select(key, *keep, F.col("prediction").alias("predicted_target"),
                         F.lit(target_name or fitted.label).alias("target"))


def linear_importances(fitted: FittedModel) -> list[tuple[str, float]]:
    """``(feature, coefficient)`` of a linear model, intercept excluded."""
    return list(zip(fitted.features, [float(w) for w in fitted.model.coefficients]))


def linear_weights(fitted: FittedModel) -> list[tuple[str, float]]:
    """The model as a weight table, with the intercept under the bias feature name."""
    return [(INTERCEPT_FEATURE, float(fitted.model.intercept))] + linear_importances(fitted)


def tree_importances(fitted: FittedModel) -> list[tuple[str, float]]:
    """Impurity-based importances, normalised to sum to 1."""
    imp = fitted.model.featureImportances.toArray()
    total = float(imp.sum())
    vals = imp / total if total > 0 else imp
    return list(zip(fitted.features, [float(v) for v in vals]))


# ---------------------------------------------------------------------------------
# Sharded online learner
# ---------------------------------------------------------------------------------

SHARD_WEIGHT_SCHEMA = "shard long, feature string, weight double"


#: Slope of each loss at a prediction's error.
LOSS_SLOPES = {
    "squared": lambda error: error,
    "absolute": np.sign,
    "huber": lambda error: np.clip(error, -1.0, 1.0),
}
OPTIMIZERS = ("adagrad", "adam", "sgd")
REGULARIZERS = {
    "none": lambda weights: 0.0,
    "l1": np.sign,
    "l2": lambda weights: weights,
}


@dataclass(frozen=True)
class LearnerOptions:
    """Settings of the online linear learner. ``strength`` is that of the regularizer."""
    loss: str = "squared"
    optimizer: str = "adagrad"
    regularizer: str = "none"
    strength: float = 1e-4
    eta: float = 0.3
    epochs: int = 50
    batch: int = 32
    normalize: bool = True

    def __post_init__(self):
        for name, known in (("loss", LOSS_SLOPES), ("optimizer", OPTIMIZERS), ("regularizer", REGULARIZERS)):
            if getattr(self, name) not in known:
                raise ValueError(f"unknown {name} {getattr(self, name)!r}; choose one of {sorted(known)}")

    def describe(self) -> str:
        return ", ".join(f"{k}={getattr(self, k)}" for k in ("loss", "optimizer", "regularizer", "eta", "epochs"))


def learn_weights(x: np.ndarray, y: np.ndarray, options: LearnerOptions) -> np.ndarray:
    """One weight for each column of ``x``, learned in passes over batches of its rows."""
    scale, unit = np.ones(x.shape[1]), 1.0
    if options.normalize:
        scale = np.abs(x).max(axis=0, initial=0.0)
        scale[scale == 0] = 1.0
        unit = float(np.sqrt(np.mean(y ** 2))) or 1.0
    x, y = x / scale, y / unit
    slope, penalty = LOSS_SLOPES[options.loss], REGULARIZERS[options.regularizer]
    weights, squares, momentum, step = np.zeros(x.shape[1]), np.zeros(x.shape[1]), np.zeros(x.shape[1]), 0
    for _ in range(options.epochs):
        for first in range(0, len(y), options.batch):
            part, step = x[first:first + options.batch], step + 1
            gradient = part.T @ slope(part @ weights - y[first:first + options.batch]) / len(part) + options.strength * penalty(weights)
            if options.optimizer == "adagrad":
                squares += gradient ** 2
                weights -= options.eta * gradient / (np.sqrt(squares) + 1e-9)
            elif options.optimizer == "adam":
                momentum += 0.1 * (gradient - momentum)
                squares += 0.001 * (gradient ** 2 - squares)
                weights -= options.eta * momentum / (1 - 0.9 ** step) / (np.sqrt(squares / (1 - 0.999 ** step)) + 1e-9)
            else:
                weights -= options.eta / math.sqrt(step) * gradient
    return weights * unit / scale


def _shard_learner(options: LearnerOptions):
    def learn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf[pdf["_y"].notna()].sort_values("_order", kind="stable")
        if pdf.empty:
            return pd.DataFrame({"shard": np.zeros(0, "int64"), "feature": [], "weight": np.zeros(0)})
        names, column = np.unique(np.concatenate(pdf["_keys"].to_list()), return_inverse=True)
        x = np.zeros((len(pdf), len(names)))
        x[np.repeat(np.arange(len(pdf)), pdf["_keys"].map(len)), column] = np.nan_to_num(np.concatenate(pdf["_vals"].to_list()).astype("float64"))
        seen = (x != 0).any(axis=0)
        weights = learn_weights(x[:, seen], pdf["_y"].to_numpy("float64"), options)
        return pd.DataFrame({"shard": int(pdf["shard"].iloc[0]), "feature": names[seen], "weight": weights})
    return learn


def train_sgd_shards(vectors: DataFrame, key: str, label: str, features_col: str = "features",
                     rows_per_shard: int = 250_000, least_shards: int = 4, n_shards: int | None = None,
                     options: LearnerOptions = LearnerOptions(), shard_seed: int = 43, order_seed: int = 47) -> DataFrame:
    """Online linear regression, independently on every shard of the rows.

    With ``options.normalize`` (the default) every feature is divided by its largest
    absolute value in the shard and the label by its root mean square, and the weights
    are scaled back, so one step size works whatever the units of features and label.

    Rows go to shards and are visited in an order both derived from seeded key
    hashes, so a rerun gives the same weights. There are at least ``least_shards`` shards,
    and as many as it takes to hold about ``rows_per_shard`` rows in each, so that no
    pandas group outgrows a task. Emits ``(shard, feature, weight)`` for each feature the
    shard saw non-zero.
    """
    if n_shards is None:
        n_shards = max(least_shards, math.ceil(vectors.count() / rows_per_shard))
    data = vectors.select(
        F.floor(seeded_uniform(key, shard_seed) * n_shards).cast("long").alias("shard"),
        seeded_uniform(key, order_seed).alias("_order"),
        F.map_keys(features_col).alias("_keys"),
        F.map_values(features_col).alias("_vals"),
        F.col(label).cast("double").alias("_y"),
    )
    return data.groupBy("shard").applyInPandas(_shard_learner(options), SHARD_WEIGHT_SCHEMA)


def average_weights(shard_weights: DataFrame) -> DataFrame:
    """One weight per feature: the mean over the shards that emitted it."""
    return shard_weights.groupBy("feature").agg(F.avg("weight").alias("weight"))


# ---------------------------------------------------------------------------------
# Scoring with a weight table
# ---------------------------------------------------------------------------------

def score_linear(vectors: DataFrame, weights: DataFrame, key: str, features_col: str = "features",
                 intercept: str = INTERCEPT_FEATURE, salts: int = 64, keep: list[str] = ()) -> DataFrame:
    """``key, [keep], predicted_target``: the intercept weight plus the sum of weight x
    value over each row's feature map. Unknown features add nothing, and an empty map
    scores the intercept. Rows are scored each for itself, also where ids repeat."""
    ids = [key, *keep]
    bias = weights.where(F.col("feature") == intercept).agg(F.sum("weight")).first()[0] or 0.0
    # Every customer carries the same feature names, so spread each feature over `salts`
    # tasks by replicating the weight rows. A row's own columns travel with its entries.
    row = F.monotonically_increasing_id()
    long = (vectors.select(*ids, features_col, row.alias("_row")).select("_row", *ids, F.explode_outer(features_col).alias("feature", "_value"))
            .withColumn("_salt", F.pmod("_row", F.lit(salts)).cast("int")))
    w = (weights.where(F.col("feature") != intercept)
         .select("feature", F.col("weight").alias("_w"), F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("_salt")))
    scored = long.join(w, ["feature", "_salt"], "left").groupBy("_row").agg(
        *[F.first(c).alias(c) for c in ids], F.sum(F.col("_w") * F.col("_value")).alias("_s"))
    return scored.select(*ids, (F.lit(float(bias)) + F.coalesce("_s", F.lit(0.0))).alias("predicted_target"))
