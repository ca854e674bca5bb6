"""Labelled rows and reproducible train/test splits.

Randomness comes from a seeded hash of the customer key (``seeded_uniform``), never
from ``rand()``: the same customer lands in the same split whatever the partitioning,
row order, cluster size or task retry, and a split is a plain filter that Catalyst
can push down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custvalue.functions.columns import is_usable_target, seeded_uniform
from custvalue.sources.tables import KEY

DEFAULT_SEED = 31
DEFAULT_RATE = 0.8


def labelled_rows(df: DataFrame, target: str) -> DataFrame:
    """Rows whose target is usable for training: not NULL, NaN or 0 (negatives stay)."""
    return df.where(is_usable_target(target))


def seeded_shuffle(df: DataFrame, key: str = KEY, seed: int = DEFAULT_SEED) -> DataFrame:
    """Attach ``rnd``: a uniform number in [0, 1) that depends only on the key and seed."""
    return df.withColumn("rnd", seeded_uniform(key, seed))


def random_split(df: DataFrame, key: str = KEY, rate: float = DEFAULT_RATE, seed: int = DEFAULT_SEED,
                 keep_rnd: bool = False) -> DataFrame:
    """Label each row ``train`` when its seeded number is <= ``rate``, else ``test``."""
    rnd = seeded_uniform(key, seed)
    out = df.withColumn("split", F.when(rnd <= F.lit(rate), F.lit("train")).otherwise(F.lit("test")))
    return out.withColumn("rnd", rnd) if keep_rnd else out


def holdout_split(labelled: DataFrame, scored: DataFrame, validation: DataFrame, key: str = KEY,
                  exclude_overlap: bool = False) -> DataFrame:
    """Train on the whole labelled base; test on the analyst-supplied customers.

    ``scored`` holds every known customer with its target (NULL or 0 allowed);
    validation ids outside it are ignored and an id listed twice gives one test row.
    With ``exclude_overlap`` the test customers are removed from training.
    """
    test_ids = validation.select(key).where(F.col(key).isNotNull()).distinct()
    test = scored.join(test_ids, key, "left_semi").withColumn("split", F.lit("test"))
    train = labelled
    if exclude_overlap:
        train = train.join(test_ids, key, "left_anti")
    train = train.withColumn("split", F.lit("train"))
    return train.unionByName(test)


def union_splits(parts: dict[str, DataFrame], source_col: str = "source") -> DataFrame:
    """Stack named row sets (train, test, score, ...) with their name; no deduplication."""
    frames = [df.withColumn(source_col, F.lit(name)) for name, df in parts.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
