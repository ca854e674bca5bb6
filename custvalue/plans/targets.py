"""Labelled base, splits and target scaling over a folder of behaviour tables.

The target is ``total_spend`` of the attribute table. Jobs that need only the target
read only what it needs (the spine and the order prices), instead of the whole
30-column table: Catalyst prunes the unused aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custvalue.operators import attributes as A
from custvalue.operators import splits as S
from custvalue.operators import targets as T
from custvalue.plans.attributes import DEFAULT_AS_OF, source, spine
from custvalue.sources.storage import materialize
from custvalue.sources.tables import KEY, read_table

TARGET = "total_spend"


def scored_customers(spark: SparkSession, tables_dir: str, as_of: int = DEFAULT_AS_OF,
                     order_columns: list[str] = ()) -> DataFrame:
    """Every spine customer with its target (NULL without orders), plus any other
    scalar order attributes asked for, from one aggregation of the order lines."""
    lines = A.order_lines(source(spark, tables_dir, "order_events"))
    spend = A.order_core_attributes(lines, as_of).select(KEY, TARGET, *order_columns)
    return spine(spark, tables_dir).join(spend, KEY, "left")


def labelled_base(spark: SparkSession, tables_dir: str, order_columns: list[str] = ()) -> DataFrame:
    return S.labelled_rows(scored_customers(spark, tables_dir, order_columns=order_columns), TARGET)


def split_base(spark: SparkSession, tables_dir: str, rate: float = S.DEFAULT_RATE,
               seed: int = S.DEFAULT_SEED, order_columns: list[str] = ()) -> DataFrame:
    """``canonical_id, total_spend, [order columns], split`` for the labelled base."""
    return S.random_split(labelled_base(spark, tables_dir, order_columns), KEY, rate, seed)


def seeded_labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.seeded_shuffle(labelled_base(spark, tables_dir))


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = scored_customers(spark, tables_dir)
    out = S.holdout_split(S.labelled_rows(scored, TARGET), scored, read_table(spark, tables_dir, "validation_customers"))
    return out.select(KEY, "split", TARGET)


def stacked_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    splits = split_base(spark, tables_dir)
    out = S.union_splits({
        "train": splits.where(F.col("split") == "train").select(KEY, TARGET),
        "test": splits.where(F.col("split") == "test").select(KEY, TARGET),
        "score": scored_customers(spark, tables_dir),
    })
    return out.select(KEY, "source", TARGET)


def stored_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The split base, written once: statistics take several passes over it."""
    return materialize(split_base(spark, tables_dir), "split_base")


def training_stats(splits: DataFrame, exact: bool = True) -> T.TargetStats:
    return T.target_stats(splits.where(F.col("split") == "train"), TARGET, exact=exact)


def target_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training_stats(stored_splits(spark, tables_dir)).to_frame(spark)


def target_stats_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training_stats(stored_splits(spark, tables_dir), exact=False).to_frame(spark)


def splits_with_target_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    splits = stored_splits(spark, tables_dir)
    out = T.attach_target_stats(splits, training_stats(splits), TARGET)
    return out.drop(TARGET).select(KEY, "split", *[c for c in out.columns if c.startswith(f"{TARGET}_")])


def _scaled_splits(spark: SparkSession, tables_dir: str, method: str) -> DataFrame:
    if method == "ln":
        splits, stats = split_base(spark, tables_dir), None
    else:
        splits = stored_splits(spark, tables_dir)
        stats = training_stats(splits)
    return T.scale_target(splits, TARGET, stats, [method]).select(KEY, "split", TARGET, f"{TARGET}_{method}")


def scaled_target_minmax(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scaled_splits(spark, tables_dir, "minmax")


def scaled_target_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scaled_splits(spark, tables_dir, "zscore")


def scaled_target_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scaled_splits(spark, tables_dir, "ln")


def scaled_target_robust(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scaled_splits(spark, tables_dir, "robust")


def scaled_scoring_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every spine customer's target scaled four ways with the training statistics."""
    scored = materialize(scored_customers(spark, tables_dir), "scored_customers")
    stats = training_stats(S.random_split(S.labelled_rows(scored, TARGET)))
    return T.scale_target(scored, TARGET, stats, ["minmax", "zscore", "ln", "robust"])


def scaled_holdout_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The target of the labelled base and of the analysts' holdout customers, scaled four
    ways with the statistics of the whole labelled base."""
    splits = materialize(holdout_split(spark, tables_dir), "holdout_split")
    return T.scale_target(splits, TARGET, training_stats(splits), ["minmax", "zscore", "ln", "robust"])


def clipped_spend(spark: SparkSession, tables_dir: str, ratio: float = 1.5) -> DataFrame:
    return T.clip_outliers(materialize(scored_customers(spark, tables_dir), "scored_customers"), TARGET, ratio)


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the target jobs return; tests compare the
# Spark results with it. Rounding goes through DECIMAL so that it is half away from
# zero on the decimal value, as the jobs do.
# ---------------------------------------------------------------------------------

def _r(x: str, places: int) -> str:
    return f"ROUND(({x})::DECIMAL(38,10), {places})::DOUBLE"


def _quartile(p: float) -> str:
    return f"MAX(CASE WHEN rn = GREATEST(1, CEIL({p} * n)) THEN y END)"


# scored: every spine customer with its target; labelled: usable targets; rnd and
# splits: the seeded number (seed 31) and the 0.8 split; stats: training statistics.
TARGET_CTES_SQL = f"""
scored AS (
  SELECT s.canonical_id, o.total_spend
  FROM (SELECT DISTINCT canonical_id FROM profiles WHERE canonical_id IS NOT NULL) s
  LEFT JOIN (SELECT canonical_id, COALESCE(ROUND(SUM(unit_price::DECIMAL(38,6)), 2), 0)::DOUBLE AS total_spend
             FROM order_events WHERE canonical_id IS NOT NULL GROUP BY 1) o
  ON s.canonical_id = o.canonical_id
), labelled AS (
  SELECT * FROM scored WHERE total_spend IS NOT NULL AND NOT isnan(total_spend) AND total_spend <> 0
), rnd AS (
  SELECT *, ('0x' || substr(md5('31:' || canonical_id), 1, 8))::UBIGINT / 4294967296.0 AS rnd FROM labelled
), splits AS (
  SELECT canonical_id, total_spend, CASE WHEN rnd <= 0.8 THEN 'train' ELSE 'test' END AS split FROM rnd
), ranked AS (
  SELECT total_spend AS y, ROW_NUMBER() OVER (ORDER BY total_spend) AS rn, COUNT(*) OVER () AS n
  FROM splits WHERE split = 'train'
), stats AS (
  SELECT MIN(y) AS min_val, MAX(y) AS max_val, {_r('AVG(y)', 3)} AS avg_val, {_r('STDDEV_SAMP(y)', 3)} AS stdev_val,
         {_r(_quartile(0.25), 3)} AS q1, {_r(_quartile(0.5), 3)} AS median, {_r(_quartile(0.75), 3)} AS q3
  FROM ranked
)"""

def _scaling(method: str, y: str) -> str:
    """SQL text of one target scaling of ``y`` with the ``stats`` columns."""
    return {
        "minmax": f"CASE WHEN max_val = min_val THEN NULL ELSE {_r(f'({y} - min_val) / (max_val - min_val)', 5)} END",
        "zscore": f"CASE WHEN stdev_val = 0 THEN NULL ELSE {_r(f'({y} - avg_val) / stdev_val', 5)} END",
        "ln": f"CASE WHEN {y} > -1 THEN {_r(f'ln({y} + 1)', 5)} WHEN {y} < -1 THEN 0.0 END",
        "robust": f"CASE WHEN q3 = q1 THEN NULL ELSE {_r(f'({y} - median) / (q3 - q1)', 5)} END",
    }[method]


def _scaled_split_sql(method: str) -> str:
    return f"""WITH {TARGET_CTES_SQL}
SELECT canonical_id, split, total_spend, {_scaling(method, 'total_spend')} AS total_spend_{method}
FROM splits, stats
"""


SCALED_TARGET_MINMAX_SQL = _scaled_split_sql("minmax")
SCALED_TARGET_ZSCORE_SQL = _scaled_split_sql("zscore")
SCALED_TARGET_LOG_SQL = _scaled_split_sql("ln")
SCALED_TARGET_ROBUST_SQL = _scaled_split_sql("robust")

SCALED_SCORING_TARGET_SQL = f"""WITH {TARGET_CTES_SQL}
SELECT canonical_id, total_spend,
  {', '.join(f"{_scaling(m, 'total_spend')} AS total_spend_{m}" for m in ('minmax', 'zscore', 'ln', 'robust'))}
FROM scored, stats
"""

SEEDED_SHUFFLE_SQL = f"WITH {TARGET_CTES_SQL} SELECT canonical_id, total_spend, rnd FROM rnd"

RANDOM_SPLIT_SQL = f"WITH {TARGET_CTES_SQL} SELECT canonical_id, total_spend, split FROM splits"

TARGET_STATS_SQL = f"WITH {TARGET_CTES_SQL} SELECT min_val, max_val, avg_val, stdev_val, q1, median, q3 FROM stats"

ATTACH_TARGET_STATS_SQL = f"""WITH {TARGET_CTES_SQL}
SELECT canonical_id, split, min_val AS total_spend_min, max_val AS total_spend_max, avg_val AS total_spend_avg,
       stdev_val AS total_spend_stdev, q1 AS total_spend_q1, median AS total_spend_median, q3 AS total_spend_q3
FROM splits, stats
"""

UNION_SPLITS_SQL = f"""WITH {TARGET_CTES_SQL}
SELECT canonical_id, split AS source, total_spend FROM splits
UNION ALL
SELECT canonical_id, 'score' AS source, total_spend FROM scored
"""

_HOLDOUT_ROWS = """
SELECT canonical_id, 'train' AS split, total_spend FROM labelled
UNION ALL
SELECT s.canonical_id, 'test' AS split, s.total_spend FROM scored s
WHERE s.canonical_id IN (SELECT canonical_id FROM validation_customers WHERE canonical_id IS NOT NULL)
"""

HOLDOUT_SPLIT_SQL = f"WITH {TARGET_CTES_SQL} {_HOLDOUT_ROWS}"

# Here the statistics are those of the whole labelled base, not of a part of it.
SCALED_HOLDOUT_TARGET_SQL = f"""WITH {TARGET_CTES_SQL.replace("FROM splits WHERE split = 'train'", "FROM labelled")}
SELECT canonical_id, split, total_spend,
  {', '.join(f"{_scaling(m, 'total_spend')} AS total_spend_{m}" for m in ('minmax', 'zscore', 'ln', 'robust'))}
FROM ({_HOLDOUT_ROWS}) holdout, stats
"""

CLIPPED_SPEND_SQL = f"""WITH {TARGET_CTES_SQL},
ranked_all AS (
  SELECT total_spend AS y, ROW_NUMBER() OVER (ORDER BY total_spend) AS rn, COUNT(*) OVER () AS n
  FROM scored WHERE total_spend IS NOT NULL
), bounds AS (
  SELECT {_quartile(0.5)} - 1.5 * ({_quartile(0.75)} - {_quartile(0.25)}) AS lower_bound,
         {_quartile(0.5)} + 1.5 * ({_quartile(0.75)} - {_quartile(0.25)}) AS upper_bound
  FROM ranked_all
)
SELECT canonical_id,
  CASE WHEN total_spend < lower_bound THEN lower_bound WHEN total_spend > upper_bound THEN upper_bound
       ELSE total_spend END AS total_spend
FROM scored, bounds
"""
