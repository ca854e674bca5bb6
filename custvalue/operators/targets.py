"""Training-target statistics, target scaling and outlier clipping.

Statistics are fitted on training rows with one distributed aggregate (plus the
exact quantile search); only the seven numbers reach the driver. Applying them is a
projection with literals, so scaling train, test and scoring rows adds no join and
no shuffle.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from custvalue.functions.columns import col_of, round_half_away
from custvalue.operators.quantiles import exact_quantiles

QUARTILES = (0.25, 0.5, 0.75)


@dataclass(frozen=True)
class TargetStats:
    """min and max unrounded; mean, sample stddev and quartiles rounded to 3 places."""
    min_val: float | None
    max_val: float | None
    avg_val: float | None
    stdev_val: float | None
    q1: float | None
    median: float | None
    q3: float | None

    def to_frame(self, spark: SparkSession) -> DataFrame:
        schema = StructType([StructField(k, DoubleType(), True) for k in asdict(self)])
        return spark.createDataFrame([tuple(asdict(self).values())], schema)


def _r(x: float | None, places: int) -> float | None:
    if x is None:
        return None
    from decimal import ROUND_HALF_UP, Decimal
    return float(Decimal(repr(float(x))).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def target_stats(train: DataFrame, target: str, exact: bool = True, accuracy: int = 10_000) -> TargetStats:
    """Fit the target statistics on training rows.

    ``exact=True`` uses exact discrete quartiles (``operators.quantiles``); ``exact=False``
    uses ``percentile_approx``, whose rank error is at most n / ``accuracy``.
    """
    y = F.col(target).cast("double")
    aggs = [F.min(y).alias("mn"), F.max(y).alias("mx"), F.avg(y).alias("avg"), F.stddev_samp(y).alias("sd")]
    if not exact:
        aggs.append(F.percentile_approx(y, list(QUARTILES), accuracy).alias("q"))
    row = train.agg(*aggs).first()
    if exact:
        q = exact_quantiles(train, target, list(QUARTILES))[None]
        qs = [q[p] for p in QUARTILES]
    else:
        qs = list(row["q"]) if row["q"] is not None else [None, None, None]
    return TargetStats(row["mn"], row["mx"], _r(row["avg"], 3), _r(row["sd"], 3), *[_r(v, 3) for v in qs])


STAT_SUFFIXES = {"min_val": "min", "max_val": "max", "avg_val": "avg", "stdev_val": "stdev",
                 "q1": "q1", "median": "median", "q3": "q3"}


def attach_target_stats(df: DataFrame, stats: TargetStats, target: str) -> DataFrame:
    """Add the seven statistics to every row as ``<target>_min`` ... ``<target>_q3``."""
    values = asdict(stats)
    return df.select("*", *[F.lit(values[k]).cast("double").alias(f"{target}_{s}") for k, s in STAT_SUFFIXES.items()])


def _lit(x: float | None) -> Column:
    return F.lit(x).cast("double")


def minmax_scaled(y: str | Column, stats: TargetStats, places: int = 5) -> Column:
    """``(y - min) / (max - min)``, unclipped; NULL when max = min."""
    y = col_of(y).cast("double")
    span = _lit(stats.max_val) - _lit(stats.min_val)
    return round_half_away(F.when(span != 0, (y - _lit(stats.min_val)) / span), places)


def zscore_scaled(y: str | Column, stats: TargetStats, places: int = 5) -> Column:
    """``(y - mean) / stddev`` with the rounded statistics; NULL when stddev is 0 or NULL."""
    y = col_of(y).cast("double")
    sd = _lit(stats.stdev_val)
    return round_half_away(F.when(sd != 0, (y - _lit(stats.avg_val)) / sd), places)


def log_scaled(y: str | Column, places: int = 5) -> Column:
    """``ln(y + 1)`` for y > -1; 0 below -1; NULL at exactly -1 and for NULL."""
    y = col_of(y).cast("double")
    return (F.when(y > -1, round_half_away(F.log(y + 1.0), places))
            .when(y < -1, F.lit(0.0)))


def robust_scaled(y: str | Column, stats: TargetStats, places: int = 5) -> Column:
    """``(y - median) / (q3 - q1)`` with the rounded quartiles; NULL when q3 = q1."""
    y = col_of(y).cast("double")
    iqr = _lit(stats.q3) - _lit(stats.q1)
    return round_half_away(F.when(iqr != 0, (y - _lit(stats.median)) / iqr), places)


SCALERS = {
    "minmax": lambda y, s: minmax_scaled(y, s),
    "zscore": lambda y, s: zscore_scaled(y, s),
    "ln": lambda y, s: log_scaled(y),
    "robust": lambda y, s: robust_scaled(y, s),
}


def scale_target(df: DataFrame, target: str, stats: TargetStats | None, methods: list[str]) -> DataFrame:
    """Add ``<target>_<method>`` for each scaling method (minmax, zscore, ln, robust)."""
    return df.select("*", *[SCALERS[m](F.col(target), stats).alias(f"{target}_{m}") for m in methods])


def clip_outliers(df: DataFrame, col: str, ratio: float = 1.5) -> DataFrame:
    """Clip ``col`` to median +/- ratio x IQR (exact discrete quartiles over the
    non-NULL values); NULL stays NULL."""
    q = exact_quantiles(df, col, list(QUARTILES))[None]
    if q[0.5] is None:
        return df
    iqr = q[0.75] - q[0.25]
    lower, upper = q[0.5] - ratio * iqr, q[0.5] + ratio * iqr
    c = F.col(col)
    clipped = F.when(c < F.lit(lower), F.lit(lower)).when(c > F.lit(upper), F.lit(upper)).otherwise(c)
    return df.withColumn(col, clipped.cast(df.schema[col].dataType))
