"""Exact discrete quantiles without gathering a column into one task.

The p-quantile is the smallest value v with at least a fraction p of the values
<= v, i.e. the r-th smallest value with r = max(1, ceil(p * n)).

Spark's exact percentile aggregates keep every distinct value of the column in one
aggregation buffer, which does not survive a global quantile over billions of rows.
Here the range that holds a rank is narrowed by counting: it is cut into bins of equal
width, one aggregate counts the values of each bin and notes the least and the greatest,
and the bin with the rank gives the next range, until a range holds one value only. The
ends of a range have bins of their own, so every pass narrows it. At most ``bins`` + 2
rows a range reach the driver, whatever the size of the input.

NULL and NaN are not values.
"""

from __future__ import annotations

import math
import sys
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custvalue.functions.columns import col_of


def target_rank(p: float, n: int) -> int:
    return max(1, math.ceil(Fraction(str(p)) * n))


def _bin(lo: float, hi: float, bins: int) -> Column:
    """Bin of a value between ``lo`` and ``hi``, in the order of the values."""
    # Halves keep the width of the widest ranges finite; infinite ends have their own bins anyway.
    low, high = max(lo, -sys.float_info.max) / 2, min(hi, sys.float_info.max) / 2
    place = F.floor(F.try_divide(F.col("_v") / 2 - F.lit(low), F.lit(high - low)) * bins)
    return (F.when(F.col("_v") == F.lit(lo), F.lit(0)).when(F.col("_v") == F.lit(hi), F.lit(bins + 1))
            .otherwise(F.least(place + 1, F.lit(bins))))


def exact_quantiles(df: DataFrame, value: str | Column, probs: list[float], by: str | None = None,
                    bins: int = 4096) -> dict[object, dict[float, float | None]]:
    """Exact discrete quantiles of ``value`` per group of ``by`` (a low-cardinality
    column such as a split name), as ``{group: {p: quantile}}``. Groups without values
    are left out; without ``by`` the one group is ``None``, and its quantiles are None
    where there are no values.

    ``df`` is read once for every pass (two to four for most columns), so pass stored rows.
    """
    group = F.lit(None).cast("int") if by is None else F.col(by)
    data = (df.select(group.alias("_g"), col_of(value).cast("double").alias("_v"))
            .where(F.col("_v").isNotNull() & ~F.isnan("_v")))
    out: dict[object, dict[float, float | None]] = {None: dict.fromkeys(probs)} if by is None else {}
    # Ranges ``(group, least, greatest)`` with the quantiles sought there and their ranks.
    ranges = {(g, lo, hi): [(p, target_rank(p, n)) for p in probs]
              for g, n, lo, hi in data.groupBy("_g").agg(F.count("_v"), F.min("_v"), F.max("_v")).collect()}
    while ranges:
        for (g, lo, hi), sought in ranges.items():
            if lo == hi:
                out.setdefault(g, {}).update((p, lo) for p, _ in sought)
        ranges = _narrowed(data, {r: sought for r, sought in ranges.items() if r[1] != r[2]}, bins)
    return out


def _narrowed(data: DataFrame, ranges: dict[tuple, list[tuple[float, int]]], bins: int) -> dict[tuple, list[tuple[float, int]]]:
    """For every range, the bins that hold the ranks sought there."""
    if not ranges:
        return {}
    # Ranges of a group don't overlap, so a value is in one of them at most.
    place = F.coalesce(*[
        F.when(F.col("_g").eqNullSafe(F.lit(g)) & F.col("_v").between(F.lit(lo), F.lit(hi)),
               F.struct(F.lit(i).alias("range"), _bin(lo, hi, bins).alias("bin")))
        for i, (g, lo, hi) in enumerate(ranges)])
    counted = (data.select(place.alias("_place"), "_v").where(F.col("_place").isNotNull()).groupBy("_place")
               .agg(F.count("_v").alias("n"), F.min("_v").alias("lo"), F.max("_v").alias("hi")).collect())
    out: dict[tuple, list[tuple[float, int]]] = {}
    for i, ((g, _, _), sought) in enumerate(ranges.items()):
        below = 0
        for row in sorted((r for r in counted if r["_place"]["range"] == i), key=lambda r: r["_place"]["bin"]):
            inside = [(p, rank - below) for p, rank in sought if below < rank <= below + row["n"]]
            if inside:
                out[g, row["lo"], row["hi"]] = inside
            below += row["n"]
    return out
