"""Feature selection, screening, encoding and scaling.

Fitting is separate from applying. A fit runs a fixed number of distributed
aggregates over the training rows, whatever the number of columns (all columns are
profiled in one pass), and returns a small ``FeatureTransform`` of ranges and
vocabularies. Applying it is one ``select`` of column expressions with literals, so
train, test and scoring rows get the same columns without a join or a shuffle.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType, StringType, StructField, StructType

from custvalue.functions.columns import col_of, round_double
from custvalue.operators.ranking import top_categories, top_elements

RESERVED_NAMES = ("time", "shuf", "rnd")


def _kind(dtype) -> str | None:
    if isinstance(dtype, StringType):
        return "categorical"
    if isinstance(dtype, ArrayType):
        return "array"
    if isinstance(dtype, NumericType):
        return "numeric"
    return None


def classify_columns(schema: StructType, key: str, target: str, exclude: str | None = None,
                     reserved: tuple[str, ...] = RESERVED_NAMES) -> list[tuple[str, str]]:
    """``(column, kind)`` for the usable feature columns of a schema: string columns
    are categorical, arrays are array features, numeric types are numeric. The key,
    the target (and columns derived from it), the reserved names and names matching
    the user's regex (anywhere in the name; empty means none) are dropped."""
    pattern = re.compile(exclude) if exclude else None
    out = []
    for f in schema.fields:
        name = f.name
        if name in (key, target) or name in reserved or name.startswith(f"{target}_"):
            continue
        if pattern is not None and pattern.search(name):
            continue
        kind = _kind(f.dataType)
        if kind is not None:
            out.append((name, kind))
    return out


def classify_by_pattern(columns: list[str], include: str, exclude: str, key: str,
                        date_col: str = "time") -> list[tuple[str, str]]:
    """Categorical columns match ``include``; quantitative columns do not match
    ``exclude``. The key and the date column never appear; a name gets one kind."""
    inc, exc = re.compile(include), re.compile(exclude)
    out = []
    for name in columns:
        if name in (key, date_col):
            continue
        if inc.search(name):
            out.append((name, "categorical"))
        elif not exc.search(name):
            out.append((name, "quantitative"))
    return out


def kinds_frame(spark: SparkSession, kinds: list[tuple[str, str]]) -> DataFrame:
    schema = StructType([StructField("column_name", StringType(), False), StructField("kind", StringType(), False)])
    return spark.createDataFrame(kinds, schema)


def align_features(df: DataFrame, train_cols: list[str], drop: list[str] = ()) -> DataFrame:
    """Drop the listed names (absent ones are ignored) and give the rows exactly the
    training columns in training order."""
    present = [c for c in drop if c in df.columns]
    return df.drop(*present).select(*train_cols)


def _stack(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("p")).select("p.*")


def screen_categoricals(train: DataFrame, cols: list[str]) -> DataFrame:
    """``column_name, distinct_values, kept``: exact distinct non-NULL values per
    column on the training rows, one grouped pass for all columns; kept when > 1."""
    freq = _stack(train, cols).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    counts = freq.groupBy("column_name").agg(F.count("value").alias("distinct_values"))
    return counts.select("column_name", "distinct_values", (F.col("distinct_values") > 1).alias("kept"))


def screen_numerics(train: DataFrame, cols: list[str]) -> DataFrame:
    """``column_name, min_val, max_val, kept``: training range of each numeric column in
    one aggregate; kept when both ends exist and min < max."""
    row = train.agg(*[F.struct(F.lit(c).alias("column_name"),
                               F.min(F.col(c).cast("double")).alias("min_val"),
                               F.max(F.col(c).cast("double")).alias("max_val")).alias(c) for c in cols])
    long = row.select(F.inline(F.array(*[F.col(c) for c in cols])))
    kept = F.coalesce(F.col("min_val") < F.col("max_val"), F.lit(False))
    return long.select("column_name", "min_val", "max_val", kept.alias("kept"))


def indicator_name(col: str, value: str) -> str:
    """``<col>_<value>`` lower-cased, with white space and '-' turned into '_'."""
    return re.sub(r"[\s\-]", "_", f"{col}_{value}".lower())


def _unique_names(names: list[str]) -> list[str]:
    seen: dict[str, int] = {}
    out = []
    for n in names:
        if n in seen:
            seen[n] += 1
            out.append(f"{n}_{seen[n]}")
        else:
            seen[n] = 0
            out.append(n)
    return out


def one_hot_columns(col: str, vocab: list[str]) -> list[Column]:
    """One 1.0/0.0 indicator per vocabulary value (exact equality); NULL, rare and
    unseen values give 0.0 everywhere; no level is dropped."""
    names = _unique_names([indicator_name(col, v) for v in vocab])
    return [F.when(F.col(col) == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)).alias(n) for v, n in zip(vocab, names)]


def multi_hot_columns(col: str, vocab: list[str], match: str = "exact") -> list[Column]:
    """One indicator per vocabulary element: 1.0 when any array element equals it
    (``match="like"`` treats '_' and '%' as SQL wildcards instead)."""
    names = _unique_names([indicator_name(col, v) for v in vocab])
    out = []
    for v, n in zip(vocab, names):
        if match == "like":
            hit = F.exists(col, lambda e: e.like(v))
        else:
            hit = F.array_contains(col, F.lit(v))
        out.append(F.when(F.coalesce(hit, F.lit(False)), F.lit(1.0)).otherwise(F.lit(0.0)).alias(n))
    return out


def to_long(df: DataFrame, key: str, cols: list[str], name_col: str = "feature", value_col: str = "indicator",
            keep: tuple[str, ...] = ()) -> DataFrame:
    """Wide indicator columns to ``(key, feature, value)`` rows."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name_col), F.col(c).alias(value_col)) for c in cols])
    return df.select(*keep, key, F.inline(pairs))


def minmax_column(x: str | Column, lo: float | None, hi: float | None, places: int = 3) -> Column:
    """``(x - lo) / (hi - lo)`` as doubles with fitted bounds, unclipped; NULL stays
    NULL and a zero or unknown range gives NULL."""
    if lo is None or hi is None or hi == lo:
        return F.lit(None).cast("double")
    return round_double((col_of(x).cast("double") - F.lit(lo)) / F.lit(hi - lo), places)


def rescale_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Min-max scale numeric columns by this table's own range (one global partial
    aggregate, never an unpartitioned window); a constant column gives 0.5; text and
    other columns pass through."""
    row = df.agg(*[F.min(F.col(c).cast("double")).alias(f"mn_{c}") for c in cols],
                 *[F.max(F.col(c).cast("double")).alias(f"mx_{c}") for c in cols]).first()
    exprs = []
    for c in df.columns:
        if c not in cols:
            exprs.append(F.col(c))
            continue
        lo, hi = row[f"mn_{c}"], row[f"mx_{c}"]
        x = F.col(c).cast("double")
        if lo is None:
            exprs.append(x.alias(c))
        elif hi == lo:
            exprs.append(F.when(x.isNotNull(), F.lit(0.5)).alias(c))
        else:
            exprs.append(((x - F.lit(lo)) / F.lit(hi - lo)).alias(c))
    return df.select(*exprs)


def log_column(x: str | Column) -> Column:
    """``ln(x + 1)``; NULL when x is NULL or x <= -1."""
    x = col_of(x).cast("double")
    return F.when(x > -1, F.log(x + 1.0))


def log_features(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*[log_column(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def feature_map(cols: list[str]) -> Column:
    """Sparse ``map<string,double>`` of named numeric columns: an entry only for
    non-NULL, non-zero values."""
    entries = F.create_map(*[x for c in cols for x in (F.lit(c), F.col(c).cast("double"))])
    return F.map_filter(entries, lambda k, v: v.isNotNull() & (v != 0))


def vectorize_features(df: DataFrame, key: str, cols: list[str], out: str = "features") -> DataFrame:
    """Pack named numeric columns into one sparse map per row (a row with no usable
    value gets an empty map)."""
    return df.select(key, feature_map(cols).alias(out))


INTERCEPT_FEATURE = "0"


def add_intercept(df: DataFrame, col: str = "features", name: str = INTERCEPT_FEATURE) -> DataFrame:
    """Add the constant bias entry ``name -> 1.0`` to every feature map."""
    without = F.map_filter(col, lambda k, v: k != F.lit(name))
    return df.withColumn(col, F.map_concat(without, F.create_map(F.lit(name), F.lit(1.0))))


def explode_features(df: DataFrame, key: str, col: str = "features") -> DataFrame:
    """Long form of feature maps: one ``(key, feature, value)`` row per entry."""
    return df.select(key, F.explode(col).alias("feature", "value"))


# ---------------------------------------------------------------------------------
# Fitted transform
# ---------------------------------------------------------------------------------

@dataclass
class FeatureTransform:
    """What a fit on training rows learned; applied identically to any rows."""
    key: str
    target: str
    numeric_ranges: dict[str, tuple[float | None, float | None]] = field(default_factory=dict)
    categorical_vocab: dict[str, list[str]] = field(default_factory=dict)
    array_vocab: dict[str, list[str]] = field(default_factory=dict)
    scale: bool = True
    label: str | None = None

    @property
    def numeric_columns(self) -> list[str]:
        return list(self.numeric_ranges)

    def indicator_columns(self) -> list[str]:
        cols = []
        for c, vocab in {**self.categorical_vocab, **self.array_vocab}.items():
            cols += _unique_names([indicator_name(c, v) for v in vocab])
        return cols

    def feature_names(self) -> list[str]:
        return self.indicator_columns() + self.numeric_columns

    def apply(self, df: DataFrame, keep: list[str] = ()) -> DataFrame:
        """Key, label (if present), indicators, raw or min-max scaled numerics and the
        columns of ``keep``."""
        cols = [F.col(self.key)]
        label = self.label or self.target
        if label in df.columns:
            cols.append(F.col(label))
        for c, vocab in self.categorical_vocab.items():
            cols += one_hot_columns(c, vocab)
        for c, vocab in self.array_vocab.items():
            cols += multi_hot_columns(c, vocab)
        for c, (lo, hi) in self.numeric_ranges.items():
            cols.append((minmax_column(c, lo, hi) if self.scale else F.col(c).cast("double")).alias(c))
        return df.select(*cols, *keep)


#: A stored fit: a row per numeric column and per value of a text or array column, in order.
#: The row of kind ``label`` names key, target, label and whether numbers are scaled.
FIT_SCHEMA = ("kind string, position int, column_name string, value string, min_val double, max_val double, "
              "key string, target string, scale boolean")


def transform_rows(spark: SparkSession, fitted: FeatureTransform) -> DataFrame:
    """A fit as a table, from which ``transform_from_rows`` makes it again."""
    rows = [("label", fitted.label, None, None, None, fitted.key, fitted.target, fitted.scale)]
    rows += [("numeric", c, None, lo, hi, None, None, None) for c, (lo, hi) in fitted.numeric_ranges.items()]
    for kind, vocabularies in (("categorical", fitted.categorical_vocab), ("array", fitted.array_vocab)):
        rows += [(kind, c, v, None, None, None, None, None) for c, values in vocabularies.items() for v in values]
    return spark.createDataFrame([(r[0], i, *r[1:]) for i, r in enumerate(rows)], FIT_SCHEMA)


def transform_from_rows(rows: DataFrame) -> FeatureTransform:
    """The fit that ``transform_rows`` made a table of; it has one row per feature."""
    first, *others = rows.orderBy("position").collect()
    fitted = FeatureTransform(first["key"], first["target"], scale=first["scale"], label=first["column_name"])
    for r in others:
        if r["kind"] == "numeric":
            fitted.numeric_ranges[r["column_name"]] = (r["min_val"], r["max_val"])
        else:
            vocabularies = fitted.categorical_vocab if r["kind"] == "categorical" else fitted.array_vocab
            vocabularies.setdefault(r["column_name"], []).append(r["value"])
    return fitted


def fit_feature_transform(train: DataFrame, key: str, target: str, exclude: str | None = "campaign",
                          k: int = 4, scale: bool = True, label: str | None = None,
                          use_categorical: bool = True) -> FeatureTransform:
    """Fit ranges and top-k vocabularies on training rows.

    Numeric columns are screened by their training range (constant or empty columns
    are dropped); categorical columns need more than one distinct value and contribute
    their k most frequent non-NULL values; array columns contribute their k most
    frequent elements.
    """
    kinds = classify_columns(train.schema, key, target, exclude)
    numeric = [c for c, kd in kinds if kd == "numeric"]
    categorical = [c for c, kd in kinds if kd == "categorical"] if use_categorical else []
    arrays = [c for c, kd in kinds if kd == "array"] if use_categorical else []

    ranges: dict[str, tuple[float | None, float | None]] = {}
    if numeric:
        for r in screen_numerics(train, numeric).where("kept").collect():
            ranges[r["column_name"]] = (r["min_val"], r["max_val"])
        ranges = {c: ranges[c] for c in numeric if c in ranges}

    cat_vocab: dict[str, list[str]] = {}
    if categorical:
        kept = {r["column_name"] for r in screen_categoricals(train, categorical).where("kept").collect()}
        chosen = [c for c in categorical if c in kept]
        if chosen:
            rows = top_categories(train, chosen, k).where(F.col("value").isNotNull()).collect()
            for c in chosen:
                cat_vocab[c] = [r["value"] for r in sorted((r for r in rows if r["column_name"] == c),
                                                           key=lambda r: r["rank"])]
    arr_vocab: dict[str, list[str]] = {}
    for c in arrays:
        elems = train.select(F.explode(c).alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
        arr_vocab[c] = [r["element"] for r in top_elements(elems, k).orderBy("rank").collect()]
    return FeatureTransform(key, target, ranges, cat_vocab, arr_vocab, scale, label)
