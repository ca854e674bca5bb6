"""Feature jobs: column selection, screening, vocabularies, encodings and scaling of
the attribute table, fitted on training customers and applied to any rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custvalue.operators import attributes as A
from custvalue.operators import features as FE
from custvalue.operators import splits as S
from custvalue.operators import targets as T
from custvalue.operators.ranking import top_categories, top_elements
from custvalue.plans.attributes import (
    customer_attributes,
    normalized_sql,
    order_attributes,
    source,
)
from custvalue.plans.targets import TARGET, TARGET_CTES_SQL, split_base
from custvalue.sources.storage import materialize, new_location, read_snapshot, short_methods, write_snapshot
from custvalue.sources.tables import KEY, read_table

EXCLUDE = "campaign"
TOP_K = 4
CATEGORICAL = ["most_ordered_category", "last_ordered_category", "most_visited_path", "last_visited_path"]


def feature_kinds(spark: SparkSession, tables_dir: str) -> list[tuple[str, str]]:
    return FE.classify_columns(customer_attributes(spark, tables_dir).schema, KEY, TARGET, EXCLUDE)


def features_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.kinds_frame(spark, feature_kinds(spark, tables_dir))


def features_by_pattern(spark: SparkSession, tables_dir: str, include: str = "_category$|_path$",
                        exclude: str = "campaign|_category$|_path$|^total_spend$") -> DataFrame:
    cols = customer_attributes(spark, tables_dir).columns
    return FE.kinds_frame(spark, FE.classify_by_pattern(cols, include, exclude, KEY))


def aligned_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    train_cols = [KEY, "total_orders", "days_since_last_order", "total_pageviews", "total_spend"]
    return FE.align_features(customer_attributes(spark, tables_dir), train_cols, ["email_sends", "no_such_column"])


def split_attributes(attrs: DataFrame, rate: float = S.DEFAULT_RATE, seed: int = S.DEFAULT_SEED) -> DataFrame:
    """Labelled attribute rows with their seeded split. The attribute table already
    holds the target, so the order lines are not aggregated a second time."""
    return S.random_split(S.labelled_rows(attrs, TARGET), KEY, rate, seed)


def attributes_with_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribute rows of the labelled base with their split."""
    return split_attributes(customer_attributes(spark, tables_dir))


def training_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attributes_with_split(spark, tables_dir).where(F.col("split") == "train").drop("split")


def categorical_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    cats = [c for c, k in feature_kinds(spark, tables_dir) if k == "categorical"]
    return FE.screen_categoricals(training_attributes(spark, tables_dir), cats)


def numeric_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    nums = [c for c, k in feature_kinds(spark, tables_dir) if k == "numeric"]
    return FE.screen_numerics(training_attributes(spark, tables_dir), nums)


def category_vocabularies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_categories(training_attributes(spark, tables_dir), CATEGORICAL, TOP_K)


def training_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each normalised category over the training customers' lines.

    Lines are reduced to ``(customer, category)`` counts before the join with the
    training ids, so a heavy customer ships a few rows, not all of its lines."""
    lines = A.order_lines(source(spark, tables_dir, "order_events"))
    pairs = lines.where(F.col("category").isNotNull()).groupBy(KEY, "category").agg(F.count(F.lit(1)).alias("n"))
    train_ids = split_base(spark, tables_dir).where(F.col("split") == "train").select(KEY)
    per_cat = pairs.join(train_ids, KEY, "left_semi").groupBy("category").agg(F.sum("n").alias("n"))
    return per_cat.select(F.col("category").alias("value"), "n")


def category_array_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_elements(training_category_counts(spark, tables_dir), TOP_K)


def one_hot_most_ordered_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    col = "most_ordered_category"
    vocab = [r["value"] for r in top_categories(training_attributes(spark, tables_dir), [col], TOP_K)
             .where(F.col("value").isNotNull()).orderBy("rank").collect()]
    rows = customer_attributes(spark, tables_dir).select(KEY, col)
    if not vocab:
        return rows.select(KEY, F.lit(None).cast("string").alias("feature"),
                           F.lit(None).cast("double").alias("indicator")).where(F.lit(False))
    wide = rows.select(KEY, *FE.one_hot_columns(col, vocab))
    return FE.to_long(wide, KEY, [c for c in wide.columns if c != KEY])


def multi_hot_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    vocab = [r["element"] for r in category_array_vocabulary(spark, tables_dir).orderBy("rank").collect()]
    lines = A.order_lines(source(spark, tables_dir, "order_events"))
    # only vocabulary entries are gathered, so a busy customer's array stays short
    customers = lines.groupBy(KEY).agg(F.collect_set(F.when(F.col("category").isin(vocab), F.col("category"))).alias("categories"))
    if not vocab:
        return customers.select(KEY, F.lit(None).cast("string").alias("feature"),
                                F.lit(None).cast("double").alias("indicator")).where(F.lit(False))
    wide = customers.select(KEY, *FE.multi_hot_columns("categories", vocab))
    return FE.to_long(wide, KEY, [c for c in wide.columns if c != KEY])


def minmax_scaled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["total_orders", "days_since_last_order", "total_pageviews"]
    rows = materialize(attributes_with_split(spark, tables_dir).select(KEY, "split", *cols), "split_attributes")
    ranges = {r["column_name"]: (r["min_val"], r["max_val"])
              for r in FE.screen_numerics(rows.where(F.col("split") == "train"), cols).collect()}
    return rows.select(KEY, "split", *[FE.minmax_column(c, *ranges[c]).alias(c) for c in cols])


def rescaled_order_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = order_attributes(spark, tables_dir).select(KEY, "total_orders", "avg_order_value", "most_ordered_category")
    return FE.rescale_columns(rows, ["total_orders", "avg_order_value"])


def log_order_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["total_orders", "distinct_items_ordered", "avg_order_value"]
    return FE.log_features(order_attributes(spark, tables_dir).select(KEY, *cols), cols)


VECTOR_FEATURES = ["total_orders", "days_since_last_order", "total_pageviews"]


def feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.vectorize_features(customer_attributes(spark, tables_dir), KEY, VECTOR_FEATURES)


def feature_vectors_with_intercept(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.add_intercept(feature_vectors(spark, tables_dir))


def long_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.explode_features(feature_vectors_with_intercept(spark, tables_dir), KEY)


# ---------------------------------------------------------------------------------
# Whole feature job
# ---------------------------------------------------------------------------------

def prepare_features(spark: SparkSession, tables_dir: str, scale_target: str | None = None,
                     scale_features: bool = True, rate: float = 0.8, seed: int = 31,
                     dest: str | None = None, attributes: DataFrame | None = None,
                     validation: DataFrame | None = None, target: str = TARGET, exclude: str | None = EXCLUDE,
                     use_categorical: bool = True, indicators: int = TOP_K) -> tuple[DataFrame, FE.FeatureTransform]:
    """Labelled rows, split, optional target scaling, column screening, top-k encodings
    and min-max scaling, fitted once on training rows and applied to the train, test and
    scoring rows. The three tables are written as one snapshot with a ``split`` column
    (``train``, ``test``, ``score``) and returned read back.

    ``attributes`` is a stored attribute table to start from; without it the table
    is built from the behaviour tables of ``tables_dir``. The split is seeded; with
    ``validation``, a list of customers, those are the test rows and all labelled rows are
    training rows. ``exclude`` is a pattern of column names that are no features, and
    ``indicators`` the number of values that a categorical column gives."""
    if attributes is None:
        attributes = materialize(customer_attributes(spark, tables_dir), "attributes")
    base = S.labelled_rows(attributes, target)
    rows = S.random_split(base, KEY, rate, seed) if validation is None else S.holdout_split(base, attributes, validation)
    rows = rows.unionByName(attributes.withColumn("split", F.lit("score")))
    label = target
    if scale_target:
        stats = T.target_stats(rows.where(F.col("split") == "train"), target)
        rows = T.scale_target(rows, target, stats, [scale_target])
        label = f"{target}_{scale_target}"
    train = rows.where(F.col("split") == "train").drop("split")
    fitted = FE.fit_feature_transform(train, KEY, target, exclude, indicators, scale_features, label, use_categorical)
    dest = dest or new_location(spark, "feature_tables")
    with short_methods(spark):
        write_snapshot(fitted.apply(rows, keep=["split"]), dest)
    return read_snapshot(spark, dest), fitted


def prepare_model_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare_features(spark, tables_dir)[0]


def feature_job_with_settings(spark: SparkSession, tables_dir: str, target: str = "total_orders", scale_target: str | None = "minmax",
                              exclude: str = "campaign|path", indicators: int = 3, validation_list: bool = True) -> DataFrame:
    """The feature job under an analyst's settings, those of ``prepare_features``, with the
    ``validation_customers`` as test rows. Gives the stored train, test and scoring tables in
    long form: ``split, canonical_id, feature, value``, the label included."""
    validation = read_table(spark, tables_dir, "validation_customers") if validation_list else None
    tables, fitted = prepare_features(spark, tables_dir, scale_target, target=target, exclude=exclude, indicators=indicators, validation=validation)
    return FE.to_long(tables, KEY, [fitted.label, *fitted.feature_names()], value_col="value", keep=("split",))


def feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final feature table of the scoring rows (every customer), with the fit of
    the training rows."""
    tables, _ = prepare_features(spark, tables_dir)
    return tables.where(F.col("split") == "score").drop("split")


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the feature jobs return; tests compare the
# Spark results with it. Views named customer_attributes and order_attributes hold the
# results of the attribute jobs.
# ---------------------------------------------------------------------------------

def _sql_round(x: str, places: int) -> str:
    return f"ROUND(({x})::DECIMAL(38,10), {places})::DOUBLE"


NUMERIC_FEATURES = [c for c in A.ATTRIBUTE_COLUMNS if c != TARGET and c not in CATEGORICAL and EXCLUDE not in c]

# attrs: the attribute table; train_attrs: its rows of training customers.
_FEATURE_CTES = f"""{TARGET_CTES_SQL},
attrs AS (SELECT * FROM customer_attributes),
train_attrs AS (
  SELECT a.* FROM attrs a JOIN splits s ON a.canonical_id = s.canonical_id WHERE s.split = 'train'
)"""

LOG_ORDER_FEATURES_SQL = f"""WITH o AS (SELECT * FROM order_attributes)
SELECT canonical_id,
  {', '.join(f'CASE WHEN {c} > -1 THEN ln({c} + 1) END::DOUBLE AS {c}'
             for c in ('total_orders', 'distinct_items_ordered', 'avg_order_value'))}
FROM o
"""

RESCALED_ORDER_ATTRIBUTES_SQL = f"""WITH o AS (SELECT * FROM order_attributes),
r AS (SELECT MIN(total_orders) AS mn1, MAX(total_orders) AS mx1,
             MIN(avg_order_value) AS mn2, MAX(avg_order_value) AS mx2 FROM o)
SELECT canonical_id,
  CASE WHEN mx1 = mn1 THEN 0.5 ELSE (total_orders - mn1)::DOUBLE / (mx1 - mn1) END AS total_orders,
  CASE WHEN mx2 = mn2 THEN 0.5 ELSE (avg_order_value - mn2)::DOUBLE / (mx2 - mn2) END AS avg_order_value,
  most_ordered_category
FROM o, r
"""

LONG_FEATURE_VECTORS_SQL = f"""WITH attrs AS (SELECT * FROM customer_attributes)
SELECT canonical_id, '0' AS feature, 1.0::DOUBLE AS value FROM attrs
{''.join(f'''UNION ALL
SELECT canonical_id, '{c}', {c}::DOUBLE FROM attrs WHERE {c} IS NOT NULL AND {c} <> 0
''' for c in VECTOR_FEATURES)}"""

NUMERIC_SCREEN_SQL = f"""WITH {_FEATURE_CTES},
ranges AS (
  {' UNION ALL '.join(f"SELECT '{c}' AS column_name, MIN({c})::DOUBLE AS min_val, MAX({c})::DOUBLE AS max_val "
                      f"FROM train_attrs" for c in NUMERIC_FEATURES)}
)
SELECT column_name, min_val, max_val, COALESCE(min_val < max_val, false) AS kept FROM ranges
"""

CATEGORICAL_SCREEN_SQL = f"""WITH {_FEATURE_CTES},
counts AS (
  {' UNION ALL '.join(f"SELECT '{c}' AS column_name, COUNT(DISTINCT {c})::BIGINT AS distinct_values "
                      f"FROM train_attrs" for c in CATEGORICAL)}
)
SELECT column_name, distinct_values, distinct_values > 1 AS kept FROM counts
"""

_TOP_CATEGORY_CTES = f"""{_FEATURE_CTES},
freq AS (
  {' UNION ALL '.join(f"SELECT '{c}' AS column_name, {c} AS value, COUNT(*) AS cnt FROM train_attrs GROUP BY {c}"
                      for c in CATEGORICAL)}
), top AS (
  SELECT column_name, ROW_NUMBER() OVER (PARTITION BY column_name
                                         ORDER BY cnt DESC, value IS NULL, value) AS rank, value, cnt
  FROM freq
)"""

CATEGORY_VOCABULARIES_SQL = f"""WITH {_TOP_CATEGORY_CTES}
SELECT column_name, rank::INTEGER AS rank, value, cnt::BIGINT AS cnt FROM top WHERE rank <= {TOP_K}
"""

ONE_HOT_MOST_ORDERED_CATEGORY_SQL = f"""WITH {_TOP_CATEGORY_CTES},
vocab AS (
  SELECT value FROM top WHERE column_name = 'most_ordered_category' AND rank <= {TOP_K} AND value IS NOT NULL
)
SELECT a.canonical_id,
  regexp_replace(lower('most_ordered_category_' || v.value), '[\\s\\-]', '_', 'g') AS feature,
  CASE WHEN a.most_ordered_category = v.value THEN 1.0 ELSE 0.0 END::DOUBLE AS indicator
FROM attrs a, vocab v
"""

_ELEMENT_CTES = f"""{TARGET_CTES_SQL},
lines AS (
  SELECT canonical_id, {normalized_sql('item_category')} AS element FROM order_events
  WHERE canonical_id IS NOT NULL AND item_category IS NOT NULL
), elements AS (
  SELECT element, COUNT(*) AS cnt FROM lines
  WHERE canonical_id IN (SELECT canonical_id FROM splits WHERE split = 'train') GROUP BY 1
), top AS (
  SELECT ROW_NUMBER() OVER (ORDER BY cnt DESC, element) AS rank, element, cnt FROM elements
)"""

CATEGORY_ARRAY_VOCABULARY_SQL = f"""WITH {_ELEMENT_CTES}
SELECT rank::INTEGER AS rank, element, cnt::BIGINT AS cnt FROM top WHERE rank <= {TOP_K}
"""

MULTI_HOT_CATEGORIES_SQL = f"""WITH {_ELEMENT_CTES},
customers AS (SELECT DISTINCT canonical_id FROM order_events WHERE canonical_id IS NOT NULL),
held AS (SELECT DISTINCT canonical_id, element FROM lines)
SELECT c.canonical_id, 'categories_' || t.element AS feature,
  CASE WHEN h.canonical_id IS NULL THEN 0.0 ELSE 1.0 END::DOUBLE AS indicator
FROM customers c CROSS JOIN (SELECT element FROM top WHERE rank <= {TOP_K}) t
LEFT JOIN held h ON h.canonical_id = c.canonical_id AND h.element = t.element
"""

_MINMAX_COLUMNS = ["total_orders", "days_since_last_order", "total_pageviews"]

MINMAX_SCALED_FEATURES_SQL = f"""WITH {_FEATURE_CTES},
r AS (SELECT {', '.join(f'MIN({c})::DOUBLE AS mn_{c}, MAX({c})::DOUBLE AS mx_{c}' for c in _MINMAX_COLUMNS)}
      FROM train_attrs)
SELECT s.canonical_id, s.split,
  {', '.join(f'CASE WHEN mx_{c} = mn_{c} THEN NULL ELSE '
             f'{_sql_round(f"(a.{c} - mn_{c}) / (mx_{c} - mn_{c})", 3)} END AS {c}' for c in _MINMAX_COLUMNS)}
FROM splits s JOIN attrs a ON s.canonical_id = a.canonical_id, r
"""

ALIGNED_ATTRIBUTES_SQL = f"""WITH attrs AS (SELECT * FROM customer_attributes)
SELECT canonical_id, total_orders, days_since_last_order, total_pageviews, total_spend FROM attrs
"""

# The attribute table's columns and DuckDB types, from its reference SQL.
_ATTRIBUTE_COLUMNS_SQL = f"SELECT column_name, column_type FROM (DESCRIBE SELECT * FROM customer_attributes)"

FEATURES_BY_TYPE_SQL = f"""
SELECT column_name,
  CASE WHEN column_type = 'VARCHAR' THEN 'categorical' WHEN column_type LIKE '%[]' THEN 'array'
       ELSE 'numeric' END AS kind
FROM ({_ATTRIBUTE_COLUMNS_SQL})
WHERE column_name NOT IN ('canonical_id', 'total_spend', 'time', 'shuf', 'rnd')
  AND NOT regexp_matches(column_name, 'campaign')
"""

FEATURES_BY_PATTERN_SQL = f"""
SELECT column_name,
  CASE WHEN regexp_matches(column_name, '_category$|_path$') THEN 'categorical' ELSE 'quantitative' END AS kind
FROM ({_ATTRIBUTE_COLUMNS_SQL})
WHERE column_name NOT IN ('canonical_id', 'time')
  AND (regexp_matches(column_name, '_category$|_path$')
       OR NOT regexp_matches(column_name, 'campaign|_category$|_path$|^total_spend$'))
"""
