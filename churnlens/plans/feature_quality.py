"""Feature-table quality queries: profiles, domain violations, duplicates, readiness."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.numbers import is_finite
from churnlens.operators.feature_table import training_readiness as readiness_rows
from churnlens.operators.feature_table import usable_rows
from churnlens.sources.result_tables import replace_result, result_table
from churnlens.sources.tables import read_table
from churnlens.spec import CHURN, FeatureSpec

_FEATURES_SQL = ", ".join(CHURN.names)
_USABLE_SQL = "churn IN (0, 1) AND " + " AND ".join(f"isfinite(CAST({n} AS DOUBLE))" for n in CHURN.names)

# DuckDB statement of churn_rate_cube over the stored tables as views.
CHURN_RATE_CUBE_SQL = f"""
SELECT tariff_plan, status, age_group,
       CAST(bit_count(GROUPING(tariff_plan, status, age_group)) AS INTEGER) AS grouping_level,
       COUNT(*) AS rows, COUNT(*) FILTER (WHERE churn = 1) AS churners,
       COUNT(*) FILTER (WHERE churn = 1) / COUNT(*) AS churn_rate
FROM subscriber_features
WHERE {_USABLE_SQL}
GROUP BY CUBE (tariff_plan, status, age_group)
"""

# DuckDB statement of training_readiness.
TRAINING_READINESS_SQL = f"""
WITH r AS (
  SELECT CASE WHEN churn IS NULL THEN 'null_label'
              WHEN churn NOT IN (0, 1) THEN 'bad_label'
              WHEN {" OR ".join(f"{n} IS NULL" for n in CHURN.names)} THEN 'null_feature'
              WHEN NOT ({" AND ".join(f"isfinite(CAST({n} AS DOUBLE))" for n in CHURN.names)}) THEN 'non_finite_feature'
              ELSE 'usable' END AS reason, churn
  FROM subscriber_features),
g AS (SELECT reason, CASE WHEN reason = 'usable' THEN churn END AS label, COUNT(*) AS rows FROM r GROUP BY ALL)
SELECT reason, label, rows,
       SUM(CASE WHEN reason = 'usable' AND label = 0 THEN rows ELSE 0 END) OVER () >= 2
       AND SUM(CASE WHEN reason = 'usable' AND label = 1 THEN rows ELSE 0 END) OVER () >= 2 AS ready
FROM g
"""

# DuckDB statement of duplicate_subscribers.
DUPLICATE_SUBSCRIBERS_SQL = f"""
WITH v AS (SELECT subscriber_id, churn, COUNT(*) AS n FROM subscriber_features
           GROUP BY subscriber_id, {_FEATURES_SQL}, churn)
SELECT subscriber_id, SUM(n) AS copies, COUNT(*) AS variants, COUNT(*) > 1 AS conflicting,
       COALESCE(BOOL_OR(churn = 0) AND BOOL_OR(churn = 1), false) AS label_conflict
FROM v GROUP BY subscriber_id HAVING SUM(n) >= 2
"""

# DuckDB statement of feature_profile.
FEATURE_PROFILE_SQL = f"""
WITH l AS (
  SELECT feature, value
  FROM (SELECT {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in CHURN.table_columns)} FROM subscriber_features)
  UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join(CHURN.table_columns)}))),
c AS (SELECT feature, value, CASE WHEN NOT isnan(value) THEN value END AS v FROM l)
SELECT feature, COUNT(*) AS rows, COUNT(*) FILTER (WHERE value IS NULL) AS nulls,
       COUNT(*) FILTER (WHERE isnan(value)) AS nans, MIN(v) AS min, MAX(v) AS max, AVG(v) AS mean,
       STDDEV_SAMP(v) AS stddev, COUNT(DISTINCT v) AS distinct_values
FROM c GROUP BY feature
"""


def _features(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "subscriber_features")


def _long(df: DataFrame, cols: list[str]) -> DataFrame:
    """Unpivot columns into (feature, value double)."""
    return df.select([F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        [], cols, "feature", "value")


def feature_profile(spark: SparkSession, base_dir: str, spec: FeatureSpec = CHURN) -> DataFrame:
    """Counts, nulls, NaN, extremes, mean, spread and distinct values per column.

    One unpivot and one aggregation; its single distinct count is planned as
    a two-level aggregation on (feature, value), so map-side combine applies.
    """
    v = F.col("value")
    clean = F.when(~F.isnan(v), v)
    return (_long(_features(spark, base_dir), spec.table_columns).groupBy("feature")
            .agg(F.count("*").alias("rows"), F.count_if(v.isNull()).alias("nulls"),
                 F.count_if(F.isnan(v)).alias("nans"),
                 F.min(clean).alias("min"), F.max(clean).alias("max"), F.avg(clean).alias("mean"),
                 F.stddev_samp(clean).alias("stddev"), F.count_distinct(clean).alias("distinct_values")))


def _domain_rules(spec: FeatureSpec) -> list[tuple[str, object]]:
    """(column, condition that holds when the value is out of its domain)."""
    rules = []
    for name in spec.table_columns:
        c = F.col(name)
        if name == "customer_value":
            bad = ~is_finite(c) | (c < 0)
        elif name in ("complains", "churn"):
            bad = ~c.isin(0, 1)
        elif name == "charge_amount":
            bad = ~c.between(0, 10)
        elif name == "age_group":
            bad = ~c.between(1, 5)
        elif name in ("tariff_plan", "status"):
            bad = ~c.isin(1, 2)
        else:
            bad = c < 0
        rules.append((name, c.isNotNull() & bad))
    return rules


def feature_range_violations(spark: SparkSession, base_dir: str, spec: FeatureSpec = CHURN,
                             table: str | None = None) -> DataFrame:
    """One row per table row and column whose value is outside its domain.

    They replace the content of ``table`` (default: result table ``feature_range_violations``).
    """
    items = [F.when(cond, F.struct(F.lit(name).alias("column_name"),
                                   F.col(name).cast("string").alias("value")))
             for name, cond in _domain_rules(spec)]
    found = F.filter(F.array(*items), lambda x: x.isNotNull())
    broken = (_features(spark, base_dir).select(spec.key, found.alias("_v"))
              .filter(F.size("_v") > 0)
              .select(spec.key, F.inline("_v")))
    return replace_result(broken, table or result_table(spark, "feature_range_violations"))


def duplicate_subscribers(spark: SparkSession, base_dir: str, spec: FeatureSpec = CHURN) -> DataFrame:
    """Subscriber ids stored more than once: exact repeats versus restatements."""
    cols = [spec.key] + spec.table_columns
    variants = _features(spark, base_dir).groupBy(*cols).agg(F.count("*").alias("_n"))
    return (variants.groupBy(spec.key)
            .agg(F.sum("_n").alias("copies"), F.count("*").alias("variants"),
                 F.max((F.col(spec.label) == 0).cast("int")).alias("_l0"),
                 F.max((F.col(spec.label) == 1).cast("int")).alias("_l1"))
            .filter(F.col("copies") >= 2)
            .select(spec.key, F.col("copies").cast("long").alias("copies"), "variants",
                    (F.col("variants") > 1).alias("conflicting"),
                    F.coalesce((F.col("_l0") == 1) & (F.col("_l1") == 1), F.lit(False)).alias("label_conflict")))


def training_readiness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per exclusion reason and label, and whether training can proceed."""
    return readiness_rows(_features(spark, base_dir), CHURN)


def approx_feature_quantiles(spark: SparkSession, base_dir: str, spec: FeatureSpec = CHURN,
                             accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 99th percentile per feature in one pass."""
    qs = F.array(*[F.lit(q) for q in (0.25, 0.5, 0.75, 0.99)])
    v = F.col("value")
    clean = F.when(~F.isnan(v), v)
    agg = (_long(_features(spark, base_dir), spec.names).groupBy("feature")
           .agg(F.count(clean).alias("values"), F.percentile_approx(clean, qs, F.lit(accuracy)).alias("_q")))
    return agg.select("feature", "values", *[F.col("_q")[i].alias(n) for i, n in
                                             enumerate(["q25", "q50", "q75", "q99"])])


def feature_correlation(spark: SparkSession, base_dir: str, spec: FeatureSpec = CHURN) -> DataFrame:
    """Pearson correlation of every pair of columns over the usable rows, in one pass."""
    cols = spec.table_columns
    pairs = list(combinations(cols, 2))
    df = usable_rows(_features(spark, base_dir), spec).select([F.col(c).cast("double").alias(c) for c in cols])
    aggs = [F.count("*").alias("rows")]
    aggs += [F.stddev_pop(c).alias(f"s_{c}") for c in cols]
    aggs += [F.corr(a, b).alias(f"r{i}") for i, (a, b) in enumerate(pairs)]
    agg = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                              F.col("rows").alias("rows"),
                              F.when((F.col(f"s_{a}") > 0) & (F.col(f"s_{b}") > 0), F.col(f"r{i}"))
                              .cast("double").alias("correlation"))
                     for i, (a, b) in enumerate(pairs)])
    return agg.select(F.inline(rows))


def churn_rate_cube(spark: SparkSession, base_dir: str, spec: FeatureSpec = CHURN) -> DataFrame:
    """Churn rate for every combination of tariff plan, status and age group, with subtotals."""
    dims = ["tariff_plan", "status", "age_group"]
    cube = (usable_rows(_features(spark, base_dir), spec).cube(*dims)
            .agg(F.count("*").alias("rows"), F.count_if(F.col(spec.label) == 1).alias("churners"),
                 F.grouping_id().alias("_g")))
    return cube.select(*dims, F.bit_count("_g").cast("int").alias("grouping_level"), "rows", "churners",
                       (F.col("churners") / F.col("rows")).alias("churn_rate"))
