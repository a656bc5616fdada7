"""Row-level rules over the feature table: which rows can train or be scored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.numbers import all_finite, is_finite
from churnlens.spec import FeatureSpec


def features_finite(spec: FeatureSpec) -> Column:
    return all_finite([F.col(n) for n in spec.names])


def usable_condition(spec: FeatureSpec) -> Column:
    """Label 0 or 1 and all features non-null and finite."""
    label = F.col(spec.label)
    return label.isNotNull() & label.isin(0, 1) & features_finite(spec)


def usable_rows(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Rows fit for training; repeated rows stay."""
    return df.filter(usable_condition(spec))


def exclusion_reason(spec: FeatureSpec) -> Column:
    """First matching reason a row cannot be trained on, or 'usable'."""
    label = F.col(spec.label)
    any_null = F.lit(False)
    for n in spec.names:
        any_null = any_null | F.col(n).isNull()
    any_non_finite = F.lit(False)
    for n in spec.names:
        any_non_finite = any_non_finite | ~is_finite(F.col(n))
    return (F.when(label.isNull(), "null_label")
            .when(~label.isin(0, 1), "bad_label")
            .when(any_null, "null_feature")
            .when(any_non_finite, "non_finite_feature")
            .otherwise("usable"))


def training_readiness(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Rows per exclusion reason and label, with a table-wide ready flag.

    One aggregation; the readiness flag is a window over the small grouped
    result, so no second scan of the table is needed.
    """
    from pyspark.sql import Window

    grouped = (df.select(exclusion_reason(spec).alias("reason"), F.col(spec.label).alias("_label"))
               .select("reason", F.when(F.col("reason") == "usable", F.col("_label")).cast("int").alias("label"))
               .groupBy("reason", "label").agg(F.count("*").alias("rows")))
    w = Window.partitionBy()
    usable0 = F.sum(F.when((F.col("reason") == "usable") & (F.col("label") == 0), F.col("rows")).otherwise(0)).over(w)
    usable1 = F.sum(F.when((F.col("reason") == "usable") & (F.col("label") == 1), F.col("rows")).otherwise(0)).over(w)
    return grouped.select("reason", "label", "rows", ((usable0 >= 2) & (usable1 >= 2)).alias("ready"))
