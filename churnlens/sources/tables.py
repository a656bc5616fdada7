"""Reading the stored tables by name from a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.spec import CHURN


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One stored Parquet table; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(base_dir, name))


def read_features(spark: SparkSession, source: str) -> DataFrame:
    """The feature table, by name or path.

    Loaded exports have no subscriber ids.  There the features themselves are the
    key, so that the split doesn't depend on the order of the rows.
    """
    features = spark.read.parquet(source) if "/" in source else spark.table(source)
    if CHURN.key in features.columns:
        return features
    return features.withColumn(CHURN.key, F.concat_ws(":", *[F.col(name).cast("string") for name in CHURN.names]))
