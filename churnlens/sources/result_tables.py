"""Tables that hold the result of a query's latest run.

Every run writes a new folder ``run-<time>-<id>`` inside the table's folder.
Readers take the newest run that finished, so a rerun replaces the result in one
step, and a run that stops halfway changes nothing.  Earlier runs stay until the
table's owner removes them.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from churnlens.session import checkpoint_root


def result_table(spark: SparkSession, name: str) -> str:
    """The default folder of a result table, on the cluster's shared storage."""
    return f"{checkpoint_root(spark)}/tables/{name}"


def replace_result(rows: DataFrame, table: str) -> DataFrame:
    """Make ``rows`` the table's content and return them as stored."""
    started = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    path = f"{table}/run-{started}-{uuid.uuid4().hex[:8]}"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def read_result(spark: SparkSession, table: str) -> DataFrame:
    """The rows of the newest finished run."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/run-*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    runs = [status.getPath().getParent().toString() for status in found or []]
    if not runs:
        raise FileNotFoundError(f"no finished run in {table}")
    return spark.read.parquet(max(runs))
