"""An hourly store of service levels that grows with the response log.

The log is added in portions, and no portion is read twice.  A portion adds one row
for each hour in which it has responses: counts, and a quantile sketch of the
latencies, whose size is bounded however many responses the hour has.  Reports merge
these rows into any period.  A portion can be added again, as after a failed run: the
store keeps both runs, and reports use the newer one.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators.responses import http_failure, passed, with_checks

# Entries that a sketch keeps at its finest level: up to so many latencies it is exact,
# beyond it the rank of a quantile is about 0.3 % off at most, also after merging.
SKETCH_SIZE = 1000


def add_portion(responses: DataFrame, portion: str, store: str) -> None:
    """Add the responses of one ``portion`` of the log to the ``store`` folder."""
    hours = (with_checks(responses).groupBy(F.date_trunc("hour", "responded_at").alias("hour"))
             .agg(F.count("*").alias("responses"), F.count_if("ok").alias("successes"),
                  F.count_if(http_failure(F.col("http_status"))).alias("failures"),
                  F.kll_sketch_agg_double(F.col("latency_ms").cast("double"), SKETCH_SIZE).alias("latencies")))
    run = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    hours.coalesce(1).write.parquet(f"{store}/portion={portion}/run={run}")


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The hourly rows of each portion's newest run."""
    rows = spark.read.parquet(store)
    newest = rows.groupBy("portion").agg(F.max("run").alias("run"))
    return rows.join(newest, ["portion", "run"], "left_semi")


def period_levels(store: DataFrame) -> DataFrame:
    """Service levels by day, by week (from Monday) and overall, from the rows of the store alone."""
    day = F.to_date("hour")
    periods = F.array(*[F.struct(F.lit(unit).alias("unit"), start.cast("date").alias("start"))
                        for unit, start in (("day", day), ("week", F.date_trunc("week", "hour")), ("all", F.lit(None)))])
    merged = (store.select("*", day.alias("day"), F.inline(periods)).groupBy("unit", "start")
              .agg(F.min("day").alias("first_day"), F.sum("responses").alias("responses"),
                   F.sum("successes").alias("successes"), F.sum("failures").alias("failures"),
                   F.kll_merge_agg_double("latencies", SKETCH_SIZE).alias("latencies")))
    levels = merged.select("unit", F.coalesce("start", "first_day").alias("period_start"), "responses", "successes",
                           (F.col("failures") / F.col("responses")).alias("http_failure_rate"),
                           F.kll_sketch_get_quantile_double("latencies", F.lit(0.95)).alias("p95_latency_ms"))
    return levels.withColumn("passed", passed(F.col("http_failure_rate"), F.col("p95_latency_ms"), F.col("successes")))
