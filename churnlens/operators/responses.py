"""Checks and service levels over the scoring service's response log.

A response passes when its status is 200, its body is an object whose
'predictions' is an array, every element's 'prediction' is the JSON number 0
or 1, and every 'probability_churn' is a JSON number in [0, 1].  The three
service levels are strict: HTTP failure rate below 1%, 95th-percentile
latency below 2000 ms and more than 10 successes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.json_values import as_object, is_json_number, json_part, number_field, parse_single_json

FAILURE_RATE_LIMIT = 0.01
P95_LIMIT_MS = 2000.0
MIN_SUCCESSES = 10


def predictions_of(body: Column) -> Column:
    """The 'predictions' array of a JSON object body, else null."""
    return json_part(body, ".predictions", "array<variant>")


def with_checks(responses: DataFrame) -> DataFrame:
    """Add the four never-null check flags and ``ok``."""
    preds = F.col("_preds")
    classes = F.forall(preds, lambda e: F.coalesce(number_field(e, "prediction").isin(0.0, 1.0), F.lit(False)))
    probs = F.forall(preds, lambda e: F.coalesce(number_field(e, "probability_churn").between(0.0, 1.0), F.lit(False)))
    return (responses.withColumn("_preds", predictions_of(F.col("body")))
            .withColumn("status_ok", F.coalesce(F.col("http_status") == 200, F.lit(False)))
            .withColumn("has_predictions", preds.isNotNull())
            .withColumn("classes_ok", F.coalesce(classes, F.lit(False)))
            .withColumn("probabilities_ok", F.coalesce(probs, F.lit(False)))
            .withColumn("ok", F.col("status_ok") & F.col("has_predictions") & F.col("classes_ok")
                        & F.col("probabilities_ok"))
            .drop("_preds"))


def http_failure(status: Column) -> Column:
    """A status outside 200-399 is an HTTP failure."""
    return ~status.between(200, 399)


def service_level_aggs() -> list[Column]:
    """responses, http_failure_rate and successes of a group."""
    return [F.count("*").alias("responses"),
            F.avg(http_failure(F.col("http_status")).cast("double")).alias("http_failure_rate"),
            F.count_if(F.col("ok")).alias("successes")]


def service_levels(checked: DataFrame, groups: list[str]) -> DataFrame:
    """Per group: responses, failure rate, exact p95 latency, successes and the pass flag.

    The p95 comes from :func:`exact_quantiles`, which ranks latencies by
    range partitioning instead of gathering a group's values in one task.
    Without groups there is one row, also for an empty log.
    """
    from churnlens.operators.ranking import exact_quantiles

    counts = checked.groupBy(*groups).agg(*service_level_aggs())
    p95 = exact_quantiles(checked, groups, "latency_ms", [0.95], ["p95_latency_ms"])
    # Each group has one row in either result; stacking them also works without a join key.
    measures = ["responses", "http_failure_rate", "p95_latency_ms", "successes"]
    both = counts.unionByName(p95, allowMissingColumns=True).groupBy(*groups).agg(*[F.max(m).alias(m) for m in measures])
    return both.select(*groups, *measures, passed(
        F.col("http_failure_rate"), F.col("p95_latency_ms"), F.col("successes")).alias("passed"))


def passed(rate: Column, p95: Column, successes: Column) -> Column:
    return (rate < FAILURE_RATE_LIMIT) & (p95 < P95_LIMIT_MS) & (successes > MIN_SUCCESSES)


def error_text(body: Column) -> Column:
    """The 'error' member of an object body when it is a string, else null."""
    v = F.element_at(as_object(parse_single_json(body)), F.lit("error"))
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def sample_hash(key: Column, seed: int = 42) -> Column:
    """First 8 hex digits of md5('<seed>:' || key) as an unsigned 32-bit integer."""
    return F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), key)), 1, 8), 16, 10).cast("long")


def in_sample(key: Column, rate: float = 0.1, seed: int = 42) -> Column:
    """Stable sample membership: the same on every rerun and partitioning."""
    return sample_hash(key, seed) < F.lit(rate * 2 ** 32)


def json_number_is(v: Column, value: float) -> Column:
    return is_json_number(v) & (F.try_variant_get(v, "$", "double") == value)
