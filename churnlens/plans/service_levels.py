"""Response-log queries: load-test checks, service levels, errors and served scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.functions.json_values import as_object, is_json_number, json_number
from churnlens.operators.requests import classify, dedupe_requests, instance_keys, parse_requests
from churnlens.operators.ranking import exact_quantiles
from churnlens.operators.responses import (
    error_text,
    in_sample,
    passed,
    predictions_of,
    service_levels,
    with_checks,
)
from churnlens.operators.service_level_store import add_portion, period_levels, read_store
from churnlens.session import scratch_path
from churnlens.sources.tables import read_table
from churnlens.spec import CHURN


# DuckDB statement of error_breakdown.
ERROR_BREAKDOWN_SQL = """
SELECT CAST(responded_at AS DATE) AS day, http_status,
       CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.error') = 'VARCHAR'
            THEN json_extract_string(body, '$.error') END AS error,
       COUNT(*) AS responses
FROM scoring_responses GROUP BY ALL
"""

# DuckDB statement of request_response_match.
REQUEST_RESPONSE_MATCH_SQL = """
WITH req AS (SELECT request_id,
                    first(received_at ORDER BY ingested_at, received_at, body NULLS FIRST, client_id,
                          content_type NULLS FIRST) AS received_at
             FROM scoring_requests GROUP BY request_id),
resp AS (SELECT request_id, COUNT(*) AS n, MIN(responded_at) AS first_at FROM scoring_responses GROUP BY 1)
SELECT COALESCE(req.request_id, resp.request_id) AS request_id, req.request_id IS NOT NULL AS in_requests,
       COALESCE(resp.n, 0) AS responses,
       CASE WHEN req.request_id IS NOT NULL AND resp.n > 0 THEN 'answered'
            WHEN req.request_id IS NOT NULL THEN 'unanswered' ELSE 'orphan' END AS state,
       CASE WHEN req.request_id IS NOT NULL AND resp.n > 0
            THEN (epoch_us(resp.first_at) - epoch_us(req.received_at)) / 1000.0 END AS first_delay_ms
FROM req FULL OUTER JOIN resp ON req.request_id = resp.request_id
"""


def response_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "scoring_responses")


def checked(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_checks(response_log(spark, base_dir))


def check_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four load-test checks on every logged response."""
    return checked(spark, base_dir).select(
        "request_id", "logged_at", "http_status", "status_ok", "has_predictions", "classes_ok",
        "probabilities_ok", "ok")


def count_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Successful and failed predictions, as the load test's two counters."""
    return checked(spark, base_dir).agg(F.count_if(F.col("ok")).alias("successes"),
                                        F.count_if(~F.col("ok")).alias("failures"))


def load_test_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: counts, failure rate, p95 latency and the three pass/fail tests."""
    agg = service_levels(checked(spark, base_dir), [])
    return agg.select(
        "responses", "successes", (F.col("responses") - F.col("successes")).alias("failures"),
        "http_failure_rate", "p95_latency_ms",
        (F.col("http_failure_rate") < 0.01).alias("failure_rate_ok"),
        (F.col("p95_latency_ms") < 2000).alias("latency_ok"),
        (F.col("successes") > 10).alias("successes_ok"),
        passed(F.col("http_failure_rate"), F.col("p95_latency_ms"), F.col("successes")).alias("passed"))


def _with_client(spark: SparkSession, base_dir: str) -> DataFrame:
    clients = dedupe_requests(read_table(spark, base_dir, "scoring_requests")).select("request_id", "client_id")
    return checked(spark, base_dir).join(clients, "request_id")


def service_levels_by_client(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three service-level tests per calling client."""
    return service_levels(_with_client(spark, base_dir), ["client_id"])


def service_levels_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three service-level tests per UTC hour of responded_at."""
    c = checked(spark, base_dir).withColumn("window_start", F.date_trunc("hour", "responded_at"))
    return service_levels(c, ["window_start"])


def service_level_rollup(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Service levels per day, per week and overall, from an hourly store instead of the log.

    Every day of the log by arrival is one portion, read once.  ``store`` names the folder
    to keep, so that a daily job only adds its own day with ``add_portion``; by default a
    new store is filled.
    """
    log, store = response_log(spark, base_dir), store or scratch_path(spark, "hourly_service_levels")
    days = [row.day for row in log.select(F.to_date("logged_at").alias("day")).distinct().sort("day").collect()]
    for day in days:
        start = F.lit(day).cast("timestamp")
        arrived = (F.col("logged_at") >= start) & (F.col("logged_at") < start + F.expr("INTERVAL 1 DAY"))
        add_portion(log.filter(arrived), day.isoformat(), store)
    if not days:  # an empty log has no period
        add_portion(log, "none", store)
    return period_levels(read_store(spark, store))


def latency_percentiles_by_client(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact latency percentiles per client and status class."""
    lat = F.col("latency_ms")
    c = (_with_client(spark, base_dir)
         .withColumn("status_class", F.concat(F.substring(F.col("http_status").cast("string"), 1, 1), F.lit("xx"))))
    keys = ["client_id", "status_class"]
    agg = c.groupBy(*keys).agg(F.count("*").alias("responses"), F.max(lat).cast("double").alias("max_ms"))
    qs = exact_quantiles(c, keys, "latency_ms", [0.5, 0.9, 0.95, 0.99], ["p50", "p90", "p95", "p99"])
    return agg.join(qs, keys, "left").select(*keys, "responses", "p50", "p90", "p95", "p99", "max_ms")


def approx_latency_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate daily latency quantiles with bounded memory per day."""
    qs = F.percentile_approx("latency_ms", F.array(F.lit(0.5), F.lit(0.95), F.lit(0.99)), F.lit(accuracy))
    agg = (response_log(spark, base_dir).groupBy(F.to_date("responded_at").alias("day"))
           .agg(F.count("*").alias("responses"), qs.alias("_q")))
    return agg.select("day", "responses", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                      F.col("_q")[2].alias("p99"))


def request_response_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answered, unanswered and orphan request ids, with the first response delay."""
    req = dedupe_requests(read_table(spark, base_dir, "scoring_requests")).select("request_id", "received_at")
    resp = (response_log(spark, base_dir).groupBy("request_id")
            .agg(F.count("*").alias("responses"), F.min("responded_at").alias("_first")))
    j = req.withColumn("in_requests", F.lit(True)).join(resp, "request_id", "full_outer")
    in_req = F.coalesce(F.col("in_requests"), F.lit(False))
    n = F.coalesce(F.col("responses"), F.lit(0)).cast("long")
    delay = (F.unix_micros("_first") - F.unix_micros("received_at")) / 1000.0
    return j.select("request_id", in_req.alias("in_requests"), n.alias("responses"),
                    F.when(in_req & (n > 0), "answered").when(in_req, "unanswered").otherwise("orphan").alias("state"),
                    F.when(in_req & (n > 0), delay).cast("double").alias("first_delay_ms"))


def error_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily counts per status and error message."""
    return (response_log(spark, base_dir)
            .groupBy(F.to_date("responded_at").alias("day"), "http_status", error_text(F.col("body")).alias("error"))
            .agg(F.count("*").alias("responses")))


def sampled_service_levels(spark: SparkSession, base_dir: str, rate: float = 0.1) -> DataFrame:
    """Service levels of a stable sample beside those of the full log.

    Each row is tagged with the scopes it belongs to ('full', and 'sample'
    when sampled) and both scopes are computed by one grouped pass.
    """
    c = checked(spark, base_dir)
    scopes = F.when(in_sample(F.col("request_id"), rate), F.array(F.lit("full"), F.lit("sample"))) \
        .otherwise(F.array(F.lit("full")))
    tagged = c.withColumn("scope", F.explode(scopes))
    both = spark.createDataFrame([("full",), ("sample",)], "scope string")  # also when nothing was logged
    out = both.join(service_levels(tagged, ["scope"]), "scope", "left")
    return out.select("scope", F.coalesce("responses", F.lit(0)).alias("responses"), "http_failure_rate", "p95_latency_ms",
                      F.coalesce("successes", F.lit(0)).alias("successes"),
                      F.coalesce("passed", F.lit(False)).alias("passed"))


def daily_prediction_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily share of served predictions saying churn and the mean served probability."""
    preds = F.col("_p")

    def member(e, name):
        return F.element_at(as_object(e), F.lit(name))

    ones = F.size(F.filter(preds, lambda e: is_json_number(member(e, "prediction"))
                           & (F.try_variant_get(member(e, "prediction"), "$", "double") == 1.0)))
    probs = F.filter(F.transform(preds, lambda e: F.when(is_json_number(member(e, "probability_churn")),
                                                         F.try_variant_get(member(e, "probability_churn"), "$", "double"))),
                     lambda x: x.isNotNull())
    base = (response_log(spark, base_dir).filter(F.col("http_status") == 200)
            .withColumn("_p", predictions_of(F.col("body"))).filter(preds.isNotNull())
            .select(F.to_date("responded_at").alias("day"), F.size(preds).alias("_n"), ones.alias("_ones"),
                    F.size(probs).alias("_np"), F.aggregate(probs, F.lit(0.0), lambda a, x: a + x).alias("_sp")))
    agg = base.groupBy("day").agg(F.count("*").alias("responses"), F.sum("_n").alias("predictions"),
                                  F.sum("_ones").alias("_ones"), F.sum("_np").alias("_np"), F.sum("_sp").alias("_sp"))
    return agg.select("day", "responses", F.col("predictions").cast("long").alias("predictions"),
                      F.when(F.col("predictions") > 0, F.col("_ones") / F.col("predictions")).alias("churn_share"),
                      F.when(F.col("_np") > 0, F.col("_sp") / F.col("_np")).alias("mean_probability"))


def served_pairs(spark: SparkSession, base_dir: str, accepted: bool = False) -> DataFrame:
    """Request instances paired with the element of the first response that answers them.

    The first response per request (earliest logged_at, responded_at, body)
    must have status 200 and as many predictions as the request has
    instances; element i answers instance i.  Both logs are joined a row per
    request, and the pairs are made within that row.

    With ``accepted``, only requests that should be answered with status 200
    count, and the pairs also have the instance's features.
    """
    first = (response_log(spark, base_dir).groupBy("request_id")
             .agg(F.min(F.struct("logged_at", "responded_at", "body", "http_status")).alias("_r"))
             .filter(F.col("_r.http_status") == 200).select("request_id", F.col("_r.body").alias("_answer")))
    answered = parse_requests(dedupe_requests(read_table(spark, base_dir, "scoring_requests")).join(first, "request_id"), CHURN)
    members = F.transform(predictions_of(F.col("_answer")), lambda e: F.struct(*[
        F.try_variant_get(e, f"$.{name}", "variant").alias(name) for name in ("prediction", "probability_churn")]))
    answers = F.transform(members, lambda m: F.struct(
        json_number(m["prediction"]).alias("class"), json_number(m["probability_churn"]).alias("probability")))
    answered = answered.withColumn("_ids", instance_keys(F.col("_elements"), CHURN)).withColumn("_answers", answers)
    matching, parts = F.size("_answers") == F.col("instance_count"), [F.col("_ids").alias("id"), F.col("_answers").alias("answer")]
    if accepted:
        answered = classify(answered, CHURN)
        matching, parts = matching & (F.col("http_status") == 200), [*parts, F.col("instances").alias("features")]
    pairs = answered.select("request_id", "received_at", F.posexplode(F.when(matching, F.arrays_zip(*parts))).alias("position", "_p"))
    label = F.col("_p.answer.class")
    features = [F.col("_p.features")[i].alias(name) for i, name in enumerate(CHURN.names)] if accepted else []
    return pairs.select("request_id", "received_at", F.col("position").cast("int").alias("position"), F.col("_p.id").alias(CHURN.key),
                        F.when(label.isin(0.0, 1.0), label.cast("int")).alias("prediction"),
                        F.col("_p.answer.probability").alias("probability_churn"), *features)


def latest_score_per_subscriber(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each subscriber's most recent served score, from the response log."""
    latest = (served_pairs(spark, base_dir).filter(F.col("subscriber_id").isNotNull())
              .groupBy("subscriber_id")
              .agg(F.max(F.struct("received_at", "request_id", "position", "prediction", "probability_churn"))
                   .alias("_l")))
    return latest.select("subscriber_id", "_l.request_id", "_l.received_at", "_l.prediction",
                         "_l.probability_churn")


def score_flips_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscribers whose last served class of a day differs from their previous day's."""
    daily = (served_pairs(spark, base_dir)
             .filter(F.col("subscriber_id").isNotNull() & F.col("prediction").isNotNull())
             .groupBy("subscriber_id", F.to_date("received_at").alias("day"))
             .agg(F.max(F.struct("received_at", "request_id", "position", "prediction")).alias("_l"))
             .select("subscriber_id", "day", F.col("_l.prediction").alias("prediction")))
    w = Window.partitionBy("subscriber_id").orderBy("day")
    return (daily.withColumn("previous_day", F.lag("day").over(w))
            .withColumn("previous_prediction", F.lag("prediction").over(w))
            .filter(F.col("previous_day").isNotNull() & (F.col("previous_prediction") != F.col("prediction")))
            .select("subscriber_id", "day", "previous_day", "previous_prediction", "prediction"))
