"""Serving-side queries over the request log: parse, classify and answer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dataclasses import dataclass

from churnlens.operators.requests import (
    classified_rows,
    classify,
    dedupe_requests,
    explode_instances,
    instance_rows,
    parse_requests,
    response_body,
    with_predictions,
)
from churnlens.operators.scoring import LinearModel, predict_label, predict_probability
from churnlens.sources.model_store import load_model
from churnlens.sources.result_tables import replace_result, result_table
from churnlens.sources.tables import read_table
from churnlens.spec import CHURN, FeatureSpec

DEFAULT_VERSION = "2026-03-01"
INSTANCE_FEATURES = [f.name for f in CHURN.features]


def request_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "scoring_requests")


def deduped(spark: SparkSession, base_dir: str) -> DataFrame:
    return dedupe_requests(request_log(spark, base_dir))


REQUEST_FIELDS = ["request_id", "client_id", "received_at", "ingested_at", "content_type", "body", "copies",
                  "conflicting", "json_ok", "has_instances", "instances_type", "instance_count", "media_ok",
                  "http_status", "error_code"]


@dataclass(frozen=True)
class ParsedLog:
    """Deduplicated and parsed requests, seen as requests or as instances.

    Either view costs one scan and one shuffle of the log.
    """

    parsed: DataFrame
    spec: FeatureSpec = CHURN

    @property
    def classified(self) -> DataFrame:
        """One row per request, with its status and typed instances."""
        return classify(self.parsed, self.spec)

    @property
    def requests(self) -> DataFrame:
        found = self.classified
        return found.select(*[c for c in REQUEST_FIELDS if c in found.columns])

    @property
    def instances(self) -> DataFrame:
        return instance_rows(classified_rows(self.parsed, self.spec))

    def served(self) -> DataFrame:
        """Instances of requests answered with status 200."""
        return self.instances.filter(F.col("http_status") == 200)


def parse_log(requests: DataFrame, spec: FeatureSpec = CHURN) -> ParsedLog:
    return ParsedLog(parse_requests(requests, spec), spec)


def parsed_log(spark: SparkSession, base_dir: str) -> ParsedLog:
    return parse_log(deduped(spark, base_dir))


def load_version(spark: SparkSession, base_dir: str, version: str) -> LinearModel:
    return load_model(read_table(spark, base_dir, "model_weights"), version, CHURN)


# ---------------------------------------------------------------- queries

def dedupe_request_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each request once (its first-ingested copy), with copy counts and conflicts."""
    return deduped(spark, base_dir)


def parse_request_bodies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per request: valid JSON or not, the instances key, its type and length."""
    p = parse_requests(deduped(spark, base_dir), CHURN)
    return p.select("request_id", "json_ok", "is_object", "has_instances", "instances_type", "instance_count")


def request_instances(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per element of every request whose instances is a list."""
    p = parse_requests(deduped(spark, base_dir), CHURN)
    return explode_instances(p, ["request_id"], CHURN).select(
        "request_id", "position", "is_object", *INSTANCE_FEATURES, "subscriber_id", "extra_keys", "missing")


def classify_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """The HTTP status and error code the service returns for each request."""
    return parsed_log(spark, base_dir).requests.select("request_id", "http_status", "error_code")


def answer_requests(log: ParsedLog, model: LinearModel, spec: FeatureSpec = CHURN) -> DataFrame:
    """The service's response per request: predictions for status 200, else an error."""
    answered = with_predictions(log.classified, model, spec)
    return answered.select("request_id", "http_status", "error_code", "predictions",
                           response_body(F.col("predictions"), F.col("error_code")).alias("response_body"))


def score_request_log(spark: SparkSession, base_dir: str, model_version: str = DEFAULT_VERSION,
                      table: str | None = None) -> DataFrame:
    """The service's answer to every logged request, with one stored model version.

    The answers replace the content of ``table`` (default: result table ``responses``).
    """
    model = load_version(spark, base_dir, model_version)
    return replace_result(answer_requests(parsed_log(spark, base_dir), model), table or result_table(spark, "responses"))


def score_instances(instances: DataFrame, model: LinearModel, spec: FeatureSpec = CHURN) -> DataFrame:
    z = model.margin_of(spec)
    return instances.withColumn("prediction", predict_label(z)).withColumn("probability_churn", predict_probability(z))


def instance_scores(spark: SparkSession, base_dir: str, model_version: str = DEFAULT_VERSION) -> DataFrame:
    """Every accepted served instance scored, as a flat table."""
    model = load_version(spark, base_dir, model_version)
    inst = parsed_log(spark, base_dir).served()
    return score_instances(inst, model).select(
        "request_id", "position", "client_id", "received_at", "subscriber_id", "prediction", "probability_churn")
