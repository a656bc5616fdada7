"""Streaming jobs: equal to the batch queries, and exactly once across a restart."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from churnlens.operators import requests as request_operators
from churnlens.operators.requests import dedupe_requests
from churnlens.plans import monitoring, serving, streams
from churnlens.plans.serving import load_version
from tests.conftest import data_dir

COLS = ["request_id", "http_status", "error_code", "predictions"]


def test_score_stream_equals_batch(spark):
    base = data_dir("sf0.001")
    s = streams.score_request_stream(spark, base).select(*COLS)
    b = serving.score_request_log(spark, base).select(*COLS)
    assert s.count() == b.count() == s.select("request_id").distinct().count()
    assert s.exceptAll(b).count() == 0 and b.exceptAll(s).count() == 0


def test_daily_histograms_stream_equals_batch_on_closed_days(spark):
    base = data_dir("sf0.001")
    s = streams.stream_daily_histograms(spark, base)
    b = monitoring.daily_served_histograms(spark, base)
    last = b.agg(F.max("day")).first()[0]
    closed = b.filter(F.col("day") < last)  # eight wide batches: no day closes before its last request arrives
    assert s.exceptAll(closed).count() == 0 and closed.exceptAll(s).count() == 0


def test_drift_stream_equals_batch_on_closed_days(spark, tmp_path):
    base = str(tmp_path)
    for table in ("scoring_requests", "subscriber_features", "drift_thresholds"):
        rows = spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet")
        if table == "drift_thresholds":  # made up for the test: small days are judged too
            rows = rows.withColumn("min_rows", F.lit(1))
        rows.write.parquet(f"{base}/{table}.parquet")
    s = {(r.day, r.feature): r for r in streams.drift_monitor_stream(spark, base).collect()}
    b = {(r.day, r.feature): r for r in monitoring.drift_monitor_daily(spark, base).collect()}
    last = max(day for day, _ in b)
    assert s.keys() == {k for k in b if k[0] < last} and s
    for k, r in s.items():
        assert (r.rows, r.metric, r.alert) == (b[k].rows, b[k].metric, b[k].alert)
        assert abs(r.drift - b[k].drift) < 1e-9


def test_quarantine_matches_batch(spark):
    base = data_dir("sf0.001")
    s = streams.stream_request_quarantine(spark, base).select("request_id", "http_status", "error_code")
    b = serving.classify_requests(spark, base).filter("http_status != 200")
    assert s.exceptAll(b).count() == 0 and b.exceptAll(s).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_request_response_join_rows_are_right(spark, scale):
    base = data_dir(scale)
    s = streams.stream_request_response_join(spark, base)
    req = dedupe_requests(spark.read.parquet(f"{base}/scoring_requests.parquet")).select(
        "request_id", "client_id", "received_at", "ingested_at")
    resp = spark.read.parquet(f"{base}/scoring_responses.parquet").select(
        "request_id", "responded_at", "http_status", "latency_ms", "logged_at")
    pairs = req.join(resp, "request_id").filter(
        "responded_at >= received_at and responded_at <= received_at + interval 10 minutes")
    truth = (pairs.groupBy("request_id", "client_id", "received_at")
             .agg(F.min(F.struct("responded_at", "http_status", "latency_ms")).alias("f"))
             .select("request_id", "client_id", "received_at", "f.*"))
    assert s.exceptAll(truth).count() == 0
    assert s.count() == s.select("request_id").distinct().count()
    timely = pairs.filter("ingested_at <= received_at + interval 50 minutes and logged_at <= responded_at + interval 50 minutes")
    assert timely.join(s, "request_id", "left_anti").isEmpty() and not timely.isEmpty()


def test_stream_dedupe_first_rows(spark):
    base = data_dir("sf0.01")
    s = streams.stream_dedupe_requests(spark, base)
    d = serving.dedupe_request_log(spark, base)
    assert s.select("request_id").distinct().count() == d.count()
    first = (s.groupBy("request_id").agg(F.min(F.struct("ingested_at", "received_at", "body", "client_id",
                                                        "content_type")).alias("r"))
             .select("request_id", "r.*"))
    cols = ["request_id", "ingested_at", "received_at", "body", "client_id", "content_type"]
    same = d.filter(~F.col("conflicting")).select(*cols)
    emitted = first.join(same.select("request_id"), "request_id", "left_semi").select(*cols)
    assert same.exceptAll(emitted).count() == 0 and emitted.exceptAll(same).count() == 0


def test_scoring_writes_each_request_once_when_copies_are_days_apart(spark):
    answered = streams.score_request_stream(spark, data_dir("odd"))
    sent = spark.read.parquet(f"{data_dir('odd')}/scoring_requests.parquet").select("request_id").distinct().count()
    assert answered.count() == answered.select("request_id").distinct().count() == sent


def test_a_small_stream_keeps_its_state_in_one_partition_per_core(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(streams, "scratch_path", lambda spark, purpose: str(tmp_path))
    streams.stream_dedupe_requests(spark, data_dir("sf0.001"))
    partitions = [name for name in os.listdir(tmp_path / "checkpoint/state/0") if name.isdigit()]
    assert len(partitions) == spark.sparkContext.defaultParallelism < int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_bodies_are_read_in_one_plan_for_all_batches_of_the_drift_stream(spark, monkeypatch):
    planned = []

    def parse(requests, spec, parse_requests=request_operators.parse_requests):
        planned.append(requests.isStreaming)
        return parse_requests(requests, spec)

    monkeypatch.setattr(request_operators, "parse_requests", parse)
    assert streams.drift_monitor_stream(spark, data_dir("sf0.001")).count() >= 0
    assert planned == [True]
