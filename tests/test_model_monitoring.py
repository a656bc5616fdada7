"""The audit of the deployed model and the backfill of drift, against plain Python and the daily queries."""

import json
import math

import pytest
from pyspark.sql import functions as F

from churnlens.operators.scoring import LinearModel
from churnlens.plans import evaluation, monitoring, serving, streams
from churnlens.sources.model_store import model_rows
from churnlens.spec import CHURN
from tests.conftest import data_dir


def test_audit_finds_the_version_that_answered(spark, tmp_path):
    # Models, requests and responses are made up: version "a" answers the first day, "b" the second.
    models = {"a": [0.01] * 13 + [-0.5], "b": [-0.02] * 13 + [0.3], "twin of b": [-0.02] * 13 + [0.3]}
    requests, responses, served = [], [], []
    for i in range(12):
        day, version = (1, "a") if i < 6 else (2, "b")
        instances = [{name: (i + k * p) % 7 for p, name in enumerate(CHURN.request_names)} for k in range(i % 3 + 1)]
        chances = [1 / (1 + math.exp(-sum(w * x for w, x in zip(models[version], [*e.values(), 1])))) for e in instances]
        time = f"2026-03-0{day} 10:00:00"
        requests.append((f"r{i}", "c", time, time, "application/json", json.dumps({"instances": instances})))
        answers = [{"prediction": int(p > 0.5), "probability_churn": p if i != 3 else "text"} for p in chances]
        responses.append((f"r{i}", time, time, 200, 5.0, json.dumps({"predictions": answers})))
        if i != 3:
            served += [(day, e, p) for e, p in zip(instances, chances)]
    base = str(tmp_path)
    (spark.createDataFrame(requests, "request_id string, client_id string, received_at string, ingested_at string, content_type string, body string")
     .withColumns({c: F.col(c).cast("timestamp") for c in ("received_at", "ingested_at")}).write.parquet(f"{base}/scoring_requests.parquet"))
    (spark.createDataFrame(responses, "request_id string, responded_at string, logged_at string, http_status int, latency_ms double, body string")
     .withColumns({c: F.col(c).cast("timestamp") for c in ("responded_at", "logged_at")}).write.parquet(f"{base}/scoring_responses.parquet"))
    rows = [model_rows(spark, LinearModel(v, tuple(w[:13]), w[13]), CHURN) for v, w in models.items()]
    incomplete = model_rows(spark, LinearModel("rc", (0.0,) * 13, 0.0), CHURN).filter("position != 12")
    rows[0].unionByName(rows[1]).unionByName(rows[2]).unionByName(incomplete).write.parquet(f"{base}/model_weights.parquet")

    found = {(r.day.day, r.model_version): r for r in evaluation.deployed_model_audit(spark, base).collect()}
    assert found.keys() == {(day, v) for day in (1, 2) for v in models}
    for (day, version), r in found.items():
        gaps = [abs(p - 1 / (1 + math.exp(-sum(w * x for w, x in zip(models[version], [*e.values(), 1]))))) for d, e, p in served if d == day]
        assert (r.instances, r.matching) == (len(gaps), sum(g <= 1e-6 for g in gaps))
        assert r.mean_difference == pytest.approx(sum(gaps) / len(gaps), abs=1e-12)
        assert r.closest == (version in {1: ["a"], 2: ["b", "twin of b"]}[day])


def test_backfilled_days_equal_a_run_over_the_whole_log(spark, tmp_path):
    base, log, table = data_dir("sf0.001"), str(tmp_path / "log"), str(tmp_path / "drift")
    days = [f"2026-03-{d:02d}" for d in range(5, 13)]
    served = serving.instance_scores(spark, base).select("request_id", "position")
    instances = serving.parsed_log(spark, base).served().join(served, ["request_id", "position"]).withColumn("day", F.to_date("received_at"))
    instances.select("request_id", "position", "received_at", *CHURN.names, "day").write.partitionBy("day").parquet(log)

    def stored():
        return {(r.day, r.feature): r for r in spark.read.parquet(table).collect()}

    streams.model_drift_backfill(spark, base, log=log, table=table)
    whole = stored()
    drift = {(r.day, r.feature): r for r in monitoring.windowed_drift(spark, base).collect()}
    shares = {(r.day, r.feature): r for r in monitoring.attribution_drift_daily(spark, base).collect()}
    assert whole.keys() == drift.keys() == shares.keys()
    for key, r in whole.items():
        assert (r.rows, r.metric) == (drift[key].rows, drift[key].metric)
        assert (r.drift_baseline, r.drift_previous) == pytest.approx((drift[key].drift_baseline, drift[key].drift_previous), abs=1e-9)
        assert (r.share, r.previous_share, r.attribution_drift) == pytest.approx((shares[key].share, shares[key].previous_share, shares[key].drift), abs=1e-9)
    for _ in range(2):  # running it again changes nothing
        again = streams.model_drift_backfill(spark, base, days[0], days[-1], log=log, table=table).collect()
        assert {str(r.day) for r in again} == set(days)
        after = stored()
        assert after.keys() == whole.keys() and spark.read.parquet(table).count() == len(whole)
        assert all((r.rows, r.drift_previous, r.attribution_drift) == pytest.approx((whole[k].rows, whole[k].drift_previous, whole[k].attribution_drift), abs=1e-9)
                   for k, r in after.items())
