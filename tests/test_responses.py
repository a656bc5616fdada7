"""Response checks and service levels against plain Python and NumPy."""

import json

import duckdb
import numpy as np

from churnlens.plans import service_levels
from tests.conftest import data_dir


def flags(status, body):
    try:
        v = json.loads(body) if body is not None else None
    except ValueError:
        v = None
    preds = v.get("predictions") if isinstance(v, dict) else None
    has = isinstance(preds, list)

    def num(x):
        return isinstance(x, (int, float)) and not isinstance(x, bool)

    classes = has and all(isinstance(e, dict) and num(e.get("prediction")) and e.get("prediction") in (0, 1)
                          for e in preds)
    probs = has and all(isinstance(e, dict) and num(e.get("probability_churn"))
                        and 0 <= e.get("probability_churn") <= 1 for e in preds)
    ok = status == 200 and has and classes and probs
    return status == 200, has, classes, probs, ok


def test_check_responses(spark):
    base = data_dir("odd")
    got = service_levels.check_responses(spark, base).collect()
    want = duckdb.sql(f"select http_status, body from '{base}/scoring_responses.parquet'").fetchall()
    got_counts = sorted((r.status_ok, r.has_predictions, r.classes_ok, r.probabilities_ok, r.ok) for r in got)
    want_counts = sorted(flags(s, b) for s, b in want)
    assert got_counts == want_counts


def test_load_test_report(spark):
    base = data_dir("sf0.01")
    r = service_levels.load_test_report(spark, base).first()
    lat = duckdb.sql(f"select latency_ms, http_status from '{base}/scoring_responses.parquet'").fetchnumpy()
    assert r.responses == len(lat["latency_ms"])
    assert abs(r.p95_latency_ms - np.percentile(lat["latency_ms"], 95)) < 1e-9
    rate = np.mean((lat["http_status"] < 200) | (lat["http_status"] > 399))
    assert abs(r.http_failure_rate - rate) < 1e-12
    assert r.passed == (r.failure_rate_ok and r.latency_ok and r.successes_ok)
    assert r.failures == r.responses - r.successes


def test_sampled_levels_subset(spark):
    rows = {r.scope: r for r in service_levels.sampled_service_levels(spark, data_dir("sf0.01")).collect()}
    assert 0 < rows["sample"].responses < rows["full"].responses


def test_request_response_match_states(spark):
    out = service_levels.request_response_match(spark, data_dir("odd"))
    states = {r.state for r in out.select("state").distinct().collect()}
    assert states <= {"answered", "unanswered", "orphan"}
    assert out.filter("state = 'orphan' and in_requests").count() == 0


def test_latency_percentiles_by_client(spark):
    base = data_dir("sf0.01")
    got = service_levels.latency_percentiles_by_client(spark, base).toPandas().set_index(["client_id", "status_class"])
    con = duckdb.connect()
    resp = con.execute(f"select request_id, http_status, latency_ms from '{base}/scoring_responses.parquet'").df()
    req = con.execute(f"select request_id, arg_min(client_id, ingested_at) as client_id "
                      f"from '{base}/scoring_requests.parquet' group by 1").df()
    j = resp.merge(req, on="request_id")
    j["status_class"] = j.http_status.astype(str).str[0] + "xx"
    want = j.groupby(["client_id", "status_class"]).latency_ms.quantile([0.5, 0.9, 0.95, 0.99]).unstack()
    assert len(got) == len(want)
    for q, col in zip([0.5, 0.9, 0.95, 0.99], ["p50", "p90", "p95", "p99"]):
        diff = (got[col] - want[q].reindex(got.index)).abs().max()
        assert diff < 1e-6
