"""Drift, attribution and scores of served instances against plain Python and NumPy."""

import collections
import json
import math

import duckdb
import numpy as np
import pytest

from churnlens.operators.ranking import exact_quantiles
from churnlens.plans import monitoring, serving, service_levels
from churnlens.spec import CHURN
from tests.conftest import data_dir
from tests.test_requests import FEATURES, as_number, expected

VERSION = "2026-03-01"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    """The feature table, the model's weights and all served instances as NumPy arrays."""
    base = data_dir(request.param)
    features = duckdb.sql(f"select * from '{base}/subscriber_features.parquet'").df()[CHURN.names].to_numpy(float, na_value=np.nan)
    weights = duckdb.sql(f"select distinct position, weight from '{base}/model_weights.parquet' "
                         f"where model_version = '{VERSION}' order by position").fetchnumpy()["weight"]
    rows = duckdb.sql(f"select request_id, content_type, body, strftime(received_at, '%Y-%m-%d') from '{base}/scoring_requests.parquet' "
                      "order by ingested_at, received_at, body nulls first, client_id, content_type nulls first").fetchall()
    firsts = {}
    for row in rows:
        firsts.setdefault(row[0], row)
    served = [(rid, i, day, [as_number(e[f]) for f in FEATURES]) for rid, media, body, day in firsts.values()
              if expected(media, body)[0] == 200 for i, e in enumerate(json.loads(body)["instances"])]
    return base, features, weights, served


def bins(column, values, name, served):
    """Bin numbers of ``values`` by the range of ``column``."""
    known = column[np.isfinite(column)]
    low, high = known.min(), known.max()
    if name in CHURN.categorical or low == high:
        return np.where(np.isfinite(values), np.floor(values), -1), True
    found = np.minimum(np.floor(10 * (values - low) / (high - low)), 9)
    return np.where(np.isfinite(values), np.maximum(found, 0) if served else found, -1), False


def distance(a, b, categorical):
    p, q = collections.Counter(a.tolist()), collections.Counter(b.tolist())
    pairs = [(p[k] / len(a), q[k] / len(b)) for k in p.keys() | q.keys()]
    if categorical:
        return max(abs(x - y) for x, y in pairs)
    return sum(0.5 * x * math.log2(2 * x / (x + y)) if x else 0 for x, y in pairs) + sum(0.5 * y * math.log2(2 * y / (x + y)) if y else 0 for x, y in pairs)


def test_drift_from_baseline_and_previous_day(spark, tables):
    base, features, _, served = tables
    values = np.array([s[3] for s in served])
    days = np.array([s[2] for s in served], "datetime64[D]")
    whole = {r.feature: r for r in monitoring.feature_drift(spark, base).collect()}
    daily = {(np.datetime64(r.day), r.feature): r for r in monitoring.windowed_drift(spark, base).collect()}
    assert len(daily) == len(np.unique(days)) * len(FEATURES)
    for j, name in enumerate(CHURN.names):
        trained, categorical = bins(features[:, j], features[:, j], name, served=False)
        seen, _ = bins(features[:, j], values[:, j], name, served=True)
        assert whole[FEATURES[j]].served_rows == len(served)
        assert abs(whole[FEATURES[j]].drift - distance(trained, seen, categorical)) < 1e-9
        for day in np.unique(days):
            row, before = daily[day, FEATURES[j]], seen[days == day - 1]
            assert row.rows == (days == day).sum()
            assert abs(row.drift_baseline - distance(trained, seen[days == day], categorical)) < 1e-9
            if len(before):
                assert abs(row.drift_previous - distance(before, seen[days == day], categorical)) < 1e-9
            else:
                assert row.drift_previous is None


def test_scores_and_daily_attribution(spark, tables):
    base, features, weights, served = tables
    values = np.array([s[3] for s in served])
    margins = values @ weights[:-1] + weights[-1]
    want = {s[:2]: 1 / (1 + math.exp(-max(min(m, 700), -700))) for s, m in zip(served, margins)}
    got = {(r.request_id, r.position): r for r in serving.instance_scores(spark, base).collect()}
    assert got.keys() == want.keys()
    for key, chance in want.items():
        assert abs(got[key].probability_churn - chance) < 1e-9
        assert got[key].prediction == int(chance > 0.5)

    means = np.array([c[np.isfinite(c)].mean() for c in features.T])
    sizes = np.abs(weights[:-1] * (values - means))
    days = np.array([s[2] for s in served])
    daily = monitoring.attribution_drift_daily(spark, base).collect()
    assert len(daily) == len(np.unique(days)) * len(FEATURES)
    for r in daily:
        sums = sizes[days == str(r.day)].sum(axis=0)
        assert abs(r.share - sums[FEATURES.index(r.feature)] / sums.sum()) < 1e-9


def test_alerts_agree_with_the_daily_measures(spark, tables):
    base = tables[0]
    limits = {r[0]: r[1:] for r in duckdb.sql(
        f"select feature, drift_threshold, attribution_threshold, min_rows from '{base}/drift_thresholds.parquet'").fetchall()}

    def limit(feature, i):
        own = limits.get(feature, (None,) * 3)[i]
        return limits["*"][i] if own is None else own

    measures = [(r.day, r.feature, "drift", r.drift_baseline, r.rows) for r in monitoring.windowed_drift(spark, base).collect()]
    measures += [(r.day, r.feature, "attribution", r.drift, r.rows) for r in monitoring.attribution_drift_daily(spark, base).collect()]
    want = {m[:3]: m[3] for m in measures if m[3] is not None and m[4] >= limit(m[1], 2) and m[3] > limit(m[1], int(m[2] == "attribution"))}
    got = {(r.day, r.feature, r.kind): r.value for r in monitoring.drift_alerts(spark, base).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_quantiles_of_tied_null_and_missing_values(spark):
    rows = [("a", 5.0)] * 50 + [("b", float(i % 7)) for i in range(40)] + [("b", None), ("c", None), ("d", 2.0)]
    frame = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: (r.q0, r.q1) for r in exact_quantiles(frame, ["g"], "x", [0.5, 0.95]).collect()}
    assert got.keys() == {"a", "b", "d"}
    for g, found in got.items():
        assert np.allclose(found, np.quantile([x for k, x in rows if k == g and x is not None], [0.5, 0.95]))
    assert exact_quantiles(frame.filter("false"), [], "x", [0.5]).collect() == [(None,)]


def test_report_of_an_empty_log_without_nested_loop_join(spark, tmp_path):
    spark.read.parquet(f"{data_dir('sf0.001')}/scoring_responses.parquet").limit(0).write.parquet(str(tmp_path / "scoring_responses.parquet"))
    report = service_levels.load_test_report(spark, str(tmp_path))
    assert [(r.responses, r.successes, r.successes_ok) for r in report.collect()] == [(0, 0, False)]
    assert "NestedLoop" not in report._jdf.queryExecution().toString()
