"""Service levels from the hourly store against the whole log."""

import math
from datetime import timedelta

import numpy as np
import pytest

from churnlens.operators.responses import with_checks
from churnlens.operators.service_level_store import SKETCH_SIZE, add_portion, period_levels, read_store
from churnlens.plans import service_levels
from tests.conftest import data_dir


def responses(spark, scale):
    return spark.read.parquet(f"{data_dir(scale)}/scoring_responses.parquet")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_periods_against_the_whole_log(spark, scale):
    found = service_levels.service_level_rollup(spark, data_dir(scale)).collect()
    log = with_checks(responses(spark, scale)).select("responded_at", "http_status", "latency_ms", "ok").toPandas()
    day = log.responded_at.dt.date
    starts = {"day": day, "week": day.map(lambda d: d - timedelta(d.weekday())), "all": day.map(lambda _: day.min())}
    want = {(unit, start): rows for unit, at in starts.items() for start, rows in log.groupby(at)}
    assert {(r.unit, r.period_start) for r in found} == want.keys() and len(found) == len(want)
    assert scale == "odd" or len(log) > 2 * SKETCH_SIZE  # so that sketches leave latencies out
    for r in found:
        rows = want[r.unit, r.period_start]
        n, latencies = len(rows), np.sort(rows.latency_ms.to_numpy())
        assert (r.responses, r.successes) == (n, rows.ok.sum())
        assert r.http_failure_rate == (~rows.http_status.between(200, 399)).sum() / n
        low = np.searchsorted(latencies, r.p95_latency_ms, "left") + 1
        high = np.searchsorted(latencies, r.p95_latency_ms, "right")
        target, slack = math.ceil(0.95 * n), max(1, 0.01 * n)
        assert low <= high and low - slack <= target <= high + slack
        assert r.passed == (r.http_failure_rate < 0.01 and r.p95_latency_ms < 2000 and r.successes > 10)


def test_portions_may_be_cut_anywhere_and_added_again(spark, tmp_path):
    log, counts = responses(spark, "odd"), ["unit", "period_start", "responses", "successes", "http_failure_rate"]
    add_portion(log, "whole", f"{tmp_path}/one")
    for number in (0, 1, 2, 1):
        add_portion(log.filter(f"pmod(hash(request_id), 3) = {number}"), f"part-{number}", f"{tmp_path}/parts")
    one, parts = (period_levels(read_store(spark, f"{tmp_path}/{name}")).select(counts) for name in ("one", "parts"))
    assert sorted(one.collect()) == sorted(parts.collect()) and not one.isEmpty()


def test_empty_log_has_no_period(spark, tmp_path):
    responses(spark, "odd").limit(0).write.parquet(f"{tmp_path}/scoring_responses.parquet")
    assert service_levels.service_level_rollup(spark, str(tmp_path)).isEmpty()
