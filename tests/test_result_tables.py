"""Result tables: what a query returns is what its table holds, also after a rerun."""

import pytest

from churnlens.plans import feature_quality, monitoring, service_levels, serving
from churnlens.sources.result_tables import read_result, replace_result
from tests.conftest import data_dir


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("query", [serving.score_request_log,
                                   feature_quality.feature_range_violations, monitoring.drift_alerts])
def test_table_holds_the_result_once(spark, tmp_path, query):
    table = str(tmp_path / "result")
    for _ in range(2):
        returned = query(spark, data_dir("odd"), table=table)
    assert rows(read_result(spark, table)) == rows(returned)
    assert returned.count() > 0 or query is monitoring.drift_alerts


def test_monitor_stores_only_alerts(spark, tmp_path):
    table = str(tmp_path / "alerts")
    judged = monitoring.drift_monitor_daily(spark, data_dir("sf0.01"), table=table)
    assert rows(read_result(spark, table)) == rows(judged.filter("alert"))


def test_an_empty_rerun_replaces_and_an_unfinished_one_does_not(spark, tmp_path):
    table = str(tmp_path / "result")
    with pytest.raises(FileNotFoundError):
        read_result(spark, table)
    replace_result(spark.range(3), table)
    (tmp_path / "result" / "run-99999999T000000000000-unfinished").mkdir()
    assert read_result(spark, table).count() == 3
    replace_result(spark.range(0), table)
    assert read_result(spark, table).count() == 0


def test_sampled_levels_of_an_empty_log(spark, tmp_path):
    log = spark.read.parquet(data_dir("odd") + "/scoring_responses.parquet").limit(0)
    log.write.parquet(str(tmp_path / "scoring_responses.parquet"))
    got = {r.scope: (r.responses, r.successes, r.passed) for r in service_levels.sampled_service_levels(spark, str(tmp_path)).collect()}
    assert got == {"full": (0, 0, False), "sample": (0, 0, False)}
