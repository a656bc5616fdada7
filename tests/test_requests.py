"""Request parsing and classification against a plain-Python statement of the rules."""

import json
import math
import re
import unicodedata

import duckdb
import pytest

from churnlens.operators.requests import (
    accepted_instances,
    classified_rows,
    classify,
    dedupe_requests,
    explode_instances,
    instance_rows,
    parse_requests,
    rejected_requests,
)
from churnlens.plans import serving
from churnlens.spec import CHURN
from tests.conftest import data_dir

FEATURES = CHURN.request_names
NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def strict_loads(text):
    def reject(token):
        raise ValueError(token)

    return json.loads(text, parse_constant=reject)  # the last value of a repeated key counts


def as_number(v):
    if isinstance(v, bool):
        return 1.0 if v else 0.0
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        t = "".join(str(unicodedata.decimal(c)) if unicodedata.category(c) == "Nd" else c for c in v.strip())
        if NUMBER.fullmatch(t):
            return float(t)
    return None


def expected(content_type, body):
    media = (content_type or "").split(";")[0].strip().lower()
    if content_type is None or not re.fullmatch(r"application/([^/;]*\+)?json", media):
        return 500, "unsupported_media_type"
    try:
        if body is None or body.strip() == "":
            raise ValueError
        value = strict_loads(body)
    except (ValueError, RecursionError):
        return 500, "malformed_json"
    if not isinstance(value, dict) or "instances" not in value:
        return 400, "invalid_format"
    inst = value["instances"]
    if inst is None or isinstance(inst, (bool, int, float, str)):
        return 500, "invalid_value"
    if isinstance(inst, dict):
        return 400, "invalid_format"
    if not inst or any(not isinstance(e, dict) for e in inst):
        return 400, "missing_feature"
    if any(all(f not in e for e in inst) for f in FEATURES):
        return 400, "missing_feature"
    for e in inst:
        for f in FEATURES:
            v = as_number(e.get(f))
            if v is None or not math.isfinite(v):
                return 500, "invalid_value"
    return 200, None


# Bodies made up for the test: one per outcome of the service's rules.
GOOD = {f: 1 for f in FEATURES}
CASES = [
    ("text/plain", json.dumps({"instances": [GOOD]})),
    (None, json.dumps({"instances": [GOOD]})),
    ("application/json", None),
    ("application/json", ""),
    ("application/json", '{"instances": [{}],}'),
    ("application/json", '{"instances": []} trailing'),
    ("application/json", '{"instances": [1]}]'),
    ("application/json", "{}"),
    ("application/json", "null"),
    ("application/json", '{"other": 1}'),
    ("application/json", '{"instances": null}'),
    ("application/json", '{"instances": 3}'),
    ("application/json", '{"instances": "x"}'),
    ("application/json", '{"instances": true}'),
    ("application/json", '{"instances": {"a": 1}}'),
    ("application/json", '{"instances": []}'),
    ("application/json", '{"instances": [[1, 2]]}'),
    ("application/json", json.dumps({"instances": [{k: v for k, v in GOOD.items() if k != "Age"}]})),
    ("application/json", json.dumps({"instances": [GOOD, {k: v for k, v in GOOD.items() if k != "Age"}]})),
    ("application/json", json.dumps({"instances": [{**GOOD, "Age": None}]})),
    ("application/json", json.dumps({"instances": [{**GOOD, "Age": "abc"}]})),
    ("application/json", json.dumps({"instances": [{**GOOD, "Age": " 4٣ "}]})),
    ("application/json", json.dumps({"instances": [{**GOOD, "Age": True, "extra": 1}]})),
    *[("application/json", json.dumps({"instances": [GOOD, {**GOOD, "Age": age}]}))
      for age in (False, "true", "false", "3d", "NaN", "1e2", " .5\n", "\u00a07", "", [5], {}, 10 ** 40, -0.1)],
    ("application/json; charset=utf-8", json.dumps({"instances": [{**GOOD, "age": 1}]})),
    ("application/vnd.churn+json", json.dumps({"instances": [dict(reversed(list(GOOD.items())))]})),
    ("application/json", json.dumps({"instances": [{**GOOD, "Age": 1e308 * 10}]}).replace("Infinity", "1e400")),
]


def _frame(spark, rows):
    data = [(f"r{i}", "c", None, None, ct, b) for i, (ct, b) in enumerate(rows)]
    schema = "request_id string, client_id string, received_at timestamp, ingested_at timestamp, " \
             "content_type string, body string"
    return spark.createDataFrame(data, schema)


def _by_instances(parsed):
    """The status that the rows of single instances carry, once per request."""
    return classified_rows(parsed, CHURN).filter("position is null or position = 0")


def test_made_up_cases(spark):
    df = _frame(spark, CASES)
    parsed = parse_requests(df, CHURN)
    for got in (classify(parsed, CHURN), _by_instances(parsed)):
        rows = {r.request_id: (r.http_status, r.error_code) for r in got.collect()}
        for i, (ct, b) in enumerate(CASES):
            assert rows[f"r{i}"] == expected(ct, b), (ct, b)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_logged_requests(spark, scale):
    base = data_dir(scale)
    got = {r.request_id: (r.http_status, r.error_code) for r in serving.classify_requests(spark, base).collect()}
    kept = dedupe_requests(spark.read.parquet(f"{base}/scoring_requests.parquet")).select(
        "request_id", "content_type", "body").collect()
    assert len(got) == len(kept)
    bad = [(r.request_id, got[r.request_id], expected(r.content_type, r.body)) for r in kept
           if got[r.request_id] != expected(r.content_type, r.body)]
    assert not bad, bad[:5]


def test_requests_and_instances_agree(spark):
    base = data_dir("odd")
    parsed = parse_requests(dedupe_requests(spark.read.parquet(f"{base}/scoring_requests.parquet")), CHURN)
    a = classify(parsed, CHURN).select("request_id", "http_status", "error_code")
    b = _by_instances(parsed).select("request_id", "http_status", "error_code")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_dedupe_keeps_first_and_is_idempotent(spark):
    base = data_dir("odd")
    log = spark.read.parquet(f"{base}/scoring_requests.parquet")
    once = dedupe_requests(log)
    cols = ["request_id", "client_id", "received_at", "ingested_at", "content_type", "body"]
    twice = dedupe_requests(once.select(*cols))
    assert once.select(*cols).exceptAll(twice.select(*cols)).count() == 0
    n = duckdb.sql(f"select count(distinct request_id) from '{base}/scoring_requests.parquet'").fetchall()[0][0]
    assert once.count() == n


def test_request_instances_values(spark):
    base = data_dir("sf0.001")
    inst = serving.request_instances(spark, base).collect()
    kept = {r.request_id: r.body for r in dedupe_requests(
        spark.read.parquet(f"{base}/scoring_requests.parquet")).collect()}
    for r in inst:
        element = strict_loads(kept[r.request_id])["instances"][r.position]
        if not isinstance(element, dict):
            assert r.is_object is False
            continue
        for f in CHURN.features:
            want = as_number(element.get(f.request))
            got = getattr(r, f.name)
            assert (want is None and got is None) or (want is not None and got is not None and
                                                       (got == want or (math.isinf(want) and math.isinf(got))))
        assert r.missing == [f for f in FEATURES if f not in element]
        assert r.extra_keys == sorted(k for k in element if k not in FEATURES)


def json_type_name(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    return {str: "string", list: "array", dict: "object"}[type(v)]


def test_parse_request_bodies(spark):
    base = data_dir("odd")
    got = {r.request_id: tuple(r)[1:] for r in serving.parse_request_bodies(spark, base).collect()}
    kept = dedupe_requests(spark.read.parquet(f"{base}/scoring_requests.parquet")).select("request_id", "body")
    for r in kept.collect():
        try:
            if r.body is None or r.body.strip() == "":
                raise ValueError
            v = strict_loads(r.body)
            ok = True
        except (ValueError, RecursionError):
            v, ok = None, False
        is_obj = ok and isinstance(v, dict)
        has = is_obj and "instances" in v
        t = json_type_name(v["instances"]) if has else None
        n = len(v["instances"]) if has and isinstance(v["instances"], list) else None
        assert got[r.request_id] == (ok, is_obj, has, t, n), r.body


def test_last_value_of_a_repeated_key_counts(spark):
    # a request made up for the test
    features = ", ".join(f'"{name}": 1' for name in CHURN.request_names)
    body = '{"instances": 5, "instances": [{' + features + ', "Age": 30, "Age": 40}]}'
    rows = spark.createDataFrame([("r", "application/json", body)], "request_id string, content_type string, body string")
    found = classified_rows(parse_requests(rows, CHURN), CHURN).first()
    assert (found.http_status, found.age) == (200, json.loads(body)["instances"][0]["Age"])


def test_requests_are_answered_without_sorting_or_a_second_shuffle(spark):
    log = spark.read.parquet(f"{data_dir('sf0.001')}/scoring_requests.parquet")
    model = serving.load_version(spark, data_dir("sf0.001"), "2026-03-01")
    plan = serving.answer_requests(serving.parse_log(dedupe_requests(log)), model)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and "Generate" not in plan and plan.count("Aggregate") == 1


def test_accepted_instances_are_read_without_a_shuffle(spark):
    log = dedupe_requests(spark.read.parquet(f"{data_dir('sf0.001')}/scoring_requests.parquet")).checkpoint()
    cols = ["request_id", "position", CHURN.key, *CHURN.names]
    got = accepted_instances(log, ["request_id"], CHURN).select(*cols)
    want = instance_rows(classified_rows(parse_requests(log, CHURN), CHURN)).filter("http_status = 200").select(*cols)
    assert not got.isEmpty() and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    assert "Exchange" not in got._jdf.queryExecution().executedPlan().toString()


def test_bodies_are_read_once_for_instances_and_for_refusals(spark):
    log = dedupe_requests(spark.read.parquet(f"{data_dir('odd')}/scoring_requests.parquet")).checkpoint()
    refused = rejected_requests(log, ["request_id"], CHURN)
    judged = classify(parse_requests(log, CHURN), CHURN).select("request_id", "http_status", "error_code")
    assert sorted(refused.collect()) == sorted(r for r in judged.collect() if r.http_status != 200)
    for rows in (refused, explode_instances(parse_requests(log, CHURN), ["request_id"], CHURN)):
        assert "Filter" not in rows._jdf.queryExecution().optimizedPlan().toString()  # it would read each body again


def test_the_plan_reads_numbers_once_and_not_once_per_feature(spark):
    log = spark.createDataFrame([], "request_id string, content_type string, body string")
    plan = classify(parse_requests(log, CHURN), CHURN)._jdf.queryExecution().analyzed().toString()
    assert 0 < plan.count("regexp_replace") < len(CHURN.features)
