"""Scores read from the response log, against plain Python over both logs."""

import re
from collections import defaultdict

import pytest

from churnlens.plans import service_levels
from tests.conftest import data_dir
from tests.test_requests import strict_loads


def loads(text):
    try:
        return strict_loads(text)
    except (TypeError, ValueError):
        return None


def first_rows(spark, path, order):
    """Each request's first row by ``order``; a missing value comes first."""
    found = {}
    for row in spark.read.parquet(path).collect():
        key = [(row[c] is not None, row[c]) if row[c] is not None else (False,) for c in order]
        if row.request_id not in found or key < found[row.request_id][0]:
            found[row.request_id] = key, row
    return {request: row for request, (_, row) in found.items()}


def served(spark, base):
    """(subscriber, received_at, request, position, answer) of every answered instance."""
    answers = first_rows(spark, f"{base}/scoring_responses.parquet", ["logged_at", "responded_at", "body", "http_status"])
    order = ["ingested_at", "received_at", "body", "client_id", "content_type"]
    for request, row in first_rows(spark, f"{base}/scoring_requests.parquet", order).items():
        asked, answer = loads(row.body), answers.get(request)
        asked = asked.get("instances") if isinstance(asked, dict) else None
        given = loads(answer.body) if answer and answer.http_status == 200 else None
        given = given.get("predictions") if isinstance(given, dict) else None
        if isinstance(asked, list) and isinstance(given, list) and len(asked) == len(given):
            for position, (instance, element) in enumerate(zip(asked, given)):
                subscriber = instance.get("subscriber_id") if isinstance(instance, dict) else None
                if subscriber is not None:
                    yield int(subscriber), row.received_at, request, position, element


def number(element, name):
    value = element.get(name) if isinstance(element, dict) else None
    return None if isinstance(value, (bool, str, list, dict)) else value


def label(element):
    value = number(element, "prediction")
    return int(value) if value in (0, 1) else None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_latest_scores_and_daily_flips(spark, scale):
    base = data_dir(scale)
    latest, days = {}, defaultdict(dict)
    for subscriber, at, request, position, element in served(spark, base):
        key = at, request, position
        latest[subscriber] = max(latest.get(subscriber, (key, element)), (key, element), key=lambda pair: pair[0])
        if label(element) is not None:
            day = days[subscriber]
            day[at.date()] = max(day.get(at.date(), (key, label(element))), (key, label(element)))
    got = {r.subscriber_id: tuple(r)[1:] for r in service_levels.latest_score_per_subscriber(spark, base).collect()}
    assert got == {s: (key[1], key[0], label(e), number(e, "probability_churn")) for s, (key, e) in latest.items()} and got
    flips = set()
    for subscriber, found in days.items():
        ordered = sorted(found)
        for before, day in zip(ordered, ordered[1:]):
            if found[before][1] != found[day][1]:
                flips.add((subscriber, day, before, found[before][1], found[day][1]))
    result = service_levels.score_flips_daily(spark, base)
    assert {tuple(r) for r in result.select("subscriber_id", "day", "previous_day", "previous_prediction", "prediction").collect()} == flips


def test_each_log_is_read_once_for_served_pairs(spark):
    for accepted in (False, True):
        pairs = service_levels.served_pairs(spark, data_dir("sf0.001"), accepted)
        plan = pairs._jdf.queryExecution().optimizedPlan()
        assert plan.collectLeaves().size() == 2


@pytest.mark.parametrize("query", [service_levels.latest_score_per_subscriber, service_levels.score_flips_daily])
def test_each_body_is_parsed_once(spark, query):
    plan = query(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall("parse_?json", plan, re.IGNORECASE)) == 2  # a request's and its response's
