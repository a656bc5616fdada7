"""CSV export load against Python's csv module; drift laws of the monitor."""

import collections
import csv
import re

import duckdb
from pyspark.sql import functions as F

from churnlens.operators.monitoring import baseline_profile, baseline_stats, drift_from_baseline, histograms
from churnlens.plans import monitoring
from churnlens.spec import CHURN
from tests.conftest import data_dir


def python_load(base):
    rows = duckdb.sql(f"select file_name, line_no, line from '{base}/csv_export_lines.parquet'").fetchall()
    files = collections.defaultdict(list)
    for f, n, line in rows:
        files[f].append((n, line))
    out = []
    for lines in files.values():
        lines.sort()

        def strip(t):
            return t[:-1] if t.endswith("\r") else t

        hdr = next(csv.reader([strip(lines[0][1])]))
        if any(r not in hdr for r in CHURN.required_headers):
            continue
        pos = [hdr.index(r) for r in CHURN.required_headers]
        for _, line in lines[1:]:
            text = strip(line)
            if text == "":
                continue
            cells = next(csv.reader([text]))
            vals = []
            for i, p in enumerate(pos):
                c = cells[p].strip() if p < len(cells) else None
                pattern = r"-?[0-9]+(\.[0-9]+)?" if i == 12 else r"-?[0-9]+"
                v = None if c is None or not re.fullmatch(pattern, c) else (float(c) if i == 12 else int(c))
                if isinstance(v, int) and not -2 ** 31 <= v < 2 ** 31:
                    v = None
                vals.append(v)
            out.append(tuple(vals))
    return out


def test_baseline_against_itself_has_no_drift(spark):
    base = data_dir("sf0.01")
    feats = spark.read.parquet(f"{base}/subscriber_features.parquet")
    # Baseline and served rows are the same finite rows of the table.
    rows = feats.filter(F.expr(" and ".join(f"isnotnull({n}) and not isnan({n})" for n in CHURN.names)))
    stats = baseline_stats(rows, CHURN)
    found = drift_from_baseline(histograms(rows, stats, []), baseline_profile(rows, stats), [], stats).collect()
    assert len(found) == len(CHURN.names)
    assert all(abs(r.drift) < 1e-12 for r in found)


def test_windowed_drift_flags_planted_shift(spark):
    out = monitoring.windowed_drift(spark, data_dir("sf0.01")).filter("feature = 'Seconds_of_Use'")
    before = out.filter("day < date'2026-03-20'").agg(F.max("drift_baseline")).first()[0]
    after = out.filter("day > date'2026-03-23'").agg(F.min("drift_baseline")).first()[0]
    assert after > before


def _files(base):
    rows = duckdb.sql(f"select file_name, line_no, line from '{base}/csv_export_lines.parquet'").fetchall()
    files = collections.defaultdict(list)
    for f, n, line in rows:
        files[f].append((n, line))
    return {f: sorted(v) for f, v in files.items()}


def _strip(t):
    return t[:-1] if t.endswith("\r") else t


def test_range_violations(spark):
    import math

    from churnlens.plans import feature_quality

    base = data_dir("odd")
    df = duckdb.sql(f"select * from '{base}/subscriber_features.parquet'").fetchall()
    cols = ["subscriber_id"] + CHURN.table_columns
    want = []
    for row in df:
        rec = dict(zip(cols, row))
        for name in CHURN.table_columns:
            v = rec[name]
            if v is None:
                continue
            if name == "customer_value":
                bad = math.isnan(v) or math.isinf(v) or v < 0
            elif name in ("complains", "churn"):
                bad = v not in (0, 1)
            elif name == "charge_amount":
                bad = not 0 <= v <= 10
            elif name == "age_group":
                bad = not 1 <= v <= 5
            elif name in ("tariff_plan", "status"):
                bad = v not in (1, 2)
            else:
                bad = v < 0
            if bad:
                want.append((rec["subscriber_id"], name))
    got = [(r.subscriber_id, r.column_name) for r in feature_quality.feature_range_violations(spark, base).collect()]
    assert collections.Counter(got) == collections.Counter(want)
