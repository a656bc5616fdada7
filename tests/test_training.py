"""Split and fit against independent pandas and NumPy implementations."""

import hashlib
import math

import duckdb
import numpy as np
import pytest

from churnlens.operators.split import SplitError, plan_quotas
from churnlens.plans import training
from churnlens.spec import CHURN
from tests.conftest import data_dir

NAMES = CHURN.names


def brute_force_split(base):
    df = duckdb.sql(f"select * from '{base}/subscriber_features.parquet'").df()
    x = df[NAMES].astype(float)
    ok = df.churn.isin([0, 1]) & np.isfinite(x.to_numpy(dtype=float, na_value=np.nan)).all(axis=1)
    u = df[ok].copy()
    u = u.sort_values(["subscriber_id"] + CHURN.table_columns, na_position="first", kind="mergesort")
    u["k"] = u.groupby("subscriber_id").cumcount() + 1
    u["h"] = [hashlib.md5(f"42:{a}:{b}".encode()).hexdigest() for a, b in zip(u.subscriber_id, u.k)]
    n = len(u)
    n_train = n - math.ceil(0.2 * n)
    counts = u.churn.value_counts().to_dict()
    train = {c: counts[c] * n_train // n for c in counts}
    for c in sorted(counts, key=lambda c: (-(counts[c] * n_train % n), c))[:n_train - sum(train.values())]:
        train[c] += 1
    u = u.sort_values(["h", "subscriber_id", "k"])
    u["r"] = u.groupby("churn").cumcount()
    u["side"] = np.where(u.r < u.churn.map(lambda c: counts[c] - train[c]), "validation", "train")
    return u


def newton(x, y):
    x = np.hstack([x, np.ones((len(x), 1))])
    th = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ th))
        g = th + x.T @ (p - y)
        h = np.eye(len(th)) + x.T @ (x * (p * (1 - p))[:, None])
        th -= np.linalg.solve(h, g)
    return th


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_split_matches_brute_force(spark, scale):
    base = data_dir(scale)
    got = training.stratified_split_query(spark, base).toPandas()
    want = brute_force_split(base)
    merged = got.merge(want[["subscriber_id", "k", "side"]].rename(columns={"k": "occurrence"}),
                       on=["subscriber_id", "occurrence"], how="outer", indicator=True)
    assert (merged["_merge"] == "both").all()
    assert (merged.side_x == merged.side_y).all()


def test_fit_matches_newton(spark):
    base = data_dir("sf0.01")
    want = brute_force_split(base)
    tr = want[want.side == "train"]
    th = newton(tr[NAMES].to_numpy(dtype=float), tr.churn.to_numpy(dtype=float))
    got = training.fit_logistic_query(spark, base).orderBy("position").toPandas()
    assert list(got.feature) == CHURN.coefficient_names
    assert np.allclose(got.weight.to_numpy(), th, rtol=1e-6, atol=1e-8)


def test_train_model_reports_figures(spark):
    out = training.train_churn_model(spark, data_dir("sf0.01")).toPandas()
    assert len(out) == 14
    assert out.train_rows.nunique() == 1 and out.validation_rows.nunique() == 1
    assert 0.5 < out.validation_accuracy.iloc[0] <= 1.0


def test_quotas():
    plan = plan_quotas({0: 942 + 235, 1: 258 + 65})
    assert plan.train_quota == {0: 942, 1: 258}
    with pytest.raises(SplitError):
        plan_quotas({0: 1, 1: 10})
    with pytest.raises(SplitError):
        plan_quotas({})


def test_batch_scores_guard_non_finite(spark):
    out = training.batch_score_subscribers(spark, data_dir("odd"))
    rows = out.count()
    src = spark.read.parquet(data_dir("odd") + "/subscriber_features.parquet")
    assert rows == src.count()
    assert out.filter("prediction is null").count() > 0
