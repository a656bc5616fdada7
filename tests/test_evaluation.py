"""Model evaluation against brute-force pair counting and direct formulas."""

import duckdb
import numpy as np

from churnlens.operators.scoring import LinearModel
from churnlens.plans import evaluation, feature_quality, training
from churnlens.spec import CHURN
from tests.conftest import data_dir


def usable(base):
    df = duckdb.sql(f"select * from '{base}/subscriber_features.parquet'").df()
    x = df[CHURN.names].to_numpy(dtype=float, na_value=np.nan)
    ok = df.churn.isin([0, 1]).to_numpy() & np.isfinite(x).all(axis=1)
    return x[ok], df.churn.to_numpy()[ok].astype(int), df[ok]


def weights(base, version):
    w = duckdb.sql(f"select position, weight from '{base}/model_weights.parquet' where model_version = '{version}' "
                   f"order by position").fetchall()
    return np.array([v for _, v in w])


def test_auc_against_all_pairs(spark):
    base = data_dir("sf0.001")
    x, y, _ = usable(base)
    got = {r.model_version: r for r in evaluation.model_roc_auc(spark, base).collect()}
    for version, r in got.items():
        w = weights(base, version)
        s = x @ w[:13] + w[13]
        pos, neg = s[y == 1], s[y == 0]
        u = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
        assert abs(r.auc - u / (len(pos) * len(neg))) < 1e-12
    assert "2026-03-05-rc" not in got


def test_lift_deciles_partition_rows(spark):
    base = data_dir("sf0.001")
    _, y, _ = usable(base)
    out = evaluation.lift_by_decile(spark, base).toPandas()
    for _, g in out.groupby("model_version"):
        assert g.rows.sum() == len(y)
        assert sorted(g.decile) == list(range(1, 11))
        assert abs(g.sort_values("decile").cumulative_capture.iloc[-1] - 1.0) < 1e-12


def test_promotion_check_against_numpy(spark):
    base = data_dir("sf0.001")
    got = {r.model_version: r for r in evaluation.model_promotion_check(spark, base).collect()}
    split = training.split_rows(spark, base)
    fit = training.fit_on_training_side(split)
    held_out = split.filter("side = 'validation'").toPandas()
    x, y = held_out[CHURN.names].to_numpy(dtype=float), held_out.churn.to_numpy() == 1
    candidate = (x @ np.array(fit.weights) + fit.intercept > 0) == y
    assert None in got and "2026-03-01" in got and "2026-03-05-rc" not in got
    for version, r in got.items():
        w = np.array([*fit.weights, fit.intercept]) if version is None else weights(base, version)
        z = x @ w[:13] + w[13]
        right = (z > 0) == y
        assert (r.rows, r.candidate_only, r.model_only) == (len(y), (candidate & ~right).sum(), (~candidate & right).sum())
        assert abs(r.accuracy - right.mean()) < 1e-12
        assert abs(r.log_loss - np.logaddexp(0, np.where(y, -z, z)).mean()) < 1e-9
        assert abs(got[None].accuracy - r.accuracy - (r.candidate_only - r.model_only) / r.rows) < 1e-12


def test_log_loss_is_finite_for_huge_margins(spark):
    rows = spark.createDataFrame([(1e6, 0), (1e6, 1)], "x double, churn int")
    rows = rows.select("churn", *[rows.x.alias(name) for name in CHURN.names])
    stored = spark.read.parquet(f"{data_dir('sf0.001')}/model_weights.parquet").limit(0)
    found = evaluation.compare_on_rows(rows, LinearModel("new", (1.0,) * 13, 0.0), stored).collect()
    assert [(r.model_version, r.accuracy, r.log_loss) for r in found] == [(None, 0.5, 6.5e6)]


def probabilities(base, version="2026-03-01"):
    x, y, rows = usable(base)
    w = weights(base, version)
    z = x @ w[:13] + w[13]
    return z, 1 / (1 + np.exp(-z)), y == 1, rows


def test_confusion_and_calibration_of_every_version(spark):
    base = data_dir("sf0.001")
    bands = {(r.model_version, r.band): r for r in evaluation.calibration_table(spark, base).collect()}
    seen = 0
    for r in evaluation.model_confusion_matrix(spark, base).collect():
        z, p, y, _ = probabilities(base, r.model_version)
        tp, fp, tn, fn = (z > 0) & y, (z > 0) & ~y, (z <= 0) & ~y, (z <= 0) & y
        assert (r.tp, r.fp, r.tn, r.fn) == (tp.sum(), fp.sum(), tn.sum(), fn.sum())
        assert r.accuracy == (r.tp + r.tn) / len(y) and r.recall == r.tp / y.sum()
        assert r.precision == (r.tp / (r.tp + r.fp) if r.tp + r.fp else None)
        band = np.minimum(np.floor(p * 10), 9)
        for b in np.unique(band):
            found, rows = bands[r.model_version, b], band == b
            seen += 1
            assert found.rows == rows.sum() and abs(found.observed_rate - y[rows].mean()) < 1e-12
            assert abs(found.mean_probability - p[rows].mean()) < 1e-12
    assert seen == len(bands) > 10


def test_thresholds_and_importance(spark):
    base = data_dir("sf0.001")
    _, p, y, _ = probabilities(base)
    sweep = evaluation.threshold_sweep(spark, base).collect()
    assert sorted(r.threshold for r in sweep) == [round(k / 20, 2) for k in range(1, 20)]
    for r in sweep:
        flagged = p > r.threshold
        assert (r.tp, r.fp, r.fn) == ((flagged & y).sum(), (flagged & ~y).sum(), (~flagged & y).sum())
    table = duckdb.sql(f"select * from '{base}/subscriber_features.parquet'").df()
    found = {r.feature: r for r in evaluation.feature_importance(spark, base).collect()}
    size = {}
    for f, w in zip(CHURN.features, weights(base, "2026-03-01")):
        values = table[f.name].to_numpy(dtype=float, na_value=np.nan)
        size[f.request] = abs(w) * values[np.isfinite(values)].std(ddof=1)
        assert abs(found[f.request].importance - size[f.request]) < 1e-9 * max(1, size[f.request])
    assert [n for n, _ in sorted(found.items(), key=lambda i: i[1].rank)] == sorted(size, key=size.get, reverse=True)


def test_riskiest_subscribers_of_each_plan(spark):
    base = data_dir("sf0.001")
    _, p, _, rows = probabilities(base)
    rows = rows.assign(p=p).drop_duplicates()
    got = evaluation.top_risk_subscribers(spark, base, k=20).toPandas().sort_values(["tariff_plan", "rank"])
    assert set(got.tariff_plan) == set(rows.tariff_plan)
    for plan, found in got.groupby("tariff_plan"):
        want = rows[rows.tariff_plan == plan].p.sort_values(ascending=False).head(20)
        assert list(found["rank"]) == list(range(1, len(want) + 1))
        np.testing.assert_allclose(found.probability_churn, want, rtol=1e-12)


def test_correlations_against_numpy(spark):
    base = data_dir("sf0.001")
    x, y, _ = usable(base)
    names = [*CHURN.names, CHURN.label]
    want = np.corrcoef(np.column_stack([x, y]), rowvar=False)
    got = feature_quality.feature_correlation(spark, base).collect()
    assert {(r.column_a, r.column_b) for r in got} == {(a, b) for i, a in enumerate(names) for b in names[i + 1:]}
    for r in got:
        assert r.rows == len(y) and abs(r.correlation - want[names.index(r.column_a), names.index(r.column_b)]) < 1e-9
