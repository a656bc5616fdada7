"""Monitoring queries: drift of served features and of model attributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.operators.feature_table import usable_rows
from churnlens.operators.monitoring import (
    FeatureBaseline,
    attribution_shares,
    attributions,
    baseline_profile,
    baseline_stats,
    bin_shares,
    distances,
    drift_from_baseline,
    histogram_attributions,
    histograms,
)
from churnlens.operators.requests import dedupe_requests
from churnlens.operators.responses import in_sample
from churnlens.operators.scoring import LinearModel, predict_label, predict_probability
from churnlens.plans.serving import load_version, parse_log, parsed_log, request_log
from churnlens.session import checkpoint_root
from churnlens.sources.result_tables import replace_result, result_table
from churnlens.sources.tables import read_table
from churnlens.spec import CHURN

DEFAULT_VERSION = "2026-03-01"


# DuckDB statement of sample_log.
SAMPLE_LOG_SQL = """
SELECT request_id,
       first(client_id ORDER BY ingested_at, received_at, body NULLS FIRST, client_id, content_type NULLS FIRST)
         AS client_id,
       first(received_at ORDER BY ingested_at, received_at, body NULLS FIRST, client_id, content_type NULLS FIRST)
         AS received_at
FROM scoring_requests
WHERE ('0x' || substr(md5('42:' || request_id), 1, 8))::UBIGINT < 429496729.6
GROUP BY request_id
"""


def _features(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "subscriber_features")


def _served(spark: SparkSession, base_dir: str, sampled: bool = False) -> DataFrame:
    req = dedupe_requests(request_log(spark, base_dir))
    if sampled:
        req = req.filter(in_sample(F.col("request_id")))
    return parse_log(req).served().withColumn("day", F.to_date("received_at"))


def _baseline(spark: SparkSession, base_dir: str):
    feats = _features(spark, base_dir)
    stats = baseline_stats(feats, CHURN)
    return feats, stats, baseline_profile(feats, stats)


def _thresholds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feature: drift and attribution thresholds and min_rows, defaults filled in.

    The default row ('*') is unique, so its three values become literals.
    """
    t = read_table(spark, base_dir, "drift_thresholds")
    d = t.filter(F.col("feature") == "*").select("drift_threshold", "attribution_threshold", "min_rows").first()
    dd, da, dm = (d["drift_threshold"], d["attribution_threshold"], d["min_rows"]) if d else (None, None, None)
    names = t.sparkSession.range(1).select(F.explode(F.array(*[F.lit(f.request) for f in CHURN.features])).alias("feature"))
    return (names.join(t.filter(F.col("feature") != "*"), "feature", "left")
            .select("feature",
                    F.coalesce("drift_threshold", F.lit(dd).cast("double")).alias("drift_threshold"),
                    F.coalesce("attribution_threshold", F.lit(da).cast("double")).alias("attribution_threshold"),
                    F.coalesce("min_rows", F.lit(dm).cast("int")).alias("min_rows")))


def _previous_day(daily: DataFrame, column: str):
    """``column`` of the same feature on the previous calendar day, else null.

    A lag over the small per-(day, feature) result, so the served-instance
    pipeline runs once instead of once per side of a self-join.
    """
    w = Window.partitionBy("feature").orderBy("day")
    return F.when(F.date_diff(F.col("day"), F.lag("day").over(w)) == 1, F.lag(column).over(w))


# ---------------------------------------------------------------- queries

def sample_log(spark: SparkSession, base_dir: str, rate: float = 0.1) -> DataFrame:
    """A stable 10% sample of deduplicated requests, the same on every rerun."""
    return (dedupe_requests(request_log(spark, base_dir)).filter(in_sample(F.col("request_id"), rate))
            .select("request_id", "client_id", "received_at"))


def baseline_profile_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The drift baseline: bins, shares and mean per feature."""
    return _baseline(spark, base_dir)[2]


def daily_served_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Served counts per UTC day, feature and baseline bin."""
    _, stats, _ = _baseline(spark, base_dir)
    return histograms(_served(spark, base_dir), stats, ["day"])


def feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drift of each served feature over the whole log from the baseline."""
    _, stats, profile = _baseline(spark, base_dir)
    hist = _stored(histograms(_served(spark, base_dir), stats, []))
    return drift_from_baseline(hist, profile, [], stats).select("feature", "metric", F.col("rows").alias("served_rows"), "drift")


def _stored(hist: DataFrame) -> DataFrame:
    """A checkpointed histogram: small, and read several times where the log should be read once."""
    checkpoint_root(hist.sparkSession)
    return hist.checkpoint()


def windowed_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day and feature: drift from the baseline and from the previous day."""
    _, stats, profile = _baseline(spark, base_dir)
    return _drift_by_day(_stored(histograms(_served(spark, base_dir), stats, ["day"])), profile, stats)


def _drift_by_day(hist: DataFrame, profile: DataFrame, stats: list[FeatureBaseline]) -> DataFrame:
    shares = bin_shares(hist, ["day"])
    day_before = shares.withColumn("day", F.date_add("day", 1))
    previous = distances(day_before, shares, ["day"], stats).select("day", "feature", F.col("drift").alias("drift_previous"))
    return (drift_from_baseline(hist, profile, ["day"], stats).join(previous, ["day", "feature"])
            .select("day", "feature", "rows", "metric", F.col("drift").alias("drift_baseline"), "drift_previous"))


def judge_days(drift: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Flag the drift of every day and feature with enough rows."""
    return (drift.join(thresholds, "feature").filter(F.col("rows") >= F.col("min_rows"))
            .select("day", "feature", "rows", "metric", "drift", F.col("drift_threshold").alias("threshold"),
                    (F.col("drift") > F.col("drift_threshold")).alias("alert")))


def drift_monitor_daily(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Daily drift of a stable 10% sample of requests, flagged against thresholds.

    The flagged rows replace the content of ``table`` (default: result table ``sampled_drift_alerts``).
    """
    _, stats, profile = _baseline(spark, base_dir)
    hist = _stored(histograms(_served(spark, base_dir, sampled=True), stats, ["day"]))
    judged = judge_days(drift_from_baseline(hist, profile, ["day"], stats), _thresholds(spark, base_dir)).checkpoint()
    replace_result(judged.filter("alert"), table or result_table(spark, "sampled_drift_alerts"))
    return judged


def attribution_skew(spark: SparkSession, base_dir: str, model_version: str = DEFAULT_VERSION) -> DataFrame:
    """Each feature's share of model attribution: served instances against the feature table."""
    model = load_version(spark, base_dir, model_version)
    feats, stats, _ = _baseline(spark, base_dir)
    train = attribution_shares(usable_rows(feats, CHURN), model, stats, []).select(
        "feature", F.col("share").alias("training_share"))
    serve = attribution_shares(_served(spark, base_dir), model, stats, []).select(
        "feature", F.col("share").alias("serving_share"))
    return (train.join(serve, "feature")
            .select("feature", "training_share", "serving_share",
                    F.abs(F.col("serving_share") - F.col("training_share")).alias("skew")))


def _daily_attribution(s: DataFrame) -> DataFrame:
    """Add the previous day's share, and the difference, to ``s(day, feature, rows, share)``."""
    return (s.withColumn("previous_share", _previous_day(s, "share"))
            .select("day", "feature", "rows", "share", "previous_share",
                    F.abs(F.col("share") - F.col("previous_share")).alias("drift")))


def attribution_drift_daily(spark: SparkSession, base_dir: str, model_version: str = DEFAULT_VERSION) -> DataFrame:
    """Each feature's attribution share per UTC day against the previous day."""
    model = load_version(spark, base_dir, model_version)
    _, stats, _ = _baseline(spark, base_dir)
    return _daily_attribution(attribution_shares(_served(spark, base_dir), model, stats, ["day"]))


def backfill_drift(log: DataFrame, features: DataFrame, model: LinearModel, table: str, first_day: str | None = None,
                   last_day: str | None = None) -> DataFrame:
    """Compute the monitoring rows of a range of days from a prediction log and put them in ``table``.

    Both days are included; without them the range is the whole log.  Only the range
    and the day before it are read.  The table is partitioned by day: days with log
    rows in the range are replaced, all others stay.  Returns the range's rows.
    """
    within = F.lit(True)
    if first_day:
        within = F.col("day") >= F.date_sub(F.lit(first_day).cast("date"), 1)
    if last_day:
        within = within & (F.col("day") <= F.lit(last_day).cast("date"))
    stats = baseline_stats(features, CHURN)
    hist = _stored(histograms(log.filter(within), stats, ["day"], model))
    drift = _drift_by_day(hist, baseline_profile(features, stats), stats)
    share = _daily_attribution(histogram_attributions(hist, ["day"])).withColumnRenamed("drift", "attribution_drift").drop("rows")
    rows = drift.join(share, ["day", "feature"])
    if first_day:
        rows = rows.filter(F.col("day") >= F.lit(first_day).cast("date"))
    rows = rows.select("day", "feature", "rows", "metric", "drift_baseline", "drift_previous", "share", "previous_share", "attribution_drift").checkpoint()
    (rows.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(table))
    return rows


def drift_alerts(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """One row per day, feature and kind whose drift exceeds its threshold.

    They replace the content of ``table`` (default: result table ``drift_alerts``).
    """
    t = _thresholds(spark, base_dir)
    _, stats, profile = _baseline(spark, base_dir)
    hist = _stored(histograms(_served(spark, base_dir), stats, ["day"], load_version(spark, base_dir, DEFAULT_VERSION)))
    drift = drift_from_baseline(hist, profile, ["day"], stats).select(
        "day", "feature", "rows", F.lit("drift").alias("kind"), F.col("drift").alias("value"))
    attr = _daily_attribution(histogram_attributions(hist, ["day"])).select(
        "day", "feature", "rows", F.lit("attribution").alias("kind"), F.col("drift").alias("value"))
    both = drift.unionByName(attr).join(t, "feature")
    threshold = F.when(F.col("kind") == "drift", F.col("drift_threshold")).otherwise(F.col("attribution_threshold"))
    alerts = (both.withColumn("threshold", threshold)
              .filter((F.col("rows") >= F.col("min_rows")) & (F.col("value") > F.col("threshold")))
              .select("day", "feature", "kind", "value", "threshold", "rows"))
    return replace_result(alerts, table or result_table(spark, "drift_alerts"))


def instance_attributions(spark: SparkSession, base_dir: str, model_version: str = DEFAULT_VERSION) -> DataFrame:
    """Every served instance's per-feature contribution to its margin."""
    model = load_version(spark, base_dir, model_version)
    _, stats, _ = _baseline(spark, base_dir)
    inst = parsed_log(spark, base_dir).served()
    return attributions(inst, model, stats, ["request_id", "position"]).select(
        "request_id", "position", "feature", "value", "attribution")


def top_churn_reasons(spark: SparkSession, base_dir: str, model_version: str = DEFAULT_VERSION,
                      k: int = 3) -> DataFrame:
    """For each subscriber's latest served instance, the features raising its risk most."""
    model = load_version(spark, base_dir, model_version)
    _, stats, _ = _baseline(spark, base_dir)
    inst = parsed_log(spark, base_dir).served()
    latest = (inst.filter(F.col("subscriber_id").isNotNull())
              .groupBy("subscriber_id")
              .agg(F.max(F.struct("received_at", "request_id", "position", *CHURN.names)).alias("_l"))
              .select("subscriber_id", "_l.*"))
    a = attributions(latest, model, stats, ["subscriber_id", "request_id"]).filter(F.col("attribution") > 0)
    w = Window.partitionBy("subscriber_id").orderBy(F.col("attribution").desc(), "_pos")
    return (a.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("subscriber_id", F.col("rank").cast("int").alias("rank"), "request_id", "feature", "attribution"))


def training_serving_skew(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feature, how often served values differ from the stored row of the subscriber."""
    feats = _features(spark, base_dir)
    stored = (feats.select("subscriber_id", *CHURN.table_columns).distinct()
              .groupBy("subscriber_id").agg(F.count("*").alias("_v"),
                                            F.first(F.struct(*CHURN.names)).alias("_s"))
              .filter(F.col("_v") == 1).select("subscriber_id", "_s"))
    inst = parsed_log(spark, base_dir).served().filter(F.col("subscriber_id").isNotNull())
    j = inst.join(stored, "subscriber_id")
    items = []
    for f in CHURN.features:
        served, kept = F.col(f.name), F.col(f"_s.{f.name}").cast("double")
        finite = kept.isNotNull() & ~F.isnan(kept) & (F.abs(kept) != F.lit(float("inf")))
        items.append(F.struct(F.lit(f.request).alias("feature"),
                              (~finite | (served != kept)).alias("_diff"),
                              F.when(finite, F.abs(served - kept)).alias("_abs")))
    return (j.select(F.inline(F.array(*items))).groupBy("feature")
            .agg(F.count("*").alias("compared"), F.count_if("_diff").alias("differing"),
                 F.avg("_abs").alias("mean_abs_difference")))


def model_version_disagreement(spark: SparkSession, base_dir: str, base: str = "2026-02-01",
                               candidate: str = "2026-03-01") -> DataFrame:
    """Per UTC day, how often two versions would disagree on the served instances."""
    mb, mc = load_version(spark, base_dir, base), load_version(spark, base_dir, candidate)
    inst = _served(spark, base_dir)
    zb, zc = mb.margin_of(CHURN), mc.margin_of(CHURN)
    return (inst.groupBy("day")
            .agg(F.count("*").alias("instances"),
                 F.count_if(predict_label(zb) != predict_label(zc)).alias("disagreements"),
                 F.avg(F.abs(predict_probability(zc) - predict_probability(zb))).alias("mean_abs_delta")))


def hosted_drift_parity(spark: SparkSession, base_dir: str, model_version: str = DEFAULT_VERSION,
                        rate: float = 0.1) -> DataFrame:
    """The hosted monitor's view of the endpoint: drift and attribution skew of sampled traffic.

    The hosted monitor logs a stable 10% of prediction traffic, compares the
    served feature distributions with the feature-table baseline (L-infinity
    for categorical, Jensen-Shannon for numeric features) and the attribution
    shares with those of the training data, and alerts above the thresholds.
    """
    model = load_version(spark, base_dir, model_version)
    feats, stats, profile = _baseline(spark, base_dir)
    hist = _stored(histograms(_served(spark, base_dir, sampled=True), stats, [], model))
    d = drift_from_baseline(hist, profile, [], stats)
    train = attribution_shares(usable_rows(feats, CHURN), model, stats, []).select(
        "feature", F.col("share").alias("training_share"))
    serve = histogram_attributions(hist, []).select("feature", F.col("share").alias("serving_share"))
    t = _thresholds(spark, base_dir)
    skew = F.abs(F.col("serving_share") - F.col("training_share"))
    return (d.select("feature", "metric", F.col("rows").alias("sampled_rows"), "drift")
            .join(train, "feature").join(serve, "feature").join(t, "feature")
            .select("feature", "metric", "sampled_rows", "drift", "drift_threshold",
                    (F.col("drift") > F.col("drift_threshold")).alias("drift_alert"),
                    "training_share", "serving_share", skew.alias("attribution_skew"), "attribution_threshold",
                    (skew > F.col("attribution_threshold")).alias("attribution_alert")))
