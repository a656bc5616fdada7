"""Drift monitoring: baseline bins, served histograms, drift and attribution.

The baseline turns the feature table into per-feature bins and shares.
Categorical features (and any feature that is constant) use their values as
bins and the L-infinity distance; the others use 10 equal-width bins over
the baseline range and the base-2 Jensen-Shannon divergence.  Null, NaN and
infinite values form bin -1.

Served values are binned with the baseline's edges and counted per window
and bin: that histogram is the only state any drift metric needs.  Served and
baseline shares meet as rows per (window, feature, bin), and two aggregations
give the distance.  Nothing is cross-joined, no window's bins are gathered in
one value, and no histogram reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.numbers import is_finite
from churnlens.operators.scoring import LinearModel
from churnlens.spec import FeatureSpec

BINS = 10


@dataclass(frozen=True)
class FeatureBaseline:
    name: str
    request: str
    categorical: bool
    low: float | None
    high: float | None
    mean: float | None

    @property
    def metric(self) -> str:
        return "l_inf" if self.categorical else "jensen_shannon"


def baseline_stats(features: DataFrame, spec: FeatureSpec) -> list[FeatureBaseline]:
    """Range and mean of each feature over its non-null finite values (one pass)."""
    aggs = []
    for f in spec.features:
        v = F.when(is_finite(F.col(f.name)), F.col(f.name).cast("double"))
        aggs += [F.min(v).alias(f"lo_{f.name}"), F.max(v).alias(f"hi_{f.name}"), F.avg(v).alias(f"mu_{f.name}")]
    row = features.agg(*aggs).first()
    out = []
    for f in spec.features:
        lo, hi, mu = row[f"lo_{f.name}"], row[f"hi_{f.name}"], row[f"mu_{f.name}"]
        categorical = f.name in spec.categorical or lo is None or lo == hi
        out.append(FeatureBaseline(f.name, f.request, categorical, lo, hi, mu))
    return out


def bin_of(b: FeatureBaseline, value: Column, clamp: bool) -> Column:
    """Bin of a value: -1 for null or non-finite; baseline bins otherwise.

    ``clamp`` puts served values outside the baseline range into the end bins.
    """
    x = value.cast("double")
    if b.categorical:
        inner = F.floor(F.greatest(F.lit(-2.0**31), F.least(F.lit(2.0**31 - 1), x)))  # clients may send any number
    else:
        raw = F.floor(F.lit(BINS) * (x - F.lit(b.low)) / F.lit(b.high - b.low))
        inner = F.greatest(F.lit(0), F.least(F.lit(BINS - 1), raw)) if clamp else F.least(F.lit(BINS - 1), raw)
    return F.when(is_finite(x), inner).otherwise(F.lit(-1)).cast("int")


def baseline_profile(features: DataFrame, stats: list[FeatureBaseline]) -> DataFrame:
    """Per feature (request name) and non-empty bin: kind, edges, rows, share, mean."""
    binned = features.select(F.inline(F.array(*[
        F.struct(F.lit(b.request).alias("feature"), bin_of(b, F.col(b.name), clamp=False).alias("bin"))
        for b in stats])))
    counts = binned.groupBy("feature", "bin").agg(F.count("*").alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("feature"))
    info = features.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(b.request).alias("feature"), F.lit("categorical" if b.categorical else "binned").alias("kind"),
                 *[F.lit(v).cast("double").alias(c) for c, v in (("_lo", b.low), ("_hi", b.high), ("mean", b.mean))])
        for b in stats])))
    width = (F.col("_hi") - F.col("_lo")) / BINS
    edge = (F.col("kind") == "binned") & (F.col("bin") >= 0)
    return (counts.withColumn("share", F.col("rows") / total).join(info, "feature")
            .select("feature", "kind", "bin",
                    F.when(edge, F.col("_lo") + F.col("bin") * width).alias("lower"),
                    F.when(edge, F.col("_lo") + (F.col("bin") + 1) * width).alias("upper"),
                    "rows", "share", "mean"))


def served_bins(instances: DataFrame, stats: list[FeatureBaseline], keys: list[str]) -> DataFrame:
    """One row per instance and feature: ``keys``, feature (request name), bin."""
    items = F.array(*[F.struct(F.lit(b.request).alias("feature"), bin_of(b, F.col(b.name), clamp=True).alias("bin"))
                      for b in stats])
    return instances.select(*keys, F.inline(items))


def histograms(instances: DataFrame, stats: list[FeatureBaseline], keys: list[str],
               model: LinearModel | None = None) -> DataFrame:
    """Served counts per ``keys``, feature and bin (map-side combined).

    With a ``model``, ``attribution`` sums the bin's absolute attributions, so
    that one pass over the instances serves both kinds of monitoring.
    """
    if model is None:
        return served_bins(instances, stats, keys).groupBy(*keys, "feature", "bin").agg(F.count("*").alias("rows"))
    items = F.array(*[
        F.struct(F.lit(b.request).alias("feature"), bin_of(b, F.col(b.name), clamp=True).alias("bin"),
                 F.abs(F.lit(model.weights[i]) * (F.col(b.name).cast("double") - F.lit(b.mean))).alias("_a"))
        for i, b in enumerate(stats)])
    return (instances.select(*keys, F.inline(items)).groupBy(*keys, "feature", "bin")
            .agg(F.count("*").alias("rows"), F.sum("_a").alias("attribution")))


def histogram_attributions(hist: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys`` and feature: rows and the feature's share of all absolute attributions."""
    per_feature = hist.groupBy(*keys, "feature").agg(F.sum("rows").alias("rows"), F.sum("attribution").alias("_a"))
    total = F.sum("_a").over(Window.partitionBy(*keys))  # 13 rows each
    return per_feature.select(*keys, "feature", "rows", F.when(total > 0, F.col("_a") / total).alias("share"))


def bin_shares(hist: DataFrame, keys: list[str]) -> DataFrame:
    """Add to each bin its ``share`` of the rows of its ``keys`` and feature."""
    totals = hist.groupBy(*keys, "feature").agg(F.sum("rows").alias("_n"))
    return hist.join(totals, [*keys, "feature"]).select(*keys, "feature", "bin", "rows", (F.col("rows") / F.col("_n")).alias("share"))


def _xlog(a: Column, m: Column) -> Column:
    return F.when(a > 0, a * F.log2(a / m)).otherwise(F.lit(0.0))


def distances(left: DataFrame, right: DataFrame, keys: list[str], stats: list[FeatureBaseline]) -> DataFrame:
    """Per ``keys`` and feature: ``metric`` and the ``drift`` between two sets of bin shares.

    Bins are matched and summed up as rows, however many values clients send.  A
    side without any bins gives a null drift.
    """
    p, q = F.col("p"), F.col("q")
    bins = (left.select(*keys, "feature", "bin", F.col("share").alias("p"), F.lit(0.0).alias("q"))
            .unionByName(right.select(*keys, "feature", "bin", F.lit(0.0).alias("p"), F.col("share").alias("q")))
            .groupBy(*keys, "feature", "bin").agg(F.sum("p").alias("p"), F.sum("q").alias("q")))
    middle = (p + q) / 2
    metric = F.when(F.col("feature").isin([b.request for b in stats if b.categorical]), "l_inf").otherwise("jensen_shannon")
    return (bins.groupBy(*keys, "feature")
            .agg(F.max(F.abs(p - q)).alias("_linf"), F.sum(0.5 * _xlog(p, middle) + 0.5 * _xlog(q, middle)).alias("_js"),
                 ((F.sum("p") > 0) & (F.sum("q") > 0)).alias("_both"))
            .withColumn("metric", metric)
            .select(*keys, "feature", "metric",
                    F.when(F.col("_both"), F.when(F.col("metric") == "l_inf", F.col("_linf")).otherwise(F.col("_js"))).alias("drift")))


def drift_from_baseline(hist: DataFrame, profile: DataFrame, keys: list[str], stats: list[FeatureBaseline]) -> DataFrame:
    """Per ``keys`` and feature of a served histogram: rows, ``metric`` and ``drift`` from the baseline."""
    served = hist.groupBy(*keys, "feature").agg(F.sum("rows").alias("rows"))
    baseline = served.select(*keys, "feature").join(profile.select("feature", "bin", "share"), "feature")
    return served.join(distances(baseline, bin_shares(hist, keys), keys, stats), [*keys, "feature"])


def attributions(instances: DataFrame, model: LinearModel, stats: list[FeatureBaseline], keys: list[str]) -> DataFrame:
    """One row per instance and feature: value and weight * (value - baseline mean)."""
    items = F.array(*[F.struct(F.lit(i).alias("_pos"), F.lit(b.request).alias("feature"),
                               F.col(b.name).cast("double").alias("value"),
                               (F.lit(model.weights[i]) * (F.col(b.name).cast("double") - F.lit(b.mean)))
                               .alias("attribution"))
                      for i, b in enumerate(stats)])
    return instances.select(*keys, F.inline(items))


def attribution_shares(instances: DataFrame, model: LinearModel, stats: list[FeatureBaseline],
                       keys: list[str]) -> DataFrame:
    """Per ``keys`` and feature: rows and share = mean|a_j| / sum_k mean|a_k|.

    One aggregation over the instances (13 sums of |a_j| per group), then an
    unpivot of the small grouped result.
    """
    aggs = [F.count("*").alias("rows")]
    for i, b in enumerate(stats):
        a = F.lit(model.weights[i]) * (F.col(b.name).cast("double") - F.lit(b.mean))
        aggs.append(F.sum(F.abs(a)).alias(f"a{i}"))
    g = instances.groupBy(*keys).agg(*aggs)
    total = sum((F.col(f"a{i}") for i in range(len(stats))), F.lit(0.0))
    items = F.array(*[F.struct(F.lit(b.request).alias("feature"),
                               F.when(total > 0, F.col(f"a{i}") / total).alias("share"))
                      for i, b in enumerate(stats)])
    return g.select(*keys, "rows", F.inline(items))
