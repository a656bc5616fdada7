"""Stored model versions in the ``model_weights`` layout.

One row per coefficient: ``model_version, position, feature, weight,
trained_at``; positions 0..d-1 are the features in table order and d is the
intercept.  A version is loaded once per job; its weights become literals in
the scoring plan.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.numbers import is_finite
from churnlens.operators.scoring import LinearModel
from churnlens.spec import FeatureSpec


class ModelError(ValueError):
    pass


def load_model(weights: DataFrame, version: str, spec: FeatureSpec) -> LinearModel:
    """Load one version; fail unless ``registry_check`` calls it complete."""
    d = len(spec.features)
    rows = (weights.filter((F.col("model_version") == version) & F.col("position").between(0, d)).groupBy("position")
            .agg(F.collect_set(F.when(F.col("feature").isin(spec.coefficient_names), F.col("feature")).otherwise("")).alias("names"),
                 F.min("weight").alias("low"), F.max("weight").alias("high"), F.count_if(F.col("weight").isNull()).alias("nulls"))
            .collect())  # a row per coefficient
    if not rows:
        raise ModelError(f"model version {version!r} not found")
    by_pos = {int(r["position"]): r for r in rows}
    missing = [spec.coefficient_names[p] for p in range(d + 1) if p not in by_pos]
    if missing:
        raise ModelError(f"model version {version!r} lacks {missing}")
    wrong = [p for p, r in by_pos.items() if r["names"] != [spec.coefficient_names[p]]]
    if wrong:
        raise ModelError(f"model version {version!r} has other feature names at positions {sorted(wrong)}")
    dup = [p for p, r in by_pos.items() if r["nulls"] or r["low"] != r["high"] or not math.isfinite(r["low"])]
    if dup:
        raise ModelError(f"model version {version!r} has conflicting, null or non-finite weights at positions {sorted(dup)}")
    if registry_check(weights.filter(F.col("model_version") == version), spec).filter("complete").isEmpty():
        raise ModelError(f"model version {version!r} has further positions or repeated rows")
    ws = [float(by_pos[p]["low"]) for p in range(d + 1)]
    return LinearModel(version=version, weights=tuple(ws[:d]), intercept=ws[d])


def model_rows(spark: SparkSession, model: LinearModel, spec: FeatureSpec,
               trained_at: dt.datetime | None = None) -> DataFrame:
    """The model as rows of the ``model_weights`` layout."""
    trained_at = trained_at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    names = spec.coefficient_names
    values = list(model.weights) + [model.intercept]
    data = [(model.version, i, names[i], float(values[i]), trained_at) for i in range(len(values))]
    return spark.createDataFrame(
        data, "model_version string, position int, feature string, weight double, trained_at timestamp")


def save_model(spark: SparkSession, model: LinearModel, spec: FeatureSpec, path: str,
               trained_at: dt.datetime | None = None) -> str:
    """Store a version under ``path/model_version=<version>``; refuses to overwrite one."""
    out = f"{path.rstrip('/')}/model_version={model.version}"
    (model_rows(spark, model, spec, trained_at).drop("model_version")
     .coalesce(1).write.mode("errorifexists").parquet(out))
    return out


def read_saved_models(spark: SparkSession, path: str) -> DataFrame:
    """All versions saved with :func:`save_model` under ``path``."""
    schema = "position int, feature string, weight double, trained_at timestamp, model_version string"
    return (spark.read.schema(schema).option("basePath", path).parquet(path)
            .select("model_version", "position", "feature", "weight", "trained_at"))


def registry_check(weights: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Per version: rows, completeness, missing positions and latest training time.

    Complete means positions 0..d each appear exactly once with the name that
    belongs to the position, and every weight is finite.
    """
    names = spec.coefficient_names
    expected = F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(i), F.lit(n))])
    per_pos = (weights.groupBy("model_version", "position")
               .agg(F.count("*").alias("n"),
                    F.count_if((F.col("feature") != F.element_at(expected, F.col("position")))
                               | F.element_at(expected, F.col("position")).isNull()).alias("bad_name"),
                    F.count_if(~is_finite(F.col("weight"))).alias("bad_weight")))
    per_version = (per_pos.groupBy("model_version")
                   .agg(F.sum("n").alias("weights"),
                        F.collect_set(F.when((F.col("position") >= 0) & (F.col("position") < len(names)),
                                             F.col("position"))).alias("present"),
                        F.max(F.when(F.col("n") > 1, 1).otherwise(0)).alias("dups"),
                        F.sum("bad_name").alias("bad_names"),
                        F.sum("bad_weight").alias("bad_weights"),
                        F.count_if((F.col("position") < 0) | (F.col("position") >= len(names))).alias("stray")))
    all_pos = F.array(*[F.lit(i) for i in range(len(names))])
    name_arr = F.array(*[F.lit(n) for n in names])
    missing = F.transform(F.filter(all_pos, lambda p: ~F.array_contains(F.col("present"), p)),
                          lambda p: F.element_at(name_arr, p + 1))
    latest = weights.groupBy("model_version").agg(F.max("trained_at").alias("trained_at"))
    return (per_version.join(latest, "model_version")
            .select("model_version", F.col("weights").cast("long").alias("weights"),
                    ((F.size(missing) == 0) & (F.col("dups") == 0) & (F.col("bad_names") == 0)
                     & (F.col("bad_weights") == 0) & (F.col("stray") == 0)).alias("complete"),
                    missing.alias("missing"), "trained_at"))


def complete_versions(weights: DataFrame, spec: FeatureSpec) -> list[str]:
    """Names of the complete versions (a small, bounded list)."""
    return sorted(r[0] for r in registry_check(weights, spec)
                  .filter("complete").select("model_version").collect())


def weight_arrays(weights: DataFrame, spec: FeatureSpec) -> DataFrame:
    """``(model_version, weights)`` of every complete version; the last weight is the intercept."""
    complete = registry_check(weights, spec).filter("complete").select("model_version")
    ordered = F.array_sort(F.collect_list(F.struct("position", "weight")))
    return (weights.join(complete, "model_version").groupBy("model_version")
            .agg(F.transform(ordered, lambda w: w["weight"]).alias("weights")))


def models_table(weights: DataFrame, versions: list[str], spec: FeatureSpec) -> list[LinearModel]:
    return [load_model(weights, v, spec) for v in versions]
