"""Training-side queries: split, fit, evaluate and batch-score the feature table.

Every function takes the Spark session and the folder holding the stored
tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators.feature_table import usable_rows
from churnlens.operators.logistic import FitResult, fit_logistic, weighted_rows
from churnlens.operators.scoring import LinearModel, guarded, predict_label, predict_probability
from churnlens.operators.split import stratified_split
from churnlens.sources.model_store import load_model
from churnlens.sources.tables import read_table
from churnlens.spec import CHURN, FeatureSpec

DEFAULT_VERSION = "2026-03-01"


def features_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "subscriber_features")


def split_rows(spark: SparkSession, base_dir: str, spec: FeatureSpec = CHURN) -> DataFrame:
    return stratified_split(features_table(spark, base_dir), spec)


def stratified_split_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each usable row with its occurrence number and side of the 80/20 split."""
    s = split_rows(spark, base_dir)
    return s.select("subscriber_id", "occurrence", "churn", "side")


def split_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per side and class, with the class share of each side."""
    from pyspark.sql import Window

    counts = split_rows(spark, base_dir).groupBy("side", "churn").agg(F.count("*").alias("rows"))
    side_total = F.sum("rows").over(Window.partitionBy("side"))
    return counts.select("side", "churn", "rows", (F.col("rows") / side_total).alias("share"))


def fit_on_training_side(split: DataFrame, spec: FeatureSpec = CHURN) -> FitResult:
    train = split.filter(F.col("side") == "train")
    weighted = weighted_rows(train, spec.names, spec.label)
    try:
        return fit_logistic(weighted, spec.names, spec.label, weight="_weight")
    finally:
        weighted.unpersist()


def coefficients_frame(spark: SparkSession, fit: FitResult, spec: FeatureSpec = CHURN) -> DataFrame:
    names = spec.coefficient_names
    values = list(fit.weights) + [fit.intercept]
    return spark.createDataFrame([(i, names[i], float(values[i])) for i in range(len(values))],
                                 "position int, feature string, weight double")


def fit_logistic_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficients of the penalised logistic fit on the training side."""
    fit = fit_on_training_side(split_rows(spark, base_dir))
    return coefficients_frame(spark, fit)


def model_from_fit(fit: FitResult, version: str) -> LinearModel:
    return LinearModel(version=version, weights=fit.weights, intercept=fit.intercept)


def validation_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation rows scored by a model fitted on the training rows."""
    split = split_rows(spark, base_dir)
    model = model_from_fit(fit_on_training_side(split), "fitted")
    z = model.margin_of(CHURN)
    return (split.filter(F.col("side") == "validation")
            .select("subscriber_id", "occurrence", "churn",
                    predict_label(z).alias("prediction"), predict_probability(z).alias("probability_churn")))


def train_model(spark: SparkSession, features: DataFrame, spec: FeatureSpec = CHURN) -> tuple[DataFrame, dict]:
    """Split, fit and evaluate; the coefficient rows carry the run's figures."""
    split = stratified_split(features, spec)
    fit = fit_on_training_side(split, spec)
    model = model_from_fit(fit, "trained")
    z = model.margin_of(spec)
    stats = (split.groupBy()
             .agg(F.count_if(F.col("side") == "train").alias("train_rows"),
                  F.count_if(F.col("side") == "validation").alias("validation_rows"),
                  F.avg(F.when(F.col("side") == "validation",
                               (predict_label(z) == F.col(spec.label)).cast("double"))).alias("validation_accuracy"))
             .first().asDict())
    coefs = coefficients_frame(spark, fit, spec).select(
        "position", "feature", "weight",
        F.lit(stats["train_rows"]).cast("long").alias("train_rows"),
        F.lit(stats["validation_rows"]).cast("long").alias("validation_rows"),
        F.lit(stats["validation_accuracy"]).cast("double").alias("validation_accuracy"))
    return coefs, {**stats, "iterations": fit.iterations, "model": model}


def train_churn_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train on the feature table and report the coefficients with the run's figures."""
    coefs, _ = train_model(spark, features_table(spark, base_dir))
    return coefs


def validation_accuracy(spark: SparkSession, base_dir: str, model_version: str = DEFAULT_VERSION) -> DataFrame:
    """Share of validation rows a stored model version predicts correctly."""
    model = load_model(read_table(spark, base_dir, "model_weights"), model_version, CHURN)
    z = model.margin_of(CHURN)
    val = split_rows(spark, base_dir).filter(F.col("side") == "validation")
    return (val.agg(F.count("*").alias("validation_rows"),
                    F.count_if(predict_label(z) == F.col("churn")).alias("correct"))
            .select(F.lit(model_version).alias("model_version"), "validation_rows", "correct",
                    (F.col("correct") / F.col("validation_rows")).alias("accuracy")))


def score_features(features: DataFrame, model: LinearModel, spec: FeatureSpec = CHURN) -> DataFrame:
    """Class and probability per row; null when any feature is not finite."""
    cols = [F.col(n) for n in spec.names]
    z = model.margin(cols)
    return features.select(spec.key, guarded(cols, predict_label(z)).alias("prediction"),
                           guarded(cols, predict_probability(z)).alias("probability_churn"))


def batch_score_subscribers(spark: SparkSession, base_dir: str, model_version: str = DEFAULT_VERSION) -> DataFrame:
    """Every feature-table row scored with a stored model version."""
    model = load_model(read_table(spark, base_dir, "model_weights"), model_version, CHURN)
    return score_features(features_table(spark, base_dir), model)


def usable_features(spark: SparkSession, base_dir: str, spec: FeatureSpec = CHURN) -> DataFrame:
    return usable_rows(features_table(spark, base_dir), spec)
