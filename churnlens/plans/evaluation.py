"""Model evaluation over the feature table for stored model versions.

Stored versions are few and small, so each version's weights become
literals and every version is scored in the same scan (one margin column
per version) instead of joining rows to a weights table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.functions.numbers import is_finite
from churnlens.operators.feature_table import usable_rows
from churnlens.operators.ranking import running_totals
from churnlens.operators.scoring import LinearModel, predict_probability
from churnlens.operators.split import stratified_split
from churnlens.plans.service_levels import served_pairs
from churnlens.plans.training import fit_on_training_side, model_from_fit
from churnlens.sources.model_store import complete_versions, load_model, registry_check, weight_arrays
from churnlens.sources.tables import read_features, read_table, table_path
from churnlens.spec import CHURN, FeatureSpec

DEFAULT_VERSION = "2026-03-01"


# DuckDB statement of model_weight_diff for the default versions.
MODEL_WEIGHT_DIFF_SQL = """
WITH b AS (SELECT position, feature, weight FROM model_weights WHERE model_version = '2026-02-01'),
c AS (SELECT position, feature, weight FROM model_weights WHERE model_version = '2026-03-01')
SELECT COALESCE(c.position, b.position) AS position, COALESCE(c.feature, b.feature) AS feature,
       b.weight AS base_weight, c.weight AS candidate_weight, c.weight - b.weight AS delta,
       COALESCE((b.weight > 0 AND c.weight < 0) OR (b.weight < 0 AND c.weight > 0), false) AS sign_flip
FROM b FULL OUTER JOIN c ON b.position = c.position
"""


def _weights(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "model_weights")


def _usable(spark: SparkSession, base_dir: str) -> DataFrame:
    return usable_rows(read_table(spark, base_dir, "subscriber_features"), CHURN)


def _complete_models(spark: SparkSession, base_dir: str) -> list[LinearModel]:
    w = _weights(spark, base_dir)
    return [load_model(w, v, CHURN) for v in complete_versions(w, CHURN)]


def _margins_long(rows: DataFrame, models: list[LinearModel], keep: list[str]) -> DataFrame:
    """(model_version, margin, *keep) for every row and model, from one scan."""
    wide = rows.select(*keep, *[m.margin_of(CHURN).alias(f"_m{i}") for i, m in enumerate(models)])
    pairs = F.array(*[F.struct(F.lit(m.version).alias("model_version"), F.col(f"_m{i}").alias("margin"))
                      for i, m in enumerate(models)])
    return wide.select(*keep, F.inline(pairs))


def model_registry_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stored version: rows, completeness, missing positions, latest training time."""
    return registry_check(_weights(spark, base_dir), CHURN)


def deployed_model_audit(spark: SparkSession, base_dir: str, tolerance: float = 1e-6) -> DataFrame:
    """Which stored version answers requests: each day's served probabilities against those of every complete version.

    Versions are rows, not columns, so the plan is the same for any number of them.
    ``closest`` marks the versions with the day's smallest mean difference.
    """
    served = served_pairs(spark, base_dir, accepted=True).filter(F.col("probability_churn").between(0, 1))
    inputs = F.array(*[F.col(name) for name in CHURN.names], F.lit(1.0))
    versions = weight_arrays(read_table(spark, base_dir, "model_weights"), CHURN)
    every = versions.agg(F.collect_list(F.struct("model_version", "weights")).alias("versions")).withColumn("all", F.lit(True))
    scored = (served.select(F.to_date("received_at").alias("day"), "probability_churn", inputs.alias("inputs"), F.lit(True).alias("all"))
              .join(F.broadcast(every), "all")  # one row with 14 numbers a version
              .select("day", "probability_churn", "inputs", F.inline("versions")))
    margin = F.aggregate(F.zip_with("inputs", "weights", lambda x, w: x * w), F.lit(0.0), lambda total, part: total + part)
    difference = F.abs(F.col("probability_churn") - predict_probability(margin))
    daily = (scored.select("day", "model_version", difference.alias("difference")).groupBy("day", "model_version")
             .agg(F.count("*").alias("instances"), F.count_if(F.col("difference") <= tolerance).alias("matching"),
                  F.avg("difference").alias("mean_difference")))
    least = F.min("mean_difference").over(Window.partitionBy("day"))  # one row per version
    return daily.withColumn("closest", F.col("mean_difference") <= least + 1e-9)


def compare_on_rows(rows: DataFrame, candidate: LinearModel, weights: DataFrame, spec: FeatureSpec = CHURN) -> DataFrame:
    """Candidate and stored versions on the same labelled ``rows``, pair by pair.

    ``candidate_only`` counts the rows that only the candidate predicts correctly,
    ``model_only`` those that only the other model does.  The candidate's
    ``model_version`` is null.  The log loss stays finite for any margin.
    """
    own = F.array(*[F.lit(float(w)) for w in (*candidate.weights, candidate.intercept)])
    inputs = F.array(*[F.col(name).cast("double") for name in spec.names], F.lit(1.0))

    def margin(of: Column) -> Column:
        return F.aggregate(F.zip_with("inputs", of, lambda x, w: x * w), F.lit(0.0), lambda total, part: total + part)

    versions = weight_arrays(weights, spec).agg(F.collect_list(F.struct("model_version", "weights")).alias("stored"))
    itself = F.array(F.struct(F.lit(None).cast("string").alias("model_version"), own.alias("weights")))
    models = versions.select(F.concat(itself, "stored").alias("models"), F.lit(True).alias("all"))
    churned = F.col(spec.label) == 1
    scored = (rows.select(churned.alias("churned"), inputs.alias("inputs"), F.lit(True).alias("all"))
              .withColumn("candidate_right", (margin(own) > 0) == F.col("churned"))
              .join(F.broadcast(models), "all")  # one row with 14 numbers a version
              .select("churned", "inputs", "candidate_right", F.inline("models"))
              .withColumn("margin", margin(F.col("weights"))))
    right = (F.col("margin") > 0) == F.col("churned")
    against = F.when(F.col("churned"), -F.col("margin")).otherwise(F.col("margin"))
    loss = F.greatest(against, F.lit(0.0)) + F.log1p(F.exp(-F.abs("margin")))
    return (scored.select("model_version", "candidate_right", right.alias("right"), loss.alias("loss"))
            .groupBy("model_version")
            .agg(F.count("*").alias("rows"), F.avg(F.col("right").cast("double")).alias("accuracy"),
                 F.avg("loss").alias("log_loss"), F.count_if(F.col("candidate_right") & ~F.col("right")).alias("candidate_only"),
                 F.count_if(~F.col("candidate_right") & F.col("right")).alias("model_only")))


def model_promotion_check(spark: SparkSession, base_dir: str, features: str | None = None) -> DataFrame:
    """Retrain, and compare the new model with every complete stored version on the held-out rows.

    ``features`` names another feature table, by name or path.
    """
    split = stratified_split(read_features(spark, features or table_path(base_dir, "subscriber_features")), CHURN)
    candidate = model_from_fit(fit_on_training_side(split), "candidate")
    return compare_on_rows(split.filter(F.col("side") == "validation"), candidate, _weights(spark, base_dir))


def model_weight_diff(spark: SparkSession, base_dir: str, base: str = "2026-02-01",
                      candidate: str = "2026-03-01") -> DataFrame:
    """Coefficient-by-coefficient comparison of two versions, with sign flips."""
    w = _weights(spark, base_dir).select("model_version", "position", "feature", "weight")
    b = w.filter(F.col("model_version") == base).select("position", F.col("feature").alias("_fb"),
                                                       F.col("weight").alias("base_weight"))
    c = w.filter(F.col("model_version") == candidate).select("position", F.col("feature").alias("_fc"),
                                                            F.col("weight").alias("candidate_weight"))
    j = b.join(c, "position", "full_outer")
    bw, cw = F.col("base_weight"), F.col("candidate_weight")
    return j.select("position", F.coalesce("_fc", "_fb").alias("feature"), bw, cw, (cw - bw).alias("delta"),
                    F.coalesce(((bw > 0) & (cw < 0)) | ((bw < 0) & (cw > 0)), F.lit(False)).alias("sign_flip"))


def feature_importance(spark: SparkSession, base_dir: str, model_version: str = DEFAULT_VERSION) -> DataFrame:
    """Features ranked by |weight| times the feature's spread in the feature table."""
    model = load_model(_weights(spark, base_dir), model_version, CHURN)
    feats = read_table(spark, base_dir, "subscriber_features")
    sd = feats.agg(*[F.stddev_samp(F.when(is_finite(F.col(f.name)), F.col(f.name).cast("double"))).alias(f.name)
                     for f in CHURN.features])
    rows = F.array(*[F.struct(F.lit(i).alias("_pos"), F.lit(f.request).alias("feature"),
                              F.lit(model.weights[i]).alias("weight"), F.col(f.name).alias("stddev"))
                     for i, f in enumerate(CHURN.features)])
    long = sd.select(F.inline(rows)).withColumn("importance", F.abs("weight") * F.col("stddev"))
    w = Window.orderBy(F.col("importance").desc_nulls_last(), "_pos")
    return long.withColumn("rank", F.row_number().over(w)).select("feature", "weight", "stddev", "importance", "rank")


def model_confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts, accuracy, precision and recall of every complete version."""
    models = _complete_models(spark, base_dir)
    y = F.col("churn")
    df = _usable(spark, base_dir).select("churn", *[m.margin_of(CHURN).alias(f"_m{i}") for i, m in enumerate(models)])
    aggs = [F.count("*").alias("rows")]
    for i in range(len(models)):
        p = F.col(f"_m{i}") > 0
        aggs += [F.count_if(p & (y == 1)).alias(f"tp{i}"), F.count_if(p & (y == 0)).alias(f"fp{i}"),
                 F.count_if(~p & (y == 0)).alias(f"tn{i}"), F.count_if(~p & (y == 1)).alias(f"fn{i}")]
    agg = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(m.version).alias("model_version"), F.col(f"tp{i}").alias("tp"),
                              F.col(f"fp{i}").alias("fp"), F.col(f"tn{i}").alias("tn"), F.col(f"fn{i}").alias("fn"))
                     for i, m in enumerate(models)])
    out = agg.select("rows", F.inline(rows))
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    return out.select("model_version", "tp", "fp", "tn", "fn",
                      F.when(F.col("rows") > 0, (tp + tn) / F.col("rows")).alias("accuracy"),
                      F.when(tp + fp > 0, tp / (tp + fp)).alias("precision"),
                      F.when(tp + fn > 0, tp / (tp + fn)).alias("recall"))


def model_roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact area under the ROC curve of every complete version.

    Rows are collapsed to distinct (version, margin) with class counts; the
    count of negatives below each margin is a running total in margin order,
    computed by range partitioning; ties count one half.
    """
    models = _complete_models(spark, base_dir)
    long = _margins_long(_usable(spark, base_dir), models, ["churn"])
    distinct = long.groupBy("model_version", "margin").agg(
        F.count_if(F.col("churn") == 1).alias("pos"), F.count_if(F.col("churn") == 0).alias("neg"))
    ranked = running_totals(distinct, ["model_version"], [F.col("margin")], {"neg": F.col("neg")})
    u = F.col("pos") * (F.col("neg_before") + 0.5 * F.col("neg"))
    agg = ranked.groupBy("model_version").agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
                                              F.sum(u).alias("_u"))
    return agg.select("model_version", F.col("positives").cast("long").alias("positives"),
                      F.col("negatives").cast("long").alias("negatives"),
                      F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                             F.col("_u") / (F.col("positives") * F.col("negatives"))).alias("auc"))


def calibration_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean predicted probability against observed churn rate per probability band."""
    models = _complete_models(spark, base_dir)
    long = _margins_long(_usable(spark, base_dir), models, ["churn"])
    p = predict_probability(F.col("margin"))
    band = F.least(F.floor(p * 10), F.lit(9)).cast("int")
    return (long.withColumn("_p", p).groupBy("model_version", band.alias("band"))
            .agg(F.count("*").alias("rows"), F.avg("_p").alias("mean_probability"),
                 F.avg(F.col("churn").cast("double")).alias("observed_rate")))


def lift_by_decile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn capture by score decile for every complete version."""
    models = _complete_models(spark, base_dir)
    cols = ["subscriber_id"] + CHURN.table_columns
    usable = _usable(spark, base_dir)
    long = _margins_long(usable, models, cols)
    order = [F.col("margin").desc()] + [F.col(c).asc() for c in cols]
    ranked = running_totals(long, ["model_version"], order, {"rows": F.lit(1)})
    totals = long.groupBy("model_version").agg(F.count("*").alias("_n"), F.count_if(F.col("churn") == 1).alias("_c"))
    dec = (ranked.join(totals, "model_version")
           .withColumn("decile", (F.floor(F.col("rows_before") * 10 / F.col("_n")) + 1).cast("int"))
           .groupBy("model_version", "decile")
           .agg(F.count("*").alias("rows"), F.count_if(F.col("churn") == 1).alias("churners"),
                F.first("_n").alias("_n"), F.first("_c").alias("_c")))
    w = Window.partitionBy("model_version").orderBy("decile").rowsBetween(Window.unboundedPreceding, 0)
    rate = F.col("churners") / F.col("rows")
    overall = F.col("_c") / F.col("_n")
    return dec.select("model_version", "decile", "rows", "churners", rate.alias("churn_rate"),
                      F.when(F.col("_c") > 0, rate / overall).alias("lift"),
                      F.when(F.col("_c") > 0, F.sum("churners").over(w) / F.col("_c")).alias("cumulative_capture"))


def threshold_sweep(spark: SparkSession, base_dir: str, model_version: str = DEFAULT_VERSION) -> DataFrame:
    """Precision and recall at 19 probability cut-offs, from one aggregation."""
    model = load_model(_weights(spark, base_dir), model_version, CHURN)
    thresholds = [round(0.05 * k, 2) for k in range(1, 20)]
    df = _usable(spark, base_dir).select("churn", predict_probability(model.margin_of(CHURN)).alias("_p"))
    y = F.col("churn")
    aggs = []
    for i, t in enumerate(thresholds):
        flag = F.col("_p") > F.lit(t)
        aggs += [F.count_if(flag & (y == 1)).alias(f"tp{i}"), F.count_if(flag & (y == 0)).alias(f"fp{i}"),
                 F.count_if(~flag & (y == 1)).alias(f"fn{i}")]
    agg = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(t).cast("double").alias("threshold"), F.col(f"tp{i}").alias("tp"),
                              F.col(f"fp{i}").alias("fp"), F.col(f"fn{i}").alias("fn"))
                     for i, t in enumerate(thresholds)])
    out = agg.select(F.inline(rows))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return out.select("threshold", "tp", "fp", "fn", F.when(tp + fp > 0, tp / (tp + fp)).alias("precision"),
                      F.when(tp + fn > 0, tp / (tp + fn)).alias("recall"))


def top_risk_subscribers(spark: SparkSession, base_dir: str, model_version: str = DEFAULT_VERSION,
                         k: int = 100) -> DataFrame:
    """The k subscribers most likely to churn within each tariff plan.

    ``row_number() <= k`` lets Spark insert a group limit before the shuffle,
    so each task forwards at most k rows per plan.
    """
    model = load_model(_weights(spark, base_dir), model_version, CHURN)
    cols = ["subscriber_id"] + CHURN.table_columns
    rows = _usable(spark, base_dir).select(*cols).distinct()
    p = predict_probability(model.margin_of(CHURN))
    others = [F.col(c).asc() for c in CHURN.table_columns]
    w = Window.partitionBy("tariff_plan").orderBy(F.col("probability_churn").desc(), F.col("subscriber_id").asc(),
                                                  *others)
    return (rows.withColumn("probability_churn", p).withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("tariff_plan", F.col("rank").cast("int").alias("rank"), "subscriber_id", "probability_churn",
                    "churn"))
