"""Stored model versions are read back unchanged, and damaged ones are refused."""

import pytest
from pyspark.sql import functions as F

from churnlens.operators.scoring import LinearModel
from churnlens.sources.model_store import ModelError, load_model, model_rows, read_saved_models, save_model
from churnlens.spec import CHURN


def model(version):
    return LinearModel(version, tuple(float(i) for i in range(len(CHURN.features))), 0.5)


@pytest.mark.parametrize("version", ["1.10", "007", "2026-03-01"])
def test_version_labels_survive(spark, tmp_path, version):
    save_model(spark, model(version), CHURN, str(tmp_path))
    assert load_model(read_saved_models(spark, str(tmp_path)), version, CHURN) == model(version)


@pytest.mark.parametrize("column, value", [("weight", float("nan")), ("weight", None), ("feature", "Other")])
def test_damaged_versions_are_refused(spark, column, value):
    rows = model_rows(spark, model("v"), CHURN)
    damaged = rows.withColumn(column, F.when(F.col("position") == 3, F.lit(value)).otherwise(F.col(column)))
    with pytest.raises(ModelError):
        load_model(damaged, "v", CHURN)


def test_versions_with_further_rows_are_refused(spark):
    rows = model_rows(spark, model("v"), CHURN)
    for position in (3, 14, -1):  # a repeated row, and positions that no feature has
        further = rows.filter("position = 3").withColumn("position", F.lit(position))
        with pytest.raises(ModelError):
            load_model(rows.unionByName(further), "v", CHURN)
