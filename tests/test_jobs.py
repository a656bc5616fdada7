"""The load and training jobs end to end: CSV lines to table to stored model."""

import pytest
from churnlens.jobs.train import run_training
from tests.conftest import data_dir


def test_train_from_a_named_table_without_ids(spark, tmp_path):
    rows = spark.read.parquet(data_dir("sf0.001") + "/subscriber_features.parquet").drop("subscriber_id")
    models = []
    for name, table in (("features_in_order", rows), ("features_shuffled", rows.repartition(5, "age"))):
        table.write.mode("overwrite").saveAsTable(name)
        models.append(run_training(spark, name, str(tmp_path / "models"), name))
        spark.sql(f"DROP TABLE {name}")
    assert models[0].weights == pytest.approx(models[1].weights, abs=1e-6)
