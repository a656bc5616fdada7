"""Training job: feature table to a stored model version.

Usage: python -m churnlens.jobs.train <feature_table> <model_output_path> [version]

The feature table is a table's name, or the path of Parquet files (with a slash).
Rows that cannot be trained on are counted by reason and excluded; the job
fails when a class has fewer than 2 usable rows.  The usable rows are split
80/20 by class with seed 42, the penalised logistic regression is fitted on
the training part, validation accuracy is logged to 4 decimals, and the
weights are stored as a new version in the model_weights layout and read
back to check they are unchanged.
"""

from __future__ import annotations

import datetime as dt
import logging
import sys

from churnlens.operators.feature_table import training_readiness
from churnlens.operators.scoring import LinearModel
from churnlens.plans.training import train_model
from churnlens.session import build_session
from churnlens.sources.model_store import load_model, read_saved_models, save_model
from churnlens.sources.tables import read_features
from churnlens.spec import CHURN

log = logging.getLogger("churnlens.train")


def run_training(spark, source: str, output: str, version: str | None = None) -> LinearModel:
    features = read_features(spark, source)
    ready = training_readiness(features, CHURN).collect()
    for r in ready:
        if r.reason != "usable":
            log.info("excluded %d rows: %s", r.rows, r.reason)
    if not ready or not ready[0].ready:
        raise ValueError("each class needs at least 2 usable rows")
    _, stats = train_model(spark, features, CHURN)
    log.info("validation accuracy: %.4f", stats["validation_accuracy"])
    version = version or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H%M%S")
    fitted = stats["model"]
    model = LinearModel(version=version, weights=fitted.weights, intercept=fitted.intercept)
    save_model(spark, model, CHURN, output)
    back = load_model(read_saved_models(spark, output), version, CHURN)
    if back != model:
        raise ValueError("stored model differs from the fitted one")
    log.info("stored model version %s under %s", version, output)
    return model


def main(argv: list[str]) -> int:
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(message)s")
    if len(argv) not in (2, 3):
        log.error("usage: python -m churnlens.jobs.train <feature_table> <model_output_path> [version]")
        return 2
    spark = build_session(app_name="churnlens-train")
    try:
        run_training(spark, argv[0], argv[1], argv[2] if len(argv) == 3 else None)
        return 0
    except Exception:
        log.exception("training failed")
        return 1
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
