"""Language identification of whole documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.ngram_model import fit_classifier
from churnlens.llm.text_arrays import slices

UNKNOWN = "und"


def identify_languages(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang", rows_per_class: int = 1500) -> DataFrame:
    """Predict the language of every row of ``docs`` with a model learned from ``labelled``.

    ``labelled`` has the same id, text and language columns; rows without a
    language or a text teach nothing.  Returns ``id_col``, ``lang_pred`` (a language
    that occurs in ``labelled``, or ``und`` for texts that are null or have no
    letter) and ``score``, the calibrated probability of that language (0 for
    ``und``).  Only texts decide; other columns of ``docs`` are ignored.
    """
    columns = [F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")]
    model = fit_classifier(labelled.select(*columns, F.col(lang_col).alias("label")), rows_per_class)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        model = shared.value
        for part in slices(batches, "text"):
            known = np.array([t is not None and any(map(str.isalpha, t)) for t in part["text"].to_pylist()]) & bool(model.classes)
            chances = model.probabilities(part["text"]) if model.classes else np.zeros((part.num_rows, 1))
            names = np.array(model.classes or [UNKNOWN], object)[chances.argmax(axis=1)]
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(np.where(known, names, UNKNOWN), pa.string()),
                                              pa.array(np.where(known, chances.max(axis=1), 0.0))], ["id", "lang_pred", "score"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(*columns).mapInArrow(predict, f"id {id_type}, lang_pred string, score double").withColumnRenamed("id", id_col)
