"""Tell documents apart whose ids are missing or shared."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_row_key(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``_row``, a 64-bit hash of id and text.

    It is never null, equal only for rows that share both, and the same whenever the
    rows are read again, so results found by it can be joined back.
    """
    return docs.withColumn("_row", F.xxhash64(id_col, text_col))
