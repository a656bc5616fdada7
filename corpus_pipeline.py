"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, base_dir)``; its
result is written as Parquet and read again as the next one's ``docs``.  All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import exact_dedup, jaccard_join, mixing, packing, quality
from churnlens.llm.queries import LANGUAGE_WEIGHTS, vocabulary_path
from churnlens.llm.row_keys import with_row_key
from churnlens.session import scratch_path
from churnlens.sources.tables import read_table


def drop_bad_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the co-trained quality model rejects."""
    return quality.keep_good(docs, quality.fit_quality(docs, read_table(spark, base_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each text, the one with the largest id."""
    return exact_dedup.keep_one_copy(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group linked by similar five-word shingles, the one with the smallest id."""
    keyed = with_row_key(docs)
    groups = jaccard_join.similar_documents(keyed, "_row", words=5, percent=80).join(keyed.select("_row", "doc_id"), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))  # any id comes before a missing one
    kept = groups.groupBy("component_id").agg(first.alias("first")).select("first._row")
    return keyed.join(kept, "_row", "left_semi").select(*docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat documents so that languages reach their target shares of tokens."""
    keyed = with_row_key(docs)
    return mixing.apply_rates(keyed, mixing.mixing_rates(keyed, keyed, LANGUAGE_WEIGHTS, "_row"), "_row").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2048 tokens."""
    return packing.pack_documents(docs, vocabulary_path())


STAGES = [
    ("quality classifier", drop_bad_quality),
    ("exact dedup", drop_exact_copies),
    ("near-duplicate join", drop_near_copies),
    ("mixing to target weights", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs, folder = read_table(spark, base_dir, "documents"), scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
