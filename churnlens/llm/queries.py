"""Jobs over the stored tables ``documents``, ``labels``, ``pages`` and ``embeddings``.

Each function takes ``(spark, base_dir)`` and returns its whole result.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import exact_dedup, jaccard_join, language_id, lexical_search, line_dedup, mixing, packing, quality, sharding, token_files, toxicity, vector_search
from churnlens.session import scratch_path
from churnlens.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}
SHARDS = 24


def fold(folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def vocabulary_path(tokenizer_dir: str | None = None, name: str = VOCABULARY) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def packed_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of its token ids."""
    def checksums(batches):
        for batch in batches:
            tokens, ends = batch["tokens"], batch["tokens"].offsets.to_numpy()
            ids = tokens.values.to_numpy().astype("<u4")
            sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["start"], pa.array(np.diff(ends), pa.int64()), pa.array(sums, pa.int64()),
                                              batch["doc_tokens"], batch["sequence_id"], batch["offset"]],
                                             ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    packed = packing.pack_documents(read_table(spark, base_dir, "documents"), vocabulary_path())
    return packed.mapInArrow(checksums, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out of learning."""
    scored = toxicity.score_toxicity(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels").filter(fold(5) != 0))
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "hits")


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document by its text and by its metadata, and whether it is kept."""
    docs = read_table(spark, base_dir, "documents")
    return quality.score_quality(docs, quality.fit_quality(docs, read_table(spark, base_dir, "labels")))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out of learning."""
    docs = read_table(spark, base_dir, "documents")
    found = language_id.identify_languages(docs, docs.filter(fold(4) != 2))
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents grouped by links of Jaccard similarity 0.9 or more over three-word shingles."""
    return jaccard_join.similar_documents(read_table(spark, base_dir, "documents"), words=3, percent=90)


def pages_without_boilerplate(spark: SparkSession, base_dir: str) -> DataFrame:
    """The text of every page without the lines that its site repeats on many pages."""
    return line_dedup.drop_boilerplate(read_table(spark, base_dir, "pages"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = read_table(spark, base_dir, "embeddings")
    return vector_search.nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"))


def language_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often to use every document so that languages reach their target shares of tokens."""
    docs = read_table(spark, base_dir, "documents")
    return mixing.mixing_rates(docs, docs, LANGUAGE_WEIGHTS)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard and slot of every document in a reproducible shuffle; shard sizes differ by a row at most."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit("").cast("binary"))
    rows = read_table(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.assign_shards(rows, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "row_number")


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, which copy of its text stays."""
    return exact_dedup.find_copies(read_table(spark, base_dir, "documents"))


def documents_for_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return lexical_search.rank_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def stored_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document lies in the token files written for it, with a checksum of the ids read back."""
    def checksums(batches):
        for batch in batches:
            tokens = [memoryview(t) for t in batch["tokens"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["start"], pa.array([len(t) // 4 for t in tokens], pa.int64()),
                                              pa.array(map(zlib.crc32, tokens), pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    folder = scratch_path(spark, "tokens")
    token_files.write_token_files(read_table(spark, base_dir, "documents"), folder, vocabulary_path(name=WORD_VOCABULARY))
    return token_files.read_token_files(spark, folder).mapInArrow(checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
