"""Rank whole documents for query texts, exactly, scoring equal bags of words once.

Documents are restricted to the words that the queries use.  Those with the same
word counts and the same length class ``m`` then score alike for every query.  They
are brought together by a hash, told apart by comparing the bags themselves, and
scored as one; a class stands for its members in the order of their ids.

Scores are integers: a term found ``tf`` times adds
``w * ((10^9 * tf) div (1000 * tf + 8 * m))`` with
``w = floor(1000 * ln((2N + 2) / (2df + 1)))`` and ``m = 25 + (75 * n * N) div L``
for N documents with words, df of them holding the term, n words in the document
and L in all.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from churnlens.llm.text_arrays import cut_at_blanks, slices, total_counts
from churnlens.session import scratch_path

# Digits, letters and every byte of a non-ASCII character belong to terms; only A-Z change case.
_KEPT = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256)).lower()
PAIR = np.dtype([("term", "<u4"), ("times", "<u4")])


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, in order."""
    return text.translate(_KEPT).split()


class ItemBlock:
    """The queries of one block: their words, numbered, and which query holds each word how often."""

    def __init__(self, items: list[tuple[object, list[bytes]]]):
        self.ids = [i for i, _ in items]
        self.numbers: dict[bytes, int] = {}
        found = sorted((self.numbers.setdefault(t, len(self.numbers)), item, times)
                       for item, (_, terms) in enumerate(items) for t, times in Counter(terms).items())
        term, self.item, self.times = np.array(found, np.int64).reshape(-1, 3).T
        self.first = np.searchsorted(term, np.arange(len(self.numbers) + 1))
        self.weights = np.zeros(len(self.numbers), np.int64)

    def weigh(self, documents: int, holding: np.ndarray) -> None:
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)

    def bag(self, text: bytes) -> tuple[int, bytes]:
        """The text's number of terms, and how often it holds each of the block's words."""
        size, counts = 0, Counter()
        for part in cut_at_blanks(text.translate(_KEPT)):
            terms = part.split()
            size += len(terms)
            counts.update(map(self.numbers.get, terms))
        counts.pop(None, None)
        return size, np.array(sorted(counts.items()), PAIR).tobytes()

    def scores(self, bags: list[bytes], m: np.ndarray) -> np.ndarray:
        """One row per bag, one column per query."""
        pairs = np.frombuffer(b"".join(bags), PAIR)
        row = np.repeat(np.arange(len(bags)), [len(b) // PAIR.itemsize for b in bags])
        term, times = pairs["term"].astype(np.int64), pairs["times"].astype(np.int64)
        gain = self.weights[term] * (1_000_000_000 * times // (1000 * times + 8 * m[row]))
        holders = self.first[term + 1] - self.first[term]
        place = np.arange(holders.sum()) - np.repeat(np.cumsum(holders) - holders - self.first[term], holders)
        out = np.zeros(len(bags) * len(self.ids), np.int64)
        np.add.at(out, np.repeat(row, holders) * len(self.ids) + self.item[place], np.repeat(gain, holders) * self.times[place])
        return out.reshape(len(bags), -1)


def _rank_block(docs: DataFrame, block: ItemBlock, top: int) -> DataFrame:
    """``(item, id, score)``: each task's best documents for every query of the block."""
    spark = docs.sparkSession
    context = spark.sparkContext
    id_type, id_arrow = docs.schema["id"].dataType.simpleString(), to_arrow_type(docs.schema["id"].dataType)
    shared = context.broadcast(block)

    def restrict(batches):
        for part in slices(batches, "text"):
            sizes, bags = zip(*(shared.value.bag(t or b"") for t in part["text"].to_pylist()))
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(sizes, pa.int64()), pa.array(bags, pa.binary())], ["id", "n", "bag"])

    folder = scratch_path(spark, "bags")
    docs.mapInArrow(restrict, f"id {id_type}, n long, bag binary").write.parquet(folder)
    bags = spark.read.parquet(folder)

    words = max(len(block.numbers), 1)

    def holding(batches):
        counts = np.zeros(words, np.int64)
        for batch in batches:
            held = np.frombuffer(b"".join(batch["bag"].to_pylist()), PAIR)["term"]
            counts += np.bincount(held, minlength=words)
        return counts

    documents, length = bags.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    block.weigh(documents, total_counts(bags.select("bag"), holding, words))
    weighed = context.broadcast(block)

    wide = F.col("n").cast("decimal(19,0)") * F.lit(75 * documents).cast("decimal(19,0)")  # may pass 64 bits
    m = F.lit(25) + F.call_function("div", wide, F.lit(max(length or 0, 1)).cast("decimal(19,0)"))
    alike = ["hash", "m", "bag"]  # the hash is compared first, the bag decides
    members = Window.partitionBy(*alike).orderBy(F.col("id").asc_nulls_last())
    classes = (bags.filter(F.octet_length("bag") > 0).withColumn("m", m).withColumn("hash", F.xxhash64("m", "bag"))
               .withColumn("place", F.row_number().over(members)).filter(F.col("place") <= top)
               .groupBy(*alike).agg(F.collect_list("id").alias("ids")))

    def score(batches):
        ranked = weighed.value
        best = [[] for _ in ranked.ids]
        for part in slices(batches, "bag", 1 << 17):
            scores = ranked.scores(part["bag"].to_pylist(), part["m"].to_numpy())
            ids = part["ids"].to_pylist()
            floor = np.array([-b[-1][0] if len(b) == top else 1 for b in best])
            if len(scores) > top:
                floor = np.maximum(floor, np.partition(scores, -top, axis=0)[-top])
            for item in np.flatnonzero((scores >= floor).any(axis=0)).tolist():
                rows = np.flatnonzero(scores[:, item] >= floor[item])
                found = ((-s, i is None, i) for r, s in zip(rows.tolist(), scores[rows, item].tolist()) for i in ids[r])
                best[item] = heapq.nsmallest(top, [*best[item], *found], key=lambda f: f if f[2] is not None else f[:2])
        found = [(item, i, -s) for item, rows in enumerate(best) for s, _, i in rows]
        columns = list(zip(*found)) or [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), pa.array(columns[1], id_arrow), pa.array(columns[2], pa.int64())],
                                         ["item", "id", "score"])

    return classes.select("m", "bag", "ids").mapInArrow(score, f"item int, id {id_type}, score long")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", block_bytes: int = 32 << 20) -> DataFrame:
    """The ``top`` highest-scoring documents for every item.

    Returns ``item_col``, ``rank`` (from 1), ``id_col`` and ``score``.  Equal scores
    follow ascending ids, null ids last; documents with a score of 0 don't appear.
    Null texts have no terms.  Repeated documents are ranked each; repeated items
    count once, and different texts under one item id are read as one text.

    Items are taken in blocks of about ``block_bytes`` of text, one at a time: every
    block reads all documents once, and only its own words are broadcast.
    """
    texts = F.concat_ws("\n", F.array_sort(F.collect_set(F.col(item_text_col).cast("string"))))
    items = items.groupBy(F.col(item_col).alias("item")).agg(texts.alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    results = None
    for number in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == number).collect()  # bounded by block_bytes
        block = ItemBlock([(r["item"], terms_of(r["text"].encode())) for r in own])
        found = _rank_block(docs, block, top)
        names = items.sparkSession.createDataFrame(list(enumerate(block.ids)), f"item int, {item_col} {items.schema['item'].dataType.simpleString()}")
        order = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("id").asc_nulls_last())
        found = (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
                 .join(names, "item").select(item_col, "rank", F.col("id").alias(id_col), "score"))
        results = found if results is None else results.unionByName(found)
    return results
