"""Approximate nearest neighbours by cosine, with an adaptive scan of dimensions.

Vectors are assigned to the nearest of a set of centroids; a query probes the
lists of its nearest centroids.  In a list, vectors are scaled to length one and
rotated at random, so that any block of columns gives an unbiased estimate of the
whole distance.  After each block a hypothesis test compares the partial distance
with the query's k-th best so far and abandons candidates that are almost surely
farther.  What is left is scored in double precision on the original vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.session import checkpoint_root

COLUMNS = 16
CONFIDENCE = 2.1


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, vector)`` of the rows that can be compared: no null or non-finite component, not all zero."""
    usable = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    return (df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .filter(F.col("id").isNotNull() & usable & F.exists("vector", lambda x: x != 0)))


def unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    vectors = vectors / largest
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def fit_centroids(sample: np.ndarray, lists: int, rounds: int = 8, seed: int = 0) -> np.ndarray:
    """Spherical k-means on unit vectors."""
    centres = sample[np.random.default_rng(seed).choice(len(sample), min(lists, len(sample)), replace=False)]
    for _ in range(rounds):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        filled = np.abs(sums).max(axis=1) > 0
        centres = np.where(filled[:, None], unit(np.where(filled[:, None], sums, 1.0)), centres)
    return centres


def matrix(vectors: pa.Array, dims: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dims)


class ListScan:
    """The candidates of one list, or a part of it, ready for queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray):
        self.ids, self.vectors, self.rotation = ids, vectors, rotation
        self.norms = np.sqrt((vectors**2).sum(axis=1))
        self.rotated = np.ascontiguousarray((unit(vectors) @ rotation).T)  # columns of a block lie together

    def _survivors(self, query_ids: np.ndarray, targets: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, candidate) that may belong to the k nearest."""
        dims = targets.shape[1]
        head = 2 - 2 * targets @ self.rotated[:, :4 * k]
        head[query_ids[:, None] == self.ids[None, :4 * k]] = np.inf
        bound = np.partition(head, k - 1, axis=1)[:, k - 1] if head.shape[1] >= k else np.full(len(targets), np.inf)
        partial, pairs = np.zeros((len(targets), len(self.ids))), None
        for a in range(0, dims, COLUMNS):
            b = min(a + COLUMNS, dims)
            slack = 1.0 if b == dims else (1 + CONFIDENCE / np.sqrt(b))**2
            limit = bound * b / dims * slack + 1e-9
            if pairs is None:  # nearly all are alive: whole blocks at once
                left, right = targets[:, a:b], self.rotated[a:b]
                partial += (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=0) - 2 * left @ right
                near = partial <= limit[:, None]
                if b == dims or near.mean() < 0.2:
                    pairs = np.nonzero(near)
                    partial = partial[pairs]
            else:
                q, c = pairs
                partial = partial + ((self.rotated[a:b, c] - targets[q, a:b].T)**2).sum(axis=0)
                near = partial <= limit[q]
                pairs, partial = (q[near], c[near]), partial[near]
        return pairs

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each query its k nearest: query ids, candidate ids and cosines; equal cosines go to the smaller id."""
        q, c = self._survivors(query_ids, unit(queries) @ self.rotation, k)
        other = query_ids[q] != self.ids[c]
        q, c = q[other], c[other]
        scores = (self.vectors[c] * queries[q]).sum(axis=1) / (self.norms[c] * np.sqrt((queries**2).sum(axis=1))[q])
        order = np.lexsort((self.ids[c], -scores, q))
        q, c, scores = q[order], c[order], scores[order]
        best = np.arange(len(q)) - np.searchsorted(q, q) < k
        return query_ids[q[best]], self.ids[c[best]], scores[best]


def nearest_neighbours(df: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
                       probe_share: float = 0.7, least_candidates: int = 2000,
                       sample_rows: int = 20_000, block: int = 8192, seed: int = 0) -> DataFrame:
    """The ``k`` nearest rows of ``df`` for every row of ``queries``, by cosine.

    Both have ``id_col`` and ``vector_col``, of one length throughout; a row with
    the query's own id is no candidate.  Rows with a null id, and vectors that are
    null, empty, zero or hold null or non-finite components, take no part.
    Centroids are fitted on at most ``sample_rows`` vectors; every row is indexed.
    A query probes the nearest ``probe_share`` of the lists, and more until they hold
    ``least_candidates``; vectors without clusters need most lists, clustered ones few.  Of
    equal vectors only the k + 1 with the smallest ids can be answers, so the rest
    is set aside first.  Returns ``query_id``, ``rank`` (from 1), ``id_col`` and ``score``.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    result = f"query_id long, rank int, {id_col} long, score double"
    same = Window.partitionBy("vector").orderBy("id")
    rows = usable_vectors(df, id_col, vector_col).withColumn("copy", F.row_number().over(same)).filter(F.col("copy") <= k + 1).drop("copy").checkpoint()
    count = rows.count()
    sample = np.array([r.vector for r in rows.orderBy(F.xxhash64("id")).limit(sample_rows).collect()], float)
    if not count:
        return spark.createDataFrame([], result)
    sample = unit(sample)
    centres = fit_centroids(sample, max(1, round(count**0.5 / 2)), seed=seed)
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(sample.shape[1],) * 2))[0]
    shared = spark.sparkContext.broadcast((centres, rotation))
    dims = sample.shape[1]

    def assign(batches):
        for batch in batches:
            nearest = (unit(matrix(batch["vector"], dims)) @ shared.value[0].T).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([batch["id"], batch["vector"], pa.array(nearest, pa.int32())], ["id", "vector", "list"])

    listed = rows.mapInArrow(assign, "id long, vector array<double>, list int").checkpoint()
    sizes = np.zeros(len(centres), np.int64)
    for place, size in listed.groupBy("list").count().collect():
        sizes[place] = size
    blocks = -(-sizes // block)

    probes = -(-len(sizes) * probe_share // 1)

    def probe(batches):
        for batch in batches:
            order = np.argsort(-unit(matrix(batch["vector"], dims)) @ shared.value[0].T, axis=1)
            needed = np.maximum(probes, (np.cumsum(sizes[order], axis=1) < least_candidates).sum(axis=1) + 1)
            row, place = np.nonzero(np.arange(len(sizes)) < needed[:, None])
            lists = order[row, place]
            copies = blocks[lists]
            row, lists = np.repeat(row, copies), np.repeat(lists, copies)
            part = np.arange(len(row)) - np.repeat(np.cumsum(copies) - copies, copies)
            for a in range(0, len(row), 20_000):
                at = pa.array(row[a:a + 20_000])
                yield pa.RecordBatch.from_arrays([batch["id"].take(at), batch["vector"].take(at), pa.array(lists[a:a + 20_000], pa.int32()),
                                                  pa.array(part[a:a + 20_000], pa.int32())], ["id", "vector", "list", "block"])

    asked = usable_vectors(queries, id_col, vector_col).mapInArrow(probe, "id long, vector array<double>, list int, block int")
    large = {int(p): int(blocks[p]) for p in np.flatnonzero(blocks > 1)}
    spread = F.lit(1)
    if large:
        spread = F.coalesce(F.create_map(*[F.lit(x) for kv in large.items() for x in kv])[F.col("list")], F.lit(1))
    stored = listed.withColumn("block", F.pmod(F.xxhash64("id"), spread).cast("int"))
    both = (stored.withColumn("query", F.lit(False)).unionByName(asked.withColumn("query", F.lit(True)))
            .repartition("list", "block").sortWithinPartitions("list", "block", "query", "id"))

    def scan(batches):
        key, waiting, ready = None, [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            lists, parts, asks = (batch[c].to_numpy(zero_copy_only=False) for c in ("list", "block", "query"))
            cuts = np.flatnonzero((np.diff(lists) != 0) | (np.diff(parts) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
                if key != (lists[a], parts[a]):
                    key, waiting, ready = (lists[a], parts[a]), [], None
                run = batch["id"].slice(a, b - a).to_numpy(), matrix(batch["vector"].slice(a, b - a), dims)
                if not asks[a]:
                    waiting.append(run)
                elif waiting:
                    ready = ready or ListScan(*map(np.concatenate, zip(*waiting)), shared.value[1])
                    for c in range(0, b - a, 512):
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in ready.nearest(run[0][c:c + 512], run[1][c:c + 512], k)], ["query_id", "found", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "found")
    return (both.mapInArrow(scan, "query_id long, found long, score double").withColumn("rank", F.row_number().over(best))
            .filter(F.col("rank") <= k).select("query_id", F.col("rank").cast("int"), F.col("found").alias(id_col), "score"))
