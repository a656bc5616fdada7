"""Exact, reproducible stratified train/validation split.

The split matches a largest-remainder stratified hold-out: with ``n`` rows,
``n_val = ceil(test_size * n)`` go to validation and class ``c`` keeps
``floor(n_c * n_train / n)`` training rows, the leftover training rows going
to the classes with the largest fractional parts (ties to the lower label).
Inside a class, rows are ordered by ``md5('<seed>:<key>:<occurrence>')``,
then key, then occurrence, and the first ``n_c - t_c`` are held out.

How it scales:

* Identical rows are aggregated first (map-side combine), so a key or row
  repeated a billion times costs one aggregate row.  Occurrence numbers are
  a running sum over each key's distinct rows, and rows are re-expanded from
  their counts; very large counts are expanded in chunks spread over tasks.
* The class order is never sorted as a whole.  Rows are counted per
  (class, hash prefix); a running sum over that small table locates the one
  prefix per class where the validation quota ends.  Only rows of that
  prefix are ranked, so no task sees more than about n / 16**P rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.operators.feature_table import usable_rows
from churnlens.spec import FeatureSpec

EXPAND_CHUNK = 1 << 20


class SplitError(ValueError):
    pass


@dataclass(frozen=True)
class SplitPlan:
    counts: dict[int, int]
    train_quota: dict[int, int]

    @property
    def validation_quota(self) -> dict[int, int]:
        return {c: self.counts[c] - self.train_quota[c] for c in self.counts}


def plan_quotas(counts: dict[int, int], test_size: float = 0.2) -> SplitPlan:
    """Per-class training quotas of the exact stratified split."""
    n = sum(counts.values())
    if n == 0:
        raise SplitError("no usable rows to split")
    for c, n_c in sorted(counts.items()):
        if n_c < 2:
            raise SplitError(f"class {c} has {n_c} row(s); at least 2 are needed")
    n_val = math.ceil(test_size * n)
    n_train = n - n_val
    classes = sorted(counts)
    if n_train < len(classes) or n_val < len(classes):
        raise SplitError(f"a side would hold fewer rows than the {len(classes)} classes")
    train = {c: counts[c] * n_train // n for c in classes}
    left = n_train - sum(train.values())
    # Fractional part of n_c * n_train / n, compared exactly as remainders.
    order = sorted(classes, key=lambda c: (-(counts[c] * n_train % n), c))
    for c in order[:left]:
        train[c] += 1
    return SplitPlan(counts=dict(counts), train_quota=train)


def with_occurrence(df: DataFrame, spec: FeatureSpec, key: str) -> DataFrame:
    """Number rows sharing a key from 1, ordered by their other columns.

    Returns the distinct rows with ``copies`` and the first occurrence number
    ``first_k`` of each, without holding all rows of a key in one task.
    """
    cols = spec.table_columns
    variants = df.groupBy(key, *cols).agg(F.count("*").alias("copies"))
    w = (Window.partitionBy(key)
         .orderBy(*[F.col(c).asc_nulls_first() for c in cols])
         .rowsBetween(Window.unboundedPreceding, -1))
    return variants.withColumn("first_k", F.coalesce(F.sum("copies").over(w), F.lit(0)) + 1)


def expand_occurrences(variants: DataFrame, key: str) -> DataFrame:
    """One row per occurrence ``k`` from the (copies, first_k) of each row."""
    last_k = F.col("first_k") + F.col("copies") - 1
    small = variants.filter(F.col("copies") <= EXPAND_CHUNK).withColumn(
        "k", F.explode(F.sequence(F.col("first_k"), last_k)))
    big = (variants.filter(F.col("copies") > EXPAND_CHUNK)
           .withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("copies") - 1) / EXPAND_CHUNK))))
           .repartition(key, "_chunk")
           .withColumn("k", F.explode(F.sequence(
               F.col("first_k") + F.col("_chunk") * EXPAND_CHUNK,
               F.least(last_k, F.col("first_k") + (F.col("_chunk") + 1) * EXPAND_CHUNK - 1))))
           .drop("_chunk"))
    return small.unionByName(big).drop("copies", "first_k").withColumn("k", F.col("k").cast("int"))


def _prefix_length(n: int) -> int:
    """Hex digits of the hash prefix: ~65k rows or fewer in a ranked prefix."""
    if n <= 65536:
        return 1
    return min(6, math.ceil(math.log(n / 65536.0, 16)))


def stratified_split(df: DataFrame, spec: FeatureSpec, key: str | None = None,
                     test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Usable rows with ``occurrence`` and ``side`` ('train' or 'validation').

    Output columns: key, the 14 table columns, occurrence, side.  The result
    is persisted because training, scoring and summaries all reuse it.
    """
    key = key or spec.key
    label = spec.label
    rows = usable_rows(df.select(key, *spec.table_columns), spec)
    expanded = expand_occurrences(with_occurrence(rows, spec, key), key)
    hashed = expanded.withColumn(
        "_h", F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string"), F.lit(":"), F.col("k").cast("string"))))
    hashed = hashed.persist(StorageLevel.MEMORY_AND_DISK)

    counts = {int(r[0]): int(r[1]) for r in hashed.groupBy(label).count().collect()}
    plan = plan_quotas(counts, test_size)
    n = sum(counts.values())
    p = _prefix_length(n)
    hashed = hashed.withColumn("_prefix", F.substring("_h", 1, p))

    # Locate, per class, the prefix where the validation quota runs out.
    buckets = hashed.groupBy(label, "_prefix").agg(F.count("*").alias("_cnt"))
    wb = Window.partitionBy(label).orderBy("_prefix").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_before", F.coalesce(F.sum("_cnt").over(wb), F.lit(0)))
    quota = plan.validation_quota
    quota_col = F.lit(None).cast("long")
    for c, q in quota.items():
        quota_col = F.when(F.col(label) == c, F.lit(q)).otherwise(quota_col)
    edges = (buckets.filter((F.col("_before") < quota_col) & (F.col("_before") + F.col("_cnt") >= quota_col))
             .select(label, "_prefix", "_before").collect())
    edge = {int(r[0]): (r[1], int(r[2])) for r in edges}

    is_edge = F.lit(False)
    before_edge = F.lit(False)
    for c in counts:
        if quota[c] == 0:
            continue
        b, _ = edge[c]
        is_edge = is_edge | ((F.col(label) == c) & (F.col("_prefix") == b))
        before_edge = before_edge | ((F.col(label) == c) & (F.col("_prefix") < b))

    plain = (hashed.filter(~is_edge)
             .withColumn("side", F.when(before_edge, "validation").otherwise("train")))
    wr = Window.partitionBy(label).orderBy("_h", key, "k")
    before_lit = F.lit(0)
    quota_lit = F.lit(0)
    for c in counts:
        if quota[c] == 0:
            continue
        before_lit = F.when(F.col(label) == c, F.lit(edge[c][1])).otherwise(before_lit)
        quota_lit = F.when(F.col(label) == c, F.lit(quota[c])).otherwise(quota_lit)
    ranked = (hashed.filter(is_edge)
              .withColumn("_r", F.row_number().over(wr))
              .withColumn("side", F.when(before_lit + F.col("_r") <= quota_lit, "validation").otherwise("train"))
              .drop("_r"))
    out = plain.unionByName(ranked).drop("_h", "_prefix").withColumnRenamed("k", "occurrence")
    return out.select(key, *spec.table_columns, "occurrence", "side")
