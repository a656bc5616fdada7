"""Reproducible shuffle of a table into shards.

Rows are numbered in the order of a key; a keyed Feistel network permutes the
numbers 0..n-1, and the permuted number gives the shard (remainder) and the slot
in it (quotient).  Shard sizes differ by one row at most, and the place of any row,
or the row at any place, follows from its number, the row count and the seed alone.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.text_arrays import U64, mix
from churnlens.operators.ranking import running_totals

ROUNDS = 6


class Permutation:
    """A pseudo-random order of the numbers 0 to ``size`` - 1.

    The network permutes the next larger power of four; a result outside the range
    is put through it again ("cycle walking") until it falls inside.
    """

    def __init__(self, size: int, seed: int = 0):
        self.size, self.seed = size, seed
        self.half = U64(max(1, -(-(max(size, 2) - 1).bit_length() // 2)))
        self.low = (U64(1) << self.half) - U64(1)

    def _walk(self, numbers: np.ndarray, backwards: bool) -> np.ndarray:
        out = np.array(numbers, dtype=U64)
        if len(out) and int(out.max()) >= self.size:
            raise ValueError(f"row numbers must lie below {self.size}")
        todo = np.arange(len(out))
        while len(todo):
            left, right = out[todo] >> self.half, out[todo] & self.low
            for k in reversed(range(ROUNDS)) if backwards else range(ROUNDS):
                key = self.seed * ROUNDS + k + 1
                if backwards:
                    left, right = right ^ (mix(left, key) & self.low), left
                else:
                    left, right = right, left ^ (mix(right, key) & self.low)
            out[todo] = left << self.half | right
            todo = todo[out[todo] >= U64(self.size)]
        return out.astype(np.int64)

    def places(self, numbers: np.ndarray) -> np.ndarray:
        return self._walk(numbers, backwards=False)

    def numbers(self, places: np.ndarray) -> np.ndarray:
        return self._walk(places, backwards=True)


def assign_shards(df: DataFrame, key: str, shards: int, seed: int = 0) -> DataFrame:
    """Add ``row_number`` (from 0, in the order of ``key``), ``shard`` and ``slot`` to every row.

    Null keys come first.  Rows that share a key are ordered by their other
    columns, so rows can only change places if they are equal throughout.  Pass
    narrow rows: the whole row is sorted by range, and written once to the
    checkpoint folder.  Existing columns of those three names are replaced.
    """
    df = df.drop("row_number", "shard", "slot")
    ties = F.xxhash64(*df.columns)
    numbered = (running_totals(df.withColumn("_all", F.lit(0)), ["_all"], [F.col(key).asc_nulls_first(), ties], {"row": F.lit(1)})
                .drop("_all").withColumnRenamed("row_before", "row_number"))
    size = df.count()

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(Permutation(size, seed).places(numbers.to_numpy()))

    return (numbered.withColumn("_place", place("row_number"))
            .withColumn("shard", F.pmod("_place", F.lit(shards)).cast("int"))
            .withColumn("slot", F.floor(F.col("_place") / shards)).drop("_place"))


def write_shards(placed: DataFrame, path: str, files: int) -> None:
    """Write rows that have a ``shard`` and ``slot`` as one folder per shard, in slot order, over ``files`` tasks."""
    (placed.repartitionByRange(files, "shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
