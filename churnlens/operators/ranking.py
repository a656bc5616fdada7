"""Running totals in a global order without sorting a group in one task.

``running_totals`` adds, for each row, the sum of a value over the rows
before it in ``order`` within its ``groups``.  The rows are range-partitioned
on (groups, order), which spreads even a single huge group over many tasks;
each task's totals per group are summed into offsets over the small
(partition, group) table; and the in-partition running sum is added to the
offset.  The range-partitioned frame is checkpointed to the shared
checkpoint folder so that partition ids are fixed for both uses and survive
the loss of an executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.session import checkpoint_root


def running_totals(df: DataFrame, groups: list[str], order: list[Column], values: dict[str, Column],
                   partitions: int | None = None, totals: bool = False) -> DataFrame:
    """Add ``<name>_before`` = sum of ``values[name]`` over preceding rows.

    ``totals`` also adds ``<name>_total``, the sum over the whole group.

    Rows with equal order keys keep a deterministic but unspecified relative
    order; callers that need a strict order pass keys that make it total.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    vals = [v.alias(f"_v_{k}") for k, v in values.items()]
    ranged = (df.select("*", *vals).repartitionByRange(n, *[F.col(g) for g in groups], *order)
              .withColumn("_pid", F.spark_partition_id()))
    ranged = ranged.checkpoint(eager=True)
    per_part = ranged.groupBy("_pid", *groups).agg(*[F.sum(f"_v_{k}").alias(f"_t_{k}") for k in values])
    w_off = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_pid", *groups, *[F.coalesce(F.sum(f"_t_{k}").over(w_off), F.lit(0)).alias(f"_o_{k}")
                                                  for k in values],
                              *[F.sum(f"_t_{k}").over(Window.partitionBy(*groups)).alias(f"{k}_total")
                                for k in values if totals])
    w_in = Window.partitionBy("_pid", *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    out = ranged.join(offsets, ["_pid", *groups])
    for k in values:
        out = out.withColumn(f"{k}_before", F.col(f"_o_{k}") + F.coalesce(F.sum(f"_v_{k}").over(w_in), F.lit(0)))
    return out.drop("_pid", *[f"_v_{k}" for k in values], *[f"_o_{k}" for k in values])


def exact_quantiles(df: DataFrame, groups: list[str], value: str, qs: list[float],
                    names: list[str] | None = None) -> DataFrame:
    """Exact quantiles per group by linear interpolation at position q*(n-1).

    Equal values are counted first, and only distinct values are ranked, by
    range-partitioned running counts.  So neither a group nor a value that
    holds most rows lands in one task.  Returns one row per group with one
    column per quantile; without groups always one row.
    """
    names = names or [f"q{i}" for i in range(len(qs))]
    counts = (df.select(*groups, F.col(value).cast("double").alias("_x")).filter("_x IS NOT NULL")
              .groupBy(*groups, "_x").agg(F.count("*").alias("_n")))
    ranked = running_totals(counts, groups, [F.col("_x")], {"_r": F.col("_n")}, totals=True)
    first = F.col("_r_before")

    def value_at(i: Column) -> Column:
        return F.max(F.when((first <= i) & (i < first + F.col("_n")), F.col("_x")))

    picks = []
    for i, q in enumerate(qs):
        pos = F.lit(q) * (F.col("_r_total") - 1)
        picks += [value_at(F.floor(pos)).alias(f"_lo{i}"), value_at(F.ceil(pos)).alias(f"_hi{i}"),
                  F.max(pos - F.floor(pos)).alias(f"_f{i}")]
    return ranked.groupBy(*groups).agg(*picks).select(
        *groups, *[(F.col(f"_lo{i}") + F.col(f"_f{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(n)
                   for i, n in enumerate(names)])
