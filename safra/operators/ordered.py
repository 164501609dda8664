"""Ordered computations over groups that may be very large.

A window with an ORDER BY and no PARTITION BY, or one partitioned by a hot
key (one crop can hold a third of the rows), runs in a single task. These
helpers compute the same results in parallel: the rows are range-partitioned
on (group, order), each range computes its local running values, and a small
table of per-range totals gives every range the offset of the ranges before
it. The range-partitioned rows are checkpointed to the shared folder so the
partition ids the offsets refer to are fixed and survive a lost executor.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from safra.workspace import pin

_PART = "_range_part"


def _join_on_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on `keys` with NULL equal to NULL; keeps the left key columns."""
    renamed = right.select(*[F.col(c).alias(f"_k_{c}") if c in keys else F.col(c)
                             for c in right.columns])
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in keys])
    return left.join(renamed, cond, "inner").drop(*[f"_k_{c}" for c in keys])


def running_total(df: DataFrame, group_cols: list[str], order: list[Column], value: Column,
                  out: str, partitions: int | None = None) -> DataFrame:
    """Add `out` = running sum of `value` within each group, in `order`.

    `order` must be a total order within a group (add a tie-breaker), so the
    running sum of each row is well defined. The frame is ROWS from the first
    row to the current one. `value` NULLs count as 0.
    """
    return running_totals(df, group_cols, order, {out: value}, partitions)


def running_totals(df: DataFrame, group_cols: list[str], order: list[Column], values: dict[str, Column],
                   partitions: int | None = None) -> DataFrame:
    """running_total of several values at once; `values` maps each new column to what it sums."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = df.select("*", *[F.coalesce(v, F.lit(0)).alias(f"_value_{out}") for out, v in values.items()])
    ranged = pin(tagged.repartitionByRange(n, *[F.col(g) for g in group_cols], *order)
                 .withColumn(_PART, F.spark_partition_id()))

    totals = ranged.groupBy(*group_cols, _PART).agg(*[F.sum(f"_value_{out}").alias(f"_total_{out}") for out in values])
    before = Window.partitionBy(*group_cols).orderBy(_PART) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group_cols, _PART, *[
        F.coalesce(F.sum(f"_total_{out}").over(before), F.lit(0)).alias(f"_offset_{out}") for out in values])

    local = Window.partitionBy(*group_cols, _PART).orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_local = ranged.select("*", *[F.sum(f"_value_{out}").over(local).alias(f"_local_{out}") for out in values])

    joined = _join_on_keys(with_local, offsets, [*group_cols, _PART])
    return joined.select(*df.columns, *[(F.col(f"_offset_{out}") + F.col(f"_local_{out}")).alias(out) for out in values])


def dense_index(df: DataFrame, order: list[Column], out: str,
                group_cols: list[str] | None = None) -> DataFrame:
    """Add `out` = 1..n in `order` (within groups if given), with no gaps.

    `order` must be a total order: rows that compare equal would get an
    arbitrary relative numbering.
    """
    numbered = running_total(df, group_cols or [], order, F.lit(1), out)
    return numbered.withColumn(out, F.col(out).cast("long"))


def rank_desc(df: DataFrame, group_cols: list[str], value: str, out: str) -> DataFrame:
    """Add `out` = 1 + rows of the group with a strictly larger `value`.

    Equal values share a position and the next one is skipped; NULL ranks
    after every value, sharing the last position. Ranks are computed on the
    distinct values of each group (a hot value collapses to one row) and
    joined back.
    """
    counts = df.groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("_n"))
    order = [F.col(value).desc_nulls_last()]
    cum = running_total(counts, group_cols, order, F.col("_n"), "_cum")
    ranks = cum.select(*group_cols, value, (F.col("_cum") - F.col("_n") + 1)
                       .cast("int").alias(out))
    return _join_on_keys(df, ranks, [*group_cols, value])


def agreed(one: DataFrame, other: DataFrame, message: str) -> DataFrame:
    """The rows of `one`, all different; executing it fails unless `other` has exactly the same ones."""
    sides = one.withColumn("_one", F.lit(1)).unionByName(other.withColumn("_one", F.lit(0)))
    counted = sides.groupBy(*one.columns).agg(F.count(F.lit(1)).alias("_n"), F.sum("_one").alias("_one"))
    same = (F.col("_n") == 2) & (F.col("_one") == 1)
    return counted.where(F.when(same, F.lit(True)).otherwise(F.raise_error(F.lit(message)).cast("boolean"))) \
        .select(*one.columns)
