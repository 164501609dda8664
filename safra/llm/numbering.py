"""Gapless numbers within groups of any size, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered(df: DataFrame, group: str, key: list[str], buckets: int, name: str) -> DataFrame:
    """Add `name`: 0, 1, 2, ... within each value of `group`, which must not be null.

    Rows of a group are dealt to `buckets` buckets by a hash of `key` and numbered
    in each; the buckets' counts give where each starts. Rows that agree in
    `key` should agree in all columns, so that a repeated task numbers them alike.
    """
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*key), F.lit(buckets)))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(group, "_bucket").count() \
        .select(group, "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(group, "_bucket").orderBy(*key)
    return dealt.withColumn("_number", F.row_number().over(within) - 1) \
        .join(starts, [group, "_bucket"]) \
        .withColumn(name, (F.col("_start") + F.col("_number")).cast("long")) \
        .drop("_bucket", "_start", "_number")
