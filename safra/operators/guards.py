"""Preconditions that fail a job from inside its plan.

A guard does not run an extra action on the driver: it adds a branch to the
plan that raises when the job executes and the condition does not hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def require_rows(df: DataFrame, message: str, at_least: int = 1, of: DataFrame | None = None) -> DataFrame:
    """`df` unchanged, but executing it fails when `of`, or `df` itself, has fewer than `at_least` rows.

    Guard the last step of a job: a filter or join behind the guard could remove it.
    """
    n = (df if of is None else of).agg(F.count(F.lit(1)).alias("_n"))
    failing = F.when(F.col("_n") < at_least, F.raise_error(F.lit(message)))
    guard = n.where(F.coalesce(failing.cast("boolean"), F.lit(False)))
    empty = guard.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema.fields])
    return df.unionByName(empty)
