"""Versions of a warehouse, of which readers see one whole or not at all.

A version is a folder with the four star tables and the reports of its load. It is
written under a new name and becomes the current one by a single row appended to the
table of published versions, which holds nothing else. A load that stops before that
leaves a folder that nobody reads, and earlier versions stay as they were.

One load publishes at a time. A reader asks once for the current folder and reads all
tables from it: a version published meanwhile doesn't change what it sees.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PUBLISHED = "versao long, pasta string, publicada_em timestamp"


def new_folder(warehouse: str) -> str:
    """Where to write the next version before it is published."""
    return f"{warehouse.rstrip('/')}/versoes/{uuid.uuid4().hex}"


def published(spark: SparkSession, warehouse: str) -> DataFrame:
    """The published versions: versao (1, 2, …), pasta and publicada_em."""
    try:
        return spark.read.schema(PUBLISHED).parquet(f"{warehouse.rstrip('/')}/publicadas.parquet")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], PUBLISHED)


def publish(spark: SparkSession, warehouse: str, folder: str) -> int:
    """Make `folder`, complete by now, the current version; return its number."""
    last = published(spark, warehouse).agg(F.max("versao")).first()[0] or 0
    spark.range(1).select(F.lit(last + 1).cast("long").alias("versao"), F.lit(folder).alias("pasta"),
                          F.current_timestamp().alias("publicada_em")) \
        .coalesce(1).write.mode("append").parquet(f"{warehouse.rstrip('/')}/publicadas.parquet")
    return last + 1


def version_folder(spark: SparkSession, warehouse: str, version: int | None = None) -> str:
    """The folder of the current version, or of an earlier one by its number."""
    all_of = published(spark, warehouse)
    row = (all_of if version is None else all_of.where(F.col("versao") == version)).orderBy(F.desc("versao")).first()
    if row is None:
        raise ValueError(f"{warehouse} has no published version{'' if version is None else f' {version}'}")
    return row["pasta"]
