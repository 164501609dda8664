"""The end-to-end job: raw extracts -> star -> the largest soy producers.

This exercises every layer once: file validation, header resolution,
cleaning with NULL-preserving parsing, first-row deduplication, the pivot,
dense surrogate keys, the star join and the ratio-of-sums yield.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from safra import lookups
from safra.operators.analytics import top_municipalities
from safra.plans.ingest import ingest
from safra.sources.extracts import dealt_out
from safra.sources.star import read_table
from safra.workspace import run_folder


def top_producers_from_extracts(spark: SparkSession, folder: str,
                                produto: str = lookups.DEFAULT_CROP, k: int = 10) -> DataFrame:
    """Ingest `folder`/extract_files into a fresh star and rank its top producers."""
    result = ingest(dealt_out(read_table(spark, folder, "extract_files")), run_folder(spark, "flagship"))
    return top_municipalities(result.star, produto, k)
