"""CSV export of the star and its read-back as staging text or inferred types."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from safra import schemas
from safra.plans.ingest import null_profile
from safra.sources import csv
from safra.sources.star import read_star
from safra.workspace import run_folder

def export_star(tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Write each table as headed CSV under `target`/<name>; count the data rows written.

    The rows are counted by an observation on the write itself, so no file
    is read back.
    """
    spark = next(iter(tables.values())).sparkSession
    counts = []
    for name, df in tables.items():
        seen = Observation(f"export_{name}")
        csv.write_csv(df.observe(seen, F.count(F.lit(1)).alias("linhas")), f"{target}/{name}")
        counts.append((name, int(seen.get["linhas"])))
    return spark.createDataFrame(counts, "tabela string, linhas bigint")


def export_star_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the star of `folder` and the null profile of its extracts as CSV."""
    star = read_star(spark, folder)
    tables = {**star.tables(), "null_profile": null_profile(spark, folder)}
    return export_star(tables, run_folder(spark, "export"))


def _exported_fact(spark: SparkSession, folder: str) -> str:
    path = f"{run_folder(spark, 'export')}/fato_producao"
    csv.write_csv(read_star(spark, folder).fato_producao, path)
    return path


def scan_csv_staging(spark: SparkSession, folder: str) -> DataFrame:
    """The fact exported as CSV, read back by position with every field as text."""
    return csv.read_csv_text(spark, _exported_fact(spark, folder), csv.FACT_COLUMNS)


INFERRED_FACT = T.StructType([
    T.StructField(f.name, T.LongType() if f.name.startswith("sk_") else
                  T.BooleanType() if f.name == "flag_area_inconsistente" else T.DoubleType())
    for f in schemas.FATO_PRODUCAO.fields])


def scan_csv_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """The fact exported as CSV, read back with inferred types (keys as bigint)."""
    df = csv.read_csv_inferred(spark, _exported_fact(spark, folder))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in INFERRED_FACT])


# --------------------------------------------------------- checking SQL

EXPORT_STAR_CSV_SQL = """
SELECT 'dim_municipio' AS tabela, COUNT(*) AS linhas FROM dim_municipio
UNION ALL SELECT 'dim_produto', COUNT(*) FROM dim_produto
UNION ALL SELECT 'dim_tempo', COUNT(*) FROM dim_tempo
UNION ALL SELECT 'fato_producao', COUNT(*) FROM fato_producao
UNION ALL SELECT 'null_profile', 10
"""

_TEXT = ", ".join(
    f"CASE WHEN {c} THEN 'True' WHEN NOT {c} THEN 'False' END AS {c}"
    if c == "flag_area_inconsistente" else f"CAST({c} AS VARCHAR) AS {c}"
    for c in csv.FACT_COLUMNS)

SCAN_CSV_STAGING_SQL = f"SELECT {_TEXT} FROM fato_producao"

SCAN_CSV_INFERRED_SQL = "SELECT " + ", ".join(
    f"CAST({f.name} AS {'BIGINT' if isinstance(f.dataType, T.LongType) else 'BOOLEAN' if isinstance(f.dataType, T.BooleanType) else 'DOUBLE'}) AS {f.name}"
    for f in INFERRED_FACT) + " FROM fato_producao"
