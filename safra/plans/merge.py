"""Corrections of an existing star: newly downloaded files, and municipalities stored twice.

Both jobs publish a new version of a warehouse and leave the star they were given as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safra.operators import cleaning, merging, modeling
from safra.sources import extracts, versions
from safra.sources.star import Star, read_star, read_table, write_star
from safra.workspace import run_folder, stored


def merge_files(files: DataFrame, star: Star, warehouse: str) -> Star:
    """Bring the figures of `files` (in the extract layout) into `star`; publish the result.

    Unusable files are listed in the version's quarantine. Files without a usable
    figure leave the star's rows as they are.
    """
    rows = stored(extracts.extract_rows(files), "parsed-extracts")
    clean = stored(cleaning.clean_records(extracts.records_of(rows)), "clean-records")
    wide = stored(modeling.wide_measures(clean, guard=False), "wide-measures")
    merged = merging.merge_wide(star, wide)

    spark = files.sparkSession
    version = versions.new_folder(warehouse)
    extracts.file_checks(rows).where(F.col("status") != extracts.OK).write.parquet(f"{version}/quarantine.parquet")
    write_star(merged, version)
    versions.publish(spark, warehouse, version)
    return read_star(spark, version)


def consolidate_star_in(star: Star, warehouse: str) -> tuple[Star, DataFrame]:
    """Publish `star` with one row per municipality code; return it and the rejected fact rows."""
    spark = star.fato_producao.sparkSession
    version = versions.new_folder(warehouse)
    consolidated, rejected = merging.consolidate(star)
    write_star(consolidated, version)
    rejected.write.parquet(f"{version}/rejeitados.parquet")
    versions.publish(spark, warehouse, version)
    return read_star(spark, version), spark.read.parquet(f"{version}/rejeitados.parquet")


def merge_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """The fact of `folder`'s star with the figures of its newly downloaded JSON files."""
    files = read_table(spark, folder, "download_files").where(F.col("file_name").endswith(".json")) \
        .select(F.col("download_id").alias("file_id"), "file_name", F.col("modified_at").alias("fetched_at"), "body")
    return merge_files(files.hint("rebalance"), read_star(spark, folder), run_folder(spark, "merge")).fato_producao


def consolidate_star(spark: SparkSession, folder: str) -> DataFrame:
    """The fact of `folder`'s star with one row for each municipality code, crop and year."""
    return consolidate_star_in(read_star(spark, folder), run_folder(spark, "consolidate"))[0].fato_producao


_COLUMNS = """area_plantada_ha, area_colhida_ha, quantidade_t, valor_producao_mil_reais, perda_area_ha,
       flag_area_inconsistente"""

CONSOLIDATE_STAR_SQL = f"""
WITH places AS (SELECT sk_municipio, max(sk_municipio) OVER (PARTITION BY cod_municipio) AS stays FROM dim_municipio)
, moved AS (SELECT DISTINCT stays AS sk_municipio, sk_produto, sk_tempo, {_COLUMNS}
            FROM fato_producao JOIN places USING (sk_municipio)
            WHERE sk_produto IN (SELECT sk_produto FROM dim_produto) AND sk_tempo IN (SELECT sk_tempo FROM dim_tempo))
SELECT * FROM moved
QUALIFY count(*) OVER (PARTITION BY sk_municipio, sk_produto, sk_tempo) = 1
"""
