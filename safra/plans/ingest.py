"""Ingestion: downloaded JSON extracts -> validated star schema.

The job reads the extract table (or a folder of ``*.json`` files), sets
aside unusable files, resolves each usable file's records by its own header,
cleans and deduplicates them, pivots them into one row per municipality,
crop and year, and builds the three dimensions and the fact. It fails before
writing anything when a fact row lacks a surrogate key. A rerun on the same
input gives the same rows and keys.

Scale: records are parsed per file (a file holds at most 50,000 records),
hash-partitioned once by place code, and the clean records and the wide
table are checkpointed in the shared folder: every later step (profile,
dimensions, fact, audit) reads the checkpoint instead of re-parsing JSON,
and a lost executor does not send the job back to the raw files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safra import lookups
from safra.operators import cleaning, modeling, quality
from safra.operators.star import full_view
from safra.sources import extracts, versions
from safra.sources.star import Star, read_star, read_table, write_star
from safra.workspace import pin, run_folder, stored

INGEST_COLUMNS = ("cod_municipio", "municipio", "uf", "regiao", "produto", "ano",
                  *lookups.MEASURES, "perda_area_ha", "flag_area_inconsistente")


@dataclass(frozen=True)
class Ingested:
    """Outputs of one ingestion run, published as a version of the warehouse `folder`."""

    folder: str
    star: Star
    quarantine: DataFrame
    null_profile: DataFrame
    audit: DataFrame


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return extracts.dealt_out(read_table(spark, folder, "extract_files"))


def _audit(files_checked: DataFrame, clean: DataFrame, wide: DataFrame,
           fact: DataFrame) -> DataFrame:
    """(stage, metric, value) counts of every ingestion stage."""
    ok = files_checked.where(F.col("status") == extracts.OK)
    per_file = ok.select(F.lit("read").alias("stage"), F.col("file_name").alias("metric"),
                         F.col("records").alias("value"))
    total = ok.agg(F.coalesce(F.sum("records"), F.lit(0)).cast("long").alias("value"))
    c = clean.agg(F.count(F.lit(1)).alias("after"),
                  F.countDistinct("campo").alias("variables"),
                  F.countDistinct("produto").alias("crops"),
                  F.count_if(F.col("uf").isNull()).alias("unknown_state"))
    w = wide.agg(F.count(F.lit(1)).alias("value"))
    f = fact.agg(F.count(F.lit(1)).alias("value"))
    rows = [
        per_file,
        total.select(F.lit("read").alias("stage"), F.lit("total").alias("metric"), "value"),
        total.select(F.lit("clean").alias("stage"), F.lit("before").alias("metric"), "value"),
        c.select(F.lit("clean").alias("stage"), F.lit("after").alias("metric"),
                 F.col("after").alias("value")),
        c.select(F.lit("clean").alias("stage"), F.lit("variables").alias("metric"),
                 F.col("variables").alias("value")),
        c.select(F.lit("clean").alias("stage"), F.lit("crops").alias("metric"),
                 F.col("crops").alias("value")),
        c.select(F.lit("pivot").alias("stage"), F.lit("unknown_state").alias("metric"),
                 F.col("unknown_state").alias("value")),
        w.select(F.lit("pivot").alias("stage"), F.lit("rows").alias("metric"), "value"),
        f.select(F.lit("fact").alias("stage"), F.lit("rows").alias("metric"), "value"),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    # before - after, as the sum of the two one-row counts with opposite signs.
    dropped = total.select("value").unionByName(c.select((-F.col("after")).alias("value"))) \
        .agg(F.sum("value").alias("value"))
    out = out.unionByName(dropped.select(F.lit("clean").alias("stage"),
                                         F.lit("dropped").alias("metric"), "value"))
    return out.select("stage", "metric", F.col("value").cast("long"))


def ingest(files: DataFrame, target: str) -> Ingested:
    """Run the whole ingestion over `files` and publish the next version of the warehouse `target`.

    A version holds quarantine (unusable files and their status), the four star
    tables, null_profile and ingest_audit. Readers see it when all are written.
    """
    # Each body is parsed once; file checks and records read their own columns of the result.
    rows = stored(extracts.extract_rows(files), "parsed-extracts")
    checked = extracts.file_checks(rows)
    records = extracts.records_of(rows)
    if checked.where(F.col("status") == extracts.OK).isEmpty():
        _fail("no usable extract file")
    clean = stored(cleaning.clean_records(records), "clean-records")
    if clean.isEmpty():
        _fail("no record left after cleaning")
    wide = stored(modeling.wide_measures(clean, guard=False), "wide-measures")
    if wide.isEmpty():
        _fail("the pivot produced no rows: no place with a known state and value")
    dim_m = modeling.dim_municipality(wide)
    dim_p = pin(modeling.dim_product(wide))
    dim_t = modeling.dim_time(wide)
    fact = stored(modeling.build_fact(wide, dim_m, dim_p, dim_t), "fact")
    modeling.require_keys(fact)

    version = versions.new_folder(target)
    checked.where(F.col("status") != extracts.OK).write.parquet(f"{version}/quarantine.parquet")
    write_star(Star(fact, dim_m, dim_p, dim_t), version)
    quality.null_profile(wide).write.parquet(f"{version}/null_profile.parquet")
    _audit(checked, clean, wide, fact).write.parquet(f"{version}/ingest_audit.parquet")
    spark = files.sparkSession
    versions.publish(spark, target, version)
    return Ingested(target, read_star(spark, version),
                    spark.read.parquet(f"{version}/quarantine.parquet"),
                    spark.read.parquet(f"{version}/null_profile.parquet"),
                    spark.read.parquet(f"{version}/ingest_audit.parquet"))


def _fail(message: str):
    raise ValueError(message)


def star_rows(star: Star) -> DataFrame:
    """One row per fact row with its municipality's code, name, state and region."""
    v = full_view(star)
    return v.select(*[F.col(c).cast("int").alias(c) if c == "ano" else F.col(c)
                      for c in INGEST_COLUMNS])


# ----------------------------------------------------------------- entries
# Each takes the folder holding extract_files.parquet.

def ingest_extracts_to_star(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ingestion into a fresh folder under the shared root; return the star rows."""
    result = ingest(_files(spark, folder), run_folder(spark, "ingest"))
    return star_rows(result.star)


def extract_file_check(spark: SparkSession, folder: str) -> DataFrame:
    return extracts.check_files(_files(spark, folder))


def resolve_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    return extracts.resolve_records(_files(spark, folder))


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_records(extracts.resolve_records(_files(spark, folder)))


def clean_long_records(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder)


def conflicting_records(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.conflicting_records(extracts.resolve_records(_files(spark, folder)))


def revision_history(spark: SparkSession, folder: str) -> DataFrame:
    files = _files(spark, folder)
    return cleaning.revision_history(extracts.resolve_records(files), read_table(spark, folder, "extract_files"))


def marker_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.marker_frequency(extracts.resolve_records(_files(spark, folder)))


def unknown_state_codes(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.unknown_state_codes(_clean(spark, folder))


def _wide(spark: SparkSession, folder: str) -> DataFrame:
    # The pivot and the naming rule read other columns each: without the stored records, every body is parsed twice.
    return modeling.wide_measures(stored(_clean(spark, folder), "clean-records"))


def wide_measures(spark: SparkSession, folder: str) -> DataFrame:
    return _wide(spark, folder)


def dim_municipality(spark: SparkSession, folder: str) -> DataFrame:
    return modeling.dim_municipality(pin(_wide(spark, folder)))


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return modeling.dim_product(pin(_wide(spark, folder)))


def dim_time(spark: SparkSession, folder: str) -> DataFrame:
    return modeling.dim_time(pin(_wide(spark, folder)))


def build_fact(spark: SparkSession, folder: str) -> DataFrame:
    wide = pin(_wide(spark, folder))
    return modeling.build_fact(wide, modeling.dim_municipality(wide), modeling.dim_product(wide),
                               modeling.dim_time(wide))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_profile(_wide(spark, folder))


def ingest_audit(spark: SparkSession, folder: str) -> DataFrame:
    rows = stored(extracts.extract_rows(_files(spark, folder)), "parsed-extracts")
    clean = pin(cleaning.clean_records(extracts.records_of(rows)))
    wide = pin(modeling.wide_measures(clean))
    fact = modeling.build_fact(wide, modeling.dim_municipality(wide), modeling.dim_product(wide),
                               modeling.dim_time(wide))
    return _audit(extracts.file_checks(rows), clean, wide, fact)
