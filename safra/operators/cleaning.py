"""Typing, normalisation and first-row deduplication of long records.

Order matters and follows the ingestion rules: trim, parse the value, map
the variable label to a measure column (dropping other variables), type the
code and year, derive state and name, drop rows without a key, then keep
the first row of each (code, year, crop, measure) in (file, position) order,
even when its value is unknown.

Scale: the records are hash-partitioned once by ``cod_local``. A place has a
bounded number of records (crops x years x variables), so this key cannot
be hot, and every later step keyed by the place (dedupe, pivot, naming)
reuses that partitioning without another exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from safra import lookups
from safra.functions import (
    parse_decimal,
    parse_whole_number,
    state_of_code,
    strip_state_suffix,
    trim_unicode,
)

KEY = ("cod_local", "ano", "produto", "campo")
CLEAN_COLUMNS = ("cod_local", "ano", "produto", "campo", "municipio", "uf", "valor",
                 "source_file", "pos")


def campo_of(variavel, variables: dict[str, str] = lookups.VARIABLES):
    """Measure column of a trimmed variable label by case-sensitive prefix, else NULL."""
    expr = None
    for label, column in variables.items():
        test = variavel.startswith(label)
        expr = F.when(test, F.lit(column)) if expr is None else expr.when(test, F.lit(column))
    return expr


def typed_records(long: DataFrame, variables: dict[str, str] = lookups.VARIABLES,
                  markers=lookups.NULL_MARKERS) -> DataFrame:
    """Typed long rows before deduplication (the rows the first-row rule chooses from)."""
    trimmed = long.select(*[trim_unicode(F.col(c)).alias(c) for c in
                            ("cod_local", "local", "variavel", "ano", "produto", "V")],
                          "source_file", "pos")
    code = parse_whole_number(F.col("cod_local"), "long")
    typed = trimmed.select(
        code.alias("cod_local"),
        parse_whole_number(F.col("ano"), "int").alias("ano"),
        "produto",
        campo_of(F.col("variavel"), variables).alias("campo"),
        strip_state_suffix(F.col("local")).alias("municipio"),
        parse_decimal(F.col("V"), markers).alias("valor"),
        "source_file", "pos")
    typed = typed.withColumn("uf", state_of_code(F.col("cod_local")))
    return typed.where(F.col("campo").isNotNull() & F.col("cod_local").isNotNull()
                       & F.col("ano").isNotNull() & F.col("produto").isNotNull()) \
        .select("cod_local", "ano", "produto", "campo", "municipio", "uf", "valor",
                "source_file", "pos")


def by_place(df: DataFrame) -> DataFrame:
    """Hash-partition records by place code, the key of every later step."""
    return df.repartition("cod_local")


def first_rows(typed: DataFrame) -> DataFrame:
    """The first row, in (source_file, pos) order, of each (cod_local, ano, produto, campo)."""
    w = Window.partitionBy(*KEY).orderBy("source_file", "pos")
    return typed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1) \
        .select(*CLEAN_COLUMNS)


def clean_records(long: DataFrame, variables: dict[str, str] = lookups.VARIABLES,
                  markers=lookups.NULL_MARKERS) -> DataFrame:
    """Typed, normalised and deduplicated long records, partitioned by place."""
    return first_rows(by_place(typed_records(long, variables, markers)))


def conflicting_records(long: DataFrame) -> DataFrame:
    """Keys reported more than once: rows, distinct values (NULL is one) and the kept value."""
    typed = by_place(typed_records(long))
    first = F.min(F.struct("source_file", "pos", "valor"))
    g = typed.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("registros"),
        (F.countDistinct("valor") + F.max(F.col("valor").isNull().cast("int"))).alias("valores"),
        first.alias("_first")).where(F.col("registros") >= 2)
    return g.select("cod_local", "ano", "produto", "campo", "registros",
                    F.col("valores").cast("long"), F.col("_first.valor").alias("valor_mantido"),
                    F.col("_first.source_file").alias("arquivo_mantido"))


def marker_frequency(long: DataFrame, markers=lookups.REPORTED_MARKERS) -> DataFrame:
    """Text markers in place of numbers, per trimmed variable label, before cleaning."""
    v = F.coalesce(trim_unicode(F.col("V")), F.lit(""))
    m = long.select(trim_unicode(F.col("variavel")).alias("variavel"), v.alias("marcador")) \
        .where(F.col("marcador").isin(*markers))
    return m.groupBy("variavel", "marcador").agg(F.count(F.lit(1)).alias("registros"))


def unknown_state_codes(clean: DataFrame) -> DataFrame:
    """Place codes whose state prefix is unknown, with their rows and files."""
    return clean.where(F.col("uf").isNull()).groupBy("cod_local").agg(
        F.count(F.lit(1)).alias("registros"),
        F.countDistinct("source_file").alias("arquivos"))


def revision_history(long: DataFrame, files: DataFrame) -> DataFrame:
    """Every value a key was published with, and from when to when it was current.

    `files` gives each source_file's file_id, file_name and fetched_at, by which files
    are ordered. Within a file the key's first row counts. A file opens a version
    only if its value differs from the current one (NULL equals NULL); valido_ate is
    the next version's valido_de, NULL for the current one.
    """
    # One exchange by place serves the files' first rows and the order of files.
    typed = typed_records(long).join(
        files.select(F.col("file_name").alias("source_file"), "fetched_at", "file_id"), "source_file")
    per_file = by_place(typed).groupBy(*KEY, "fetched_at", "source_file", "file_id") \
        .agg(F.min_by("valor", "pos").alias("valor"))
    in_time = Window.partitionBy(*KEY).orderBy("fetched_at", "source_file", "file_id")
    opens = F.row_number().over(in_time).eqNullSafe(1) | ~F.col("valor").eqNullSafe(F.lag("valor").over(in_time))
    versions = per_file.withColumn("_opens", opens).where("_opens")
    return versions.select(
        *KEY, F.row_number().over(in_time).alias("versao"), "valor", F.col("fetched_at").alias("valido_de"),
        F.lead("fetched_at").over(in_time).alias("valido_ate"), F.col("source_file").alias("arquivo"))
