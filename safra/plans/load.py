"""Full-refresh load of the typed warehouse star from its all-text staging copy.

Every staged row is cast (see :mod:`safra.sources.staging`) and checked
against the warehouse rules. A dimension row is rejected when a NOT NULL
column is NULL, a text is wider than its column, or its surrogate key
occurs more than once among the rows that pass the other rules (all such
rows are rejected). A fact row is rejected when a surrogate key is NULL,
its key triple occurs more than once among the staged rows with complete
keys, or a key has no accepted dimension row. Rejected rows are written
aside with the rules they break; the accepted rows become a new version of
the four tables, dimensions before the fact, which replaces the earlier one
for readers at once and only when all of it is written.

Scale: duplicate keys are found with an aggregation (partial counts before
the shuffle) joined back on the key, and the foreign-key checks are semi
joins; a hot key is split by adaptive skew handling rather than gathered
into one window.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from safra import schemas
from safra.operators.analytics import annual_production, table_row_counts
from safra.sources import staging, versions
from safra.sources.star import Star, read_star, read_table, write_star
from safra.sources.star import define_star_tables as create_tables
from safra.workspace import pin, run_folder

DIMENSIONS = ("dim_municipio", "dim_produto", "dim_tempo")


@dataclass(frozen=True)
class Loaded:
    folder: str
    star: Star
    rejects: DataFrame
    row_counts: DataFrame
    annual_production: DataFrame


def _rules(table: str) -> list[tuple[str, Column]]:
    """(rule, broken-when) for the row-level rules of `table`."""
    rules = [(f"not_null:{c}", F.col(c).isNull()) for c in schemas.NOT_NULL[table]]
    rules += [(f"width:{c}", F.length(c) > n) for c, n in schemas.WIDTHS[table].items()]
    return rules


def _broken(rules: list[tuple[str, Column]]) -> Column:
    """Array of the names of the broken rules (empty when the row is accepted)."""
    flags = [F.when(cond, F.lit(name)) for name, cond in rules]
    return F.filter(F.array(*flags), lambda x: x.isNotNull()) if flags else F.array()


def _duplicates(rows: DataFrame, key: list[str], among: Column) -> DataFrame:
    """`rows` with `_dup`: its key occurs more than once among rows meeting `among`."""
    counts = rows.where(among).groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    dup = counts.where(F.col("_n") > 1).select(*key, F.lit(True).alias("_dup"))
    return rows.join(dup, key, "left").withColumn("_dup", F.coalesce("_dup", F.lit(False)))


def check_dimension(typed: DataFrame, table: str) -> DataFrame:
    """Typed dimension rows with `regras`: the rules each one breaks."""
    key = list(schemas.PRIMARY_KEYS[table])
    checked = typed.withColumn("regras", _broken(_rules(table)))
    checked = _duplicates(checked, key, F.size("regras") == 0)
    return checked.withColumn(
        "regras", F.when(F.col("_dup"), F.array_append("regras", F.lit("pk")))
        .otherwise(F.col("regras"))).drop("_dup")


def check_fact(typed: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Typed fact rows with `regras`: NULL keys, duplicate triples, missing dimension rows."""
    key = list(schemas.PRIMARY_KEYS["fato_producao"])
    checked = typed.withColumn("regras", _broken(_rules("fato_producao")))
    complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
    checked = _duplicates(checked, key, complete)
    checked = checked.withColumn(
        "regras", F.when(F.col("_dup"), F.array_append("regras", F.lit("pk")))
        .otherwise(F.col("regras"))).drop("_dup")
    for rule, col, dim in schemas.FOREIGN_KEYS:
        present = dims[dim].select(col).distinct().withColumn(f"_has_{col}", F.lit(True))
        checked = checked.join(present, col, "left").withColumn(
            "regras", F.when(F.col(f"_has_{col}").isNull() & F.col(col).isNotNull(),
                             F.array_append("regras", F.lit(rule))).otherwise(F.col("regras"))
        ).drop(f"_has_{col}")
    return checked


def _rejects(checked: DataFrame, table: str) -> DataFrame:
    """Rejected rows: table, first broken rule, all broken rules, staged text as JSON."""
    bad = checked.where(F.size("regras") > 0)
    return bad.select(F.lit(table).alias("tabela"), F.get(F.col("regras"), 0).alias("regra"),
                      "regras", F.col("_linha").alias("linha"))


def load_staging(staged: dict[str, DataFrame], target: str) -> Loaded:
    """Cast and check the staging tables and publish them as the next version of the warehouse `target`."""
    version = versions.new_folder(target)
    accepted: dict[str, DataFrame] = {}
    rejects = []
    for table in DIMENSIONS:
        typed = staging.cast_table(staged[table], table, keep_text=True)
        checked = pin(check_dimension(typed, table))
        accepted[table] = checked.where(F.size("regras") == 0).drop("regras", "_linha")
        rejects.append(_rejects(checked, table))
    typed = staging.cast_table(staged["fato_producao"], "fato_producao", keep_text=True)
    fact_checked = pin(check_fact(typed, accepted))
    accepted["fato_producao"] = fact_checked.where(F.size("regras") == 0).drop("regras", "_linha")
    rejects.append(_rejects(fact_checked, "fato_producao"))

    star = Star(accepted["fato_producao"], accepted["dim_municipio"], accepted["dim_produto"],
                accepted["dim_tempo"])
    write_star(star, version)
    reduce(lambda a, b: a.unionByName(b), rejects).write.parquet(f"{version}/rejeitados.parquet")
    spark = staged["fato_producao"].sparkSession
    loaded = read_star(spark, version)
    table_row_counts(loaded).write.parquet(f"{version}/table_row_counts.parquet")
    annual_production(loaded).write.parquet(f"{version}/annual_production.parquet")
    versions.publish(spark, target, version)
    return Loaded(target, loaded, spark.read.parquet(f"{version}/rejeitados.parquet"),
                  spark.read.parquet(f"{version}/table_row_counts.parquet"),
                  spark.read.parquet(f"{version}/annual_production.parquet"))


def staged_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, folder, f"stg_{t}") for t in schemas.STAR}


def load_staged_star(spark: SparkSession, folder: str) -> Star:
    """Load the staging tables of `folder` into a fresh star."""
    return load_staging(staged_tables(spark, folder), run_folder(spark, "load")).star


def load_star_from_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Load the staging tables of `folder` into a fresh star; return the accepted fact rows."""
    return load_staged_star(spark, folder).fato_producao


def define_star_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create the star tables, empty, in a fresh folder; list their columns beside those of `folder`."""
    created = create_tables(spark, run_folder(spark, "definition")).tables()
    rows = []
    for table, df in created.items():
        received = dict(read_table(spark, folder, table).dtypes)
        rows += [(table, i, c, kind, schemas.WIDTHS[table].get(c), c not in schemas.NOT_NULL[table], received.get(c))
                 for i, (c, kind) in enumerate(df.dtypes, 1)]
    return spark.createDataFrame(rows, "tabela string, posicao int, coluna string, tipo string, largura int, "
                                       "aceita_nulo boolean, tipo_recebido string")


def staging_cast_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Per staging column: non-empty values and those lost by the typed conversion."""
    staged = staged_tables(spark, folder)
    parts = [staging.cast_rejects(staged[t], t) for t in schemas.STAR]
    return reduce(lambda a, b: a.unionByName(b), parts)


# --------------------------------------------------------- checking SQL
# The same rules as SQL over the staging tables. Conversions are guarded by
# patterns, so a cast never accepts more than the load does.

_INT = r"\s*[+-]?[0-9]+\s*"
_DEC = r"\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*"


def _sql_cast(c: str, table: str) -> str:
    v = f"NULLIF({c}, '')"
    if c in staging.PASS_THROUGH:
        return c
    if c in staging.NULLABLE_TEXT:
        return v
    if c == "flag_area_inconsistente":
        return (f"CASE WHEN lower({v}) = 'true' THEN TRUE "
                f"WHEN lower({v}) = 'false' THEN FALSE END")
    if c == "data_referencia":
        return (f"CASE WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                f"THEN TRY_CAST({v} AS DATE) END")
    if c in ("ano", "decada"):
        return f"CASE WHEN regexp_full_match({v}, '{_INT}') THEN TRY_CAST(trim({v}) AS SMALLINT) END"
    if c.startswith("sk_") or c == "cod_municipio":
        return f"CASE WHEN regexp_full_match({v}, '{_INT}') THEN TRY_CAST(trim({v}) AS BIGINT) END"
    return (f"CASE WHEN regexp_full_match({v}, '{_DEC}') "
            f"THEN TRY_CAST(trim({v}) AS DECIMAL(18,2)) END")


def _typed_sql(table: str) -> str:
    cols = [f.name for f in schemas.STAR[table].fields]
    return f"SELECT {', '.join(f'{_sql_cast(c, table)} AS {c}' for c in cols)} FROM stg_{table}"


STAGING_CAST_REJECTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS tabela, '{c}' AS coluna, "
    f"COUNT(*) FILTER (WHERE {c} IS NOT NULL AND {c} <> '') AS valores, "
    f"COUNT(*) FILTER (WHERE {c} IS NOT NULL AND {c} <> '' AND ({_sql_cast(c, t)}) IS NULL) "
    f"AS rejeitados FROM stg_{t}"
    for t in schemas.STAR for c in staging.typed_columns(t))


def _accepted_dim_sql(table: str) -> str:
    key = schemas.PRIMARY_KEYS[table][0]
    rules = [f"{c} IS NOT NULL" for c in schemas.NOT_NULL[table]]
    rules += [f"({c} IS NULL OR length({c}) <= {n})" for c, n in schemas.WIDTHS[table].items()]
    return (f"ok_{table} AS (SELECT * FROM (SELECT *, COUNT(*) OVER (PARTITION BY {key}) AS n "
            f"FROM (SELECT * FROM typed_{table} WHERE {' AND '.join(rules)})) WHERE n = 1)")


LOAD_STAR_FROM_STAGING_SQL = (
    "WITH " + ", ".join(f"typed_{t} AS ({_typed_sql(t)})" for t in schemas.STAR) + ", "
    + ", ".join(_accepted_dim_sql(t) for t in DIMENSIONS) + """
, complete AS (SELECT * FROM typed_fato_producao
               WHERE sk_municipio IS NOT NULL AND sk_produto IS NOT NULL AND sk_tempo IS NOT NULL)
, single AS (SELECT * FROM (SELECT *, COUNT(*) OVER (PARTITION BY sk_municipio, sk_produto, sk_tempo)
                                 AS n FROM complete) WHERE n = 1)
SELECT sk_municipio, sk_produto, sk_tempo, area_plantada_ha, area_colhida_ha, quantidade_t,
       valor_producao_mil_reais, perda_area_ha, flag_area_inconsistente FROM single s
WHERE sk_municipio IN (SELECT sk_municipio FROM ok_dim_municipio)
  AND sk_produto IN (SELECT sk_produto FROM ok_dim_produto)
  AND sk_tempo IN (SELECT sk_tempo FROM ok_dim_tempo)
""")
