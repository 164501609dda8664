"""Data-quality reports over the wide table and the star schema.

Each report is one aggregation pass per table (all rules of a table are
counted together) followed by an unpivot into (table, rule, count) rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safra import schemas
from safra.operators.analytics import mark_orphans
from safra.operators.modeling import WIDE_COLUMNS
from safra.sources.star import Star
from safra.workspace import pin


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def null_profile(wide: DataFrame, columns: tuple[str, ...] = WIDE_COLUMNS) -> DataFrame:
    """% NULL per wide column, rounded to two decimals (ties to even)."""
    n = F.count(F.lit(1))
    agg = wide.agg(*[F.bround(F.count_if(F.col(c).isNull()).cast("double") * 100 / n, 2).alias(c)
                     for c in columns])
    return agg.unpivot([], list(columns), "coluna", "pct_nulos")


def inconsistent_count(fact: DataFrame) -> DataFrame:
    """Rows with harvested > planted, rows with an unknown area, and rows whose
    stored flag disagrees with that comparison (NULL against a value counts)."""
    cmp = F.col("area_colhida_ha") > F.col("area_plantada_ha")
    return fact.agg(
        F.count_if(cmp).alias("linhas_inconsistentes"),
        F.count_if(F.col("area_colhida_ha").isNull() | F.col("area_plantada_ha").isNull())
        .alias("linhas_indeterminadas"),
        F.count_if(~F.col("flag_area_inconsistente").eqNullSafe(cmp)).alias("flag_divergente"))


def fact_duplicate_keys(fact: DataFrame) -> DataFrame:
    """Fact keys stored more than once: rows and distinct versions (NULLs equal)."""
    key = list(schemas.PRIMARY_KEYS["fato_producao"])
    cols = [f.name for f in schemas.FATO_PRODUCAO.fields]
    versions = fact.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    g = versions.groupBy(*key).agg(F.sum("_n").alias("linhas"),
                                   F.count(F.lit(1)).alias("versoes"))
    return g.where(F.col("linhas") > 1).select(*key, F.col("linhas").cast("long"),
                                               F.col("versoes").cast("long"))


def renamed_municipalities(star: Star) -> DataFrame:
    """Codes with several names in the municipality dimension and what they duplicate."""
    dim = star.dim_municipio
    codes = dim.groupBy("cod_municipio").agg(
        F.sort_array(F.collect_set("municipio")).alias("nomes"),
        F.count(F.lit(1)).alias("n_sk")).where(F.size("nomes") >= 2)
    sks = dim.select("sk_municipio", "cod_municipio").join(codes.select("cod_municipio"),
                                                          "cod_municipio", "left_semi")
    # Only the fact rows of renamed codes: few, checkpointed for the two counts.
    rows = pin(star.fato_producao.select("sk_municipio", "sk_produto", "sk_tempo")
               .join(sks, "sk_municipio", "inner"))
    linhas = rows.groupBy("cod_municipio").agg(F.count(F.lit(1)).alias("linhas_fato"))
    dup = rows.groupBy("cod_municipio", "sk_produto", "sk_tempo") \
        .agg(F.countDistinct("sk_municipio").alias("_k")).where(F.col("_k") > 1) \
        .groupBy("cod_municipio").agg(F.count(F.lit(1)).alias("chaves_duplicadas"))
    out = codes.join(linhas, "cod_municipio", "left").join(dup, "cod_municipio", "left")
    return out.select(F.col("cod_municipio").cast("long"), "nomes", F.col("n_sk").cast("long"),
                      F.coalesce("linhas_fato", F.lit(0)).cast("long").alias("linhas_fato"),
                      F.coalesce("chaves_duplicadas", F.lit(0)).cast("long")
                      .alias("chaves_duplicadas"))


def shared_municipality_names(dim_m: DataFrame) -> DataFrame:
    """Names used in more than one state (exact text), with states and code count."""
    g = dim_m.groupBy("municipio").agg(F.sort_array(F.collect_set("uf")).alias("ufs"),
                                       F.countDistinct("cod_municipio").alias("n_codigos"))
    return g.where(F.size("ufs") >= 2).select("municipio", "ufs",
                                              F.col("n_codigos").cast("long"))


def constraint_violations(star: Star) -> DataFrame:
    """Violations of the warehouse rules per (tabela, regra), zeros included.

    'pk': rows whose key occurs in more than one row; 'fk_*': fact rows whose
    key has no dimension row; 'not_null:<col>': NULLs; 'width:<col>': longer texts.
    """
    parts = []
    for name, df in star.tables().items():
        key = list(schemas.PRIMARY_KEYS[name])
        pk = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1) \
            .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violacoes")) \
            .select(F.lit(name).alias("tabela"), F.lit("pk").alias("regra"), "violacoes")
        parts.append(pk)
        rules = {f"not_null:{c}": F.count_if(F.col(c).isNull())
                 for c in schemas.NOT_NULL[name]}
        rules.update({f"width:{c}": F.count_if(F.length(c) > n)
                      for c, n in schemas.WIDTHS[name].items()})
        source = df
        if name == "fato_producao":
            # The key columns of the fact are read once for NOT NULL and foreign keys.
            source = mark_orphans(star)
            rules.update({rule: F.count_if(F.col(f"_orphan_{dim[4:]}"))
                          for rule, _, dim in schemas.FOREIGN_KEYS})
        counts = source.agg(*[e.cast("long").alias(r) for r, e in rules.items()])
        parts.append(counts.unpivot([], list(rules), "regra", "violacoes")
                     .select(F.lit(name).alias("tabela"), "regra", "violacoes"))
    return _union(parts)
