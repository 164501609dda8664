"""From clean long records to the star: pivot, dimensions and fact.

Surrogate keys are dense (1..n) in business-key order. They are assigned
with the range-partitioned index of :mod:`safra.operators.ordered`, so no
global window runs in a single task however many municipalities there are.
Numbered this way, keys shift when members are added, so the fact is rebuilt
together with its dimensions; :mod:`safra.operators.merging` keeps keys stable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from safra import lookups, schemas
from safra.functions import region_of_state
from safra.operators.cleaning import by_place
from safra.operators.guards import require_rows
from safra.operators.ordered import dense_index

WIDE_COLUMNS = ("cod_local", "municipio", "uf", "ano", "produto", *lookups.MEASURES,
                "flag_area_inconsistente")


def place_names(clean: DataFrame) -> DataFrame:
    """One name per place code: its first row, in (file, position) order, of its latest year.

    Codes whose chosen name is NULL are left out.
    """
    w = Window.partitionBy("cod_local").orderBy(F.col("ano").desc(), "source_file", "pos")
    first = clean.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return first.where(F.col("municipio").isNotNull()).select("cod_local", "municipio")


def pivot_measures(known: DataFrame, measures: tuple[str, ...] = lookups.MEASURES) -> DataFrame:
    """One row per (cod_local, uf, ano, produto) with a known measure, and its consistency flag."""
    pivot = known.groupBy("cod_local", "uf", "ano", "produto").agg(
        *[F.max(F.when(F.col("campo") == m, F.col("valor"))).cast(schemas.DEC).alias(m)
          for m in measures])
    any_value = F.lit(False)
    for m in measures:
        any_value = any_value | F.col(m).isNotNull()
    return pivot.where(any_value) \
        .withColumn("flag_area_inconsistente", F.col("area_colhida_ha") > F.col("area_plantada_ha"))


def wide_measures(clean: DataFrame, measures: tuple[str, ...] = lookups.MEASURES,
                  guard: bool = True) -> DataFrame:
    """One row per (cod_local, ano, produto) with at least one known measure.

    Rows of unknown states drop; each code takes the name of place_names.
    flag_area_inconsistente = harvested > planted, NULL when either is NULL.
    With `guard`, executing the result fails when it is empty.
    """
    # The pivot and the naming rule both read this one exchange by place.
    known = by_place(clean.where(F.col("uf").isNotNull()))
    out = pivot_measures(known, measures).join(place_names(known), "cod_local", "inner") \
        .select("cod_local", "municipio", "uf", "ano", "produto", *measures, "flag_area_inconsistente")
    if not guard:
        return out
    return require_rows(out, "the pivot produced no rows: no place with a known state and value")


def dim_municipality(wide: DataFrame) -> DataFrame:
    """sk_municipio 1..n by ascending code, with name, state and region."""
    places = wide.select(F.col("cod_local").alias("cod_municipio"), "municipio", "uf") \
        .dropDuplicates(["cod_municipio"])
    keyed = dense_index(places, [F.col("cod_municipio").asc()], "sk_municipio")
    return keyed.select("sk_municipio", "cod_municipio", "municipio", "uf",
                        region_of_state("uf").alias("regiao"))


def dim_product(wide: DataFrame, group: str = lookups.CROP_GROUP, guard: bool = True) -> DataFrame:
    """sk_produto 1..n in code-point order of the crop name; with `guard`, fails when there is no crop."""
    crops = wide.select("produto").where(F.col("produto").isNotNull()).distinct()
    keyed = dense_index(crops, [F.col("produto").asc()], "sk_produto")
    out = keyed.select("sk_produto", "produto", F.lit(group).alias("grupo"))
    return require_rows(out, "no crop found in the extracts") if guard else out


def dim_time(wide: DataFrame) -> DataFrame:
    """sk_tempo 1..n by ascending observed year, with decade and 31 December."""
    years = wide.select("ano").where(F.col("ano").isNotNull()).distinct()
    keyed = dense_index(years, [F.col("ano").asc()], "sk_tempo")
    ano = F.col("ano")
    return keyed.select("sk_tempo", ano.cast("short").alias("ano"),
                        (F.floor(ano / 10) * 10).cast("short").alias("decada"),
                        F.make_date(ano, F.lit(12), F.lit(31)).alias("data_referencia"))


def build_fact(wide: DataFrame, dim_m: DataFrame, dim_p: DataFrame, dim_t: DataFrame,
               keep: tuple[str, ...] = ()) -> DataFrame:
    """The fact keyed by surrogate keys, with row-level area loss (one decimal, ties to even).

    `keep` names columns of `wide` to carry along.
    """
    keyed = wide.join(dim_m.select(F.col("cod_municipio").alias("cod_local"), "sk_municipio"),
                      "cod_local", "left") \
        .join(dim_p.select("produto", "sk_produto"), "produto", "left") \
        .join(dim_t.select(F.col("ano").cast("int").alias("ano"), "sk_tempo"), "ano", "left")
    loss = F.bround(F.col("area_plantada_ha") - F.col("area_colhida_ha"), 1).cast(schemas.DEC)
    return keyed.select("sk_municipio", "sk_produto", "sk_tempo", *lookups.MEASURES,
                        loss.alias("perda_area_ha"), "flag_area_inconsistente", *keep)


def require_keys(fact: DataFrame) -> None:
    """Fail when a fact row lacks a surrogate key."""
    missing = fact.where(F.col("sk_municipio").isNull() | F.col("sk_produto").isNull()
                         | F.col("sk_tempo").isNull()).count()
    if missing:
        raise ValueError(f"{missing} fact rows have no surrogate key; nothing was published")
