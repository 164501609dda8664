"""Bringing new rows into an existing star whose surrogate keys stay as they are.

Members are recognised by business key: the municipality's code, the crop's name, the
year. Where a dimension holds several rows of a member, as for a renamed municipality,
new fact rows take the largest surrogate key, and all of them count when the rows to
replace are looked up. Only these few keys meet the fact, in one anti join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from safra import schemas
from safra.operators import modeling
from safra.sources.star import Star
from safra.workspace import stored


@dataclass(frozen=True)
class Member:
    """A dimension's surrogate key and business key, and the wide table's column of the latter."""

    key: str
    name: str
    wide: str


MUNICIPALITY = Member("sk_municipio", "cod_municipio", "cod_local")
CROP = Member("sk_produto", "produto", "produto")
YEAR = Member("sk_tempo", "ano", "ano")


def number_on(known: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """`new`, numbered 1, 2, … in `key`, with numbers that go on from the largest key of `known`."""
    last = known.agg(F.coalesce(F.max(key), F.lit(0))).scalar()
    return new.withColumn(key, F.col(key) + last)


def latest_keys(dim: DataFrame, member: Member) -> DataFrame:
    """One row per member with its largest surrogate key."""
    return dim.where(F.col(member.name).isNotNull()).groupBy(member.name).agg(F.max(member.key).alias(member.key))


def extended(dim: DataFrame, wide: DataFrame, member: Member, build) -> DataFrame:
    """`dim` unchanged, and rows that `build` makes of the members of `wide` that it lacks."""
    known = dim.select(F.col(member.name).alias(member.wide)).distinct()
    missing = wide.join(known, member.wide, "left_anti")
    return dim.unionByName(number_on(dim, build(missing), member.key).select(*dim.columns))


def replaced_keys(star: Star, wide: DataFrame) -> DataFrame:
    """The surrogate key triples, under every row of a member, that the rows of `wide` stand for."""
    keys = wide.select("cod_local", "produto", "ano")
    for dim, member in ((star.dim_municipio, MUNICIPALITY), (star.dim_produto, CROP), (star.dim_tempo, YEAR)):
        keys = keys.join(dim.select(F.col(member.name).alias(member.wide), member.key), member.wide)
    return keys.select("sk_municipio", "sk_produto", "sk_tempo").distinct()


def merge_wide(star: Star, wide: DataFrame) -> Star:
    """`star` with the rows of `wide` in place of those it held for the same municipality, crop and year.

    A row of `wide` replaces even where it holds NULL. Fact rows without a match,
    repeated ones and those without a dimension row too, stay as they are. The same
    `wide` merged again changes nothing.
    """
    dim_m = stored(extended(star.dim_municipio, wide, MUNICIPALITY, modeling.dim_municipality), "merged-places")
    dim_p = extended(star.dim_produto, wide, CROP, lambda new: modeling.dim_product(new, guard=False))
    dim_t = extended(star.dim_tempo, wide, YEAR, modeling.dim_time)
    new = stored(modeling.build_fact(wide, latest_keys(dim_m, MUNICIPALITY), latest_keys(dim_p, CROP),
                                     latest_keys(dim_t, YEAR)), "merged-rows")
    modeling.require_keys(new)
    kept = star.fato_producao.join(replaced_keys(star, wide), list(schemas.PRIMARY_KEYS["fato_producao"]), "left_anti")
    return Star(kept.unionByName(new), dim_m, dim_p, dim_t)


def consolidate(star: Star) -> tuple[Star, DataFrame]:
    """A star with one row per municipality code and per fact key, and the rows that can't be settled.

    Of a code's municipality rows the one with the largest surrogate key stays (rows
    without a code all do), and fact rows move to it. Fact rows without a row in a
    dimension are rejected as 'orphan'. Rows that agree in all columns count as one; if
    others share a key, all rows of this key are rejected as 'conflict'. Rejected rows
    are listed as given, with `motivo`.
    """
    code = Window.partitionBy("cod_municipio", F.when(F.col("cod_municipio").isNull(), F.col("sk_municipio")))
    places = star.dim_municipio.withColumn("_stays", F.max("sk_municipio").over(code))
    key = list(schemas.PRIMARY_KEYS["fato_producao"])
    given = star.fato_producao.join(places.select("sk_municipio", "_stays"), "sk_municipio", "left")
    known = F.col("_stays").isNotNull()
    for dim, column in ((star.dim_produto, "sk_produto"), (star.dim_tempo, "sk_tempo")):
        given = given.join(dim.select(column, F.lit(True).alias(f"_{column}")), column, "left")
        known = known & F.col(f"_{column}").isNotNull()
    columns = star.fato_producao.columns
    rows = stored(given.select(*columns, "_stays", F.coalesce(known, F.lit(False)).alias("_known")), "consolidated")

    rest = F.struct(*[c for c in columns if c not in key])
    # The smallest and the largest row of a key are equal only if all are: no key's rows are gathered.
    found = rows.where("_known").groupBy(F.col("_stays").alias("sk_municipio"), *key[1:]) \
        .agg(F.min(rest).alias("_least"), F.max(rest).alias("_most"))
    one = F.col("_least").eqNullSafe(F.col("_most"))
    fact = found.where(one).select(*key, "_least.*").select(*columns)
    torn = found.where(~one).select(F.col("sk_municipio").alias("_stays"), *key[1:])
    rejected = rows.where("not _known").select(*columns, F.lit("orphan").alias("motivo")).unionByName(
        rows.where("_known").join(torn, ["_stays", *key[1:]], "left_semi").select(*columns, F.lit("conflict").alias("motivo")))
    kept = places.where(F.col("sk_municipio") == F.col("_stays")).drop("_stays")
    return Star(fact, kept, star.dim_produto, star.dim_tempo), rejected
