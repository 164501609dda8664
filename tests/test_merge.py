"""Merged downloads and the consolidated star against a row-by-row reading of their rules."""

import duckdb
import pytest

from safra import lookups
from safra.plans import merge
from safra.sources.star import Star, read_star
from safra.workspace import run_folder
from tests.compare import assert_same_rows


def by_text(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_new_members_and_rows_without_a_match(spark):
    # Made-up figures: place 5100001 has two names, 4300002 and the crop Trigo are new.
    star = Star(
        spark.createDataFrame([(1, 1, 1, 5, None), (2, 1, 1, 6, None), (1, 1, 1, 5, None), (9, 1, 1, 7, None), (1, 1, 2, 8, None)],
                              "sk_municipio long, sk_produto long, sk_tempo long, quantidade_t int, rest string")
        .selectExpr("sk_municipio", "sk_produto", "sk_tempo", *[f"cast(null as decimal(18,2)) {c}" for c in lookups.MEASURES[:2]],
                    "cast(quantidade_t as decimal(18,2)) quantidade_t", "cast(null as decimal(18,2)) valor_producao_mil_reais",
                    "cast(null as decimal(18,2)) perda_area_ha", "cast(null as boolean) flag_area_inconsistente"),
        spark.createDataFrame([(1, 5100001, "Old", "MT", "CO"), (2, 5100001, "New", "MT", "CO")],
                              "sk_municipio long, cod_municipio long, municipio string, uf string, regiao string"),
        spark.createDataFrame([(1, "Soja", "x")], "sk_produto long, produto string, grupo string"),
        spark.sql("select 1L sk_tempo, 2020S ano, 2020S decada, date'2020-12-31' data_referencia "
                  "union all select 2L, 2021S, 2020S, date'2021-12-31'"))
    wide = spark.createDataFrame(
        [(5100001, "Newer", "MT", 2020, "Soja", 50), (4300002, "Beta", "RS", 2019, "Trigo", None)],
        "cod_local long, municipio string, uf string, ano int, produto string, quantidade_t int") \
        .selectExpr("*", *[f"cast(1 as decimal(18,2)) {c}" for c in lookups.MEASURES if c != "quantidade_t"],
                    "false flag_area_inconsistente")
    from safra.operators.merging import consolidate, merge_wide
    result = merge_wide(star, wide.withColumn("quantidade_t", wide["quantidade_t"].cast("decimal(18,2)")))
    rows = sorted((*r[:3], r.quantidade_t) for r in result.fato_producao.collect())
    assert rows == [(1, 1, 2, 8), (2, 1, 1, 50), (3, 2, 3, None), (9, 1, 1, 7)]
    assert result.dim_municipio.where("sk_municipio = 3").first().asDict() == \
        {"sk_municipio": 3, "cod_municipio": 4300002, "municipio": "Beta", "uf": "RS", "regiao": "S"}
    fact, rejected = consolidate(star)
    assert [(*r[:3], r.quantidade_t) for r in fact.fato_producao.collect()] == [(2, 1, 2, 8)]
    assert sorted((*r[:3], r.quantidade_t, r.motivo) for r in rejected.collect()) == \
        [(1, 1, 1, 5, "conflict"), (1, 1, 1, 5, "conflict"), (2, 1, 1, 6, "conflict"), (9, 1, 1, 7, "orphan")]
    assert [r.municipio for r in fact.dim_municipio.collect()] == ["New"]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_consolidated_star(spark, request, folder):
    folder = request.getfixturevalue(folder)
    warehouse = run_folder(spark, "test-consolidate")
    star, rejected = merge.consolidate_star_in(read_star(spark, folder), warehouse)
    assert_same_rows(star.fato_producao, merge.CONSOLIDATE_STAR_SQL, folder)
    assert star.dim_municipio.groupBy("cod_municipio").count().where("count > 1").count() == 0
    again, none = merge.consolidate_star_in(star, warehouse)
    assert none.count() == 0 and by_text(again.fato_producao.collect()) == by_text(star.fato_producao.collect())
