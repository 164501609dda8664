"""Comparison of tonnes between sources, and the declared star tables."""

from safra.plans.load import define_star_tables
from safra.plans.reconcile import compare_tonnes


def test_totals_agree_only_when_known_and_equal(spark):
    def rows(*values):
        return spark.createDataFrame(list(values), "uf string, produto string, ano int, quantidade_t double") \
            .selectExpr("uf", "produto", "ano", "cast(quantidade_t as decimal(18,2)) quantidade_t")

    a = rows(("MT", "Soja", 2020, 1.5), ("MT", "Soja", 2020, 1.5), ("PR", "Soja", 2020, None), ("SP", "Cana", 2020, 2.0))
    b = rows(("MT", "Soja", 2020, 3.0), ("PR", "Soja", 2020, None), ("SP", "Cana", 2020, 2.01), (None, "Soja", 2020, 4.0))
    got = {r["uf"]: (r["a"] and float(r["a"]), r["b"] and float(r["b"]), r["confere"])
           for r in compare_tonnes({"a": a, "b": b}).collect()}
    assert got == {"MT": (3.0, 3.0, True), "PR": (None, None, False), "SP": (2.0, 2.01, False), None: (None, 4.0, False)}


def test_declared_columns(spark, sf0001):
    rows = {(r["tabela"], r["coluna"]): tuple(r)[3:6] for r in define_star_tables(spark, sf0001).collect()}
    assert len(rows) == 21
    assert rows["dim_municipio", "regiao"] == ("string", 20, True)
    assert rows["dim_tempo", "ano"] == ("smallint", None, False)
    assert rows["fato_producao", "quantidade_t"] == ("decimal(18,2)", None, True)
