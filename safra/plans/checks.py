"""Quality checks of a stored star schema, with their checking SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from safra.functions import localized_number
from safra.operators import quality
from safra.operators.analytics import ordered_totals
from safra.operators.ordered import agreed
from safra.sources.star import read_star


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.constraint_violations(read_star(spark, folder))


def fact_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.fact_duplicate_keys(read_star(spark, folder).fato_producao)


def renamed_municipalities(spark: SparkSession, folder: str) -> DataFrame:
    return quality.renamed_municipalities(read_star(spark, folder))


def shared_municipality_names(spark: SparkSession, folder: str) -> DataFrame:
    return quality.shared_municipality_names(read_star(spark, folder).dim_municipio)


def ordered_window_invariance(spark: SparkSession, folder: str) -> DataFrame:
    """Gapless keys and running tonnes over all fact rows; fails if dividing the work differently changes a row."""
    fact = read_star(spark, folder).fato_producao
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return agreed(ordered_totals(fact, n), ordered_totals(fact, 2 * n + 1), "running totals depend on the division")


def inconsistent_count(spark: SparkSession, folder: str) -> DataFrame:
    return quality.inconsistent_count(read_star(spark, folder).fato_producao)


def localized_measures(spark: SparkSession, folder: str, casas: int = 0) -> DataFrame:
    """Fact rows with the four measures rendered as Brazilian numbers ('n/d' for NULL)."""
    fact = read_star(spark, folder).fato_producao
    measures = ("area_plantada_ha", "area_colhida_ha", "quantidade_t", "valor_producao_mil_reais")
    return fact.select("sk_municipio", "sk_produto", "sk_tempo",
                       *[localized_number(m, casas).alias(m) for m in measures])


CONSTRAINT_VIOLATIONS_SQL = """
WITH pk AS (
  SELECT 'dim_municipio' AS tabela, 'pk' AS regra, COALESCE(SUM(n), 0) AS violacoes
    FROM (SELECT COUNT(*) n FROM dim_municipio GROUP BY sk_municipio HAVING COUNT(*) > 1)
  UNION ALL SELECT 'dim_produto', 'pk', COALESCE(SUM(n), 0)
    FROM (SELECT COUNT(*) n FROM dim_produto GROUP BY sk_produto HAVING COUNT(*) > 1)
  UNION ALL SELECT 'dim_tempo', 'pk', COALESCE(SUM(n), 0)
    FROM (SELECT COUNT(*) n FROM dim_tempo GROUP BY sk_tempo HAVING COUNT(*) > 1)
  UNION ALL SELECT 'fato_producao', 'pk', COALESCE(SUM(n), 0)
    FROM (SELECT COUNT(*) n FROM fato_producao GROUP BY sk_municipio, sk_produto, sk_tempo
          HAVING COUNT(*) > 1))
SELECT tabela, regra, CAST(violacoes AS BIGINT) AS violacoes FROM pk
UNION ALL SELECT 'dim_municipio', 'not_null:sk_municipio', COUNT(*) FILTER (WHERE sk_municipio IS NULL) FROM dim_municipio
UNION ALL SELECT 'dim_municipio', 'not_null:cod_municipio', COUNT(*) FILTER (WHERE cod_municipio IS NULL) FROM dim_municipio
UNION ALL SELECT 'dim_municipio', 'not_null:municipio', COUNT(*) FILTER (WHERE municipio IS NULL) FROM dim_municipio
UNION ALL SELECT 'dim_municipio', 'not_null:uf', COUNT(*) FILTER (WHERE uf IS NULL) FROM dim_municipio
UNION ALL SELECT 'dim_municipio', 'width:municipio', COUNT(*) FILTER (WHERE length(municipio) > 120) FROM dim_municipio
UNION ALL SELECT 'dim_municipio', 'width:uf', COUNT(*) FILTER (WHERE length(uf) > 2) FROM dim_municipio
UNION ALL SELECT 'dim_municipio', 'width:regiao', COUNT(*) FILTER (WHERE length(regiao) > 20) FROM dim_municipio
UNION ALL SELECT 'dim_produto', 'not_null:sk_produto', COUNT(*) FILTER (WHERE sk_produto IS NULL) FROM dim_produto
UNION ALL SELECT 'dim_produto', 'not_null:produto', COUNT(*) FILTER (WHERE produto IS NULL) FROM dim_produto
UNION ALL SELECT 'dim_produto', 'not_null:grupo', COUNT(*) FILTER (WHERE grupo IS NULL) FROM dim_produto
UNION ALL SELECT 'dim_produto', 'width:produto', COUNT(*) FILTER (WHERE length(produto) > 80) FROM dim_produto
UNION ALL SELECT 'dim_produto', 'width:grupo', COUNT(*) FILTER (WHERE length(grupo) > 40) FROM dim_produto
UNION ALL SELECT 'dim_tempo', 'not_null:sk_tempo', COUNT(*) FILTER (WHERE sk_tempo IS NULL) FROM dim_tempo
UNION ALL SELECT 'dim_tempo', 'not_null:ano', COUNT(*) FILTER (WHERE ano IS NULL) FROM dim_tempo
UNION ALL SELECT 'dim_tempo', 'not_null:decada', COUNT(*) FILTER (WHERE decada IS NULL) FROM dim_tempo
UNION ALL SELECT 'fato_producao', 'not_null:sk_municipio', COUNT(*) FILTER (WHERE sk_municipio IS NULL) FROM fato_producao
UNION ALL SELECT 'fato_producao', 'not_null:sk_produto', COUNT(*) FILTER (WHERE sk_produto IS NULL) FROM fato_producao
UNION ALL SELECT 'fato_producao', 'not_null:sk_tempo', COUNT(*) FILTER (WHERE sk_tempo IS NULL) FROM fato_producao
UNION ALL SELECT 'fato_producao', 'fk_municipio', COUNT(*) FROM fato_producao f
  WHERE NOT EXISTS (SELECT 1 FROM dim_municipio d WHERE d.sk_municipio = f.sk_municipio)
UNION ALL SELECT 'fato_producao', 'fk_produto', COUNT(*) FROM fato_producao f
  WHERE NOT EXISTS (SELECT 1 FROM dim_produto d WHERE d.sk_produto = f.sk_produto)
UNION ALL SELECT 'fato_producao', 'fk_tempo', COUNT(*) FROM fato_producao f
  WHERE NOT EXISTS (SELECT 1 FROM dim_tempo d WHERE d.sk_tempo = f.sk_tempo)
"""

FACT_DUPLICATE_KEYS_SQL = """
WITH v AS (SELECT sk_municipio, sk_produto, sk_tempo, area_plantada_ha, area_colhida_ha,
                  quantidade_t, valor_producao_mil_reais, perda_area_ha,
                  flag_area_inconsistente, COUNT(*) AS n
           FROM fato_producao GROUP BY ALL)
SELECT sk_municipio, sk_produto, sk_tempo, CAST(SUM(n) AS BIGINT) AS linhas, COUNT(*) AS versoes
FROM v GROUP BY sk_municipio, sk_produto, sk_tempo HAVING SUM(n) > 1
"""

RENAMED_MUNICIPALITIES_SQL = """
WITH codes AS (SELECT cod_municipio, list_sort(list_distinct(list(municipio))) AS nomes,
                      COUNT(*) AS n_sk
               FROM dim_municipio GROUP BY cod_municipio HAVING COUNT(DISTINCT municipio) >= 2)
, rows AS (SELECT d.cod_municipio, f.sk_municipio, f.sk_produto, f.sk_tempo
           FROM fato_producao f JOIN dim_municipio d ON d.sk_municipio = f.sk_municipio
           WHERE d.cod_municipio IN (SELECT cod_municipio FROM codes))
, dup AS (SELECT cod_municipio, COUNT(*) AS k FROM (
            SELECT cod_municipio, sk_produto, sk_tempo FROM rows GROUP BY ALL
            HAVING COUNT(DISTINCT sk_municipio) > 1) GROUP BY cod_municipio)
SELECT c.cod_municipio, c.nomes, c.n_sk,
       (SELECT COUNT(*) FROM rows r WHERE r.cod_municipio = c.cod_municipio) AS linhas_fato,
       COALESCE(d.k, 0) AS chaves_duplicadas
FROM codes c LEFT JOIN dup d ON d.cod_municipio = c.cod_municipio
"""

SHARED_MUNICIPALITY_NAMES_SQL = """
SELECT municipio, list_sort(list_distinct(list(uf))) AS ufs, COUNT(DISTINCT cod_municipio) AS n_codigos
FROM dim_municipio GROUP BY municipio HAVING COUNT(DISTINCT uf) >= 2
"""

INCONSISTENT_COUNT_SQL = """
SELECT COUNT(*) FILTER (WHERE area_colhida_ha > area_plantada_ha) AS linhas_inconsistentes,
       COUNT(*) FILTER (WHERE area_colhida_ha IS NULL OR area_plantada_ha IS NULL)
         AS linhas_indeterminadas,
       COUNT(*) FILTER (WHERE flag_area_inconsistente IS DISTINCT FROM
                              (area_colhida_ha > area_plantada_ha)) AS flag_divergente
FROM fato_producao
"""


def _brazilian_sql(c: str) -> str:
    # Group with '_' first so the separators swap in two passes.
    text = f"format('{{:,.0f}}', CAST({c} AS DOUBLE))"
    return (f"coalesce(replace(replace(replace({text}, ',', '_'), '.', ','), '_', '.'), 'n/d') "
            f"AS {c}")


LOCALIZED_MEASURES_SQL = "SELECT sk_municipio, sk_produto, sk_tempo, " + ", ".join(
    _brazilian_sql(c) for c in ("area_plantada_ha", "area_colhida_ha", "quantidade_t",
                                "valor_producao_mil_reais")) + " FROM fato_producao"

ORDERED_WINDOW_INVARIANCE_SQL = """
WITH k AS (SELECT sk_municipio, sk_produto, sk_tempo, sum(quantidade_t) AS t FROM fato_producao GROUP BY ALL)
SELECT sk_municipio, sk_produto, sk_tempo, row_number() OVER o AS chave,
       CAST(coalesce(sum(t) OVER o, 0) AS DECIMAL(38,2)) AS acumulado_t
FROM k WINDOW o AS (ORDER BY sk_municipio, sk_produto, sk_tempo)
"""
