"""Analyses of a stored star schema, as jobs over a folder of Parquet tables.

Each function takes a Spark session and the folder holding
``fato_producao``, ``dim_municipio``, ``dim_produto`` and ``dim_tempo`` and
returns a lazy DataFrame. The ``*_SQL`` constants state the same results as
plain SQL over tables of those names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from safra.operators import analytics as A
from safra.operators import findings
from safra.sources.star import read_star

# ----------------------------------------------------------------- entries


def star_join(spark: SparkSession, folder: str) -> DataFrame:
    return A.star_join(read_star(spark, folder))


def weighted_yield(spark: SparkSession, folder: str) -> DataFrame:
    return A.weighted_yield(read_star(spark, folder))


def annual_production(spark: SparkSession, folder: str) -> DataFrame:
    return A.annual_production(read_star(spark, folder))


def coverage(spark: SparkSession, folder: str) -> DataFrame:
    return A.coverage(read_star(spark, folder))


def relevant_states(spark: SparkSession, folder: str) -> DataFrame:
    return A.relevant_states(read_star(spark, folder))


def yield_change(spark: SparkSession, folder: str) -> DataFrame:
    return A.yield_change(read_star(spark, folder))


def yield_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return A.yield_extremes(read_star(spark, folder))


def loss_by_state_product(spark: SparkSession, folder: str) -> DataFrame:
    return A.loss_by_state_product(read_star(spark, folder))


def loss_by_state_product_year(spark: SparkSession, folder: str) -> DataFrame:
    return A.loss_by_state_product_year(read_star(spark, folder))


def worst_loss(spark: SparkSession, folder: str) -> DataFrame:
    return A.worst_loss(read_star(spark, folder))


def national_loss(spark: SparkSession, folder: str) -> DataFrame:
    return A.national_loss(read_star(spark, folder))


def production_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return A.production_kpis(read_star(spark, folder))


def state_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return A.state_ranking(read_star(spark, folder))


def municipal_productivity(spark: SparkSession, folder: str) -> DataFrame:
    return A.municipal_productivity(read_star(spark, folder))


def missing_by_year_product(spark: SparkSession, folder: str) -> DataFrame:
    return A.missing_by_year_product(read_star(spark, folder))


def implied_price(spark: SparkSession, folder: str) -> DataFrame:
    return A.implied_price(read_star(spark, folder))


def implied_price_change(spark: SparkSession, folder: str) -> DataFrame:
    return A.implied_price_change(read_star(spark, folder))


def yoy_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return A.yoy_by_state(read_star(spark, folder))


def half_volume_count(spark: SparkSession, folder: str) -> DataFrame:
    return A.half_volume_count(read_star(spark, folder))


def top_n_share(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_n_share(read_star(spark, folder))


def top_municipalities(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_municipalities(read_star(spark, folder))


def yield_change_by_crop(spark: SparkSession, folder: str) -> DataFrame:
    return A.yield_change_by_crop(read_star(spark, folder))


def yoy_by_state_product(spark: SparkSession, folder: str) -> DataFrame:
    return A.yoy_by_state_product(read_star(spark, folder))


def top_municipalities_by_crop_year(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_municipalities_by_crop_year(read_star(spark, folder))


def concentration_by_crop(spark: SparkSession, folder: str) -> DataFrame:
    return A.concentration_by_crop(read_star(spark, folder))


def implied_price_by_crop(spark: SparkSession, folder: str) -> DataFrame:
    return A.implied_price_by_crop(read_star(spark, folder))


def loss_by_region_year(spark: SparkSession, folder: str) -> DataFrame:
    return A.loss_by_region_year(read_star(spark, folder))


def production_by_region_year(spark: SparkSession, folder: str) -> DataFrame:
    return A.production_by_region_year(read_star(spark, folder))


def state_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return A.state_share_by_year(read_star(spark, folder))


def area_yield_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    return A.area_yield_decomposition(read_star(spark, folder))


def region_yield_within_crop(spark: SparkSession, folder: str) -> DataFrame:
    return A.region_yield_within_crop(read_star(spark, folder))


def crop_mix_effect(spark: SparkSession, folder: str) -> DataFrame:
    return A.crop_mix_effect(read_star(spark, folder))


def yield_trend_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return A.yield_trend_by_state(read_star(spark, folder))


def approx_municipality_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_municipality_counts(read_star(spark, folder))


def orphan_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.orphan_counts(read_star(spark, folder))


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.table_row_counts(read_star(spark, folder))


def total_loss_events(spark: SparkSession, folder: str) -> DataFrame:
    return A.total_loss_events(read_star(spark, folder))


def analysis_findings(spark: SparkSession, folder: str) -> DataFrame:
    return findings.analysis_findings(read_star(spark, folder))


# --------------------------------------------------------- checking SQL
# The view V: fact inner-joined to its three dimensions on surrogate keys.

_V = """
WITH v AS (
  SELECT f.sk_municipio, f.sk_produto, f.sk_tempo, m.cod_municipio, m.municipio, m.uf,
         m.regiao, p.produto, p.grupo, CAST(t.ano AS INTEGER) AS ano, t.decada,
         t.data_referencia, f.area_plantada_ha, f.area_colhida_ha, f.quantidade_t,
         f.valor_producao_mil_reais, f.perda_area_ha, f.flag_area_inconsistente
  FROM fato_producao f
  JOIN dim_municipio m ON m.sk_municipio = f.sk_municipio
  JOIN dim_produto p ON p.sk_produto = f.sk_produto
  JOIN dim_tempo t ON t.sk_tempo = f.sk_tempo)
"""


def _pct_half_away(num: str, den: str) -> str:
    """round(100 * num / den, 2) with halves away from zero, in integer arithmetic."""
    n = f"CAST(({num}) * 100 AS HUGEINT)"
    d = f"CAST(({den}) * 100 AS HUGEINT)"
    q = f"((2 * abs({n} * 10000) + abs({d})) // (2 * abs({d})))"
    return (f"CASE WHEN ({d}) = 0 OR ({d}) IS NULL OR ({n}) IS NULL THEN NULL "
            f"ELSE (CASE WHEN ({n} < 0) <> ({d} < 0) THEN -1 ELSE 1 END) * {q} / 100.0 END")


def _div(num: str, den: str) -> str:
    return f"(CAST({num} AS DOUBLE) / NULLIF(CAST({den} AS DOUBLE), 0))"


STAR_JOIN_SQL = _V + "SELECT * FROM v"

WEIGHTED_YIELD_SQL = _V + f"""
SELECT uf, produto, ano, CAST(SUM(quantidade_t) AS DECIMAL(28,2)) AS producao_t,
       CAST(SUM(area_colhida_ha) AS DECIMAL(28,2)) AS area_colhida_ha,
       {_div('SUM(quantidade_t)', 'SUM(area_colhida_ha)')} AS rendimento_t_ha
FROM v GROUP BY uf, produto, ano
"""

ANNUAL_PRODUCTION_SQL = """
SELECT CAST(t.ano AS INTEGER) AS ano, CAST(SUM(f.quantidade_t) AS DECIMAL(28,2)) AS producao_t
FROM fato_producao f JOIN dim_tempo t ON t.sk_tempo = f.sk_tempo
GROUP BY t.ano ORDER BY t.ano
"""

COVERAGE_SQL = _V + """
SELECT COUNT(*) AS linhas, COUNT(DISTINCT municipio) AS municipios,
       COUNT(DISTINCT produto) AS produtos, COUNT(DISTINCT ano) AS anos,
       100.0 * COUNT(*) FILTER (WHERE quantidade_t IS NULL) / COUNT(*) AS pct_quantidade_nula
FROM v
"""

_STATE_LAST_YEAR = _V + """
, last AS (SELECT uf, COALESCE(SUM(quantidade_t), 0) AS q FROM v
           WHERE ano = (SELECT MAX(ano) FROM v) GROUP BY uf)
, rel AS (SELECT uf, q, CAST(q AS DOUBLE) / NULLIF(CAST((SELECT SUM(q) FROM last) AS DOUBLE), 0)
          AS participacao FROM last)
"""

RELEVANT_STATES_SQL = _STATE_LAST_YEAR + """
SELECT uf, CAST(q AS DECIMAL(28,2)) AS producao_t, participacao FROM rel
WHERE participacao >= 0.01
"""

_YIELD_CHANGE = _STATE_LAST_YEAR + f"""
, yrs AS (SELECT MIN(ano) AS a0, MAX(ano) AS a1 FROM v)
, sy AS (SELECT uf, ano, COALESCE(SUM(quantidade_t), 0) AS q, COALESCE(SUM(area_colhida_ha), 0) AS a
         FROM v GROUP BY uf, ano)
, ch AS (
  SELECT r.uf,
         (SELECT {_div('q', 'a')} FROM sy WHERE sy.uf = r.uf AND sy.ano = (SELECT a0 FROM yrs))
           AS rend_inicial,
         (SELECT {_div('q', 'a')} FROM sy WHERE sy.uf = r.uf AND sy.ano = (SELECT a1 FROM yrs))
           AS rend_final
  FROM rel r WHERE r.participacao >= 0.01)
, kept AS (SELECT uf, rend_inicial, rend_final, (rend_final / rend_inicial - 1) * 100 AS var_pct
           FROM ch WHERE rend_inicial IS NOT NULL AND rend_final IS NOT NULL AND rend_inicial > 0)
"""

YIELD_CHANGE_SQL = _YIELD_CHANGE + "SELECT * FROM kept"

YIELD_EXTREMES_SQL = _YIELD_CHANGE + """
SELECT (SELECT a0 FROM yrs) AS ano_inicial, (SELECT a1 FROM yrs) AS ano_final,
       (SELECT COUNT(*) FROM rel WHERE participacao >= 0.01) AS n_ufs,
       (SELECT uf FROM kept ORDER BY var_pct DESC, uf ASC LIMIT 1) AS melhor_uf,
       (SELECT MAX(var_pct) FROM kept) AS melhor_var_pct,
       (SELECT uf FROM kept ORDER BY var_pct ASC, uf DESC LIMIT 1) AS pior_uf,
       (SELECT MIN(var_pct) FROM kept) AS pior_var_pct
"""

YIELD_CHANGE_BY_CROP_SQL = _V + f"""
, g AS (SELECT produto, uf, ano, COALESCE(SUM(quantidade_t), 0) AS q,
               COALESCE(SUM(area_colhida_ha), 0) AS a FROM v GROUP BY produto, uf, ano)
, yrs AS (SELECT MIN(ano) AS a0, MAX(ano) AS a1 FROM v)
, last AS (SELECT * FROM g WHERE ano = (SELECT a1 FROM yrs))
, rel AS (SELECT produto, uf FROM last l
          WHERE CAST(q AS DOUBLE) / NULLIF(CAST((SELECT SUM(q) FROM last l2
                                                 WHERE l2.produto = l.produto) AS DOUBLE), 0) >= 0.01)
, ch AS (
  SELECT r.produto, r.uf,
         (SELECT {_div('q', 'a')} FROM g WHERE g.produto = r.produto AND g.uf = r.uf
            AND g.ano = (SELECT a0 FROM yrs)) AS rend_inicial,
         (SELECT {_div('q', 'a')} FROM g WHERE g.produto = r.produto AND g.uf = r.uf
            AND g.ano = (SELECT a1 FROM yrs)) AS rend_final
  FROM rel r)
SELECT produto, uf, rend_inicial, rend_final, (rend_final / rend_inicial - 1) * 100 AS var_pct
FROM ch WHERE rend_inicial IS NOT NULL AND rend_final IS NOT NULL AND rend_inicial > 0
"""

LOSS_BY_STATE_PRODUCT_SQL = f"""
WITH g AS (
  SELECT m.uf, p.produto, SUM(f.area_plantada_ha) AS plantada_ha, SUM(f.area_colhida_ha) AS colhida_ha
  FROM fato_producao f
  JOIN dim_municipio m ON m.sk_municipio = f.sk_municipio
  JOIN dim_produto p ON p.sk_produto = f.sk_produto
  GROUP BY m.uf, p.produto HAVING SUM(f.area_plantada_ha) > 0)
SELECT uf, produto, CAST(plantada_ha AS DECIMAL(28,2)) AS plantada_ha,
       CAST(colhida_ha AS DECIMAL(28,2)) AS colhida_ha,
       {_pct_half_away('plantada_ha - colhida_ha', 'plantada_ha')} AS perda_pct
FROM g ORDER BY perda_pct DESC NULLS LAST, uf, produto
"""

_LOSS_SPY = _V + """
, g AS (SELECT uf, produto, ano, COALESCE(SUM(area_plantada_ha), 0) AS p,
               COALESCE(SUM(area_colhida_ha), 0) AS c
        FROM v GROUP BY uf, produto, ano HAVING COALESCE(SUM(area_plantada_ha), 0) >= 100000)
, out AS (SELECT uf, produto, ano, CAST(p AS DECIMAL(28,2)) AS plantada_ha,
                 CAST(c AS DECIMAL(28,2)) AS colhida_ha,
                 (1 - CAST(c AS DOUBLE) / NULLIF(CAST(p AS DOUBLE), 0)) * 100 AS perda_pct FROM g)
"""

LOSS_BY_STATE_PRODUCT_YEAR_SQL = _LOSS_SPY + "SELECT * FROM out"

WORST_LOSS_SQL = _LOSS_SPY + "SELECT * FROM out ORDER BY perda_pct DESC, uf, produto, ano LIMIT 1"

NATIONAL_LOSS_SQL = _V + """
, g AS (SELECT COALESCE(SUM(area_plantada_ha), 0) AS p, COALESCE(SUM(area_colhida_ha), 0) AS c FROM v)
SELECT CAST(p AS DECIMAL(28,2)) AS plantada_ha, CAST(c AS DECIMAL(28,2)) AS colhida_ha,
       (1 - CAST(c AS DOUBLE) / NULLIF(CAST(p AS DOUBLE), 0)) * 100 AS perda_pct FROM g
"""

PRODUCTION_KPIS_SQL = _V + f"""
SELECT produto, ano, CAST(SUM(quantidade_t) AS DECIMAL(28,2)) AS producao_t,
       CAST(SUM(area_plantada_ha) AS DECIMAL(28,2)) AS area_plantada_ha,
       CAST(SUM(area_colhida_ha) AS DECIMAL(28,2)) AS area_colhida_ha,
       CAST(SUM(valor_producao_mil_reais) AS DECIMAL(28,2)) AS valor_mil_reais,
       {_div('SUM(quantidade_t)', 'SUM(area_colhida_ha)')} AS rendimento_t_ha
FROM v GROUP BY CUBE (produto, ano)
"""

STATE_RANKING_SQL = _V + """
, g AS (SELECT ano, produto, uf, SUM(quantidade_t) AS producao_t FROM v
        GROUP BY GROUPING SETS ((ano, produto, uf), (ano, uf)))
SELECT ano, produto, uf, CAST(producao_t AS DECIMAL(28,2)) AS producao_t,
       CAST(RANK() OVER (PARTITION BY ano, produto ORDER BY producao_t DESC NULLS LAST) AS INTEGER)
         AS posicao
FROM g
"""

MUNICIPAL_PRODUCTIVITY_SQL = _V + f"""
, g AS (SELECT cod_municipio, produto, ano, SUM(area_colhida_ha) AS area_colhida_ha,
               SUM(quantidade_t) AS producao_t,
               {_div('SUM(quantidade_t)', 'SUM(area_colhida_ha)')} AS rendimento_t_ha
        FROM v GROUP BY cod_municipio, produto, ano)
, names AS (SELECT cod_municipio, arg_max(municipio, sk_municipio) AS municipio,
                   arg_max(uf, sk_municipio) AS uf FROM dim_municipio GROUP BY cod_municipio)
, l AS (SELECT *, LAG(rendimento_t_ha) OVER (PARTITION BY cod_municipio, produto ORDER BY ano) AS prev
        FROM g)
SELECT l.cod_municipio, n.municipio, n.uf, l.produto, l.ano,
       CAST(l.area_colhida_ha AS DECIMAL(28,2)) AS area_colhida_ha,
       CAST(l.producao_t AS DECIMAL(28,2)) AS producao_t, l.rendimento_t_ha,
       (l.rendimento_t_ha / NULLIF(l.prev, 0) - 1) * 100 AS var_rendimento_pct,
       CAST(RANK() OVER (PARTITION BY l.produto, l.ano ORDER BY l.producao_t DESC NULLS LAST)
            AS INTEGER) AS posicao
FROM l LEFT JOIN names n ON n.cod_municipio = l.cod_municipio
"""

MISSING_BY_YEAR_PRODUCT_SQL = _V + """
SELECT ano, produto, COUNT(*) AS linhas,
       COUNT(*) FILTER (WHERE quantidade_t IS NULL) AS sem_quantidade,
       COUNT(*) FILTER (WHERE quantidade_t IS NULL AND area_plantada_ha IS NULL
                        AND area_colhida_ha IS NULL AND valor_producao_mil_reais IS NULL) AS sem_valor,
       100.0 * COUNT(*) FILTER (WHERE quantidade_t IS NULL) / COUNT(*) AS pct_sem_quantidade
FROM v GROUP BY ano, produto
"""

_PRICE = _V + """
, g AS (SELECT ano, COALESCE(SUM(valor_producao_mil_reais), 0) AS val,
               COALESCE(SUM(quantidade_t), 0) AS q FROM v GROUP BY ano)
, p AS (SELECT ano, CAST(val AS DECIMAL(28,2)) AS valor_mil_reais, CAST(q AS DECIMAL(28,2)) AS producao_t,
               CAST(val AS DOUBLE) * 1000 / NULLIF(CAST(q AS DOUBLE), 0) AS r_por_t FROM g)
"""

IMPLIED_PRICE_SQL = _PRICE + "SELECT * FROM p"

IMPLIED_PRICE_CHANGE_SQL = _PRICE + """
SELECT MIN(ano) AS ano_inicial, arg_min(r_por_t, ano) AS preco_inicial,
       MAX(ano) AS ano_final, arg_max(r_por_t, ano) AS preco_final,
       (arg_max(r_por_t, ano) / NULLIF(arg_min(r_por_t, ano), 0) - 1) * 100 AS var_pct
FROM p
"""

YOY_BY_STATE_SQL = f"""
WITH g AS (
  SELECT m.uf, CAST(t.ano AS INTEGER) AS ano, SUM(f.quantidade_t) AS producao_t
  FROM fato_producao f
  JOIN dim_municipio m ON m.sk_municipio = f.sk_municipio
  JOIN dim_tempo t ON t.sk_tempo = f.sk_tempo
  GROUP BY m.uf, t.ano)
, l AS (SELECT *, LAG(producao_t) OVER (PARTITION BY uf ORDER BY ano) AS prev FROM g)
SELECT uf, ano, CAST(producao_t AS DECIMAL(28,2)) AS producao_t,
       CAST(prev AS DECIMAL(28,2)) AS producao_ano_anterior,
       {_pct_half_away('producao_t - prev', 'prev')} AS variacao_pct
FROM l
"""

YOY_BY_STATE_PRODUCT_SQL = _V + f"""
, g AS (SELECT uf, produto, ano, SUM(quantidade_t) AS producao_t FROM v GROUP BY uf, produto, ano)
, l AS (SELECT *, LAG(producao_t) OVER (PARTITION BY uf, produto ORDER BY ano) AS prev FROM g)
SELECT uf, produto, ano, CAST(producao_t AS DECIMAL(28,2)) AS producao_t,
       CAST(prev AS DECIMAL(28,2)) AS producao_ano_anterior,
       {_pct_half_away('producao_t - prev', 'prev')} AS variacao_pct
FROM l
"""

HALF_VOLUME_COUNT_SQL = _V + """
, names AS (SELECT municipio, COALESCE(SUM(quantidade_t), 0) AS t FROM v
            WHERE ano = (SELECT MAX(ano) FROM v) GROUP BY municipio)
, run AS (SELECT t, SUM(t) OVER (ORDER BY t DESC, municipio ROWS BETWEEN UNBOUNDED PRECEDING
                                 AND CURRENT ROW) AS acc FROM names)
SELECT (SELECT MAX(ano) FROM v) AS ano,
       COUNT(*) FILTER (WHERE acc * 2 <= (SELECT SUM(t) FROM names)) + 1 AS n_para_metade,
       (SELECT COUNT(*) FROM names) AS universo
FROM run
"""

TOP_N_SHARE_SQL = _V + """
, names AS (SELECT municipio, COALESCE(SUM(quantidade_t), 0) AS t FROM v
            WHERE ano = (SELECT MAX(ano) FROM v) GROUP BY municipio)
, top AS (SELECT t FROM names ORDER BY t DESC, municipio LIMIT 50)
SELECT (SELECT MAX(ano) FROM v) AS ano, 50 AS n,
       CASE WHEN (SELECT COUNT(*) FROM names) <= 50 THEN 1.0
            ELSE CAST((SELECT SUM(t) FROM top) AS DOUBLE)
                 / NULLIF(CAST((SELECT SUM(t) FROM names) AS DOUBLE), 0) END AS participacao
"""

TOP_MUNICIPALITIES_SQL = f"""
WITH g AS (
  SELECT m.municipio, m.uf, SUM(f.quantidade_t) AS producao_t, SUM(f.area_colhida_ha) AS area
  FROM fato_producao f
  JOIN dim_municipio m ON m.sk_municipio = f.sk_municipio
  JOIN dim_produto p ON p.sk_produto = f.sk_produto
  JOIN dim_tempo t ON t.sk_tempo = f.sk_tempo
  WHERE p.produto = 'Soja (em grão)' AND t.ano = (SELECT MAX(ano) FROM dim_tempo)
  GROUP BY m.municipio, m.uf)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY producao_t DESC NULLS LAST, municipio, uf) AS INTEGER)
         AS posicao,
       municipio, uf, CAST(producao_t AS DECIMAL(28,2)) AS producao_t,
       CAST(area AS DECIMAL(28,2)) AS area_colhida_ha, {_div('producao_t', 'area')} AS rendimento_t_ha
FROM g ORDER BY posicao LIMIT 10
"""

TOP_MUNICIPALITIES_BY_CROP_YEAR_SQL = _V + f"""
, g AS (SELECT produto, ano, municipio, uf, SUM(quantidade_t) AS producao_t,
               SUM(area_colhida_ha) AS area FROM v GROUP BY produto, ano, municipio, uf)
, r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY produto, ano
                                     ORDER BY producao_t DESC NULLS LAST, municipio, uf) AS pos FROM g)
SELECT produto, ano, CAST(pos AS INTEGER) AS posicao, municipio, uf,
       CAST(producao_t AS DECIMAL(28,2)) AS producao_t, CAST(area AS DECIMAL(28,2)) AS area_colhida_ha,
       {_div('producao_t', 'area')} AS rendimento_t_ha
FROM r WHERE pos <= 10
"""

CONCENTRATION_BY_CROP_SQL = _V + """
, names AS (SELECT produto, ano, municipio, COALESCE(SUM(quantidade_t), 0) AS t FROM v
            GROUP BY produto, ano, municipio)
, run AS (SELECT *, SUM(t) OVER (PARTITION BY produto, ano ORDER BY t DESC, municipio
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS acc,
                 ROW_NUMBER() OVER (PARTITION BY produto, ano ORDER BY t DESC, municipio) AS rn,
                 SUM(t) OVER (PARTITION BY produto, ano) AS total,
                 COUNT(*) OVER (PARTITION BY produto, ano) AS universo
          FROM names)
SELECT produto, ano, COUNT(*) FILTER (WHERE acc * 2 <= total) + 1 AS n_para_metade,
       MAX(universo) AS universo,
       CASE WHEN MAX(total) = 0 THEN NULL WHEN MAX(universo) <= 50 THEN 1.0
            ELSE CAST(SUM(t) FILTER (WHERE rn <= 50) AS DOUBLE) / CAST(MAX(total) AS DOUBLE) END
         AS top50
FROM run GROUP BY produto, ano
"""

IMPLIED_PRICE_BY_CROP_SQL = _V + """
, g AS (SELECT produto, ano, COALESCE(SUM(valor_producao_mil_reais), 0) AS val,
               COALESCE(SUM(quantidade_t), 0) AS q FROM v GROUP BY produto, ano)
SELECT produto, ano, CAST(val AS DECIMAL(28,2)) AS valor_mil_reais, CAST(q AS DECIMAL(28,2)) AS producao_t,
       CAST(val AS DOUBLE) * 1000 / NULLIF(CAST(q AS DOUBLE), 0) AS r_por_t FROM g
"""

LOSS_BY_REGION_YEAR_SQL = _V + """
, g AS (SELECT regiao, produto, ano, COALESCE(SUM(area_plantada_ha), 0) AS p,
               COALESCE(SUM(area_colhida_ha), 0) AS c
        FROM v GROUP BY regiao, produto, ano HAVING COALESCE(SUM(area_plantada_ha), 0) >= 100000)
SELECT regiao, produto, ano, CAST(p AS DECIMAL(28,2)) AS plantada_ha, CAST(c AS DECIMAL(28,2)) AS colhida_ha,
       (1 - CAST(c AS DOUBLE) / NULLIF(CAST(p AS DOUBLE), 0)) * 100 AS perda_pct FROM g
"""

PRODUCTION_BY_REGION_YEAR_SQL = _V + f"""
SELECT regiao, ano, CAST(SUM(area_plantada_ha) AS DECIMAL(28,2)) AS area_plantada_ha,
       CAST(SUM(area_colhida_ha) AS DECIMAL(28,2)) AS area_colhida_ha,
       CAST(SUM(quantidade_t) AS DECIMAL(28,2)) AS producao_t,
       CAST(SUM(valor_producao_mil_reais) AS DECIMAL(28,2)) AS valor_mil_reais,
       {_div('SUM(quantidade_t)', 'SUM(area_colhida_ha)')} AS rendimento_t_ha
FROM v GROUP BY regiao, ano
"""

STATE_SHARE_BY_YEAR_SQL = _V + """
, g AS (SELECT ano, uf, COALESCE(SUM(quantidade_t), 0) AS q FROM v GROUP BY ano, uf)
SELECT ano, uf, CAST(q AS DECIMAL(28,2)) AS producao_t,
       CAST(q AS DOUBLE) / NULLIF(CAST(SUM(q) OVER (PARTITION BY ano) AS DOUBLE), 0) AS participacao
FROM g
"""

AREA_YIELD_DECOMPOSITION_SQL = _V + """
, g AS (SELECT uf, produto, ano, COALESCE(SUM(quantidade_t), 0) AS q,
               COALESCE(SUM(area_colhida_ha), 0) AS a FROM v GROUP BY uf, produto, ano)
, y AS (SELECT MIN(ano) AS a0, MAX(ano) AS a1 FROM v)
, p AS (SELECT g0.uf, g0.produto, g0.q AS q0, g0.a AS a0, g1.q AS q1, g1.a AS a1
        FROM g g0 JOIN g g1 ON g0.uf = g1.uf AND g0.produto = g1.produto
        WHERE g0.ano = (SELECT a0 FROM y) AND g1.ano = (SELECT a1 FROM y)
          AND g0.q > 0 AND g0.a > 0 AND g1.q > 0 AND g1.a > 0)
, e AS (SELECT uf, produto, q0, q1,
               ln(CAST(q1 AS DOUBLE) / CAST(q0 AS DOUBLE)) AS crescimento,
               ln(CAST(a1 AS DOUBLE) / CAST(a0 AS DOUBLE)) AS efeito_area,
               ln((CAST(q1 AS DOUBLE) / CAST(a1 AS DOUBLE)) / (CAST(q0 AS DOUBLE) / CAST(a0 AS DOUBLE)))
                 AS efeito_rendimento FROM p)
SELECT uf, produto, CAST(q0 AS DECIMAL(28,2)) AS producao_inicial, CAST(q1 AS DECIMAL(28,2)) AS producao_final,
       crescimento, efeito_area, efeito_rendimento, efeito_area / NULLIF(crescimento, 0) AS participacao_area
FROM e
"""

REGION_YIELD_WITHIN_CROP_SQL = _V + f"""
, g AS (SELECT produto, regiao, ano, SUM(quantidade_t) AS q, SUM(area_colhida_ha) AS a
        FROM v GROUP BY produto, regiao, ano)
, n AS (SELECT produto, ano, {_div('SUM(quantidade_t)', 'SUM(area_colhida_ha)')} AS nat
        FROM v GROUP BY produto, ano)
SELECT g.produto, g.regiao, g.ano, CAST(g.q AS DECIMAL(28,2)) AS producao_t,
       CAST(g.a AS DECIMAL(28,2)) AS area_colhida_ha, {_div('g.q', 'g.a')} AS rendimento_t_ha,
       NULLIF({_div('g.q', 'g.a')}, 0) / NULLIF(n.nat, 0) AS indice
FROM g JOIN n ON n.produto = g.produto AND n.ano = g.ano
"""

CROP_MIX_EFFECT_SQL = _V + """
, g AS (SELECT regiao, produto, ano, CAST(SUM(quantidade_t) AS DOUBLE) AS q,
               CAST(SUM(area_colhida_ha) AS DOUBLE) AS a
        FROM v GROUP BY regiao, produto, ano HAVING SUM(quantidade_t) IS NOT NULL AND SUM(area_colhida_ha) > 0)
, r AS (SELECT regiao, ano, SUM(q) AS q, SUM(a) AS a FROM g GROUP BY regiao, ano)
, n AS (SELECT ano, SUM(q) AS q, SUM(a) AS a FROM g GROUP BY ano)
, c AS (SELECT g.ano, produto, SUM(g.q) / SUM(g.a) AS y, SUM(g.a) / ANY_VALUE(n.a) AS s
        FROM g JOIN n ON n.ano = g.ano GROUP BY g.ano, produto)
SELECT r.regiao, r.ano, ANY_VALUE(r.q / r.a) AS rendimento_t_ha, ANY_VALUE(n.q / n.a) AS rendimento_nacional,
       SUM((COALESCE(g.a / r.a, 0) - c.s) * c.y) AS efeito_mix,
       SUM(COALESCE(g.a / r.a * (g.q / g.a - c.y), 0)) AS efeito_rendimento
FROM r JOIN n ON n.ano = r.ano JOIN c ON c.ano = r.ano
LEFT JOIN g ON g.ano = r.ano AND g.produto = c.produto AND g.regiao IS NOT DISTINCT FROM r.regiao
GROUP BY r.regiao, r.ano
"""

YIELD_TREND_BY_STATE_SQL = _V + f"""
, y AS (SELECT uf, produto, ano, {_div('SUM(quantidade_t)', 'SUM(area_colhida_ha)')} AS y
        FROM v GROUP BY uf, produto, ano)
, s AS (SELECT uf, produto, COUNT(*) AS n, regr_slope(y, ano) AS slope, AVG(y) AS my,
               AVG(CAST(ano AS DOUBLE)) AS mx, MIN(y) AS ymin, MAX(y) AS ymax, corr(y, ano) AS r
        FROM y WHERE y IS NOT NULL GROUP BY uf, produto HAVING COUNT(*) >= 3)
SELECT uf, produto, n AS n_anos, slope AS tendencia_t_ha_ano, my + slope * (2000 - mx) AS rendimento_2000,
       CASE WHEN ymax <> ymin THEN r * r END AS r2
FROM s
"""

ORPHAN_COUNTS_SQL = """
SELECT 'municipio' AS dimensao, COUNT(*) AS orfas FROM fato_producao f
  WHERE NOT EXISTS (SELECT 1 FROM dim_municipio d WHERE d.sk_municipio = f.sk_municipio)
UNION ALL
SELECT 'produto', COUNT(*) FROM fato_producao f
  WHERE NOT EXISTS (SELECT 1 FROM dim_produto d WHERE d.sk_produto = f.sk_produto)
UNION ALL
SELECT 'tempo', COUNT(*) FROM fato_producao f
  WHERE NOT EXISTS (SELECT 1 FROM dim_tempo d WHERE d.sk_tempo = f.sk_tempo)
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'dim_municipio' AS tabela, COUNT(*) AS linhas FROM dim_municipio
UNION ALL SELECT 'dim_produto', COUNT(*) FROM dim_produto
UNION ALL SELECT 'dim_tempo', COUNT(*) FROM dim_tempo
UNION ALL SELECT 'fato_producao', COUNT(*) FROM fato_producao
"""

TOTAL_LOSS_EVENTS_SQL = _V + """
, g AS (SELECT uf, produto, ano,
               COUNT(DISTINCT CASE WHEN area_plantada_ha > 0 AND area_colhida_ha = 0
                                   THEN cod_municipio END) AS municipios,
               SUM(CASE WHEN area_plantada_ha > 0 AND area_colhida_ha = 0
                        THEN area_plantada_ha END) AS perdida,
               COALESCE(SUM(area_plantada_ha), 0) AS plantada
        FROM v GROUP BY uf, produto, ano)
SELECT uf, produto, ano, municipios, CAST(perdida AS DECIMAL(28,2)) AS plantada_perdida_ha,
       CAST(perdida AS DOUBLE) / NULLIF(CAST(plantada AS DOUBLE), 0) * 100 AS perdida_pct
FROM g WHERE municipios > 0
"""
