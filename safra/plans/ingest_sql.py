"""The ingestion rules stated as SQL over the extract table, to check the Spark jobs.

The statements build on one chain of named steps: parsed files, file checks,
resolved records, typed records, first rows, the wide table, the dimensions
and the fact. Each constant selects the step its query returns.
"""

from __future__ import annotations

from safra import lookups

# White space trimmed from every field (the Unicode set, as in Python's str.strip).
_TRIM_WS = (r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
            r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
# White space of the state-suffix pattern (Java's Unicode \s, without the separators).
_SUFFIX_WS = (r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
              r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
_DECIMAL = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"


def _trim(c: str) -> str:
    return f"regexp_replace({c}, '^{_TRIM_WS}+|{_TRIM_WS}+$', '', 'g')"


def _whole(c: str, t: str) -> str:
    d = f"(CASE WHEN regexp_full_match({c}, '{_DECIMAL}') THEN TRY_CAST({c} AS DECIMAL(38,8)) END)"
    return f"(CASE WHEN {d} = floor({d}) THEN TRY_CAST({d} AS {t}) END)"


def _role(letter: str, term: str) -> str:
    return (f"list_filter(hk, lambda k: k LIKE 'D%{letter}' "
            f"AND contains(lower(parsed[1][k]), '{term}'))[1]")


_MARKERS = ", ".join(f"'{m}'" for m in lookups.NULL_MARKERS)
_CAMPO = " ".join(f"WHEN starts_with(variavel, '{label}') THEN '{col}'"
                  for label, col in lookups.VARIABLES.items())
_STATES = ", ".join(f"({code}, '{uf}')" for code, uf in lookups.STATE_BY_CODE.items())
_REGIONS = ", ".join(f"('{uf}', '{reg}')" for uf, reg in lookups.REGION_BY_STATE.items())
_PLACE = lookups.PLACE_TERMS

_FILES = f"""
WITH states(code, uf) AS (VALUES {_STATES})
, regions(uf, regiao) AS (VALUES {_REGIONS})
, f AS (SELECT file_id, file_name, trim(body) AS b FROM extract_files)
, p0 AS (
  SELECT file_id, file_name,
         CASE WHEN json_valid(b) AND json_type(b) = 'ARRAY'
              THEN json_transform(b, '["MAP(VARCHAR, VARCHAR)"]') END AS a,
         CASE WHEN json_valid(b) AND json_type(b) = 'ARRAY' AND json_array_length(b) > 0
              THEN json_keys(b, '$[0]') END AS hk
  FROM f)
, p AS (
  SELECT file_id, file_name, hk,
         CASE WHEN NOT list_bool_or(list_transform(a, lambda x: x IS NULL)) OR len(a) = 0
              THEN a END AS parsed
  FROM p0)
, roles AS (
  SELECT *,
         coalesce({_role('C', _PLACE[0])}, {_role('C', _PLACE[1])}) AS k_cod,
         coalesce({_role('N', _PLACE[0])}, {_role('N', _PLACE[1])}) AS k_local,
         {_role('N', lookups.VARIABLE_TERM)} AS k_var,
         {_role('C', lookups.YEAR_TERM)} AS k_ano,
         {_role('N', lookups.CROP_TERM)} AS k_prod
  FROM p)
, checked AS (
  SELECT *,
         CASE WHEN parsed IS NULL THEN 'not_json'
              WHEN len(parsed) = 0 THEN 'empty'
              WHEN len(parsed) = 1 THEN 'header_only'
              WHEN k_cod IS NULL OR k_local IS NULL OR k_var IS NULL OR k_ano IS NULL
                   OR k_prod IS NULL THEN 'unresolved'
              ELSE 'ok' END AS status,
         CASE WHEN parsed IS NOT NULL THEN CAST(greatest(len(parsed) - 1, 0) AS BIGINT) END
           AS records
  FROM roles)
"""

EXTRACT_FILE_CHECK_SQL = _FILES + "SELECT file_id, file_name, status, records FROM checked"

_RESOLVED = _FILES + """
, exploded AS (
  SELECT file_name AS source_file, k_cod, k_local, k_var, k_ano, k_prod,
         unnest(parsed) AS r, CAST(generate_subscripts(parsed, 1) - 1 AS BIGINT) AS pos
  FROM checked WHERE status = 'ok')
, resolved AS (
  SELECT source_file, pos, r[k_cod] AS cod_local, r[k_local] AS local, r[k_var] AS variavel,
         r[k_ano] AS ano, r[k_prod] AS produto, r['V'] AS V
  FROM exploded WHERE pos > 0)
"""

RESOLVE_DIMENSIONS_SQL = _RESOLVED + "SELECT * FROM resolved"

MARKER_FREQUENCY_SQL = _RESOLVED + f"""
, m AS (SELECT {_trim('variavel')} AS variavel, coalesce({_trim('V')}, '') AS marcador
        FROM resolved)
SELECT variavel, marcador, COUNT(*) AS registros FROM m
WHERE marcador IN ({", ".join(f"'{x}'" for x in lookups.REPORTED_MARKERS)})
GROUP BY variavel, marcador
"""

_TYPED = _RESOLVED + f"""
, trimmed AS (
  SELECT source_file, pos, {_trim('cod_local')} AS cod_local, {_trim('local')} AS local,
         {_trim('variavel')} AS variavel, {_trim('ano')} AS ano, {_trim('produto')} AS produto,
         {_trim('V')} AS v
  FROM resolved)
, typed0 AS (
  SELECT {_whole('cod_local', 'BIGINT')} AS cod_local, {_whole('ano', 'INTEGER')} AS ano,
         produto, CASE {_CAMPO} END AS campo,
         regexp_replace(local, '{_SUFFIX_WS}+(-{_SUFFIX_WS}+[A-Z]{{2}}|\\([A-Z]{{2}}\\))$', '') AS municipio,
         CASE WHEN v IN ({_MARKERS}) THEN NULL
              WHEN regexp_full_match(v, '{_DECIMAL}') THEN TRY_CAST(v AS DECIMAL(18,2)) END
           AS valor,
         source_file, pos
  FROM trimmed)
, typed AS (
  SELECT t.cod_local, t.ano, t.produto, t.campo, t.municipio, s.uf, t.valor, t.source_file, t.pos
  FROM typed0 t LEFT JOIN states s ON s.code = floor(t.cod_local / 100000)
  WHERE t.campo IS NOT NULL AND t.cod_local IS NOT NULL AND t.ano IS NOT NULL
    AND t.produto IS NOT NULL)
"""

CONFLICTING_RECORDS_SQL = _TYPED + """
, g AS (SELECT cod_local, ano, produto, campo, COUNT(*) AS registros,
               COUNT(DISTINCT valor) + MAX(CASE WHEN valor IS NULL THEN 1 ELSE 0 END) AS valores,
               arg_min(valor, (source_file, pos)) AS valor_mantido,
               min(source_file) AS arquivo_mantido
        FROM typed GROUP BY cod_local, ano, produto, campo HAVING COUNT(*) >= 2)
SELECT cod_local, ano, produto, campo, registros, CAST(valores AS BIGINT) AS valores,
       valor_mantido, arquivo_mantido FROM g
"""

REVISION_HISTORY_SQL = _TYPED + """
, per_file AS (
  SELECT t.cod_local, t.ano, t.produto, t.campo, t.source_file, e.fetched_at, e.file_id,
         t.valor
  FROM typed t JOIN extract_files e ON e.file_name = t.source_file
  QUALIFY row_number() OVER (PARTITION BY t.cod_local, t.ano, t.produto, t.campo, t.source_file
                             ORDER BY t.pos) = 1)
, opened AS (
  SELECT * FROM per_file
  WINDOW o AS (PARTITION BY cod_local, ano, produto, campo ORDER BY fetched_at, source_file, file_id)
  QUALIFY row_number() OVER o = 1 OR valor IS DISTINCT FROM lag(valor) OVER o)
SELECT cod_local, ano, produto, campo, CAST(row_number() OVER o AS INTEGER) AS versao, valor,
       fetched_at AS valido_de, lead(fetched_at) OVER o AS valido_ate, source_file AS arquivo
FROM opened WINDOW o AS (PARTITION BY cod_local, ano, produto, campo ORDER BY fetched_at, source_file, file_id)
"""

_CLEAN = _TYPED + """
, clean AS (
  SELECT cod_local, ano, produto, campo, municipio, uf, valor, source_file, pos FROM (
    SELECT *, row_number() OVER (PARTITION BY cod_local, ano, produto, campo
                                 ORDER BY source_file, pos) AS rn FROM typed)
  WHERE rn = 1)
"""

CLEAN_LONG_RECORDS_SQL = _CLEAN + "SELECT * FROM clean"

UNKNOWN_STATE_CODES_SQL = _CLEAN + """
SELECT cod_local, COUNT(*) AS registros, COUNT(DISTINCT source_file) AS arquivos
FROM clean WHERE uf IS NULL GROUP BY cod_local
"""

_MEASURES = lookups.MEASURES
_PIVOT = ", ".join(f"CAST(max(CASE WHEN campo = '{m}' THEN valor END) AS DECIMAL(18,2)) AS {m}"
                   for m in _MEASURES)
_ANY = " OR ".join(f"{m} IS NOT NULL" for m in _MEASURES)

_WIDE = _CLEAN + f"""
, known AS (SELECT * FROM clean WHERE uf IS NOT NULL)
, names AS (
  SELECT cod_local, municipio FROM (
    SELECT cod_local, municipio, row_number() OVER (PARTITION BY cod_local
                                                    ORDER BY ano DESC, source_file, pos) AS rn
    FROM known)
  WHERE rn = 1 AND municipio IS NOT NULL)
, piv AS (SELECT cod_local, uf, ano, produto, {_PIVOT} FROM known
            GROUP BY cod_local, uf, ano, produto)
, wide AS (
  SELECT p.cod_local, n.municipio, p.uf, p.ano, p.produto, {", ".join(f"p.{m}" for m in _MEASURES)},
         p.area_colhida_ha > p.area_plantada_ha AS flag_area_inconsistente
  FROM piv p JOIN names n ON n.cod_local = p.cod_local
  WHERE {_ANY})
"""

WIDE_MEASURES_SQL = _WIDE + "SELECT * FROM wide"

_STAR = _WIDE + """
, dim_m AS (
  SELECT row_number() OVER (ORDER BY d.cod_local) AS sk_municipio, d.cod_local AS cod_municipio,
         d.municipio, d.uf, r.regiao
  FROM (SELECT DISTINCT cod_local, municipio, uf FROM wide) d
  LEFT JOIN regions r ON r.uf = d.uf)
, dim_p AS (
  SELECT row_number() OVER (ORDER BY produto) AS sk_produto, produto, 'Grãos' AS grupo
  FROM (SELECT DISTINCT produto FROM wide))
, dim_t AS (
  SELECT row_number() OVER (ORDER BY ano) AS sk_tempo, CAST(ano AS SMALLINT) AS ano,
         CAST(ano // 10 * 10 AS SMALLINT) AS decada, make_date(ano, 12, 31) AS data_referencia
  FROM (SELECT DISTINCT ano FROM wide))
, fact AS (
  SELECT m.sk_municipio, p.sk_produto, t.sk_tempo, w.area_plantada_ha, w.area_colhida_ha,
         w.quantidade_t, w.valor_producao_mil_reais,
         CAST(round_even(w.area_plantada_ha - w.area_colhida_ha, 1) AS DECIMAL(18,2))
           AS perda_area_ha,
         w.flag_area_inconsistente,
         m.cod_municipio, m.municipio, m.uf, m.regiao, p.produto, w.ano
  FROM wide w
  JOIN dim_m m ON m.cod_municipio = w.cod_local
  JOIN dim_p p ON p.produto = w.produto
  JOIN dim_t t ON t.ano = w.ano)
"""

DIM_MUNICIPALITY_SQL = _STAR + "SELECT * FROM dim_m"
DIM_PRODUCT_SQL = _STAR + "SELECT * FROM dim_p"
DIM_TIME_SQL = _STAR + "SELECT * FROM dim_t"

BUILD_FACT_SQL = _STAR + """
SELECT sk_municipio, sk_produto, sk_tempo, area_plantada_ha, area_colhida_ha, quantidade_t,
       valor_producao_mil_reais, perda_area_ha, flag_area_inconsistente FROM fact
"""

INGEST_EXTRACTS_TO_STAR_SQL = _STAR + """
SELECT cod_municipio, municipio, uf, regiao, produto, ano, area_plantada_ha, area_colhida_ha,
       quantidade_t, valor_producao_mil_reais, perda_area_ha, flag_area_inconsistente FROM fact
"""

_WIDE_COLUMNS = ("cod_local", "municipio", "uf", "ano", "produto", *_MEASURES,
                 "flag_area_inconsistente")

NULL_PROFILE_SQL = _WIDE + " UNION ALL ".join(
    f"SELECT '{c}' AS coluna, round_even(100.0 * COUNT(*) FILTER (WHERE {c} IS NULL) / COUNT(*), 2)"
    f" AS pct_nulos FROM wide" for c in _WIDE_COLUMNS)

INGEST_AUDIT_SQL = _STAR + """
SELECT 'read' AS stage, file_name AS metric, records AS value FROM checked WHERE status = 'ok'
UNION ALL SELECT 'read', 'total', CAST(COALESCE(SUM(records), 0) AS BIGINT) FROM checked
  WHERE status = 'ok'
UNION ALL SELECT 'clean', 'before', COUNT(*) FROM resolved
UNION ALL SELECT 'clean', 'after', COUNT(*) FROM clean
UNION ALL SELECT 'clean', 'dropped', (SELECT COUNT(*) FROM resolved) - (SELECT COUNT(*) FROM clean)
UNION ALL SELECT 'clean', 'variables', COUNT(DISTINCT campo) FROM clean
UNION ALL SELECT 'clean', 'crops', COUNT(DISTINCT produto) FROM clean
UNION ALL SELECT 'pivot', 'unknown_state', COUNT(*) FILTER (WHERE uf IS NULL) FROM clean
UNION ALL SELECT 'pivot', 'rows', COUNT(*) FROM wide
UNION ALL SELECT 'fact', 'rows', COUNT(*) FROM fact
"""
