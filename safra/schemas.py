"""Typed schemas of the star and of the raw and staging layouts."""

from __future__ import annotations

from pyspark.sql import types as T

DEC = T.DecimalType(18, 2)

DIM_MUNICIPIO = T.StructType([
    T.StructField("sk_municipio", T.LongType()),
    T.StructField("cod_municipio", T.LongType()),
    T.StructField("municipio", T.StringType()),
    T.StructField("uf", T.StringType()),
    T.StructField("regiao", T.StringType()),
])

DIM_PRODUTO = T.StructType([
    T.StructField("sk_produto", T.LongType()),
    T.StructField("produto", T.StringType()),
    T.StructField("grupo", T.StringType()),
])

DIM_TEMPO = T.StructType([
    T.StructField("sk_tempo", T.LongType()),
    T.StructField("ano", T.ShortType()),
    T.StructField("decada", T.ShortType()),
    T.StructField("data_referencia", T.DateType()),
])

FATO_PRODUCAO = T.StructType([
    T.StructField("sk_municipio", T.LongType()),
    T.StructField("sk_produto", T.LongType()),
    T.StructField("sk_tempo", T.LongType()),
    T.StructField("area_plantada_ha", DEC),
    T.StructField("area_colhida_ha", DEC),
    T.StructField("quantidade_t", DEC),
    T.StructField("valor_producao_mil_reais", DEC),
    T.StructField("perda_area_ha", DEC),
    T.StructField("flag_area_inconsistente", T.BooleanType()),
])

STAR: dict[str, T.StructType] = {
    "dim_municipio": DIM_MUNICIPIO,
    "dim_produto": DIM_PRODUTO,
    "dim_tempo": DIM_TEMPO,
    "fato_producao": FATO_PRODUCAO,
}

# Primary keys of the warehouse tables.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "dim_municipio": ("sk_municipio",),
    "dim_produto": ("sk_produto",),
    "dim_tempo": ("sk_tempo",),
    "fato_producao": ("sk_municipio", "sk_produto", "sk_tempo"),
}

# NOT NULL columns of the warehouse tables.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "dim_municipio": ("sk_municipio", "cod_municipio", "municipio", "uf"),
    "dim_produto": ("sk_produto", "produto", "grupo"),
    "dim_tempo": ("sk_tempo", "ano", "decada"),
    "fato_producao": ("sk_municipio", "sk_produto", "sk_tempo"),
}

# Maximum text widths (characters) of the warehouse tables.
WIDTHS: dict[str, dict[str, int]] = {
    "dim_municipio": {"municipio": 120, "uf": 2, "regiao": 20},
    "dim_produto": {"produto": 80, "grupo": 40},
    "dim_tempo": {},
    "fato_producao": {},
}

# Foreign keys of the fact: (column, dimension table).
FOREIGN_KEYS: tuple[tuple[str, str, str], ...] = (
    ("fk_municipio", "sk_municipio", "dim_municipio"),
    ("fk_produto", "sk_produto", "dim_produto"),
    ("fk_tempo", "sk_tempo", "dim_tempo"),
)

# Raw extract files as downloaded.
EXTRACT_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])
