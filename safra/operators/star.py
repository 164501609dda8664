"""The denormalised star view that every analysis starts from.

The fact is inner-joined to the requested dimensions on their surrogate
keys: fact rows without a match drop, repeated fact rows count each time.
Each dimension's surrogate key is unique, so a fact row matches at most one
row per dimension and sums over the view equal sums over the fact.

No join strategy is forced. Spark broadcasts a dimension only when its size
statistics are under ``spark.sql.autoBroadcastJoinThreshold`` (and AQE
re-plans with the real size at run time); a larger municipality dimension
falls back to a sort-merge join, with AQE splitting skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from safra.sources.star import Star

DIMENSIONS = {
    "municipio": ("dim_municipio", "sk_municipio",
                  ("cod_municipio", "municipio", "uf", "regiao")),
    "produto": ("dim_produto", "sk_produto", ("produto", "grupo")),
    "tempo": ("dim_tempo", "sk_tempo", ("ano", "decada", "data_referencia")),
}

FACT_COLUMNS = ("sk_municipio", "sk_produto", "sk_tempo", "area_plantada_ha",
                "area_colhida_ha", "quantidade_t", "valor_producao_mil_reais",
                "perda_area_ha", "flag_area_inconsistente")

STAR_JOIN_COLUMNS = ("sk_municipio", "sk_produto", "sk_tempo", "cod_municipio", "municipio",
                     "uf", "regiao", "produto", "grupo", "ano", "decada", "data_referencia",
                     "area_plantada_ha", "area_colhida_ha", "quantidade_t",
                     "valor_producao_mil_reais", "perda_area_ha", "flag_area_inconsistente")


def star_view(star: Star, dims: tuple[str, ...] = ("municipio", "produto", "tempo"),
              columns: tuple[str, ...] | None = None) -> DataFrame:
    """Fact inner-joined to `dims`; `columns` prunes the output (and the scans)."""
    tables = star.tables()
    wanted = set(columns) if columns is not None else None
    view = star.fato_producao
    if wanted is not None:
        keys = {DIMENSIONS[d][1] for d in dims}
        view = view.select(*[c for c in FACT_COLUMNS if c in wanted or c in keys])
    for d in dims:
        table, key, attrs = DIMENSIONS[d]
        dim = tables[table]
        keep = [a for a in attrs if wanted is None or a in wanted]
        view = view.join(dim.select(key, *keep), key, "inner")
    if wanted is not None:
        view = view.select(*[c for c in STAR_JOIN_COLUMNS if c in wanted])
    return view


def full_view(star: Star) -> DataFrame:
    """All fact columns with all attributes of the three dimensions."""
    return star_view(star).select(*STAR_JOIN_COLUMNS)
