"""The headline figures of the star as one small table of typed values.

Each finding is a few measures: coverage, concentration, yield change, area loss
and implied price. A finding whose precondition does not hold has status
``unavailable`` and the others are still computed: preconditions are evaluated in
the plan, not raised.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from safra import lookups
from safra.operators import analytics as A
from safra.sources.star import Star

AVAILABLE, UNAVAILABLE = "ok", "unavailable"


def _measures(row: DataFrame, finding: str, available: Column, measures: dict[str, tuple[str, str, Column | None]]
              ) -> DataFrame:
    """One row for each measure (name: column, unit, what it is about) of a one-row result."""
    ok = F.coalesce(available, F.lit(False))
    values = [F.struct(F.lit(name).alias("measure"), F.when(ok, F.col(column).cast("double")).alias("value"),
                       F.lit(unit).alias("unit"),
                       F.when(ok, F.lit(None) if about is None else about).cast("string").alias("about"))
              for name, (column, unit, about) in measures.items()]
    return row.select(F.lit(finding).alias("finding"),
                      F.when(ok, AVAILABLE).otherwise(UNAVAILABLE).alias("status"),
                      F.explode(F.array(*values)).alias("m")).select("finding", "m.*", "status")


def _one_row(*results: DataFrame) -> DataFrame:
    """The columns of several results of at most one row, NULL where a result is empty."""
    all_rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), results)
    return all_rows.agg(*[F.max(c).alias(c) for c in all_rows.columns])


def analysis_findings(star: Star, participacao_minima: float = lookups.MIN_SHARE,
                      area_minima: float = lookups.MIN_AREA_HA, largest: int = 50) -> DataFrame:
    """(finding, measure, value, unit, about, status); about names the state, crop or year of a value."""
    year = F.col("ano").cast("string")
    coverage = _measures(A.coverage(star), "coverage", F.col("linhas") > 0, {
        "fact_rows": ("linhas", "rows", None), "municipalities": ("municipios", "names", None),
        "crops": ("produtos", "names", None), "years": ("anos", "years", None),
        "unknown_tonnes": ("pct_quantidade_nula", "%", None)})
    concentration = _measures(
        _one_row(A.half_volume_count(star), A.top_n_share(star, largest)), "concentration", F.col("ano").isNotNull(), {
            f"share_of_largest_{largest}": ("participacao", "fraction", year),
            "municipalities_for_half": ("n_para_metade", "municipalities", year),
            "producing_municipalities": ("universo", "municipalities", year)})
    change = _measures(A.yield_extremes(star, participacao_minima, strict=False), "yield_change",
                       (F.col("n_ufs") >= 2) & F.col("melhor_uf").isNotNull(), {
                           "best_state": ("melhor_var_pct", "%", F.col("melhor_uf")),
                           "worst_state": ("pior_var_pct", "%", F.col("pior_uf")),
                           "states_compared": ("n_ufs", "states", None)})
    worst = A.worst_loss(star, area_minima, strict=False).select("uf", "produto", "ano", "perda_pct")
    national = A.national_loss(star).select(F.col("perda_pct").alias("nacional"))
    loss = _measures(_one_row(worst, national), "area_loss", F.col("uf").isNotNull(), {
        "national": ("nacional", "%", None),
        "worst_group": ("perda_pct", "%", F.concat_ws(", ", "uf", "produto", year))})
    price = _measures(A.implied_price_change(star), "implied_price", F.col("var_pct").isNotNull(), {
        "first_year": ("preco_inicial", "BRL/t", F.col("ano_inicial")),
        "last_year": ("preco_final", "BRL/t", F.col("ano_final")), "change": ("var_pct", "%", None)})
    return reduce(DataFrame.unionByName, [coverage, concentration, change, loss, price])
