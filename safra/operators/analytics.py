"""Analyses of the production star.

Every analysis is a lazy ``Star -> DataFrame`` function. Two rules hold
throughout: yield is a ratio of sums, never a mean of row yields, and an
unknown figure is NULL, never zero. Each function documents whether a sum
with no values is NULL (warehouse queries) or 0 (analysis scripts).

Scale: the fact is scanned once and aggregated first. State, region, crop
and year are bounded domains (27 states, 5 regions, a few dozen crops and
years), so tables keyed by them stay small whatever the data volume, and the
windows over them (latest year, national totals, lags) are cheap. Only
rankings over municipalities work on data that grows; those use the
range-partitioned helpers of :mod:`safra.operators.ordered` or per-group
top-k windows that Spark limits before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from safra import lookups
from safra.functions import exact_sum, ratio, rounded_percent, zero_sum
from safra.operators.guards import require_rows
from safra.operators.ordered import rank_desc, running_total, running_totals
from safra.operators.star import full_view, star_view
from safra.sources.star import Star
from safra.workspace import pin

ALL_DIMS = ("municipio", "produto", "tempo")
D28 = "decimal(28,2)"


def _view(star: Star, *cols: str, dims: tuple[str, ...] = ALL_DIMS) -> DataFrame:
    v = star_view(star, dims, columns=cols)
    return v.withColumn("ano", F.col("ano").cast("int")) if "ano" in cols else v


def _yield(q: Column | str, a: Column | str) -> Column:
    """Tonnes per hectare; NULL when either sum is NULL or the area is 0."""
    return ratio(q, a)


def _loss_pct(planted: Column | str, harvested: Column | str) -> Column:
    """(1 - harvested / planted) * 100, unrounded; NULL when planted is 0."""
    return (F.lit(1.0) - ratio(harvested, planted)) * 100


# ----------------------------------------------------------------- the view

def star_join(star: Star) -> DataFrame:
    """The fact with every attribute of its three dimensions."""
    return full_view(star).withColumn("sk_municipio", F.col("sk_municipio").cast("long"))


# ------------------------------------------------------- warehouse queries

def weighted_yield(star: Star) -> DataFrame:
    """Tonnes per harvested hectare per (uf, produto, ano); NULL-sum semantics."""
    v = _view(star, "uf", "produto", "ano", "quantidade_t", "area_colhida_ha")
    g = v.groupBy("uf", "produto", "ano").agg(
        exact_sum("quantidade_t").alias("producao_t"),
        exact_sum("area_colhida_ha").alias("area_colhida_ha"))
    return g.select("uf", "produto", "ano", F.col("producao_t").cast(D28),
                    F.col("area_colhida_ha").cast(D28),
                    _yield("producao_t", "area_colhida_ha").alias("rendimento_t_ha"))


def annual_production(star: Star) -> DataFrame:
    """Tonnes per year over the fact joined to the year dimension only."""
    v = _view(star, "ano", "quantidade_t", dims=("tempo",))
    return v.groupBy("ano").agg(exact_sum("quantidade_t").cast(D28).alias("producao_t")) \
        .orderBy("ano")


def loss_by_state_product(star: Star) -> DataFrame:
    """Share of planted area not harvested per (uf, produto) over all years.

    Joins the municipality and crop dimensions only. NULL-sum semantics;
    rounded to two decimals with halves away from zero, worst first.
    """
    v = _view(star, "uf", "produto", "area_plantada_ha", "area_colhida_ha",
              dims=("municipio", "produto"))
    g = v.groupBy("uf", "produto").agg(
        exact_sum("area_plantada_ha").alias("plantada_ha"),
        exact_sum("area_colhida_ha").alias("colhida_ha")).where(F.col("plantada_ha") > 0)
    out = g.select("uf", "produto", F.col("plantada_ha").cast(D28), F.col("colhida_ha").cast(D28),
                   rounded_percent(F.col("plantada_ha") - F.col("colhida_ha"),
                                   F.col("plantada_ha")).alias("perda_pct"))
    return out.orderBy(F.col("perda_pct").desc_nulls_last(), "uf", "produto")


def yoy_by_state(star: Star) -> DataFrame:
    """Tonnes per (uf, ano) against the previous observed year of the state."""
    v = _view(star, "uf", "ano", "quantidade_t", dims=("municipio", "tempo"))
    g = v.groupBy("uf", "ano").agg(exact_sum("quantidade_t").alias("producao_t"))
    return _with_previous(g, ["uf"]).select(
        "uf", "ano", "producao_t", "producao_ano_anterior", "variacao_pct")


def yoy_by_state_product(star: Star) -> DataFrame:
    """Tonnes per (uf, produto, ano) against the previous observed year."""
    v = _view(star, "uf", "produto", "ano", "quantidade_t")
    g = v.groupBy("uf", "produto", "ano").agg(exact_sum("quantidade_t").alias("producao_t"))
    return _with_previous(g, ["uf", "produto"]).select(
        "uf", "produto", "ano", "producao_t", "producao_ano_anterior", "variacao_pct")


def _with_previous(g: DataFrame, keys: list[str]) -> DataFrame:
    # One row per key and year: the window holds at most one row per year.
    prev = F.lag("producao_t").over(Window.partitionBy(*keys).orderBy("ano"))
    return g.withColumn("producao_t", F.col("producao_t").cast(D28)) \
        .withColumn("producao_ano_anterior", prev.cast(D28)) \
        .withColumn("variacao_pct", rounded_percent(
            F.col("producao_t") - F.col("producao_ano_anterior"),
            F.col("producao_ano_anterior")))


def orphan_counts(star: Star) -> DataFrame:
    """Fact rows with no matching row in each dimension (always three rows)."""
    marked = mark_orphans(star)
    counts = marked.agg(*[F.count_if(F.col(f"_orphan_{n}")).alias(n)
                          for n in ("municipio", "produto", "tempo")])
    return counts.unpivot([], ["municipio", "produto", "tempo"], "dimensao", "orfas")


def mark_orphans(star: Star) -> DataFrame:
    """Fact keys with `_orphan_<dim>` flags, from one pass over the fact.

    Each dimension contributes its distinct keys, so a repeated dimension key
    does not repeat fact rows.
    """
    f = star.fato_producao.select("sk_municipio", "sk_produto", "sk_tempo")
    for name, dim, key in (("municipio", star.dim_municipio, "sk_municipio"),
                           ("produto", star.dim_produto, "sk_produto"),
                           ("tempo", star.dim_tempo, "sk_tempo")):
        keys = dim.select(key).distinct().withColumn(f"_has_{name}", F.lit(True))
        f = f.join(keys, key, "left").withColumn(
            f"_orphan_{name}", F.col(f"_has_{name}").isNull()).drop(f"_has_{name}")
    return f


def table_row_counts(star: Star) -> DataFrame:
    """Row count of each star table, repeated rows included."""
    parts = [df.agg(F.count(F.lit(1)).alias("linhas")).select(F.lit(name).alias("tabela"), "linhas")
             for name, df in star.tables().items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -------------------------------------------------------- analysis scripts

def coverage(star: Star) -> DataFrame:
    """Rows, distinct names, crops and years, and % of rows without tonnes.

    Each distinct name is one surrogate key of its dimension and sets one bit of a
    bitmap, so that a single pass over the fact counts all three exactly.
    """
    view = star.fato_producao.select("sk_municipio", "sk_produto", "sk_tempo", "quantidade_t")
    counted = {"municipios": (star.dim_municipio, "sk_municipio", "municipio"),
               "produtos": (star.dim_produto, "sk_produto", "produto"), "anos": (star.dim_tempo, "sk_tempo", "ano")}
    for out, (dim, key, name) in counted.items():
        same = Window.partitionBy(name)
        view = view.join(dim.select(key, F.when(F.col(name).isNotNull(), F.min(key).over(same)).alias(out)), key)
    bits = view.groupBy(*[F.bitmap_bucket_number(c).alias(f"{c}_bucket") for c in counted]).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("quantidade_t").isNull()).alias("unknown"),
        *[F.bitmap_construct_agg(F.bitmap_bit_position(c)).alias(c) for c in counted])
    parts = F.array(*[F.struct(F.lit(c).alias("of"), F.col(f"{c}_bucket").alias("bucket"), F.col(c).alias("bits"),
                               F.when(F.lit(c == "anos"), F.col("rows")).alias("rows"),
                               F.when(F.lit(c == "anos"), F.col("unknown")).alias("unknown")) for c in counted])
    whole = bits.select(F.inline(parts)).groupBy("of", "bucket").agg(
        F.bitmap_count(F.bitmap_or_agg("bits")).alias("n"), F.sum("rows").alias("rows"), F.sum("unknown").alias("unknown"))
    return whole.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("linhas"),
        *[F.coalesce(F.sum(F.when(F.col("of") == c, F.col("n"))), F.lit(0)).alias(c) for c in counted],
        F.try_divide(F.sum("unknown").cast("double") * 100, F.sum("rows")).alias("pct_quantidade_nula"))


def ordered_totals(fact: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each key triple's position among all, and the tonnes up to and with it, in key order.

    `partitions` is the number of pieces the work is divided into; it doesn't change the rows.
    """
    key = ["sk_municipio", "sk_produto", "sk_tempo"]
    rows = fact.groupBy(*key).agg(F.sum("quantidade_t").cast("decimal(38,2)").alias("t"))
    totals = running_totals(rows, [], [F.col(k).asc() for k in key],
                            {"chave": F.lit(1), "acumulado_t": F.col("t")}, partitions)
    return totals.select(*key, F.col("chave").cast("long").alias("chave"),
                         F.col("acumulado_t").cast("decimal(38,2)").alias("acumulado_t"))


def changed_rows(before: Star, after: Star) -> DataFrame:
    """Star rows, without surrogate keys, that two versions don't hold equally often; antes and depois count them."""
    columns = ("cod_municipio", "produto", F.col("ano").cast("int").alias("ano"), *lookups.MEASURES, "perda_area_ha",
               "flag_area_inconsistente")
    sides = full_view(before).select(*columns, F.lit(0).alias("_after")) \
        .unionByName(full_view(after).select(*columns, F.lit(1).alias("_after")))
    counts = sides.groupBy(*[c for c in sides.columns if c != "_after"]).agg(
        F.count_if(F.col("_after") == 0).alias("antes"), F.count_if(F.col("_after") == 1).alias("depois"))
    return counts.where(F.col("antes") != F.col("depois"))


def _boundary_years(star: Star) -> tuple[Column, Column]:
    """First and last year of the view, as scalar subqueries over its keys.

    Filtering on them keeps a plain predicate on the year, so the measures of
    a fact partitioned by year are read for those two years only.
    """
    years = _view(star, "ano")
    return years.select(F.min("ano")).scalar(), years.select(F.max("ano")).scalar()


def _state_year(star: Star) -> DataFrame:
    """Zero-sums of tonnes and harvested area per (uf, ano) in the first and last
    year of the view; small because states and years are bounded."""
    first, last = _boundary_years(star)
    v = _view(star, "uf", "ano", "quantidade_t", "area_colhida_ha") \
        .where(F.col("ano").isin(first, last))
    g = v.groupBy("uf", "ano").agg(zero_sum("quantidade_t").alias("q"),
                                   zero_sum("area_colhida_ha").alias("a"))
    # Checkpointed: every branch of an analysis reads this small table, not the fact.
    return pin(g.withColumn("ano_inicial", first).withColumn("ano_final", last))


def _relevance(state_year: DataFrame, participacao_minima: float) -> DataFrame:
    """Per state: last-year tonnes, share of the national total, relevant flag."""
    last = state_year.where(F.col("ano") == F.col("ano_final"))
    national = F.sum("q").over(Window.partitionBy())
    return last.select("uf", F.col("q").alias("producao_t"),
                       ratio(F.col("q"), national).alias("participacao")) \
        .withColumn("relevante", F.col("participacao") >= F.lit(participacao_minima))


def relevant_states(star: Star, participacao_minima: float = lookups.MIN_SHARE,
                    strict: bool = True) -> DataFrame:
    """States with at least `participacao_minima` of last-year national tonnes.

    With `strict`, executing the result fails when fewer than two states qualify.
    """
    return _relevant_states(_state_year(star), participacao_minima, strict)


def _relevant_states(sy: DataFrame, participacao_minima: float, strict: bool) -> DataFrame:
    rel = _relevance(sy, participacao_minima).where("relevante")
    out = rel.select("uf", F.col("producao_t").cast(D28), "participacao")
    return _with_two_states(out, out) if strict else out


def _with_two_states(result: DataFrame, relevant: DataFrame) -> DataFrame:
    return require_rows(result, "fewer than two states reach the minimum share", at_least=2, of=relevant)


def _yield_change_rows(sy: DataFrame, participacao_minima: float) -> DataFrame:
    rel = _relevance(sy, participacao_minima).where("relevante").select("uf")
    per_state = sy.groupBy("uf").agg(
        F.first("ano_inicial").alias("ano_inicial"), F.first("ano_final").alias("ano_final"),
        F.max(F.when(F.col("ano") == F.col("ano_inicial"), _yield("q", "a"))).alias("rend_inicial"),
        F.max(F.when(F.col("ano") == F.col("ano_final"), _yield("q", "a"))).alias("rend_final"))
    return per_state.join(rel, "uf", "left_semi")


def yield_change(star: Star, participacao_minima: float = lookups.MIN_SHARE,
                 strict: bool = True) -> DataFrame:
    """Weighted yield in the first and last year for each relevant state."""
    return _yield_change(_state_year(star), participacao_minima, strict)


def _yield_change(sy: DataFrame, participacao_minima: float, strict: bool) -> DataFrame:
    rows = _yield_change_rows(sy, participacao_minima)
    kept = rows.where(F.col("rend_inicial").isNotNull() & F.col("rend_final").isNotNull()
                      & (F.col("rend_inicial") > 0))
    out = kept.select("uf", "rend_inicial", "rend_final",
                      ((F.col("rend_final") / F.col("rend_inicial") - 1) * 100).alias("var_pct"))
    return _with_two_states(out, _relevant_states(sy, participacao_minima, False)) if strict else out


def yield_extremes(star: Star, participacao_minima: float = lookups.MIN_SHARE,
                   strict: bool = True) -> DataFrame:
    """Best and worst state by yield change, with the relevant state count.

    One aggregate over one row per state: its relevance and, when kept by
    yield_change, its change.
    """
    sy = _state_year(star)
    years = sy.select("uf", "ano_inicial", "ano_final").dropDuplicates(["uf"])
    rel = _relevance(sy, participacao_minima).select("uf", "relevante")
    change = _yield_change(sy, participacao_minima, False).select("uf", "var_pct")
    per_state = years.join(rel, "uf", "left").join(change, "uf", "left")
    best = F.when(F.col("var_pct").isNotNull(),
                  F.struct((-F.col("var_pct")).alias("k"), F.col("uf").alias("u")))
    out = per_state.agg(
        F.max("ano_inicial").cast("int").alias("ano_inicial"),
        F.max("ano_final").cast("int").alias("ano_final"),
        F.count_if(F.coalesce(F.col("relevante"), F.lit(False))).cast("long").alias("n_ufs"),
        F.min_by("uf", best).alias("melhor_uf"), F.max("var_pct").alias("melhor_var_pct"),
        F.max_by("uf", best).alias("pior_uf"), F.min("var_pct").alias("pior_var_pct"))
    return _with_two_states(out, _relevant_states(sy, participacao_minima, False)) if strict else out


def _state_crop_year(star: Star) -> DataFrame:
    v = _view(star, "uf", "produto", "ano", "area_plantada_ha", "area_colhida_ha")
    return v.groupBy("uf", "produto", "ano").agg(
        zero_sum("area_plantada_ha").alias("plantada_ha"),
        zero_sum("area_colhida_ha").alias("colhida_ha"))


def loss_by_state_product_year(star: Star, area_minima: float = lookups.MIN_AREA_HA,
                               strict: bool = True) -> DataFrame:
    """Lost share of planted area per (uf, produto, ano) above `area_minima` ha.

    Zero-sum semantics: a group with no harvested figure shows 100. With
    `strict`, executing the result fails when no group qualifies.
    """
    g = pin(_state_crop_year(star).where(F.col("plantada_ha") >= F.lit(area_minima)))
    out = g.select("uf", "produto", "ano", F.col("plantada_ha").cast(D28),
                   F.col("colhida_ha").cast(D28),
                   _loss_pct("plantada_ha", "colhida_ha").alias("perda_pct"))
    if not strict:
        return out
    return require_rows(out, "no state, crop and year reaches the minimum planted area")


def worst_loss(star: Star, area_minima: float = lookups.MIN_AREA_HA,
               strict: bool = True) -> DataFrame:
    """The group of loss_by_state_product_year with the highest loss."""
    g = loss_by_state_product_year(star, area_minima, strict)
    w = Window.orderBy(F.col("perda_pct").desc_nulls_last(), "uf", "produto", "ano")
    return g.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def national_loss(star: Star) -> DataFrame:
    """Lost share of planted area over the whole view, no threshold."""
    v = _view(star, "area_plantada_ha", "area_colhida_ha")
    g = v.agg(zero_sum("area_plantada_ha").alias("plantada_ha"),
              zero_sum("area_colhida_ha").alias("colhida_ha"))
    return g.select(F.col("plantada_ha").cast(D28), F.col("colhida_ha").cast(D28),
                    _loss_pct("plantada_ha", "colhida_ha").alias("perda_pct"))


def _price(value: str, tonnes: str) -> Column:
    return F.try_divide(F.col(value).cast("double") * 1000, F.col(tonnes).cast("double"))


def implied_price(star: Star) -> DataFrame:
    """Nominal reais per tonne per year, all crops pooled (zero sums)."""
    v = _view(star, "ano", "valor_producao_mil_reais", "quantidade_t")
    g = v.groupBy("ano").agg(zero_sum("valor_producao_mil_reais").alias("valor_mil_reais"),
                             zero_sum("quantidade_t").alias("producao_t"))
    return g.select("ano", F.col("valor_mil_reais").cast(D28), F.col("producao_t").cast(D28),
                    _price("valor_mil_reais", "producao_t").alias("r_por_t"))


def implied_price_change(star: Star) -> DataFrame:
    """Price per tonne in the first and last year and its % change."""
    p = implied_price(star)
    row = p.agg(F.min("ano").alias("ano_inicial"), F.min_by("r_por_t", "ano").alias("preco_inicial"),
                F.max("ano").alias("ano_final"), F.max_by("r_por_t", "ano").alias("preco_final"))
    var = (F.try_divide(F.col("preco_final"), F.col("preco_inicial")) - 1) * 100
    return row.select("ano_inicial", "preco_inicial", "ano_final", "preco_final",
                      F.when(F.col("preco_inicial") != 0, var).alias("var_pct"))


def implied_price_by_crop(star: Star) -> DataFrame:
    """Nominal reais per tonne per (produto, ano) (zero sums)."""
    v = _view(star, "produto", "ano", "valor_producao_mil_reais", "quantidade_t")
    g = v.groupBy("produto", "ano").agg(
        zero_sum("valor_producao_mil_reais").alias("valor_mil_reais"),
        zero_sum("quantidade_t").alias("producao_t"))
    return g.select("produto", "ano", F.col("valor_mil_reais").cast(D28),
                    F.col("producao_t").cast(D28),
                    _price("valor_mil_reais", "producao_t").alias("r_por_t"))


# ------------------------------------------------ concentration and top-k

def _name_totals(star: Star, group: list[str], latest_only: bool) -> DataFrame:
    """Zero-sum of tonnes per municipality name (exact text) within `group`."""
    v = _view(star, "municipio", "ano", "produto", "quantidade_t")
    if latest_only:
        # A scalar subquery: a plain predicate on the year, which also prunes
        # the year folders of a partitioned fact.
        latest = v.select(F.max("ano")).scalar()
        v = v.where(F.col("ano") == latest)
    # Checkpointed: the running total, the totals and the top-n all read it.
    return pin(v.groupBy(*group, "municipio").agg(zero_sum("quantidade_t").alias("t")))


def _concentration(names: DataFrame, group: list[str], n: int | None) -> DataFrame:
    """n_para_metade, universo, total and (when `n` is given) top-n tonnes per group."""
    order = [F.col("t").desc(), F.col("municipio").asc()]
    run = running_total(names, group, order, F.col("t"), "acumulado")
    totals = names.groupBy(*group).agg(F.sum("t").alias("total"),
                                       F.count(F.lit(1)).alias("universo"))
    joined = run.join(totals, group)
    half = joined.groupBy(*group).agg(
        (F.count_if(F.col("acumulado") * 2 <= F.col("total")) + 1).alias("n_para_metade"))
    out = half.join(totals, group)
    if n is None:
        return out
    rk = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    top = names.withColumn("_r", rk).where(F.col("_r") <= n) \
        .groupBy(*group).agg(F.sum("t").alias("top"))
    return out.join(top, group)


def half_volume_count(star: Star) -> DataFrame:
    """Names, largest first, needed to exceed half of last-year national tonnes."""
    c = _concentration(_name_totals(star, ["ano"], True), ["ano"], None)
    return c.select(F.col("ano").cast("int"), F.col("n_para_metade").cast("long"),
                    F.col("universo").cast("long"))


def top_n_share(star: Star, n: int = 50) -> DataFrame:
    """Share of last-year national tonnes held by the `n` largest names."""
    names = _name_totals(star, ["ano"], True)
    totals = names.groupBy("ano").agg(F.sum("t").alias("total"),
                                      F.count(F.lit(1)).alias("universo"))
    order = [F.col("t").desc(), F.col("municipio").asc()]
    top = names.withColumn("_r", F.row_number().over(Window.partitionBy("ano").orderBy(*order))) \
        .where(F.col("_r") <= n).groupBy("ano").agg(F.sum("t").alias("top"))
    out = totals.join(top, "ano")
    share = F.when(F.col("universo") <= n, F.lit(1.0)).otherwise(ratio("top", "total"))
    return out.select(F.col("ano").cast("int"), F.lit(n).cast("int").alias("n"),
                      share.alias("participacao"))


def concentration_by_crop(star: Star, n: int = 50) -> DataFrame:
    """Per (produto, ano): names for half the volume, universe and top-n share."""
    group = ["produto", "ano"]
    c = _concentration(_name_totals(star, group, False), group, n)
    top = F.when(F.col("total") == 0, F.lit(None).cast("double")) \
        .when(F.col("universo") <= n, F.lit(1.0)).otherwise(ratio("top", "total"))
    return c.select("produto", F.col("ano").cast("int"), F.col("n_para_metade").cast("long"),
                    F.col("universo").cast("long"), top.alias("top50"))


def _top_producers(v: DataFrame, group: list[str], k: int) -> DataFrame:
    g = v.groupBy(*group, "municipio", "uf").agg(
        exact_sum("quantidade_t").alias("producao_t"),
        exact_sum("area_colhida_ha").alias("area_colhida_ha"))
    w = Window.partitionBy(*group).orderBy(F.col("producao_t").desc_nulls_last(),
                                           "municipio", "uf")
    # row_number <= k is planned as a per-partition top-k before the shuffle.
    ranked = g.withColumn("posicao", F.row_number().over(w)).where(F.col("posicao") <= k)
    return ranked.select(*group, F.col("posicao").cast("int"), "municipio", "uf",
                         F.col("producao_t").cast(D28), F.col("area_colhida_ha").cast(D28),
                         _yield("producao_t", "area_colhida_ha").alias("rendimento_t_ha"))


def top_municipalities(star: Star, produto: str = lookups.DEFAULT_CROP, k: int = 10) -> DataFrame:
    """The `k` largest producers of `produto` in the latest year of dim_tempo."""
    # A scalar subquery keeps the year filter a plain predicate, so a fact
    # partitioned by year is pruned to the latest year's folders.
    latest = star.dim_tempo.select(F.max("ano")).scalar()
    tempo = star.dim_tempo.where(F.col("ano") == latest)
    crop = star.dim_produto.where(F.col("produto") == F.lit(produto))
    restricted = Star(star.fato_producao, star.dim_municipio, crop, tempo)
    v = _view(restricted, "municipio", "uf", "quantidade_t", "area_colhida_ha")
    return _top_producers(v, [], k).orderBy("posicao")


def top_municipalities_by_crop_year(star: Star, k: int = 10) -> DataFrame:
    """The `k` largest producers by name and state for every crop and year."""
    v = _view(star, "produto", "ano", "municipio", "uf", "quantidade_t", "area_colhida_ha")
    return _top_producers(v, ["produto", "ano"], k)


# ----------------------------------------------------- dashboard datasets

def production_kpis(star: Star) -> DataFrame:
    """Volume, areas, value and yield per (produto, ano), per crop, per year and overall.

    A NULL produto or ano means 'all' (the dimension columns are never NULL).
    """
    v = _view(star, "produto", "ano", "quantidade_t", "area_plantada_ha", "area_colhida_ha",
              "valor_producao_mil_reais")
    sums = [exact_sum(c).alias(c) for c in lookups.MEASURES]
    # Summed by crop and year first: the cube then copies those few rows, not the fact.
    g = v.groupBy("produto", "ano").agg(*sums).cube("produto", "ano").agg(*sums) \
        .withColumnsRenamed({"quantidade_t": "producao_t", "valor_producao_mil_reais": "valor_mil_reais"})
    return g.select("produto", F.col("ano").cast("int"), F.col("producao_t").cast(D28),
                    F.col("area_plantada_ha").cast(D28), F.col("area_colhida_ha").cast(D28),
                    F.col("valor_mil_reais").cast(D28),
                    _yield("producao_t", "area_colhida_ha").alias("rendimento_t_ha"))


def state_ranking(star: Star) -> DataFrame:
    """States ranked by tonnes in each year, per crop and for all crops (NULL)."""
    v = _view(star, "ano", "produto", "uf", "quantidade_t")
    # Summed first, so that the grouping sets copy a bounded table.
    g = v.groupBy("ano", "produto", "uf").agg(exact_sum("quantidade_t").alias("quantidade_t")) \
        .groupingSets([["ano", "produto", "uf"], ["ano", "uf"]], "ano", "produto", "uf") \
        .agg(exact_sum("quantidade_t").alias("producao_t"))
    # At most one row per state in each (ano, produto): a bounded window.
    w = Window.partitionBy("ano", "produto").orderBy(F.col("producao_t").desc_nulls_last())
    return g.select(F.col("ano").cast("int"), "produto", "uf", F.col("producao_t").cast(D28),
                    F.rank().over(w).cast("int").alias("posicao"))


def municipal_productivity(star: Star) -> DataFrame:
    """Per (cod_municipio, produto, ano): area, tonnes, yield, its change and rank.

    Both names of a renamed code merge; the name and state shown are those of
    the code's dimension row with the largest surrogate key.
    """
    v = _view(star, "cod_municipio", "produto", "ano", "quantidade_t", "area_colhida_ha")
    g = v.groupBy("cod_municipio", "produto", "ano").agg(
        exact_sum("area_colhida_ha").cast(D28).alias("area_colhida_ha"),
        exact_sum("quantidade_t").cast(D28).alias("producao_t"))
    g = g.withColumn("rendimento_t_ha", _yield("producao_t", "area_colhida_ha"))
    # A code has one row per year in each crop: a bounded window.
    prev = F.lag("rendimento_t_ha").over(Window.partitionBy("cod_municipio", "produto")
                                         .orderBy("ano"))
    # Checkpointed: the rank reads this table twice (value counts and the join back).
    g = pin(g.withColumn("_prev", prev).withColumn(
        "var_rendimento_pct",
        F.when(F.col("_prev") != 0, (F.col("rendimento_t_ha") / F.col("_prev") - 1) * 100))
        .drop("_prev"))
    names = star.dim_municipio.groupBy("cod_municipio").agg(
        F.max_by(F.struct("municipio", "uf"), "sk_municipio").alias("_n"))
    ranked = rank_desc(g, ["produto", "ano"], "producao_t", "posicao")
    out = ranked.join(names, "cod_municipio", "left")
    return out.select(F.col("cod_municipio").cast("long"), F.col("_n.municipio").alias("municipio"),
                      F.col("_n.uf").alias("uf"), "produto", "ano", "area_colhida_ha",
                      "producao_t", "rendimento_t_ha", "var_rendimento_pct",
                      F.col("posicao").cast("int"))


def missing_by_year_product(star: Star) -> DataFrame:
    """Rows, rows without tonnes and rows without any measure per (ano, produto)."""
    v = _view(star, "ano", "produto", "quantidade_t", "area_plantada_ha", "area_colhida_ha",
              "valor_producao_mil_reais")
    no_measure = (F.col("quantidade_t").isNull() & F.col("area_plantada_ha").isNull()
                  & F.col("area_colhida_ha").isNull() & F.col("valor_producao_mil_reais").isNull())
    g = v.groupBy("ano", "produto").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count_if(F.col("quantidade_t").isNull()).alias("sem_quantidade"),
        F.count_if(no_measure).alias("sem_valor"))
    return g.select("ano", "produto", "linhas", F.col("sem_quantidade").cast("long"),
                    F.col("sem_valor").cast("long"),
                    (F.col("sem_quantidade").cast("double") * 100 / F.col("linhas"))
                    .alias("pct_sem_quantidade"))


def approx_municipality_counts(star: Star, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of producing municipalities (tonnes > 0) per crop and year."""
    v = _view(star, "produto", "ano", "cod_municipio", "quantidade_t") \
        .where(F.col("quantidade_t") > 0)
    return v.groupBy("produto", "ano").agg(
        F.approx_count_distinct("cod_municipio", rsd).cast("long").alias("municipios_aprox"))


# ----------------------------------------------- regional and crop splits

def yield_change_by_crop(star: Star, participacao_minima: float = lookups.MIN_SHARE) -> DataFrame:
    """First-to-last-year yield change per (produto, uf), states relevant per crop."""
    first, last = _boundary_years(star)
    v = _view(star, "uf", "produto", "ano", "quantidade_t", "area_colhida_ha") \
        .where(F.col("ano").isin(first, last))
    g = v.groupBy("produto", "uf", "ano").agg(zero_sum("quantidade_t").alias("q"),
                                              zero_sum("area_colhida_ha").alias("a"))
    g = pin(g.withColumn("ano_inicial", first).withColumn("ano_final", last))
    last = g.where(F.col("ano") == F.col("ano_final"))
    crop_total = F.sum("q").over(Window.partitionBy("produto"))
    rel = last.withColumn("_share", ratio(F.col("q"), crop_total)) \
        .where(F.col("_share") >= F.lit(participacao_minima)).select("produto", "uf")
    per = g.groupBy("produto", "uf").agg(
        F.max(F.when(F.col("ano") == F.col("ano_inicial"), _yield("q", "a"))).alias("rend_inicial"),
        F.max(F.when(F.col("ano") == F.col("ano_final"), _yield("q", "a"))).alias("rend_final"))
    kept = per.join(rel, ["produto", "uf"], "left_semi").where(
        F.col("rend_inicial").isNotNull() & F.col("rend_final").isNotNull()
        & (F.col("rend_inicial") > 0))
    return kept.select("produto", "uf", "rend_inicial", "rend_final",
                       ((F.col("rend_final") / F.col("rend_inicial") - 1) * 100).alias("var_pct"))


def loss_by_region_year(star: Star, area_minima: float = lookups.MIN_AREA_HA) -> DataFrame:
    """Lost share of planted area per (regiao, produto, ano) above `area_minima` ha."""
    v = _view(star, "regiao", "produto", "ano", "area_plantada_ha", "area_colhida_ha")
    g = v.groupBy("regiao", "produto", "ano").agg(
        zero_sum("area_plantada_ha").alias("plantada_ha"),
        zero_sum("area_colhida_ha").alias("colhida_ha")) \
        .where(F.col("plantada_ha") >= F.lit(area_minima))
    return g.select("regiao", "produto", "ano", F.col("plantada_ha").cast(D28),
                    F.col("colhida_ha").cast(D28),
                    _loss_pct("plantada_ha", "colhida_ha").alias("perda_pct"))


def production_by_region_year(star: Star) -> DataFrame:
    """Areas, tonnes, value and yield per (regiao, ano), all crops pooled."""
    v = _view(star, "regiao", "ano", "area_plantada_ha", "area_colhida_ha", "quantidade_t",
              "valor_producao_mil_reais")
    g = v.groupBy("regiao", "ano").agg(
        exact_sum("area_plantada_ha").alias("area_plantada_ha"),
        exact_sum("area_colhida_ha").alias("area_colhida_ha"),
        exact_sum("quantidade_t").alias("producao_t"),
        exact_sum("valor_producao_mil_reais").alias("valor_mil_reais"))
    return g.select("regiao", "ano", F.col("area_plantada_ha").cast(D28),
                    F.col("area_colhida_ha").cast(D28), F.col("producao_t").cast(D28),
                    F.col("valor_mil_reais").cast(D28),
                    _yield("producao_t", "area_colhida_ha").alias("rendimento_t_ha"))


def state_share_by_year(star: Star) -> DataFrame:
    """Each state's share of national tonnes in each year."""
    v = _view(star, "ano", "uf", "quantidade_t")
    g = v.groupBy("ano", "uf").agg(zero_sum("quantidade_t").alias("producao_t"))
    national = F.sum("producao_t").over(Window.partitionBy("ano"))
    return g.select("ano", "uf", F.col("producao_t").cast(D28),
                    ratio(F.col("producao_t"), national).alias("participacao"))


def area_yield_decomposition(star: Star) -> DataFrame:
    """Log split of first-to-last-year growth into area and yield effects."""
    first, last = _boundary_years(star)
    v = _view(star, "uf", "produto", "ano", "quantidade_t", "area_colhida_ha") \
        .where(F.col("ano").isin(first, last))
    g = v.groupBy("uf", "produto", "ano").agg(zero_sum("quantidade_t").alias("q"),
                                              zero_sum("area_colhida_ha").alias("a"))
    g = g.withColumn("ano_inicial", first).withColumn("ano_final", last)
    first = F.col("ano") == F.col("ano_inicial")
    last = F.col("ano") == F.col("ano_final")
    p = g.groupBy("uf", "produto").agg(
        F.max(F.when(first, F.col("q"))).alias("q0"), F.max(F.when(first, F.col("a"))).alias("a0"),
        F.max(F.when(last, F.col("q"))).alias("q1"), F.max(F.when(last, F.col("a"))).alias("a1"))
    p = p.where((F.col("q0") > 0) & (F.col("a0") > 0) & (F.col("q1") > 0) & (F.col("a1") > 0))
    def d(c: str) -> Column:
        return F.col(c).cast("double")

    growth = F.log(d("q1") / d("q0"))
    area = F.log(d("a1") / d("a0"))
    yld = F.log((d("q1") / d("a1")) / (d("q0") / d("a0")))
    return p.select("uf", "produto", F.col("q0").cast(D28).alias("producao_inicial"),
                    F.col("q1").cast(D28).alias("producao_final"),
                    growth.alias("crescimento"), area.alias("efeito_area"),
                    yld.alias("efeito_rendimento"),
                    F.when(growth != 0, area / growth).alias("participacao_area"))


def region_yield_within_crop(star: Star) -> DataFrame:
    """Weighted yield per (produto, regiao, ano) and its index to the crop's national yield."""
    v = _view(star, "produto", "regiao", "ano", "quantidade_t", "area_colhida_ha")
    g = v.groupBy("produto", "regiao", "ano").agg(
        exact_sum("quantidade_t").alias("producao_t"),
        exact_sum("area_colhida_ha").alias("area_colhida_ha"))
    crop_year = Window.partitionBy("produto", "ano")
    nat = _yield(F.sum("producao_t").over(crop_year), F.sum("area_colhida_ha").over(crop_year))
    g = g.withColumn("rendimento_t_ha", _yield("producao_t", "area_colhida_ha")) \
        .withColumn("_nat", nat)
    index = F.when((F.col("_nat") != 0) & (F.col("rendimento_t_ha") != 0),
                   F.col("rendimento_t_ha") / F.col("_nat"))
    return g.select("produto", "regiao", "ano", F.col("producao_t").cast(D28),
                    F.col("area_colhida_ha").cast(D28), "rendimento_t_ha", index.alias("indice"))


def crop_mix_effect(star: Star) -> DataFrame:
    """Each region's yield gap to the nation per year, split into crop mix and yield within crops.

    The mix effect is the gap the region would have if each of its crops yielded
    what that crop yields nationally; the yield effect is the rest. Crops of a
    region and year without tonnes or harvested area count nowhere.
    """
    v = _view(star, "regiao", "produto", "ano", "quantidade_t", "area_colhida_ha")
    g = v.groupBy("regiao", "produto", "ano").agg(exact_sum("quantidade_t").alias("q"),
                                                  exact_sum("area_colhida_ha").alias("a")) \
        .where(F.col("q").isNotNull() & (F.col("a") > 0))
    crop, year = Window.partitionBy("produto", "ano"), Window.partitionBy("ano")
    expected = F.col("a").cast("double") * _yield(F.sum("q").over(crop), F.sum("a").over(crop))
    r = g.withColumn("e", expected).groupBy("regiao", "ano").agg(
        F.sum("q").alias("q"), F.sum("a").alias("a"), F.sum("e").alias("e"))
    r = r.select("regiao", "ano", _yield("q", "a").alias("rendimento_t_ha"),
                 _yield(F.sum("q").over(year), F.sum("a").over(year)).alias("rendimento_nacional"),
                 ratio("e", "a").alias("_esperado"))
    return r.select("regiao", "ano", "rendimento_t_ha", "rendimento_nacional",
                    (F.col("_esperado") - F.col("rendimento_nacional")).alias("efeito_mix"),
                    (F.col("rendimento_t_ha") - F.col("_esperado")).alias("efeito_rendimento"))


def yield_trend_by_state(star: Star, min_years: int = 3) -> DataFrame:
    """Least-squares yield trend per (uf, produto) over years with a known yield."""
    v = _view(star, "uf", "produto", "ano", "quantidade_t", "area_colhida_ha")
    y = v.groupBy("uf", "produto", "ano").agg(
        _yield(exact_sum("quantidade_t"), exact_sum("area_colhida_ha")).alias("y")) \
        .where(F.col("y").isNotNull()).withColumn("x", F.col("ano").cast("double"))
    s = y.groupBy("uf", "produto").agg(
        F.count(F.lit(1)).alias("n_anos"), F.covar_pop("y", "x").alias("cxy"),
        F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"), F.avg("x").alias("mx"),
        F.avg("y").alias("my"), F.min("y").alias("ymin"), F.max("y").alias("ymax")) \
        .where(F.col("n_anos") >= min_years)
    slope = F.col("cxy") / F.col("vx")
    r2 = F.when(F.col("ymax") != F.col("ymin"),
                F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy")))
    return s.select("uf", "produto", F.col("n_anos").cast("long"),
                    slope.alias("tendencia_t_ha_ano"),
                    (F.col("my") + slope * (F.lit(2000.0) - F.col("mx"))).alias("rendimento_2000"),
                    r2.alias("r2"))


def total_loss_events(star: Star) -> DataFrame:
    """Per (uf, produto, ano): municipalities that planted but harvested exactly 0 ha.

    A harvested area of 0 is a total crop failure; an unknown (NULL) harvest
    is not counted, since unknown is not zero. perdida_pct is the failed
    municipalities' share of the group's planted area; groups without a
    failure are left out.
    """
    v = _view(star, "uf", "produto", "ano", "cod_municipio", "area_plantada_ha",
              "area_colhida_ha", "quantidade_t")
    failed = (F.col("area_plantada_ha") > 0) & (F.col("area_colhida_ha") == 0)
    g = v.groupBy("uf", "produto", "ano").agg(
        F.countDistinct(F.when(failed, F.col("cod_municipio"))).alias("municipios"),
        F.sum(F.when(failed, F.col("area_plantada_ha"))).alias("plantada_perdida_ha"),
        zero_sum("area_plantada_ha").alias("_plantada"))
    g = g.where(F.col("municipios") > 0)
    return g.select("uf", "produto", "ano", F.col("municipios").cast("long"),
                    F.col("plantada_perdida_ha").cast(D28),
                    (ratio("plantada_perdida_ha", "_plantada") * 100).alias("perdida_pct"))
