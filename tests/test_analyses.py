"""Every star analysis against its checking SQL, on regular and on odd data."""

import pytest

from safra.plans import analyses as P
from tests.compare import assert_same_rows, duckdb_rows

CASES = [
    ("star_join", P.STAR_JOIN_SQL),
    ("weighted_yield", P.WEIGHTED_YIELD_SQL),
    ("annual_production", P.ANNUAL_PRODUCTION_SQL),
    ("coverage", P.COVERAGE_SQL),
    ("relevant_states", P.RELEVANT_STATES_SQL),
    ("yield_change", P.YIELD_CHANGE_SQL),
    ("yield_extremes", P.YIELD_EXTREMES_SQL),
    ("yield_change_by_crop", P.YIELD_CHANGE_BY_CROP_SQL),
    ("loss_by_state_product", P.LOSS_BY_STATE_PRODUCT_SQL),
    ("loss_by_state_product_year", P.LOSS_BY_STATE_PRODUCT_YEAR_SQL),
    ("worst_loss", P.WORST_LOSS_SQL),
    ("national_loss", P.NATIONAL_LOSS_SQL),
    ("production_kpis", P.PRODUCTION_KPIS_SQL),
    ("state_ranking", P.STATE_RANKING_SQL),
    ("municipal_productivity", P.MUNICIPAL_PRODUCTIVITY_SQL),
    ("missing_by_year_product", P.MISSING_BY_YEAR_PRODUCT_SQL),
    ("implied_price", P.IMPLIED_PRICE_SQL),
    ("implied_price_change", P.IMPLIED_PRICE_CHANGE_SQL),
    ("yoy_by_state", P.YOY_BY_STATE_SQL),
    ("yoy_by_state_product", P.YOY_BY_STATE_PRODUCT_SQL),
    ("half_volume_count", P.HALF_VOLUME_COUNT_SQL),
    ("top_n_share", P.TOP_N_SHARE_SQL),
    ("top_municipalities", P.TOP_MUNICIPALITIES_SQL),
    ("top_municipalities_by_crop_year", P.TOP_MUNICIPALITIES_BY_CROP_YEAR_SQL),
    ("concentration_by_crop", P.CONCENTRATION_BY_CROP_SQL),
    ("implied_price_by_crop", P.IMPLIED_PRICE_BY_CROP_SQL),
    ("loss_by_region_year", P.LOSS_BY_REGION_YEAR_SQL),
    ("production_by_region_year", P.PRODUCTION_BY_REGION_YEAR_SQL),
    ("state_share_by_year", P.STATE_SHARE_BY_YEAR_SQL),
    ("area_yield_decomposition", P.AREA_YIELD_DECOMPOSITION_SQL),
    ("region_yield_within_crop", P.REGION_YIELD_WITHIN_CROP_SQL),
    ("crop_mix_effect", P.CROP_MIX_EFFECT_SQL),
    ("yield_trend_by_state", P.YIELD_TREND_BY_STATE_SQL),
    ("orphan_counts", P.ORPHAN_COUNTS_SQL),
    ("table_row_counts", P.TABLE_ROW_COUNTS_SQL),
    ("total_loss_events", P.TOTAL_LOSS_EVENTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_checking_sql(spark, request, folder, name, sql):
    path = request.getfixturevalue(folder)
    df = getattr(P, name)(spark, path)
    assert_same_rows(df, sql, path)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_counts_within_five_percent(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = {(r.produto, r.ano): r.municipios_aprox
           for r in P.approx_municipality_counts(spark, path).collect()}
    _, exact = duckdb_rows(P.STAR_JOIN_SQL.replace(
        "SELECT * FROM v", "SELECT produto, ano, COUNT(DISTINCT cod_municipio) FROM v "
        "WHERE quantidade_t > 0 GROUP BY produto, ano"), path)
    assert set(got) == {(p, a) for p, a, _ in exact}
    for p, a, n in exact:
        assert abs(got[(p, a)] - n) <= 0.05 * n
