"""Quality checks against checking SQL, and the number rendering against Python."""

from decimal import ROUND_HALF_EVEN, Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from safra.functions import localized_number
from safra.plans import checks as C
from tests.compare import assert_same_rows
from tests.conftest import data_dir

CASES = [
    ("constraint_violations", C.CONSTRAINT_VIOLATIONS_SQL),
    ("fact_duplicate_keys", C.FACT_DUPLICATE_KEYS_SQL),
    ("renamed_municipalities", C.RENAMED_MUNICIPALITIES_SQL),
    ("shared_municipality_names", C.SHARED_MUNICIPALITY_NAMES_SQL),
    ("ordered_window_invariance", C.ORDERED_WINDOW_INVARIANCE_SQL),
    ("inconsistent_count", C.INCONSISTENT_COUNT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_checking_sql(spark, request, folder, name, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(getattr(C, name)(spark, path), sql, path)


def _brazilian(d, casas):
    if d is None:
        return "n/d"
    q = Decimal(d).quantize(Decimal(1).scaleb(-casas), rounding=ROUND_HALF_EVEN)
    return f"{q:,.{casas}f}".replace(",", "_").replace(".", ",").replace("_", ".")


def test_localized_measures(spark, odd):
    got = C.localized_measures(spark, odd).collect()
    rows = duckdb.sql(f"SELECT sk_municipio, sk_produto, sk_tempo, area_plantada_ha, "
                      f"area_colhida_ha, quantidade_t, valor_producao_mil_reais "
                      f"FROM read_parquet('{odd}/fato_producao.parquet')").fetchall()
    assert sorted(tuple(r) for r in got) == sorted(
        tuple(r[:3]) + tuple(_brazilian(x, 0) for x in r[3:]) for r in rows)


def test_localized_number_cases(spark):
    df = spark.createDataFrame([(Decimal("1234567.25"),), (None,), (Decimal("-2.50"),),
                                (Decimal("0.05"),)], "x decimal(18,2)")
    one = [r[0] for r in df.select(localized_number("x", 1)).collect()]
    assert one == ["1.234.567,2", "n/d", "-2,5", "0,0"]
    zero = [r[0] for r in df.select(localized_number(F.col("x"), 0)).collect()]
    assert zero == ["1.234.567", "n/d", "-2", "0"]


def test_localized_matches_checking_sql(spark, odd):
    assert_same_rows(C.localized_measures(spark, odd), C.LOCALIZED_MEASURES_SQL, odd)


@pytest.mark.parametrize("name,sql", [c for c in CASES if c[0] in ("renamed_municipalities",
                                                                   "shared_municipality_names")])
def test_name_reports_on_data_with_renames(spark, name, sql):
    # The largest tables are the ones holding renamed and shared names.
    path = data_dir("sf0.1")
    assert assert_same_rows(getattr(C, name)(spark, path), sql, path) > 0
