"""The ingestion queries against the same rules stated as SQL."""

import pytest

from safra.plans import ingest as I
from safra.plans import ingest_sql as S
from tests.compare import assert_same_rows

CASES = [
    ("extract_file_check", S.EXTRACT_FILE_CHECK_SQL),
    ("resolve_dimensions", S.RESOLVE_DIMENSIONS_SQL),
    ("marker_frequency", S.MARKER_FREQUENCY_SQL),
    ("conflicting_records", S.CONFLICTING_RECORDS_SQL),
    ("revision_history", S.REVISION_HISTORY_SQL),
    ("clean_long_records", S.CLEAN_LONG_RECORDS_SQL),
    ("unknown_state_codes", S.UNKNOWN_STATE_CODES_SQL),
    ("wide_measures", S.WIDE_MEASURES_SQL),
    ("dim_municipality", S.DIM_MUNICIPALITY_SQL),
    ("dim_product", S.DIM_PRODUCT_SQL),
    ("dim_time", S.DIM_TIME_SQL),
    ("build_fact", S.BUILD_FACT_SQL),
    ("null_profile", S.NULL_PROFILE_SQL),
    ("ingest_audit", S.INGEST_AUDIT_SQL),
    ("ingest_extracts_to_star", S.INGEST_EXTRACTS_TO_STAR_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_checking_sql(spark, request, folder, name, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(getattr(I, name)(spark, path), sql, path)
