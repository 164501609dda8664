"""The findings keep their typed values, also when one finding can't be computed."""

from safra.operators.findings import analysis_findings
from safra.operators import analytics
from safra.sources.star import read_star

FINDINGS = {"coverage", "concentration", "yield_change", "area_loss", "implied_price"}


def test_five_findings(spark, sf001):
    star = read_star(spark, sf001)
    rows = analysis_findings(star).collect()
    assert {r.finding for r in rows} == FINDINGS
    assert all(r.status == "ok" and r.value is not None for r in rows)
    value = {r.measure: r.value for r in rows}
    assert value["fact_rows"] == analytics.coverage(star).first()["linhas"]


def test_failed_finding_leaves_the_others(spark, sf001):
    rows = analysis_findings(read_star(spark, sf001), participacao_minima=0.99, area_minima=1e15).collect()
    assert {r.finding for r in rows} == FINDINGS
    assert {r.finding for r in rows if r.status != "ok"} == {"yield_change", "area_loss"}
    assert all((r.value is None) == (r.status != "ok") for r in rows)
