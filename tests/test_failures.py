"""Loads that fail publish nothing, and readers keep the version they had."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from safra import schemas
from safra.operators import modeling
from safra.operators.analytics import changed_rows
from safra.plans import ingest as I
from safra.plans.load import load_staging, staged_tables
from safra.sources import versions
from safra.sources.star import Star, read_star
from safra.workspace import run_folder
from tests.test_sources import HEADER_A, _a

# Made-up bodies that leave nothing at one step of the ingestion.
BODIES = {
    "no usable extract file": "<html>",
    "no record left after cleaning": json.dumps([HEADER_A, _a("5100001", "Alfa - MT", "Outra", "2023", "1")]),
    "the pivot produced no rows": json.dumps([HEADER_A, _a("5100001", "Alfa - MT", "Área colhida", "2023", "-")]),
    "surrogate key": json.dumps([HEADER_A, _a("5100001", "Alfa - MT", "Área colhida", "2023", "7")]),
}


@pytest.mark.parametrize("message", BODIES)
def test_failed_ingestion_publishes_nothing(spark, monkeypatch, message):
    if message == "surrogate key":
        build = modeling.build_fact
        monkeypatch.setattr(modeling, "build_fact", lambda wide, m, p, t, **_: build(wide, m, p, t.where("ano < 2000")))
    files = spark.createDataFrame([(1, "a.json", None, BODIES[message])], schemas.EXTRACT_FILES)
    warehouse = run_folder(spark, "test-failure")
    with pytest.raises(ValueError, match=message):
        I.ingest(files, warehouse)
    assert versions.published(spark, warehouse).count() == 0
    with pytest.raises(ValueError, match="no published version"):
        versions.version_folder(spark, warehouse)


def test_a_stopped_load_leaves_the_star_readable(spark, odd, monkeypatch):
    warehouse = run_folder(spark, "test-stop")
    staged = staged_tables(spark, odd)
    first = load_staging(staged, warehouse)
    before = versions.version_folder(spark, warehouse)

    def stop(*_):
        raise RuntimeError("stopped")
    monkeypatch.setattr(versions, "publish", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        load_staging({name: t.limit(5) for name, t in staged.items()}, warehouse)
    monkeypatch.undo()
    assert versions.version_folder(spark, warehouse) == before
    assert read_star(spark, before).fato_producao.count() == first.star.fato_producao.count()
    load_staging({name: t.limit(5) for name, t in staged.items()}, warehouse)
    assert versions.version_folder(spark, warehouse) != before == versions.version_folder(spark, warehouse, 1)


def test_changed_rows_between_versions(spark, odd):
    given = read_star(spark, odd)
    fact = given.fato_producao
    later = Star(fact.where("sk_produto > 3").unionByName(fact.where("sk_tempo = 2")), given.dim_municipio,
                 given.dim_produto, given.dim_tempo)
    rows = [Counter(tuple(r) for r in I.star_rows(s).select(*changed_rows(given, later).columns[:-2]).collect())
            for s in (given, later)]
    wanted = {(*k, rows[0][k], rows[1][k]) for k in rows[0].keys() | rows[1].keys() if rows[0][k] != rows[1][k]}
    assert {tuple(r) for r in changed_rows(given, later).collect()} == wanted and wanted
    assert changed_rows(given, Star(fact, given.dim_municipio, given.dim_produto, given.dim_tempo)).count() == 0


def test_fact_without_keys_is_refused(spark):
    with pytest.raises(ValueError, match="2 fact rows"):
        modeling.require_keys(spark.range(3).select(
            F.col("id").alias("sk_municipio"), F.when(F.col("id") < 1, 1).alias("sk_produto"), F.lit(1).alias("sk_tempo")))
