"""Staging load and CSV round trips."""

import datetime
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import duckdb
import pytest
from pyspark.sql import functions as F

from safra import schemas
from safra.plans import export as X
from safra.plans import load as L
from safra.sources import csv
from safra.workspace import run_folder
from tests.compare import assert_same_rows

INT = re.compile(r"^\s*[+-]?[0-9]+\s*$")
DEC = re.compile(r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$")
RANGES = {"long": 2 ** 63, "short": 2 ** 15}


def by_text(rows):
    """Rows in a total order that tolerates NULLs."""
    return sorted((tuple(r) for r in rows), key=repr)


def cast(value, column):
    """The staging conversion rules, read one value at a time."""
    if value is None or value == "":
        return None
    if column in ("municipio", "produto", "grupo", "uf", "regiao"):
        return value
    if column == "flag_area_inconsistente":
        return {"true": True, "false": False}.get(value.lower())
    if column == "data_referencia":
        if not re.match(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", value):
            return None
        try:
            return datetime.date.fromisoformat(value)
        except ValueError:
            return None
    if column in ("ano", "decada") or column.startswith("sk_") or column == "cod_municipio":
        if not INT.match(value):
            return None
        n = int(value)
        limit = RANGES["short" if column in ("ano", "decada") else "long"]
        return n if -limit <= n < limit else None
    if not DEC.match(value):
        return None
    try:
        d = Decimal(value.strip()).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return d if abs(d) < Decimal(10) ** 16 else None


def staged_rows(folder, table):
    cols = [f.name for f in schemas.STAR[table].fields]
    rows = duckdb.sql(f"SELECT {', '.join(cols)} FROM "
                      f"read_parquet('{folder}/stg_{table}.parquet')").fetchall()
    return cols, [{c: cast(v, c) for c, v in zip(cols, r)} for r in rows], rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_cast_rejects(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = {(r.tabela, r.coluna): (r.valores, r.rejeitados)
           for r in L.staging_cast_rejects(spark, path).collect()}
    exp = {}
    for table in schemas.STAR:
        cols, typed, raw = staged_rows(path, table)
        for c in cols:
            if c in ("municipio", "produto", "grupo", "uf", "regiao"):
                continue
            given = [i for i, r in enumerate(raw) if r[cols.index(c)] not in (None, "")]
            exp[(table, c)] = (len(given), sum(typed[i][c] is None for i in given))
    assert got == exp


def accepted(folder):
    ok = {}
    for table in ("dim_municipio", "dim_produto", "dim_tempo"):
        cols, typed, _ = staged_rows(folder, table)
        widths = schemas.WIDTHS[table]
        key = schemas.PRIMARY_KEYS[table][0]
        good = [r for r in typed if all(r[c] is not None for c in schemas.NOT_NULL[table])
                and all(r[c] is None or len(r[c]) <= n for c, n in widths.items())]
        n = Counter(r[key] for r in good)
        ok[table] = {r[key] for r in good if n[r[key]] == 1}
    cols, typed, _ = staged_rows(folder, "fato_producao")
    keys = ("sk_municipio", "sk_produto", "sk_tempo")
    complete = [r for r in typed if all(r[k] is not None for k in keys)]
    n = Counter(tuple(r[k] for k in keys) for r in complete)
    dims = dict(zip(keys, ("dim_municipio", "dim_produto", "dim_tempo")))
    fact = [tuple(r[c] for c in cols) for r in complete if n[tuple(r[k] for k in keys)] == 1
            and all(r[k] in ok[dims[k]] for k in keys)]
    return ok, fact


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_load_from_staging(spark, request, folder):
    path = request.getfixturevalue(folder)
    result = L.load_staging(L.staged_tables(spark, path), run_folder(spark, "test-load"))
    ok, fact = accepted(path)
    assert by_text(result.star.fato_producao.collect()) == by_text(fact)
    assert {r.sk_tempo for r in result.star.dim_tempo.collect()} == ok["dim_tempo"]
    assert {r.sk_municipio for r in result.star.dim_municipio.collect()} == ok["dim_municipio"]
    counts = {r.tabela: r.linhas for r in result.row_counts.collect()}
    assert counts["fato_producao"] == len(fact)
    staged_fact = duckdb.sql(f"SELECT count(*) FROM read_parquet('{path}/stg_fato_producao.parquet')")
    rejected = result.rejects.where(F.col("tabela") == "fato_producao").count()
    assert rejected + len(fact) == staged_fact.fetchall()[0][0]
    first = by_text(result.star.fato_producao.collect())
    again = L.load_staging(L.staged_tables(spark, path), result.folder)
    assert by_text(again.star.fato_producao.collect()) == first


def test_csv_round_trip(spark, odd):
    fact = spark.read.parquet(f"{odd}/fato_producao.parquet")
    text = X.scan_csv_staging(spark, odd)
    assert text.columns == csv.FACT_COLUMNS
    flags = {r[0] for r in text.select("flag_area_inconsistente").distinct().collect()}
    assert flags <= {"True", "False", None, ""}
    back = csv.typed_from_text(text, schemas.FATO_PRODUCAO)
    assert by_text(back.collect()) == by_text(fact.collect())


def test_csv_inferred(spark, odd):
    fact = spark.read.parquet(f"{odd}/fato_producao.parquet")
    got = X.scan_csv_inferred(spark, odd)
    assert dict(got.dtypes)["sk_municipio"] == "bigint"
    expected = fact.select(*[F.col(f.name).cast(f.dataType) for f in X.INFERRED_FACT])
    assert by_text(got.collect()) == by_text(expected.collect())


def test_export_counts(spark, sf0001):
    out = {r.tabela: r.linhas for r in X.export_star_csv(spark, sf0001).collect()}
    for t in ("dim_municipio", "dim_produto", "dim_tempo", "fato_producao"):
        assert out[t] == spark.read.parquet(f"{sf0001}/{t}.parquet").count()
    assert out["null_profile"] == 10


def test_csv_quotes_and_nulls(spark):
    folder = run_folder(spark, "test-csv")
    # Made-up names for the test, with a comma and a quote.
    df = spark.createDataFrame([(1, 'Lagoa "Seca", Norte', None), (2, "", True)],
                               "k long, nome string, flag boolean")
    csv.write_csv(df, folder)
    lines = sorted(line for r in spark.read.text(folder).collect() for line in [r.value])
    assert '1,"Lagoa ""Seca"", Norte",' in lines
    assert '2,"",True' in lines


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_staging_matches_checking_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(L.staging_cast_rejects(spark, path), L.STAGING_CAST_REJECTS_SQL, path)
    assert_same_rows(L.load_star_from_staging(spark, path), L.LOAD_STAR_FROM_STAGING_SQL, path)


@pytest.mark.parametrize("name,sql", [("export_star_csv", X.EXPORT_STAR_CSV_SQL),
                                      ("scan_csv_staging", X.SCAN_CSV_STAGING_SQL),
                                      ("scan_csv_inferred", X.SCAN_CSV_INFERRED_SQL)])
def test_export_matches_checking_sql(spark, odd, name, sql):
    assert_same_rows(getattr(X, name)(spark, odd), sql, odd)
