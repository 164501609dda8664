"""Reading downloaded extract files from a folder, and the empty star tables."""

import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

from safra import schemas
from safra.plans.ingest import _files, ingest, star_rows
from safra.sources.extracts import check_files, read_extract_folder
from safra.sources.star import define_star_tables
from safra.workspace import run_folder

# Made-up extracts for the test: two files number their D-keys differently,
# one holds only a header, one is an XML error page.
HEADER_A = {"V": "Valor", "D1C": "Município (Código)", "D1N": "Município",
            "D2N": "Variável", "D3C": "Ano (Código)", "D4N": "Produto das lavouras temporárias"}
HEADER_B = {"V": "Valor", "D1N": "Produto das lavouras temporárias", "D2C": "Ano (Código)",
            "D3N": "Variável", "D4C": "Município (Código)", "D4N": "Município"}


def _a(code, name, var, year, v):
    return {"V": v, "D1C": code, "D1N": name, "D2N": var, "D3C": year, "D4N": "Soja (em grão)"}


def _b(code, name, var, year, v):
    return {"V": v, "D1N": "Soja (em grão)", "D2C": year, "D3N": var, "D4C": code, "D4N": name}


FILES = {
    "a.json": [HEADER_A, _a("5100001", "Alfa - MT", "Área plantada", "2023", "100"),
               _a("5100001", "Alfa - MT", "Área colhida", "2023", "90"),
               _a("5100001", "Alfa - MT", "Quantidade produzida", "2023", "-")],
    "b.json": [HEADER_B, _b("4300002", "Beta (RS)", "Área plantada", "2023.0", " 50 "),
               _b("5100001", "Alfa (MT)", "Área plantada", "2023", "999")],
    "c.json": [HEADER_A],
}


def test_folder_reads_like_the_table(spark):
    folder = run_folder(spark, "test-folder")
    os.makedirs(folder)
    for name, content in FILES.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            json.dump(content, f, ensure_ascii=False)
    with open(os.path.join(folder, "d.json"), "w", encoding="utf-8") as f:
        f.write('<?xml version="1.0"?><Erro>made up</Erro>')
    files = read_extract_folder(spark, folder)
    status = {r.file_name: r.status for r in check_files(files).collect()}
    assert status == {"a.json": "ok", "b.json": "ok", "c.json": "header_only",
                      "d.json": "not_json"}
    result = ingest(files, run_folder(spark, "test-folder-star"))
    rows = {(r.cod_municipio, r.municipio, r.uf): (r.area_plantada_ha, r.area_colhida_ha,
                                                   r.quantidade_t)
            for r in star_rows(result.star).collect()}
    # a.json sorts first, so its planted area wins over the 999 of b.json.
    assert rows == {(5100001, "Alfa", "MT"): (100, 90, None), (4300002, "Beta", "RS"): (50, None, None)}


def test_define_star_tables(spark):
    star = define_star_tables(spark, run_folder(spark, "test-ddl"))
    for name, df in star.tables().items():
        assert df.count() == 0
        assert [f.name for f in df.schema] == [f.name for f in schemas.STAR[name]]
        assert [f.dataType for f in df.schema] == [f.dataType for f in schemas.STAR[name]]


def test_bodies_of_one_row_group_are_dealt_out(spark):
    folder = run_folder(spark, "test-bodies")
    os.makedirs(f"{folder}/in")
    # Made-up bodies of random digits, 2 MB each, which do not shrink below 800 kB; two rows are equal.
    bodies = [os.urandom(1_000_000).hex() for _ in range(8)]
    rows = [(i, f"{i}.json", b) for i, b in enumerate(bodies)] + [(None, None, None), (7, "7.json", bodies[7])]
    table = pa.table(dict(zip(("file_id", "file_name", "body"), map(list, zip(*rows)))))
    pq.write_table(table, f"{folder}/in/extract_files.parquet")
    assert pq.ParquetFile(f"{folder}/in/extract_files.parquet").num_row_groups == 1
    out = _files(spark, f"{folder}/in")
    assert sorted(map(str, out.collect())) == sorted(map(str, spark.read.parquet(f"{folder}/in/extract_files.parquet").collect()))
    groups = [m.row_group(g).total_byte_size for f in out.inputFiles()
              for m in [pq.ParquetFile(f.removeprefix("file://")).metadata] for g in range(m.num_row_groups)]
    assert max(groups) < 7_000_000
