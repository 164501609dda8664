"""The streaming ingestion keeps the star of a batch ingestion, and redoes only what a batch touches."""

import os

import pytest

from safra.plans.ingest import ingest, star_rows
from safra.sources.star import read_table
from safra.streaming import extracts as stream
from safra.workspace import run_folder


def by_text(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_batches_in_any_order_with_a_replay(spark, request, folder):
    files = read_table(spark, request.getfixturevalue(folder), "extract_files")
    state, n = run_folder(spark, "test-stream"), 3
    for i in (2, 0, 1):  # later-named files first
        part = files.where(f"pmod(file_id, {n}) = {i}")
        stream.process_batch(part, i if i != 2 else -1, state)
        if i == 0:  # a batch replayed after a stop is written again, not twice
            stream.process_batch(part, i, state)
    result = ingest(files, run_folder(spark, "test-stream-batch"))
    star = stream.current_star(spark, state)
    assert by_text(star_rows(star)) == by_text(star_rows(result.star))
    assert star.fato_producao.count() == result.star.fato_producao.count()
    assert by_text(stream.quarantine(spark, state)) == by_text(result.quarantine)


def test_a_batch_redoes_only_its_slices(spark, sf0001):
    files = read_table(spark, sf0001, "extract_files")
    soy = files.where("file_name like '%soja%'")
    state = run_folder(spark, "test-slices")
    stream.process_batch(soy, 0, state)
    one = soy.orderBy("file_name").limit(1)
    before = stream.current_star(spark, state)
    keys = by_text(before.dim_municipio)
    stream.process_batch(one.withColumn("file_name", one["file_name"].substr(5, 99)), 1, state)
    written = {d for d in os.listdir(f"{state.removeprefix('file:')}/fatos/lote=1") if d.startswith("fatia_ano")}
    assert 1 <= len(written) <= 2  # a file holds at most two years
    assert by_text(stream.current_star(spark, state).dim_municipio) == keys
