"""What has to be refused is refused, and text survives an export."""

import pytest
from pyspark.sql import functions as F

from safra.functions.numbers import parse_whole_number
from safra.functions.text import strip_state_suffix
from safra.operators import analytics
from safra.sources import csv, extracts
from safra.sources.star import Star, read_star

# Made-up file bodies for the test.
BODIES = {
    '[{"V": "a"}, {"V": "b"}]': True, '\u00a0\n[{"V": "a"}]\t': True, "[]": True,
    '[{"V": 1}]': False, '[{"V": "a"}, {"V": null}]': False, '[{"V": {"x": "y"}}]': False,
    '[{"V": "a"}] end': False, '[{"V": "a"}][{"V": "b"}]': False, "[{'V': 'a'}]": False,
    '[{"a:b<c>": "x", "V": "\\u00e9 \\" , "}, {}]': True, '[{"V": "a", "V": "b"}]': True, '[{"V": "a",}]': False,
    '[{"V": "a"},]': False, '[{"V" "a"}]': False, '[{"V": "\\x"}]': False, '[{"V": "line\nbreak"}]': False,
    '[{"V": "a"}, "b"]': False, "[null]": False, '{"V": "a"}': False, '[{"V": "a"': False, "": False,
}


def test_only_arrays_of_objects_with_text_are_usable(spark):
    files = spark.createDataFrame([(i, f"{i}.json", b) for i, b in enumerate(BODIES)],
                                  "file_id long, file_name string, body string")
    long = '[{"V": "a"}' + ', {"V": "b"}' * 500_000 + "]"
    assert extracts.check_files(spark.createDataFrame([(1, "long.json", long)], files.schema)).first().records == 500_000
    status = {r.file_id: r.status for r in extracts.check_files(files).collect()}
    assert {b: status[i] != extracts.NOT_JSON for i, b in enumerate(BODIES)} == BODIES


@pytest.mark.parametrize("analysis", [analytics.relevant_states, analytics.yield_change, analytics.yield_extremes])
def test_fewer_than_two_states_fail(spark, sf0001, analysis):
    with pytest.raises(Exception, match="fewer than two states"):
        analysis(read_star(spark, sf0001), participacao_minima=0.99).collect()


def test_no_loss_group_fails(spark, sf0001):
    with pytest.raises(Exception, match="minimum planted area"):
        analytics.worst_loss(read_star(spark, sf0001), 1e15).collect()


def test_coverage_of_an_empty_star(spark, sf0001):
    star = read_star(spark, sf0001)
    empty = Star(star.fato_producao.limit(0), star.dim_municipio, star.dim_produto, star.dim_tempo)
    row = analytics.coverage(empty).first()
    assert row["linhas"] == 0 and row["pct_quantidade_nula"] is None


def test_texts_survive_csv(spark, tmp_path):
    names = [" a ", "\tb\t", "line\nbreak", 'say "x", y', "", None, "c\\"]
    df = spark.createDataFrame(list(enumerate(names)), "id long, name string")
    csv.write_csv(df, str(tmp_path / "t"))
    back = csv.typed_from_text(csv.read_csv_text(spark, str(tmp_path / "t"), df.columns), df.schema)
    assert sorted(map(tuple, back.collect())) == list(enumerate(names))


def test_names_and_whole_numbers(spark):
    names = {"Foo - MT": "Foo", "Foo (MT)": "Foo", "Foo-MT": "Foo-MT", "Foo(MT)": "Foo(MT)", "Foo (MT": "Foo (MT"}
    got = spark.createDataFrame([(n,) for n in names], "n string").select("n", strip_state_suffix("n")).collect()
    assert dict(map(tuple, got)) == names
    numbers = {"2020": 2020, "2020.0": 2020, "2020.000000001": None, "2020.5": None, "2e3": 2000, "x": None}
    got = spark.createDataFrame([(n,) for n in numbers], "n string").select("n", parse_whole_number(F.col("n"))).collect()
    assert dict(map(tuple, got)) == numbers
