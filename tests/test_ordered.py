"""Range-partitioned running totals, dense keys and ranks against plain Python."""

import random

import pytest
from pyspark.sql import functions as F

from safra.operators.ordered import agreed, dense_index, rank_desc, running_total


def rows(n=3000, seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        # One hot group holds most rows; values repeat and some are NULL.
        g = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", "c", None])
        v = None if rnd.random() < 0.05 else rnd.choice([0, 1, 2, 5, 10, 10, 50, 1000])
        out.append((g, f"name{i:05d}", v))
    return out


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_running_total(spark, partitions):
    data = rows()
    df = spark.createDataFrame(data, "g string, name string, v long")
    order = [F.col("v").desc_nulls_last(), F.col("name").asc()]
    got = {(r.g, r.name): r.acc for r in
           running_total(df, ["g"], order, F.col("v"), "acc", partitions).collect()}
    expected = {}
    for g in {r[0] for r in data}:
        members = sorted((r for r in data if r[0] == g),
                         key=lambda r: (r[2] is None, -(r[2] or 0), r[1]))
        acc = 0
        for _, name, v in members:
            acc += v or 0
            expected[(g, name)] = acc
    assert got == expected


def test_dense_index_is_one_to_n(spark):
    df = spark.createDataFrame([(c,) for c in random.Random(3).sample(range(10 ** 6), 2000)],
                               "code long")
    got = sorted((r.code, r.sk) for r in dense_index(df, [F.col("code").asc()], "sk").collect())
    assert [sk for _, sk in got] == list(range(1, 2001))
    assert [c for c, _ in got] == sorted(c for c, _ in got)


def test_rank_with_ties_and_nulls(spark):
    data = rows(2000, seed=11)
    df = spark.createDataFrame(data, "g string, name string, v long")
    got = {(r.g, r.name): r.pos for r in rank_desc(df, ["g"], "v", "pos").collect()}
    for g, name, v in data:
        group = [r[2] for r in data if r[0] == g]
        if v is None:
            expected = 1 + sum(x is not None for x in group)
        else:
            expected = 1 + sum(x is not None and x > v for x in group)
        assert got[(g, name)] == expected


def test_differing_results_fail(spark):
    one = spark.createDataFrame([(1, None), (2, 5)], "a int, b int")
    assert sorted(map(tuple, agreed(one, one.repartition(3), "differ").collect())) == [(1, None), (2, 5)]
    for other in (one.limit(1), one.replace(5, 6), one.unionByName(one.limit(1))):
        with pytest.raises(Exception, match="differ"):
            agreed(one, other, "differ").collect()
