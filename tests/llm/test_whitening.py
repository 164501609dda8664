"""Spectra against numpy's eigenvalues; whitened vectors against a direct computation."""

import numpy as np
import pytest

from safra.llm import whitening
from safra.llm.spectrum import Spectrum

SCHEMA = "vec_id long, v array<double>, whitened string"


@pytest.mark.parametrize("case", ["mixed", "constant and equal columns", "signs", "few"])
def test_spectrum_of_vectors_that_come_in_parts(case):
    rng = np.random.default_rng(5)
    rows = rng.normal(size=(4 if case == "few" else 90, 12)) * np.arange(1, 13) + 100
    if case == "constant and equal columns":
        rows[:, 3], rows[:, 0] = 7, rows[:, 11]
    if case == "signs":
        rows = np.sign(rows - 100)
    one, other = Spectrum.empty(12), Spectrum.empty(12)
    for part in np.array_split(rows[:len(rows) // 2], 2):
        one.add_vectors(part)
    other.add_vectors(rows[len(rows) // 2:])
    one.add_spectrum(other)
    centred = rows - rows.mean(0)
    assert np.allclose(one.mean, rows.mean(0)) and one.n == len(rows)
    assert np.allclose(one.vectors * one.values @ one.vectors.T, centred.T @ centred, atol=1e-8)
    assert np.allclose(one.vectors.T @ one.vectors, np.eye(12), atol=1e-12)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(6)
    rows = rng.normal(size=(500, 6)) @ rng.normal(size=(6, 6)) + 10
    rows[400:] = rows[0]  # many equal vectors
    odd = [None, [], [1.0] * 5, [1.0] * 5 + [None], [1.0] * 5 + [float("nan")], [1.0] * 5 + [float("-inf")]]
    data = [(i, r, "x") for i, r in enumerate([*rows.tolist(), *odd])]
    df = whitening.usable(spark.createDataFrame(data, SCHEMA).repartition(20), "v")
    model = whitening.fit(df, "v")
    centred = rows - rows.mean(0)
    variances, axes = np.linalg.eigh(centred.T @ centred / len(rows))
    wanted = (centred @ axes / np.sqrt(variances))[:, ::-1][:, :4]
    got = {r["vec_id"]: r["white"] for r in whitening.with_whitened(df, "v", model, 4, "white").collect()}
    found = np.array([got.pop(i) for i in range(len(rows))])
    assert not got and model.n == len(rows)
    assert np.allclose(found * np.sign((found * wanted).sum(0)), wanted, atol=1e-9)
    assert whitening.identity_error(df, "v", model, 4) < 1e-9


def test_components_without_variance_are_null(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0, 5.0], ""), (2, [3.0, 2.0, 5.0], "")], SCHEMA)
    model = whitening.fit(df, "v")
    assert sorted((abs(r["whitened"][0]), *r["whitened"][1:]) for r in
                  whitening.with_whitened(df, "v", model, 3).collect()) == [(1, None, None)] * 2
    alone = df.limit(1)
    assert whitening.with_whitened(alone, "v", whitening.fit(alone, "v"), 3).first()["whitened"] == [None] * 3
    assert whitening.identity_error(alone, "v", whitening.fit(alone, "v"), 3) == 0
    assert whitening.fit(whitening.usable(df.limit(0), "v"), "v") is None
