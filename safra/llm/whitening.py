"""Whitening of embedding vectors: uncorrelated components of variance one, the strongest first.

Each task keeps the eigendecomposition of its vectors' centred scatter matrix up to date
by rank-one updates; few at a time, tasks combine these spectra in the same way. A last
pass over all vectors projects them on the common eigenvectors and solves the small
problem that is left (Rayleigh-Ritz), which makes the components exact to double
precision. The driver and each task hold matrices of the vectors' dimension only.

Results for odd rows: vectors that are null or hold a null, NaN or infinite entry drop,
as do those whose length isn't the table's most frequent one (the longer of two equally
frequent ones). Repeated rows count each time. A component without variance has null
values, and an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from safra.llm.spectrum import Spectrum
from safra.llm.storage import saved

#: Spectra that one task combines.
FAN_IN = 8
#: Variances below this share of the largest are rounding errors of zero.
NO_VARIANCE = 1e-12

_SPECTRUM = "n long, mean array<double>, variances array<double>, vectors array<double>"


@dataclass(frozen=True)
class Whitening:
    """Mean of the fitted vectors, variances of their components, falling, and components as columns."""

    n: int
    mean: np.ndarray
    variances: np.ndarray
    components: np.ndarray


def usable(df: DataFrame, column: str) -> DataFrame:
    """The rows of `df` whose vector is whole, finite and of the table's most frequent length."""
    entry_ok: Callable[[Column], Column] = lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) \
        & (F.abs(x.cast("double")) < F.lit(math.inf))
    whole = df.where((F.size(column) > 0) & F.forall(column, entry_ok))
    length = whole.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return whole.where(F.size(column) == length["size"]) if length else whole.where("false")


def _vectors(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(batch.num_rows, -1)


def _row(s: Spectrum) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{"n": s.n, "mean": s.mean.tolist(), "variances": s.values.tolist(),
                                        "vectors": s.vectors.ravel().tolist()}])


def _read(row: dict) -> Spectrum:
    mean = np.array(row["mean"])
    return Spectrum(row["n"], mean, np.array(row["variances"]), np.array(row["vectors"]).reshape(len(mean), -1))


def _spectrum(column: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = None
        for batch in batches:
            if batch.num_rows:
                block = _vectors(batch, column)
                spectrum = spectrum or Spectrum.empty(block.shape[1])
                spectrum.add_vectors(block)
        if spectrum:
            yield _row(spectrum)
    return run


def _combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spectrum = None
    for batch in batches:
        for row in batch.to_pylist():
            if spectrum:
                spectrum.add_spectrum(_read(row))
            else:
                spectrum = _read(row)
    if spectrum:
        yield _row(spectrum)


def covariance(df: DataFrame, column: str, origin: np.ndarray, axes: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, mean and covariance of the vectors' coordinates along `axes` (columns), seen from `origin`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((axes.shape[1] + 1,) * 2)
        for batch in batches:
            if batch.num_rows:
                # A last coordinate of 1 makes one product hold the products, the sums and the number.
                at = np.column_stack([(_vectors(batch, column) - origin) @ axes, np.ones(batch.num_rows)])
                total += at.T @ at
        yield pa.record_batch({"place": np.arange(total.size, dtype=np.int32), "value": total.ravel()})
    sums = df.select(column).mapInArrow(run, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
    total = np.zeros((axes.shape[1] + 1) ** 2)
    for place, value in sums.collect():  # a matrix of the vectors' dimension, however many vectors there are
        total[place] = value
    total = total.reshape(axes.shape[1] + 1, -1)
    n, sums_of = total[-1, -1], total[-1, :-1]
    return int(n), sums_of / n, total[:-1, :-1] / n - np.outer(sums_of / n, sums_of / n)


def fit(df: DataFrame, column: str) -> Whitening | None:
    """The whitening of the vectors in `column`, all `usable`; None if there are none."""
    spectra = saved(df.select(column).mapInArrow(_spectrum(column), _SPECTRUM), "spectra")
    while (left := spectra.count()) > 1:
        spectra = saved(spectra.repartition(-(-left // FAN_IN)).mapInArrow(_combined, _SPECTRUM), "spectra")
    row = spectra.first()
    if row is None:
        return None
    found = _read(row.asDict())
    n, off, small = covariance(df, column, found.mean, found.vectors)
    variances, turned = np.linalg.eigh(small)
    return Whitening(n, found.mean + found.vectors @ off, np.maximum(variances[::-1], 0),
                     found.vectors @ turned[:, ::-1])


def with_whitened(df: DataFrame, column: str, model: Whitening, components: int, name: str = "whitened") -> DataFrame:
    """Add `name`: each vector's first `components` whitened coordinates."""
    variances = model.variances[:components]
    varies = variances > NO_VARIANCE * model.variances[0]
    scaled = model.components[:, :components] / np.sqrt(np.where(varies, variances, 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                at = (_vectors(batch, column) - model.mean) @ scaled
                values = pa.array(at.ravel(), mask=np.tile(~varies, len(at)))
                lists = pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32) * at.shape[1], values)
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, name])
    kept = df.drop(name)
    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField(name, T.ArrayType(T.DoubleType()))]))


def identity_error(df: DataFrame, column: str, model: Whitening, components: int) -> float:
    """How far the covariance of whitened vectors, measured on them, is from the identity."""
    varies = int((model.variances[:components] > NO_VARIANCE * model.variances[0]).sum())
    white = with_whitened(df.select(column), column, model, varies)
    _, _, found = covariance(white, "whitened", np.zeros(varies), np.eye(varies))
    return float(np.abs(found - np.eye(varies)).max(initial=0))


_RESULT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
           "identity_error double")


def whitened_embeddings(spark: SparkSession, folder: str, components: int = 32) -> DataFrame:
    """Whitened coordinates of the embeddings table in steps of 1/64, one row for each vector and component.

    deviation is a vector's squared distance from the mean, times the squared number of vectors;
    it is null where it doesn't fit a long.
    """
    given = usable(spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding"), "embedding")
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    vectors = given.select("vec_id", steps.alias("x"))
    model = fit(vectors, "x")
    if model is None:
        return spark.createDataFrame([], _RESULT)
    sums = vectors.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col")).orderBy("pos").collect()
    off = F.zip_with("x", F.array(*[F.lit(s).cast("long") for _, s in sums]), lambda x, s: x * model.n - s)
    deviation = F.aggregate(off, F.lit(0).cast("long"), lambda all_of, d: F.try_add(all_of, F.try_multiply(d, d)))
    explained = F.array(*[F.lit(float(v)) for v in model.variances[:components] / (model.variances.sum() or np.nan)])
    white = with_whitened(vectors.withColumn("deviation", deviation), "x", model, components)
    return white.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")) \
        .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                "whitened", F.get(explained, F.col("at")).alias("explained"),
                F.lit(identity_error(vectors, "x", model, components)).alias("identity_error"))
