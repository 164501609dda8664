"""The language of a text, learned from labelled documents.

A text's vector is the mean of the embeddings of its subwords, which are its runs of
two to four bytes, hashed to `BUCKETS`. A softmax over a linear map of it gives each
language's probability. Embeddings and map are trained together by stochastic gradient
descent on a bounded sample. A part of the sample is held back: it sets the
temperature that makes probabilities honest, and the probability below which a
prediction is rejected.

Results for odd rows: a null text or one without a letter is `und` with score 0 and
rejected, and so is every text where nothing could be learned; repeated rows stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from safra.llm.samples import byte_runs, labelled_vectors
from safra.llm.words import LOWER, Chunk, chunks

BUCKETS = 4096
DIMENSIONS = 16
UNKNOWN = "und"
SAMPLE_PER_LANGUAGE = 600
SAMPLE = 6000
#: Share of right predictions on the held back sample that rejection may cost.
REJECTED_SHARE = 0.001

_LETTERS = LOWER.copy()
_LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 32


def subword_shares(chunk: Chunk) -> Iterator[np.ndarray]:
    """For each text the share of its subwords in each bucket; marks and digits count as spaces."""
    data = _LETTERS[chunk.data]
    runs = [(k, byte_runs(data, k, BUCKETS)) for k in (2, 3, 4)]
    for lo, hi in zip(chunk.offsets[:-1].tolist(), chunk.offsets[1:].tolist()):
        counts = sum(np.bincount(r[lo:max(hi - k + 1, lo)], minlength=BUCKETS) for k, r in runs)
        yield counts / max(counts.sum(), 1)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    #: Logits of a text that has only this bucket's subwords, already divided by the temperature.
    weights: np.ndarray
    bias: np.ndarray
    least: float

    def probabilities(self, shares: np.ndarray) -> np.ndarray:
        return _softmax(shares @ self.weights + self.bias)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(vectors: np.ndarray, labels: np.ndarray, epochs: int = 30, rate: float = 20.0, seed: int = 0
          ) -> LanguageModel | None:
    languages = sorted(set(labels))
    if not languages:
        return None
    rng = np.random.default_rng(seed)
    wanted = np.searchsorted(languages, labels)
    order = rng.permutation(len(labels))
    held, used = order[:len(order) // 5], order[len(order) // 5:]
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    linear = rng.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for at in np.array_split(rng.permutation(used), max(1, len(used) // 32)):
            x = vectors[at].astype(np.float32)
            mean = x @ embeddings
            wrong = _softmax(mean @ linear + bias)
            wrong[np.arange(len(at)), wanted[at]] -= 1
            wrong /= max(len(at), 1)
            back = x.T @ (wrong @ linear.T)
            linear -= step * 0.1 * mean.T @ wrong
            bias -= step * 0.01 * wrong.sum(axis=0)
            embeddings -= step * back
    weights = embeddings @ linear
    held = held if len(held) else used
    logits, right = vectors[held].astype(np.float32) @ weights + bias, wanted[held]

    def loss(t: float) -> float:
        return -np.log(_softmax(logits / t)[np.arange(len(held)), right] + 1e-12).mean()
    temperature = min(np.geomspace(0.1, 10, 41), key=loss)
    best = _softmax(logits / temperature)
    scores = best.max(axis=1)[best.argmax(axis=1) == right]
    least = min(0.5, float(np.quantile(scores, REJECTED_SHARE))) if len(scores) else 0.0
    return LanguageModel(tuple(languages), weights / temperature, bias / temperature, least)


def train_on(docs: DataFrame) -> LanguageModel | None:
    """A model of the languages of `docs` (doc_id, text, lang), from at most `SAMPLE` of them."""
    return train(*labelled_vectors(docs, docs.select("doc_id", F.col("lang").alias("label")),
                                   subword_shares, SAMPLE_PER_LANGUAGE, SAMPLE))


def _predicted(model: LanguageModel | None, texts: pa.Array, has_letter: pa.Array
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Language, score and acceptance of each text."""
    known = has_letter.to_numpy(zero_copy_only=False) & (model is not None)
    names, scores = np.full(len(known), UNKNOWN, object), np.zeros(len(known))
    if model is None:
        return names, scores, known
    found = [model.probabilities(v) for c in chunks(texts) for v in subword_shares(c)]
    for i in np.flatnonzero(known):
        names[i], scores[i] = model.languages[found[i].argmax()], found[i].max()
    return names, scores, known & (scores >= model.least)


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def with_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """(doc_id, lang_pred, score, accepted) for each row of `docs` (doc_id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores, accepted = _predicted(model, batch.column("text"), batch.column("has_letter"))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "lang_pred": pa.array(names, pa.string()),
                                   "score": scores, "accepted": accepted})
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", _has_letter().alias("has_letter")) \
        .mapInArrow(run, "doc_id long, lang_pred string, score double, accepted boolean")


def drop_unknown_language(docs: DataFrame) -> DataFrame:
    """`docs` without the rows whose language is rejected.

    Whole rows pass the prediction and are kept or dropped there, so no text is shuffled.
    """
    model, width, text = train_on(docs), len(docs.columns), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            accepted = _predicted(model, batch.column(text), batch.column(width))[2]
            yield batch.select(list(range(width))).filter(pa.array(accepted, pa.bool_()))
    return docs.select("*", _has_letter().alias("_has_letter")).mapInArrow(run, docs.schema)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return with_language(docs, train_on(docs.where(~held_out))) \
        .select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
