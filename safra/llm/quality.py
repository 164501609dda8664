"""Which documents read like those that people labelled good.

Two rules come first: a document needs ten words, and at most a fifth of its words
may lie in repeated passages. What passes is scored by a logistic regression on
hashed words, word pairs and runs of three and four bytes, trained on a bounded sample
of labelled documents. Platt scaling on a held back part turns scores into probabilities,
so that one fixed threshold means the same for every training run.

Results for odd rows: a null or empty text has no words and fails the rules;
repeated rows stay; without labels of both kinds, only the rules decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safra.llm.samples import byte_runs, labelled_vectors
from safra.llm.words import SPACE, Chunk, chunks, mix, span_hashes, windows

BUCKETS = 4096
SAMPLE_PER_LABEL = 1000
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
WINDOW = 5
#: Documents stay unless the model is this sure that they are bad.
LEAST_PROBABILITY = 0.2

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True


def _totals(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    found = np.zeros(len(keys), bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    return found


def measures(chunk: Chunk) -> dict[str, np.ndarray]:
    """Counts for each text: words, their code points, symbols, repeated lines and repeated words."""
    data = chunk.data
    starts, ends, bounds = chunk.words()
    counts = np.diff(bounds)
    of_windows, window_bounds = windows(span_hashes(data, starts, ends), bounds, WINDOW)
    text = np.repeat(np.arange(chunk.rows), np.diff(window_bounds))
    at = np.arange(len(text)) + (bounds[:-1] - window_bounds[:-1])[text]
    at = at[_repeated(mix(of_windows + mix(text.astype(np.uint64))))]
    covered = np.cumsum(np.bincount(at, minlength=len(starts) + WINDOW)
                        - np.bincount(at + WINDOW, minlength=len(starts) + WINDOW))[:len(starts)] > 0

    line_starts, line_ends, line_bounds = chunk.spans(data != 0x0A)
    filled = _totals_of_spans(~SPACE[data], line_starts, line_ends) > 0
    line_text = np.repeat(np.arange(chunk.rows), np.diff(line_bounds))[filled]
    keys = mix(span_hashes(data, line_starts, line_ends)[filled] + mix(line_text.astype(np.uint64)))
    _, first = np.unique(keys, return_index=True)
    return {"n_words": counts, "word_chars": _totals(~SPACE[data] & ((data & 0xC0) != 0x80), chunk.offsets),
            "n_symbols": _totals(_SYMBOLS[data], chunk.offsets),
            "n_dup_lines": np.bincount(line_text, minlength=chunk.rows)
            - np.bincount(line_text[first], minlength=chunk.rows),
            "n_repeat_words": _totals(covered, bounds)}


def _totals_of_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[ends] - sums[starts]


def ngram_shares(chunk: Chunk) -> Iterator[np.ndarray]:
    """For each text the square roots of the shares of its hashed words and pairs, and of its byte runs."""
    starts, ends, bounds = chunk.words()
    hashes = span_hashes(chunk.data, starts, ends)
    pairs, pair_bounds = windows(hashes, bounds, 2)
    single, double = ((x & np.uint64(BUCKETS - 1)).astype(np.int64) for x in (hashes, pairs))
    runs = [(k, byte_runs(chunk.data, k, BUCKETS)) for k in (3, 4)]
    for i, (lo, hi) in enumerate(zip(chunk.offsets[:-1].tolist(), chunk.offsets[1:].tolist())):
        words = np.bincount(single[bounds[i]:bounds[i + 1]], minlength=BUCKETS) \
            + np.bincount(double[pair_bounds[i]:pair_bounds[i + 1]], minlength=BUCKETS)
        chars = sum(np.bincount(r[lo:max(hi - k + 1, lo)], minlength=BUCKETS) for k, r in runs)
        yield np.sqrt(np.concatenate([words / max(words.sum(), 1), chars / max(chars.sum(), 1)]))


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float

    def probability(self, shares: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(shares @ self.weights + self.bias, -30, 30)))


def train(vectors: np.ndarray, labels: np.ndarray, epochs: int = 40, rate: float = 2.0, decay: float = 1e-4,
          seed: int = 0) -> QualityModel | None:
    """A model that tells label 1 from label 0, with equal weight on both."""
    good = (labels.astype(str) == "1").astype(np.float32)
    if len(set(good)) < 2:
        return None
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(good))
    held, used = order[:len(order) // 4], order[len(order) // 4:]
    weights, bias = np.zeros(vectors.shape[1], np.float32), 0.0
    share = good.mean()
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for at in np.array_split(rng.permutation(used), max(1, len(used) // 64)):
            x = vectors[at].astype(np.float32)
            p = 1 / (1 + np.exp(-np.clip(x @ weights + bias, -30, 30)))
            wrong = (p - good[at]) * np.where(good[at] == 1, 0.5 / share, 0.5 / (1 - share)) / len(at)
            weights -= step * (x.T @ wrong + decay * weights)
            bias -= step * float(wrong.sum())
    # Platt scaling: slope and shift that fit the held back labels, by Newton's method with a weak prior.
    scores = np.stack([vectors[held].astype(np.float32) @ weights + bias, np.ones(len(held))], axis=1)
    fit, prior = np.array([1.0, 0.0]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(scores @ fit, -30, 30)))
        gradient = scores.T @ (p - good[held]) + 0.1 * (fit - prior)
        fit = fit - np.linalg.solve((scores * (p * (1 - p))[:, None]).T @ scores + 0.1 * np.eye(2), gradient)
        fit[0] = max(fit[0], 0.1)
    return QualityModel((weights * fit[0]).astype(np.float32), float(bias * fit[0] + fit[1]))


def train_on(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """A model of `labels` (doc_id, quality) from at most `SAMPLE_PER_LABEL` of the `docs` of each."""
    return train(*labelled_vectors(docs, labels.select("doc_id", F.col("quality").alias("label")),
                                   ngram_shares, SAMPLE_PER_LABEL, 2 * SAMPLE_PER_LABEL))


def with_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """doc_id, the measures, base_failed, probability and kept for each row of `docs` (doc_id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                found = measures(chunk)
                score = [float(model.probability(v)) if model else 1.0 for v in ngram_shares(chunk)]
                yield pa.record_batch({"doc_id": batch.column("doc_id").slice(chunk.first, chunk.rows), **found,
                                       "probability": pa.array(score, pa.float64())})
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
             "probability double") \
        .withColumn("base_failed", failed) \
        .withColumn("kept", ~failed & (F.col("probability") >= LEAST_PROBABILITY))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return with_quality(docs, train_on(docs, spark.read.parquet(f"{folder}/labels.parquet")))
