"""Feature vectors of whole texts, and bounded labelled samples of them for training on the driver."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from safra.llm.words import Chunk, chunks

Features = Callable[[Chunk], Iterator[np.ndarray]]


def byte_runs(data: np.ndarray, size: int, buckets: int) -> np.ndarray:
    """The bucket of each run of `size` bytes, by where it starts."""
    n = max(len(data) - size + 1, 0)
    value = np.full(n, size, np.uint32)
    for k in range(size):
        value = value * np.uint32(0x01000193) + data[k:k + n]
    value *= np.uint32(0x9E3779B1)
    return value >> np.uint32(33 - buckets.bit_length())


def labelled_vectors(docs: DataFrame, labels: DataFrame, features: Features, per_label: int, at_most: int
                     ) -> tuple[np.ndarray, np.ndarray]:
    """Vectors and labels of up to `per_label` documents of each label, drawn by a hash of doc_id.

    `docs` has doc_id and text, `labels` has doc_id and label. Only the drawn
    doc_ids, at most `at_most`, are sent to the documents. Their whole texts are
    read there; only vectors come to the driver.
    """
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    drawn = labels.where("label is not null").select("doc_id", F.col("label").cast("string").alias("label")) \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_label) \
        .orderBy("rank", "label").limit(at_most).select("doc_id", "label").distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [v.astype(np.float16).tobytes() for c in chunks(batch.column("text")) for v in features(c)]
            yield pa.record_batch({"label": batch.column("label"), "doc_id": batch.column("doc_id"),
                                   "vector": pa.array(vectors, pa.binary())})
    found = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("label", "doc_id", "text") \
        .mapInArrow(run, "label string, doc_id long, vector binary").toPandas().sort_values(["doc_id", "label"])
    vectors = np.frombuffer(b"".join(found["vector"]), np.float16)
    return vectors.reshape(len(found), -1 if len(found) else 1), found["label"].to_numpy()
