"""Fill-in-the-middle examples: a text's middle lines moved behind what surrounds them.

A text is cut at two line ends. Its bytes lie in blocks of a fixed size, and two Fenwick
trees over the blocks hold how many lines end and how many code points begin in each. A
descent through the tree finds the block of the n-th line end, and only this block is
read to locate it, so that a cut in a very long text costs no second pass over it.

Results for odd rows: a null text counts as an empty one and stays plain, as does a text
that contains a marker; a missing doc_id is drawn like an empty one, and repeated rows
are cut alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from safra.llm.words import chunks

BLOCK_BYTES = 4096
LINE_FEED = 10


@dataclass(frozen=True)
class Markers:
    """What stands before the prefix, the suffix and the middle."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        all_of = (self.prefix, self.suffix, self.middle)
        if any(a[-n:] == b[:n] for i, a in enumerate(all_of) for j, b in enumerate(all_of)
               for n in range(1, min(len(a), len(b)) + (i != j))) or not all(all_of):
            raise ValueError("markers must not overlap each other")

    def pattern(self) -> str:
        return "|".join(map(re.escape, (self.prefix, self.suffix, self.middle)))


def _tree(counts: np.ndarray) -> np.ndarray:
    """The Fenwick tree of `counts`: node i sums the lowest-bit(i) blocks that end with block i."""
    sums = np.concatenate([[0], np.cumsum(counts)])
    node = np.arange(len(sums))
    return sums - sums[node - (node & -node)]


class Lines:
    """Finds where the first lines of a text end, in bytes and in code points."""

    def __init__(self, data: np.ndarray) -> None:
        self.data = data
        starts = np.arange(0, len(data), BLOCK_BYTES)
        ends, begins = data == LINE_FEED, (data & 0xC0) != 0x80
        self.ends = _tree(np.add.reduceat(ends, starts, dtype=np.int64) if len(data) else starts)
        self.points = _tree(np.add.reduceat(begins, starts, dtype=np.int64) if len(data) else starts)
        self.length = int(np.count_nonzero(begins))
        self.count = int(np.count_nonzero(ends)) + bool(len(data) and not ends[-1])

    def after(self, lines: int) -> tuple[int, int]:
        """Bytes and code points in the first `lines` lines."""
        if not lines or lines == self.count:  # the last line may have no end
            return (len(self.data), self.length) if lines else (0, 0)
        block = points = 0
        left, step = lines, 1 << len(self.ends).bit_length()
        while step := step >> 1:
            if block + step < len(self.ends) and self.ends[block + step] < left:
                block += step
                left -= int(self.ends[block])
                points += int(self.points[block])
        start = block * BLOCK_BYTES
        inside = self.data[start:start + BLOCK_BYTES]
        size = int(np.flatnonzero(inside == LINE_FEED)[left - 1]) + 1
        return start + size, points + int(np.count_nonzero((inside[:size] & 0xC0) != 0x80))


def _cut(markers: Markers):
    before_prefix, before_suffix, before_middle = (m.encode() for m in (markers.prefix, markers.suffix, markers.middle))

    def example(data: np.ndarray, form: str, draws: tuple[int, int]) -> tuple:
        lines = Lines(data)
        text = data.tobytes()
        if form == "plain":
            return lines.count, None, None, text
        low, high = sorted(x % (lines.count + 1) for x in draws)
        (a, prefix_chars), (b, all_chars) = lines.after(low), lines.after(high)
        prefix, suffix = before_prefix + text[:a], before_suffix + text[b:]
        output = (prefix + suffix if form == "psm" else suffix + prefix) + before_middle + text[a:b]
        return lines.count, prefix_chars, all_chars - prefix_chars, output

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                part = batch.slice(chunk.first, chunk.rows)
                forms, one, other = (part.column(c).to_pylist() for c in ("form", "one", "other"))
                made = [example(chunk.data[a:b], *row) for a, b, *row in
                        zip(chunk.offsets[:-1].tolist(), chunk.offsets[1:].tolist(), forms, zip(one, other))]
                n, prefix_chars, middle_chars, output = zip(*made)
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), "n": pa.array(n, pa.int64()), "form": part.column("form"),
                    "prefix_chars": pa.array(prefix_chars, pa.int64()),
                    "middle_chars": pa.array(middle_chars, pa.int64()),
                    "output": pa.array(output, pa.binary()).view(pa.string())})
    return run


def infilled(docs: DataFrame, seed: int, percent: int = 100, percent_suffix_first: int = 50,
             markers: Markers = Markers()) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) for each row of `docs` (doc_id, text).

    n counts the text's lines. form is psm (prefix, suffix, middle), spm (suffix first) or
    plain (the text as it is). `percent` of the texts are cut. All draws depend on `seed`
    and doc_id alone, so that reruns and retried tasks agree.
    """
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), digest.alias("digest"))
    one, other, share, order = (F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4))
    marked = F.lit(False)
    for marker in (markers.prefix, markers.suffix, markers.middle):
        marked = marked | F.contains("text", F.lit(marker))
    form = F.when((F.col("text") == "") | marked | (share % 100 >= percent), "plain") \
        .when(order % 100 < percent_suffix_first, "spm").otherwise("psm")
    return drawn.select("doc_id", "text", form.alias("form"), one.alias("one"), other.alias("other")) \
        .mapInArrow(_cut(markers), "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column, markers: Markers = Markers()) -> Column:
    """The text that an example was made from."""
    part = F.split(output, markers.pattern(), -1)
    return F.when(form == "psm", F.concat(part[1], part[3], part[2])) \
        .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output)


def infilling_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Examples from the whole documents table, as digests of their output and of the text read back from it."""
    examples = infilled(spark.read.parquet(f"{folder}/documents.parquet"), seed=7)
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                           F.sha2("output", 256).alias("output_sha256"),
                           F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
