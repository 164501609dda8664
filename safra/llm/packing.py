"""Packing of tokenized documents into sequences of a fixed length.

Only documents longer than a sequence are cut. Which lengths share a sequence
is found by minimum bin slack: the longest length that is left opens a sequence,
a subset-sum over the lengths that are left, held as the bits of one integer,
finds the fullest combination with it, and these pieces are removed. The same
combination is used as often as its lengths last, so the work depends on the
number of different lengths, not on the number of pieces: the counts by length,
at most one row for each possible length, are all that the driver sees.

Results for odd rows: a null or empty text has only the closing token; repeated
rows are packed once each.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from safra.llm.numbering import numbered
from safra.llm.storage import saved

CAPACITY = 2048
END_TOKEN = 0
#: Words whose tokens a task remembers; then it starts afresh.
REMEMBERED_WORDS = 1_000_000
TEXTS_AT_ONCE = 1024
#: Token ids that a task gathers before it packs them, and sequences that it returns together.
HELD_BYTES = 16 << 20
SEQUENCES_AT_ONCE = 512

_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: Letters, then marks that have tokens of their own.
_PLAIN = re.compile(rf"([{_LETTERS}]+)([!-&(-/:;=-@\[-`{{-~]*)")


class WordTokens:
    """Token ids of words, each tokenized once.

    For a tokenizer that drops white space, lower-cases, and separates letters
    from marks. The ids of a text are then those of its words in a row, and those
    of a plain word are its letters' ids, straight from the vocabulary, and its
    marks'. All other words pass through the whole tokenizer.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        # How the vocabulary writes each letter.
        self.written = {ord(x): self.tokenizer.pre_tokenizer.pre_tokenize_str(x)[0][0]
                        for x in map(chr, range(256)) if re.fullmatch(f"[{_LETTERS}]", x)}
        self.forget()

    def forget(self) -> None:
        # Columns, not Python objects: a worker keeps them beside the executor's heap.
        self.words = pa.array([], pa.string())
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def encode(self, words: list[str]) -> list[bytes]:
        return [array("I", x.ids).tobytes() for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def learn(self, new: pa.Array) -> None:
        words = new.to_pylist()
        plain = [_PLAIN.fullmatch(w) for w in words]
        marks = list({m[2] for m in plain if m})
        of_marks = dict(zip(marks, self.encode(marks)))
        others = iter(self.encode([w for w, m in zip(words, plain) if not m]))
        tokenize = self.tokenizer.model.tokenize
        letters = {word: array("I", [t.id for t in tokenize(word.translate(self.written))]).tobytes()
                   for word in {m[1].lower() for m in plain if m}}
        ids = [letters[m[1].lower()] + of_marks[m[2]] if m else next(others) for m in plain]
        self.words = pa.concat_arrays([self.words, new])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(x) // 4 for x in ids], dtype=np.int64)])
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(ids), np.uint32)])

    def places(self, words: pa.Array) -> np.ndarray:
        """Where `words`, all different, stand among those remembered; new ones are learned."""
        known = pc.index_in(words, value_set=self.words)
        if len(self.words) + known.null_count > REMEMBERED_WORDS:
            self.forget()
            known = pa.nulls(len(words), pa.int32())
        place = known.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        place[place < 0] = len(self.words) + np.arange(known.null_count)
        if known.null_count:
            self.learn(words.filter(known.is_null()))
        return place

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each closed with END_TOKEN, and the texts' bounds."""
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        words = split.flatten().dictionary_encode()
        place = self.places(words.dictionary)
        ends = self.ends
        # One word more for each text: END_TOKEN.
        counts = np.diff(np.asarray(split.offsets))
        word = np.full(len(words) + len(texts), -1, np.int64)
        last = np.cumsum(counts + 1) - 1
        inner = np.ones(len(word), bool)
        inner[last] = False
        if len(words):
            word[inner] = place[np.asarray(words.indices)]
        sizes = np.where(word < 0, 1, ends[word + 1] - ends[word])
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(bounds[-1]) + np.repeat(np.where(word < 0, 0, ends[word]) - bounds[:-1], sizes)
        ids = self.ids[at]
        ids[bounds[last + 1] - 1] = END_TOKEN
        return ids, np.concatenate([[0], bounds[last + 1]])


@lru_cache(1)
def _word_tokens(path: str) -> WordTokens:
    """The tokenizer is loaded once for each Python worker."""
    return WordTokens(path)


def _pieces(path: str, capacity: int, id_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _word_tokens(path)
        if tokens.tokenizer.get_vocab_size() > 256 ** id_bytes:
            raise ValueError(f"the vocabulary does not fit ids of {id_bytes} bytes")
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(first, TEXTS_AT_ONCE)
                ids, bounds = tokens.of(part.column("text"))
                lengths = np.diff(bounds)
                pieces = -(-lengths // capacity)
                doc = np.repeat(np.arange(part.num_rows), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(lengths[doc] - start, capacity)
                edges = np.concatenate([bounds[doc] + start, bounds[-1:]]).astype(np.int32) * id_bytes
                yield pa.record_batch({
                    "doc_id": part.column("doc_id").take(pa.array(doc)),
                    "piece": piece.astype(np.int32), "start": start, "length": length,
                    "ids": pa.Array.from_buffers(pa.binary(), len(doc), [
                        None, pa.py_buffer(edges), pa.py_buffer(ids.astype(f"<u{id_bytes}"))])})
        # The worker lives on while the executor runs other stages.
        tokens.forget()
        pa.default_memory_pool().release_unused()
    return run


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, id_bytes: int = 4) -> DataFrame:
    """(doc_id, piece, start, length, ids): the tokens of `docs` (doc_id, text), cut at `capacity`.

    `tokenizer` is the path of a tokenizers file that every executor can read.
    ids holds little-endian unsigned integers of `id_bytes` (2 or 4) bytes each.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(_pieces(tokenizer, capacity, id_bytes), "doc_id long, piece int, start long, length long, ids binary")


def fullest(left: dict[int, int], space: int) -> list[int]:
    """Lengths among `left` (length: count) whose sum is as near to `space` as possible, not above.

    Long ones are tried first, so that short ones remain to fill later gaps.
    """
    within = (1 << (space + 1)) - 1
    sums, steps = 1, []
    for length in sorted((x for x in left if x <= space), reverse=True):
        count, times = min(left[length], space // length), 1
        while count and not sums >> space & 1:
            times = min(times, count)
            steps.append((sums, length, times))
            sums |= sums << (length * times) & within
            count, times = count - times, times * 2
        if sums >> space & 1:
            break
    total, chosen = sums.bit_length() - 1, []
    for before, length, times in reversed(steps):
        if not before >> total & 1:
            chosen += [length] * times
            total -= length * times
    return chosen


def combinations(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[list[int], int]]:
    """Combinations of lengths, and how many sequences each fills, until `counts` is used up."""
    left, found = dict(counts), []
    while left:
        longest = max(left)
        left[longest] -= 1
        chosen = [longest, *fullest({x: n for x, n in left.items() if n}, capacity - longest)]
        left[longest] += 1
        uses = {x: chosen.count(x) for x in chosen}
        times = min(left[x] // n for x, n in uses.items())
        for x, n in uses.items():
            left[x] -= n * times
            if not left[x]:
                del left[x]
        found.append((chosen, times))
    return found


_SLOTS = T.StructType([T.StructField(n, T.LongType()) for n in
                       ("length", "from", "to", "uses", "sequence", "begin")])


def packed(pieces: DataFrame, capacity: int = CAPACITY, key: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Add sequence_id and offset to `pieces` (doc_id, piece, length, more), all lengths in 1 to `capacity`.

    The pieces of a sequence lie one after the other from offset 0. Rows that agree
    in `key` have to agree in all columns.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots, used, sequence = [], dict.fromkeys(counts, 0), 0
    for chosen, times in combinations(counts, capacity):
        begin = 0
        for length in dict.fromkeys(chosen):
            uses = chosen.count(length)
            slots.append((length, used[length], used[length] + uses * times, uses, sequence, begin))
            used[length] += uses * times
            begin += uses * length
        sequence += times
    # At most one combination for each length, so the table is bounded by the capacity alone.
    table = F.broadcast(spark.createDataFrame(slots, _SLOTS))
    buckets = max(1, sum(counts.values()) // 200_000)
    place = numbered(pieces, "length", list(key), buckets, "_at")
    nth = F.col("_at") - F.col("from")
    return place.join(table, (place["length"] == table["length"]) & (F.col("_at") >= F.col("from"))
                      & (F.col("_at") < F.col("to"))).drop(table["length"]) \
        .withColumn("sequence_id", F.col("sequence") + F.floor(nth / F.col("uses"))) \
        .withColumn("offset", F.col("begin") + F.pmod(nth, F.col("uses")) * F.col("length")) \
        .drop("_at", "from", "to", "uses", "sequence", "begin")


def _sequences(path: str, capacity: int, id_bytes: int):
    """Sequences of the pieces of a task's texts, `HELD_BYTES` of ids at a time."""
    def filled(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pa.Table.from_batches(held).combine_chunks()
        lengths = pieces["length"].to_numpy()
        of_length = {n: iter(np.flatnonzero(lengths == n).tolist()) for n in np.unique(lengths).tolist()}
        counts = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True))))
        rows = [[next(of_length[n]) for n in chosen]
                for chosen, times in combinations(counts, capacity) for _ in range(times)]
        for first in range(0, len(rows), SEQUENCES_AT_ONCE):
            some = rows[first:first + SEQUENCES_AT_ONCE]
            ends = pa.array(np.cumsum([0, *map(len, some)]), pa.int32())
            taken = pieces.take(pa.array([row for sequence in some for row in sequence])).combine_chunks()
            docs, ids = (taken[c].chunk(0) for c in ("doc_id", "ids"))
            yield pa.record_batch({"doc_ids": pa.ListArray.from_arrays(ends, docs),
                                   "ids": pc.binary_join(pa.ListArray.from_arrays(ends, ids), b"")})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in _pieces(path, capacity, id_bytes)(batches):
            if batch.num_rows:
                held.append(batch.select(["doc_id", "length", "ids"]))
                size += held[-1].nbytes
            if size >= HELD_BYTES:
                yield from filled(held)
                held, size = [], 0
        if held:
            yield from filled(held)
    return run


def training_sequences(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, id_bytes: int = 4) -> DataFrame:
    """One row for each packed sequence: sequence_id, doc_ids, and ids in their order.

    Each task packs its own documents, so that no ids move between executors. About one
    sequence for each `HELD_BYTES` of a task is left partly filled. A document that `docs`
    repeats is packed as often as it is there.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_sequences(tokenizer, capacity, id_bytes), "doc_ids array<long>, ids binary") \
        .select(F.monotonically_increasing_id().alias("sequence_id"), "doc_ids", "ids")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of the documents table lies in sequences of 2048 tokens, with a checksum of its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer)
    return packed(saved(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")),
                        "pieces"))
