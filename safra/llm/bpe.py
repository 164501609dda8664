"""Byte-pair encoding of whole texts by the last token of every prefix, and decoding.

An automaton over the vocabulary reports, for each prefix of a word, the tokens that
are its suffixes. Exactly one of them is the last token of the prefix's encoding: the
one whose boundary to the last token of the prefix before it outlives all merges.
Following these last tokens back from the end gives the ids that merging pairs by rank
would give, in time linear in the word's length, however long it is.

The tokenizer's own normalizer and splitter prepare the words; its model is not run.
Made for tokenizers files with a BPE model whose words never span white space.

Results for odd rows: a null or empty text has no ids and decodes to an empty text;
repeated rows and rows without a doc_id are encoded once each.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from safra.llm.words import chunks

#: Words, and pairs of tokens, that a Python worker remembers.
REMEMBERED = 1 << 18
#: Added to the code point of a word's last letter, which the vocabulary tells from the same letter inside.
LAST = 0x10000
NEVER = 1 << 62

_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: Most words: letters, then marks, which the splitter separates from them.
_PLAIN = re.compile(rf"([{_LETTERS}]+)([!-&(-/:;=-@\[-`{{-~]*)")


class PrefixEncoder:
    """Encodes words by the unique last token of each prefix."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            described = json.load(f)
        model = described["model"]
        if model["type"] != "BPE" or model.get("continuing_subword_prefix") or model.get("dropout"):
            raise ValueError("expected a plain BPE model")
        self.suffix = model.get("end_of_word_suffix") or ""
        self.vocabulary: dict[str, int] = model["vocab"]
        tokenizer = Tokenizer.from_file(path)
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        added = {t["content"]: t for t in described["added_tokens"]}
        if any(t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in added.values()):
            raise ValueError("added tokens have to match as they are written")
        self.added = {text: array("I", [t["id"]]).tobytes() for text, t in added.items()}
        self.between = re.compile("(" + "|".join(map(re.escape, added)) + ")") if added else None
        if self.split("a b") != self.split("a") + self.split("b"):
            raise ValueError("words of this tokenizer span white space")
        # How the splitter writes each letter, if it lower-cases letters and keeps them together.
        written = {ord(x): self.split(x)[0] for x in map(chr, range(256)) if re.fullmatch(f"[{_LETTERS}]", x)}
        every = "".join(map(chr, written))
        self.written = written if self.split(every + ".,") == [every.translate(written), ".,"] else None

        size = max(self.vocabulary.values()) + 1
        self.rank, self.left, self.right = [-1] * size, [0] * size, [0] * size
        self.merged: dict[tuple[int, int], int] = {}
        for rank, pair in enumerate(model["merges"]):
            one, other = pair.split(" ") if isinstance(pair, str) else pair
            a, b, token = (self.vocabulary[x] for x in (one, other, one + other))
            if self.rank[token] >= 0 or max(self.rank[a], self.rank[b]) >= rank:
                raise ValueError(f"more than one way to merge {one + other!r}")
            self.rank[token], self.left[token], self.right[token] = rank, a, b
            self.merged[a, b] = rank
        self.automaton = ahocorasick.Automaton()
        self.length = [0] * size
        for text, token in self.vocabulary.items():
            letters = self.letters(text.removesuffix(self.suffix), text.endswith(self.suffix)) if self.suffix else text
            if self.stands(token) and letters:
                self.length[token] = len(letters)
                self.automaton.add_word(letters, token)
        self.automaton.make_automaton()
        self.fits = lru_cache(REMEMBERED)(self.outlives)
        self.ids_of = lru_cache(REMEMBERED)(self.encode_word)
        self.piece_ids = lru_cache(REMEMBERED)(self.encode_piece)

    @staticmethod
    def letters(word: str, ends: bool = True) -> str:
        return word[:-1] + chr(ord(word[-1]) + LAST) if ends and word else word

    def split(self, text: str) -> list[str]:
        return [word for word, _ in self.splitter.pre_tokenize_str(
            self.normalizer.normalize_str(text) if self.normalizer else text)]

    def outlives(self, a: int, b: int, until: int = NEVER) -> bool:
        """Whether no merge before rank `until` joins the end of token `a` with the beginning of `b`.

        Walks back in time through the pieces that met at the boundary. A merge of them
        counts if both pieces were still there; of equal merges, the leftmost comes first.
        """
        end_a = end_b = until
        while True:
            rank = self.merged.get((a, b), NEVER)
            if rank < end_a and rank <= end_b:
                return False
            if self.rank[a] > self.rank[b]:
                end_a, a = self.rank[a], self.right[a]
            elif self.rank[b] >= 0:
                end_b, b = self.rank[b], self.left[b]
            else:
                return True

    def stands(self, token: int) -> bool:
        """Whether a token's own text is encoded as this token; its parts have lower ranks and were merged before."""
        stack = [token]
        while stack:
            t = stack.pop()
            if self.rank[t] >= 0:
                if not self.outlives(self.left[t], self.right[t], self.rank[t]):
                    return False
                stack += [self.left[t], self.right[t]]
        return True

    def encode_piece(self, piece: str) -> bytes:
        """Ids of one word as the splitter gives it."""
        letters = self.letters(piece) if self.suffix else piece
        last = [-1] * len(letters)
        for end, token in self.automaton.iter(letters):
            if last[end] < 0:
                before = end - self.length[token]
                if before < 0 or last[before] >= 0 and self.fits(last[before], token):
                    last[end] = token
        ids, end = [], len(letters) - 1
        while end >= 0:
            ids.append(last[end])
            end -= self.length[last[end]]
        return array("I", reversed(ids)).tobytes()

    def encode_word(self, word: str) -> bytes:
        """Ids of a run of text without white space, as little-endian unsigned 32-bit integers."""
        if self.written and (plain := _PLAIN.fullmatch(word)):
            letters = self.piece_ids(plain[1].translate(self.written))
            return letters + self.piece_ids(plain[2]) if plain[2] else letters
        parts = self.between.split(word) if self.between else [word]
        return b"".join(self.added.get(part) or b"".join(map(self.piece_ids, self.split(part))) for part in parts if part)

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text, which must not be null."""
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        ids = pa.array([self.ids_of(w) for w in words.dictionary.to_pylist()], pa.binary())
        return pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids.take(words.indices)), b"")


@lru_cache(1)
def _encoder(path: str) -> PrefixEncoder:
    """Built once for each Python worker."""
    return PrefixEncoder(path)


@lru_cache(1)
def _written(path: str) -> pa.Array:
    """The text of each token, by id."""
    tokenizer = Tokenizer.from_file(path)
    if tokenizer.decoder is not None:
        raise ValueError("expected a tokenizer that decodes to its tokens, separated by spaces")
    ids = tokenizer.get_vocab(with_added_tokens=True)
    texts: list[str | None] = [None] * (max(ids.values()) + 1)
    for text, i in ids.items():
        texts[i] = text
    return pa.array(texts, pa.string())


def encoded(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids): the tokens of each text as little-endian unsigned 32-bit integers.

    `tokenizer` is the path of a tokenizers file that every executor can read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                part = batch.slice(chunk.first, chunk.rows)
                yield pa.record_batch({"doc_id": part.column("doc_id"), "ids": encoder.encode(part.column("text"))})
        encoder.ids_of.cache_clear()  # the worker lives on while the executor runs other stages
        encoder.piece_ids.cache_clear()
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")) \
        .mapInArrow(run, "doc_id long, ids binary")


def decoded(tokens: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids, text): the tokens of each row of `tokens` (doc_id, ids), written out and separated by spaces."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = _written(tokenizer)
        for batch in batches:
            for chunk in chunks(batch.column("ids").view(pa.string())):
                ids = np.frombuffer(np.ascontiguousarray(chunk.data), "<u4")
                texts = pa.ListArray.from_arrays(pa.array(chunk.offsets // 4, pa.int32()), written.take(pa.array(ids)))
                part = batch.slice(chunk.first, chunk.rows)
                yield pa.record_batch({"doc_id": part.column("doc_id"), "ids": part.column("ids"),
                                       "text": pc.binary_join(texts, " ")})
    return tokens.select("doc_id", F.coalesce("ids", F.lit(b"")).alias("ids")) \
        .mapInArrow(run, "doc_id long, ids binary, text string")


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Length and digests of the whole documents table's tokens, and of what they decode to."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens = decoded(encoded(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer), tokenizer)
    return tokens.select("doc_id", F.floor(F.length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                         F.sha2("text", 256).alias("decoded_sha256"))
