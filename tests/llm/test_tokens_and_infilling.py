"""Token ids equal those of the tokenizers library; infilling examples give their texts back."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from safra.llm import bpe, infilling

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizers")


def ids(row: bytes) -> list[int]:
    return memoryview(bytes(row)).cast("I").tolist()


@needs_tokenizer
def test_ids_equal_the_library_on_random_words():
    encoder, library = bpe.PrefixEncoder(TOKENIZER), Tokenizer.from_file(TOKENIZER)
    rng = random.Random(3)
    letters = ["ab", "aeiount", "a", "ha", "0123", "!?.,'-", "éüßç漢字🙂a", " ab\n\t's ", "éǅİ",
               "abcdefghijklmnopqrstuvwxyz"]
    texts = ["".join(rng.choices(rng.choice(letters), k=rng.randint(1, 40))) for _ in range(5000)]
    texts += [t + special + t for t in texts[:20] for special in ("<|endoftext|>", "<|startoftext|>x")]
    texts += ["ab" * 100_000, "", " "]
    assert [ids(r) for r in encoder.encode(pa.array(texts)).to_pylist()] \
        == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


@needs_tokenizer
def test_documents_are_encoded_and_decoded(docs, texts, no_docs):
    library = Tokenizer.from_file(TOKENIZER)
    rows = bpe.decoded(bpe.encoded(docs, TOKENIZER), TOKENIZER).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        wanted = library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
        assert ids(r["ids"]) == wanted
        assert r["text"] == library.decode(wanted, skip_special_tokens=False)
    assert bpe.decoded(bpe.encoded(no_docs, TOKENIZER), TOKENIZER).count() == 0


def test_lines_end_where_a_plain_split_ends_them():
    rng = random.Random(4)
    for size in (0, 1, 7, 3000, 40_000):
        text = "".join(rng.choices("aé漢\n", weights=[9, 3, 3, 1], k=size))
        units = re.findall(r"[^\n]*\n|[^\n]+", text)
        lines = infilling.Lines(np.frombuffer(text.encode(), np.uint8))
        assert lines.count == len(units)
        for n in {0, len(units), *rng.choices(range(len(units) + 1), k=50)}:
            before = "".join(units[:n])
            assert lines.after(n) == (len(before.encode()), len(before))


def test_examples_give_their_texts_back(spark, no_docs):
    rng = random.Random(5)
    texts = ["".join(rng.choices("ab é<>PSM\n", k=rng.randint(0, 400))) for _ in range(300)]
    texts += [None, "", "\n", "no end", "<P>", "a <M>\nb", "é\n" * 50_000]
    df = spark.createDataFrame([*enumerate(texts), (None, "a\nb\n"), (3, texts[3])], "doc_id long, text string")
    made = infilling.infilled(df, seed=1, percent=80)
    rows = made.withColumn("back", infilling.restored(F.col("output"), F.col("form"))).collect()
    assert len(rows) == df.count()
    for r in rows:
        text = "a\nb\n" if r["doc_id"] is None else texts[r["doc_id"]] or ""
        assert r["back"] == text and r["n"] == len(re.findall(r"[^\n]*\n|[^\n]+", text))
        if r["form"] == "plain":
            assert r["output"] == text and r["prefix_chars"] is None
            continue
        prefix, middle = text[:r["prefix_chars"]], text[r["prefix_chars"]:][:r["middle_chars"]]
        suffix = text[len(prefix + middle):]
        assert all(cut in ("", text) or cut.endswith("\n") for cut in (prefix, prefix + middle))
        assert r["output"] == (f"<P>{prefix}<S>{suffix}<M>{middle}" if r["form"] == "psm"
                               else f"<S>{suffix}<P>{prefix}<M>{middle}")
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}
    assert all(r["form"] == "plain" for r in rows if r["doc_id"] in range(300, 306) and "<" in (texts[r["doc_id"]] or "<"))
    assert infilling.infilled(no_docs, seed=1).count() == 0
    with pytest.raises(ValueError):
        infilling.Markers("<P>", ">x", "<M>")
