"""Each operator on documents with odd rows, against a plain reading of its rules."""

import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from safra.llm import fingerprints, language, mixing, packing, pii, quality, sharding, similarity

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, size):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))}


def test_near_duplicates_match_all_pairs(docs, texts, no_docs):
    sets = [shingles(t, 3) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = similarity.near_duplicates(docs, 3, 80).collect()
    assert len(got) == len(texts) + 1
    assert {tuple(r) for r in got} == {(i, len(s), group[i]) for i, s in enumerate(sets)}
    assert similarity.near_duplicates(no_docs).count() == 0


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizers")
def test_packing_keeps_every_token(docs, texts, no_docs):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    pieces = packing.token_pieces(docs, TOKENIZER, 256)
    ids = defaultdict(bytes)
    for r in pieces.dropDuplicates(["doc_id", "piece"]).orderBy("doc_id", "piece").collect():
        ids[r["doc_id"]] += bytes(r["ids"])
    for i, text in enumerate(texts):
        wanted = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert ids[i] == b"".join(x.to_bytes(4, "little") for x in wanted)
    sequences = defaultdict(list)
    for r in packing.packed(pieces.drop("ids"), 256).collect():
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for placed in sequences.values():
        placed.sort()
        assert [at for at, _ in placed] == [sum(n for _, n in placed[:k]) for k in range(len(placed))]
        assert sum(n for _, n in placed) <= 256
    total = sum(n for placed in sequences.values() for _, n in placed)
    assert len(sequences) <= -(-total // 256) + 1
    assert packing.packed(packing.token_pieces(no_docs, TOKENIZER).drop("ids")).count() == 0


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizers")
def test_repeated_documents_are_packed_as_often_as_they_are_there(docs, no_docs):
    twice = docs.unionByName(docs)
    wanted = Counter(bytes(r["ids"]) for r in packing.token_pieces(twice, TOKENIZER, 256).collect())
    sequences = packing.training_sequences(twice, TOKENIZER, 256).collect()
    assert all(len(r["ids"]) <= 4 * 256 for r in sequences)
    assert sum(len(r["ids"]) for r in sequences) == sum(len(ids) * n for ids, n in wanted.items())
    assert sum(len(r["doc_ids"]) for r in sequences) == sum(wanted.values())
    short = packing.training_sequences(twice, TOKENIZER, 256, id_bytes=2).collect()
    assert sorted(x for r in short for x in memoryview(bytes(r["ids"])).cast("H")) \
        == sorted(x for r in sequences for x in memoryview(bytes(r["ids"])).cast("I"))
    assert packing.training_sequences(no_docs, TOKENIZER).count() == 0


def test_fullest_combination():
    assert sum(packing.fullest({7: 2, 5: 1, 3: 4}, 16)) == 16
    assert packing.fullest({9: 1}, 8) == []
    assert sum(n * times * length for chosen, times in packing.combinations({3: 5, 4: 1}, 8)
               for length, n in Counter(chosen).items()) == 19


def test_mix_comes_near_its_targets(docs, texts, no_docs):
    rows = mixing.mixed(docs).collect()
    assert len(rows) == len(texts) + 1
    assert all(r["size"] == len(WORD.findall(texts[r["doc_id"]] or "")) for r in rows)
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in rows)
    taken, target = Counter(), {}
    source = {i: None if i % 7 == 0 else i % 3 for i in range(len(texts))}
    for r in rows:
        taken[source[r["doc_id"]]] += r["taken"]
        target[source[r["doc_id"]]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 2 * mixing.BLOCK_WORDS for s in target)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mixed(docs.repartition(7)).collect()))
    assert mixing.mixed(no_docs).count() == 0


def test_shards_are_gapless_and_keep_equal_texts_together(docs, texts, no_docs):
    rows = sharding.sharded(docs.where("length(text) < 1000 or text is null"), 4).collect()
    slots, of_text, sizes = defaultdict(list), defaultdict(set), Counter()
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        of_text[texts[r["doc_id"]] or ""].add(r["shard"])
        sizes[r["shard"]] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in of_text.values())
    assert max(sizes.values()) <= 1.5 * sum(sizes.values()) / 4
    assert sharding.sharded(no_docs, 4).count() == 0


def test_fingerprints_follow_edits(spark):
    words = [f"w{i}" for i in range(400)]
    rows = {"same": words, "edited": [*words[:200], "new", *words[201:]], "moved": [*words[200:], *words[:200]],
            "other": [f"v{i}" for i in range(400)]}
    df = spark.createDataFrame([(k, " ".join(v), " ".join(words)) for k, v in rows.items()]
                               + [("null", None, ""), ("short", "a b", "a  b")], "name string, a string, b string")
    near = dict(map(tuple, df.select("name", fingerprints.likeness(
        fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b")))).collect()))
    assert near["same"] == near["null"] == near["short"] == 1
    assert near["edited"] > 0.8 and near["other"] < 0.1
    assert near["moved"] < near["edited"]  # the order of k-mers counts, not only which there are


def test_fingerprints_count_repetitions(spark):
    words = " ".join(f"w{i}" for i in range(400))
    rows = [(2, 20), (20, 20), (20, 21), (1, 2)]
    df = spark.createDataFrame([(i, " ".join([words] * a), " ".join([words] * b)) for i, (a, b) in enumerate(rows)],
                               "i int, a string, b string")
    near = dict(map(tuple, df.select("i", fingerprints.likeness(
        fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b")))).collect()))
    assert near[1] == 1 and near[0] < 0.2 and near[3] < 0.6 < near[2]


def test_language_of_held_out_texts(spark, docs, no_docs):
    vowels = {"aa": "aeiou bcd", "zz": "xyz qwk"}  # made-up languages
    from tests.llm.conftest import sentence
    import random
    rng = random.Random(1)
    rows = [(i, sentence(rng, 30, vowels[lang]), lang) for i in range(200) for lang in [("aa", "zz")[i % 2]]]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train_on(known.where("doc_id < 150"))
    got = language.with_language(known.where("doc_id >= 150"), model).collect()
    assert all(r["lang_pred"] == ("aa", "zz")[r["doc_id"] % 2] and 0 <= r["score"] <= 1 for r in got)
    odd = {r["doc_id"]: r for r in language.with_language(docs, model).collect()}
    assert odd[55]["lang_pred"] == odd[56]["lang_pred"] == "und" and not odd[55]["accepted"]
    assert language.train_on(no_docs) is None
    assert language.with_language(docs, None).where("lang_pred <> 'und' or accepted").count() == 0
    kept = language.drop_unknown_language(known.withColumn("has_letter", F.lit("x")).unionByName(
        spark.createDataFrame([(900, None, None, "x"), (901, "12 34", "aa", "x")],
                              "doc_id long, text string, lang string, has_letter string")))
    assert kept.columns == ["doc_id", "text", "lang", "has_letter"]
    ids = {r["doc_id"] for r in kept.where("has_letter = 'x' and lang is not null").collect()}
    assert len(ids) >= 195 and not ids & {900, 901}
    assert language.drop_unknown_language(no_docs).count() == 0


def test_quality_measures(docs, texts, no_docs):
    for r in quality.with_quality(docs, None).collect():
        text = texts[r["doc_id"]] or ""
        words = WORD.findall(text)
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(runs)
        repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(5)}
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        assert r["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    assert quality.with_quality(no_docs, None).count() == 0


def test_personal_data_by_format_and_by_pattern(spark, docs, texts, no_docs):
    # Invented addresses and numbers.
    rows = [f"write to handle u{i}@mail.example.com today" for i in range(20)]
    rows += ["write to handle nobody-77-home today", "at 10.0.0.1 or 300.1.1.1", "+1 (555) 555-0100, 4111 1111 1111 1111",
             "a@b.c_d@e.f", "9" * 30_000, None]
    df = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in pii.personal_data(df).collect()}
    spans = {i: [(rows[i][s["start"]:s["end"]], pii.KINDS[s["kind"]]) for s in r["spans"]] for i, r in found.items()}
    assert spans[0] == [("u0@mail.example.com", "email")]
    assert spans[20] == [("nobody-77-home", "email")] and not found[20]["by_format"]
    assert spans[21] == [("10.0.0.1", "ip")]
    assert spans[22] == [("+1 (555) 555-0100", "phone"), ("4111 1111 1111 1111", "card")]
    assert spans[23] == [("a@b.c", "email"), ("_d@e.f", "email")]
    assert spans[24] == spans[25] == []
    clean = {r["doc_id"]: r["text"] for r in pii.redact_documents(df).collect()}
    assert clean[22] == "[phone], [card]" and clean[25] is None
    assert pii.redact_documents(docs).count() == len(texts) + 1
    assert pii.personal_data(no_docs).count() == 0


def test_patterns_learn_from_each_other(spark):
    # Invented numbers. "ring" has mostly seeds, "dial" fewer, "buzz" none; "item" announces other numbers.
    local = [f"0301234{i:03}" for i in range(20)]
    rows = [f"ring +4930{i:07}" for i in range(30)] + [f"dial +4940{i:07}" for i in range(8)]
    rows += [f"{word} {n}" for word in ("ring", "dial", "buzz") for n in local[:12]]
    rows += ["dial 0309999001", "buzz 0309999002", "item 0309999003", *[f"item {i}00000" for i in range(10, 30)]]
    df = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {rows[r["doc_id"]] for r in pii.personal_data(df).where("size(spans) > 0").collect()}
    assert {"dial 0309999001", "buzz 0309999002"} <= found
    assert found == {r for r in rows if not r.startswith("item")}


def test_numbers_in_groups_are_found(spark):
    # Invented numbers.
    groups = ["(030) 1234 567", "030 12345678", "030-123.45 67", "030/1234567", "1234567"]
    rows = [f"phone +4930{i:07}" for i in range(30)] + [f"phone {g}, thanks" for g in groups]
    rows += ["phone 1234567 10.0.0.1", "phone 12 34th", "phone 030 1234567 8th"]
    df = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r["doc_id"]: [rows[r["doc_id"]][s["start"]:s["end"]] for s in r["spans"]]
             for r in pii.personal_data(df).collect()}
    assert [found[30 + i] for i in range(len(groups))] == [[g] for g in groups]
    assert [found[i] for i in (35, 36, 37)] == [["1234567", "10.0.0.1"], [], ["030 1234567"]]


def test_mix_keeps_documents_without_or_with_repeated_ids(spark):
    rows = [(None if i % 2 else i % 10, f"{i} " + "word " * 50, "s", "x") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    got = mixing.mix(docs, share=1.0)
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted(rows, key=str)
    assert all(n == 2 for n in Counter(map(tuple, mixing.mix(docs, share=2.0).collect())).values())


def test_redaction_without_or_with_repeated_ids(spark):
    # Invented addresses.
    rows = [(None, "from a@mail.example.com"), (None, "now b.c@mail.example.com here"), (None, "clean text"),
            (1, "x@mail.example.com wrote"), (1, "they wrote to y@mail.example.com"), (1, "a clean text of some length")]
    rows += [(i, f"write to handle u{i}@mail.example.com") for i in range(10, 30)] + [(None, "handle nobody-77-home")]
    clean = [r["text"] for r in pii.redact_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted(clean) == sorted(["from [email]", "now [email] here", "clean text", "[email] wrote",
                                    "they wrote to [email]", "a clean text of some length", "handle [email]",
                                    *["write to handle [email]"] * 20])


def test_near_duplicates_without_ids(spark):
    words = [f"w{i}" for i in range(100)]
    rows = [(None, " ".join(words)), (None, " ".join([*words[:-1], "changed"])), (None, " ".join(words)),
            (7, " ".join(["new", *words[1:]])), (8, "another text of a few words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r["component_id"] for r in similarity.near_duplicates(docs).collect()) == [7, 7, 7, 7, 8]
    assert {r["doc_id"] for r in similarity.drop_near_duplicates(docs).collect()} == {7, 8}
    assert len({r["text"] for r in similarity.drop_near_duplicates(docs.where("doc_id is null")).collect()}) == 1


def test_no_text_is_lost_with_a_repeated_id(spark):
    one, other = (" ".join(f"{x}{i}" for i in range(50)) for x in "vw")
    docs = spark.createDataFrame([(3, one, "x"), (5, one, "x"), (5, other, "x"), (6, None, "x"), (None, None, "x")],
                                 "doc_id long, text string, component string")
    left = similarity.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(((r["doc_id"], r["text"]) for r in left.collect()), key=str) \
        == sorted([(3, one), (5, other), (6, None), (None, None)], key=str)


def test_sources_with_a_long_common_beginning_are_told_apart(spark):
    rows = [(i, f"text number {i:03} " + "x" * 80, f"https://example.com/source-{i % 4}", "en") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    sources = defaultdict(set)
    for r in sharding.sharded(docs, 4).collect():
        sources[r["shard"]].add(r["doc_id"] % 4)
    assert sorted(map(len, sources.values())) == [1, 1, 1, 1]


def test_redaction_keeps_columns_with_any_name(spark):
    # An invented address.
    docs = spark.createDataFrame([("a", 1, "to a@mail.example.com", 21, "b")],
                                 "_text string, doc_id long, text string, n_chars int, _spans string")
    assert [tuple(r) for r in pii.redact_documents(docs).collect()] == [("a", 1, "to [email]", 10, "b")]
