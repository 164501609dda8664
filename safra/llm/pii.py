"""Personal data in texts: by format, and by the words that announce it.

Emails, IP addresses, card and phone numbers are found by their formats first.
They are the seeds of a bootstrap. A pattern is the word in front of an identifier;
an instance has at least `LEAST_CHARS` characters and is a token with a digit or an ``@``,
or groups of digits joined by single spaces, dots, hyphens, slashes or brackets.
Patterns and instances form a graph: a pattern is as sure of a kind as its instances
are on average, an instance as sure as the other patterns that announce it are together.
Only patterns that are right at least half of the time speak for an instance; many
weak ones would otherwise make any frequent number sure. Instances that are sure enough
count like seeds in the next round, so that words without any seed become patterns too.
After `ROUNDS` rounds, what a sure pattern announces is personal data, even if no format fits.

Results for odd rows: a null text counts as empty and has no spans; repeated rows
stay, each with its spans. Positions count code points; ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from safra.llm.storage import saved

KINDS = ("email", "ip", "card", "phone")
LEAST_CHARS = 6
LEAST_SEEDS = 5
LEAST_CONFIDENCE = 0.7
LEAST_VOTE = 0.5
ROUNDS = 3

_LOCAL, _LABEL = "A-Za-z0-9._%+-", "A-Za-z0-9-"
# Repetitions are possessive or of one character each, and a match begins only where a run of
# its characters does, so that time stays linear in the text and the stack stays flat.
FORMATS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[{_LABEL}]++\.[{_LABEL}](?:(?!\.(?![{_LABEL}]))[{_LABEL}.])*+",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[0-9\x20-](?<=[0-9]|[0-9][\x20-]))+(?<=[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_JOINT = r"(?:[\x20./-]|[\x20.-]?\(|\)[\x20./-]?)"
_DIGITS = rf"[0-9]++(?={_JOINT}[0-9]|[^\s\p{{L}}0-9@]*+(?!\S))"
_CANDIDATE = (rf"(?<!\S)(?:(?=[+(0-9)\x20./-]{{{LEAST_CHARS}}})[+(]{{0,2}}+{_DIGITS}(?:{_JOINT}{_DIGITS})*+\)?+"
              rf"|(?=[^\s0-9@]*+[0-9@])\S{{{LEAST_CHARS},}}+)")
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


def _matches(text: Column, pattern: str) -> Column:
    """Every match as (start, end, value), from what lies between the matches."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(F.split(text, pattern, -1), hits, lambda gap, hit: F.struct(
        F.length(gap).cast("long").alias("gap"), F.length(hit).cast("long").alias("length"), hit.alias("value")))
    empty = F.array().cast("array<struct<start:bigint,end:bigint,value:string>>")

    def add(done: Column, step: Column) -> Column:
        start = done["end"] + step["gap"]
        end = start + F.coalesce(step["length"], F.lit(0))
        return F.struct(end.alias("end"), F.when(step["value"].isNull(), done["found"]).otherwise(F.concat(
            done["found"], F.array(F.struct(start.alias("start"), end.alias("end"), step["value"].alias("value")))))
            .alias("found"))
    return F.aggregate(steps, F.struct(F.lit(0).cast("long").alias("end"), empty.alias("found")), add)["found"]


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"\A{_BYTE}(?:\.{_BYTE}){{3}}\z")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def by_format(text: Column) -> Column:
    """Spans (start, kind number, end, value) of all four formats, by start, then kind."""
    needs = {"email": "@", "phone": r"\+[0-9]", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]"}
    spans = []
    for number, kind in enumerate(KINDS):
        valid = F.filter(_matches(text, FORMATS[kind]), lambda m: _valid(kind, m["value"]))
        found = F.transform(valid, lambda m: F.struct(
            m["start"].alias("start"), F.lit(number).alias("kind"), m["end"].alias("end"), m["value"].alias("value")))
        spans.append(F.when(text.rlike(needs[kind]), found).otherwise(
            F.array().cast("array<struct<start:bigint,kind:int,end:bigint,value:string>>")))
    return F.array_sort(F.concat(*spans))


def _announced(text: Column, spans: Column) -> Column:
    """(start, end, value, word, kind) of seeds, and of other candidates with kind null; word is the one before."""
    def word(start: Column) -> Column:
        before = F.substring(text, F.greatest(start - 39, F.lit(1)).cast("int"), F.least(start, F.lit(40)).cast("int"))
        return F.lower(F.regexp_extract(before, r"(\p{L}[\p{L}-]*+)[^\p{L}]{0,3}\z", 1))
    seeds = F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["value"], word(s["start"]).alias("word"), s["kind"]))

    def up_to_seed(m: Column) -> Column:
        """The candidate, or its groups of digits in front of the first seed in it; null if a seed cuts a token."""
        seed = F.array_min(F.transform(F.filter(
            spans, lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"])), lambda s: s["start"]))
        end = F.when(seed.isNull(), m["end"]).when(F.substring(text, seed.cast("int"), F.lit(1)) == " ", seed - 1)
        return F.struct(m["start"].alias("start"), end.alias("end"), F.substring(
            m["value"], F.lit(1), (end - m["start"]).cast("int")).alias("value"))
    others = F.filter(F.transform(_matches(text, _CANDIDATE), up_to_seed),
                      lambda m: m["end"] - m["start"] >= LEAST_CHARS)
    return F.when(text.rlike("[0-9@]"), F.concat(seeds, F.transform(others, lambda m: F.struct(
        m["start"], m["end"], m["value"], word(m["start"]).alias("word"), F.lit(None).cast("int").alias("kind")))))


def confident_patterns(announced: DataFrame) -> DataFrame:
    """Patterns (word, kind) that are sure enough, from `announced` (word, value, kind)."""
    edges = saved(announced.where("word <> ''").groupBy("word", "value").agg(F.min("kind").alias("seed")), "edges")
    words = edges.groupBy("word").agg(F.count(F.lit(1)).alias("instances"))
    seeds = saved(edges.where("seed is not null").groupBy("word", F.col("seed").alias("kind"))
                  .agg(F.count(F.lit(1)).alias("seeds")).join(words, "word"), "seeds")
    others = edges.where("seed is null").select("word", "value")
    sure = seeds.where(F.col("seeds") >= LEAST_SEEDS) \
        .select("word", "kind", (F.col("seeds") / F.col("instances")).alias("confidence"))
    for _ in range(ROUNDS):
        votes = saved(others.join(sure.where(F.col("confidence") >= LEAST_VOTE), "word").select(
            "word", "value", "kind", F.log(F.greatest(1 - F.col("confidence"), F.lit(1e-9))).alias("doubt")), "votes")
        instances = votes.groupBy("value", "kind").agg(F.sum("doubt").alias("all_doubt"))
        # A pattern's own vote is taken out again: it is no evidence for itself.
        belief = 1 - F.exp(F.least(F.col("all_doubt") - F.coalesce("doubt", F.lit(0.0)), F.lit(0.0)))
        learned = others.join(instances, "value").join(votes, ["word", "value", "kind"], "left") \
            .withColumn("belief", belief).groupBy("word", "kind").agg(
                F.sum("belief").alias("belief"), F.count_if(F.col("belief") >= LEAST_CONFIDENCE).alias("found"))
        known = F.coalesce("seeds", F.lit(0))
        sure = saved(seeds.drop("instances").join(learned, ["word", "kind"], "full")
                     .where(known + F.coalesce("found", F.lit(0)) >= LEAST_SEEDS).join(words, "word")
                     .select("word", "kind", ((known + F.coalesce("belief", F.lit(0.0))) / F.col("instances"))
                             .alias("confidence")), "patterns")
    return sure.where(F.col("confidence") >= LEAST_CONFIDENCE) \
        .groupBy("word").agg(F.max_by("kind", F.struct("confidence", "kind")).alias("kind"))


def _text_hash() -> Column:
    return F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))


def _same_text() -> Column:
    """Joins rows by doc_id, which may be null or repeated, and the text's hash."""
    return F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_hash"))


def personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, by_format, spans) for each row of `docs` (doc_id, text).

    by_format has the spans whose format fits; spans has these and those that
    patterns found. Both hold (start, kind, end) in order, kind being a place in `KINDS`.
    """
    return _spans(docs).drop("_text")


def _spans(docs: DataFrame) -> DataFrame:
    """`personal_data` with the hash of each text as _text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = saved(docs.select("doc_id", text.alias("text")).withColumn("found", by_format(F.col("text")))
                  .select("doc_id", _text_hash().alias("_text"), "found",
                          _announced(F.col("text"), F.col("found")).alias("announced")), "spans")
    each = found.select("doc_id", "_text", F.explode("announced").alias("at")).select("doc_id", "_text", "at.*")
    more = each.where("kind is null").drop("kind").join(confident_patterns(each), "word") \
        .groupBy(F.col("doc_id").alias("_id"), F.col("_text").alias("_hash")).agg(F.collect_set(F.struct("start", "kind", "end")).alias("more"))
    bare = F.transform("found", lambda s: F.struct(s["start"], s["kind"], s["end"]))
    return found.withColumn("by_format", bare).join(more, _same_text(), "left").select(
        "doc_id", "_text", "by_format", F.when(F.col("more").isNull(), F.col("by_format"))
        .otherwise(F.array_sort(F.concat("by_format", "more"))).alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """`text` with each span, overlapping ones as one, replaced by the kind in brackets, like ``[email]``."""
    names = F.array(*[F.lit(f"[{k}]") for k in KINDS])

    def replace(done: Column, s: Column) -> Column:
        gap = F.substring(text, (done["end"] + 1).cast("int"), F.greatest(s["start"] - done["end"], F.lit(0)).cast("int"))
        name = F.when(s["start"] < done["end"], "").otherwise(F.get(names, s["kind"]))
        return F.struct(F.greatest(done["end"], s["end"]).alias("end"), F.concat(done["text"], gap, name).alias("text"))
    return F.aggregate(spans, F.struct(F.lit(0).cast("long").alias("end"), F.lit("").alias("text")), replace,
                       lambda done: F.concat(done["text"], F.substring(text, (done["end"] + 1).cast("int"), F.length(text))))


def redact_documents(docs: DataFrame) -> DataFrame:
    """`docs` with personal data in `text` replaced; n_chars, where there is one, counts the new text."""
    spans = _spans(docs).where(F.size("spans") > 0) \
        .groupBy(F.col("doc_id").alias("_id"), F.col("_text").alias("_hash")).agg(F.first("spans").alias("_spans"))
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(redacted(F.col("text"), F.col("_spans")))
    # The other columns travel in a struct, where no name of theirs can clash.
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    out = docs.select("doc_id", "text", _text_hash().alias("_text"), F.struct(F.lit(0), *others).alias("_row")) \
        .join(spans, _same_text(), "left").withColumn("text", text)
    columns = {c: F.col(c) if c in ("doc_id", "text") else F.col("_row")[c] for c in docs.columns}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("_spans").isNull(), columns["n_chars"]) \
            .otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType)
    return out.select(*[value.alias(c) for c, value in columns.items()])


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(F.array(*[F.lit(k) for k in KINDS]), s["kind"]), s["start"], s["end"])), ",")


def documents_with_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """What personal data each document of the documents table holds, and where."""
    counts = [F.size(F.filter("by_format", lambda s: s["kind"] == n)).cast("long").alias(f"n_{kind}")
              for n, kind in enumerate(KINDS)]
    return personal_data(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", *counts, F.sha2(_written(F.col("by_format")), 256).alias("base_sha256"),
        _written(F.col("spans")).alias("spans"))
