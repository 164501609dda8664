"""A training mix that takes from each source what its weight asks for.

Every source has a target number of words. A source's documents are dealt to
shards of about `SHARD_WORDS` words, so that a large source is many tasks. The
mix is a number of blocks of equal length, which Sainte-Lague apportionment
allots to the shards: the next block always goes to the highest quotient of target
and 2 * blocks + 1. Each shard then lays its documents in an order drawn from a
seed, and takes its quota of blocks from there on, from the start again
where its documents end.

The tables of sources and shards are sums, far smaller than the documents; all
else is joined by source and shard.

Results for odd rows: a null or empty text has no words and is never taken; a
null source is a source of its own; repeated rows are taken like different ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from safra.llm.storage import saved

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 16
SHARD_WORDS = 1_000_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Add `target` to `sizes` (source, source_size).

    The sources, by code point with null last, weigh `weights` in turn, and share
    `share` times all words. A target stops at `most` times its source's words;
    what is over goes to the others by weight. So the targets are
    ``min(most * source_size, level * weight)`` with one level for all, which is
    found by going through the sources in the order in which they stop.
    """
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (F.pmod(F.col("_nth") - 1, len(weights)) + 1))
    stopped = everything.orderBy("_stop", "_nth").rowsBetween(Window.unboundedPreceding, -1)
    rows = sizes.withColumn("_nth", F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last()))) \
        .withColumn("_weight", weight).withColumn("_stop", most * F.col("source_size") / F.col("_weight")) \
        .withColumn("_level", (share * F.sum("source_size").over(everything)
                               - F.coalesce(most * F.sum("source_size").over(stopped), F.lit(0)))
                    / (F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(stopped), F.lit(0))))
    level = F.min(F.when(F.col("_level") <= F.col("_stop"), F.struct("_stop", "_nth", "_level"))).over(everything)
    return rows.withColumn("target", F.least(most * F.col("source_size"),
                                             F.coalesce(level["_level"] * F.col("_weight"),
                                                        most * F.col("source_size"))).cast("double")) \
        .drop("_nth", "_weight", "_stop", "_level")


def _seats(target: Column, divisor: Column) -> Column:
    return F.floor(target / divisor + 0.5)


def block_quotas(shards: DataFrame, block: int) -> DataFrame:
    """Add `blocks` to `shards` (target, more): whole blocks by highest quotients.

    With n blocks for k shards, a divisor a little above the mean gives at most n
    and one a little below at least n; only the quotients between them, about
    one for each shard, are ranked.
    """
    total = shards.agg(F.sum("target").alias("_all"), F.count(F.lit(1)).alias("_shards")) \
        .withColumn("_blocks", F.floor(F.col("_all") / block + 0.5))
    spare = F.greatest(F.col("_blocks") - F.col("_shards") / 2, F.lit(0.5))
    bounds = total.select("_blocks", (F.col("_all") / spare).alias("_high"),
                          (F.col("_all") / (F.col("_blocks") + F.col("_shards") / 2 + 1)).alias("_low")).first()
    if bounds is None or not bounds["_blocks"]:
        return shards.withColumn("blocks", F.lit(0).cast("long"))
    sure = shards.withColumn("_sure", _seats(F.col("target"), F.lit(bounds["_high"])))
    more = sure.withColumn("_seat", F.explode(F.sequence(F.col("_sure") + 1, F.greatest(
        F.col("_sure") + 1, _seats(F.col("target"), F.lit(bounds["_low"]))))))
    left = bounds["_blocks"] - (sure.agg(F.sum("_sure")).first()[0] or 0)
    won = more.withColumn("_quotient", F.col("target") / (2 * F.col("_seat") - 1)) \
        .orderBy(F.desc("_quotient"), "_source", "_shard").limit(max(int(left), 0)) \
        .groupBy("_source", "_shard").agg(F.count(F.lit(1)).alias("_won"))
    return sure.join(won, ["_source", "_shard"], "left") \
        .withColumn("blocks", (F.col("_sure") + F.coalesce("_won", F.lit(0))).cast("long")).drop("_sure", "_won")


def _measured(docs: DataFrame, *more: Column) -> DataFrame:
    """What dealing needs of each row; _text, a hash, tells rows without a doc_id apart."""
    return docs.select("doc_id", "source",
                       F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                       F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("_text"), *more)


def _taken(rows: DataFrame, sizes: DataFrame, weights: tuple[int, ...], share: float, most: float,
           seed: int) -> DataFrame:
    """Add source_size, target and taken to `rows`: those of `sizes`, which may carry more columns."""
    targets = saved(source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
                                   weights, share, most), "targets") \
        .withColumn("_source", F.xxhash64("source", F.col("source").isNull()))
    shard = F.pmod(F.xxhash64("doc_id", F.lit(seed), "_text"), F.ceil(F.col("source_size") / SHARD_WORDS))

    def dealt(some: DataFrame) -> DataFrame:
        return some.withColumn("_source", F.xxhash64("source", F.col("source").isNull())) \
            .join(targets.drop("source"), "_source") \
            .withColumn("_shard", F.when(F.col("source_size") > 0, shard).otherwise(0))
    shards = dealt(sizes).groupBy("_source", "_shard").agg(
        F.sum("size").alias("_words"), F.first("source_size").alias("_of"), F.first("target").alias("_target")) \
        .where("_words > 0").withColumn("target", F.col("_target") * F.col("_words") / F.col("_of"))
    quotas = block_quotas(saved(shards, "shards"), BLOCK_WORDS).select(
        "_source", "_shard", "_words",
        F.least(F.col("blocks") * BLOCK_WORDS, F.floor(most * F.col("_words"))).alias("_quota"))
    before = Window.partitionBy("_source", "_shard") \
        .orderBy(F.xxhash64("doc_id", F.lit(seed + 1), "_text"), "doc_id", "size") \
        .rowsBetween(Window.unboundedPreceding, -1)
    passes = F.floor(F.col("_quota") / F.col("_words"))
    rest = F.least(F.greatest(F.col("_quota") % F.col("_words") - F.col("_start"), F.lit(0)), F.col("size"))
    return dealt(rows).withColumn("_start", F.coalesce(F.sum("size").over(before), F.lit(0))) \
        .join(quotas, ["_source", "_shard"], "left") \
        .withColumn("taken", F.coalesce(passes * F.col("size") + rest, F.lit(0)).cast("long"))


def mixed(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
          seed: int = 0) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for each row of `docs` (doc_id, source, text).

    `taken` counts the words that the mix takes of a document, twice where it is
    taken twice, and never exceeds `most` times its size.
    """
    sizes = saved(_measured(docs), "sizes")
    return _taken(sizes, sizes, weights, share, most, seed).select("doc_id", "size", "source_size", "target", "taken")


def mix(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
        seed: int = 0) -> DataFrame:
    """The documents of the mix, each as often as it is taken.

    A document that the mix takes in part is there if at least half of it is taken.
    Rows are dealt whole, so that a null or repeated doc_id makes no difference.
    """
    rows = _measured(docs, F.struct(*[F.col(c) for c in docs.columns]).alias("_row"))
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    return _taken(rows, saved(_measured(docs), "sizes"), weights, share, most, seed).where("size > 0") \
        .withColumn("_times", times).where("_times > 0") \
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times")))).select("_row.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of one and a half times the documents table takes of each document."""
    return mixed(spark.read.parquet(f"{folder}/documents.parquet"))
