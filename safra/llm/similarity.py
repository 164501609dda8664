"""Documents that share most of their word shingles, found without comparing all pairs.

A document's set holds its distinct shingles of consecutive lower-case words.
Two documents link when their sets' Jaccard similarity reaches a threshold.
For any fixed order of all shingles, two such sets share a shingle among the
first ``n - ceil(t * n) + 1`` of each (the prefix). This holds under every
order, so a candidate pair has to pass several:

1. rare shingles first: the only order that is joined on, since its prefixes
   hold few shingles that unrelated documents share;
2. and 3. hashes ascending and descending: the two ends of a sorted set. They are
   compared on sets whose hashes are cut to 24 bits. Cut sets never share less
   than whole ones, so a pair whose cut sets fall short can't link, and whole
   sets move only for the pairs that are left.

Two prefixes also have to share as many shingles as the threshold leaves no room
to make up for behind them.

Equal sets are one node. Within the documents that share a prefix shingle, all
are first compared with a few of them (those with the fewest rarer shingles, so
mostly the originals of edited copies). What links so is one component and needs
no more comparison; only pairs across components follow, with ever more leaders
until all are decided. Work thus grows with a group's size, not with its square,
while no link between components is missed.

Results for odd rows: a null text or one without words has an empty set and
links with nothing; repeated rows stay, each with its result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from safra.llm.components import connected_components
from safra.llm.storage import discard, saved
from safra.llm.words import chunks, mix, shingles

#: The rare-first order puts at most so many common shingles last; others count as rare.
COMMON_SHINGLES = 100_000
#: A shingle is common when so many different documents hold it among those that a task counts together,
#: which have about COUNTED_TOGETHER shingles.
COMMON_TOGETHER = 8
COUNTED_TOGETHER = 4_000_000
#: Bits that say which sets a comparison needs; beyond their number more sets are read than needed.
WANTED_BITS = 1 << 24
#: Bytes of a hash, from its highest, that the first comparison of two sets reads.
HEAD_BYTES = 3


def prefix_length(n: np.ndarray, percent: int) -> np.ndarray:
    return n + (-percent * n) // 100 + 1


def _node(found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One number for each set, equal for equal sets."""
    sums = np.zeros(len(found) + 1, np.uint64)
    np.cumsum(mix(found + np.uint64(1)), dtype=np.uint64, out=sums[1:])
    sizes = np.diff(bounds).astype(np.uint64)
    return mix((sums[bounds[1:]] - sums[bounds[:-1]]) ^ mix(sizes)).view(np.int64)


def _first_seen(nodes: np.ndarray, sizes: np.ndarray, seen: set[int]) -> np.ndarray:
    """Rows whose set isn't empty and hasn't been in `seen`, which grows."""
    rows = []
    for i, node in enumerate(nodes.tolist()):
        if sizes[i] and node not in seen:
            seen.add(node)
            rows.append(i)
    return np.array(rows, np.int64)


def _often_held(tokens: list[np.ndarray]) -> pa.RecordBatch:
    """Rows (token, n) of the shingles that stand in `tokens` at least COMMON_TOGETHER times."""
    held = np.concatenate([np.zeros(0, np.uint64), *tokens])
    held.sort()
    before = held[:max(len(held) - COMMON_TOGETHER + 1, 0)]
    common, counts = np.unique(before[held[COMMON_TOGETHER - 1:] == before], return_counts=True)
    none = pa.nulls(len(common), pa.int64())
    return pa.record_batch({"doc_id": none, "key": none, "text_hash": none, "n": counts + COMMON_TOGETHER - 1,
                            "node": none, "token": common.view(np.int64)})


def _set_sizes(size: int):
    """Rows (doc_id, key, n, node), and rows (token, n) of shingles that many documents hold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        tokens: list[np.ndarray] = []
        for batch in batches:
            ids, keys, hashes = (batch.column(c) for c in ("doc_id", "key", "text_hash"))
            for chunk in chunks(batch.column("text")):
                found, bounds = shingles(chunk, size)
                nodes, sizes = _node(found, bounds), np.diff(bounds)
                new = np.zeros(chunk.rows, bool)
                new[_first_seen(nodes, sizes, seen)] = True
                tokens.append(found[np.repeat(new, sizes)])
                yield pa.record_batch({"doc_id": ids.slice(chunk.first, chunk.rows),
                                       "key": keys.slice(chunk.first, chunk.rows),
                                       "text_hash": hashes.slice(chunk.first, chunk.rows), "n": sizes, "node": nodes,
                                       "token": pa.nulls(chunk.rows, pa.int64())})
                if sum(map(len, tokens)) >= COUNTED_TOGETHER:
                    yield _often_held(tokens)
                    seen, tokens = set(), []
        yield _often_held(tokens)
    return run


def _prefixes(size: int, percent: int, common: np.ndarray):
    """The prefix of each set, rare shingles first: (token, node, n, place)."""
    order = np.argsort(common.view(np.uint64))
    ranked = common.view(np.uint64)[order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                found, bounds = shingles(chunk, size)
                nodes, sizes = _node(found, bounds), np.diff(bounds)
                place = np.searchsorted(ranked, found)
                is_common = np.zeros(len(found), bool)
                if len(ranked):
                    is_common = ranked[np.minimum(place, len(ranked) - 1)] == found
                rare = np.concatenate([[0], np.cumsum(~is_common)])
                length = prefix_length(sizes, percent)
                rank = rare[:-1] - np.repeat(rare[bounds[:-1]], sizes)
                for i in np.flatnonzero(rare[bounds[1:]] - rare[bounds[:-1]] < np.minimum(length, sizes)):
                    at = np.flatnonzero(is_common[bounds[i]:bounds[i + 1]]) + bounds[i]
                    at = at[np.argsort(order[place[at]])]
                    rank[at] = rare[bounds[i + 1]] - rare[bounds[i]] + np.arange(len(at))
                    is_common[at] = False
                new = np.zeros(chunk.rows, bool)
                new[_first_seen(nodes, sizes, seen)] = True
                keep = ~is_common & (rank < np.repeat(length, sizes)) & np.repeat(new, sizes)
                of = np.repeat(np.arange(chunk.rows), sizes)[keep]
                yield pa.record_batch({"token": found[keep].view(np.int64), "node": nodes[of],
                                       "n": sizes[of].astype(np.int32),
                                       "place": rank[keep].astype(np.int32)})
    return run


def _binaries(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary for each run of rows of `values` (bytes)."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [
        None, pa.py_buffer((bounds * values.shape[1]).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _wanted_sets(size: int, bits: np.ndarray):
    """(node, heads, tails, named) of the documents whose key has its bit set; named ones have a doc_id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("key").to_numpy(zero_copy_only=False) & (WANTED_BITS - 1)
            wanted = (bits[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1
            named = batch.column("doc_id").is_valid().filter(pa.array(wanted))
            for chunk in chunks(batch.column("text").filter(pa.array(wanted))):
                found, bounds = shingles(chunk, size)
                hashes = found.astype("<u8").view(np.uint8).reshape(-1, 8)
                yield pa.record_batch({
                    "node": _node(found, bounds),
                    "heads": _binaries(hashes[:, -HEAD_BYTES:], bounds),
                    "tails": _binaries(hashes[:, :-HEAD_BYTES], bounds),
                    "named": named.slice(chunk.first, chunk.rows)})
    return run


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    """Number of values that two ascending arrays share; never too few if values repeat within one."""
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    return int(np.count_nonzero(both[1:] == both[:-1]))


def _hashes(heads: pa.BinaryScalar, tails: pa.BinaryScalar | None = None) -> np.ndarray:
    """A set's hashes, cut to their heads if there are no tails."""
    high = np.frombuffer(heads.as_buffer(), np.uint8).reshape(-1, HEAD_BYTES)
    low = np.zeros((len(high), 8 - HEAD_BYTES), np.uint8) if tails is None \
        else np.frombuffer(tails.as_buffer(), np.uint8).reshape(len(high), -1)
    return np.hstack([low, high]).view("<u8").ravel()


def _links(percent: int):
    """The pairs whose sets, whole or cut, pass both hash orders and then reach the threshold."""
    def alike(a: np.ndarray, b: np.ndarray) -> bool:
        p, q = (int(prefix_length(np.int64(len(x)), percent)) for x in (a, b))
        if not _shared(a[:p], b[:q]) or not _shared(a[-p:], b[-q:]):
            return False
        return _shared(a, b) * (100 + percent) >= percent * (len(a) + len(b))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (zip(*(batch.column(c) for c in batch.schema.names if c.startswith(side)))
                           for side in ("left", "right"))
            keep = pa.array([alike(_hashes(*a), _hashes(*b)) for a, b in zip(left, right)], pa.bool_())
            yield batch.select(["a", "b"]).filter(keep)
    return run


def _alike(pairs: DataFrame, sets: DataFrame, parts: tuple[str, ...], percent: int) -> DataFrame:
    """The rows of `pairs` (a, b) whose sets pass, as far as `parts` of their hashes tell."""
    left, right = (sets.select(F.col("node").alias(node), *(F.col(c).alias(f"{side}_{c}") for c in parts))
                   for node, side in (("a", "left"), ("b", "right")))
    return pairs.join(left, "a").join(right, "b").mapInArrow(_links(percent), "a long, b long").distinct()


def _compared(docs: DataFrame, documents: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The rows of `pairs` (a, b) that link, by their whole sets, read from one document for each."""
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    words = documents.join(nodes, "node").groupBy("node").agg(F.min("key").alias("key")) \
        .groupBy(F.expr(f"shiftright(key & {WANTED_BITS - 1}, 6)").alias("word")) \
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(key & 63 as int))")).alias("bits")).toPandas()
    bits = np.zeros(WANTED_BITS >> 6, np.uint64)
    bits[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    read = saved(docs.mapInArrow(_wanted_sets(size, bits), "node long, heads binary, tails binary, named boolean"), "sets")
    # Equal texts without a doc_id share a key, so all of them have been read.
    sets = read.where("named").unionByName(read.where("not named").dropDuplicates(["node"])).drop("named")
    likely = saved(_alike(pairs, sets, ("heads",), percent), "likely")
    found = saved(_alike(likely, sets, ("heads", "tails"), percent), "found")
    discard(read)
    return found


def _candidates(ranked: DataFrame, prefixes: DataFrame, decided: int, reach: int, percent: int) -> DataFrame:
    """Pairs (a, b) across components, of a group's leaders and what ranks behind them, that may link."""
    lead = ranked.where(F.col("rank").between(decided + 1, reach)) \
        .selectExpr("token", "node as b", "n as m", "place as at", "component as other", "rank as first")
    pairs = ranked.join(lead, "token").where("rank > first and component <> other") \
        .where(f"100L * least(n, m) >= {percent}L * greatest(n, m)") \
        .where(f"least(n - place, m - at) * {100 + percent}L >= {percent}L * (n + m)") \
        .select(F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b")).distinct()
    enough = f"size(array_intersect(left, right)) > ceil({percent}L * (n + m) / {100 + percent}) " \
             f"- ceil({percent}L * greatest(n, m) / 100)"
    return pairs.join(prefixes.selectExpr("node as a", "n", "tokens as left"), "a") \
        .join(prefixes.selectExpr("node as b", "n as m", "tokens as right"), "b").where(enough).select("a", "b")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, more: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of `docs` (doc_id, text).

    `size` words make a shingle; two documents link when at least `percent` of
    the shingles of either are in both. component_id is the smallest doc_id that
    is reachable by links, the document's own if it has none.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .withColumn("text_hash", F.xxhash64("text")).withColumn("key", F.coalesce("doc_id", "text_hash"))
    seen = saved(docs.mapInArrow(_set_sizes(size), "doc_id long, key long, text_hash long, n long, node long, token long"),
                 "sets")
    common = seen.where("token is not null").groupBy("token").agg(F.sum("n").alias("n")) \
        .orderBy(F.desc("n"), "token").limit(COMMON_SHINGLES).orderBy("n", "token").select("token").toPandas()
    documents = seen.where("token is null").select("doc_id", "key", "text_hash", "n", "node")

    found = docs.mapInArrow(_prefixes(size, percent, common["token"].to_numpy(np.int64)),
                            "token long, node long, n int, place int").repartition("token")
    # Whole rows are compared, so that both uses of `found` read the same columns and share one exchange.
    row = F.struct("node", "n", "place")
    held = found.groupBy("token").agg(F.min(row).alias("low"), F.max(row).alias("high"))
    shared = saved(found.join(held.where("low.node <> high.node").select("token"), "token").distinct(), "shared")
    prefixes = saved(shared.groupBy("node", "n").agg(F.collect_list("token").alias("tokens")), "prefixes")

    token = Window.partitionBy("token")
    ranks = saved(shared.select("*", F.row_number().over(token.orderBy("place", "n", "node")).alias("rank"),
                                F.count(F.lit(1)).over(token).alias("holders")), "ranks")
    discard(shared)

    links = docs.sparkSession.createDataFrame([], "a long, b long")
    decided, reach = 0, 3
    while True:
        parts = connected_components(links)
        # All who hold a shingle have met by now if its leaders so far are all of its holders.
        named = ranks.where(F.col("holders") > decided).join(parts, "node", "left") \
            .withColumn("component", F.coalesce("component", "node"))
        ranked = saved(named.select("*", F.min("component").over(token).alias("low"), F.max("component").over(token).alias("high"))
                       .where("low <> high").select("token", "node", "n", "place", "component", "rank"), "ranked")
        pairs = saved(_candidates(ranked, prefixes, decided, reach, percent), "pairs")
        done = pairs.isEmpty() and ranked.where(F.col("rank") > reach).isEmpty()
        discard(ranked)
        if done:
            break
        if not pairs.isEmpty():
            links = saved(links.unionByName(_compared(docs, documents, pairs, size, percent)), "links")
        decided, reach = reach, reach * 8
    discard(prefixes, ranks)

    named = documents.join(parts, "node", "left") \
        .withColumn("component", F.when(F.col("n") > 0, F.coalesce("component", "node")))
    smallest = named.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(smallest, "component", "left") \
        .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"), *more)


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """`docs` with one document of each group of near duplicates.

    It is the one with the smallest doc_id; of equal ones, and in a group without any,
    the one with the smallest hash of its text. Rows that repeat both its doc_id and
    its text stay too.
    """
    rows = saved(near_duplicates(docs, size, percent, ("text_hash", "component")), "groups").where("component is not null")
    this = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    stays = rows.groupBy("component").agg(F.min(this).alias("_stays"))
    copies = rows.join(stays, "component").where(~F.col("_stays").eqNullSafe(this)) \
        .select(F.coalesce("doc_id", "text_hash").alias("_key"), F.col("text_hash").alias("_hash")).distinct()
    text_hash = F.xxhash64(F.col("text").cast("string"))
    return docs.join(copies, (F.coalesce(F.col("doc_id").cast("long"), text_hash) == F.col("_key"))
                     & (text_hash == F.col("_hash")), "left_anti")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates of the documents table: 85 % of the four-word shingles in common."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), size=4, percent=85)
