"""Shards of nearly equal bytes that hold similar documents: the leaves of a k-d tree.

A document's metadata (source, language, size) is a point. The tree starts with all
points and splits them at a weighted median along the dimension in which they are
widest, until each leaf is one shard. Medians come from histograms that Spark
counts over all points; the driver sees a fixed number of bins for each node,
and looks closer into the bin that holds the median.

Equal texts are one point and stay together, unless they exceed a shard's bytes;
then they are cut by doc_id into parts that can be spread.

Results for odd rows: a null text has no bytes, a null source or language counts
as empty; repeated rows stay together and have slots of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from safra.llm.numbering import numbered
from safra.llm.storage import saved
from safra.operators.ordered import dense_index

ROW_BYTES = 8
BINS = 4096
#: Steps between the smallest and the largest value of a dimension.
STEPS = 1 << 20
DIMENSIONS = ("source", "lang", "bytes")


def _ranked(points: DataFrame, column: str) -> DataFrame:
    """`points` with the values of `column` replaced by their places among all, in order."""
    ranks = dense_index(points.select(column).distinct(), [F.col(column).asc()], "_rank")
    return points.join(ranks, column).drop(column).withColumnRenamed("_rank", column)


def _points(docs: DataFrame) -> DataFrame:
    """One row for each text: weight, and coordinates of 0 to `STEPS` that no two texts share."""
    points = docs.groupBy("_text", "_part").agg(
        F.sum("size").alias("weight"), F.min(F.coalesce("source", F.lit(""))).alias("source"),
        F.min(F.coalesce("lang", F.lit(""))).alias("lang"), F.max(F.log2(F.col("size").cast("double"))).alias("bytes"))
    points = _ranked(_ranked(saved(points, "texts"), "source"), "lang")
    ends = points.agg(*[f(d).alias(f"{n}_{d}") for d in DIMENSIONS for n, f in (("min", F.min), ("max", F.max))]).first()
    tie = F.pmod(F.xxhash64("_text", "_part"), F.lit(1 << 30)) / (1 << 30)

    def scaled(d: str) -> Column:
        low, high = ends[f"min_{d}"] or 0.0, ends[f"max_{d}"] or 0.0
        return F.floor((F.col(d) - low) / ((high - low) or 1.0) * STEPS) + tie
    return points.select("_text", "_part", "weight", *[scaled(d).alias(d) for d in DIMENSIONS])


def _medians(points: DataFrame, shares: dict[int, float], ends: dict[int, tuple[float, float]]) -> dict[int, float]:
    """For each node, the value of `at` up to which its points have the given share of its weight."""
    below, wanted, found = dict.fromkeys(shares, 0), {}, {}
    while len(found) < len(shares):
        looking = {n: e for n, e in ends.items() if n not in found}
        low, width = (F.create_map(*[F.lit(x) for n, (a, b) in looking.items()
                                     for x in (n, float(a if k == 0 else (b - a) / BINS or 1.0))])[F.col("node")]
                      for k in (0, 1))
        bins = points.where(F.col("node").isin(list(looking))).withColumn("bin", F.floor((F.col("at") - low) / width)) \
            .where(F.col("bin").between(0, BINS)).groupBy("node", "bin") \
            .agg(F.sum("weight").alias("weight"), F.min("at").alias("low"), F.max("at").alias("high")).collect()
        for node in looking:
            own = sorted((r for r in bins if r["node"] == node), key=lambda r: r["bin"])
            wanted.setdefault(node, shares[node] * sum(r["weight"] for r in own))
            for i, r in enumerate(own):
                if below[node] + r["weight"] >= wanted[node] or i == len(own) - 1:
                    if r["low"] == r["high"]:  # one point: it goes where it misses least
                        over = below[node] + r["weight"] - wanted[node] > wanted[node] - below[node]
                        found[node] = r["low"] - 1e-9 if over else r["low"]
                    ends[node] = (r["low"], r["high"])
                    break
                below[node] += r["weight"]
    return found


def _leaf(tree: dict, node: int) -> Column:
    if node not in tree:
        return F.lit(node)
    dimension, value = tree[node]
    return F.when(F.col(dimension) <= value, _leaf(tree, 2 * node + 1)).otherwise(_leaf(tree, 2 * node + 2))


def sharded(docs: DataFrame, shards: int) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for each row of `docs` (doc_id, text, source, lang).

    Shards count from 0, and so do the slots of a shard, without gaps. `size` is the
    text's bytes and `ROW_BYTES` more.
    """
    text = F.coalesce("text", F.lit(""))
    rows = saved(docs.select("doc_id", "source", "lang", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                             F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("_text")), "sizes")
    total, count = rows.agg(F.sum("size"), F.count(F.lit(1))).first()
    # Fewer texts than shards can exceed a shard's bytes.
    large = rows.groupBy("_text").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > (total or 0) / shards).collect()
    parts = F.coalesce(*[F.when(F.col("_text") == r["_text"], -(-8 * shards * r["bytes"] // total)) for r in large],
                       F.lit(1))
    rows = rows.withColumn("_part", F.pmod(F.xxhash64("doc_id"), parts))
    points = saved(_points(rows), "points")

    tree, open_nodes, shard_of = {}, {0: (0, shards)}, {}
    while open_nodes:
        shard_of |= {n: first for n, (first, k) in open_nodes.items() if k == 1}
        open_nodes = {n: x for n, x in open_nodes.items() if x[1] > 1}
        placed = points.withColumn("node", _leaf(tree, 0)).where(F.col("node").isin(list(open_nodes)))
        spans = placed.groupBy("node").agg(*[F.struct(F.min(d), F.max(d)).alias(d) for d in DIMENSIONS]).collect()
        widest = {r["node"]: max(DIMENSIONS, key=lambda d: r[d][1] - r[d][0]) for r in spans}
        shard_of |= {n: first for n, (first, _) in open_nodes.items() if n not in widest}
        open_nodes = {n: x for n, x in open_nodes.items() if n in widest}
        if not open_nodes:
            break
        along = placed.withColumn("at", F.coalesce(*[F.when(F.col("node") == n, F.col(d)) for n, d in widest.items()]))
        medians = _medians(along, {n: (k // 2) / k for n, (_, k) in open_nodes.items()},
                           {r["node"]: tuple(r[widest[r["node"]]]) for r in spans})
        tree |= {n: (widest[n], medians[n]) for n in open_nodes}
        open_nodes = {child: x for n, (first, k) in open_nodes.items() for child, x in
                      ((2 * n + 1, (first, k // 2)), (2 * n + 2, (first + k // 2, k - k // 2)))}
    shard = F.create_map(*[F.lit(x) for item in shard_of.items() for x in item])[_leaf(tree, 0)]
    placed = rows.join(points.select("_text", "_part", shard.alias("shard")), ["_text", "_part"]) \
        .select("doc_id", "size", "text_crc32", "shard")
    return numbered(placed, "shard", ["doc_id", "size", "text_crc32"], max(1, count // (shards * 100_000)), "slot")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table in 24 shards of nearly equal bytes."""
    return sharded(spark.read.parquet(f"{folder}/documents.parquet"), 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
