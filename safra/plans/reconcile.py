"""Do the raw extracts, the stored star and the warehouse load report the same tonnes?"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safra.functions import exact_sum
from safra.operators.star import full_view
from safra.plans.ingest import ingest_extracts_to_star
from safra.plans.load import load_staged_star
from safra.sources.star import read_star

KEYS = ("uf", "produto", "ano")


def compare_tonnes(sources: dict[str, DataFrame]) -> DataFrame:
    """Tonnes of each source per state, crop and year, and `confere`: all are known and equal.

    `sources` maps a column name to rows with uf, produto, ano and quantidade_t.
    A source without a known figure in a group has NULL there. Each source is
    summed by itself first, so only these small tables meet.
    """
    def totals(name: str) -> DataFrame:
        g = sources[name].groupBy("uf", "produto", F.col("ano").cast("int").alias("ano")) \
            .agg(exact_sum("quantidade_t").cast("decimal(28,2)").alias(name))
        return g.select(*KEYS, *[name if n == name else F.lit(None).cast("decimal(28,2)").alias(n)
                                 for n in sources])

    rows = reduce(DataFrame.unionByName, map(totals, sources))
    names = list(sources)
    equal = reduce(lambda a, b: a & b, [F.col(names[0]) == F.col(n) for n in names[1:]])
    return rows.groupBy(*KEYS).agg(*[F.max(n).alias(n) for n in names]) \
        .withColumn("confere", F.coalesce(equal, F.lit(False)))


def reconcile_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the extracts and load the staging tables of `folder` afresh; compare both with its star."""
    return compare_tonnes({
        "extratos_t": ingest_extracts_to_star(spark, folder),
        "estrela_t": full_view(read_star(spark, folder)),
        "carga_t": full_view(load_staged_star(spark, folder)),
    })
