"""Read and write the star schema as Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from safra import schemas


@dataclass(frozen=True)
class Star:
    """The four warehouse tables."""

    fato_producao: DataFrame
    dim_municipio: DataFrame
    dim_produto: DataFrame
    dim_tempo: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_municipio": self.dim_municipio,
            "dim_produto": self.dim_produto,
            "dim_tempo": self.dim_tempo,
            "fato_producao": self.fato_producao,
        }


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder holding `<name>.parquet` datasets."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_star(spark: SparkSession, folder: str) -> Star:
    """The star tables stored as `<folder>/<table>.parquet`.

    The declared schemas are passed to the reader, so a fact partitioned by
    sk_tempo keeps that column's type and position, and its year folders are
    pruned when the year dimension is filtered.
    """
    t = {}
    for name, schema in schemas.STAR.items():
        df = spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")
        t[name] = df.select(*[f.name for f in schema.fields])
    return Star(t["fato_producao"], t["dim_municipio"], t["dim_produto"], t["dim_tempo"])


def define_star_tables(spark: SparkSession, folder: str) -> Star:
    """Create the four star tables under `folder`, empty and with their declared types.

    Replaces any earlier tables of those names, as the warehouse DDL drops and
    recreates them; the keys and widths are checked by the load, since Parquet
    enforces no constraints.
    """
    empty = {name: spark.createDataFrame([], schema) for name, schema in schemas.STAR.items()}
    write_star(Star(empty["fato_producao"], empty["dim_municipio"], empty["dim_produto"],
                    empty["dim_tempo"]), folder)
    return read_star(spark, folder)


def write_star(star: Star, folder: str) -> dict[str, str]:
    """Replace the star tables under `folder`, dimensions before the fact.

    The fact is partitioned by sk_tempo (one folder per year, pruned when an
    analysis restricts the year dimension). It is first range-partitioned on
    (sk_tempo, sk_produto, sk_municipio): tasks stay balanced however large a
    year is, each writes few year folders, and files are sorted by key so row
    group statistics skip crops and municipalities. Returns each table's path.
    """
    paths = {}
    for name, df in star.tables().items():
        path = f"{folder.rstrip('/')}/{name}.parquet"
        out = df.select(*[f.name for f in schemas.STAR[name].fields])
        writer = out.write.mode("overwrite")
        if name == "fato_producao":
            n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            key = ("sk_tempo", "sk_produto", "sk_municipio")
            out = out.repartitionByRange(n, *key).sortWithinPartitions(*key)
            writer = out.write.mode("overwrite").partitionBy("sk_tempo")
        writer.parquet(path)
        paths[name] = path
    return paths
