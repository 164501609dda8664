"""Continuous ingestion of extract files as they arrive.

Extract rows (``file_id, file_name, fetched_at, body``) land as Parquet files in a
landing folder; a Structured Streaming query picks them up oldest first. The state is
kept in slices, one for each year and group of crops, because a download brings one crop
and a few years of all places. A slice holds its clean records (the first row of each
key so far) and its fact rows. Each micro-batch

1. checks its files and sets unusable ones aside,
2. merges its records into the slices they belong to and rebuilds these slices' facts,
3. brings the dimensions up to date: members keep their surrogate keys, new ones count
   on from the largest, and places take the name of their latest year,
4. publishes by one small write which batch holds the current state of each slice.

So a batch's work depends on the slices it touches, not on the history. Whether a record
comes first depends on file names, not on arrival, so the rows end equal to those of a
batch ingestion of all files (a place or crop whose figures have all become unknown stays in its
dimension). A batch writes under its own id and reads only what batches before it
published: replayed after a stop it does the same again, and no file is lost or counted
twice. Readers see the last published batch whole.
"""

from __future__ import annotations

from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from safra import schemas
from safra.functions import region_of_state
from safra.operators import cleaning, merging, modeling
from safra.plans.ingest import star_rows
from safra.sources import extracts
from safra.sources.star import Star
from safra.workspace import stored

#: Crops are dealt to so many groups in each year.
CROP_GROUPS = 8

SLICE = ("fatia_ano", "fatia_produto")
_SLICES = "fatia_ano int, fatia_produto int, lote long, tem_fatos boolean"
_CLEAN = T.StructType([T.StructField(*f) for f in (
    ("cod_local", T.LongType()), ("ano", T.IntegerType()), ("produto", T.StringType()), ("campo", T.StringType()),
    ("municipio", T.StringType()), ("uf", T.StringType()), ("valor", schemas.DEC), ("source_file", T.StringType()),
    ("pos", T.LongType()), ("fatia_ano", T.IntegerType()), ("fatia_produto", T.IntegerType()))])
_PLACES = "sk_municipio long, cod_municipio long, municipio string, uf string, " \
          "origem struct<ano_negativo: int, source_file: string, pos: long>"


def _published(spark: SparkSession, state: str, before: int | None = None) -> int | None:
    """The last published batch (before a given one)."""
    try:
        batches = spark.read.schema("lote long").parquet(f"{state}/publicados")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return (batches if before is None else batches.where(F.col("lote") < before)).agg(F.max("lote")).first()[0]


def _table(spark: SparkSession, state: str, name: str, batch: int | None, schema) -> DataFrame:
    """A table that each batch writes as a whole, as of `batch`; empty before the first one."""
    return spark.createDataFrame([], schema) if batch is None \
        else spark.read.schema(schema).parquet(f"{state}/{name}/lote={batch}")


def _slices(spark: SparkSession, state: str, name: str, slices: list, schema: T.StructType) -> DataFrame:
    """The given slices of clean records or facts, each from the batch that wrote it last."""
    paths = [f"{state}/{name}/lote={r.lote}/fatia_ano={r.fatia_ano}/fatia_produto={r.fatia_produto}" for r in slices]
    return spark.read.schema(schema).option("basePath", f"{state}/{name}").parquet(*paths).select(*schema.names) \
        if paths else spark.createDataFrame([], schema)


def _places(typed: DataFrame, known: DataFrame) -> DataFrame:
    """`known` places and those of `typed`, each named as in the first row of its latest year."""
    row = F.struct((-F.col("ano")).alias("ano_negativo"), "source_file", "pos")
    named = typed.select(F.lit(None).cast("long").alias("sk_municipio"), F.col("cod_local").alias("cod_municipio"),
                         "municipio", "uf", row.alias("origem"))
    found = named.unionByName(known).groupBy("cod_municipio").agg(
        F.max("sk_municipio").alias("sk_municipio"), F.min_by("municipio", "origem").alias("municipio"),
        F.max("uf").alias("uf"), F.min("origem").alias("origem"))
    found = stored(found.select(*known.columns), "places")
    new = found.where("sk_municipio is null")
    keys = modeling.dim_municipality(new.withColumnRenamed("cod_municipio", "cod_local"))
    keyed = merging.number_on(known, keys.select("cod_municipio", "sk_municipio"), "sk_municipio")
    return found.where("sk_municipio is not null").unionByName(
        new.drop("sk_municipio").join(keyed, "cod_municipio").select(*known.columns))


def process_batch(batch: DataFrame, batch_id: int, state: str) -> None:
    """Check one micro-batch of extract files, merge it into the slices it touches and publish the result."""
    spark = batch.sparkSession
    rows = stored(extracts.extract_rows(batch), "parsed-extracts")
    extracts.file_checks(rows).write.mode("overwrite").parquet(f"{state}/arquivos/lote={batch_id}")

    last = _published(spark, state, batch_id)
    group = F.pmod(F.xxhash64("produto"), F.lit(CROP_GROUPS)).cast("int")
    typed = stored(cleaning.typed_records(extracts.records_of(rows)).where(F.col("uf").isNotNull())
                   .withColumn("fatia_ano", F.col("ano")).withColumn("fatia_produto", group), "typed-records")
    touched = {tuple(r) for r in typed.select(*SLICE).distinct().collect()}
    slices = _table(spark, state, "fatias", last, _SLICES).collect()  # years and groups of crops, however many rows

    before = _slices(spark, state, "registros", [r for r in slices if r[:2] in touched], _CLEAN)
    first = Window.partitionBy(*cleaning.KEY).orderBy("source_file", "pos")
    clean = cleaning.by_place(before.unionByName(typed.select(*before.columns))) \
        .withColumn("_rn", F.row_number().over(first)).where("_rn = 1").drop("_rn")
    _write_slices(clean, f"{state}/registros/lote={batch_id}")

    places = _places(typed, _table(spark, state, "municipios", last, _PLACES))
    dim_p = merging.extended(_table(spark, state, "produtos", last, schemas.DIM_PRODUTO), typed, merging.CROP,
                             lambda new: modeling.dim_product(new, guard=False))
    dim_t = merging.extended(_table(spark, state, "anos", last, schemas.DIM_TEMPO), typed, merging.YEAR, modeling.dim_time)
    for name, table in (("municipios", places), ("produtos", dim_p), ("anos", dim_t)):
        table.write.mode("overwrite").parquet(f"{state}/{name}/lote={batch_id}")

    now = spark.createDataFrame([(*s, batch_id, None) for s in sorted(touched)], _SLICES).collect()
    wide = modeling.pivot_measures(_slices(spark, state, "registros", now, _CLEAN))
    fact = modeling.build_fact(wide, _table(spark, state, "municipios", batch_id, _PLACES),
                               _table(spark, state, "produtos", batch_id, schemas.DIM_PRODUTO),
                               _table(spark, state, "anos", batch_id, schemas.DIM_TEMPO), keep=("ano", "produto"))
    facts = f"{state}/fatos/lote={batch_id}"
    _write_slices(fact.select(*schemas.FATO_PRODUCAO.names, F.col("ano").alias("fatia_ano"), group.alias("fatia_produto")),
                  facts)
    filled = {tuple(r) for r in spark.read.schema("fatia_ano int, fatia_produto int, sk_tempo long").parquet(facts)
              .select(*SLICE).distinct().collect()}
    redone = [r for r in slices if r[:2] not in touched] + [(*r[:3], r[:2] in filled) for r in now]
    spark.createDataFrame(redone, _SLICES).coalesce(1).write.mode("overwrite").parquet(f"{state}/fatias/lote={batch_id}")
    spark.range(1).select(F.lit(batch_id).cast("long").alias("lote")).write.mode("append").parquet(f"{state}/publicados")


def _write_slices(df: DataFrame, path: str) -> None:
    # Few files for each slice, and more than one where a slice is large.
    df.hint("rebalance", *SLICE).write.mode("overwrite").partitionBy(*SLICE).parquet(path)


def start(spark: SparkSession, landing: str, state: str,
          max_files_per_trigger: int = 4) -> StreamingQuery:
    """Process every landed file not yet processed, then stop (restartable)."""
    stream = spark.readStream.schema(schemas.EXTRACT_FILES) \
        .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing)
    return (stream.writeStream
            .foreachBatch(partial(process_batch, state=state))
            .option("checkpointLocation", f"{state}/progresso")
            .trigger(availableNow=True)
            .start())


def run(spark: SparkSession, landing: str, state: str,
        max_files_per_trigger: int = 4) -> DataFrame:
    """Run the stream until the landed files are processed; return the star rows."""
    query = start(spark, landing, state, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return star_rows(current_star(spark, state))


def quarantine(spark: SparkSession, state: str) -> DataFrame:
    """The unusable files received so far, with their status."""
    return spark.read.parquet(f"{state}/arquivos").where(F.col("status") != extracts.OK).drop("lote")


def current_star(spark: SparkSession, state: str) -> Star:
    """The star as of the last published batch."""
    last = _published(spark, state)
    places = _table(spark, state, "municipios", last, _PLACES).where(F.col("municipio").isNotNull()) \
        .withColumn("regiao", region_of_state("uf")).select(*schemas.DIM_MUNICIPIO.names)
    slices = _table(spark, state, "fatias", last, _SLICES).where("tem_fatos").collect()
    fact = _slices(spark, state, "fatos", slices, schemas.FATO_PRODUCAO)
    return Star(fact.join(places.select("sk_municipio"), "sk_municipio", "left_semi"),
                places, _table(spark, state, "produtos", last, schemas.DIM_PRODUTO),
                _table(spark, state, "anos", last, schemas.DIM_TEMPO))
