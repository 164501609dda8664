"""Labelled JSON extracts from the statistics office.

Each extract is one JSON array: element 0 maps keys (``V``, ``D1C``,
``D1N``...) to labels, the other elements are records with string fields.
Which ``Dn`` key holds the place, variable, year or crop differs per file
and is only known from the labels, so roles are resolved per file from its
own header before the records are exploded.

Extracts arrive either as a table (``file_id, file_name, fetched_at, body``)
or as a folder of ``*.json`` files; both become the same DataFrame. An object
that repeats a key counts with the key's first value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from safra import lookups
from safra.functions.text import trim_unicode
from safra.operators.ordered import dense_index
from safra.workspace import run_folder

ARRAY_OF_RECORDS = "array<map<string,string>>"

# A JSON array of objects whose values are all text. Repetitions are possessive,
# so that a file's size does not matter to the pattern.
_SPACE = r"[ \t\n\r]*+"
_TEXT = r'"[^"\\\x00-\x1f]*+(?:\\(?:["\\/bfnrt]|u[0-9A-Fa-f]{4})[^"\\\x00-\x1f]*+)*+"'


def _listed(item: str) -> str:
    return f"(?:{item}{_SPACE}(?:,{_SPACE}{item}{_SPACE})*+)?+"


_PAIR = f"{_TEXT}{_SPACE}:{_SPACE}{_TEXT}"
TEXT_RECORDS = rf"\A\[{_SPACE}" + _listed(rf"\{{{_SPACE}{_listed(_PAIR)}\}}") + r"\]\z"

OK = "ok"
NOT_JSON = "not_json"
EMPTY = "empty"
HEADER_ONLY = "header_only"
UNRESOLVED = "unresolved"


#: Bodies are megabytes of text: sizes are checked at every row, and a row group holds a few of them.
_FEW_BODIES = {"compression": "zstd", "parquet.block.size": 1 << 20, "parquet.block.size.row.check.min": 1,
               "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1,
               "parquet.column.statistics.enabled": "false"}

#: A received table is read so many times, each time for another part of its bodies.
PASSES = 4


def write_files(files: DataFrame, path: str) -> int:
    """Append `files` to the Parquet table `path` in row groups of a few bodies each.

    Each executor reads one row group and writes one Parquet file at a time. Returns
    how many Parquet files were written at most, whatever the size of `files`.
    """
    executors = files.sparkSession.sparkContext._jsc.sc().getExecutorMemoryStatus().size() - 1  # the driver is listed too
    writers = max(executors, 1)
    files.coalesce(writers).write.mode("append").options(**_FEW_BODIES).parquet(path)
    return writers


def dealt_out(files: DataFrame) -> DataFrame:
    """`files` in row groups of a few bodies each, under the shared root, so that many tasks can parse them.

    A received table may hold a gigabyte of bodies in one row group. A reader unpacks
    such a group whole and keeps a second copy of each body it returns. So an executor
    reads one group at a time, and returns a part of its bodies in each pass.
    """
    spark = files.sparkSession
    part = F.pmod(F.xxhash64("file_id", "file_name"), F.lit(PASSES))
    path = run_folder(spark, "extract-files")
    write_files(reduce(DataFrame.union, [files.where(part == i) for i in range(PASSES)]), path)
    return spark.read.schema(files.schema).parquet(path)


def _empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Name, modification time and no content of the folder's empty files, which Spark's readers leave out."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    listed = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    rows = [(f.getPath().getName(), f.getModificationTime()) for f in listed if f.isFile() and not f.getLen()]
    return spark.createDataFrame(rows, "file_name string, millis long") \
        .where(F.col("file_name").endswith(".json") & ~F.col("file_name").rlike("^[._]")) \
        .select("file_name", F.timestamp_millis("millis").alias("modificationTime"), F.lit(b"").alias("content"))


def read_extract_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every ``*.json`` file of `folder` as one row: file_id, file_name, fetched_at, body.

    Empty files are rows too; names that begin with a dot or an underscore are hidden.
    fetched_at is the file's modification time; file_id numbers the files by name, in
    code-point order, from 1.
    """
    raw = spark.read.format("binaryFile").option("pathGlobFilter", "*.json").load(folder) \
        .select(F.substring_index("path", "/", -1).alias("file_name"), "modificationTime", "content") \
        .unionByName(_empty_files(spark, folder))
    ids = dense_index(raw.select("file_name"), [F.col("file_name").asc()], "file_id")
    return raw.join(ids, "file_name") \
        .select("file_id", "file_name", F.col("modificationTime").alias("fetched_at"),
                F.col("content").cast("string").alias("body"))


def scan_extract_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The files of read_extract_folder with status and records; fails when none is usable."""
    files = read_extract_folder(spark, folder)
    scanned = _with_status(files).select("file_id", "file_name", "fetched_at", "body", "status", "records")
    if scanned.where(F.col("status") == OK).isEmpty():  # stops at the first usable file
        raise ValueError(f"no usable extract file in {folder}")
    return scanned


def parse_bodies(files: DataFrame) -> DataFrame:
    """Add `parsed`: the body as an array of string maps, NULL when it is not one.

    Callers never filter on `parsed` directly: Spark would push the filter
    below this projection and parse the body once for every use.
    """
    body = trim_unicode("body")
    return files.withColumn("parsed", F.when(body.rlike(TEXT_RECORDS), F.from_json(body, ARRAY_OF_RECORDS)))


def _role_key(header: Column, letter: str, terms: tuple[str, ...]) -> Column:
    """First D-key ending in `letter` whose label contains a term, ignoring case."""
    keys = F.map_keys(header)
    candidates = []
    for term in terms:
        hit = F.filter(keys, lambda k: k.startswith("D") & k.endswith(letter)
                       & F.lower(F.element_at(header, k)).contains(term.lower()))
        candidates.append(F.get(hit, 0))
    return F.coalesce(*candidates)


def role_keys(header: Column) -> dict[str, Column]:
    """Header key of each role of the long layout."""
    return {
        "cod_local": _role_key(header, "C", lookups.PLACE_TERMS),
        "local": _role_key(header, "N", lookups.PLACE_TERMS),
        "variavel": _role_key(header, "N", (lookups.VARIABLE_TERM,)),
        "ano": _role_key(header, "C", (lookups.YEAR_TERM,)),
        "produto": _role_key(header, "N", (lookups.CROP_TERM,)),
    }


RECORD_COLUMNS = ("source_file", "pos", "cod_local", "local", "variavel", "ano", "produto", "V")
CHECK_COLUMNS = ("file_id", "file_name", "status", "records")


ROLES = RECORD_COLUMNS[2:-1]


def _with_status(files: DataFrame) -> DataFrame:
    """`files` with each one's status, record count, parsed body and header key of each role.

    status is 'not_json' (not an array of objects with string values),
    'empty' ([]), 'header_only', 'unresolved' (a role has no header key) or
    'ok'; records counts the elements after the header, NULL for 'not_json'.
    """
    p = parse_bodies(files)
    header = F.get(F.col("parsed"), 0)
    keys = role_keys(header)
    unresolved = F.lit(False)
    for k in keys.values():
        unresolved = unresolved | k.isNull()
    n = F.size("parsed")
    status = (F.when(F.col("parsed").isNull(), F.lit(NOT_JSON))
              .when(n == 0, F.lit(EMPTY))
              .when(n == 1, F.lit(HEADER_ONLY))
              .when(unresolved, F.lit(UNRESOLVED))
              .otherwise(F.lit(OK)))
    records = F.when(F.col("parsed").isNotNull(), F.greatest(n - 1, F.lit(0))).cast("long")
    return p.select(*[c for c in p.columns if c != "file_id"], F.col("file_id").cast("long").alias("file_id"),
                    status.alias("status"), records.alias("records"),
                    *[keys[r].alias(f"_key_{r}") for r in ROLES])


def extract_rows(files: DataFrame) -> DataFrame:
    """Each body parsed once into file-level and record-level rows.

    Every file gets one row with pos NULL (unusable files) or 0 (usable
    files, the header) carrying file_id, file_name, status and records; every
    record of a usable file gets a row with pos >= 1 and its role values.
    """
    # Records become structs inside the array, before the explode: filters
    # of later steps then refer to generated columns, and Spark cannot infer
    # conditions on the header keys and push them (with one JSON parse per
    # use) into the scan. The outer explode likewise keeps Spark from
    # inferring a size filter on the array; unusable files keep one row.
    def record(rec: Column, i: Column) -> Column:
        fields = [F.try_element_at(rec, F.col(f"_key_{r}")).alias(r) for r in ROLES]
        return F.struct(i.cast("long").alias("pos"), *fields,
                        F.try_element_at(rec, F.lit("V")).alias("V"))

    usable = F.when(F.col("status") == OK, F.transform("parsed", record))
    exploded = _with_status(files).select(*CHECK_COLUMNS, F.explode_outer(usable).alias("r"))
    return exploded.select(*CHECK_COLUMNS, F.col("file_name").alias("source_file"), "r.*")


def file_checks(rows: DataFrame) -> DataFrame:
    """The file-level rows of extract_rows."""
    return rows.where(F.col("pos").isNull() | (F.col("pos") == 0)).select(*CHECK_COLUMNS)


def records_of(rows: DataFrame) -> DataFrame:
    """The record-level rows of extract_rows, in the long layout."""
    return rows.where(F.col("pos") > 0).select(*RECORD_COLUMNS)


def check_files(files: DataFrame) -> DataFrame:
    """Per file: file_id, file_name, status and records (elements after the header)."""
    return _with_status(files).select(*CHECK_COLUMNS)


def resolve_records(files: DataFrame) -> DataFrame:
    """One row per record of every usable file, in the long layout.

    Columns: source_file, pos (element index, from 1), cod_local, local,
    variavel, ano, produto, V; values exactly as in the record, NULL where the
    record lacks the key. Files that are not 'ok' contribute nothing.
    """
    return records_of(extract_rows(files))
