"""Intermediate tables in the shared folder, so that a lost executor repeats no earlier step."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from safra.workspace import run_folder

#: Spark then deletes the shuffle files of a query as soon as it ends, not at the driver's next collection.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Rows go to Python in batches of about so many bytes. An executor holds several copies of a batch
#: for each of its tasks, beside its heap.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
WHILE_WRITING = {CLEANUP: "true", BATCH_BYTES: "4m"}
#: The new folder of each table that `saved` wrote in this process.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def saved(df: DataFrame, name: str) -> DataFrame:
    """`df` written as Parquet to a new folder under the shared root, and read again."""
    path, conf = run_folder(df.sparkSession, name), df.sparkSession.conf
    before = {key: conf.get(key) for key in WHILE_WRITING}
    try:
        for key, value in WHILE_WRITING.items():
            conf.set(key, value)
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            conf.set(key, value)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables that `saved` returned, once no later step reads them."""
    for table in tables:
        jvm, path = table.sparkSession._jvm, _FOLDERS.pop(table)
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
