"""Where jobs write their outputs and checkpoints.

Jobs never use a machine-local temporary folder: everything they write goes
under the shared folder the cluster names in ``spark.checkpoint.dir``, one
fresh sub-folder per run, unless the caller passes an explicit path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as set on the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make DataFrame.checkpoint() use the shared folder named by the session."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark))


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of `job` under the shared root."""
    return f"{shared_root(spark)}/safra/{job}/{uuid.uuid4().hex}"


def pin(df: DataFrame) -> DataFrame:
    """Materialise `df` in the shared checkpoint folder and cut its lineage.

    Used where a result feeds several consumers that must see exactly the
    same rows (for example range-partitioned data tagged with partition ids),
    and so that a lost executor does not force recomputation from the source.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, job: str) -> DataFrame:
    """`df` written as Parquet to a new folder under the shared root, and read again.

    Preferred to `pin` where later steps need only some columns or rows.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
