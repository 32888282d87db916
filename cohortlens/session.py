"""Session helpers: a configured SparkSession and a checkpoint folder for long lineages."""

from __future__ import annotations

import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Largest table, in rows, that is sent whole to every task.
MAX_BROADCAST_ROWS = 200_000


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "cohortlens", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session tuned for these jobs.

    Adaptive execution stays on so that small dimension joins become broadcasts
    only after Spark has measured them, and skewed shuffle partitions are split.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the session names.

    The folder comes from ``spark.checkpoint.dir``; it must be set by the cluster
    (or by a test) because iterative jobs cut their lineage there.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; iterative jobs need a shared checkpoint folder")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, setting ``fallback`` only where none is set."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        os.makedirs(fallback, exist_ok=True)
        spark.conf.set("spark.checkpoint.dir", fallback)
    return checkpoint_dir(spark)


def session_checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session, if any."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    return current.get() if current.isDefined() else None


def materialize(df: DataFrame) -> DataFrame:
    """Cut a long lineage: reliable checkpoint into the session's shared folder.

    Jobs call this on intermediate tables that later steps read several times
    (the cleaned baseline table, resolved metadata).  When the session names no
    checkpoint folder the table is persisted instead, which keeps the plan small
    but not the lineage short.
    """
    spark = df.sparkSession
    folder = session_checkpoint_dir(spark)
    if folder:
        spark.sparkContext.setCheckpointDir(folder)
        return df.checkpoint(eager=True)
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out


def stored_table(df: DataFrame) -> DataFrame:
    """Compute a table that grows with the participants once, and keep it as Parquet in the session's shared folder.

    It takes a fraction of a checkpoint's space, and later steps read only the
    columns they need.  Without a shared folder it is persisted instead.
    """
    spark = df.sparkSession
    if not session_checkpoint_dir(spark):
        return materialize(df)
    path = work_folder(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_table(df: DataFrame) -> DataFrame:
    """Compute a catalogue-sized table once and let joins send it to every task.

    Spark knows no size for a checkpointed table and would shuffle the large side
    of each join; the rows are counted first, and a table above
    ``MAX_BROADCAST_ROWS`` is left to the planner.
    """
    out = materialize(df)
    return F.broadcast(out) if out.count() <= MAX_BROADCAST_ROWS else out


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the session's shared checkpoint folder, for a job's stored outputs."""
    root = session_checkpoint_dir(spark)
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for stored outputs")
    return os.path.join(root, f"{name}-{uuid.uuid4().hex}")
