"""Keep a keyed table of field cells current while lines are delivered.

Each micro-batch aggregates its own lines per cell key -- winning line (latest
``delivered_at``, ties by greater trimmed value, NULL lowest), first and last
delivery time and line count -- and ``foreachBatch`` writes them into a fresh
``<table>/batch_id=<n>/attempt=<id>`` folder.  All four merge across batches in
any order, so the query keeps no state between them and a line months late still
updates its cell.  A replayed batch whose earlier attempt committed is skipped;
the checkpoint makes a restarted query resume without losing or double-counting
lines.  ``current_cells`` merges the batches when the table is read.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import clean_text
from ..operators.cells import CELL_KEY
from ..sources.sinks import hadoop_glob
from ..sources.tables import SCHEMAS

OUTPUT_COLUMNS = CELL_KEY + ["value", "first_delivered_at", "last_delivered_at", "line_count"]


def cell_aggregates(lines: DataFrame) -> DataFrame:
    """Per cell key: winning value, first and last delivery and line count (batch or stream)."""
    v = clean_text("value")
    return (lines.groupBy(*CELL_KEY)
            .agg(F.max(F.struct(F.col("delivered_at").alias("last_delivered_at"), v.alias("value"))).alias("w"),
                 F.min("delivered_at").alias("first_delivered_at"),
                 F.count(F.lit(1)).alias("line_count"))
            .select(*CELL_KEY, "w.value", "first_delivered_at", "w.last_delivered_at", "line_count"))


def _upsert(table_dir: str):
    """Write each batch once: a replayed batch whose earlier attempt committed is skipped.

    Every attempt writes into its own new folder ``batch_id=<n>/attempt=<uuid>``,
    so nothing is ever overwritten or deleted.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        folder = os.path.join(table_dir, f"batch_id={batch_id}")
        if hadoop_glob(batch.sparkSession, os.path.join(folder, "attempt=*", "_SUCCESS")):
            return
        cell_aggregates(batch).write.parquet(os.path.join(folder, f"attempt={uuid.uuid4().hex}"))
    return write


def start_ingest(spark: SparkSession, source: str, table_dir: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True,
                 file_glob: str | None = None, max_bytes_per_trigger: int | None = None):
    """Start the ingest query over the Parquet delivery files in folder ``source`` (a table's part files, for one).

    ``file_glob`` restricts the files read (for a folder shared with other tables).
    A batch takes ``max_files_per_trigger`` files or ``max_bytes_per_trigger`` bytes, or else all there are.
    """
    reader = spark.readStream.schema(SCHEMAS["field_values"])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    lines = reader.parquet(source)
    writer = (lines.writeStream
              .foreachBatch(_upsert(table_dir)).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_cells(spark: SparkSession, table_dir: str) -> DataFrame:
    """The keyed cell table: each key's lines merged over all batches."""
    log = spark.read.option("basePath", table_dir).parquet(os.path.join(table_dir, "batch_id=*", "attempt=*"))
    winner = F.max(F.struct("last_delivered_at", "value")).alias("w")
    return (log.groupBy(*CELL_KEY)
            .agg(winner, F.min("first_delivered_at").alias("first_delivered_at"), F.sum("line_count").alias("line_count"))
            .select(*CELL_KEY, "w.value", "first_delivered_at", "w.last_delivered_at", "line_count"))


def compact(spark: SparkSession, table_dir: str, out_dir: str) -> DataFrame:
    """Write the current table as one snapshot (for readers that want a plain table)."""
    current_cells(spark, table_dir).write.parquet(out_dir)
    return spark.read.parquet(out_dir)
