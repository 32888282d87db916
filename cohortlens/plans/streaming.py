"""Streaming jobs: ingest of delivered field cells, and monitoring of arriving scores."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..operators.scores import participant_flags
from ..session import materialize, work_folder
from ..sources.sinks import hadoop_glob
from ..sources.tables import Tables, table_path
from ..streaming.cells import current_cells, start_ingest
from ..streaming.monitor import current_rates, start_monitor
from .defaults import ALL_ATTRIBUTES

#: Delivery files read by one batch.  Every batch has a fixed cost, so many small files go together.
BATCH_BYTES = 1 << 30


def ingest_field_cells_stream(spark: SparkSession, base_dir: str, source: str | None = None) -> DataFrame:
    """Stream delivered field cells into the keyed cell table and return the table once caught up."""
    work = work_folder(spark, "ingest")
    table, glob = source or table_path(base_dir, "field_values"), None
    if source is None and not hadoop_glob(spark, os.path.join(table, "*")):
        # A table in one file is picked out of the delivery folder.
        table, glob = base_dir, os.path.basename(table)
    q = start_ingest(spark, table, os.path.join(work, "table"), os.path.join(work, "checkpoint"),
                     file_glob=glob, max_bytes_per_trigger=BATCH_BYTES)
    q.awaitTermination()
    return current_cells(spark, os.path.join(work, "table"))


def monitor_fairness_stream(spark: SparkSession, base_dir: str, threshold: float = 0.5, attributes=ALL_ATTRIBUTES, batches: int = 4) -> DataFrame:
    """Stream the stored scores in the order of their time and return every model's rates per protected group.

    The scores are laid out as files by time, read in about ``batches`` micro-batches.
    """
    work = work_folder(spark, "monitor")
    t = Tables(spark, base_dir)
    t.risk_scores.repartitionByRange(batches, "scored_at").write.parquet(os.path.join(work, "scores"))
    flags = materialize(participant_flags(t.field_values, attributes))
    q = start_monitor(spark, os.path.join(work, "scores"), flags, [a.name for a in attributes], os.path.join(work, "table"),
                      os.path.join(work, "checkpoint"), threshold, max_files_per_trigger=1)
    q.awaitTermination()
    return current_rates(spark, os.path.join(work, "table"))
