"""Keep each model's error rates per protected group current while scores arrive.

Every (participant, model) has one kept score, the latest.  ``foreachBatch``
compares a batch with the scores kept so far, stores those that changed, and adds
the changes up per group: the old score is taken back, the new one added.  The
whole monitor table, one small row per model, attribute and group, goes into a
folder of the batch.  A batch that is repeated after a stop finds its folder
complete and is skipped, so no score is lost or counted twice.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rates import ratio
from ..operators.fairness import unpivot_flags
from ..sources.sinks import hadoop_glob
from ..sources.tables import SCHEMAS

KEY = ["model", "attribute", "grp"]
COUNTS = ["n_rows", "positives", "selected", "tp", "fp"]
#: Every so many batches the kept scores are stored whole, so that few earlier batches are read.
WHOLE_EVERY = 16


def _kept_folder(table: str, done: str) -> str:
    """Where a batch whose rates are in folder ``done`` keeps its scores."""
    return os.path.join(table, "kept", *done.rstrip("/").split("/")[-2:])


def _compared(batch: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """``(eid, model, old, kept)``: the score kept before the batch, if any, and the one kept after it."""
    rows = batch.select("eid", "model", F.struct("scored_at", "has_score", "score", "outcome").alias("kept"), F.lit(True).alias("arrived"))
    if earlier is not None:
        rows = rows.unionByName(earlier.select("eid", "model", "kept", F.lit(False).alias("arrived")))
    return rows.groupBy("eid", "model").agg(F.max(F.when(~F.col("arrived"), F.col("kept"))).alias("old"), F.max("kept").alias("kept"))


def _score_changes(compared: DataFrame) -> DataFrame:
    """``(eid, model, change, score, outcome)``: each replaced score to take back and each new one to add; nulls do not count."""
    new = F.col("old").isNull() | (F.col("kept") > F.col("old"))
    both = F.array(*[F.struct(F.lit(n).alias("change"), F.col(c).alias("of")) for n, c in ((-1, "old"), (1, "kept"))])
    return (compared.where(new).select("eid", "model", F.inline(both)).where("of.has_score")
            .select("eid", "model", "change", "of.score", "of.outcome"))


def _group_changes(changes: DataFrame, flags: DataFrame, names: Sequence[str], threshold: float) -> DataFrame:
    """Changes added up per model, attribute and group; a participant without flags is in group 0."""
    chosen, sick = F.col("score") > threshold, F.col("outcome") == 1
    when = {"n_rows": F.lit(True), "positives": sick, "selected": chosen, "tp": chosen & sick, "fp": chosen & ~sick}
    columns = [f"pa_{n}" for n in names]
    joint = (changes.join(flags, "eid", "left").fillna(0, subset=columns).groupBy("model", *columns)
             .agg(*(F.sum(F.when(c, F.col("change")).otherwise(0)).alias(name) for name, c in when.items())))
    return unpivot_flags(joint, names, ["model", *COUNTS])


def _committed(spark: SparkSession, table: str) -> dict[int, str]:
    """The folder of every finished batch."""
    done = hadoop_glob(spark, os.path.join(table, "batch_id=*", "attempt=*", "_SUCCESS"))
    return {int(os.path.dirname(path).split("batch_id=")[1].split("/")[0]): os.path.dirname(path) for path in done}


def _update(table: str, flags: DataFrame, names: Sequence[str], threshold: float):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = _committed(spark, table)
        if batch_id in done:
            return
        folder = os.path.join(table, f"batch_id={batch_id}", f"attempt={uuid.uuid4().hex}")
        kept = _kept_folder(table, folder)
        whole = max((b for b in done if b % WHOLE_EVERY == 0), default=0)
        earlier = [_kept_folder(table, path) for b, path in done.items() if b >= whole]
        compared = _compared(batch, spark.read.parquet(*earlier) if earlier else None)
        if batch_id % WHOLE_EVERY:
            compared = compared.where(F.col("old").isNull() | (F.col("kept") > F.col("old")))
        compared.write.parquet(kept)
        counts = _group_changes(_score_changes(spark.read.schema(compared.schema).parquet(kept)), flags, names, threshold)
        if done:
            counts = counts.unionByName(spark.read.parquet(done[max(done)]))
        (counts.groupBy(*KEY).agg(*(F.sum(c).alias(c) for c in COUNTS)).where("n_rows > 0").coalesce(1).write.parquet(folder))
    return write


def start_monitor(spark: SparkSession, source: str, flags: DataFrame, names: Sequence[str], table: str, checkpoint: str,
                  threshold: float = 0.5, max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the query over the score files in ``source``; ``flags`` has each participant's ``pa_<name>`` flags."""
    reader = spark.readStream.schema(SCHEMAS["risk_scores"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    scores = reader.parquet(source).select(
        "eid", "model", F.expr("timestampdiff(microsecond, timestamp_ntz'1970-01-01', scored_at)").alias("scored_at"), F.col("score").isNotNull().alias("has_score"),
        F.coalesce("score", F.lit(0.0)).alias("score"), "outcome")
    writer = scores.writeStream.foreachBatch(_update(table, flags, names, threshold)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def current_rates(spark: SparkSession, table: str) -> DataFrame:
    """The monitor table after the last finished batch: sizes and rates per model, attribute and group."""
    done = _committed(spark, table)
    counts = spark.read.parquet(done[max(done)]) if done else \
        spark.createDataFrame([], ", ".join(["model string, attribute string, grp int", *(f"{c} long" for c in COUNTS)]))
    return counts.select("model", "attribute", F.col("grp").cast("int").alias("grp"), "n_rows", "positives",
                         ratio("selected", "n_rows").alias("selection_rate"), ratio("tp", "positives").alias("tpr"),
                         ratio("fp", F.col("n_rows") - F.col("positives")).alias("fpr"))
