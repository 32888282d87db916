"""Cohort-building jobs: validate cells, build the baseline table, clean and type it,
categorise field metadata, pair diagnosis events and label incident disease."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import fields as fl
from ..operators import labels as lb
from ..session import materialize, small_table, stored_table
from ..sources.sinks import write_parquet
from ..sources.tables import Tables
from .defaults import TARGETS, TOKEN_REPAIRS


class FieldContext:
    """Tables, resolved metadata and decode lookup of one delivery.

    Metadata and lookup are catalogue-sized and read by several steps, so they
    are materialised once per job.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.t = Tables(spark, base_dir)
        self.metadata = small_table(fl.resolve_metadata(self.t.field_dictionary, self.t.field_pages))
        self.lookup = small_table(fl.decode_lookup(self.metadata, self.t.codings, self.t.field_pages))


def build_field_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded baseline cells ``(eid, field_id, field_name, value)`` of every field with metadata."""
    ctx = FieldContext(spark, base_dir)
    return fl.baseline_table(ctx.t.field_values, ctx.metadata, ctx.lookup)


def run_build_field_table(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write the wide baseline table, the field metadata and the report of dropped fields.

    Returns the dropped-field report.
    """
    ctx = FieldContext(spark, base_dir)
    long = fl.baseline_table(ctx.t.field_values, ctx.metadata, ctx.lookup)
    names = [f"F{r.field_id}" for r in long.select("field_id").distinct().orderBy("field_id").collect()]
    participants = long.select("eid").distinct()
    fl.wide_table(long, names, participants).write.parquet(os.path.join(out_dir, "fields"))
    (ctx.metadata.select("field_id", fl.field_name("field_id").alias("field_name"), "title", "value_type", "coding", "source")
     .write.parquet(os.path.join(out_dir, "metadata")))
    dropped = fl.dropped_fields(ctx.t.field_values, ctx.metadata)
    dropped.write.parquet(os.path.join(out_dir, "dropped_fields"))
    return spark.read.parquet(os.path.join(out_dir, "dropped_fields"))


def clean_parts(spark: SparkSession, base_dir: str, repairs: Mapping[int, Mapping[str, str]] = TOKEN_REPAIRS,
                min_complete: float = 0.9) -> dict:
    """The cleaning pipeline's pieces: typed long table, kept fields and the cast-failure counts.

    Completeness is judged on the delivered values, before tokens are repaired.
    """
    ctx = FieldContext(spark, base_dir)
    people = stored_table(fl.by_participant(fl.baseline_table(ctx.t.field_values, ctx.metadata, ctx.lookup)))
    participants = people.select("eid")
    kept_fields = fl.complete_fields(people.select(F.inline("cells")), participants.count(), min_complete)
    complete = fl.complete_participants(people, kept_fields, min_complete)
    kept_eids = complete.select("eid")
    dense = fl.dense_cells(complete, kept_fields).join(ctx.metadata.select("field_id", "value_type"), "field_id", "left")
    typed = stored_table(fl.typed_cells(dense.withColumn("value", fl.repaired_value(repairs))))
    missing_integer = (F.col("value_type") == "Integer") & F.col("num_value").isNull()
    sentinel = small_table(
        typed.groupBy("field_id").agg(F.max(F.coalesce(missing_integer, F.lit(False))).alias("has_null"))
        .select("field_id", (F.col("has_null") | F.col("field_id").isin(list(repairs))).alias("is_sentinel_field")))
    out = (typed.join(sentinel, "field_id", "inner")
           .select(F.col("eid").cast("long"), F.col("field_id").cast("int"),
                   F.when(missing_integer, F.lit(-1.0)).otherwise(F.col("num_value")).alias("num_value"),
                   "text_value", "date_value", "is_sentinel_field"))
    failures = typed.where("cast_failed").groupBy("field_id").agg(F.count(F.lit(1)).alias("failed_casts"))
    return {"table": out, "kept_fields": kept_fields, "kept_participants": kept_eids, "participants": participants,
            "sentinel": sentinel, "cast_failures": failures, "metadata": ctx.metadata}


def clean_field_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed baseline table: sparse fields and participants dropped, survey tokens repaired,
    missing integers filled with the sentinel -1 and their fields marked."""
    return clean_parts(spark, base_dir)["table"]


def run_clean_field_table(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write the typed wide table (gzip Parquet), the sentinel-field list and cast-failure counts."""
    parts = clean_parts(spark, base_dir)
    kept = parts["metadata"].where(F.col("field_id").isin(parts["kept_fields"])).select("field_id", "value_type")
    types = {int(r.field_id): r.value_type for r in kept.collect()}
    write_parquet(fl.typed_wide_table(parts["table"], types), os.path.join(out_dir, "fields"))
    parts["sentinel"].where("is_sentinel_field").select("field_id").write.parquet(
        os.path.join(out_dir, "sentinel_fields"))
    parts["cast_failures"].write.parquet(os.path.join(out_dir, "cast_failures"))
    return spark.read.parquet(os.path.join(out_dir, "cast_failures"))


def validate_field_cells(spark: SparkSession, base_dir: str,
                         repairs: Mapping[int, Mapping[str, str]] = TOKEN_REPAIRS) -> DataFrame:
    """Delivered lines set aside, each with its first failing reason."""
    ctx = FieldContext(spark, base_dir)
    tokens = {k: list(v) for k, v in repairs.items()}
    return fl.quarantined_lines(fl.validation_groups(ctx.t.field_values, ctx.metadata, ctx.lookup, tokens))


def run_validate_field_cells(spark: SparkSession, base_dir: str, out_dir: str,
                             repairs: Mapping[int, Mapping[str, str]] = TOKEN_REPAIRS) -> DataFrame:
    """Write the quarantine table and the passing lines; return failure counts per field and reason."""
    ctx = FieldContext(spark, base_dir)
    tokens = {k: list(v) for k, v in repairs.items()}
    groups = materialize(fl.validation_groups(ctx.t.field_values, ctx.metadata, ctx.lookup, tokens))
    fl.quarantined_lines(groups).write.parquet(os.path.join(out_dir, "quarantine"))
    fl.passed_lines(groups).write.parquet(os.path.join(out_dir, "passed"))
    quarantined = spark.read.parquet(os.path.join(out_dir, "quarantine"))
    return quarantined.groupBy("field_id", "reason").agg(F.count(F.lit(1)).alias("lines"))


def categorise_field_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """Field metadata with category code and name; a field in no category keeps one row with NULLs."""
    t = Tables(spark, base_dir)
    return fl.categorise(t.field_dictionary, t.field_categories)


def diagnosis_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Diagnosis codes paired with their slot's date, one row per (eid, slot, code)."""
    t = Tables(spark, base_dir)
    return lb.diagnosis_events(t.diag_codes, t.diag_dates)


def _subjects(t: Tables) -> DataFrame:
    return t.field_values.select("eid").distinct().unionByName(t.diag_codes.select("eid")).distinct()


def incident_disease_labels(spark: SparkSession, base_dir: str, targets: Sequence[str] = TARGETS) -> DataFrame:
    """Incident labels per target prefix; a match's date is that of its first matching slot."""
    t = Tables(spark, base_dir)
    return lb.incident_labels(_subjects(t), t.diag_codes, t.diag_dates, t.baseline_visits, targets, "slot")


def incident_labels_by_date(spark: SparkSession, base_dir: str, targets: Sequence[str] = TARGETS) -> DataFrame:
    """Incident labels where a match is dated by its earliest known matching diagnosis."""
    t = Tables(spark, base_dir)
    return lb.incident_labels(_subjects(t), t.diag_codes, t.diag_dates, t.baseline_visits, targets, "date")


def run_incident_disease_labels(spark: SparkSession, base_dir: str, out_dir: str,
                                targets: Sequence[str] = TARGETS) -> list[str]:
    """Write one label table per target under ``out_dir/<target>``; returns the targets written."""
    labels = incident_disease_labels(spark, base_dir, targets)
    labels.write.partitionBy("target").parquet(out_dir)
    return sorted(r.target for r in spark.read.parquet(out_dir).select("target").distinct().collect())


def align_cohort(spark: SparkSession, base_dir: str, target: str = "I10") -> DataFrame:
    """Participants kept by cleaning that also have a label for ``target``, with the kept-field count."""
    parts = clean_parts(spark, base_dir)
    labels = incident_disease_labels(spark, base_dir, [target]).select("eid", "label")
    return (parts["kept_participants"].join(labels, "eid", "inner")
            .select(F.col("eid").cast("long"), F.col("label").cast("int"),
                    F.lit(len(parts["kept_fields"])).cast("int").alias("n_features")))


def cohort_flow(spark: SparkSession, base_dir: str, targets: Sequence[str] = TARGETS) -> DataFrame:
    """Participants and future cases that remain after each step, per target: four rows each.

    Steps: delivered, in the baseline table, kept by cleaning, labelled for the target.
    """
    t = Tables(spark, base_dir)
    parts = clean_parts(spark, base_dir)
    people = (t.field_values.where(F.col("eid").isNotNull()).select("eid").distinct()
              .join(parts["participants"].withColumn("in_2", F.lit(True)), "eid", "left")
              .join(parts["kept_participants"].withColumn("in_3", F.lit(True)), "eid", "left")
              .withColumn("target", F.explode(F.array(*[F.lit(x) for x in targets]))))
    labels = incident_disease_labels(spark, base_dir, targets).select("eid", "target", "label")
    found = people.join(labels, ["eid", "target"], "left")
    steps = {"delivered": F.lit(True), "baseline": F.col("in_2"), "cleaned": F.col("in_3"),
             "labelled": F.col("in_3") & F.col("label").isNotNull()}
    counts = found.groupBy("target").agg(
        *[F.count_if(c).alias(f"n_{s}") for s, c in steps.items()],
        *[F.count_if(c & (F.col("label") == 1)).alias(f"p_{s}") for s, c in steps.items()])
    # Starting from the targets keeps those that nobody reaches.
    counts = spark.createDataFrame([(x,) for x in targets], "target string").join(counts, "target", "left").fillna(0)
    names = list(steps)
    rows = [F.struct(F.lit(i + 1).alias("step"), F.lit(s).alias("step_name"), F.col(f"n_{s}").alias("n_participants"),
                     (F.col(f"n_{names[max(i - 1, 0)]}") - F.col(f"n_{s}")).alias("n_removed"),
                     F.col(f"p_{s}").alias("positives")) for i, s in enumerate(names)]
    return counts.select("target", F.inline(F.array(*rows)))
