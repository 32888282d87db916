"""Diagnosis events and incident-disease labels.

A participant matches a target when any of their diagnosis codes starts with
the target prefix.  Cases already diagnosed on or before the baseline visit
are *removed* (no row), because they are not incident.  All targets are
labelled in one pass: each code row is expanded over the short target list
and matched with ``startswith``, then aggregated per (target, participant).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import clean_text, parse_iso_date


def check_targets(targets: Sequence[str]) -> list[str]:
    """Target prefixes, rejecting empty ones (an empty prefix would match every code)."""
    out = []
    for t in targets:
        if t is None or not str(t).strip():
            raise ValueError("empty target prefix")
        out.append(str(t).strip())
    if not out:
        raise ValueError("no target prefixes given")
    return out


def diagnosis_events(codes: DataFrame, dates: DataFrame) -> DataFrame:
    """One row per (eid, slot, code): codes paired with their slot's date; slots from either side kept."""
    c = codes.select("eid", "array_index", clean_text("code").alias("code")).distinct()
    d = dates.groupBy("eid", "array_index").agg(F.max(parse_iso_date(clean_text("event_date"))).alias("event_date"))
    return (c.join(d, ["eid", "array_index"], "full")
            .select(F.col("eid").cast("long"), F.col("array_index").cast("int"), "code", "event_date",
                    F.col("event_date").isNull().alias("date_unknown")))


def incident_labels(subjects: DataFrame, codes: DataFrame, dates: DataFrame, baseline: DataFrame,
                    targets: Sequence[str], order: str = "slot") -> DataFrame:
    """``(target, eid, label)``: 1 incident, 0 never diagnosed; prevalent cases removed.

    ``order='slot'`` dates a match by its first matching slot; ``order='date'``
    by the earliest known date among matching slots.  A match is removed only
    when both its date and the baseline are known and the date is on or before
    the baseline.  A target that matches nobody yields no rows.
    """
    targets = check_targets(targets)
    if order not in ("slot", "date"):
        raise ValueError("order must be 'slot' or 'date'")
    tl = F.array(*[F.lit(t) for t in targets])
    c = codes.select("eid", "array_index", clean_text("code").alias("code")).where(F.col("code").isNotNull())
    matches = (c.select("eid", "array_index", "code", F.explode(tl).alias("target"))
               .where(F.col("code").startswith(F.col("target")))
               .select("target", "eid", "array_index").distinct())
    d = dates.groupBy("eid", "array_index").agg(F.max(parse_iso_date(clean_text("event_date"))).alias("event_date"))
    dated = matches.join(d, ["eid", "array_index"], "left")
    if order == "slot":
        first = dated.groupBy("target", "eid").agg(
            F.min_by("event_date", "array_index").alias("first_date"))
    else:
        first = dated.groupBy("target", "eid").agg(F.min("event_date").alias("first_date"))
    base = baseline.groupBy("eid").agg(F.max("assessment_date").alias("baseline_date"))
    first = first.join(base, "eid", "left")
    prevalent = (F.col("first_date").isNotNull() & F.col("baseline_date").isNotNull()
                 & (F.col("first_date") <= F.col("baseline_date")))
    positives = first.select("target", "eid", prevalent.alias("prevalent"))
    everyone = subjects.select("eid").distinct().select("eid", F.explode(tl).alias("target"))
    labelled = everyone.join(positives, ["target", "eid"], "left")
    matched_targets = matches.select("target").distinct()
    return (labelled.join(matched_targets, "target", "left_semi")
            .where(F.col("prevalent").isNull() | ~F.col("prevalent"))
            .select("target", F.col("eid").cast("long"),
                    F.when(F.col("prevalent").isNull(), 0).otherwise(1).cast("int").alias("label")))
