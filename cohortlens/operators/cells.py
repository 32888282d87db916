"""Delivered field cells: de-duplication and the baseline view.

A cell is keyed by ``(eid, field_id, instance, array_index)``.  Lines can be
delivered twice or months late; the line with the latest ``delivered_at``
wins, ties going to the greater (trimmed) value, NULL lowest.  The choice is a
single ``max(struct(...))`` aggregate, so it is order-independent, combines
map-side, and never gathers a key's lines into one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import clean_text, parse_number

CELL_KEY = ["eid", "field_id", "instance", "array_index"]


def latest_cells(field_values: DataFrame, instance: int | None = 0, array_index: int | None = 0,
                 field_ids: Iterable[int] | None = None) -> DataFrame:
    """One row per cell key with the winning, trimmed value (empty text becomes NULL).

    Filters on visit, slot and field are applied before the shuffle so that
    they reach the Parquet scan.
    """
    df = field_values
    if instance is not None:
        df = df.where(F.col("instance") == instance)
    if array_index is not None:
        df = df.where(F.col("array_index") == array_index)
    if field_ids is not None:
        df = df.where(F.col("field_id").isin([int(f) for f in field_ids]))
    v = clean_text("value")
    best = F.max(F.struct(F.col("delivered_at").alias("t"), v.isNotNull().alias("has"), v.alias("v"))).alias("w")
    return (df.groupBy(*CELL_KEY).agg(best)
            .select(*CELL_KEY, F.col("w.v").alias("value")))


def baseline_cells(field_values: DataFrame, field_ids: Iterable[int] | None = None) -> DataFrame:
    """Cells of the baseline visit, first slot: ``(eid, field_id, value)``."""
    return latest_cells(field_values, 0, 0, field_ids).select("eid", "field_id", "value")


def baseline_numbers(field_values: DataFrame, field_ids: Iterable[int] | None = None) -> DataFrame:
    """Baseline cells parsed as numbers: ``(eid, field_id, value double)``; unparsable is NULL."""
    return baseline_cells(field_values, field_ids).select("eid", "field_id", parse_number("value").alias("value"))


def participants(field_values: DataFrame) -> DataFrame:
    """Every participant that has at least one delivered line."""
    return field_values.select("eid").distinct()
