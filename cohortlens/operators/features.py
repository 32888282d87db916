"""Feature preparation in long form ``(eid, field_id, value)``.

Fitted statistics (modes, medians, minima and maxima, sorted levels) are small
per-field tables computed with grouped aggregates over *fit rows* and then
joined back, so nothing fitted depends on rows outside the fit set.  Medians
and quantiles are exact (see ``metrics.exact_quantile``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .metrics import exact_quantile


def densify(cells: DataFrame, participants: DataFrame, field_ids: Sequence[int]) -> DataFrame:
    """One row per participant and field: absent cells become NULL values.

    The catalogue-sized field list is exploded per participant (no join fan-out),
    then the present cells are joined on ``(eid, field_id)``.
    """
    grid = participants.select("eid", F.explode(F.array(*[F.lit(int(i)) for i in field_ids]).cast("array<int>")).alias("field_id"))
    return grid.join(cells, ["eid", "field_id"], "left")


def modes(cells: DataFrame, value_col: str = "value") -> DataFrame:
    """Most frequent non-null value per field, ties to the smallest in text order: ``(field_id, mode)``."""
    counts = cells.where(F.col(value_col).isNotNull()).groupBy("field_id", value_col).agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("field_id").orderBy(F.desc("c"), F.asc(value_col))
    return (counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .select("field_id", F.col(value_col).alias("mode")))


def medians(cells: DataFrame, value_col: str = "value") -> DataFrame:
    """Exact median per field of the non-null values: ``(field_id, median)``."""
    return exact_quantile(cells, ["field_id"], value_col, 0.5, "median")


def impute_with(cells: DataFrame, stats: DataFrame, stat_col: str, value_col: str = "value") -> DataFrame:
    """Replace NULL values by the field's statistic; adds ``was_null``."""
    return (cells.join(stats, "field_id", "left")
            .select("eid", "field_id", F.coalesce(F.col(value_col), F.col(stat_col)).alias(value_col),
                    F.col(value_col).isNull().alias("was_null")))


def min_max(fit: DataFrame, value_col: str = "value") -> DataFrame:
    return fit.groupBy("field_id").agg(F.min(value_col).alias("lo"), F.max(value_col).alias("hi"))


def minmax_apply(cells: DataFrame, ranges: DataFrame, value_col: str = "value") -> DataFrame:
    """``(x - min) / (max - min)`` with fitted min and max, unclipped; a constant field gives 0."""
    span = F.col("hi") - F.col("lo")
    scaled = F.when(span == 0, F.when(F.col(value_col).isNotNull(), F.lit(0.0))) \
        .otherwise((F.col(value_col) - F.col("lo")) / span)
    return cells.join(ranges, "field_id", "left").withColumn(value_col, scaled).drop("lo", "hi")


def sorted_levels(fit: DataFrame, value_col: str = "value") -> DataFrame:
    """Distinct non-null values per field, indexed from 0 in text order: ``(field_id, level, idx, n_levels)``."""
    lv = fit.where(F.col(value_col).isNotNull()).select("field_id", F.col(value_col).alias("level")).distinct()
    w = Window.partitionBy("field_id").orderBy("level")
    return (lv.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))
            .withColumn("n_levels", F.count(F.lit(1)).over(Window.partitionBy("field_id"))))


def one_hot_levels(fit: DataFrame, value_col: str = "value") -> DataFrame:
    """Indicator levels per field: all sorted levels, minus the first when a field has exactly two."""
    lv = sorted_levels(fit, value_col)
    return lv.where(~((F.col("n_levels") == 2) & (F.col("idx") == 0))).select("field_id", "level", "idx")


def one_hot_apply(cells: DataFrame, levels: DataFrame, value_col: str = "value") -> DataFrame:
    """One row per (eid, field, kept level) with a 0/1 indicator; unseen values are 0 everywhere."""
    return (cells.join(levels, "field_id", "inner")
            .select("eid", "field_id", "level", "idx",
                    F.when(F.col(value_col) == F.col("level"), 1).otherwise(0).cast("int").alias("indicator")))


def ordinal_fit(fit: DataFrame, value_col: str = "value") -> tuple[DataFrame, DataFrame]:
    """``(levels(field_id, level, idx), modal(field_id, modal_idx))`` over the fit rows."""
    lv = sorted_levels(fit, value_col).select("field_id", "level", "idx")
    m = modes(fit, value_col).withColumnRenamed("field_id", "_f")
    modal = (m.join(lv, (m["_f"] == lv["field_id"]) & (m["mode"] == lv["level"]), "inner")
             .select("field_id", F.col("idx").alias("modal_idx")))
    return lv, modal


def ordinal_apply(cells: DataFrame, levels: DataFrame, modal: DataFrame, value_col: str = "value") -> DataFrame:
    """Index of the value among the sorted levels; NULL and unseen values take the modal index."""
    j = (cells.join(levels.withColumnRenamed("level", value_col), ["field_id", value_col], "left")
         .join(modal, "field_id", "left"))
    return j.select("eid", "field_id", F.coalesce(F.col("idx"), F.col("modal_idx")).cast("double").alias("code"))
