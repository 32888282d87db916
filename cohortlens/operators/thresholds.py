"""Threshold grids without one pass per threshold.

A grid is ``t_i = i / d`` for ``i = 0 .. n-1``.  Instead of thresholding every
row at every grid point, each row is mapped once to its *grid cell*:

* ``ge_cell``: the largest ``i`` with ``t_i <= score`` (``-1`` if none), so
  ``score >= t_i  <=>  ge_cell >= i``;
* ``gt_cell``: the largest ``i`` with ``t_i < score``, so
  ``score > t_i  <=>  gt_cell >= i``.

Rows are then counted per (group, label, cell) -- a tiny table that partial
aggregation builds map-side -- and a cumulative sum over the cells gives the
confusion counts at every grid point.  Cell arithmetic starts from
``floor(score * d)`` and is corrected against the real grid edges, so it is
exact for every double.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import rates
from ..functions.text import col_of


def grid_value(i: Column | str, divisor: int) -> Column:
    """The grid point ``i / divisor`` in double precision."""
    return col_of(i).cast("double") / F.lit(float(divisor))


def ge_cell(score: Column | str, divisor: int, n_points: int) -> Column:
    """Largest grid index whose point is ``<= score``; -1 when none is."""
    s = col_of(score).cast("double")
    approx = F.floor(F.least(F.greatest(s * F.lit(float(divisor)), F.lit(-1.0)), F.lit(float(n_points - 1)))).cast("int")
    down = F.when((approx >= 0) & (grid_value(approx, divisor) > s), approx - 1).otherwise(approx)
    up = F.when((down + 1 <= n_points - 1) & (grid_value(down + 1, divisor) <= s), down + 1).otherwise(down)
    return up


def gt_cell(score: Column | str, divisor: int, n_points: int) -> Column:
    """Largest grid index whose point is ``< score``; -1 when none is."""
    s = col_of(score).cast("double")
    c = ge_cell(s, divisor, n_points)
    return F.when((c >= 0) & (grid_value(c, divisor) == s), c - 1).otherwise(c)


def cell_counts(scored: DataFrame, by: Sequence[str], divisor: int, n_points: int,
                extra: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """Count rows per ``by + extra + (label, ge, gt)``.

    The result has at most ``groups x 2 x (n+1) x 2`` rows per ``extra`` value,
    independent of the number of scored rows.
    """
    n = F.count(F.lit(1)) if weight is None else F.sum(F.col(weight).cast("double"))
    return (scored
            .select(*by, *extra, "label",
                    ge_cell("score", divisor, n_points).alias("ge"),
                    gt_cell("score", divisor, n_points).alias("gt"),
                    *([F.col(weight)] if weight else []))
            .groupBy(*by, *extra, "label", "ge", "gt")
            .agg(n.alias("n")))


def sweep(counts: DataFrame, by: Sequence[str], divisor: int, n_points: int,
          cell: str = "ge") -> DataFrame:
    """Confusion counts at every grid point from ``cell_counts`` output.

    Returns ``by + (i, threshold, tp, fp, fn, tn)`` with one row per group and
    grid index; ``cell='ge'`` thresholds with ``>=``, ``cell='gt'`` with ``>``.
    """
    by = list(by)
    per_cell = (counts.groupBy(*by, F.col(cell).alias("i"))
                .agg(F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("pos_at"),
                     F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("neg_at")))
    totals = (counts.groupBy(*by)
              .agg(F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("P"),
                   F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("N")))
    grid = totals.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(n_points - 1))))
    joined = grid.join(per_cell, by + ["i"], "left").fillna(0, subset=["pos_at", "neg_at"])
    w = (Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))).orderBy(F.desc("i")) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (joined
            .withColumn("tp", F.sum("pos_at").over(w))
            .withColumn("fp", F.sum("neg_at").over(w))
            .select(*by, F.col("i").cast("int").alias("i"), grid_value("i", divisor).alias("threshold"),
                    "tp", "fp", (F.col("P") - F.col("tp")).alias("fn"), (F.col("N") - F.col("fp")).alias("tn")))


def best_threshold(swept: DataFrame, by: Sequence[str], objective: str = "f1") -> DataFrame:
    """The grid point maximising ``objective``; the lowest wins ties, NULL ranks last.

    Returns ``by + (i, threshold, objective_value)``.
    """
    obj = rates.objective(objective, "tp", "fp", "fn", "tn")
    w = (Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))).orderBy(F.desc_nulls_last("obj"), F.asc("i"))
    return (swept.withColumn("obj", obj)
            .withColumn("_r", F.row_number().over(w))
            .where(F.col("_r") == 1)
            .select(*by, "i", "threshold", F.col("obj").alias("objective_value")))


def tune_threshold(scored: DataFrame, by: Sequence[str], objective: str = "f1",
                   divisor: int = 100, n_points: int = 100) -> DataFrame:
    """Best ``score >= t`` threshold on the grid ``i / divisor`` per group."""
    counts = cell_counts(scored, by, divisor, n_points)
    return best_threshold(sweep(counts, by, divisor, n_points, "ge"), by, objective)
