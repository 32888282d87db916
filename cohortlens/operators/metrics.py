"""Confusion counts, class reports, histograms, densities and exact quantiles."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import rates
from ..functions.rates import ratio
from .cumulative import running_sums
from .thresholds import best_threshold, cell_counts, sweep

F1_GRID = (100, 100)  # divisor, points: 0.00, 0.01, ..., 0.99


def tuned_cells(scored: DataFrame, by: Sequence[str], extra: Sequence[str] = (),
                objective: str = "f1", grid: tuple[int, int] = F1_GRID) -> tuple[DataFrame, DataFrame]:
    """Grid-cell counts plus the objective-optimal ``score >= t`` threshold per group.

    Returns ``(counts, best)``; ``counts`` carries ``extra`` columns so callers
    can split the decisions by them without another pass over the rows.
    """
    divisor, n = grid
    counts = cell_counts(scored, by, divisor, n, extra=extra)
    best = best_threshold(sweep(counts, by, divisor, n, "ge"), by, objective)
    return counts, best


def confusion_from_cells(counts: DataFrame, best: DataFrame, by: Sequence[str],
                         extra: Sequence[str] = (), strict: bool = True) -> DataFrame:
    """Confusion counts of decisions ``score > t`` (``>=`` when not strict) at each group's threshold."""
    by = list(by)
    cell = "gt" if strict else "ge"
    j = counts.join(best.select(*by, F.col("i").alias("_ti"), "threshold"), by, "inner")
    dec = F.col(cell) >= F.col("_ti")
    pos = F.col("label") == 1
    return (j.groupBy(*by, "threshold", *extra)
            .agg(F.sum(F.when(pos & dec, F.col("n")).otherwise(0)).cast("long").alias("tp"),
                 F.sum(F.when(pos & ~dec, F.col("n")).otherwise(0)).cast("long").alias("fn"),
                 F.sum(F.when(~pos & dec, F.col("n")).otherwise(0)).cast("long").alias("fp"),
                 F.sum(F.when(~pos & ~dec, F.col("n")).otherwise(0)).cast("long").alias("tn")))


def confusion_at(scored: DataFrame, by: Sequence[str], threshold: float, strict: bool = True) -> DataFrame:
    """Confusion counts of decisions ``score > threshold`` for a fixed threshold."""
    s = F.col("score")
    dec = (s > F.lit(float(threshold))) if strict else (s >= F.lit(float(threshold)))
    pos = F.col("label") == 1
    return (scored.groupBy(*by)
            .agg(F.count_if(pos & dec).alias("tp"), F.count_if(pos & ~dec).alias("fn"),
                 F.count_if(~pos & dec).alias("fp"), F.count_if(~pos & ~dec).alias("tn"))
            .withColumn("threshold", F.lit(float(threshold))))


def confusion_tuned(scored: DataFrame, by: Sequence[str], objective: str = "f1") -> DataFrame:
    counts, best = tuned_cells(scored, by, objective=objective)
    return confusion_from_cells(counts, best, by)


def with_scores(conf: DataFrame) -> DataFrame:
    """Adds the usual metrics to a confusion table."""
    return (conf
            .withColumn("f1", rates.f1("tp", "fp", "fn"))
            .withColumn("balanced_accuracy", rates.balanced_accuracy("tp", "fp", "fn", "tn"))
            .withColumn("mcc", rates.mcc("tp", "fp", "fn", "tn"))
            .withColumn("precision", rates.precision("tp", "fp"))
            .withColumn("recall", rates.tpr("tp", "fn"))
            .withColumn("specificity", rates.tnr("tn", "fp")))


def _zero(c):
    return F.coalesce(c, F.lit(0.0))


def class_rows(conf: DataFrame, by: Sequence[str], imbalanced: bool = False) -> DataFrame:
    """Per-class rows ``'0'``, ``'1'`` plus ``'macro'`` and ``'weighted'`` averages.

    All four rows come from one projection of the confusion table followed by
    an ``explode``, so the counts are computed once.
    """
    by = list(by)
    tp, fn, fp, tn = (F.col(c).cast("double") for c in ("tp", "fn", "fp", "tn"))
    names = ["precision", "recall"] + (["specificity"] if imbalanced else []) + ["f1"] + \
        (["geometric_mean", "iba"] if imbalanced else [])

    def cls(t, f_n, f_p, t_n):
        p = _zero(ratio(t, t + f_p))
        r = _zero(ratio(t, t + f_n))
        s = _zero(ratio(t_n, t_n + f_p))
        vals = {"precision": p, "recall": r, "specificity": s,
                "f1": F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0)),
                "geometric_mean": F.sqrt(r * s), "iba": (1 + 0.1 * (r - s)) * r * s}
        return {k: vals[k] for k in names}, t + f_n

    one, n1 = cls(tp, fn, fp, tn)
    zero, n0 = cls(tn, fp, fn, tp)
    total = n0 + n1
    macro = {k: (zero[k] + one[k]) / 2 for k in names}
    weighted = {k: F.when(total > 0, (zero[k] * n0 + one[k] * n1) / total).otherwise(F.lit(0.0)) for k in names}

    def row(label, vals, support):
        return F.struct(F.lit(label).alias("row_label"), *[vals[k].alias(k) for k in names],
                        support.cast("long").alias("support"))

    rows = F.array(row("0", zero, n0), row("1", one, n1), row("macro", macro, total), row("weighted", weighted, total))
    return conf.select(*by, F.explode(rows).alias("_r")).select(*by, "_r.*")


def equal_width_bins(values: DataFrame, by: Sequence[str], value_col: str, bins: int,
                     shrink_to_distinct: bool = False) -> DataFrame:
    """Percent histogram with equal-width bins from the group's minimum to maximum.

    Bin ``floor((x - min) / w) + 1``, the maximum in the last bin, everything in
    bin 1 when all values are equal.  Empty bins appear with count 0.
    """
    by = list(by)
    x = F.col(value_col)
    stats_aggs = [F.min(x).alias("_lo"), F.max(x).alias("_hi"), F.count(x).alias("_n")]
    if shrink_to_distinct:
        stats_aggs.append(F.count_distinct(x).alias("_d"))
    stats = values.where(x.isNotNull()).groupBy(*by).agg(*stats_aggs)
    nb = F.least(F.lit(bins), F.col("_d")).cast("int") if shrink_to_distinct else F.lit(bins)
    stats = stats.withColumn("_bins", nb).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.col("_bins"))
    raw = F.floor((x - F.col("_lo")) / F.col("_w")) + 1
    b = F.when(F.col("_w") == 0, F.lit(1)).otherwise(F.least(raw, F.col("_bins"))).cast("int")
    counted = (values.where(x.isNotNull()).join(stats.select(*by, "_lo", "_w", "_bins"), by, "inner")
               .groupBy(*by, b.alias("bin")).agg(F.count(F.lit(1)).alias("count")))
    grid = stats.withColumn("bin", F.explode(F.sequence(F.lit(1), F.col("_bins"))))
    return (grid.join(counted, by + ["bin"], "left")
            .select(*by, F.col("bin").cast("int").alias("bin"),
                    (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("lower"),
                    (F.col("_lo") + F.col("bin") * F.col("_w")).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
                    (100.0 * F.coalesce(F.col("count"), F.lit(0)) / F.col("_n")).alias("pct")))


def exact_quantile(values: DataFrame, by: Sequence[str], value_col: str, q: float,
                   out_col: str = "quantile") -> DataFrame:
    """Exact ``q``-quantile with linear interpolation between order statistics, per group.

    Distinct values are counted, ranked with a bucketed running sum and the two
    order statistics around position ``q * (n - 1)`` are read back -- no group
    is ever gathered into one task.  NULLs are ignored.
    """
    if not 0.0 <= q <= 1.0:
        raise ValueError("q must lie in [0, 1]")
    by = list(by)
    x = F.col(value_col)
    counts = values.where(x.isNotNull()).groupBy(*by, x.alias("v")).agg(F.count(F.lit(1)).alias("c"))
    rng = counts.groupBy(*by).agg(F.min("v").alias("_lo"), F.max("v").alias("_hi"), F.sum("c").alias("_n"))
    span = F.col("_hi") - F.col("_lo")
    bucket = F.when(span > 0, F.floor(F.least((F.col("v") - F.col("_lo")) / span * 4096.0, F.lit(4095.0))))\
        .otherwise(F.lit(0)).cast("int")
    withr = counts.join(rng, by, "inner")
    cum = running_sums(withr, by, "v", ["c"], bucket, descending=False)
    pos = F.lit(float(q)) * (F.col("_n") - 1)
    lo_rank = F.floor(pos).cast("long")
    hi_rank = F.ceil(pos).cast("long")
    first_rank = F.col("cum_c") - F.col("c")
    covers = lambda r: (first_rank <= r) & (r < F.col("cum_c"))  # 0-based ranks held by value v
    picked = (cum.withColumn("_frac", pos - F.floor(pos))
              .groupBy(*by)
              .agg(F.max(F.when(covers(lo_rank), F.col("v"))).alias("_a"),
                   F.max(F.when(covers(hi_rank), F.col("v"))).alias("_b"),
                   F.first("_frac").alias("_frac")))
    return picked.select(*by, (F.col("_a") + (F.col("_b") - F.col("_a")) * F.col("_frac")).alias(out_col))


def gaussian_density(scored: DataFrame, by: Sequence[str], value_col: str = "score",
                     grid_points: int = 101, grid_divisor: int = 100) -> DataFrame:
    """Gaussian kernel density on the grid ``x = i / grid_divisor`` with bandwidth ``sd * n^(-1/5)``.

    Every grid point has its own sum over the rows, kept side by side in one
    aggregate, so no row is multiplied and each task sends on one row per group.
    """
    by = list(by)
    x = F.col(value_col)
    stats = (scored.where(x.isNotNull()).groupBy(*by)
             .agg(F.count(x).alias("_n"), F.stddev_samp(x).alias("_sd"))
             .withColumn("_h", F.when(F.col("_n") >= 2, F.col("_sd") * F.pow(F.col("_n").cast("double"), -0.2))))
    distinct = scored.where(x.isNotNull()).groupBy(*by, x.alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    near = distinct.join(stats.select(*by, "_h"), by).where(F.col("_h") > 0)

    def kernel(i: int):
        z = (F.lit(i / grid_divisor) - F.col("_v")) / F.col("_h")
        return F.sum(F.col("_c") * F.exp(-(z * z) / 2) / (F.col("_h") * F.lit(math.sqrt(2 * math.pi))))
    sums = near.groupBy(*by).agg(*[kernel(i).alias(f"_s{i}") for i in range(grid_points)])
    grid = stats.join(sums, by, "left").select(*by, "_n", "_h", F.posexplode(F.array(*[f"_s{i}" for i in range(grid_points)])).alias("i", "_s"))
    return grid.select(*by, F.col("i").cast("int").alias("i"), (F.col("i").cast("double") / F.lit(float(grid_divisor))).alias("x"),
                       F.when((F.col("_n") >= 2) & (F.col("_h") > 0), F.col("_s") / F.col("_n")).alias("density"))
