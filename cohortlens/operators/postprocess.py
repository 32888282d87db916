"""Post-processing mitigations: per-group thresholds, reject option, calibrated equalised odds.

Fitting always works on aggregated counts (per group, label and grid cell or
distinct score); applying is a row-level projection joined to a small table
of fitted parameters, one row per (model, attribute, group).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import rates
from ..functions.hashing import uniform01
from .fairness import flag_columns, unpivot_flags
from .thresholds import cell_counts, grid_value, sweep


def group_thresholds_fit(scored: DataFrame, names: Sequence[str], target: DataFrame,
                         by: Sequence[str] = ("model",), divisor: int = 999, n_points: int = 1000,
                         fallback: float = 0.5) -> DataFrame:
    """Per ``by + (attribute, grp)``: the lowest ``t_i = i / divisor`` whose FPR of ``score >= t_i``
    is at most the group's target, else ``fallback`` (also for a group without negatives).

    ``target`` holds ``by + (target_fpr)``.
    """
    by = list(by)
    flags = flag_columns(names)
    counts = cell_counts(scored, by, divisor, n_points, extra=flags)
    long = (unpivot_flags(counts, names, by + ["label", "ge", "gt", "n"])
            .groupBy(*by, "attribute", "grp", "label", "ge", "gt").agg(F.sum("n").alias("n")))
    gby = by + ["attribute", "grp"]
    swept = sweep(long, gby, divisor, n_points, "ge").join(target, by, "left")
    fpr = rates.fpr("fp", "tn")
    fitted = swept.groupBy(*gby, "target_fpr").agg(
        F.min(F.when(fpr <= F.col("target_fpr"), F.col("i"))).alias("_i"),
        F.max(F.col("fp") + F.col("tn")).alias("_neg"))
    thr = F.when((F.col("_neg") > 0) & F.col("_i").isNotNull(), grid_value("_i", divisor)).otherwise(F.lit(float(fallback)))
    return fitted.select(*by, "attribute", F.col("grp").cast("int").alias("grp"), "target_fpr", thr.alias("threshold"))


def group_thresholds_apply(scored: DataFrame, names: Sequence[str], thresholds: DataFrame,
                           by: Sequence[str] = ("model",), keep: Sequence[str] = ("eid",)) -> DataFrame:
    """Decision ``score >= threshold[group]`` per row and attribute; a group without a threshold fails the job."""
    by = list(by)
    long = unpivot_flags(scored, names, [*keep, *by, "score"])
    j = long.join(thresholds.select(*by, "attribute", "grp", "threshold"), by + ["attribute", "grp"], "left")
    missing = F.raise_error(F.concat(F.lit("no fitted threshold for group "), F.col("attribute"), F.lit("="),
                                     F.col("grp").cast("string")))
    thr = F.when(F.col("threshold").isNull(), missing.cast("double")).otherwise(F.col("threshold"))
    return j.select(*keep, *by, "attribute", thr.alias("threshold"),
                    F.when(F.col("score") >= thr, 1).otherwise(0).cast("int").alias("decision"))


def reject_option_decision(score: str, flag: str, threshold, margin) -> F.Column:
    """Inside ``|score - t| < margin`` the unprivileged (flag 0) get 1 and the privileged 0; else ``score > t``."""
    s, t, m = F.col(score), _c(threshold), _c(margin)
    return (F.when(F.abs(s - t) < m, 1 - F.col(flag)).when(s > t, 1).otherwise(0)).cast("int")


def _c(x):
    return x if isinstance(x, F.Column) else F.lit(float(x))


def reject_option(scored: DataFrame, names: Sequence[str], thresholds: DataFrame, margin: float = 0.1,
                  by: Sequence[str] = ("model",), keep: Sequence[str] = ("eid",)) -> DataFrame:
    """Reject-option decisions per row and attribute; ``thresholds`` holds ``by + (threshold)``."""
    by = list(by)
    long = unpivot_flags(scored, names, [*keep, *by, "score"])
    j = long.join(thresholds.select(*by, "threshold"), by, "inner")
    return j.select(*keep, *by, "attribute",
                    reject_option_decision("score", "grp", F.col("threshold"), margin).alias("decision"))


def calibrated_eq_odds_fit(scored: DataFrame, names: Sequence[str], by: Sequence[str] = ("model",)) -> DataFrame:
    """Mixing rates per ``by + (attribute, grp)``: ``mu``, ``alpha`` (clamped to [0, 1]) and ``clamped``.

    Per group, ``cost = (1 - mu) * mean score of negatives + mu * mean (1 - score) of positives``;
    the cheaper group gets ``alpha = (cost_other - cost) / (2 mu (1 - mu) - cost)``, the other 0.
    """
    by = list(by)
    flags = flag_columns(names)
    combos = scored.groupBy(*by, *flags, "label").agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("ss"))
    long = unpivot_flags(combos, names, by + ["label", "n", "ss"])
    gby = by + ["attribute", "grp"]
    g = long.groupBy(*gby).agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("npos"),
        F.sum(F.when(F.col("label") == 0, F.col("ss"))).alias("ss_neg"),
        F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("nneg"),
        F.sum(F.when(F.col("label") == 1, F.col("n") - F.col("ss"))).alias("sfn_pos"))
    mu = F.col("npos") / F.col("n")
    g = (g.withColumn("mu", mu)
         .withColumn("gfpr", rates.ratio("ss_neg", "nneg"))
         .withColumn("gfnr", rates.ratio("sfn_pos", "npos"))
         .withColumn("cost", (1 - F.col("mu")) * F.col("gfpr") + F.col("mu") * F.col("gfnr")))
    w = Window.partitionBy(*by, "attribute")
    g = g.withColumn("cost_other", F.sum("cost").over(w) - F.col("cost"))
    trivial = 2 * F.col("mu") * (1 - F.col("mu"))
    raw = F.when(F.col("cost") < F.col("cost_other"),
                 rates.ratio(F.col("cost_other") - F.col("cost"), trivial - F.col("cost"))).otherwise(F.lit(0.0))
    g = g.withColumn("_raw", raw)
    alpha = F.least(F.greatest(F.col("_raw"), F.lit(0.0)), F.lit(1.0))
    clamped = F.coalesce((F.col("_raw") < 0) | (F.col("_raw") > 1), F.lit(False))
    return g.select(*by, "attribute", F.col("grp").cast("int").alias("grp"), "mu", "cost", alpha.alias("alpha"),
                    clamped.alias("clamped"))


def calibrated_eq_odds_apply(scored: DataFrame, names: Sequence[str], fitted: DataFrame,
                             by: Sequence[str] = ("model",), keep: Sequence[str] = ("eid",),
                             salt: str = "ceo", cut: float = 0.5) -> DataFrame:
    """Replace a row's score by its group's base rate when its hash draw falls below ``alpha``."""
    by = list(by)
    long = unpivot_flags(scored, names, [*keep, *by, "score"])
    j = long.join(fitted, by + ["attribute", "grp"], "inner")
    replaced = uniform01(salt, "eid") < F.col("alpha")
    new_score = F.when(F.coalesce(replaced, F.lit(False)), F.col("mu")).otherwise(F.col("score"))
    return j.select(*keep, *by, "attribute", new_score.alias("new_score"),
                    F.when(new_score > F.lit(float(cut)), 1).otherwise(0).cast("int").alias("decision"),
                    "alpha", "clamped")


def reject_option_candidates(steps: int = 20) -> list[tuple[float, float]]:
    """Threshold ``k/steps`` for ``k = 1 .. steps-1`` and margins ``j/steps`` up to ``min(t, 1 - t)``."""
    return [(k / steps, j / steps) for k in range(1, steps) for j in range(1, min(k, steps - k) + 1)]


def reject_option_search(scored: DataFrame, names: Sequence[str], gap_kind: dict[str, str],
                         by: Sequence[str] = ("model",), folds: int = 5, salt: str = "fold",
                         steps: int = 20, min_balanced_accuracy: float | None = None) -> DataFrame:
    """Cross-validated choice of reject-option threshold and margin per ``by + attribute``.

    Rows are dealt into ``folds`` stratified folds by hash rank.  Each candidate
    ``(t, m)`` is scored by the mean over folds of the absolute fairness gap
    (``opportunity``: TPR gap; ``odds``: average odds error) of its decisions;
    ties go to the higher mean balanced accuracy, then the smaller ``(t, m)``.
    Candidates below ``min_balanced_accuracy`` are skipped when a floor is given.

    All thresholds and band edges are multiples of ``1 / steps``, so every candidate
    treats the scores between two of these alike; they are counted as one score.
    """
    from .cumulative import hash_rank

    by = list(by)
    flags = flag_columns(names)
    ranked = hash_rank(scored, by + ["label"], salt).withColumn("fold", ((F.col("rank") - 1) % folds).cast("int"))
    place = F.col("score") * steps
    ranked = ranked.withColumn("score", F.when(F.abs(place - F.round(place)) > 1e-6, (F.floor(place) + 0.5) / steps).otherwise(F.col("score")))
    counts = ranked.groupBy(*by, "fold", *flags, "label", "score").agg(F.count(F.lit(1)).alias("n"))
    long = (unpivot_flags(counts, names, by + ["fold", "label", "score", "n"])
            .groupBy(*by, "attribute", "fold", "grp", "label", "score").agg(F.sum("n").alias("n")))
    cands = F.array(*[F.struct(F.lit(t).alias("t"), F.lit(m).alias("m")) for t, m in reject_option_candidates(steps)])
    tried = long.select("*", F.explode(cands).alias("_c")).select("*", "_c.t", "_c.m").drop("_c")
    dec = reject_option_decision("score", "grp", F.col("t"), F.col("m")) == 1
    pos = F.col("label") == 1
    cell = tried.groupBy(*by, "attribute", "t", "m", "fold", "grp").agg(
        F.sum(F.when(pos & dec, F.col("n")).otherwise(0)).alias("tp"),
        F.sum(F.when(pos & ~dec, F.col("n")).otherwise(0)).alias("fn"),
        F.sum(F.when(~pos & dec, F.col("n")).otherwise(0)).alias("fp"),
        F.sum(F.when(~pos & ~dec, F.col("n")).otherwise(0)).alias("tn"))
    k = by + ["attribute", "t", "m", "fold"]
    per_fold = cell.groupBy(*k).agg(
        *[F.max(F.when(F.col("grp") == g, rates.tpr("tp", "fn"))).alias(f"tpr_{s}") for g, s in ((0, "u"), (1, "p"))],
        *[F.max(F.when(F.col("grp") == g, rates.fpr("fp", "tn"))).alias(f"fpr_{s}") for g, s in ((0, "u"), (1, "p"))],
        *[F.sum(c).alias(c) for c in ("tp", "fn", "fp", "tn")])
    kinds = F.create_map(*[x for a, kd in gap_kind.items() for x in (F.lit(a), F.lit(kd))])
    kind = kinds[F.col("attribute")]
    dtpr = F.abs(F.col("tpr_u") - F.col("tpr_p"))
    dfpr = F.abs(F.col("fpr_u") - F.col("fpr_p"))
    gap = F.when(kind == "opportunity", dtpr).otherwise((dtpr + dfpr) / 2)
    per_fold = per_fold.withColumn("gap", gap).withColumn("ba", rates.balanced_accuracy("tp", "fp", "fn", "tn"))
    summary = per_fold.groupBy(*by, "attribute", "t", "m").agg(
        F.avg("gap").alias("mean_gap"), F.avg("ba").alias("mean_balanced_accuracy"))
    if min_balanced_accuracy is not None:
        summary = summary.where(F.col("mean_balanced_accuracy") >= F.lit(float(min_balanced_accuracy)))
    w = Window.partitionBy(*by, "attribute").orderBy(
        F.asc_nulls_last("mean_gap"), F.desc_nulls_last("mean_balanced_accuracy"), "t", "m")
    return (summary.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .select(*by, "attribute", kind.alias("gap_kind"), F.col("t").alias("threshold"), F.col("m").alias("margin"),
                    "mean_gap", "mean_balanced_accuracy"))
