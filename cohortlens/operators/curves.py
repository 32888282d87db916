"""Ranking curves at every distinct score: ROC, precision-recall, exact AUC, average precision.

Rows are first collapsed to ``(group, score) -> (pos, neg)``, then a
descending running sum over distinct scores (bucketed, see ``cumulative``)
gives the counts of positives and negatives scoring at or above each score.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.rates import ratio
from .cumulative import running_sums, unit_interval_bucket


def score_counts(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """``by + (score, pos, neg)``: label counts per distinct score."""
    return (scored.groupBy(*by, "score")
            .agg(F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).cast("long").alias("pos"),
                 F.sum(F.when(F.col("label") == 0, 1).otherwise(0)).cast("long").alias("neg")))


def cumulative_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Adds ``cum_pos``/``cum_neg`` (score >= s) and group totals ``P``/``N``."""
    by = list(by)
    cum = running_sums(counts, by, "score", ["pos", "neg"], unit_interval_bucket("score"), descending=True)
    totals = counts.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return cum.join(totals, by, "inner")


def auc_from_cumulative(cum: DataFrame, by: Sequence[str]) -> DataFrame:
    """Exact AUC: P(random positive outscores random negative), ties counting one half."""
    above = F.col("cum_pos") - F.col("pos")
    pairs = F.col("neg").cast("double") * (above.cast("double") + F.col("pos").cast("double") / 2)
    return (cum.groupBy(*by)
            .agg(F.sum(pairs).alias("_w"), F.first("P").alias("P"), F.first("N").alias("N"))
            .select(*by, F.when((F.col("P") > 0) & (F.col("N") > 0),
                                F.col("_w") / (F.col("P").cast("double") * F.col("N").cast("double"))).alias("auc")))


def roc_points(cum: DataFrame, by: Sequence[str]) -> DataFrame:
    """One point per distinct score plus the origin; rates are NULL when a class is absent."""
    by = list(by)
    ok = (F.col("P") > 0) & (F.col("N") > 0)
    points = cum.select(*by, F.col("score").alias("threshold"),
                        F.when(ok, ratio("cum_neg", "N")).alias("fpr"),
                        F.when(ok, ratio("cum_pos", "P")).alias("tpr"))
    origin = (cum.select(*by, "P", "N").distinct()
              .select(*by, F.lit(None).cast("double").alias("threshold"),
                      F.when(ok, F.lit(0.0)).alias("fpr"), F.when(ok, F.lit(0.0)).alias("tpr")))
    return origin.unionByName(points)


def roc_curve(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """``by + (threshold, fpr, tpr, auc)``."""
    cum = cumulative_counts(score_counts(scored, by), by)
    return roc_points(cum, by).join(auc_from_cumulative(cum, by), list(by), "left")


def auc(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    return auc_from_cumulative(cumulative_counts(score_counts(scored, by), by), by)


def pr_curve(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """``by + (threshold, precision, recall)`` at every distinct score, no artificial end point."""
    cum = cumulative_counts(score_counts(scored, by), by)
    return cum.select(*by, F.col("score").alias("threshold"),
                      ratio("cum_pos", F.col("cum_pos") + F.col("cum_neg")).alias("precision"),
                      ratio("cum_pos", "P").alias("recall"))


def average_precision(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Step sum of recall gains times precision; NULL without positives."""
    cum = cumulative_counts(score_counts(scored, by), by)
    term = (F.col("pos").cast("double") / F.col("P")) * (F.col("cum_pos").cast("double") / (F.col("cum_pos") + F.col("cum_neg")))
    return (cum.groupBy(*by)
            .agg(F.sum(F.when(F.col("P") > 0, term)).alias("ap"), F.first("P").alias("P"))
            .select(*by, F.when(F.col("P") > 0, F.coalesce(F.col("ap"), F.lit(0.0))).alias("average_precision")))
