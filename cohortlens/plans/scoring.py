"""Jobs over stored model scores: intake, the scored cohort and evaluation reports.

All of them start from the latest score per ``(eid, model)``; thresholds are
tuned on the grid 0.00, 0.01, ..., 0.99 by F1 of ``score >= t`` (lowest
threshold on ties) and then applied as ``score > t``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import rates
from ..operators import curves, metrics
from ..operators.cumulative import hash_rank
from ..operators.scores import latest_scores, scored_cohort as build_scored_cohort
from ..operators.thresholds import best_threshold, cell_counts, sweep
from ..sources.tables import Tables
from .defaults import ATTRIBUTES


def latest_risk_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each participant's latest score per model with the observed outcome as ``label``."""
    return latest_scores(Tables(spark, base_dir).risk_scores)


def scored_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(eid, model, label, score)`` of the latest scores."""
    return latest_risk_scores(spark, base_dir).select("eid", "model", "label", "score")


def scored_cohort(spark: SparkSession, base_dir: str, attributes=ATTRIBUTES) -> DataFrame:
    """Latest scores joined to the protected flags from baseline fields: the table every audit reads."""
    t = Tables(spark, base_dir)
    return build_scored_cohort(scored_rows(spark, base_dir), t.field_values, attributes)


def run_scored_cohort(spark: SparkSession, base_dir: str, out_path: str, attributes=ATTRIBUTES) -> DataFrame:
    """Persist the scored cohort as Parquet for later audits and return the stored table."""
    scored_cohort(spark, base_dir, attributes).write.parquet(out_path)
    return spark.read.parquet(out_path)


def prevalence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of positive outcomes per model (also the no-skill precision)."""
    s = scored_rows(spark, base_dir)
    return (s.groupBy("model")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("label") == 1).alias("positives"))
            .select("model", "n_rows", "positives", (F.col("positives") / F.col("n_rows")).alias("prevalence")))


def _confusion(spark, base_dir, threshold):
    s = scored_rows(spark, base_dir)
    if threshold is None:
        return metrics.confusion_tuned(s, ["model"])
    return metrics.confusion_at(s, ["model"], threshold)


def confusion_matrix(spark: SparkSession, base_dir: str, threshold: float | None = None) -> DataFrame:
    """TP, FN, FP, TN of decisions ``score > t`` per model; ``t`` defaults to each model's F1-tuned threshold."""
    return _confusion(spark, base_dir, threshold).select("model", "threshold", "tp", "fn", "fp", "tn")


def class_report(spark: SparkSession, base_dir: str, threshold: float | None = None) -> DataFrame:
    """Per-class precision, recall, F1 and support with macro and weighted averages."""
    return metrics.class_rows(_confusion(spark, base_dir, threshold), ["model"])


def imbalanced_report(spark: SparkSession, base_dir: str, threshold: float | None = None) -> DataFrame:
    """Class report plus specificity, geometric mean and index of balanced accuracy."""
    return metrics.class_rows(_confusion(spark, base_dir, threshold), ["model"], imbalanced=True)


def threshold_sweep(spark: SparkSession, base_dir: str, points: int = 100) -> DataFrame:
    """Balanced accuracy, F1 and MCC of ``score >= t_i``, ``t_i = i / (points - 1)``."""
    s = scored_rows(spark, base_dir)
    d = points - 1
    swept = sweep(cell_counts(s, ["model"], d, points), ["model"], d, points, "ge")
    return swept.select("model", "i", "threshold",
                        rates.balanced_accuracy("tp", "fp", "fn", "tn").alias("balanced_accuracy"),
                        rates.f1("tp", "fp", "fn").alias("f1"), rates.mcc("tp", "fp", "fn", "tn").alias("mcc"))


def roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC points at every distinct score plus the origin, with the exact AUC on each row."""
    return curves.roc_curve(scored_rows(spark, base_dir), ["model"]).select("model", "threshold", "fpr", "tpr", "auc")


def pr_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision and recall at every distinct score."""
    return curves.pr_curve(scored_rows(spark, base_dir), ["model"])


def average_precision(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average precision per model: step sum of recall gains times precision."""
    return curves.average_precision(scored_rows(spark, base_dir), ["model"])


def score_distribution(spark: SparkSession, base_dir: str, bins: int = 100) -> DataFrame:
    """Percent histogram of scores per model and label, bins from each group's own range."""
    return metrics.equal_width_bins(scored_rows(spark, base_dir), ["model", "label"], "score", bins)


def density_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian kernel density of scores per model and label at x = 0.00 .. 1.00."""
    return metrics.gaussian_density(scored_rows(spark, base_dir), ["model", "label"])


def _leaderboard(s: DataFrame, by, objective: str) -> DataFrame:
    conf = metrics.confusion_tuned(s, by, objective=objective)
    scored = metrics.with_scores(conf).withColumn("n_rows", F.col("tp") + F.col("fn") + F.col("fp") + F.col("tn"))
    return scored.join(curves.auc(s, by), list(by), "left")


def model_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model: F1-tuned threshold, AUC, F1, balanced accuracy and MCC of ``score > t``."""
    lb = _leaderboard(scored_rows(spark, base_dir), ["model"], "f1")
    return lb.select("model", F.col("n_rows").cast("long"), "threshold", "auc", "f1", "balanced_accuracy", "mcc")


def select_best_model(spark: SparkSession, base_dir: str, objective: str = "f1") -> DataFrame:
    """The model with the best objective at its tuned threshold (ties: model name), with its metrics."""
    if objective not in ("f1", "balanced_accuracy"):
        raise ValueError("objective must be 'f1' or 'balanced_accuracy'")
    lb = _leaderboard(scored_rows(spark, base_dir), ["model"], objective)
    w = Window.orderBy(F.desc_nulls_last(objective), F.asc("model"))
    return (lb.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .select("model", F.lit(objective).alias("objective"), "threshold", "auc", "f1", "balanced_accuracy", "mcc"))


def assign_splits(rows: DataFrame, by, salt: str = "split", key: str = "eid") -> DataFrame:
    """Stratified 75 / 8.3 / 16.7 split by hash rank within ``by`` (which includes the label).

    With ``holdout = ceil(n/4)`` and ``test = ceil(2*holdout/3)``, the first
    ``n - holdout`` ranks are train, the next ``test`` ranks test, the rest validation.
    """
    ranked = hash_rank(rows, list(by), salt, key)
    n = F.col("group_n")
    holdout = F.ceil(n / 4)
    test = F.ceil(2 * holdout / 3)
    split = (F.when(F.col("rank") <= n - holdout, F.lit("train"))
             .when(F.col("rank") <= n - holdout + test, F.lit("test"))
             .otherwise(F.lit("validation")))
    return ranked.withColumn("split", split).drop("rank", "group_n")


def split_report(s: DataFrame, by=("model",)) -> DataFrame:
    """Per ``by + split``: tune the F1 threshold on validation rows, then seven metrics on every split.

    ``s`` holds ``by + (label, score, split)``.  A group without validation rows
    has no threshold, so only its AUC is known.
    """
    by = list(by)
    counts = cell_counts(s, by, 100, 100, extra=["split"])
    best = best_threshold(sweep(counts.where(F.col("split") == "validation"), by, 100, 100, "ge"), by, "f1")
    conf = metrics.confusion_from_cells(counts, best, by, extra=["split"])
    splits = counts.select(*by, "split").distinct()
    out = splits.join(metrics.with_scores(conf), by + ["split"], "left").join(curves.auc(s, by + ["split"]), by + ["split"], "left")
    return out.select(*by, "split", "threshold", "auc", "f1", "balanced_accuracy", "mcc",
                      "precision", "recall", "specificity")


def analyse_model_splits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tune each model's F1 threshold on validation, then report seven metrics on every split."""
    return split_report(assign_splits(scored_rows(spark, base_dir), ["model", "label"]))


def optimal_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each model's best threshold on its validation rows under seven objectives (lowest on ties).

    A ratio without rows counts as 0; a model without validation rows has no threshold.
    """
    s = scored_rows(spark, base_dir)
    held = assign_splits(s, ["model", "label"]).where(F.col("split") == "validation")
    swept = sweep(cell_counts(held, ["model"], 100, 100), ["model"], 100, 100, "ge")
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))

    def known(c):
        return F.coalesce(c, F.lit(0.0))

    n = tp + fp + fn + tn
    measures = {
        "accuracy": known(rates.accuracy(tp, fp, fn, tn)),
        "balanced_accuracy": (known(rates.tpr(tp, fn)) + known(rates.tnr(tn, fp))) / 2,
        "f1": rates.f1(tp, fp, fn),
        "f2": rates.f_beta(tp, fp, fn, 2.0),
        "f1_weighted": known(rates.ratio((tp + fn) * rates.f1(tp, fp, fn) + (tn + fp) * rates.f1(tn, fn, fp), n)),
        "precision": known(rates.precision(tp, fp)),
        "recall": known(rates.tpr(tp, fn)),
    }
    values = swept.select("model", n.alias("n_rows"), "threshold", F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), v.alias("value")) for m, v in measures.items()])))
    top = F.max("value").over(Window.partitionBy("model", "measure"))
    best = (values.withColumn("best_value", top).where(F.col("value") >= F.col("best_value") - 1e-12)
            .groupBy("model", "measure").agg(F.first("n_rows").alias("n_rows"), F.min("threshold").alias("threshold"),
                                             F.max("best_value").alias("best_value")))
    every = s.select("model").distinct().withColumn("measure", F.explode(F.array(*[F.lit(m) for m in measures])))
    return (every.join(best, ["model", "measure"], "left")
            .select("model", "measure", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"), "threshold", "best_value"))
