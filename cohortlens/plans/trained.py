"""Jobs around one trained model: fit and store it, score new participants, audit its decisions.

Preprocessing and model are fitted on the training rows only and stored
together; every score comes from the stored copy.
"""

from __future__ import annotations

import os

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import curves, fairness
from ..operators import learners as ln
from ..operators import preprocessing as pp
from ..operators.scores import participant_flags
from ..operators.thresholds import tune_threshold
from ..session import materialize, work_folder
from ..sources.tables import Tables
from .audit import group_curves
from .defaults import ALL_ATTRIBUTES
from .features import model_cells
from .sampling import stratified_split


def store_logistic(cells: DataFrame, train: DataFrame, folder: str, C: float = 1.0) -> None:
    """Fit preprocessing and a class-balanced logistic model on ``train`` (eid, label) and store both in ``folder``."""
    known = cells.join(train.select("eid"), "eid", "left_semi")
    columns = pp.fitted(known, "linear")
    columns.write.parquet(os.path.join(folder, "columns"))
    rows = materialize(pp.feature_vectors(pp.encoded_cells(known, columns)).join(train.select("eid", "label"), "eid"))
    ln.fit_logistic(rows, C=C).write().save(os.path.join(folder, "model"))


def score_with_stored(cells: DataFrame, folder: str) -> DataFrame:
    """``(eid, score)`` of every participant in ``cells`` by the model stored in ``folder``."""
    columns = cells.sparkSession.read.parquet(os.path.join(folder, "columns"))
    model = LogisticRegressionModel.load(os.path.join(folder, "model"))
    return ln.positive_probability(model, pp.feature_vectors(pp.encoded_cells(cells, columns))).select("eid", "score")


def score_new_participants(spark: SparkSession, base_dir: str, folder: str | None = None, target: str = "I10") -> DataFrame:
    """Scores of every cleaned participant outside the training rows: ``(eid, split, label, score)``.

    The model and its preprocessing are stored in ``folder`` (a fresh one under the
    checkpoint folder by default).  Participants without a label have no split.
    """
    folder = folder or work_folder(spark, "model")
    cells = model_cells(spark, base_dir)
    split = materialize(stratified_split(spark, base_dir, target))
    train = split.where(F.col("split") == "train")
    store_logistic(cells, train, folder)
    others = cells.join(train.select("eid"), "eid", "left_anti")
    return score_with_stored(others, folder).join(split, "eid", "left").select("eid", "split", "label", "score")


def audited_decisions(spark: SparkSession, base_dir: str, folder: str | None = None,
                      attributes=ALL_ATTRIBUTES) -> tuple[DataFrame, float | None]:
    """The trained model's test rows with protected flags, and the threshold tuned on validation rows."""
    scored = materialize(score_new_participants(spark, base_dir, folder))
    best = tune_threshold(scored.where(F.col("split") == "validation"), []).first()
    flags = participant_flags(Tables(spark, base_dir).field_values, attributes)
    test = materialize(scored.where(F.col("split") == "test").drop("split").join(flags, "eid", "left"))
    return test, best["threshold"] if best else None


def fairness_of_decisions(test: DataFrame, threshold: float | None, names: list[str],
                          weights: DataFrame | None = None) -> DataFrame:
    """Group sizes, AUC and the four gaps of ``score > threshold``, one row per attribute.

    ``weights`` (eid, weight) count in the false-positive gap alone; participants
    without one weigh 1.  A gap whose rate has no rows is null.
    """
    rows = test.withColumn("weight", F.lit(1.0)) if weights is None else \
        test.join(weights.select("eid", "weight"), "eid", "left").fillna(1.0, subset=["weight"])
    flags = fairness.flag_columns(names)
    chosen, sick = F.col("score") > F.lit(threshold).cast("double"), F.col("label") == 1
    combos = rows.groupBy(*flags).agg(
        F.count_if(chosen & sick).alias("tp"), F.count_if(~chosen & sick).alias("fn"),
        F.count_if(chosen & ~sick).alias("fp"), F.count_if(~chosen & ~sick).alias("tn"),
        F.sum(F.when(chosen & ~sick, F.col("weight")).otherwise(0.0)).alias("weighted_fp"),
        F.sum(F.when(~chosen & ~sick, F.col("weight")).otherwise(0.0)).alias("weighted_tn"))
    counts = ["tp", "fn", "fp", "tn", "weighted_fp", "weighted_tn"]
    groups = (fairness.unpivot_flags(combos, names, counts).groupBy("attribute", "grp")
              .agg(*[F.sum(c).alias(c) for c in counts]))
    positives = groups.groupBy("attribute").agg(F.sum(F.col("tp") + F.col("fn")).alias("positives"))
    weighted = groups.select("attribute", "grp", "tp", "fn", F.col("weighted_fp").alias("fp"), F.col("weighted_tn").alias("tn"))
    auc = curves.auc(test.withColumn("model", F.lit(0)), ["model"]).first()
    return (fairness.gap_table(groups, []).drop("fpr_gap")
            .join(fairness.gap_table(weighted, []).select("attribute", "fpr_gap"), "attribute")
            .join(positives, "attribute")
            .select("attribute", F.lit(threshold).cast("double").alias("threshold"),
                    F.lit(auc["auc"] if auc else None).cast("double").alias("auc"), "positives",
                    F.col("n_u").alias("n_unprivileged"), F.col("n_p").alias("n_privileged"),
                    "disparate_impact", "opportunity_gap", "fpr_gap", "odds_error"))


def audit_trained_model(spark: SparkSession, base_dir: str, weights: DataFrame | None = None,
                        attributes=ALL_ATTRIBUTES) -> DataFrame:
    """Train a model, tune its threshold on validation rows and measure group fairness on test rows."""
    test, threshold = audited_decisions(spark, base_dir, None, attributes)
    return fairness_of_decisions(test, threshold, [a.name for a in attributes], weights)


def run_audit_trained_model(spark: SparkSession, base_dir: str, out_dir: str, weights: DataFrame | None = None,
                            attributes=ALL_ATTRIBUTES) -> DataFrame:
    """Store the model, the audit, the attributes ranked by each gap and each group's ROC curve under ``out_dir``."""
    names = [a.name for a in attributes]
    test, threshold = audited_decisions(spark, base_dir, os.path.join(out_dir, "fitted"), attributes)
    fairness_of_decisions(test, threshold, names, weights).write.parquet(os.path.join(out_dir, "audit"))
    audit = spark.read.parquet(os.path.join(out_dir, "audit"))
    fairness.gap_ranking(audit, []).write.parquet(os.path.join(out_dir, "ranking"))
    group_curves(test.withColumn("model", F.lit("trained")), names).write.parquet(os.path.join(out_dir, "roc"))
    return audit
