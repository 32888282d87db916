"""Splitting and resampling jobs over the labelled cohort (incident labels of one target)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import sampling as sm
from .cohort import incident_disease_labels


def labelled_rows(spark: SparkSession, base_dir: str, target: str = "I10") -> DataFrame:
    """``(eid, label)`` of the incident labels for one target."""
    return (incident_disease_labels(spark, base_dir, [target]).where(F.col("target") == target)
            .select(F.col("eid").cast("long"), F.col("label").cast("int")))


def stratified_split(spark: SparkSession, base_dir: str, target: str = "I10") -> DataFrame:
    """Stratified train / test / validation split (75 / 16.7 / 8.3 percent) by hash rank."""
    return sm.stratified_split(labelled_rows(spark, base_dir, target)).select("eid", "label", "split")


def run_stratified_split(spark: SparkSession, base_dir: str, out_dir: str, target: str = "I10") -> DataFrame:
    """Persist the split once so every later job reads the same rows."""
    stratified_split(spark, base_dir, target).write.parquet(out_dir)
    return spark.read.parquet(out_dir)


def train_rows(spark: SparkSession, base_dir: str, target: str = "I10") -> DataFrame:
    return stratified_split(spark, base_dir, target).where(F.col("split") == "train").select("eid", "label")


def stratified_sample(spark: SparkSession, base_dir: str, n: int = 30000) -> DataFrame:
    """Exactly ``n`` training rows (or all) in class proportion."""
    return sm.stratified_sample(train_rows(spark, base_dir), n).select("eid", "label")


def stratified_folds(spark: SparkSession, base_dir: str, folds: int = 5) -> DataFrame:
    """Five stratified cross-validation folds of the training rows."""
    return sm.stratified_folds(train_rows(spark, base_dir), folds).select("eid", "label", "fold")


def balanced_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class-balancing weight of every training row."""
    return sm.balanced_weights(train_rows(spark, base_dir)).select("eid", "label", "weight")


def undersample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training rows with the majority cut to the minority's size."""
    kept, _ = sm.undersample(train_rows(spark, base_dir), 1.0)
    return kept.select("eid", "label")


def oversample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training rows plus minority copies drawn with replacement up to parity."""
    return sm.oversample(spark, train_rows(spark, base_dir)).select("eid", "label", "copy")


def under_over_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Majority undersampled to twice the minority, then minority oversampled to parity."""
    kept, counts = sm.undersample(train_rows(spark, base_dir), 2.0)
    return sm.oversample(spark, kept, counts).select("eid", "label", "copy")
