"""Jobs that write side outputs: each writes into a fresh folder and the files read back."""

from __future__ import annotations

import os
import tempfile

import pandas as pd

from cohortlens.plans import cohort, sampling


def test_split_is_persisted_once(spark, data_root):
    out = os.path.join(tempfile.mkdtemp(prefix="split-"), "split")
    stored = sampling.run_stratified_split(spark, os.path.join(data_root, "sf0.001"), out)
    assert stored.count() == sampling.stratified_split(spark, os.path.join(data_root, "sf0.001")).count()


def test_validation_passes_other_lines_unchanged(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="validate-"), "v")
    counts = cohort.run_validate_field_cells(spark, base, out)
    quarantined = spark.read.parquet(os.path.join(out, "quarantine")).count()
    passed = spark.read.parquet(os.path.join(out, "passed")).count()
    total = len(pd.read_parquet(os.path.join(base, "field_values.parquet")))
    assert quarantined + passed == total
    assert counts.groupBy().sum("lines").first()[0] == quarantined
