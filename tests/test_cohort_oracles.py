"""Cohort, sampling and feature jobs against independent DuckDB reference SQL."""

from __future__ import annotations

import os

import pytest

from cohortlens.plans import cohort, features, sampling, streaming
from tests.helpers import assert_same_rows, duck, reference_sql

CASES = [
    ("incident_disease_labels", cohort.incident_disease_labels, ["target", "eid"]),
    ("incident_labels_by_date", cohort.incident_labels_by_date, ["target", "eid"]),
    ("diagnosis_events", cohort.diagnosis_events, ["eid", "array_index", "code"]),
    ("categorise_field_metadata", cohort.categorise_field_metadata, ["field_id", "cat_code"]),
    ("flag_by_quantile", features.flag_by_quantile, ["eid"]),
    ("histogram", features.histogram, ["bin"]),
    ("impute_median", features.impute_median, ["eid", "field_id"]),
    ("minmax_scale", features.minmax_scale, ["eid", "field_id"]),
    ("stratified_split", sampling.stratified_split, ["eid"]),
    ("impute_mode", features.impute_mode, ["eid", "field_id"]),
    ("one_hot", features.one_hot, ["eid", "field_id", "level"]),
    ("ordinal_encode", features.ordinal_encode, ["eid", "field_id"]),
    ("ingest_field_cells_stream", streaming.ingest_field_cells_stream, ["eid", "field_id", "instance", "array_index"]),
    ("stratified_folds", sampling.stratified_folds, ["eid"]),
    ("balanced_weights", sampling.balanced_weights, ["eid"]),
    ("undersample", sampling.undersample, ["eid"]),
    ("stratified_sample", sampling.stratified_sample, ["eid"]),
    ("oversample", sampling.oversample, ["eid", "copy"]),
    ("under_over_sample", sampling.under_over_sample, ["eid", "copy"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_correlation_matrix_matches_reference_sql(spark, data_root, folder):
    from cohortlens.plans import bias
    base = os.path.join(data_root, folder)
    expected = duck(base, reference_sql("correlation_matrix"))
    actual = bias.correlation_matrix(spark, base)
    assert_same_rows(actual, expected, ["var_a", "var_b"], columns=list(expected.columns), tol=1e-7)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_build_field_table_matches_reference_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    expected = duck(base, reference_sql("build_field_table"))
    actual = cohort.build_field_table(spark, base)
    assert_same_rows(actual, expected, ["eid", "field_id"], columns=list(expected.columns))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validate_field_cells_matches_reference_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    expected = duck(base, reference_sql("validate_field_cells"))
    actual = cohort.validate_field_cells(spark, base)
    key = ["eid", "field_id", "instance", "array_index", "delivered_at", "reason"]
    assert_same_rows(actual, expected, key, columns=list(expected.columns))
