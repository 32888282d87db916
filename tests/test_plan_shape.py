"""Plan checks: no Python in the hot path, filters and pruning reach the scan, no single-task windows."""

from __future__ import annotations

import os

import pytest

from cohortlens.operators import fields as fl
from cohortlens.plans import cohort, features, scoring


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [scoring.roc_curve, scoring.analyse_model_splits,
                                 cohort.incident_disease_labels, cohort.build_field_table])
def test_no_python_udf_and_no_global_window(spark, sf001, job):
    df = job(spark, sf001)
    df.collect()
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    for line in plan.splitlines():
        if "Window [" in line:
            assert "], [], [" not in line, f"window without partitioning: {line.strip()[:200]}"


def _formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_baseline_filters_reach_the_scan(spark, sf001):
    text = _formatted(scoring.scored_cohort(spark, sf001))
    assert "PushedFilters: [IsNotNull(instance), IsNotNull(array_index), EqualTo(instance,0), EqualTo(array_index,0)" in text
    assert "In(field_id," in text


def test_score_scan_reads_only_needed_columns(spark, sf001):
    text = _formatted(scoring.prevalence(spark, sf001))
    schemas = [l for l in text.splitlines() if l.startswith("ReadSchema")]
    assert schemas and all("outcome" in l and "eid" in l for l in schemas)


def test_cells_are_shuffled_once_and_gaps_found_in_place(spark, sf001):
    ctx = cohort.FieldContext(spark, sf001)
    people = fl.by_participant(fl.baseline_table(ctx.t.field_values, ctx.metadata, ctx.lookup))
    dense = fl.dense_cells(people, [9189, 9034])
    assert _formatted(dense).count("hashpartitioning(") == 1


def test_gaps_become_null_cells(spark):
    cells = spark.createDataFrame([(1, 7, "a"), (1, 8, "b"), (2, 8, "c"), (2, 9, "d"), (None, 7, "e")], "eid long, field_id int, value string")
    found = fl.dense_cells(fl.by_participant(cells), [7, 8]).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(1, 7, "a"), (1, 8, "b"), (2, 7, None), (2, 8, "c"), (None, 7, None), (None, 8, None)], key=str)


@pytest.mark.parametrize("job", [features.one_hot, features.ordinal_encode])
def test_encoders_read_the_delivery_once(spark, sf001, job):
    assert "field_values.parquet" not in _formatted(job(spark, sf001))


def test_cleaned_cells_are_stored_by_column(spark, sf001):
    text = _formatted(cohort.clean_field_table(spark, sf001).select("eid", "num_value"))
    schemas = [l for l in text.splitlines() if l.startswith("ReadSchema")]
    assert schemas and all("num_value" in l and "text_value" not in l for l in schemas)
