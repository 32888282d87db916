"""Protected attributes, joint groups, thresholds and the stored model, against SQL and small computations."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortlens.operators import preprocessing as pp
from cohortlens.operators.fields import typed_wide_table
from cohortlens.plans import cohort, scoring, trained
from cohortlens.sources import exports


def test_optimal_threshold_matches_a_loop_over_the_grid(spark, sf001):
    held = scoring.assign_splits(scoring.scored_rows(spark, sf001), ["model", "label"]).where("split = 'validation'").toPandas()
    got = {(r.model, r.measure): r for r in scoring.optimal_threshold(spark, sf001).collect()}
    assert len(got) == 7 * held.model.nunique()
    for model, g in held.groupby("model"):
        sick = (g.label == 1).to_numpy()
        f2, recall = [], []
        for i in range(100):
            chosen = (g.score >= i / 100).to_numpy()
            tp, fn, fp = (chosen & sick).sum(), (~chosen & sick).sum(), (chosen & ~sick).sum()
            f2.append(5 * tp / (5 * tp + 4 * fn + fp))
            recall.append(tp / (tp + fn))
        for measure, values in (("f2", f2), ("recall", recall)):
            assert got[model, measure].best_value == pytest.approx(max(values))
            assert got[model, measure].threshold == int(np.argmax(values)) / 100


def test_fitted_columns_apply_to_new_rows(spark):
    schema = "eid long, field_id int, role int, text string, num double"
    fit = spark.createDataFrame([(1, 5, 0, "a", None), (2, 5, 0, "b", None), (3, 5, 0, "b", None), (4, 5, 0, "c", None),
                                 (1, 7, 1, None, 0.0), (2, 7, 1, None, 10.0), (3, 7, 1, None, 4.0)], schema)
    new = spark.createDataFrame([(8, 5, 0, "unseen", None), (8, 7, 1, None, 20.0),
                                 (9, 5, 0, None, None), (9, 7, 1, None, None)], schema)
    linear, tree = (pp.feature_vectors(pp.encoded_cells(new, pp.fit_columns(fit, r))) for r in ("linear", "tree"))
    assert {r.eid: list(r.features) for r in linear.collect()} == {8: [0, 0, 0, 2.0], 9: [0, 1, 0, 0.4]}
    assert {r.eid: list(r.features) for r in tree.collect()} == {8: [1, 20.0], 9: [1, 4.0]}


def test_scores_come_from_the_stored_copy(spark, sf001):
    folder = os.path.join(tempfile.mkdtemp(prefix="model-"), "fitted")
    scored = trained.score_new_participants(spark, sf001, folder).toPandas().set_index("eid")
    assert set(scored.split.dropna()) == {"validation", "test"}
    some = scored.index[:5].tolist()
    cells = trained.model_cells(spark, sf001).where(F.col("eid").isin(some))
    alone = trained.score_with_stored(cells, folder).toPandas().set_index("eid").score
    pd.testing.assert_series_equal(alone.sort_index(), scored.score.loc[some].sort_index())


def test_weights_touch_only_the_false_positive_gap(spark):
    rows = [(1, 0, 0.9, 1), (2, 0, 0.1, 1), (3, 0, 0.9, 0), (4, 0, 0.1, 0), (5, 1, 0.9, 1), (6, 1, 0.9, 0)]
    test = spark.createDataFrame(rows, "eid long, label int, score double, pa_sex int")
    weights = spark.createDataFrame([(1, 3.0)], "eid long, weight double")
    plain = trained.fairness_of_decisions(test, 0.5, ["sex"]).first()
    heavy = trained.fairness_of_decisions(test, 0.5, ["sex"], weights).first()
    assert plain.fpr_gap == 0.0 and heavy.fpr_gap == pytest.approx(0.5 - 0.75)
    assert (plain.odds_error, plain.opportunity_gap, plain.positives) == (heavy.odds_error, heavy.opportunity_gap, 2)


def test_completeness_is_judged_before_repair(spark, sf001):
    parts = cohort.clean_parts(spark, sf001)
    built = cohort.build_field_table(spark, sf001).toPandas()
    share = built.groupby("field_id").eid.nunique() / built.eid.nunique()
    assert parts["kept_fields"] == sorted(share[share >= 0.9].index)


def test_wide_table_keeps_declared_types(spark):
    long = spark.createDataFrame([(1, 5, 2.0, None), (1, 6, 1.5, None), (1, 7, None, "x")],
                                 "eid long, field_id int, num_value double, text_value string").withColumn("date_value", F.lit(None).cast("date"))
    wide = typed_wide_table(long, {5: "Integer", 6: "Continuous", 7: "Categorical single"})
    assert dict(wide.dtypes) == {"eid": "bigint", "F5": "bigint", "F6": "double", "F7": "string"}
    assert tuple(wide.first()) == (1, 2, 1.5, "x")


def test_malformed_export_lines_are_skipped(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="export-"), "f.31")
    with open(path, "w") as fh:  # made-up export with one damaged line
        fh.write("f.eid\tf.31.0.0\n1\t5\n2\t6\t7\n3\t8\n")
    assert sorted((r.eid, r.value) for r in exports.read_field_file(spark, path).collect()) == [(1, "5"), (3, "8")]
