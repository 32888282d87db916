"""Hand-built cases with known answers, including odd rows (ties, nulls, empty groups)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortlens.functions.text import match_key
from cohortlens.operators import curves, features as ft, fields as fl, labels as lb, metrics, postprocess
from cohortlens.operators import sampling as sm
from cohortlens.operators.thresholds import tune_threshold

TWELVE = [(1, 1, 1, .905), (2, 1, 1, .805), (3, 1, 1, .605), (4, 1, 0, .705), (5, 1, 0, .405), (6, 1, 0, .105),
          (7, 0, 1, .555), (8, 0, 1, .305), (9, 0, 0, .605), (10, 0, 0, .355), (11, 0, 0, .205), (12, 0, 0, .055)]


@pytest.fixture(scope="module")
def twelve(spark):
    return spark.createDataFrame(TWELVE, "eid long, pa_x int, label int, score double").withColumn("model", F.lit("m"))


def test_confusion_and_scores(twelve):
    conf = metrics.with_scores(metrics.confusion_at(twelve, ["model"], 0.5)).first()
    assert (conf.tp, conf.fp, conf.fn, conf.tn) == (4, 2, 1, 5)
    assert conf.f1 == pytest.approx(8 / 11)
    assert conf.mcc == pytest.approx(0.507093, abs=1e-6)


def test_auc_and_average_precision(twelve):
    assert curves.auc(twelve, ["model"]).first().auc == pytest.approx(0.785714, abs=1e-6)
    by_group = {r.pa_x: r.auc for r in curves.auc(twelve, ["model", "pa_x"]).collect()}
    assert by_group[1] == pytest.approx(0.888889, abs=1e-6)
    assert by_group[0] == pytest.approx(0.625)
    assert curves.average_precision(twelve, ["model"]).first().average_precision == pytest.approx(0.764444, abs=1e-6)


def test_f1_threshold_is_lowest_of_tied_run(twelve):
    assert tune_threshold(twelve, ["model"]).first().i == 41


def test_group_thresholds(spark, twelve):
    target = spark.createDataFrame([("m", 2 / 7)], "model string, target_fpr double")
    fitted = {r.grp: r.threshold for r in postprocess.group_thresholds_fit(twelve, ["x"], target).collect()}
    assert fitted[1] == pytest.approx(705 / 999)
    assert fitted[0] == pytest.approx(355 / 999)


def test_group_without_negatives_falls_back(spark):
    rows = spark.createDataFrame([(1, 1, 1, 0.9), (2, 1, 1, 0.2), (3, 0, 0, 0.4), (4, 0, 1, 0.7)],
                                 "eid long, pa_x int, label int, score double").withColumn("model", F.lit("m"))
    target = spark.createDataFrame([("m", 0.0)], "model string, target_fpr double")
    fitted = {r.grp: r.threshold for r in postprocess.group_thresholds_fit(rows, ["x"], target).collect()}
    assert fitted[1] == 0.5


def test_missing_group_threshold_fails(spark, twelve):
    only_one = spark.createDataFrame([("m", "x", 1, 0.5)], "model string, attribute string, grp int, threshold double")
    with pytest.raises(Exception):
        postprocess.group_thresholds_apply(twelve, ["x"], only_one).collect()


def test_reject_option_changes_only_band(twelve):
    thr = twelve.select("model").distinct().withColumn("threshold", F.lit(0.5))
    got = {r.eid: r.decision for r in postprocess.reject_option(twelve, ["x"], thr, 0.15).collect()}
    plain = {e: int(s > 0.5) for e, _, _, s in TWELVE}
    changed = {e for e in plain if plain[e] != got[e]}
    assert changed == {3, 10} and got[3] == 0 and got[10] == 1


def test_incident_label_edge_cases(spark):
    # Made-up diagnosis records for the test.
    codes = spark.createDataFrame([(1, 0, "I10"), (2, 0, "I109"), (3, 0, "I10"), (4, 0, "E11"), (6, 0, "I10"),
                                   (7, 0, "I10"), (7, 1, "I109"), (8, 0, "I10"), (8, 0, "I10"), (9, 0, None)],
                                  "eid long, array_index int, code string")
    dates = spark.createDataFrame([(1, 0, "2012-01-01"), (2, 0, "2005-01-01"), (3, 0, "2008-06-01"), (4, 0, "2001-01-01"),
                                   (6, 0, "+"), (7, 0, "2012-01-01"), (7, 1, "2003-01-01"), (8, 0, "2001-01-01")],
                                  "eid long, array_index int, event_date string")
    base = spark.createDataFrame([(e, dt.date(2008, 6, 1), 1) for e in (1, 2, 3, 4, 5, 6, 7, 7, 9)],
                                 "eid long, assessment_date date, centre_id int")
    subjects = spark.createDataFrame([(e,) for e in range(1, 10)], "eid long")
    by_slot = {r.eid: r.label for r in lb.incident_labels(subjects, codes, dates, base, ["I10"], "slot").collect()}
    by_date = {r.eid: r.label for r in lb.incident_labels(subjects, codes, dates, base, ["I10"], "date").collect()}
    assert by_slot == {1: 1, 4: 0, 5: 0, 6: 1, 7: 1, 8: 1, 9: 0}
    assert 7 not in by_date and by_date[1] == 1
    with pytest.raises(ValueError):
        lb.incident_labels(subjects, codes, dates, base, ["I10", ""], "slot")


def test_target_matching_nobody_gives_no_rows(spark):
    codes = spark.createDataFrame([(1, 0, "I10")], "eid long, array_index int, code string")
    dates = spark.createDataFrame([(1, 0, "2012-01-01")], "eid long, array_index int, event_date string")
    base = spark.createDataFrame([(1, dt.date(2008, 6, 1), 1)], "eid long, assessment_date date, centre_id int")
    out = lb.incident_labels(codes.select("eid"), codes, dates, base, ["I10", "Z99"], "slot")
    assert {r.target for r in out.collect()} == {"I10"}


def test_token_repair(spark):
    cells = spark.createDataFrame([(1, 9438, "3"), (2, 9438, "Less than one"), (3, 9438, "Do not know"), (4, 9438, None)],
                                  "eid long, field_id int, value string")
    people = spark.createDataFrame([(e,) for e in (1, 2, 3, 4, 5)], "eid long")
    rep = {9438: {"Less than one": "0", "Do not know": "-1", "Prefer not to answer": "-1"}}
    got = {r.eid: r.value for r in fl.repair_tokens(cells, people, rep).collect()}
    assert got == {1: "3", 2: "0", 3: "-1", 4: "-1", 5: "-1"}


def test_decoding_compares_integers_as_numbers(spark):
    cells = spark.createDataFrame([(1, 31, "1.0"), (2, 31, "0"), (3, 31, "7"), (4, 31, None)], "eid long, field_id int, value string")
    meta = spark.createDataFrame([(31, "Sex", "Categorical single", 9, "dictionary")],
                                 "field_id int, title string, value_type string, coding int, source string")
    lookup = spark.createDataFrame([(31, "0", "Female"), (31, "1", "Male")], "field_id int, value string, meaning string") \
        .select("field_id", match_key(F.col("value")).alias("key"), "meaning")
    got = {r.eid: r.value for r in fl.decode_cells(cells, meta, lookup).collect()}
    assert got == {1: "Male", 2: "Female", 3: "7", 4: None}


def test_each_text_is_parsed_once(spark):
    rows = [(1, 1, "1.5", "Continuous"), (2, 1, "1e999", "Continuous"), (3, 2, "-2.7", "Integer"), (4, 2, None, "Integer"),
            (5, 3, "2010-02-03", "Date"), (6, 3, "2010", "Date"), (7, 4, "12", "Text")]
    typed = fl.typed_cells(spark.createDataFrame(rows, "eid long, field_id int, value string, value_type string"))
    day = dt.date(2010, 2, 3)
    assert {r.eid: (r.num_value, r.text_value, r.date_value, r.cast_failed) for r in typed.collect()} == {
        1: (1.5, None, None, False), 2: (None, None, None, True), 3: (-2.0, None, None, False), 4: (None, None, None, False),
        5: (None, "2010-02-03", day, False), 6: (None, "2010", None, True), 7: (None, "12", None, False)}
    plan = typed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("try_cast(") == 1 and plan.count("RLIKE(") == 2


def test_mode_median_scale_and_one_hot(spark):
    cat = spark.createDataFrame([(1, 1, "b"), (2, 1, "a"), (3, 1, "b"), (4, 1, "a"), (5, 1, None)], "eid long, field_id int, value string")
    assert ft.modes(cat).first()["mode"] == "a"
    sen = spark.createDataFrame([(i, 1, float(v)) for i, v in enumerate([1, 2, 4, 9])], "eid long, field_id int, value double")
    assert ft.medians(sen).first().median == pytest.approx(3.0)
    fit = spark.createDataFrame([(1, 1, 10.0), (2, 1, 20.0)], "eid long, field_id int, value double")
    new = spark.createDataFrame([(3, 1, 25.0)], "eid long, field_id int, value double")
    assert ft.minmax_apply(new, ft.min_max(fit)).first().value == pytest.approx(1.5)
    lv = ft.one_hot_levels(spark.createDataFrame([(1, 1, "a"), (2, 1, "b"), (3, 1, "c")], "eid long, field_id int, value string"))
    z = ft.one_hot_apply(spark.createDataFrame([(9, 1, "z")], "eid long, field_id int, value string"), lv).collect()
    assert len(z) == 3 and all(r.indicator == 0 for r in z)
    two = ft.one_hot_levels(spark.createDataFrame([(1, 1, "x"), (2, 1, "y")], "eid long, field_id int, value string")).collect()
    assert [r.level for r in two] == ["y"]


def _rows(spark, neg, pos):
    return spark.createDataFrame([(i, 0) for i in range(neg)] + [(neg + i, 1) for i in range(pos)], "eid long, label int")


def test_split_sizes_and_completeness(spark):
    rows = _rows(spark, 96, 24)
    split = sm.stratified_split(rows)
    counts = {(r.split, r.label): r.c for r in split.groupBy("split", "label").agg(F.count("*").alias("c")).collect()}
    assert counts == {("train", 0): 72, ("train", 1): 18, ("validation", 0): 8, ("validation", 1): 2,
                      ("test", 0): 16, ("test", 1): 4}
    again = sm.stratified_split(rows.repartition(7))
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, again.collect()))


def test_resampling_counts(spark):
    rows = _rows(spark, 90, 10)
    under, _ = sm.undersample(rows, 1.0)
    assert sorted(sm.class_counts(under).items()) == [(0, 10), (1, 10)]
    over = sm.oversample(spark, rows)
    assert sorted(sm.class_counts(over).items()) == [(0, 90), (1, 90)]
    kept, counts = sm.undersample(rows, 2.0)
    both = sm.oversample(spark, kept, counts)
    assert sorted(sm.class_counts(both).items()) == [(0, 20), (1, 20)]


def test_exact_quantile_matches_numpy(spark):
    import numpy as np
    vals = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0, 5.0, 3.0, None]
    df = spark.createDataFrame([(1, v) for v in vals], "g int, value double")
    clean = [v for v in vals if v is not None]
    for q in (0.0, 0.25, 0.5, 0.8, 1.0):
        got = metrics.exact_quantile(df, ["g"], "value", q).first().quantile
        assert got == pytest.approx(float(np.quantile(clean, q)))
