"""Learners against plain NumPy versions that try every split or count every value."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import Vectors
from cohortlens.operators import ensembles as en
from cohortlens.operators import learners as ln
from cohortlens.operators.sampling import undersample


def _rows(spark, x, y):
    return spark.createDataFrame([(i, int(c), Vectors.dense(v)) for i, (v, c) in enumerate(zip(x.tolist(), y))], ["eid", "label", "features"]).repartition(3)


def _noisy(seed=4, n=160):
    rng = np.random.default_rng(seed)
    x = np.column_stack([rng.normal(size=n).round(2), rng.integers(0, 3, n), np.ones(n), rng.normal(size=n)])
    return x, (x[:, 0] + 0.5 * x[:, 1] + rng.normal(scale=0.6, size=n) > 0.8).astype(int)


def _boosted(x, y, rounds, rate):
    """Every middle between two values is tried as a split, with explicit weights."""
    w, out = np.full(len(y), 1 / len(y)), []
    for _ in range(rounds):
        best = None
        for f in range(x.shape[1]):
            levels = np.unique(x[:, f])
            for cut in (levels[1:] + levels[:-1]) / 2:
                left = x[:, f] <= cut
                sides = [[w[s & (y == c)].sum() for c in (0, 1)] for s in (left, ~left)]
                impurity = sum(2 * a * b / (a + b) for a, b in sides)
                if best is None or impurity < best[0] - 1e-12:
                    best = impurity, f, cut, [int(b > a) for a, b in sides]
        _, f, cut, (low, high) = best
        missed = np.where(x[:, f] <= cut, low, high) != y
        alpha = rate * np.log((1 - w[missed].sum()) / w[missed].sum())
        out.append((f, cut, low, high, alpha))
        w = w * np.exp(alpha * missed)
        w /= w.sum()
    return out


def test_bernoulli_bayes_equals_counting(spark):
    x, y = _noisy(5, 60)
    matrix = spark.createDataFrame([(i, f, float(v)) for i, row in enumerate(x) for f, v in enumerate(row)], "eid long, position int, value double")
    labels = spark.createDataFrame([(i, int(c)) for i, c in enumerate(y)], "eid long, label int")
    got = {r.eid: r.score for r in ln.bernoulli_nb_score(matrix, *ln.bernoulli_nb_fit(matrix, labels)).collect()}
    yes, logs = x > 0, []
    for c in (0, 1):
        p = (yes[y == c].sum(0) + 1) / ((y == c).sum() + 2)
        logs.append(np.log((y == c).mean()) + np.where(yes, np.log(p), np.log(1 - p)).sum(1))
    np.testing.assert_allclose([got[i] for i in range(len(y))], 1 / (1 + np.exp(logs[0] - logs[1])))


def test_cells_with_labels_are_scored_without_sorting_them(spark):
    x, y = _noisy(9, 60)
    labels = spark.createDataFrame([(i, int(c)) for i, c in enumerate(y)], "eid long, label int")
    cells = spark.createDataFrame([(i, int(y[i]), f, float(v)) for i, row in enumerate(x) for f, v in enumerate(row)], "eid long, label int, position int, value double")
    found = ln.gaussian_nb_score(cells, *ln.gaussian_nb_fit(cells, labels))
    apart = ln.gaussian_nb_score(cells.drop("label"), *ln.gaussian_nb_fit(cells.drop("label"), labels))
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    assert {r.eid: r.score for r in found.collect()} == pytest.approx({r.eid: r.score for r in apart.collect()})


def test_balanced_samples_are_drawn_without_moving_features(spark, monkeypatch):
    x, y = _noisy(8, 120)
    rows, moved, ranked = _rows(spark, x, (y & (np.arange(120) % 3 == 0)).astype(int)), [], en.hash_rank
    monkeypatch.setattr(en, "hash_rank", lambda df, *args, **kw: moved.append(df.columns) or ranked(df, *args, **kw))
    fitted = []
    fit = en.RandomForestClassifier.fit
    monkeypatch.setattr(en.RandomForestClassifier, "fit", lambda self, df: fitted.append({r.eid for r in df.collect()}) or fit(self, df))
    en.balanced_forest(rows, 2, parallelism=1)
    assert moved == [["eid"], ["eid"]]
    assert fitted == [{r.eid for r in undersample(rows, 1.0, f"balanced_forest_{i}")[0].collect()} for i in range(2)]


@pytest.mark.parametrize("fit", [en.calibrated_svm, lambda rows: en.balanced_forest(rows, 8)], ids=["calibrated_svm", "balanced_forest"])
def test_scores_are_probabilities_that_rank_new_rows(spark, fit):
    x, y = _noisy(6, 200)
    score = fit(_rows(spark, x, y))
    x, y = _noisy(7, 200)
    got = {r.eid: r.score for r in score(_rows(spark, x, y)).select("eid", "score").collect()}
    scores = np.array([got[i] for i in range(len(y))])
    assert scores.min() >= 0 and scores.max() <= 1
    assert (scores[y == 1][:, None] > scores[y == 0]).mean() > 0.75
