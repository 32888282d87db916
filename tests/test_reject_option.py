"""The reject-option search against trying every candidate on every row."""

from __future__ import annotations

import numpy as np
import pytest

from cohortlens.operators.cumulative import hash_rank
from cohortlens.operators.postprocess import reject_option_candidates, reject_option_search


def _decide(score, flag, t, m):
    return 1 - flag if abs(score - t) < m else int(score > t)


def _gap_and_accuracy(rows, t, m, kind):
    rates, counts = {}, np.zeros((2, 2))
    for r in rows:
        d = _decide(r.score, r.pa_sex, t, m)
        rates.setdefault((r.pa_sex, r.label), []).append(d)
        counts[r.label, d] += 1
    tpr, fpr = (abs(np.mean(rates[0, label]) - np.mean(rates[1, label])) for label in (1, 0))
    accuracy = (counts[1, 1] / counts[1].sum() + counts[0, 0] / counts[0].sum()) / 2
    return (tpr if kind == "opportunity" else (tpr + fpr) / 2), accuracy


@pytest.mark.parametrize("kind", ["opportunity", "odds"])
def test_search_equals_trying_every_candidate(spark, kind):
    # Made-up scores, many of them on the edges of a band.
    rng = np.random.default_rng(3)
    rows = [(i, "m", int(rng.random() < 0.4), float(np.round(rng.random(), int(rng.integers(1, 5)))), int(rng.random() < 0.5)) for i in range(400)]
    scored = spark.createDataFrame(rows, "eid long, model string, label int, score double, pa_sex int")
    got = reject_option_search(scored, ["sex"], {"sex": kind}, steps=10).first()
    folds = {}
    for r in hash_rank(scored, ["model", "label"], "fold").collect():
        folds.setdefault((r["rank"] - 1) % 5, []).append(r)
    tried = {}
    for t, m in reject_option_candidates(10):
        gaps, accuracies = zip(*(_gap_and_accuracy(f, t, m, kind) for f in folds.values()))
        tried[t, m] = np.mean(gaps), np.mean(accuracies)
    best = min(gap for gap, _ in tried.values())
    assert got.mean_gap == pytest.approx(best, abs=1e-12)
    assert (got.mean_gap, got.mean_balanced_accuracy) == pytest.approx(tried[got.threshold, got.margin], abs=1e-12)
