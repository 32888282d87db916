"""Fairness reductions on a case whose best solution can be found by trying all."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.ml.linalg import Vectors

from cohortlens.operators import reductions as rd

# Made-up counts per group: rows with label 0 and with label 1.  The features name the group.
GROUPS = {0: (30, 50), 1: (50, 30), 2: (40, 20)}


def _rows(spark):
    rows = [(g, label) for g, counts in GROUPS.items() for label, n in enumerate(counts) for _ in range(n)]
    return spark.createDataFrame([(i, Vectors.dense([float(g == k) for k in GROUPS]), label, g) for i, (g, label) in enumerate(rows)],
                                 ["eid", "features", "label", "grp"])


def _error(shares):
    return sum(p * GROUPS[g][0] + (1 - p) * GROUPS[g][1] for g, p in shares.items()) / sum(map(sum, GROUPS.values()))


def _violation(shares):
    negatives = {g: n for g, (n, _) in GROUPS.items()}
    overall = sum(shares[g] * n for g, n in negatives.items()) / sum(negatives.values())
    return max(abs(p - overall) for p in shares.values())


def test_the_gap_bounds_the_distance_to_the_best_mixture(spark):
    models, history = rd.exponentiated_gradient(_rows(spark), "fpr", eps=0.1, max_rounds=12, tol=0.02)
    last = history[-1]
    grid = np.linspace(0, 1, 41)
    best = min(_error(s) for s in (dict(zip(GROUPS, p)) for p in itertools.product(grid, repeat=3)) if _violation(s) <= 0.1 + 1e-9)
    assert len(models) == len(history) and last["duality_gap"] > -1e-9
    assert last["error"] <= best + last["duality_gap"] + 1e-9
    assert last["duality_gap"] < history[0]["duality_gap"]
    votes = {r.grp: r.vote for r in rd.mean_vote(models, _rows(spark), "vote").select("grp", "vote").distinct().collect()}
    assert abs(_error(votes) - last["error"]) < 1e-9


def test_error_and_violations_of_decisions(spark):
    error, gaps = rd.outcome(_rows(spark).selectExpr("*", "cast(grp = 0 as double) as h"), "h", 0)
    assert error == _error({0: 1, 1: 0, 2: 0})
    assert max(map(abs, gaps.values())) == _violation({0: 1, 1: 0, 2: 0}) and set(gaps) == set(GROUPS)


def test_the_grid_keeps_the_lowest_objective(spark):
    _, results = rd.grid_reduction(_rows(spark), "tpr", points=4)
    assert len(results) == 4 and results[0]["lambda"] == {} and all(r["objective"] == 0.5 * r["error"] + 0.5 * r["max_violation"] for r in results)
    assert results[0]["error"] == _error({0: 1, 1: 0, 2: 0})
