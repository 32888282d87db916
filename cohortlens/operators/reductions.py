"""Fairness-constrained training by reduction to weighted classification.

Rows carry ``label``, ``features`` and ``grp`` (a combination of protected
flags).  With ``e = 1`` for true-positive-rate parity and ``e = 0`` for
false-positive-rate parity, the violation of group ``a`` is the mean decision
among its rows with ``y = e`` minus that among all rows with ``y = e``.

Given multipliers ``lambda_a``, predicting 1 for a row costs
``(1 - 2y) + [y = e] * (lambda_a / P(a, y=e) - sum(lambda) / P(y=e))`` more than
predicting 0; the best response is a logistic fit on label ``cost < 0`` with
weight ``|cost|``.  Only the multipliers (one per group) live on the driver;
every fit and every violation count is a distributed job.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def _group_shares(rows: DataFrame, e: int) -> tuple[dict, float, int]:
    n = rows.count()
    stats = rows.where(F.col("label") == e).groupBy("grp").agg(F.count(F.lit(1)).alias("c")).collect()
    p_ae = {r.grp: r.c / n for r in stats}
    return p_ae, sum(p_ae.values()), n


def _best_response(rows: DataFrame, lam: dict, p_ae: dict, p_e: float, e: int, max_iter: int = 30,
                   C: float = 1.0):
    total = sum(lam.values())
    term = F.create_map(*[x for a, v in lam.items() for x in (F.lit(a), F.lit(v / p_ae[a] - total / p_e))])
    cost = (1 - 2 * F.col("label")).cast("double") + F.when(F.col("label") == e, F.coalesce(term[F.col("grp")], F.lit(0.0))).otherwise(0.0)
    data = rows.withColumn("_cost", cost).select("features", (F.col("_cost") < 0).cast("double").alias("y"),
                                                 F.abs("_cost").alias("w"))
    total_w, low, high = data.where(F.col("w") > 0).agg(F.sum("w"), F.min("y"), F.max("y")).first()
    if low == high:
        return ("const", float(high or 0.0))
    lr = LogisticRegression(featuresCol="features", labelCol="y", weightCol="w", regParam=1.0 / (C * total_w),
                            standardization=False, maxIter=max_iter)
    return ("lr", lr.fit(data))


def decisions(model, rows: DataFrame, col: str) -> DataFrame:
    """Adds a 0/1 decision column of one best response."""
    kind, m = model
    if kind == "const":
        return rows.withColumn(col, F.lit(m))
    return m.transform(rows).withColumn(col, F.col("prediction")).drop("rawPrediction", "probability", "prediction")


def mean_vote(models: list, rows: DataFrame, col: str) -> DataFrame:
    """Adds the share of best responses that decide 1."""
    size = max((len(m.coefficients) for kind, m in models if kind != "const"), default=0)
    weights = np.array([np.zeros(size) if kind == "const" else m.coefficients.toArray() for kind, m in models]).reshape(len(models), size)
    shifts = np.array([m - 0.5 if kind == "const" else m.intercept for kind, m in models])

    @F.pandas_udf("double")
    def vote(features: pd.Series) -> pd.Series:
        x = np.stack(features.to_numpy())[:, :size]
        return pd.Series((x @ weights.T + shifts > 0).mean(1))
    return rows.withColumn(col, vote(vector_to_array("features")))


def outcome(rows: DataFrame, col: str, e: int) -> tuple[float, dict]:
    """The error rate of a 0/1 decision column, and per group its violation: the mean decision
    among its ``y = e`` rows minus the mean among all ``y = e`` rows."""
    cells = rows.groupBy("grp", "label").agg(F.sum(col).alias("chosen"), F.count(F.lit(1)).alias("n")).collect()
    n = sum(r.n for r in cells)
    wrong = sum(r.n - r.chosen if r.label == 1 else r.chosen for r in cells)
    own = [r for r in cells if r.label == e]
    overall = sum(r.chosen for r in own) / max(sum(r.n for r in own), 1)
    return wrong / max(n, 1), {r.grp: r.chosen / r.n - overall for r in own}


def exponentiated_gradient(rows: DataFrame, constraint: str = "fpr", eps: float = 0.01,
                           max_rounds: int = 50, tol: float | None = None):
    """Mixture of best responses from exponentiated-gradient play on the multipliers.

    Returns ``(models, history)``; the mixture's decision for a row is a hash
    draw against the mean vote of ``models``.

    Every round's best response gives a lower bound on what any mixture can reach, the
    mixture itself an upper one; play ends when this duality gap is at most ``tol``
    (``eps`` by default).  The mixture's error exceeds that of the best one
    without violations above ``eps`` by the gap at most.
    """
    e = 1 if constraint == "tpr" else 0
    rows = materialize(rows.select("eid", "features", "label", "grp"))
    p_ae, p_e, _ = _group_shares(rows, e)
    groups = sorted(p_ae)
    B = 1.0 / eps
    eta = 2.0 / B
    theta_p = np.zeros(len(groups))
    theta_m = np.zeros(len(groups))
    models, history = [], []
    mean_gamma, mean_error, lower = np.zeros(len(groups)), 0.0, 0.0
    for t in range(max_rounds):
        ex = np.exp(np.concatenate([theta_p, theta_m]))
        lam_all = B * ex / (1.0 + ex.sum())
        lam = {g: float(lam_all[i] - lam_all[len(groups) + i]) for i, g in enumerate(groups)}
        model = _best_response(rows, lam, p_ae, p_e, e)
        scored = decisions(model, rows, "_h")
        error, gam = outcome(scored, "_h", e)
        gamma = np.array([gam.get(g, 0.0) for g in groups])
        models.append(model)
        mean_gamma = mean_gamma + (gamma - mean_gamma) / (t + 1)
        mean_error += (error - mean_error) / (t + 1)
        value = error + sum(lam[g] * v for g, v in zip(groups, gamma)) - eps * float(lam_all.sum())
        lower += (value - lower) / (t + 1)
        theta_p += eta * (gamma - eps)
        theta_m += eta * (-gamma - eps)
        worst = float(np.abs(mean_gamma).max()) if len(groups) else 0.0
        gap = mean_error + B * max(0.0, worst - eps) - lower
        history.append({"round": t, "error": mean_error, "max_violation": worst, "duality_gap": gap})
        if gap <= (tol if tol is not None else eps):
            break
    return models, history


def grid_reduction(rows: DataFrame, constraint: str = "fpr", points: int = 10, bound: float = 2.0):
    """One best response per multiplier vector on a fixed grid; keeps the lowest
    ``0.5 * error + 0.5 * max |violation|`` on the fitting rows.

    Grid: zero, then ``+-bound/2`` and ``+-bound`` on the largest groups, in
    turn, until ``points`` vectors (each with L1 norm at most ``bound``).
    """
    e = 1 if constraint == "tpr" else 0
    rows = materialize(rows.select("eid", "features", "label", "grp"))
    p_ae, p_e, n = _group_shares(rows, e)
    groups = sorted(p_ae, key=lambda g: (-p_ae[g], g))
    grid = [{}]
    for g in groups:
        for v in (bound / 2, -bound / 2, bound, -bound):
            if len(grid) < points:
                grid.append({g: v})
    results = []
    for lam in grid:
        full = {g: lam.get(g, 0.0) for g in p_ae}
        model = _best_response(rows, full, p_ae, p_e, e)
        scored = decisions(model, rows, "_h")
        err, gam = outcome(scored, "_h", e)
        worst = max((abs(v) for v in gam.values()), default=0.0)
        results.append({"lambda": lam, "error": err, "max_violation": worst, "objective": 0.5 * err + 0.5 * worst,
                        "model": model})
    best = min(range(len(results)), key=lambda i: (results[i]["objective"], i))
    return results[best]["model"], results
