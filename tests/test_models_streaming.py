"""Learners against small independent NumPy solutions; streaming ingest against one batch pass."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from cohortlens.functions.text import parse_number
from cohortlens.operators import learners as ln
from cohortlens.operators.ensembles import class_moments
from cohortlens.plans.scoring import split_report
from cohortlens.plans.streaming import ingest_field_cells_stream
from cohortlens.streaming.cells import cell_aggregates, current_cells, start_ingest


def _made_up_rows(n=240, d=3, seed=7):
    # Made-up features and labels for the test.
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, d))
    if d > 2:
        x[:, 2] = 1.5  # a constant feature
    logits = 0.8 * x[:, 0] - 1.2 * x[:, 1] - 1.0
    y = (rng.uniform(size=n) < 1 / (1 + np.exp(-logits))).astype(int)
    return x, y


def _newton(x, y, C):
    n, d = x.shape
    w = np.where(y == 1, n / (2 * y.sum()), n / (2 * (n - y.sum())))
    xa = np.hstack([x, np.ones((n, 1))])
    beta = np.zeros(d + 1)
    pen = np.eye(d + 1) / C
    pen[-1, -1] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-(xa @ beta)))
        grad = xa.T @ (w * (p - y)) + pen @ beta
        hess = xa.T @ (xa * (w * p * (1 - p))[:, None]) + pen + 1e-12 * np.eye(d + 1)
        beta -= np.linalg.solve(hess, grad)
    return beta


def test_logistic_reaches_the_unique_optimum(spark):
    x, y = _made_up_rows()
    rows = spark.createDataFrame([(i, Vectors.dense(x[i].tolist()), int(y[i])) for i in range(len(y))],
                                 ["eid", "features", "label"])
    model = ln.fit_logistic(rows, C=1.0)
    expected = _newton(x, y, 1.0)
    got = np.append(model.coefficients.toArray(), model.intercept)
    assert abs(got[2]) < 1e-6
    np.testing.assert_allclose(np.delete(got, 2), np.delete(expected, 2), atol=1e-4)


def test_gaussian_naive_bayes_matches_numpy(spark):
    x, y = _made_up_rows(d=2, seed=3)
    x[:, 1] = np.random.default_rng(1).normal(size=len(y))
    pdf = pd.DataFrame([(i, j, float(x[i, j])) for i in range(len(y)) for j in range(2)], columns=["eid", "position", "value"])
    matrix = spark.createDataFrame(pdf)
    labels = spark.createDataFrame(pd.DataFrame({"eid": range(len(y)), "label": y}))
    priors, stats = ln.gaussian_nb_fit(matrix, labels)
    got = {r.eid: r.score for r in ln.gaussian_nb_score(matrix, priors, stats).collect()}
    eps = 1e-9 * x.var(axis=0).max()
    ll = []
    for c in (0, 1):
        xc = x[y == c]
        mu, var = xc.mean(axis=0), xc.var(axis=0) + eps
        ll.append(np.log(len(xc) / len(y)) - 0.5 * np.log(2 * np.pi * var).sum() - ((x - mu) ** 2 / (2 * var)).sum(axis=1))
    expected = 1 / (1 + np.exp(ll[0] - ll[1]))
    np.testing.assert_allclose([got[i] for i in range(len(y))], expected, rtol=1e-9, atol=1e-12)


def test_stream_resumes_and_matches_batch(spark, sf001):
    fv = pd.read_parquet(os.path.join(sf001, "field_values.parquet")).sort_values("delivered_at")
    src = tempfile.mkdtemp(prefix="deliveries-")
    work = tempfile.mkdtemp(prefix="ingest-")
    parts = [fv.iloc[i::1][k * len(fv) // 4:(k + 1) * len(fv) // 4] for i, k in ((0, 0), (0, 1), (0, 2), (0, 3))]
    for k in (0, 1):
        parts[k].to_parquet(os.path.join(src, f"part-{k}.parquet"), index=False)
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "checkpoint")
    start_ingest(spark, src, table, ckpt, max_files_per_trigger=1).awaitTermination()
    for k in (2, 3):
        parts[k].to_parquet(os.path.join(src, f"part-{k}.parquet"), index=False)
    start_ingest(spark, src, table, ckpt, max_files_per_trigger=1).awaitTermination()
    got = current_cells(spark, table)
    expected = cell_aggregates(spark.read.parquet(os.path.join(sf001, "field_values.parquet")))
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    total = got.agg(F.sum("line_count")).first()[0]
    assert total == len(fv)


def test_stream_reads_a_table_of_part_files(spark, sf001):
    base = tempfile.mkdtemp(prefix="deliveries-")
    lines = spark.read.parquet(os.path.join(sf001, "field_values.parquet")).where("eid % 7 = 0")
    lines.repartition(3).write.parquet(os.path.join(base, "field_values.parquet"))
    got, expected = ingest_field_cells_stream(spark, base), cell_aggregates(lines)
    assert got.count() > 0
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    # Small part files share a batch.
    assert len({path.split("batch_id=")[1].split("/")[0] for path in got.inputFiles()}) == 1


def test_discriminant_moments_equal_numpy(spark):
    x, y = _made_up_rows(d=3, seed=5)
    rows = spark.createDataFrame([(Vectors.dense(v.tolist()), int(c)) for v, c in zip(x, y)], ["features", "label"]).repartition(7)
    for label, (n, s, ss) in class_moments(rows, 3, combine_partitions=2).items():
        own = x[y == label]
        assert n == len(own)
        np.testing.assert_allclose(s, own.sum(0))
        np.testing.assert_allclose(ss, own.T @ own)


def test_only_plain_numbers_are_numbers(spark):
    cases = {"12": 12.0, " -1.5 ": -1.5, "1e3": 1000.0, ".5": 0.5, "12d": None, "0x1p3": None, "NaN": None, "1e999": None, "": None, None: None}
    rows = spark.createDataFrame([(v,) for v in cases], "v string").select("v", parse_number("v").alias("n")).collect()
    assert {r.v: r.n for r in rows} == cases


def test_a_model_without_validation_rows_keeps_its_splits(spark):
    rows = [("a", i % 2, i / 10, s) for i in range(8) for s in ("train", "validation")] + [("b", i % 2, i / 10, "train") for i in range(8)]
    found = split_report(spark.createDataFrame(rows, "model string, label int, score double, split string")).collect()
    assert {(r.model, r.split, r.threshold is None) for r in found} == {("a", "train", False), ("a", "validation", False), ("b", "train", True)}
    assert all(r.auc is not None for r in found)
