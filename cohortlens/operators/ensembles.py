"""Learners MLlib lacks, built from MLlib fits and DataFrame aggregates.

* calibrated linear SVM: a sigmoid fitted on out-of-fold margins, averaged over folds;
* balanced random forest: every tree sees its own class-balanced sample;
* linear / quadratic discriminant analysis from distributed class moments.

Each ``fit`` returns a scoring function ``rows -> rows + score``.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.hashing import hash32
from ..session import materialize
from .cumulative import hash_rank
from .learners import with_balanced_weights
from .sampling import class_counts, minority_label


def _p1(col: str = "probability"):
    return vector_to_array(F.col(col))[1]


def _mean(cols):
    return sum(cols[1:], cols[0]) / len(cols)


def calibrated_svm(train: DataFrame, C: float = 0.1, folds: int = 5, salt: str = "calib"):
    """Class-weighted linear SVMs, each calibrated by a sigmoid on its held-out fold's margins."""
    data = with_balanced_weights(train).withColumn("label", F.col("label").cast("double"))
    total_w = data.agg(F.sum("weight")).first()[0]
    data = materialize(hash_rank(data, ["label"], salt)
                       .withColumn("fold", ((F.col("rank") - 1) % folds).cast("int")).drop("rank", "group_n"))
    pairs = []
    for k in range(folds):
        svc = LinearSVC(featuresCol="features", labelCol="label", weightCol="weight",
                        regParam=1.0 / (C * total_w), maxIter=100, standardization=False).fit(data.where(F.col("fold") != k))
        held = svc.transform(data.where(F.col("fold") == k)).select(
            vector_to_array("rawPrediction")[1].alias("margin"), "label")
        held = VectorAssembler(inputCols=["margin"], outputCol="m").transform(held)
        platt = LogisticRegression(featuresCol="m", labelCol="label", regParam=0.0).fit(held)
        pairs.append((svc, float(platt.coefficients[0]), float(platt.intercept)))

    def score(rows: DataFrame) -> DataFrame:
        scored, probs = rows, []
        for k, (svc, a, b) in enumerate(pairs):
            scored = (svc.transform(scored).withColumn(f"_m{k}", vector_to_array("rawPrediction")[1])
                      .drop("rawPrediction", "prediction"))
            probs.append(1.0 / (1.0 + F.exp(-(F.lit(b) + F.lit(a) * F.col(f"_m{k}")))))
        return scored.withColumn("score", _mean(probs)).drop(*[f"_m{k}" for k in range(len(pairs))])

    return score


def balanced_forest(train: DataFrame, n_trees: int = 100, seed: int = 42, parallelism: int = 8):
    """Trees that each see their own class-balanced undersample and random features per split; mean probability.

    A tree's sample is drawn on the ids alone; the features are read where they
    are.  ``train`` has one row per eid.
    """
    counts = class_counts(train)
    few = minority_label(counts)
    size = min(counts.values()) if len(counts) > 1 else 0
    many = materialize(train.where(F.col("label") != few).select("eid"))

    def tree(i: int):
        salt = f"balanced_forest_{i}"
        draw = hash32(salt, "eid")
        last = hash_rank(many, [], salt).where(F.col("rank") == size).select("eid", draw.alias("draw")).first()
        drawn = (draw < last.draw) | ((draw == last.draw) & (F.col("eid") <= last.eid)) if last else F.lit(False)
        sample = train.where((F.col("label") == few) | drawn)
        # A single tree would look at every feature by default.
        rf = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=1, maxDepth=10,
                                    featureSubsetStrategy="sqrt", seed=seed + i)
        return rf.fit(sample.withColumn("label", F.col("label").cast("double")))

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        models = list(pool.map(tree, range(n_trees)))

    def score(rows: DataFrame) -> DataFrame:
        scored, cols = rows, []
        for i, m in enumerate(models):
            scored = (m.transform(scored).withColumn(f"_p{i}", _p1())
                      .drop("rawPrediction", "probability", "prediction"))
            cols.append(F.col(f"_p{i}"))
        return scored.withColumn("score", _mean(cols)).drop(*[f"_p{i}" for i in range(len(models))])

    return score


def _moment_partials(dim: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict[int, list] = {}
        for pdf in batches:
            x_all = np.vstack(pdf["x"].to_numpy()) if len(pdf) else np.zeros((0, dim))
            for lab in (0, 1):
                x = x_all[pdf["label"].to_numpy() == lab]
                if len(x) == 0:
                    continue
                cur = acc.setdefault(lab, [0.0, np.zeros(dim), np.zeros((dim, dim))])
                cur[0] += len(x)
                cur[1] += x.sum(axis=0)
                cur[2] += x.T @ x
        for lab, (n, s, ss) in acc.items():
            yield pd.DataFrame({"label": [lab], "n": [n], "s": [s.tolist()], "ss": [ss.ravel().tolist()]})
    return run


def _sum_partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    acc: dict[int, list] = {}
    for pdf in batches:
        for r in pdf.itertuples(index=False):
            cur = acc.setdefault(int(r.label), [0.0, None, None])
            cur[0] += r.n
            cur[1] = np.asarray(r.s) if cur[1] is None else cur[1] + np.asarray(r.s)
            cur[2] = np.asarray(r.ss) if cur[2] is None else cur[2] + np.asarray(r.ss)
    for lab, (n, s, ss) in acc.items():
        yield pd.DataFrame({"label": [lab], "n": [n], "s": [s.tolist()], "ss": [ss.tolist()]})


def class_moments(train: DataFrame, dim: int, combine_partitions: int = 16) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Per class: count, sum and sum of outer products of the feature vectors.

    Partitions emit NumPy partials, which are shuffled to
    ``combine_partitions`` tasks and summed there, so the driver reads
    a bounded number of ``d x d`` matrices however many partitions the data has.
    """
    schema = T.StructType([T.StructField("label", T.IntegerType()), T.StructField("n", T.DoubleType()),
                           T.StructField("s", T.ArrayType(T.DoubleType())), T.StructField("ss", T.ArrayType(T.DoubleType()))])
    rows = train.select(F.col("label").cast("int").alias("label"), vector_to_array("features").alias("x"))
    partial = rows.mapInPandas(_moment_partials(dim), schema)
    combined = partial.repartition(combine_partitions).mapInPandas(_sum_partials, schema)
    out: dict[int, list] = {}
    for r in combined.collect():
        cur = out.setdefault(int(r.label), [0.0, np.zeros(dim), np.zeros(dim * dim)])
        cur[0] += r.n
        cur[1] += np.asarray(r.s)
        cur[2] += np.asarray(r.ss)
    return {lab: (n, s, ss.reshape(dim, dim)) for lab, (n, s, ss) in out.items()}


def discriminant(train: DataFrame, dim: int, kind: str = "lda", shrinkage: float = 0.0, moments: dict | None = None):
    """Gaussian discriminant scorer: pooled (``lda``) or per-class (``qda``) covariance with shrinkage."""
    mom = moments if moments is not None else class_moments(train, dim)
    counts = {lab: int(v[0]) for lab, v in mom.items()}
    n = sum(counts.values())
    params = {}
    covs = {}
    for lab in (0, 1):
        _, s, ss = mom[lab]
        nc = counts[lab]
        mu = s / nc
        covs[lab] = ss / nc - np.outer(mu, mu)
        params[lab] = (mu, np.log(nc / n))

    def shrink(cov):
        target = np.trace(cov) / dim * np.eye(dim)
        return (1 - shrinkage) * cov + shrinkage * target

    if kind == "lda":
        pooled = shrink(sum(counts[c] * covs[c] for c in (0, 1)) / n)
        inv = np.linalg.pinv(pooled)
        w = inv @ (params[1][0] - params[0][0])
        b = -0.5 * (params[1][0] @ inv @ params[1][0] - params[0][0] @ inv @ params[0][0]) + params[1][1] - params[0][1]
        model = ("lda", w, b)
    elif kind == "qda":
        parts = []
        for c in (0, 1):
            cov = shrink(covs[c])
            sign, logdet = np.linalg.slogdet(cov)
            inv = np.linalg.pinv(cov)
            parts.append((params[c][0], inv, logdet if sign > 0 else 0.0, params[c][1]))
        model = ("qda", parts)
    else:
        raise ValueError("kind must be 'lda' or 'qda'")

    @F.pandas_udf("double")
    def _score(xs: pd.Series) -> pd.Series:
        x = np.vstack(xs.to_numpy()) if len(xs) else np.zeros((0, dim))
        if model[0] == "lda":
            z = x @ model[1] + model[2]
        else:
            d = []
            for mu, inv, logdet, lp in model[1]:
                diff = x - mu
                d.append(-0.5 * logdet - 0.5 * np.einsum("ij,jk,ik->i", diff, inv, diff) + lp)
            z = d[1] - d[0]
        return pd.Series(1.0 / (1.0 + np.exp(-np.clip(z, -700, 700))))

    def score(rows: DataFrame) -> DataFrame:
        return rows.withColumn("score", _score(vector_to_array("features")))

    return score
