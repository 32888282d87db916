"""Model fitting on the long feature matrix ``(eid, feature, position, value)``.

MLlib estimators do the distributed fitting; the matrix is turned into one
dense vector per participant by a grouped ``collect_list`` whose size is the
number of features (catalogue-sized), never the number of rows.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import small_table


def feature_vectors(matrix: DataFrame) -> DataFrame:
    """``(eid, features)``: the participant's values ordered by feature position."""
    grouped = matrix.groupBy("eid").agg(F.array_sort(F.collect_list(F.struct("position", "value"))).alias("_p"))
    return grouped.select("eid", array_to_vector(F.transform("_p", lambda e: e["value"])).alias("features"))


def feature_names(matrix: DataFrame) -> list[str]:
    """Feature names in position order (catalogue-sized)."""
    rows = matrix.select("position", "feature").distinct().orderBy("position").collect()
    return [r.feature for r in rows]


def with_balanced_weights(rows: DataFrame) -> DataFrame:
    """Adds ``weight = n / (2 * n_class)``; the class counts are two numbers read on the driver."""
    counts = {int(r.label): int(r.c) for r in rows.groupBy("label").agg(F.count(F.lit(1)).alias("c")).collect()}
    n = sum(counts.values())
    w = F.create_map(*[x for c, k in counts.items() for x in (F.lit(c), F.lit(n / (2.0 * k)))])
    return rows.withColumn("weight", w[F.col("label")])


def fit_logistic(train: DataFrame, C: float = 1.0, weighted: bool = True, max_iter: int = 1000, tol: float = 1e-10):
    """L2 logistic regression minimising ``sum w_i logloss_i + ||beta||^2 / (2C)``, intercept unpenalised.

    MLlib scales the data term by ``1 / sum(w)``, so ``regParam = 1 / (C * sum(w))``.
    Returns the fitted MLlib model.
    """
    data = with_balanced_weights(train) if weighted else train.withColumn("weight", F.lit(1.0))
    total_w = data.agg(F.sum("weight")).first()[0]
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                            regParam=1.0 / (C * total_w), elasticNetParam=0.0, standardization=False,
                            fitIntercept=True, maxIter=max_iter, tol=tol)
    return lr.fit(data.withColumn("label", F.col("label").cast("double")))


def positive_probability(model, rows: DataFrame) -> DataFrame:
    """Adds ``score``, the positive-class probability of an MLlib classifier."""
    return model.transform(rows).withColumn("score", vector_to_array(F.col("probability"))[1])


def _labelled(matrix: DataFrame, labels: DataFrame) -> DataFrame:
    """The matrix with each row's ``label``, joined only where it has none yet."""
    return matrix if "label" in matrix.columns else matrix.join(labels.select("eid", "label"), "eid")


def gaussian_nb_fit(matrix: DataFrame, labels: DataFrame, var_smoothing: float = 1e-9) -> tuple[DataFrame, DataFrame]:
    """Class priors and per-(class, feature) means and population variances.

    Each variance is increased by ``var_smoothing`` times the largest feature
    variance over all rows.  Returns ``(priors(label, log_prior), stats(position, label, mu, var))``.
    """
    m = _labelled(matrix, labels)
    n = labels.count()
    priors = labels.groupBy("label").agg((F.log(F.count(F.lit(1)) / F.lit(float(n)))).alias("log_prior"))
    overall = m.groupBy("position").agg(F.var_pop("value").alias("v"))
    eps = var_smoothing * (overall.agg(F.max("v")).first()[0] or 0.0)
    stats = (m.groupBy("position", "label").agg(F.avg("value").alias("mu"), F.var_pop("value").alias("var"))
             .withColumn("var", F.col("var") + F.lit(eps)))
    return priors, stats


def gaussian_nb_score(matrix: DataFrame, priors: DataFrame, stats: DataFrame) -> DataFrame:
    """``(eid, score)``: posterior probability of class 1 under independent normal likelihoods."""
    piv = stats.groupBy("position").agg(
        *[F.max(F.when(F.col("label") == c, F.col(x))).alias(f"{x}{c}") for c in (0, 1) for x in ("mu", "var")])
    lp = {int(r.label): float(r.log_prior) for r in priors.collect()}
    def ll(c):
        return -0.5 * F.log(2 * math.pi * F.col(f"var{c}")) - (F.col("value") - F.col(f"mu{c}")) ** 2 / (2 * F.col(f"var{c}"))

    per = (matrix.join(small_table(piv), "position", "inner").groupBy("eid")
           .agg(F.sum(ll(0)).alias("l0"), F.sum(ll(1)).alias("l1")))
    d = (F.col("l0") + F.lit(lp.get(0, float("-inf")))) - (F.col("l1") + F.lit(lp.get(1, float("-inf"))))
    return per.select("eid", (1.0 / (1.0 + F.exp(d))).alias("score"))


def bernoulli_nb_fit(matrix: DataFrame, labels: DataFrame, alpha: float = 1.0, cut: float = 0.0) -> tuple[DataFrame, float]:
    """How much each feature speaks for class 1 when it is above ``cut`` and when not, and the log-odds of the classes.

    A feature's chance of being above is ``(n_above + alpha) / (n + 2 alpha)`` per class.
    """
    n = {int(r.label): r.n for r in labels.groupBy("label").agg(F.count("*").alias("n")).collect()}
    above = (_labelled(matrix.where(F.col("value") > cut), labels)
             .groupBy("position").agg(*[F.count_if(F.col("label") == c).alias(f"n{c}") for c in (0, 1)]))
    chance = [(F.coalesce(f"n{c}", F.lit(0)) + alpha) / (n.get(c, 0) + 2 * alpha) for c in (0, 1)]
    evidence = (matrix.select("position").distinct().join(above, "position", "left")
                .select("position", F.log(chance[1] / chance[0]).alias("above"), F.log((1 - chance[1]) / (1 - chance[0])).alias("below")))
    prior = math.log(n[1] / n[0]) if n.get(0) and n.get(1) else math.inf if n.get(1) else -math.inf
    return evidence, prior


def bernoulli_nb_score(matrix: DataFrame, evidence: DataFrame, prior: float, cut: float = 0.0) -> DataFrame:
    """``(eid, score)``: posterior probability of class 1 under independent yes-or-no features."""
    odds = F.sum(F.when(F.col("value") > cut, F.col("above")).otherwise(F.col("below"))) + F.lit(prior)
    return matrix.join(evidence, "position").groupBy("eid").agg((1.0 / (1.0 + F.exp(-odds))).alias("score"))
