"""Training jobs: fit model families on the train split, tune thresholds on validation,
report every split, and compare families.

Rows are the participants with incident labels for target I10 and preprocessed
features fitted on the training rows, split 75 / 16.7 / 8.3 percent by stratified hash rank.  Every job
returns one row per (candidate, split) with the validation-tuned F1 threshold
and AUC, F1, balanced accuracy, MCC, precision, recall and specificity.
"""

from __future__ import annotations

import itertools
import json
import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LogisticRegression,
                                       MultilayerPerceptronClassifier, RandomForestClassifier)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import boosting as bo
from ..operators import ensembles as en
from ..operators import learners as ln
from ..operators import neighbours as nn
from ..operators import preprocessing as pp
from ..operators import sampling as sm
from ..session import materialize, work_folder
from .features import encode, model_cells
from .sampling import stratified_split
from .scoring import split_report

# Reference grids.  Random forest: trees, depth (None -> 30, MLlib's limit), minimum
# leaf size and bootstrap; the minimum-split setting has no MLlib counterpart.
FOREST_GRID = {"numTrees": [10, 50, 100], "maxDepth": [5, 10, 30], "minInstancesPerNode": [1, 2, 4],
               "bootstrap": [True, False]}
# Single tree: impurity and depth.
TREE_GRID = {"impurity": ["gini", "entropy"], "maxDepth": [5, 10, 30]}
# Logistic regression inverse regularisation strengths.
LOGISTIC_C = [0.01, 0.1, 1.0]
# AdaBoost round counts (evaluated on one fit of the largest) and learning rates.
ADABOOST_ROUNDS = [50, 100, 200]
ADABOOST_RATES = [0.01, 0.1, 1.0]
# Neighbour counts of the k-nearest-neighbour vote (each with uniform and distance weights).
KNN_K = [3, 5, 7]
# Discriminant variants: (kind, shrinkage).
DISCRIMINANT_VARIANTS = [("lda", 0.0), ("lda", 0.1), ("lda", 0.5), ("qda", 0.1), ("qda", 0.5)]

# Three families at one setting each, with route and grid.
ONE_SETTING = {"logistic": ("linear", [{"C": [1.0]}]),
               "forest": ("tree", [{"numTrees": [100], "maxDepth": [10], "minInstancesPerNode": [1], "bootstrap": [True]}]),
               "boosted": ("tree", [{"maxIter": [50], "maxDepth": [3], "stepSize": [0.1], "subsamplingRate": [1.0]}])}


def expand(grid: dict) -> list[dict]:
    keys = list(grid)
    return [dict(zip(keys, vals)) for vals in itertools.product(*[grid[k] for k in keys])]


class SplitDesign:
    """The labelled participants' features with a ``split`` column, preprocessed by statistics of the training rows.

    ``other`` is a design of another route whose cleaned cells and split are used again.
    """

    def __init__(self, spark: SparkSession, base_dir: str, route: str = "linear", other: SplitDesign | None = None):
        self.cells = other.cells if other else model_cells(spark, base_dir)
        self.split = other.split if other else materialize(stratified_split(spark, base_dir))
        encoded, self.columns = encode(self.cells, route, self.split.where(F.col("split") == "train"))
        self.rows = materialize(pp.feature_vectors(encoded).join(self.split, "eid"))
        self.train = self.rows.where(F.col("split") == "train").drop("split")
        self.dim = len(pp.column_names(self.columns))


def _report(scored_parts: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """Union candidate scores ``(eid, label, score, split)`` and report per candidate and split."""
    frames = [df.select(F.lit(name).alias("model"), F.lit(params).alias("params"), "label", "score", "split")
              for name, params, df in scored_parts]
    allrows = frames[0]
    for f in frames[1:]:
        allrows = allrows.unionByName(f)
    # The report reads the scores several times; every model is applied once.
    return split_report(materialize(allrows), ["model", "params"])


def _mllib_scores(model, rows: DataFrame) -> DataFrame:
    return model.transform(rows).withColumn("score", vector_to_array("probability")[1])


def _fit_all(estimators: list[tuple[str, str, object, DataFrame]], parallelism: int = 8):
    def fit(item):
        name, params, est, data = item
        return name, params, est.fit(data)
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(fit, estimators))


def _double_label(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.col("label").cast("double"))


def train_forest(spark: SparkSession, base_dir: str, grid: dict = FOREST_GRID) -> DataFrame:
    """Class-balanced random forests over a grid of trees, depth, leaf size and bootstrap."""
    sd = SplitDesign(spark, base_dir, "tree")
    train = _double_label(ln.with_balanced_weights(sd.train))
    ests = [("forest", json.dumps(p, sort_keys=True),
             RandomForestClassifier(featuresCol="features", labelCol="label", weightCol="weight", seed=42, **p), train)
            for p in expand(grid)]
    fitted = _fit_all(ests)
    return _report([(n, p, _mllib_scores(m, sd.rows)) for n, p, m in fitted])


def boosted_grids(spark: SparkSession, base_dir: str, grids: Sequence[dict]) -> DataFrame:
    """Gradient-boosted trees for each setting of some grids, every fit distributed over all training rows."""
    sd = SplitDesign(spark, base_dir, "tree")
    train = _double_label(sd.train)
    ests = []
    for g, grid in enumerate(grids):
        for p in expand(grid):
            ests.append((f"boosted_{'ab'[g]}", json.dumps(p, sort_keys=True),
                         GBTClassifier(featuresCol="features", labelCol="label", seed=42, **p), train))
    fitted = _fit_all(ests)
    return _report([(n, p, _mllib_scores(m, sd.rows)) for n, p, m in fitted])


def train_tree(spark: SparkSession, base_dir: str, grid: dict = TREE_GRID) -> DataFrame:
    """Single decision trees with gini or entropy impurity and depth 5, 10 or unlimited (30)."""
    sd = SplitDesign(spark, base_dir, "tree")
    train = _double_label(ln.with_balanced_weights(sd.train))
    ests = [("tree", json.dumps(p, sort_keys=True),
             DecisionTreeClassifier(featuresCol="features", labelCol="label", weightCol="weight", seed=42, **p), train)
            for p in expand(grid)]
    fitted = _fit_all(ests)
    return _report([(n, p, _mllib_scores(m, sd.rows)) for n, p, m in fitted])


def train_mlp(spark: SparkSession, base_dir: str, hidden: int = 100, max_iter: int = 200) -> DataFrame:
    """Feed-forward network with one hidden layer of 100 units on the linear features."""
    sd = SplitDesign(spark, base_dir, "linear")
    mlp = MultilayerPerceptronClassifier(featuresCol="features", labelCol="label", layers=[sd.dim, hidden, 2],
                                         maxIter=max_iter, seed=42)
    model = mlp.fit(_double_label(sd.train))
    return _report([("mlp", json.dumps({"hidden": hidden, "maxIter": max_iter}), _mllib_scores(model, sd.rows))])


def train_calibrated_svm(spark: SparkSession, base_dir: str, C: float = 0.1) -> DataFrame:
    """Class-weighted linear SVM (C 0.1) with sigmoid calibration on out-of-fold margins."""
    sd = SplitDesign(spark, base_dir, "linear")
    scorer = en.calibrated_svm(sd.train, C=C)
    return _report([("calibrated_svm", json.dumps({"C": C}), scorer(sd.rows))])


def train_balanced_forest(spark: SparkSession, base_dir: str, n_trees: int = 100) -> DataFrame:
    """Random forest whose trees each see their own class-balanced sample."""
    sd = SplitDesign(spark, base_dir, "tree")
    scorer = en.balanced_forest(sd.train, n_trees)
    return _report([("balanced_forest", json.dumps({"trees": n_trees}), scorer(sd.rows))])


def train_adaboost(spark: SparkSession, base_dir: str, rounds: Sequence[int] = ADABOOST_ROUNDS,
                   rates: Sequence[float] = ADABOOST_RATES) -> DataFrame:
    """AdaBoost of decision stumps per learning rate; smaller ensembles are the first stumps of the largest."""
    sd = SplitDesign(spark, base_dir, "tree")
    fitted = bo.fit_adaboost(sd.train, max(rounds), rates)
    return _report([("adaboost", json.dumps({"learning_rate": rate, "rounds": r, "fitted_rounds": min(r, len(stumps))}),
                     sd.rows.withColumn("score", bo.vote_share(stumps[:r]))) for rate, stumps in fitted.items() for r in rounds])


def train_discriminant(spark: SparkSession, base_dir: str, variants=DISCRIMINANT_VARIANTS) -> DataFrame:
    """Linear (pooled covariance) and quadratic (per-class covariance) discriminants with shrinkage."""
    sd = SplitDesign(spark, base_dir, "linear")
    parts = []
    moments = en.class_moments(sd.train, sd.dim)
    for kind, lam in variants:
        scorer = en.discriminant(sd.train, sd.dim, kind, lam, moments=moments)
        parts.append((kind, json.dumps({"shrinkage": lam}), scorer(sd.rows)))
    return _report(parts)


def train_logistic_grid(spark: SparkSession, base_dir: str, Cs: Sequence[float] = LOGISTIC_C) -> DataFrame:
    """Class-balanced logistic regression for each C of the grid."""
    sd = SplitDesign(spark, base_dir, "linear")
    parts = []
    for C in Cs:
        m = ln.fit_logistic(sd.train, C=C)
        parts.append(("logistic", json.dumps({"C": C}), ln.positive_probability(m, sd.rows)))
    return _report(parts)


def knn_scores(sd: SplitDesign, ks: Sequence[int] = KNN_K, n_pivots: int | None = None,
               block_rows: int = 4096) -> DataFrame:
    """``(eid, label, split, k, weights, score)``: the neighbour vote of every participant.

    One exact search for the largest k serves every candidate: the neighbours of
    every participant (all splits) among the training rows, found by pivot
    partitioning so that only cells that can hold a nearer row are compared.
    """
    train = sd.train.select(F.col("eid").alias("tid"), F.col("label").alias("tlabel"), "features")
    queries = sd.rows.select(F.col("eid").alias("qid"), "features")
    found = nn.nearest_neighbours(train, queries, max(ks), n_pivots=n_pivots, block_rows=block_rows)
    votes = nn.neighbour_vote(found, ks).withColumnRenamed("qid", "eid")
    return votes.join(sd.rows.select("eid", "label", "split"), "eid")


def knn_classify(spark: SparkSession, base_dir: str, ks: Sequence[int] = KNN_K, n_pivots: int | None = None,
                 block_rows: int = 4096) -> DataFrame:
    """k-nearest-neighbour vote on the linear features, k 3, 5 or 7, uniform or distance-weighted."""
    scored = knn_scores(SplitDesign(spark, base_dir, "linear"), ks, n_pivots, block_rows)
    params = F.format_string('{"n_neighbors": %d, "weights": "%s"}', F.col("k"), F.col("weights"))
    return split_report(scored.select(F.lit("knn").alias("model"), params.alias("params"), "label", "score", "split"),
                        ["model", "params"])


def _estimator(family: str, params: dict, n_rows: int):
    """An unfitted model of a family; ``n_rows`` is the total of the balanced class weights."""
    common = {"featuresCol": "features", "labelCol": "label"}
    if family == "logistic":
        return LogisticRegression(weightCol="weight", regParam=1.0 / (params["C"] * n_rows), standardization=False,
                                  maxIter=200, **common)
    if family == "forest":
        return RandomForestClassifier(weightCol="weight", seed=42, **common, **params)
    return GBTClassifier(seed=42, **common, **params)


def _fold_f1(model, held: DataFrame) -> float:
    sick, chosen = F.col("label") == 1, F.col("prediction") == 1
    row = model.transform(held).agg(F.count_if(sick & chosen).alias("tp"), F.count_if(sick != chosen).alias("wrong")).first()
    return 2.0 * row.tp / (2 * row.tp + row.wrong) if row.tp or row.wrong else 0.0


def search_families(spark: SparkSession, base_dir: str, families: dict = ONE_SETTING, folds: int = 5) -> list[tuple]:
    """Cross-validate every setting of every family and refit each family's best on all training rows.

    Preprocessing is fitted anew on each fold's own training part.  Settings are
    compared by mean F1 at the default decision, the first of the grid on ties.
    Returns ``(family, parameters, mean F1, model, scored rows)`` per family.
    """
    tree = SplitDesign(spark, base_dir, "tree")
    designs = {"tree": tree, "linear": SplitDesign(spark, base_dir, "linear", tree)}
    settings = {f: [p for g in grids for p in expand(g)] for f, (_, grids) in families.items()}
    folded = materialize(sm.stratified_folds(tree.split.where(F.col("split") == "train"), folds).select("eid", "label", "fold"))

    def fitted(route: str, train: DataFrame, chosen: dict) -> list:
        data = materialize(_double_label(ln.with_balanced_weights(train)))
        n = data.count()
        return _fit_all([(f, i, _estimator(f, settings[f][i], n), data)
                         for f, places in chosen.items() if families[f][0] == route for i in places])

    scores: dict[tuple[str, int], float] = {}
    for k in range(folds):
        for route in sorted({r for r, _ in families.values()}):
            encoded, _ = encode(tree.cells, route, folded.where(F.col("fold") != k))
            rows = materialize(pp.feature_vectors(encoded).join(folded, "eid"))
            held = rows.where(F.col("fold") == k)
            for f, i, model in fitted(route, rows.where(F.col("fold") != k), {f: range(len(v)) for f, v in settings.items()}):
                scores[f, i] = scores.get((f, i), 0.0) + _fold_f1(model, held) / folds
    best = {f: max(range(len(v)), key=lambda i: (scores[f, i], -i)) for f, v in settings.items()}
    return [(f, json.dumps(settings[f][i], sort_keys=True), scores[f, i], model, _mllib_scores(model, design.rows))
            for route, design in designs.items()
            for f, i, model in fitted(route, design.train, {f: [i] for f, i in best.items()})]


def compare_families(spark: SparkSession, base_dir: str, families: dict = ONE_SETTING, folds: int = 5,
                     out_dir: str | None = None) -> DataFrame:
    """Compare logistic regression, forest and boosted trees, each fit distributed over all rows (best validation F1; ties: AUC, name).

    Returns every family's report per split with its rank.  The winner and its
    report are stored in ``out_dir`` (a fresh folder under the checkpoint folder by default).
    """
    out_dir = out_dir or work_folder(spark, "selected")
    found = search_families(spark, base_dir, families, folds)
    report = materialize(_report([(f, params, scored) for f, params, _, _, scored in found]))
    order = Window.orderBy(F.desc_nulls_last("f1"), F.desc_nulls_last("auc"), "model")
    ranks = report.where(F.col("split") == "validation").select("model", F.row_number().over(order).alias("selection_rank"))
    ranked = report.join(ranks, "model", "left").withColumn("selected", F.col("selection_rank") == 1)
    winner = ranked.where("selected").select("model").first()
    if winner:
        next(model for f, _, _, model, _ in found if f == winner.model).write().save(os.path.join(out_dir, "model"))
        ranked.where("selected").write.parquet(os.path.join(out_dir, "report"))
    return ranked


def boosted_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gradient-boosted trees at one setting: 50 rounds of depth 3 with learning rate 0.1."""
    return boosted_grids(spark, base_dir, ONE_SETTING["boosted"][1])


def _synthesised(spark: SparkSession, design: SplitDesign) -> DataFrame:
    """Tree-route training rows undersampled to 1:2, with synthetic minority rows up to parity."""
    kept, counts = sm.undersample(design.train.select("eid", "label", "features"), 2.0)
    codes = [int(r.start) for r in design.columns.where(F.col("role") == pp.CATEGORICAL).select("start").collect()]
    return sm.smote_nc(spark, kept, codes, counts)


def under_smote_nc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Undersampled and synthesised training rows in long form: ``(eid, copy, label, feature, value)``."""
    sd = SplitDesign(spark, base_dir, "tree")
    names = F.array(*[F.lit(n) for n in pp.column_names(sd.columns)])
    cells = F.arrays_zip(names.alias("feature"), vector_to_array("features").alias("value"))
    return _synthesised(spark, sd).select("eid", "copy", "label", F.inline(cells).alias("feature", "value"))


def train_resampled_models(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Resample the training rows four ways, fit three model families on each and store the models.

    Schemes: undersample to 1:1, oversample to 1:1, undersample to 1:2 then
    oversample, and undersample to 1:2 then synthesise minority rows (SMOTE-NC).
    Families: logistic regression, random forest and gradient-boosted trees.

    Resampling touches training rows only, as category codes; validation and test
    are scored as they are.  Models go to ``out_dir`` (by default a fresh folder
    under the checkpoint folder).
    """
    out_dir = out_dir or work_folder(spark, "resampled")
    tree = SplitDesign(spark, base_dir, "tree")
    linear = SplitDesign(spark, base_dir, "linear", tree)
    train = tree.train.select("eid", "label", "features")
    under, _ = sm.undersample(train, 1.0)
    kept, counts = sm.undersample(train, 2.0)
    schemes = {"undersample": under.withColumn("copy", F.lit(0)), "oversample": sm.oversample(spark, train),
               "under_over_sample": sm.oversample(spark, kept, counts), "under_smote_nc": _synthesised(spark, tree)}
    fits = []
    for scheme, resampled in schemes.items():
        codes = materialize(_double_label(resampled))
        params = json.dumps({"resampling": scheme})
        fits += [("logistic", params, LogisticRegression(featuresCol="features", labelCol="label", regParam=1.0 / max(codes.count(), 1), standardization=False, maxIter=200),
                  materialize(pp.linear_vectors(codes, tree.columns, linear.columns))),
                 ("forest", params, RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=50, seed=42), codes),
                 ("boosted", params, GBTClassifier(featuresCol="features", labelCol="label", maxIter=50, maxDepth=3, seed=42), codes)]
    parts = []
    for family, params, model in _fit_all(fits):
        model.write().save(os.path.join(out_dir, f"{family}_{json.loads(params)['resampling']}"))
        parts.append((family, params, _mllib_scores(model, (linear if family == "logistic" else tree).rows)))
    return _report(parts)
