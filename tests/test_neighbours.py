"""Exact neighbour search and vote against a brute-force NumPy search on small hand-built rows."""

from __future__ import annotations

import numpy as np
import pytest


def _brute(train, queries, k):
    out = {}
    for qid, q in queries:
        d = [(float(np.sqrt(((np.asarray(q) - np.asarray(x)) ** 2).sum())), tid, lab) for tid, lab, x in train]
        out[qid] = sorted(d, key=lambda e: (e[0], e[1]))[:k]
    return out


def _rows(seed, n_train, n_query, dim):
    rng = np.random.default_rng(seed)
    train = []
    for i in range(n_train):
        if i % 3 == 0:
            x = [0.5] * dim  # one repeated point holding a third of the rows: a hot cell and many ties
        elif i % 7 == 0:
            x = rng.integers(0, 3, dim).astype(float).tolist()  # a coarse lattice: more exact ties
        else:
            x = rng.random(dim).tolist()
        train.append((1000 + i, int(rng.random() < 0.3), x))
    queries = [(i, rng.random(dim).tolist()) for i in range(n_query)]
    queries += [(n_query, [0.5] * dim), (n_query + 1, train[1][2]), (n_query + 2, [9.0] * dim)]
    return train, queries


def test_smote_nc_synthesises_from_exact_neighbours(spark):
    from pyspark.ml.functions import array_to_vector
    from pyspark.sql import functions as F

    from cohortlens.operators.sampling import smote_nc

    rng = np.random.default_rng(11)
    rows = []
    for i in range(60):
        label = 1 if i % 4 == 0 else 0
        code = float(rng.integers(0, 3))
        num = rng.random(2).tolist()
        if i in (4, 8):
            code, num = 1.0, [0.25, 0.75]  # two identical minority rows
        rows.append((i, label, [code] + num))
    df = (spark.createDataFrame(rows, "eid long, label int, v array<double>")
          .select("eid", "label", array_to_vector("v").alias("features")))
    out = smote_nc(spark, df, categorical=[0], k=3)
    got = out.select("eid", "label", "copy", F.col("features").alias("f")).collect()
    labels = [r.label for r in got]
    assert labels.count(0) == labels.count(1) == 45
    assert sum(1 for r in got if r.copy == 0) == 60

    mino = {eid: np.array(v) for eid, lab, v in rows if lab == 1}
    m = np.median(np.array(list(mino.values()))[:, 1:].std(axis=0))

    def dist(a, b):
        return np.sqrt(((a[1:] - b[1:]) ** 2).sum() + (m ** 2) * (a[0] != b[0]))

    def neighbours(eid):
        ds = sorted((dist(mino[eid], v), t) for t, v in mino.items() if t != eid)
        return [t for _, t in ds[:3]]

    for r in got:
        if r.copy == 0:
            continue
        base, new = mino[r.eid], np.array(r.f.toArray())
        near = neighbours(r.eid)
        codes = [mino[t][0] for t in near]
        counts = {c: codes.count(c) for c in codes}
        assert new[0] == min(c for c in counts if counts[c] == max(counts.values()))
        on_segment = False
        for t in near:
            d = mino[t][1:] - base[1:]
            s = (new[1:] - base[1:]) @ d / (d @ d) if d @ d > 0 else 0.0
            if 0 <= s < 1 and np.allclose(base[1:] + s * d, new[1:], atol=1e-12):
                on_segment = True
        assert on_segment, r


def test_knn_scores_match_brute_force_vote(spark, data_root):
    import os

    from cohortlens.plans.training import SplitDesign, knn_scores

    sd = SplitDesign(spark, os.path.join(data_root, "sf0.01"), "linear")
    rows = sd.rows.select("eid", "label", "split", "features").toPandas()
    got = {(int(r.eid), r.k, r.weights): r.score for r in knn_scores(sd, n_pivots=4, block_rows=256).collect()}
    X = np.vstack([v.toArray() for v in rows.features])
    train = (rows.split == "train").to_numpy()
    Xt, yt, tids = X[train], rows.label.to_numpy()[train], rows.eid.to_numpy()[train]
    assert len(got) == 6 * len(rows)
    for i, eid in enumerate(rows.eid.to_numpy()):
        d = np.sqrt(((Xt - X[i]) ** 2).sum(1))
        order = np.lexsort((tids, d))[:7]
        for k in (3, 5, 7):
            dk, yk = d[order[:k]], yt[order[:k]]
            assert got[(int(eid), k, "uniform")] == pytest.approx(yk.mean(), abs=1e-12)
            want = yk[dk == 0].mean() if (dk == 0).any() else (yk / dk).sum() / (1 / dk).sum()
            assert got[(int(eid), k, "distance")] == pytest.approx(want, abs=1e-9)
