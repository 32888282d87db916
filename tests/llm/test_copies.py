"""Exact copies, clusters and phrases against plain computations on small rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from cohortlens.llm import clusters, collocations, copies
from tests.llm.corpus import documents, texts


def _expected_copies(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(text or "", []).append(doc_id)
    out = []
    for text, ids in groups.items():
        keep = max(ids, key=lambda i: -1 if i is None else i)
        for i, doc_id in enumerate(sorted(ids, key=lambda i: -1 if i is None else i, reverse=True)):
            out.append((doc_id, keep, len(ids), i == 0, hashlib.sha256(text.encode()).hexdigest()))
    return sorted(out, key=str)


def _copied_rows():
    rng = random.Random(1)
    rows = list(enumerate(texts(5, 20)))
    rows += [(1000 + i, rows[3][1]) for i in range(40)] + [(5, rows[5][1]), (5, "another text"), (None, "another text"), (None, "lone"), (None, "lone")]
    long = "".join(rng.choice("abc é") for _ in range(5000))
    return rows + [(2000, long), (2001, long), (2002, long[:-1] + "x"), (2003, "x" + long[1:]), (2004, long + "\0")]


@pytest.mark.parametrize("piece", [copies.PIECE, 64])
def test_copies_are_grouped_by_their_whole_text(spark, piece):
    rows = _copied_rows()
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as row", "2 as n_bytes").repartition(5)
    assert sorted(map(tuple, copies.mark_copies(frame, piece=piece).collect()), key=str) == _expected_copies(rows)
    assert copies.mark_copies(frame.limit(0)).count() == 0


def test_texts_that_share_a_fingerprint_are_told_apart(spark):
    # With the base 0 a fingerprint holds the last two bytes alone.
    rows = _copied_rows()
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = copies.mark_copies(frame, [(0, 0), copies.BASES[0]], piece=64)
    assert sorted(map(tuple, found.collect()), key=str) == _expected_copies(rows)
    with pytest.raises(RuntimeError):
        copies.mark_copies(frame, [(0, 0)])


def test_fingerprints_of_parts_add_up():
    raw = random.Random(2).randbytes(700_001)
    prints = copies.Fingerprints(copies.BASES[0])
    cuts = [0, 2, 131_074, 600_000, len(raw)]
    parts = [prints.of(raw[a:b], (len(raw) + 1) // 2 - (b + 1) // 2) for a, b in zip(cuts, cuts[1:])]
    numbers = [int.from_bytes(raw[i:i + 2], "little") for i in range(0, len(raw), 2)]
    for which, base in enumerate(copies.BASES[0]):
        plain = 0
        for x in numbers:
            plain = (plain * base + x) % copies.PRIME
        assert sum(p[which] for p in parts) % copies.PRIME == prints.of(raw)[which] == plain


def _expected_clusters(rows, k, rounds):
    ints = {i: [int(np.floor(np.float64(x) * 256)) for x in v] for i, v in rows}
    centroids = [ints[i] for i in sorted(ints, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for v in ints.values():
            groups.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(groups[i]) for x in zip(*groups[i])] if i in groups else c for i, c in enumerate(centroids)]
    return {i: nearest(v)[::-1] for i, v in ints.items()}, centroids


@pytest.mark.parametrize("scale", [1.0, 1e9])
def test_clusters_equal_plain_k_means(spark, scale):
    rng = np.random.default_rng(0)
    points = (rng.standard_normal((300, 64)) * scale).astype(np.float32)
    points[40:60] = points[7]
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    odd = [(900, None), (901, [1.0] * 63), (902, [None] * 64), (903, [float("nan")] * 64), (904, [float("inf")] * 64)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").selectExpr("*", "3 as cluster").repartition(4)
    assigned, centroids = clusters.cluster_vectors(frame, clusters=12, rounds=3)
    expected, places = _expected_clusters(rows, 12, 3)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in assigned.collect()} == \
        {i: (c, d if d < 1 << 63 else None) for i, (c, d) in expected.items()}
    assert [r["centroid"] for r in centroids.orderBy("cluster").collect()] == places
    few, _ = clusters.cluster_vectors(frame.where("vec_id < 3"), rounds=2)
    assert sorted(r["distance"] for r in few.collect()) == [0, 0, 0]
    none, nowhere = clusters.cluster_vectors(frame.limit(0))
    assert none.count() == nowhere.count() == 0


def test_coefficients_keep_distances_and_run_from_coarse_to_fine():
    vectors = np.random.default_rng(1).integers(-500, 500, (5, 64))
    found = clusters.hadamard(vectors)
    assert (((found[0] - found[1:]) ** 2).sum(1) == 64 * ((vectors[0] - vectors[1:]) ** 2).sum(1)).all()
    signs = clusters.hadamard(np.eye(64, dtype=int)).T
    assert [(np.diff(row) != 0).sum() for row in signs] == list(range(64))


def _expected_phrases(rows, least, top):
    counts, total = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        own = counts.setdefault(lang, Counter())
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            own.update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        found = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        dropped = {q for p, a in found.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * found[q]}
        rows = []
        for p, a in found.items():
            if p not in dropped:
                score, _, left, right = min((1_000_000 * a * a // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(rows)[:top])]
    return sorted(out)


@pytest.mark.parametrize("top", [40, 100_000])
def test_phrases_equal_counting_every_phrase(spark, monkeypatch, top):
    monkeypatch.setattr(collocations, "CHARS_PER_FRAGMENT", 3000)
    rng = random.Random(3)
    vocabulary = ["The", "of", "été", "New", "york", "City", "a", "b-c", " x", "\x01", "日本"] + [f"w{i}" for i in range(30)]
    rows = []
    for i in range(300):
        words = [vocabulary[int(len(vocabulary) * rng.random() ** 2)] for _ in range(rng.randint(0, 60))]
        rows.append((rng.choice(["en", "de", None]), "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", ", ", "\n", "\v", " ?"]) for w in words)))
    rows += [("en", None), ("en", "new york city " * 400), ("en", "new york city." * 50), ("fr", "seul"), ("es", ""), (None, "...")]
    frame = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 as n", "2 as word").repartition(4)
    found = collocations.collocations(frame, top=top)
    assert sorted(map(tuple, found.collect())) == _expected_phrases(rows, 10, top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def test_no_documents_have_no_phrases(spark):
    assert collocations.collocations(documents(spark, [])).count() == 0
