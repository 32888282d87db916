"""Near duplicates against comparing all pairs of shingle sets."""

from __future__ import annotations

import random
import re

import pytest

from cohortlens.llm.components import components
from cohortlens.llm.jaccard import near_duplicates
from tests.llm.corpus import documents, texts, words


def _shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))) if found else frozenset()


def _expected(rows):
    sets, parent = [_shingles(t) for t in rows], list(range(len(rows)))

    def root(i):
        return i if parent[i] == i else root(parent[i])
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return [(i, len(s), root(i)) for i, s in enumerate(sets)]


def _hub():
    """Made-up near copies that resemble their common source enough, but not each other, and short texts on one passage."""
    rng = random.Random(5)
    base = words(rng, 204)
    out = []
    for k in range(30):
        copy = list(base)
        for i in range(4):
            copy[(k * 6 + i * 50) % 204] = f"own{k}-{i}"
        out.append(" ".join(copy))
    passage = words(rng, 90)
    out += [" ".join(passage + words(rng, rng.randint(0, 40))) for _ in range(40)]
    return [*out, " ".join(base)]


@pytest.mark.parametrize("rows", [texts(1), texts(2, 100), _hub(), []], ids=["mixed", "more", "hub", "empty"])
def test_groups_equal_those_of_all_pairs(spark, rows):
    found = near_duplicates(documents(spark, rows)).collect()
    assert sorted(map(tuple, found)) == _expected(rows)


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(500, i) for i in range(100, 140)] + [(7, 7), (900, 901), (901, 900)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long").repartition(4)).collect()))
    assert found == {i: 0 for i in range(61)} | {i: 100 for i in [*range(100, 140), 500]} | {900: 900, 901: 900}
