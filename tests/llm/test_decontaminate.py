"""Benchmark passages against a word-by-word search."""

from __future__ import annotations

import random
import re

from cohortlens.llm.decontaminate import mark_contamination
from tests.llm.corpus import documents, texts, words


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(text, items):
    own, hit, ids = _words(text), set(), set()
    for item_id, item in items:
        item = _words(item)
        width = min(13, len(item))
        for s in range(len(item) - width + 1 if item else 0):
            for at in range(len(own) - width + 1):
                if own[at:at + width] == item[s:s + width]:
                    hit |= set(range(at, at + width))
                    ids |= {item_id} - {None}
    return len(own), len(hit), sorted(ids), bool(hit) and 20 * len(hit) >= len(own)


def test_hits_equal_a_word_by_word_search(spark):
    rng = random.Random(3)
    items = [(i, " ".join(words(rng, rng.randint(13, 40)))) for i in range(12)]
    items += [(20, "Only four, rare-ish words"), (21, "w0"), (22, None), (23, "..."), (None, " ".join(words(rng, 20))), (0, items[0][1]), (24, "gone " * 14)]
    rows = texts(4, 30)
    for item_id, item in items[:12]:
        part = item.split(" ")
        start = rng.randint(0, len(part) - 13)
        rows += ["(" + item.upper() + ")", " ".join(words(rng, 50) + part[start:start + 13] + words(rng, 9)),
                 " ".join(words(rng, 5) + part[:12] + words(rng, 5)), "\n".join([item, item, item[:-1]])]
    rows += [items[16][1], "here are only four rare ish words", "gone " * 40]
    found = mark_contamination(documents(spark, rows).selectExpr("*", "1 as n_hit", "2 as places"), spark.createDataFrame(items, "item_id long, text string"))
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], sorted(r["item_ids"]), r["contaminated"]) for r in found.collect()}
    assert got == {i: _expected(t, items) for i, t in enumerate(rows)}


def test_a_passage_with_a_changed_word_is_near(spark):
    item = " ".join(f"t{i}" for i in range(20))
    rows = [item.replace("t9 ", "other "), item, "t3 t15 t9 t1"]
    found = mark_contamination(documents(spark, rows), spark.createDataFrame([(5, item)], "item_id long, text string"))
    got = {r["doc_id"]: (r["n_hit"], r["item_ids"], r["near_item_ids"]) for r in found.collect()}
    assert got == {0: (0, [], [5]), 1: (20, [5], []), 2: (0, [], [])}


def test_one_word_changed_inserted_or_missing_is_near(spark):
    """Every item is looked for in documents that hold it with one edit and nothing else of it."""
    rng = random.Random(8)
    items, rows, edits = [], [], []
    for i in range(60):
        item = words(rng, rng.randint(12, 16)) + [f"rare{i}"]
        rng.shuffle(item)
        items.append((i, " ".join(item)))
        at = rng.randint(3, len(item) - 4)
        for edited in (item[:at] + [f"new{i}"] + item[at + 1:], item[:at] + [f"more{i}"] + item[at:], item[:at] + item[at + 1:]):
            rows.append(" ".join(words(rng, 30) + edited + words(rng, 30)))
            edits.append(i)
    clean = texts(9, 60)
    found = mark_contamination(documents(spark, rows + clean), spark.createDataFrame(items, "item_id long, text string"))
    # An edit near the end of a long item leaves a whole passage, which is an exact match.
    got = {r["doc_id"]: r["near_item_ids"] + r["item_ids"] for r in found.collect()}
    assert sum(i in got[k] for k, i in enumerate(edits)) >= 0.95 * len(edits)
    assert not any(got[len(rows) + k] for k in range(len(clean)))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r["n_words"] for r in mark_contamination(documents(spark, ["a b"]), none).collect()] == [2]
    assert mark_contamination(documents(spark, []), none).count() == 0
