"""The corpus pipeline from raw documents to packed sequences, on made-up tables."""

from __future__ import annotations

import os
import random
import tempfile

import corpus_pipeline
from cohortlens.llm.storage import saved
from tests.llm.corpus import words


def _documents(rng):
    # Made-up texts: two plain ones, a near copy, one that repeats lines, a benchmark passage and one without letters.
    def lines(n):
        return "\n".join(" ".join(words(rng, 12)) for _ in range(n))
    plain, other, item = lines(8), lines(6), " ".join(words(rng, 30))
    near = plain.replace("\n", " ").split(" ")
    near[40] = "changed"
    rows = [(1, plain), (2, other), (3, " ".join(near)), (4, "own words here\n" + "\n".join(other.split("\n")[1:5])), (5, item), (6, "12 34"), (7, None)]
    rows += [(8, lines(7)), (8, plain.replace("\n", " ")), (9, lines(5))]
    return rows, item


def test_stages_keep_clean_documents_and_all_their_columns(spark):
    rows, item = _documents(random.Random(4))
    schema = "doc_id long, text string, lang string, source string, n_chars int, score int, n_hit int, deleted_lines string"
    docs = spark.createDataFrame([(i, t, "en", f"s{i}", len(t or ""), 100, 7, "kept") for i, t in rows], schema).repartition(3)
    folder = tempfile.mkdtemp(prefix="corpus-")
    docs.write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), "stage")
        assert docs.columns == [c.split(" ")[0] for c in schema.split(", ")]
        found = docs.collect()
        assert {(r["score"], r["n_hit"], r["deleted_lines"]) for r in found} == {(100, 7, "kept")}
        assert all(r["source"] == f"s{r['doc_id']}" and r["n_chars"] == len(r["text"]) for r in found)
        left[name] = sorted(r["doc_id"] for r in found)
    # Document 8 has a row of its own beside a near copy: both stay.
    assert left == {"language": [1, 2, 3, 4, 5, 8, 8, 9], "lines": [1, 2, 3, 4, 5, 8, 8, 9], "near duplicates": [1, 2, 4, 5, 8, 8, 9],
                    "benchmark": [1, 2, 4, 8, 8, 9]}
    assert {r["text"] for r in found if r["doc_id"] == 4} == {"own words here"}
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in packed} == {1, 2, 4, 8, 9} and all(r["offset"] + r["length"] <= 1024 for r in packed)
