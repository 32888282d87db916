"""Language identification by the nearest of several centroids per language."""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlens.llm.tokens import slices

#: Hashed byte trigrams; one dimension each.
DIMENSIONS = 4096
#: Lengths in characters for which the least similarity of a known text is learned.
LENGTHS = [4 << i for i in range(11)]
#: Every ASCII byte that is no letter becomes a space; bytes beyond ASCII belong to letters.
_PLAIN = np.array([b if b >= 0x80 or 97 <= b <= 122 else 32 for b in range(256)], np.uint32)


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def trigram_counts(text: str) -> np.ndarray:
    """How often each hashed trigram of lower-case letters and gaps occurs in the whole text."""
    raw = _PLAIN[np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)]
    raw = raw[np.concatenate([[True], (raw[1:] != 32) | (raw[:-1] != 32)])]
    if len(raw) < 3:
        return np.zeros(DIMENSIONS)
    codes = (raw[:-2] * np.uint32(65536) + raw[1:-1] * np.uint32(256) + raw[2:]) * np.uint32(2654435761)
    return np.bincount(codes >> np.uint32(20), minlength=DIMENSIONS).astype(float)


def _vector(text: str, idf: np.ndarray) -> np.ndarray:
    vector = np.log1p(trigram_counts(text)) * idf
    return vector / (np.linalg.norm(vector) or 1.0)


def _document_frequencies(rows: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of the rows each trigram occurs: one vector per task, summed by Spark."""
    def count(batches):
        total, n = np.zeros(DIMENSIONS, np.int64), 0
        for batch in batches:
            for text in batch.column("text").to_pylist():
                total += trigram_counts(text) > 0
                n += 1
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()]), pa.array([n])], ["seen", "n"])
    parts = rows.select("text").mapInArrow(count, "seen array<long>, n long")
    sums = (parts.select(F.posexplode(F.array_append("seen", F.col("n"))).alias("at", "seen"))
            .groupBy("at").agg(F.sum("seen").alias("seen")).collect())
    total = np.zeros(DIMENSIONS + 1)
    for row in sums:
        total[row["at"]] = row["seen"]
    return total[:-1], int(total[-1])


def _centroids(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means from mutually distant starts."""
    chosen = [int(np.argmax(vectors @ vectors.mean(0)))]
    while len(chosen) < min(k, len(vectors)):
        chosen.append(int(np.argmin((vectors @ vectors[chosen].T).max(1))))
    centres = vectors[chosen]
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centres.T, 1)
        centres = np.stack([vectors[nearest == i].sum(0) if (nearest == i).any() else c for i, c in enumerate(centres)])
        centres = centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    return centres


class LanguageModel:
    """Centroids of each language, and for each of LENGTHS the least similarity to them at which a text counts as known."""

    def __init__(self, languages: list[str], centres: np.ndarray, least: np.ndarray, idf: np.ndarray):
        self.languages, self.centres, self.least, self.idf = languages, centres, least, idf

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Nearest language, cosine, and whether the text is too far from it."""
        if not text or not has_letter(text) or not self.languages:
            return "und", 0.0, True
        near = self.centres @ _vector(text, self.idf)
        best = int(np.argmax(near))
        score = float(min(1.0, max(0.0, near[best])))
        return self.languages[best], score, bool(score < self.least[best][max(0, bisect_right(LENGTHS, len(text)) - 1)])


def fit_languages(labelled: DataFrame, rows_per_language: int = 1000, centroids: int = 4, slack: float = 0.5) -> LanguageModel:
    """Learn from doc_id, ``text`` and ``lang``; rows lacking either, or any letter, take no part.

    Trigram weights use every row.  The centroids of a language are clustered
    from about ``rows_per_language`` of its rows, chosen by a hash of doc_id
    (all rows of a rarer language).  Short texts are less similar to any centroid,
    so the beginnings of these rows at several lengths show what to expect: texts
    are rejected below ``slack`` times what 99 % of the beginnings of their length reach.
    """
    labelled = labelled.select("doc_id", "text", "lang").where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    seen, n = _document_frequencies(labelled)
    idf = np.log((1 + n) / (1 + seen)) + 1
    share = F.create_map(*(F.lit(x) for lang, size in sizes.items() for x in (lang, rows_per_language / size))) if sizes else F.lit(None)
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.element_at(share, F.col("lang")) * (1 << 30)) if sizes else labelled

    def cluster(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack([_vector(t, idf) for t in rows["text"]])
        centres = _centroids(vectors, centroids)
        least: list[float] = []
        for length in LENGTHS:
            near = [(centres @ _vector(t[:length], idf)).max() for t in rows["text"] if len(t) >= length and has_letter(t[:length])]
            # Where few rows are that long, the cut for shorter texts holds.
            known = slack * float(np.quantile(near, 0.01)) if len(near) >= 20 or near and not least else 0.0
            least.append(max(known, *least[-1:], 1e-9))
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centre": list(centres), "least": [least] * len(centres)})
    rows = chosen.groupBy("lang").applyInPandas(cluster, "lang string, centre array<double>, least array<double>").collect()
    rows = sorted(rows, key=lambda r: r["lang"])
    centres = np.array([r["centre"] for r in rows]).reshape(-1, DIMENSIONS)
    return LanguageModel([r["lang"] for r in rows], centres, np.array([r["least"] for r in rows]), idf)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred, score (cosine, 0 to 1) and rejected to every document, from its whole text alone.

    ``und`` stands for a null text or one without letters.  ``rejected`` marks
    those and texts too far from every language.  Existing columns of these
    names are replaced.
    """
    docs = docs.drop("lang_pred", "score", "rejected")

    def predict(batches):
        for whole in batches:
            for batch in slices(whole, "text"):
                found = [model.predict(t) for t in batch.column("text").to_pylist()]
                columns = [pa.array(c, t) for c, t in zip(zip(*found), (pa.string(), pa.float64(), pa.bool_()))]
                yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "lang_pred", "score", "rejected"])
    schema = StructType(list(docs.schema)).add("lang_pred", "string").add("score", "double").add("rejected", "boolean")
    return docs.mapInArrow(predict, schema)
