"""Small made-up texts with copies, shared passages and odd rows, and frames built from them."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string"
ODD_TEXTS = [None, "", " ", "\n\n", "?!", "one", "One  two\tthree", "ÉCOLE école \u00a0 straße", "日本語 テキスト", "a" * 3000, "x\x00y z",
             "1 2 3 4 5 6 7", "it's don't ' 's"]


def words(rng: random.Random, n: int, vocabulary: int = 4000) -> list[str]:
    """Random words, the first ones of the vocabulary being common."""
    return [f"w{int(vocabulary * rng.random() ** 3)}" for _ in range(n)]


def texts(seed: int = 0, n: int = 60) -> list[str | None]:
    """Texts with exact copies, near copies at all similarities, shared lines, and the odd ones."""
    rng = random.Random(seed)
    out: list[str | None] = []
    passage = " ".join(words(rng, 60))
    for _ in range(n):
        base = words(rng, rng.randint(5, 160))
        out.append(" ".join(base))
        for _ in range(rng.choice([0, 0, 1, 4])):
            near = list(base)
            for _ in range(rng.randint(0, max(1, len(near) // 25))):
                near[rng.randrange(len(near))] = f"new{rng.random()}"
            out.append(" ".join(near))
        if rng.random() < 0.3:
            out.append("\n".join([" ".join(words(rng, 12)), passage, " ".join(words(rng, rng.randint(0, 30)))]))
    out += ODD_TEXTS + ODD_TEXTS
    rng.shuffle(out)
    return out


def documents(spark: SparkSession, rows: list[str | None], **more) -> DataFrame:
    """A documents table over several partitions."""
    frame = spark.createDataFrame([(i, t, "en" if i % 2 else None, "made-up") for i, t in enumerate(rows)], DOCUMENTS)
    return frame.repartition(5)
