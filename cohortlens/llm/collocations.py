"""Phrases whose words keep company more often than chance, counted from longest word windows only."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.shingles import run_hashes
from cohortlens.llm.storage import saved
from cohortlens.llm.tokens import slices

#: Characters of text per fragment of the windows, so that a fragment fits a task at any corpus size.
CHARS_PER_FRAGMENT = 1 << 23
#: Words whose windows a task counts before it sends them on.
_WORDS = 1 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _flags(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


#: What ends a piece of text, and what parts its words.
_ENDS = _flags(".,;:!?\n\v\f\r")
_GAPS = _ENDS | _flags(" \t")


def _counted(columns: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct windows (one row per word place) in sorted order, and how often each occurs."""
    if not len(counts):
        return columns, counts
    order = np.lexsort(columns[::-1])
    columns, counts = columns[:, order], counts[order]
    new = np.flatnonzero(np.concatenate([[True], (columns[:, 1:] != columns[:, :-1]).any(0)]))
    return columns[:, new], np.add.reduceat(counts, new)


def _windows(raw: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The window that begins at each word: the word and those after it in its piece, padded with 0; also where words begin and end."""
    hashes, first, end = run_hashes(raw, _GAPS)
    hashes |= np.uint64(hashes == 0)
    piece = np.concatenate([[0], np.cumsum(_ENDS[raw])])[first]
    columns = np.zeros((longest, len(hashes)), np.uint64)
    columns[0] = hashes
    for k in range(1, longest):
        same = piece[k:] == piece[:-k]
        columns[k, :len(same)] = np.where(same, hashes[k:], np.uint64(0))
    return columns, first, end


_KINDS = [("lang", pa.string()), ("fragment", pa.int64()), ("columns", pa.list_(pa.binary())), ("counts", pa.binary()),
          ("hashes", pa.list_(pa.int64())), ("words", pa.list_(pa.string()))]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, (_, t) in enumerate(_KINDS)], [n for n, _ in _KINDS])


def _cut(longest: int, fragments: int):
    """Texts to counted windows, one row per language and fragment, and to the words behind new hashes.

    All windows that begin with the same two words fall into one fragment.
    """
    def send(lang: str, parts: list[np.ndarray]) -> list[tuple]:
        columns = np.concatenate(parts, 1)
        columns, counts = _counted(columns, np.ones(columns.shape[1], np.int64))
        where = (((columns[0] * _MIX) ^ columns[1]) * _MIX >> np.uint64(32)).astype(np.int64) * fragments >> 32
        order = np.argsort(where, kind="stable")
        cuts = [0, *(np.flatnonzero(np.diff(where[order])) + 1), len(order)]
        return [(lang, int(where[order[a]]), [c[order[a:b]].tobytes() for c in columns], counts[order[a:b]].astype(np.uint32).tobytes(), None, None)
                for a, b in zip(cuts, cuts[1:]) if b > a]

    def cut(batches):
        told = np.empty(0, np.uint64)
        waiting: dict[str, list[np.ndarray]] = {}
        for whole in batches:
            for batch in slices(whole, "text", 1 << 20):
                langs, texts = (np.array(batch.column(c).to_pylist(), object) for c in ("lang", "text"))
                for lang in sorted(set(langs)):
                    data = b"\n".join([*(t.encode("utf-8", "replace") for t in texts[langs == lang]), b""])
                    columns, first, end = _windows(np.frombuffer(data, np.uint8), longest)
                    waiting.setdefault(lang, []).append(columns)
                    order = np.argsort(columns[0])
                    order = order[np.diff(columns[0][order], prepend=np.uint64(0)) != 0]
                    found = columns[0][order]
                    fresh = np.append(told, np.uint64(0))[np.searchsorted(told, found)] != found
                    told = np.sort(np.concatenate([told, found[fresh]]), kind="stable")
                    if fresh.any():
                        words = [data[first[i]:end[i]].lower().decode() for i in order[fresh]]
                        yield _batch([(None, int(found[0] % np.uint64(fragments)), None, None, found[fresh].view(np.int64), words)])
                if sum(c.shape[1] for parts in waiting.values() for c in parts) >= _WORDS:
                    for lang, parts in waiting.items():
                        yield _batch(send(lang, parts))
                    waiting.clear()
        for lang, parts in waiting.items():
            yield _batch(send(lang, parts))
    return cut


def _merged(longest: int, least: int):
    """Fragments, each complete and in turn, to windows without the words that belong to no frequent phrase.

    A window's tail is cut off where the words up to there occur fewer than
    ``least`` times; the sums over shorter windows stay as they are.  Words pass through.
    """
    names = ["lang", *(f"w{k}" for k in range(longest)), "n", "word"]

    def finish(key, parts):
        columns, counts = _counted(np.concatenate([c for c, _ in parts], 1), np.concatenate([n for _, n in parts]))
        for k in range(longest, 1, -1):
            new = np.flatnonzero(np.concatenate([[True], (columns[:k, 1:] != columns[:k, :-1]).any(0)]))
            total = np.repeat(np.add.reduceat(counts, new), np.diff(new, append=len(counts)))
            columns[k - 1, total < least] = 0
            columns, counts = _counted(columns, counts)
        return pa.RecordBatch.from_arrays([pa.array([key[0]] * len(counts), pa.string()), *(pa.array(c.view(np.int64)) for c in columns),
                                           pa.array(counts), pa.nulls(len(counts), pa.string())], names)

    def merge(batches):
        at, parts = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["words"] is not None:
                    n = len(row["words"])
                    yield pa.RecordBatch.from_arrays([pa.nulls(n, pa.string()), pa.array(row["hashes"], pa.int64()),
                                                      *(pa.nulls(n, pa.int64()) for _ in range(longest)), pa.array(row["words"], pa.string())], names)
                    continue
                if (row["lang"], row["fragment"]) != at and parts:
                    yield finish(at, parts)
                    parts = []
                at = row["lang"], row["fragment"]
                parts.append((np.stack([np.frombuffer(c, np.uint64) for c in row["columns"]]), np.frombuffer(row["counts"], np.uint32).astype(np.int64)))
        if parts:
            yield finish(at, parts)
    return merge


def _phrase_counts(docs: DataFrame, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """Phrases (lang, words as an array of hashes) with their counts, the empty phrase counting all words; and the words behind hashes."""
    slim = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    fragments = max(8, (slim.agg(F.sum(F.length("text"))).first()[0] or 0) // CHARS_PER_FRAGMENT)
    places = [f"w{k}" for k in range(longest)]
    cut = slim.mapInArrow(_cut(longest, fragments), "lang string, fragment long, columns array<binary>, counts binary, hashes array<long>, words array<string>")
    windows = saved(cut.repartition(int(fragments), "fragment").sortWithinPartitions("fragment", "lang")
                    .mapInArrow(_merged(longest, least), ", ".join(["lang string", *(f"{p} long" for p in places), "n long", "word string"])), "windows")
    sums = windows.where("word is null").rollup("lang", *places).agg(F.sum("n").alias("f"), F.grouping_id().alias("open"))
    # The grouping id of a prefix has one bit for each place that was summed over.
    size = F.lit(longest) - F.length(F.regexp_replace(F.bin("open"), "0", ""))
    counts = (sums.where(F.col("lang").isNotNull()).select("lang", F.slice(F.array(*places), F.lit(1), size).alias("words"), "f")
              .where((F.size("words") == 0) | (F.col("f") >= least) & ~F.array_contains("words", F.lit(0).cast("long"))))
    return saved(counts, "phrase-counts"), windows.where("word is not null").select(F.col("w0").alias("hash"), "word")


def _part(phrase, start, length):
    return F.slice(phrase, start, length)


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, inside_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language (``lang``) by how much more often their words stand together than apart.

    Returns lang, rank, phrase, a, l, r, n and score.  Phrases have 2 to
    ``longest`` words of one piece of text (between punctuation marks or line
    breaks; A-Z lower-cased) and occur a >= ``least`` times.  Cut in two, its parts occur
    l and r times, and the score is floor(1000000 a a / (l r)) at the cut where
    that is lowest; n counts the language's words.  A phrase is left out if a longer
    one holds it in ``inside_percent`` or more of its places.  Ties go to the more
    frequent phrase, then to the first in byte order.

    Only the longest window at each word is counted; Spark's ROLLUP sums them to all
    shorter phrases.  Null texts are empty, a null ``lang`` is ``und``.  Words
    are counted by 64-bit hashes; two words of one hash stop the job.
    """
    counts, words = _phrase_counts(docs, longest, least)
    phrase, size = F.col("words"), F.size("words")
    found = counts.where(size > 1)
    cuts = found.select("lang", "words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    left = counts.select("lang", F.col("words").alias("left"), F.col("f").alias("l"))
    right = counts.select("lang", F.col("words").alias("right"), F.col("f").alias("r"))
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "l", "r")}
    score = F.expr("cast(1000000 as decimal(7,0))") * exact["a"] * exact["a"]
    scored = (cuts.withColumns({"left": F.slice(phrase, F.lit(1), F.col("cut")), "right": F.slice(phrase, F.col("cut") + 1, size - F.col("cut"))})
              .join(left, ["lang", "left"]).join(right, ["lang", "right"])
              .withColumns({"__above": score.cast("decimal(38,0)"), "__below": (exact["l"] * exact["r"]).cast("decimal(38,0)")})
              .withColumn("score", F.expr("__above div __below"))
              .groupBy("lang", "words", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best")))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda k: F.transform(F.sequence(F.lit(1), size - k + 1), lambda i: F.slice(phrase, i, k))))
    longer = (counts.where(size > 2).select("lang", "f", F.explode(inner).alias("words")).groupBy("lang", "words").agg(F.max("f").alias("longer")))
    kept = saved(scored.join(longer, ["lang", "words"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < inside_percent * F.col("a"))), "phrases")

    spelt = kept.select("lang", "words", F.posexplode("words").alias("at", "hash"))
    names = (words.groupBy("hash").agg(F.min("word").alias("word"), F.max("word").alias("last"))
             .join(spelt.select("hash").distinct(), "hash", "left_semi")
             .select("hash", F.when(F.col("word") == F.col("last"), F.col("word")).otherwise(F.raise_error(F.lit("two words share a hash"))).alias("word")))
    texts = (spelt.join(names, "hash").groupBy("lang", "words").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelt"))
             .select("lang", "words", F.array_join(F.col("spelt.word"), " ").alias("phrase")))
    totals = counts.where(size == 0).select("lang", F.col("f").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    return (kept.join(texts, ["lang", "words"]).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(totals, "lang").select("lang", "rank", "phrase", "a", "best.l", "best.r", "n", "best.score"))
