"""A training corpus from raw documents, in five stages that each read what the one before has written."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import decontaminate, jaccard, language, linededup, packing
from cohortlens.llm.queries import tokenizer_file
from cohortlens.llm.storage import saved


def _judged(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``judge`` to doc_id and text; the other columns pass by it, so that none can clash with what it adds."""
    own = ["doc_id", "text"]
    rest = F.struct(F.lit(0).alias("__none"), *[c for c in docs.columns if c not in own]).alias("__rest")
    found = judge(docs.select(*own, rest))
    return found.select([F.col(c) if c in own else F.col("__rest")[c].alias(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those far from every language of the labelled ones."""
    model = language.fit_languages(docs)
    return _judged(docs, lambda texts: language.identify_languages(texts, model).where("not rejected"))


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete blocks of lines that an earlier document has, and documents of which nothing is left."""
    left = _judged(docs, lambda texts: linededup.delete_repeated_lines(texts).where((F.col("deleted_lines") == 0) | F.col("text").rlike(r"\S")))
    n_chars = {"n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return left.withColumns(n_chars)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Of rows that share a doc_id none is dropped unless all of them are near duplicates of other documents.
    """
    found = jaccard.near_duplicates(docs).groupBy("doc_id").agg(F.every(F.col("doc_id") != F.col("component_id")).alias("copied"))
    return docs.join(saved(found.where("copied").select("doc_id"), "dropped"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of benchmark passages to a twentieth or more."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _judged(docs, lambda texts: decontaminate.mark_contamination(texts, benchmark).where("not contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 1024."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("language", keep_known_languages),
    ("lines", delete_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
