"""Corpus jobs over a folder of tables: each takes (spark, base_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import (chat, clusters, collocations, copies, decontaminate, jaccard, language, linededup, packing, shards, tokenfiles,
                            urls, vectors)
from cohortlens.llm.storage import fresh_path

#: Addresses allowed and blocked: host, path, verdict.
URL_RULES = [
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"), ("com", "/de/", "block"),
]


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest other vectors by cosine of every fiftieth embedding."""
    return vectors.nearest_vectors(_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def line_deduplicated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without the blocks of lines that an earlier document has."""
    return linededup.delete_repeated_lines(_table(spark, base_dir, "documents"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations for training and digest what the formatted texts hold."""
    return chat.conversation_digests(chat.format_conversations(turns))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    return jaccard.near_duplicates(_table(spark, base_dir, "documents"))


def tokenized_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token files and return each one's place and checksum, read back from them."""
    path = fresh_path(spark, "token-files")
    tokenfiles.write_token_files(_table(spark, base_dir, "documents"), path, tokenizer_file())
    return tokenfiles.token_checksums(tokenfiles.read_token_files(spark, path))


def judged_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(_table(spark, base_dir, "pages").select("page_id", "url"), rules)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language.fit_languages(docs.where(~held_out))
    return (language.identify_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, base_dir, "documents"), tokenizer_file())


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents shuffled into 40 shards whose row counts differ by one at most."""
    return (shards.shard_documents(_table(spark, base_dir, "documents"), 40)
            .withColumns({"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")})
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    found = decontaminate.mark_contamination(_table(spark, base_dir, "documents").select("doc_id", "text"), _table(spark, base_dir, "benchmark"))
    ids = F.array_join(F.array_sort(F.transform("item_ids", lambda x: x.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), "contaminated", "near_item_ids")


def clustered_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cluster of every embedding among forty, with how tight each cluster is."""
    assigned, centroids = clusters.cluster_vectors(_table(spark, base_dir, "embeddings"))
    tight = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    about = (tight.join(centroids, "cluster").crossJoin(tight.agg(F.sum("cluster_inertia").alias("inertia")))
             .withColumn("centroid_sha256", F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)).drop("centroid"))
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def copied_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents say the same as others, and which one of each group stays."""
    return copies.mark_copies(_table(spark, base_dir, "documents"))


def common_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language."""
    return collocations.collocations(_table(spark, base_dir, "documents"))
