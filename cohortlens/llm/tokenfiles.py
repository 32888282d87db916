"""Token ids of a corpus as Parquet list columns that allow selective reads."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.tokens import checksum, lasting_encoder, slices

_ROWS = "doc_id long, n_tokens long, part int, start_in_part long, token_ids array<int>"


def _encode_rows(tokenizer_file: str, end_id: int):
    def encode(batches):
        encoder = lasting_encoder(tokenizer_file)
        part, start = TaskContext.get().partitionId(), 0
        for whole in batches:
            for batch in slices(whole, "text"):
                ids, bounds = encoder.encode(batch.column("text"))
                # One end id after each document's own ids.
                n = batch.num_rows
                out = np.full(len(ids) + n, end_id, np.int32)
                out[np.arange(len(ids)) + np.repeat(np.arange(n), np.diff(bounds))] = ids
                ends = bounds + np.arange(n + 1)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id"), pa.array(np.diff(ends)), pa.array(np.full(n, part, np.int32)),
                    pa.array(start + ends[:-1]), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(out)),
                ], ["doc_id", "n_tokens", "part", "start_in_part", "token_ids"])
                start += int(ends[-1])
    return encode


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0,
                      row_group_bytes: int = 32 << 20, page_bytes: int = 256 << 10) -> None:
    """Encode every whole text and write one row per document, in ascending ``doc_id`` order.

    Documents are range-partitioned by id, so each file holds a run of ids and
    each row group a narrower one; Parquet's row-group statistics and page
    indexes then let a reader fetch single documents, or only the small
    metadata columns, without touching the rest.  Token ids are dictionary-encoded;
    the ascending integer columns get delta encoding (format version 2).

    A null text is empty and gets the end id alone; a null ``doc_id`` sorts
    first; rows sharing an id are all kept, in no set order among themselves.
    """
    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = slim.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (ordered.mapInArrow(_encode_rows(tokenizer_file, end_id), _ROWS)
     .write.option("compression", "zstd")
     .option("parquet.writer.version", "v2")
     .option("parquet.enable.dictionary", "true")
     .option("parquet.block.size", row_group_bytes)
     .option("parquet.page.size", page_bytes)
     .parquet(f"{path}/tokens"))
    files = docs.sparkSession.read.schema(_ROWS).parquet(f"{path}/tokens")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    (files.groupBy("part").agg(F.sum("n_tokens").alias("total"))
     .select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
     .write.parquet(f"{path}/starts"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and token_ids of the files at ``path``.

    Files store offsets from their own beginning; a small table beside them, one
    row per file, turns these into offsets in the corpus.
    """
    files = spark.read.schema(_ROWS).parquet(f"{path}/tokens")
    bases = spark.read.schema("part int, base long").parquet(f"{path}/starts")
    return files.join(bases, "part").select(
        "doc_id", (F.col("base") + F.col("start_in_part")).alias("start"), "n_tokens", "token_ids")


def token_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``token_ids`` by their CRC-32 as little-endian unsigned 32-bit integers."""
    def digest(batches):
        for batch in batches:
            ids = batch.column("token_ids")
            flat, ends = ids.flatten().to_numpy(), np.asarray(ids.offsets) - ids.offsets[0].as_py()
            sums = pa.array([checksum(flat[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"), sums],
                ["doc_id", "start", "n_tokens", "ids_crc32"])
    return (tokens.select("doc_id", "start", "n_tokens", "token_ids")
            .mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long"))
