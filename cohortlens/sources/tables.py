"""Readers for the delivered participant tables.

Each table is read with a declared schema, so a delivery that drifts in type
fails loudly instead of silently changing the meaning of a column.  Only the
columns a job selects are read: Parquet column pruning and filter pushdown
reach the scan because every reader returns a plain ``spark.read`` plan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "field_values": T.StructType([
        T.StructField("eid", T.LongType()),
        T.StructField("field_id", T.IntegerType()),
        T.StructField("instance", T.IntegerType()),
        T.StructField("array_index", T.IntegerType()),
        T.StructField("value", T.StringType()),
        T.StructField("delivered_at", T.TimestampNTZType()),
    ]),
    "diag_codes": T.StructType([
        T.StructField("eid", T.LongType()),
        T.StructField("array_index", T.IntegerType()),
        T.StructField("code", T.StringType()),
    ]),
    "diag_dates": T.StructType([
        T.StructField("eid", T.LongType()),
        T.StructField("array_index", T.IntegerType()),
        T.StructField("event_date", T.StringType()),
    ]),
    "baseline_visits": T.StructType([
        T.StructField("eid", T.LongType()),
        T.StructField("assessment_date", T.DateType()),
        T.StructField("centre_id", T.IntegerType()),
    ]),
    "risk_scores": T.StructType([
        T.StructField("eid", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("outcome", T.IntegerType()),
        T.StructField("scored_at", T.TimestampNTZType()),
    ]),
    "codings": T.StructType([
        T.StructField("coding", T.IntegerType()),
        T.StructField("value", T.StringType()),
        T.StructField("meaning", T.StringType()),
    ]),
    "field_dictionary": T.StructType([
        T.StructField("field_id", T.IntegerType()),
        T.StructField("field", T.StringType()),
        T.StructField("value_type", T.StringType()),
        T.StructField("coding", T.IntegerType()),
        T.StructField("units", T.StringType()),
    ]),
    "field_categories": T.StructType([
        T.StructField("cat_code", T.IntegerType()),
        T.StructField("cat_name", T.StringType()),
        T.StructField("field_ids", T.ArrayType(T.IntegerType())),
    ]),
    "field_pages": T.StructType([
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("html", T.StringType()),
    ]),
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under a delivery folder."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one delivered table, with its declared schema when one is known."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor for the tables of one delivery folder: ``Tables(spark, d).risk_scores``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
