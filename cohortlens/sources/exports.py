"""Readers for raw participant exports, turning them into the long tables the jobs read.

Export files are text with one row per participant and one column per
``f.<field>.<visit>.<slot>`` (Latin-1, tab-separated).  Each file is read with
its own header -- headers differ between files, so one globbed read would
misassign columns -- and unpivoted to long form; the per-file frames are
unioned.  ``NA`` and empty cells are NULL.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import clean_text, parse_iso_date
from .sinks import hadoop_glob

JUNK_COLUMNS = ("Unnamed: 0", "Unnamed:", "Identifier")
ID_COLUMN = "f.eid"
FIELD_COLUMN = re.compile(r"^f\.(\d+)\.(\d+)\.(\d+)$")


def _read_tsv(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """A tab-separated export; lines with too many or too few cells are skipped.

    Column pruning is off, since Spark would otherwise not see a line's extra cells.
    """
    return (spark.read.option("sep", "\t").option("header", True).option("encoding", encoding)
            .option("nullValue", "NA").option("mode", "DROPMALFORMED").option("columnPruning", False).csv(path))


def _q(name: str) -> str:
    return f"`{name}`"


def read_field_file(spark: SparkSession, path: str, delivered_at=None) -> DataFrame:
    """One field export file as ``(eid, field_id, instance, array_index, value, delivered_at)``.

    The first junk column found (a row number or identifier column) is dropped;
    participants whose cells are all empty keep no rows, as in the long table.
    """
    df = _read_tsv(spark, path)
    for junk in JUNK_COLUMNS:
        if junk in df.columns:
            df = df.drop(junk)
            break
    cols = [c for c in df.columns if FIELD_COLUMN.match(c)]
    if not cols:
        raise ValueError(f"no f.<field>.<visit>.<slot> columns in {path}")
    long = df.select(F.col(_q(ID_COLUMN)).cast("long").alias("eid"),
                     F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(_q(c)).cast("string").alias("value"))
                                         for c in cols])).alias("cell"))
    parts = F.split(F.col("cell.name"), r"\.")
    stamp = F.lit(delivered_at).cast("timestamp_ntz") if delivered_at is not None else F.lit(None).cast("timestamp_ntz")
    return long.select("eid", parts[1].cast("int").alias("field_id"), parts[2].cast("int").alias("instance"),
                       parts[3].cast("int").alias("array_index"), F.col("cell.value").alias("value"),
                       stamp.alias("delivered_at")).where(F.col("value").isNotNull())


def field_files(spark: SparkSession, folder: str, manifest: Sequence[str] | None = None) -> list[str]:
    """Field export files of a folder (``f.*``), or only those named in ``manifest``."""
    found = hadoop_glob(spark, f"{folder.rstrip('/')}/f.*")
    if manifest is None:
        return found
    wanted = {m.strip() for m in manifest if m.strip()}
    return [p for p in found if p.rsplit("/", 1)[-1] in wanted]


def read_field_files(spark: SparkSession, paths: Sequence[str], delivered_at=None) -> DataFrame:
    """Union of per-file long tables (each file read with its own header)."""
    frames = [read_field_file(spark, p, delivered_at) for p in paths]
    if not frames:
        raise ValueError("no field files given")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _slot_columns(df: DataFrame) -> list[tuple[str, int]]:
    out = []
    for c in df.columns:
        m = re.search(r"\.(\d+)$", c)
        if c != ID_COLUMN and m and c.startswith("f."):
            out.append((c, int(m.group(1))))
    return out


def _wide_slots(spark: SparkSession, path: str, value_name: str) -> DataFrame:
    df = _read_tsv(spark, path)
    df = df.drop(df.columns[0]) if df.columns[0] != ID_COLUMN else df
    slots = _slot_columns(df)
    cells = F.explode(F.array(*[F.struct(F.lit(i).alias("slot"), F.col(_q(c)).cast("string").alias("v")) for c, i in slots]))
    return (df.select(F.col(_q(ID_COLUMN)).cast("long").alias("eid"), cells.alias("c"))
            .where(F.col("c.v").isNotNull())
            .select("eid", F.col("c.slot").cast("int").alias("array_index"), F.col("c.v").alias(value_name)))


def read_diagnosis_codes(spark: SparkSession, path: str) -> DataFrame:
    """Wide diagnosis-code export (first column discarded) as ``(eid, array_index, code)``."""
    return _wide_slots(spark, path, "code").withColumn("code", clean_text("code"))


def read_diagnosis_dates(spark: SparkSession, path: str) -> DataFrame:
    """Wide diagnosis-date export as ``(eid, array_index, event_date)``; ``+`` stays as the unknown marker."""
    return _wide_slots(spark, path, "event_date").withColumn("event_date", F.trim("event_date"))


def read_baseline_dates(spark: SparkSession, path: str, column: str = "f.53.0.0") -> DataFrame:
    """First-assessment dates ``(eid, assessment_date)``; other columns are not read."""
    df = _read_tsv(spark, path)
    return df.select(F.col(_q(ID_COLUMN)).cast("long").alias("eid"),
                     parse_iso_date(F.trim(F.col(_q(column)))).alias("assessment_date"))


def read_codings(spark: SparkSession, path: str) -> DataFrame:
    """Coding table ``(coding, value, meaning)`` from a Latin-1 CSV; malformed lines are skipped."""
    df = (spark.read.option("header", True).option("encoding", "ISO-8859-1").option("escape", '"')
          .option("mode", "DROPMALFORMED").schema("Coding int, Value string, Meaning string").csv(path))
    return df.select(F.col("Coding").alias("coding"), F.col("Value").alias("value"), F.col("Meaning").alias("meaning"))


def read_data_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Field dictionary ``(field_id, field, value_type, coding)`` from the four named CSV columns."""
    df = (spark.read.option("header", True).option("escape", '"').option("mode", "DROPMALFORMED").csv(path))
    return df.select(F.col("FieldID").try_cast("int").alias("field_id"), F.col("Field").alias("field"),
                     F.col("ValueType").alias("value_type"), F.col("Coding").try_cast("int").alias("coding"))


def write_csv_stage(df: DataFrame, out_dir: str) -> None:
    """Header-bearing CSV stage of a table (read back with ``read_csv_stage`` and the same schema)."""
    df.write.option("header", True).csv(out_dir)


def read_csv_stage(spark: SparkSession, path: str, schema, limit: int | None = None) -> DataFrame:
    """Re-read a CSV stage with a declared schema; ``limit`` reads a debug sample of rows."""
    df = spark.read.option("header", True).schema(schema).csv(path)
    return df.limit(limit) if limit is not None else df
