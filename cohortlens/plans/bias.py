"""Data-bias jobs on baseline fields: correlation matrix and proxy features of protected flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.cells import baseline_numbers
from ..operators.correlation import pairwise_pearson
from ..operators.fields import NUMERIC_TYPES
from ..operators.scores import attribute_values, protected_flags
from ..sources.tables import Tables
from .defaults import ATTRIBUTES


def numeric_variables(spark: SparkSession, base_dir: str, attributes=ATTRIBUTES) -> tuple[DataFrame, list[str]]:
    """One row per participant: every numeric dictionary field ``F<id>`` plus the protected flags."""
    t = Tables(spark, base_dir)
    ids = sorted(int(r.field_id) for r in t.field_dictionary.where(F.col("value_type").isin(*NUMERIC_TYPES))
                 .select("field_id").collect())
    cells = baseline_numbers(t.field_values, ids)
    wide = cells.groupBy("eid").agg(*[F.max(F.when(F.col("field_id") == i, F.col("value"))).alias(f"F{i}") for i in ids])
    people = t.field_values.select("eid").distinct()
    raw = people.join(wide, "eid", "left")
    per_attr = people.join(attribute_values(t.field_values, attributes), "eid", "left")
    flags = protected_flags(per_attr, attributes).select("eid", *[a.flag_col for a in attributes])
    table = raw.join(flags, "eid", "inner")
    variables = [f"F{i}" for i in ids] + [a.flag_col for a in attributes]
    return table.select(*[F.col(v).cast("double") for v in variables]), variables


def correlation_matrix(spark: SparkSession, base_dir: str, attributes=ATTRIBUTES) -> DataFrame:
    """Pairwise-complete Pearson r between numeric baseline fields and protected flags."""
    table, variables = numeric_variables(spark, base_dir, attributes)
    return pairwise_pearson(table, variables)


def proxy_features(spark: SparkSession, base_dir: str, attributes=ATTRIBUTES, top: int = 10) -> DataFrame:
    """For each flag, the ``top`` variables most correlated with it in absolute value (its own source excluded)."""
    corr = correlation_matrix(spark, base_dir, attributes).where(F.col("r").isNotNull())
    flag_rows = []
    for a in attributes:
        f, src = a.flag_col, f"F{a.field_id}"
        mine = corr.where((F.col("var_a") == f) | (F.col("var_b") == f))
        other = F.when(F.col("var_a") == f, F.col("var_b")).otherwise(F.col("var_a"))
        flag_rows.append(mine.select(F.lit(f).alias("flag"), other.alias("variable"), "r").where(F.col("variable") != src))
    cand = flag_rows[0]
    for x in flag_rows[1:]:
        cand = cand.unionByName(x)
    w = Window.partitionBy("flag").orderBy(F.desc(F.abs("r")), "variable")
    top_rows = cand.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
    titles = Tables(spark, base_dir).field_dictionary.select(
        F.concat(F.lit("F"), F.col("field_id").cast("string")).alias("variable"), F.col("field").alias("title"))
    return top_rows.join(titles, "variable", "left").select("flag", "rank", "variable", "title", "r")
