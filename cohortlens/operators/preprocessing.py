"""Fitted preprocessing: one small table of columns, applied to any participants by one join.

``fit_columns`` reads the fit rows only and returns one row per field with what
scoring needs: its levels, mode, median and range, and where its model columns
begin.  ``encoded_cells`` joins that table to typed cells and computes each
cell's model values in place, so new participants are treated exactly like the
fit rows and nothing is refitted.  The table is plain data and can be stored as
Parquet beside the model.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import small_table
from .features import medians, modes
from .fields import CATEGORICAL_TYPES, field_name

# Model columns are ordered by role, then field, then level.
CATEGORICAL, NUMERIC, SENTINEL = 0, 1, 2


def role_cells(table: DataFrame, metadata: DataFrame) -> DataFrame:
    """``(eid, field_id, role, text, num)`` of a cleaned table's modelled fields.

    A sentinel field's -1 counts as missing; fields that are neither
    categorical, continuous nor sentinel fields are left out.
    """
    role = (F.when(F.col("is_sentinel_field"), F.lit(SENTINEL))
            .when(F.col("value_type").isin(*CATEGORICAL_TYPES), F.lit(CATEGORICAL))
            .when(F.col("value_type") == "Continuous", F.lit(NUMERIC)))
    missing = F.col("is_sentinel_field") & (F.col("num_value") == -1)
    return (table.join(metadata.select("field_id", "value_type"), "field_id", "left")
            .select(F.col("eid").cast("long").alias("eid"), "field_id", role.alias("role"), F.col("text_value").alias("text"),
                    F.when(~missing, F.col("num_value")).alias("num"))
            .where(F.col("role").isNotNull()))


def fit_columns(cells: DataFrame, route: str) -> DataFrame:
    """The fitted fields of ``role_cells`` output for ``linear`` or ``tree`` models.

    Columns: ``route, field_id, role, levels, mode, median, lo, hi, names, start``.
    ``levels`` are sorted; for linear models a two-level field drops the first.
    ``names`` are the field's model columns and ``start`` the position of the first.
    """
    if route not in ("linear", "tree"):
        raise ValueError("route must be 'linear' or 'tree'")
    is_cat = F.col("role") == CATEGORICAL
    ranges = cells.groupBy("field_id", "role").agg(
        F.array_sort(F.collect_set(F.when(is_cat, F.col("text")))).alias("levels"),
        F.min("num").alias("lo"), F.max("num").alias("hi"))
    fitted = (ranges.join(modes(cells.where(is_cat), "text"), "field_id", "left")
              .join(medians(cells.where(~is_cat), "num"), "field_id", "left"))
    # A sentinel field without any other value keeps the sentinel.
    filler = F.when(F.col("role") == SENTINEL, F.lit(-1.0))
    fitted = fitted.select("field_id", "role", "levels", "mode",
                           *[F.coalesce(F.col(c), filler).alias(c) for c in ("median", "lo", "hi")])
    name = field_name("field_id")
    if route == "linear":
        fitted = fitted.withColumn("levels", F.when(F.size("levels") == 2, F.slice("levels", 2, 1)).otherwise(F.col("levels")))
        names = F.when(is_cat, F.transform("levels", lambda v: F.concat(name, F.lit("="), v))).otherwise(F.array(name))
    else:
        names = F.array(name)
    before = Window.partitionBy("route").orderBy("role", "field_id").rowsBetween(Window.unboundedPreceding, -1)
    return (fitted.withColumn("route", F.lit(route)).withColumn("names", names)
            .withColumn("start", F.coalesce(F.sum(F.size("names")).over(before), F.lit(0)).cast("int"))
            .select("route", "field_id", "role", "levels", "mode", "median", "lo", "hi", "names", "start"))


def encoded_cells(cells: DataFrame, columns: DataFrame) -> DataFrame:
    """``(route, eid, names, start, values)``: each cell's values in the fitted columns of its field.

    Missing values take the fitted mode or median, unseen levels are 0 in all
    indicators (the mode's code for trees), and scaled values are not clipped.
    """
    text, num = F.coalesce("text", "mode"), F.coalesce("num", "median")
    indicators = F.transform("levels", lambda v: F.when(v == text, 1.0).otherwise(0.0))
    place = F.array_position("levels", text)
    code = F.when(place > 0, place).otherwise(F.array_position("levels", F.col("mode"))) - 1
    scaled = F.when(F.col("hi") == F.col("lo"), F.when(num.isNotNull(), F.lit(0.0))) \
        .otherwise((num - F.col("lo")) / (F.col("hi") - F.col("lo")))
    linear = F.col("route") == "linear"
    values = (F.when(linear & (F.col("role") == CATEGORICAL), indicators)
              .when(linear, F.array(scaled))
              .when(F.col("role") == CATEGORICAL, F.array(code.cast("double")))
              .otherwise(F.array(num)))
    return (cells.drop("role").join(columns, "field_id", "inner")
            .select("route", "eid", "names", "start", values.alias("values")))


def feature_matrix(encoded: DataFrame) -> DataFrame:
    """Long form ``(route, eid, feature, position, value)`` of encoded cells."""
    return (encoded.select("route", "eid", "start", F.posexplode(F.arrays_zip("names", "values")).alias("i", "c"))
            .select("route", "eid", F.col("c.names").alias("feature"), (F.col("start") + F.col("i")).cast("int").alias("position"),
                    F.col("c.values").alias("value")))


def feature_vectors(encoded: DataFrame) -> DataFrame:
    """``(eid, features)``: one vector per participant, gathered from one array per field."""
    parts = F.array_sort(F.collect_list(F.struct("start", "values")))
    values = F.flatten(F.transform(parts, lambda p: p["values"]))
    return (encoded.where(F.size("names") > 0).groupBy("eid").agg(values.alias("x"))
            .select("eid", array_to_vector(F.transform("x", lambda v: F.coalesce(v, F.lit(0.0)))).alias("features")))


def linear_vectors(rows: DataFrame, tree_columns: DataFrame, linear_columns: DataFrame) -> DataFrame:
    """Turn the ``tree`` features of ``(eid, copy, label, features)`` into ``linear`` ones.

    Resampling works on category codes, so that a synthetic row has one level of
    each field; its indicators and scaled values are made afterwards.
    """
    key = F.struct("eid", "copy", "label").alias("eid")
    values = rows.select(key, F.posexplode(vector_to_array("features")).alias("start", "num"))
    level = F.get("levels", F.col("num").cast("int"))
    cells = (values.join(tree_columns.select("start", "field_id", "role", "levels"), "start")
             .select("eid", "field_id", "role", F.when(F.col("role") == CATEGORICAL, level).alias("text"), "num"))
    return feature_vectors(encoded_cells(cells, linear_columns)).select("eid.*", "features")


def column_names(columns: DataFrame) -> list[str]:
    """Model column names in position order (catalogue-sized)."""
    return [n for r in columns.select("names").orderBy("start", F.size("names")).collect() for n in r.names]


def fitted(cells: DataFrame, route: str) -> DataFrame:
    """``fit_columns``, computed once and small enough to be sent to every task."""
    return small_table(fit_columns(cells, route))
