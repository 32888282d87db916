"""Feature jobs: imputation, scaling, encoding, the model matrix, quantile flags and histograms."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features as ft
from ..operators import fields as fl
from ..operators import preprocessing as pp
from ..operators.cells import baseline_numbers
from ..operators.metrics import equal_width_bins, exact_quantile
from ..sources.tables import Tables
from ..session import materialize, small_table
from .cohort import FieldContext, clean_parts


def _ids(df: DataFrame) -> list[int]:
    """Catalogue-sized list of field ids."""
    return sorted(int(r.field_id) for r in df.select("field_id").distinct().collect())


def categorical_cells(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, list[int]]:
    """Decoded baseline cells of categorical fields, the same with every gap as NULL, and the field ids.

    The build is read by several steps, so it is kept, one row per participant.
    """
    ctx = FieldContext(spark, base_dir)
    build = fl.baseline_table(ctx.t.field_values, ctx.metadata, ctx.lookup)
    cat_meta = ctx.metadata.where(F.col("value_type").isin(*fl.CATEGORICAL_TYPES)).select("field_id")
    marked = build.join(F.broadcast(cat_meta.withColumn("categorical", F.lit(True))), "field_id", "left")
    people, ids = materialize(fl.by_participant(marked, F.col("categorical"))), _ids(cat_meta)
    return people.select("eid", F.inline("cells")), fl.dense_cells(people, ids), ids


def impute_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categorical baseline values with missing ones filled by the field's most frequent value."""
    cells, dense, _ = categorical_cells(spark, base_dir)
    return ft.impute_with(dense, small_table(ft.modes(cells)), "mode").select(
        F.col("eid").cast("long"), F.col("field_id").cast("int"), "value", "was_null")


def continuous_cells(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, list[int]]:
    """Baseline numbers of Continuous dictionary fields, every participant and the field ids."""
    t = Tables(spark, base_dir)
    cont = t.field_dictionary.where(F.col("value_type") == "Continuous").select("field_id")
    ids = _ids(cont)
    cells = baseline_numbers(t.field_values, ids)
    return cells, t.field_values.select("eid").distinct(), ids


def impute_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Continuous baseline values with missing ones filled by the field's exact median."""
    cells, people, ids = continuous_cells(spark, base_dir)
    dense = ft.densify(cells, people, ids)
    return ft.impute_with(dense, small_table(ft.medians(cells)), "median").select(
        F.col("eid").cast("long"), F.col("field_id").cast("int"), F.col("value").cast("double"), "was_null")


def minmax_scale(spark: SparkSession, base_dir: str, fit_eids: DataFrame | None = None) -> DataFrame:
    """Median-imputed continuous values scaled by the min and max of the fit rows (all by default)."""
    imputed = impute_median(spark, base_dir).select("eid", "field_id", "value")
    fit = imputed if fit_eids is None else imputed.join(fit_eids.select("eid"), "eid", "left_semi")
    return ft.minmax_apply(imputed, small_table(ft.min_max(fit))).select("eid", "field_id", "value")


def impute_sentinel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sentinel fields of the cleaned table with -1 replaced by the median of the other values."""
    t = clean_parts(spark, base_dir)["table"].where("is_sentinel_field")
    cells = t.select("eid", "field_id", F.col("num_value").alias("value"))
    fit = cells.where(F.col("value") != -1)
    med = small_table(ft.medians(fit))
    return (cells.join(med, "field_id", "left")
            .select(F.col("eid").cast("long"), F.col("field_id").cast("int"),
                    F.when((F.col("value") == -1) & F.col("median").isNotNull(), F.col("median"))
                    .otherwise(F.col("value")).alias("value")))


def one_hot(spark: SparkSession, base_dir: str, fit_eids: DataFrame | None = None) -> DataFrame:
    """Mode-imputed categorical values as one indicator per sorted level (two-level fields drop the first)."""
    imputed = impute_mode(spark, base_dir).select("eid", "field_id", "value")
    fit = imputed if fit_eids is None else imputed.join(fit_eids.select("eid"), "eid", "left_semi")
    return ft.one_hot_apply(imputed, small_table(ft.one_hot_levels(fit))).select("eid", "field_id", "level", "indicator")


def ordinal_encode(spark: SparkSession, base_dir: str, fit_eids: DataFrame | None = None) -> DataFrame:
    """Categorical values as their sorted-level index; missing and unseen take the modal index."""
    cells, dense, _ = categorical_cells(spark, base_dir)
    fit = cells if fit_eids is None else cells.join(fit_eids.select("eid"), "eid", "left_semi")
    levels, modal = map(small_table, ft.ordinal_fit(fit))
    return ft.ordinal_apply(dense, levels, modal).select(F.col("eid").cast("long"), F.col("field_id").cast("int"), "code")


def model_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed cells of every participant and field kept by cleaning, with the field's role."""
    parts = clean_parts(spark, base_dir)
    return pp.role_cells(parts["table"], parts["metadata"])


def encode(cells: DataFrame, route: str | None = None, fit_eids: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """``model_cells`` encoded for one route (both by default), and the columns fitted for it over ``fit_eids``."""
    fit = cells if fit_eids is None else cells.join(fit_eids.select("eid"), "eid", "left_semi")
    if route is not None:
        columns = pp.fitted(fit, route)
    else:
        columns = small_table(pp.fit_columns(fit, "linear").unionByName(pp.fit_columns(fit, "tree")))
    return pp.encoded_cells(cells, columns), columns


def preprocess(spark: SparkSession, base_dir: str, route: str | None = None,
               fit_eids: DataFrame | None = None) -> DataFrame:
    """Model feature matrix ``(route, eid, feature, position, value)`` for linear and/or tree models.

    Statistics are fitted over ``fit_eids`` (everyone by default) and applied to everyone.
    """
    return pp.feature_matrix(encode(model_cells(spark, base_dir), route, fit_eids)[0])


def run_preprocess(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write the matrix and the fitted columns, which ``apply_preprocessing`` reads for new rows."""
    encoded, columns = encode(model_cells(spark, base_dir))
    columns.write.parquet(os.path.join(out_dir, "columns"))
    pp.feature_matrix(encoded).write.parquet(os.path.join(out_dir, "matrix"))
    return spark.read.parquet(os.path.join(out_dir, "columns"))


def apply_preprocessing(cells: DataFrame, stored: str) -> DataFrame:
    """Feature matrix of ``model_cells``-like cells with the columns stored by ``run_preprocess``."""
    columns = cells.sparkSession.read.parquet(os.path.join(stored, "columns"))
    return pp.feature_matrix(pp.encoded_cells(cells, columns))


def _field_numbers(spark: SparkSession, base_dir: str, field_id: int) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, base_dir)
    return baseline_numbers(t.field_values, [field_id]), t.field_values.select("eid").distinct()


def flag_by_quantile(spark: SparkSession, base_dir: str, field_id: int = 9189, q: float = 0.8,
                     fit_eids: DataFrame | None = None) -> DataFrame:
    """Flag 1 when a participant's value is strictly below the field's q-quantile over the fit rows."""
    cells, people = _field_numbers(spark, base_dir, field_id)
    fit = cells if fit_eids is None else cells.join(fit_eids.select("eid"), "eid", "left_semi")
    cutoff = exact_quantile(fit, ["field_id"], "value", q, "cutoff")
    vals = people.join(cells.select("eid", "value"), "eid", "left").withColumn("field_id", F.lit(int(field_id)))
    return (vals.join(cutoff, "field_id", "left")
            .select(F.col("eid").cast("long"), F.col("value").cast("double"), "cutoff",
                    F.when(F.col("value") < F.col("cutoff"), 1).otherwise(0).cast("int").alias("flag")))


def histogram(spark: SparkSession, base_dir: str, field_id: int = 9189, bins: int = 100, q: float = 0.8) -> DataFrame:
    """Equal-width percent histogram of one baseline field with its q-quantile cut-off on every row."""
    cells, _ = _field_numbers(spark, base_dir, field_id)
    vals = cells.where(F.col("value").isNotNull())
    hist = equal_width_bins(vals, ["field_id"], "value", bins, shrink_to_distinct=True)
    cutoff = exact_quantile(vals, ["field_id"], "value", q, "cutoff")
    return hist.join(cutoff, "field_id", "left").select("bin", "lower", "upper", "count", "pct", "cutoff")
