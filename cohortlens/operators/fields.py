"""From delivered field cells to a decoded, cleaned baseline table.

Field metadata comes from the data dictionary first and from stored catalogue
pages otherwise; coded values are decoded through one lookup join; the
baseline table is kept in long form ``(eid, field_id, value)`` and pivoted to
one column per field only when written.  Lookup tables (dictionary, codings,
page codings) are catalogue-sized: they do not grow with the participants.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import clean_text, finite, match_key, parse_iso_date, parse_number, plain_number
from ..sources import pages as pg
from .cells import baseline_cells

NUMERIC_TYPES = ("Continuous", "Integer")
CATEGORICAL_TYPES = ("Categorical single", "Categorical multiple")


def field_name(field_id: Column | str) -> Column:
    c = F.col(field_id) if isinstance(field_id, str) else field_id
    return F.concat(F.lit("F"), c.cast("string"))


def resolve_metadata(dictionary: DataFrame, pages: DataFrame) -> DataFrame:
    """``(field_id, title, value_type, coding, source)``: dictionary rows, then page-only fields.

    A page counts only when it has a property table (an error page does not).
    """
    d = dictionary.select("field_id", F.col("field").alias("title"), "value_type", "coding",
                          F.lit("dictionary").alias("source"))
    p = (pg.field_page_metadata(pages).join(dictionary.select("field_id"), "field_id", "left_anti")
         .select("field_id", "title", "value_type", "coding", F.lit("page").alias("source")))
    return d.unionByName(p)


def decode_lookup(metadata: DataFrame, codings: DataFrame, pages: DataFrame) -> DataFrame:
    """``(field_id, key, meaning)``: the meaning of every coded value of every decodable field.

    Dictionary fields with a coding use the codings table; categorical
    page-only fields use their coding's own page.  Repeated coding rows count once.
    """
    table = (codings.select("coding", "value", "meaning").dropDuplicates(["coding", "value"])
             .select("coding", match_key(F.col("value")).alias("key"), "meaning")
             .groupBy("coding", "key").agg(F.min("meaning").alias("meaning"))
             .withColumn("source", F.lit("dictionary")))
    paged = (pg.coding_entries(pages)
             .select("coding", match_key(F.col("value")).alias("key"), "meaning")
             .groupBy("coding", "key").agg(F.min("meaning").alias("meaning"))
             .withColumn("source", F.lit("page")))
    decodable = metadata.where(
        F.col("coding").isNotNull()
        & ((F.col("source") == "dictionary") | F.col("value_type").startswith("Categorical")))
    return (decodable.select("field_id", "coding", "source")
            .join(table.unionByName(paged), ["coding", "source"], "inner")
            .select("field_id", "key", "meaning"))


def decode_cells(cells: DataFrame, metadata: DataFrame, lookup: DataFrame) -> DataFrame:
    """Keep cells of fields with metadata and replace coded values by their meaning.

    Only fields with a coding have meanings, so no key is made for the cells of others.
    """
    kept = cells.join(metadata.select("field_id", F.col("coding").isNotNull().alias("coded")), "field_id", "inner")
    keyed = kept.withColumn("key", F.when(F.col("coded"), match_key(F.col("value"))))
    return (keyed.join(lookup, ["field_id", "key"], "left")
            .select("eid", "field_id", F.coalesce(F.col("meaning"), F.col("value")).alias("value")))


def baseline_table(field_values: DataFrame, metadata: DataFrame, lookup: DataFrame) -> DataFrame:
    """Decoded baseline cells ``(eid, field_id, field_name, value)``, non-null values only.

    Lines are shuffled once, by participant, so that grouping the cells by participant moves nothing.
    """
    decoded = decode_cells(baseline_cells(field_values.repartition("eid")), metadata, lookup)
    return (decoded.where(F.col("value").isNotNull())
            .select(F.col("eid").cast("long"), F.col("field_id").cast("int"), field_name("field_id").alias("field_name"),
                    "value"))


def dropped_fields(field_values: DataFrame, metadata: DataFrame) -> DataFrame:
    """Field ids delivered at the baseline visit that have no usable metadata, with their cell counts."""
    return (field_values.where((F.col("instance") == 0) & (F.col("array_index") == 0))
            .groupBy("field_id").agg(F.count(F.lit(1)).alias("lines"))
            .join(metadata.select("field_id"), "field_id", "left_anti"))


def wide_table(long: DataFrame, field_names: Sequence[str], participants: DataFrame | None = None,
               value_col: str = "value") -> DataFrame:
    """Pivot ``(eid, field_name, value)`` to one row per eid and one column per field, NULL in gaps."""
    wide = long.groupBy("eid").pivot("field_name", list(field_names)).agg(F.first(value_col))
    if participants is not None:
        wide = participants.select("eid").join(wide, "eid", "left")
    return wide


def typed_wide_table(table: DataFrame, value_types: Mapping[int, str]) -> DataFrame:
    """One row per participant and one column ``F<id>`` per field of a cleaned table, each in its declared type."""
    kind = {"Continuous": ("num_value", "double"), "Integer": ("num_value", "long"), "Date": ("date_value", "date")}
    cells = table.groupBy("eid").pivot("field_id", sorted(value_types)).agg(
        F.first(F.struct("num_value", "text_value", "date_value")))
    columns = []
    for i in sorted(value_types):
        source, data_type = kind.get(value_types[i], ("text_value", "string"))
        columns.append(F.col(f"`{i}`")[source].cast(data_type).alias(f"F{i}"))
    return cells.select("eid", *columns)


def repaired_value(repairs: Mapping[int, Mapping[str, str]], fill: str = "-1") -> Column:
    """The cell's value with its field's survey tokens replaced; a missing value of a repaired field is ``fill``."""
    if not repairs:
        return F.col("value")
    tokens = F.create_map(*[x for fid, found in repairs.items() for token, new in found.items()
                            for x in (F.lit(f"{fid}|{token}"), F.lit(new))])
    known = tokens[F.concat(F.col("field_id").cast("string"), F.lit("|"), F.col("value"))]
    return F.when(F.col("field_id").isin(list(repairs)), F.coalesce(known, F.col("value"), F.lit(fill))).otherwise(F.col("value"))


def repair_tokens(cells: DataFrame, participants: DataFrame, repairs: Mapping[int, Mapping[str, str]],
                  fill: str = "-1") -> DataFrame:
    """Apply per-field token maps; in repaired fields a NULL or absent value becomes ``fill``.

    Participants missing a repaired field get a row, generated per participant
    (``explode`` of the short list of repaired fields), never by a join fan-out.
    """
    if not repairs:
        return cells
    ids = sorted(repairs)
    filled = (participants.select("eid", F.explode(F.array(*[F.lit(i) for i in ids])).alias("field_id"))
              .join(cells.where(F.col("field_id").isin(ids)), ["eid", "field_id"], "left"))
    repaired = filled.select("eid", "field_id", repaired_value(repairs, fill).alias("value"))
    return cells.where(~F.col("field_id").isin(ids)).unionByName(repaired)


def complete_fields(cells: DataFrame, n_participants: int, min_complete: float = 0.9) -> list[int]:
    """Field ids whose non-null count is at least ``min_complete * n_participants``.

    The result is catalogue-sized (one id per field), so it is returned as a list.
    """
    per_field = (cells.where(F.col("value").isNotNull()).groupBy("field_id").agg(F.count(F.lit(1)).alias("c"))
                 .where(F.col("c") >= F.lit(float(min_complete) * n_participants)))
    return sorted(int(r.field_id) for r in per_field.select("field_id").collect())


def by_participant(cells: DataFrame, wanted: Column | None = None) -> DataFrame:
    """``(eid, cells)``: one row per participant with its ``wanted`` cells ``(field_id, value)``, at most a catalogue's length."""
    cell = F.struct("field_id", "value")
    return cells.groupBy("eid").agg(F.collect_list(cell if wanted is None else F.when(wanted, cell)).alias("cells"))


def complete_participants(people: DataFrame, field_ids: Sequence[int], min_complete: float = 0.9) -> DataFrame:
    """Rows of ``by_participant`` with non-null values in at least ``min_complete`` of ``field_ids``."""
    k, kept = len(field_ids), F.filter("cells", lambda c: c["value"].isNotNull() & c["field_id"].isin(list(field_ids)))
    return people.where((F.lit(k) > 0) & (F.size(kept) > 0) & (F.size(kept) >= F.lit(float(min_complete) * k)))


def dense_cells(people: DataFrame, field_ids: Sequence[int]) -> DataFrame:
    """``(eid, field_id, value)`` of ``by_participant`` rows for every one of ``field_ids``, NULL where a cell is absent.

    A participant's gaps are found within its row, so no cell is shuffled or joined.
    """
    # A row without a participant has no cells of its own.
    found = F.when(F.col("eid").isNotNull(), F.col("cells")).otherwise(F.expr("slice(cells, 1, 0)"))
    gaps = F.array_except(F.array(*[F.lit(i) for i in field_ids]).cast("array<int>"), found["field_id"])
    blank = F.transform(gaps, lambda f: F.struct(f.alias("field_id"), F.lit(None).cast("string").alias("value")))
    return people.select("eid", F.inline(F.concat(found, blank))).where(F.col("field_id").isin(list(field_ids)))


def typed_cells(cells: DataFrame) -> DataFrame:
    """``(eid, field_id, value_type, num_value, text_value, date_value, cast_failed)`` of text cells by declared type.

    Continuous parses as double, Integer as a number truncated toward zero,
    Date as ``YYYY-MM-DD``; other types stay text.  Each text is parsed once, as
    a column of its own, however often the result is looked at.
    """
    value_type, value = F.col("value_type"), F.col("value")
    is_num, is_date = value_type.isin(*NUMERIC_TYPES), value_type == "Date"
    parsed = cells.withColumns({"parsed": F.when(is_num, plain_number(value)), "date_value": F.when(is_date, parse_iso_date(value))})
    parsed = parsed.withColumn("num", finite("parsed"))
    num = F.col("num")
    truncated = F.when(num >= 0, F.floor(num)).otherwise(F.ceil(num)).cast("double")
    failed = value.isNotNull() & ((is_num & num.isNull()) | (is_date & F.col("date_value").isNull()))
    return parsed.select("eid", "field_id", "value_type",
                         F.when(value_type == "Continuous", num).when(value_type == "Integer", truncated).alias("num_value"),
                         F.when(~is_num, value).alias("text_value"), "date_value", failed.alias("cast_failed"))


def validation_groups(field_values: DataFrame, metadata: DataFrame, lookup: DataFrame,
                      token_fields: Mapping[int, Sequence[str]]) -> DataFrame:
    """Identical delivered lines grouped, with their copy count and the failing reason of each failing copy.

    Reasons, in order: ``unknown_field`` (no metadata), ``duplicate`` (an
    identical earlier copy passes), ``bad_value`` (non-empty text failing its
    declared type, unless it is a survey token of its field or a coded value).

    Copies are counted per line *and input partition*, so even a line
    delivered millions of times is split into sub-groups no larger than one
    input partition; the passing copy belongs to the sub-group of the lowest
    partition (a window over at most one row per input partition).
    """
    line_cols = ["eid", "field_id", "instance", "array_index", "value", "delivered_at"]
    copies = (field_values.withColumn("_part", F.spark_partition_id())
              .groupBy(*line_cols, "_part").agg(F.count(F.lit(1)).alias("copies"))
              .withColumn("_first", F.col("_part") == F.min("_part").over(Window.partitionBy(*line_cols))))
    meta = metadata.select("field_id", "value_type", F.lit(True).alias("known"))
    j = copies.join(meta, "field_id", "left")
    v = clean_text("value")
    j = j.withColumn("key", match_key(v)).join(lookup.select("field_id", "key", F.lit(True).alias("coded")),
                                               ["field_id", "key"], "left")
    tokens = F.create_map(*[x for fid, toks in token_fields.items() for t in toks
                            for x in (F.lit(f"{fid}|{t}"), F.lit(True))])
    is_token = F.coalesce(tokens[F.concat(F.col("field_id").cast("string"), F.lit("|"), v)], F.lit(False))
    vt = F.col("value_type")
    number_ok = parse_number(v).isNotNull()
    date_ok = v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(v, "yyyy-MM-dd").isNotNull()
    time_ok = v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$") \
        & F.try_to_timestamp(v, F.lit("yyyy-MM-dd'T'HH:mm:ss")).isNotNull()
    type_ok = (F.when(vt.isin(*NUMERIC_TYPES), number_ok).when(vt == "Date", date_ok)
               .when(vt == "Time", time_ok).otherwise(F.lit(True)))
    bad = v.isNotNull() & ~type_ok & ~is_token & F.col("coded").isNull()
    unknown = F.col("known").isNull()
    first = F.col("_first")
    reasons = F.when(unknown, F.array_repeat(F.lit("unknown_field"), F.col("copies").cast("int"))).otherwise(
        F.concat(F.array_repeat(F.lit("duplicate"), (F.col("copies") - F.when(first, 1).otherwise(0)).cast("int")),
                 F.when(bad & first, F.array(F.lit("bad_value"))).otherwise(F.array().cast("array<string>"))))
    return j.select(*line_cols, "copies", reasons.alias("reasons"))


def quarantined_lines(groups: DataFrame) -> DataFrame:
    """One row per failing delivered line with its reason, from ``validation_groups`` output."""
    line_cols = ["eid", "field_id", "instance", "array_index", "value", "delivered_at"]
    return (groups.where(F.size("reasons") > 0)
            .select(*line_cols, F.explode("reasons").alias("reason"))
            .select(F.col("eid").cast("long"), F.col("field_id").cast("int"), "instance", "array_index", "value",
                    "delivered_at", "reason"))


def passed_lines(groups: DataFrame) -> DataFrame:
    """The delivered lines that pass, unchanged, one row per passing copy."""
    line_cols = ["eid", "field_id", "instance", "array_index", "value", "delivered_at"]
    n_pass = (F.col("copies") - F.size("reasons")).cast("int")
    return (groups.where(n_pass > 0)
            .select(*line_cols, F.explode(F.array_repeat(F.lit(1), n_pass)).alias("_copy"))
            .select(*line_cols))


def categorise(dictionary: DataFrame, categories: DataFrame) -> DataFrame:
    """Dictionary rows with every category listing them (NULL category when none); rows distinct."""
    listed = (categories.select("cat_code", "cat_name", F.explode("field_ids").alias("field_id"))
              .where(F.col("field_id").isNotNull()).distinct())
    return (dictionary.join(listed, "field_id", "left")
            .select(F.col("field_id").cast("int"), field_name("field_id").alias("field_name"),
                    F.col("field").alias("title"), "value_type", "coding", "cat_code", "cat_name")
            .distinct())
