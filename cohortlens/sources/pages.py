"""Extraction from stored catalogue pages ``(page_id, url, html)``.

Field pages (``.../field?id=N``) hold a property table of label/value cells,
then tables of instances, categories and related fields, and a link to their
data coding.  Coding pages (``.../coding?id=M``) hold value/meaning rows.
Every extraction is a column expression (``regexp_extract`` and friends)
evaluated inside the scan's projection; pages are never collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Property labels of a field page, in page order.
PROPERTY_LABELS = ("Description", "Notes", "Participants", "Item count", "Stability", "Value type",
                   "Item type", "Strata", "Sexed", "Instances", "Debut", "Version", "Cost tier")

ROW = r'<tr class="row_(?:odd|even)">'


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing whitespace, newlines included."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def page_kind_id(url: Column, kind: str) -> Column:
    """The id ``N`` of a ``<kind>?id=N`` url, NULL for other urls."""
    return F.regexp_extract(url, kind + r"\?id=([0-9]+)$", 1).try_cast("int")


def latest_pages(pages: DataFrame, kind: str = "field") -> DataFrame:
    """One page per id of ``kind``: pages with a property table beat those without, then the greater page_id.

    Returns ``(<kind>_id, page_id, html, has_props)``; the choice is a
    ``max(struct)`` aggregate, so repeated fetches never meet in one task.
    """
    idc = f"{kind}_id"
    tagged = (pages.select(page_kind_id(F.col("url"), kind).alias(idc), "page_id", "html")
              .where(F.col(idc).isNotNull())
              .withColumn("has_props", F.col("html").contains('<td class="lbl">')))
    return (tagged.groupBy(idc)
            .agg(F.max(F.struct("has_props", "page_id", "html")).alias("w"))
            .select(idc, "w.page_id", "w.html", "w.has_props"))


def property_value(html: Column, label: str) -> Column:
    """Raw value cell of one property label, or NULL when the label is absent."""
    pat = r'(?s)<td class="lbl">' + label + r':</td><td class="val">(.*?)</td>'
    return F.when(html.rlike(pat), F.regexp_extract(html, pat, 1))


def clean_property(label: str, raw: Column) -> Column:
    if label == "Notes":
        raw = F.regexp_replace(raw, r"</?p>", "")
    return strip_ws(raw)


def page_properties(html: Column, labels: Sequence[str] = PROPERTY_LABELS) -> tuple[Column, Column]:
    """``(properties map<string,string>, errors array<string>)``; a missing label gives ``''`` and an error."""
    raws = [property_value(html, lab) for lab in labels]
    values = [F.coalesce(clean_property(lab, r), F.lit("")) for lab, r in zip(labels, raws)]
    props = F.map_from_arrays(F.array(*[F.lit(lab) for lab in labels]), F.array(*values))
    errors = F.filter(F.array(*[F.when(r.isNull(), F.lit(lab)) for lab, r in zip(labels, raws)]),
                      lambda x: x.isNotNull())
    return props, errors


def last_wins_map(keys: Column, values: Column) -> Column:
    """``map_from_arrays`` where a repeated key keeps its last value."""
    entries = F.arrays_zip(keys.alias("k"), values.alias("v"))
    rev = F.reverse(entries)
    rev_keys = F.transform(rev, lambda e: e["k"])
    firsts = F.filter(rev, lambda e, i: F.array_position(rev_keys, e["k"]) == i + 1)
    kept = F.reverse(firsts)
    return F.map_from_arrays(F.transform(kept, lambda e: e["k"]), F.transform(kept, lambda e: e["v"]))


def page_categories(html: Column) -> Column:
    """``map<int,string>`` from ``label?id=N`` links to their link text; later links of an id win."""
    pat = r'label\?id=([0-9]+)">([^<]*)</a>'
    ids = F.transform(F.regexp_extract_all(html, F.lit(pat), 1), lambda x: x.cast("int"))
    names = F.transform(F.regexp_extract_all(html, F.lit(pat), 2), lambda x: strip_ws(x))
    return last_wins_map(ids, names)


def related_section(html: Column) -> Column:
    return F.regexp_extract(html, r"(?s)<h3>Related fields</h3>(.*?)</table>", 1)


def related_rows(html: Column) -> Column:
    """``array<struct<related_id, description, relation>>`` of the related-fields table, in row order."""
    pat = ROW + r'<td><a href="[^"]*field\?id=([0-9]+)">[^<]*</a></td><td>(.*?)</td><td>(.*?)</td></tr>'
    sec = related_section(html)
    ids = F.regexp_extract_all(sec, F.lit(pat), 1)
    desc = F.regexp_extract_all(sec, F.lit(pat), 2)
    rel = F.regexp_extract_all(sec, F.lit(pat), 3)
    untag = lambda x: strip_ws(F.regexp_replace(x, r"<[^>]*>", ""))
    return F.transform(F.arrays_zip(ids.alias("i"), desc.alias("d"), rel.alias("r")),
                       lambda e: F.struct(e["i"].cast("int").alias("related_id"), untag(e["d"]).alias("description"),
                                          untag(e["r"]).alias("relation")))


def coding_link(html: Column) -> Column:
    """Number of the page's ``coding?id=M`` link, NULL if none."""
    pat = r'coding\?id=([0-9]+)"'
    return F.when(html.rlike(pat), F.regexp_extract(html, pat, 1).try_cast("int"))


def field_catalogue(pages: DataFrame) -> DataFrame:
    """One nested record per field page: properties, categories, related ids, coding id and misses."""
    fp = latest_pages(pages, "field")
    html = F.col("html")
    props, errors = page_properties(html)
    related = F.array_distinct(F.transform(related_rows(html), lambda e: e["related_id"]))
    return fp.select(F.col("field_id").cast("int").alias("field_id"), props.alias("properties"),
                     page_categories(html).alias("categories"), related.alias("related"),
                     coding_link(html).alias("coding_id"), errors.alias("errors"))


def related_fields(pages: DataFrame) -> DataFrame:
    """Edges ``(field_id, related_id, description, relation)``; a repeated related id keeps its last row."""
    fp = latest_pages(pages, "field")
    rows = fp.select("field_id", F.posexplode(related_rows(F.col("html"))).alias("pos", "e"))
    return (rows.groupBy("field_id", F.col("e.related_id").alias("related_id"))
            .agg(F.max_by(F.struct(F.col("e.description").alias("description"), F.col("e.relation").alias("relation")),
                          F.col("pos")).alias("w"))
            .select(F.col("field_id").cast("int"), "related_id", "w.description", "w.relation"))


def visit_periods(pages: DataFrame) -> DataFrame:
    """``(field_id, instance, period)`` for pages defined over several instances."""
    fp = latest_pages(pages, "field")
    inst = strip_ws(F.coalesce(property_value(F.col("html"), "Instances"), F.lit("")))
    n = F.regexp_extract(inst, r"^Defined \(([0-9]+)\)", 1).try_cast("int")
    multi = fp.where(n.isNotNull() & (n != 1))
    pat = ROW + r"<td>([0-9]+)</td><td>(.*?)</td></tr>"
    rows = multi.select("field_id", F.explode(F.arrays_zip(
        F.regexp_extract_all(F.col("html"), F.lit(pat), 1).alias("i"),
        F.regexp_extract_all(F.col("html"), F.lit(pat), 2).alias("c"))).alias("e"))
    cell = F.col("e.c")
    in_parens = F.regexp_extract(cell, r".*\(([^)]*)\)", 1)
    after_comma = F.when(cell.contains(","), F.regexp_extract(cell, r".*,(.*)$", 1)).otherwise(cell)
    period = F.when(cell.rlike(r"\([^)]*\)"), strip_ws(in_parens)) \
        .otherwise(F.regexp_replace(strip_ws(after_comma), " to ", "-"))
    return rows.select(F.col("field_id").cast("int"), F.col("e.i").cast("int").alias("instance"), period.alias("period"))


def coding_entries(pages: DataFrame) -> DataFrame:
    """``(coding, value, meaning)`` rows of coding pages; a value repeated on a page keeps its last meaning."""
    cp = latest_pages(pages, "coding")
    pat = r'<td class="int">(.*?)</td><td class="txt">(.*?)</td>'
    rows = cp.select("coding_id", F.posexplode(F.arrays_zip(
        F.regexp_extract_all(F.col("html"), F.lit(pat), 1).alias("v"),
        F.regexp_extract_all(F.col("html"), F.lit(pat), 2).alias("m"))).alias("pos", "e"))
    return (rows.groupBy(F.col("coding_id").alias("coding"), strip_ws(F.col("e.v")).alias("value"))
            .agg(F.max_by(strip_ws(F.col("e.m")), F.col("pos")).alias("meaning")))


def field_page_metadata(pages: DataFrame) -> DataFrame:
    """``(field_id, title, value_type, coding)`` of field pages that have a property table."""
    fp = latest_pages(pages, "field").where(F.col("has_props"))
    html = F.col("html")
    return fp.select(F.col("field_id").cast("int"),
                     strip_ws(property_value(html, "Description")).alias("title"),
                     strip_ws(property_value(html, "Value type")).alias("value_type"),
                     coding_link(html).alias("coding"))


def page_codings(pages: DataFrame) -> DataFrame:
    """Values and meanings of each categorical field page's coding, from the coding's own page."""
    meta = field_page_metadata(pages).where(F.col("value_type").startswith("Categorical") & F.col("coding").isNotNull())
    return (meta.select("field_id", "coding").join(coding_entries(pages), "coding", "inner")
            .select("field_id", "coding", "value", "meaning"))
