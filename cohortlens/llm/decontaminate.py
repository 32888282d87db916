"""Benchmark passages in training documents, found through a positional index of their rarest words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.storage import saved
from cohortlens.llm.urls import LOWER, UPPER

#: Everything but digits, letters and signs beyond ASCII parts words.
_GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Rare words by which near places of an item are found, and by how many words these may be out of line.
_KNOWN, _SHIFT = 5, 2


def _parts(text: Column) -> Column:
    """The words of a text, A-Z lower-cased, with an empty string before a leading and after a trailing gap."""
    return F.split(F.translate(text, UPPER, LOWER), _GAPS)


def _postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """The positional index of ``terms`` (distinct): one row per occurrence in a document."""
    return docs.select("doc_id", F.posexplode(_parts(F.col("text"))).alias("pos", "term")).join(terms, "term")


def _anchors(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per item, the offsets by which its places are found; rare words are rare over all documents.

    ``pairs`` holds the two rarest words of each passage, for exact matches.
    ``known`` holds the rarest words of the item that documents have at all, for near ones.
    """
    vocabulary = items.select(F.explode("item").alias("term")).distinct()
    counts = saved(_postings(docs, vocabulary).groupBy("term").agg(F.count("*").alias("n")), "term-counts")
    counted = (items.select("*", F.posexplode("item").alias("offset", "term"))
               .join(counts, "term", "left").withColumn("word", F.struct(F.coalesce("n", F.lit(0)).alias("n"), "term", "offset")))
    passage = F.explode(F.sequence(F.greatest(F.lit(0), F.col("offset") - F.col("width") + 1),
                                   F.least(F.col("offset"), F.size("item") - F.col("width"))))
    rarest = F.slice(F.array_sort(F.collect_list("word")), 1, 2)
    # A passage with a word that no document holds has no exact place.
    pairs = (counted.withColumn("passage", passage).groupBy("item_key", "passage").agg(rarest.alias("rarest"))
             .where(F.col("rarest")[0]["n"] > 0)
             .groupBy("item_key").agg(F.collect_set(F.struct(F.col("rarest")[0].alias("first"), F.element_at("rarest", -1).alias("second"))).alias("pairs")))
    known = (counted.where("n > 0").groupBy("item_key")
             .agg(F.slice(F.array_sort(F.collect_list("word")), 1, _KNOWN).alias("known")))
    return known.join(pairs, "item_key", "left").withColumn("pairs", F.coalesce("pairs", F.array().cast(pairs.schema["pairs"].dataType)))


def _places(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document, the items that may lie in it, with their exact and near places.

    An exact place has both rarest words of a passage.  A near place is where most
    of the item's known words stand less than ``_SHIFT`` words out of line; two
    overlapping rows of blocks make sure that such words meet in one.
    """
    anchors = saved(_anchors(docs, items), "anchors")
    words = F.array_distinct(F.concat("known", F.flatten(F.transform("pairs", lambda p: F.array(p["first"], p["second"])))))
    # Terms of several items stay one row each in the index join; their offsets follow as a list.
    spots = (anchors.select("item_key", F.explode(words).alias("word"))
             .groupBy("word.term").agg(F.collect_list(F.struct("item_key", F.col("word.offset").alias("offset"))).alias("spots")))
    at = F.col("pos") - F.col("spot.offset")
    blocks = F.array(at - F.pmod(at, F.lit(2 * _SHIFT)), at - F.pmod(at + _SHIFT, F.lit(2 * _SHIFT)))
    found = (_postings(docs, spots).select("doc_id", "pos", F.explode("spots").alias("spot"))
             .select("doc_id", "spot.item_key", F.struct(at.alias("at"), F.col("spot.offset").alias("offset")).alias("hit"), F.explode(blocks).alias("block"))
             .groupBy("doc_id", "item_key", "block").agg(F.collect_set("hit").alias("hits"))
             .join(anchors, "item_key"))

    def stands(at: Column, word: Column) -> Column:
        return F.exists("hits", lambda h: (h["at"] == at) & (h["offset"] == word["offset"]))
    exact = F.filter(F.array_distinct(F.col("hits.at")), lambda at: F.exists("pairs", lambda p: stands(at, p["first"]) & stands(at, p["second"])))
    there = F.size(F.filter("known", lambda w: F.array_contains("hits.offset", w["offset"])))
    near = there >= F.greatest(F.lit(2), F.size("known") - 2)
    return (found.select("doc_id", "item_key", F.when(F.pmod("block", F.lit(2 * _SHIFT)) == 0, exact).otherwise(F.array().cast("array<int>")).alias("exact"),
                         F.when(near, F.col("block")).alias("near"))
            .where("size(exact) > 0 or near is not null")
            .groupBy("doc_id", "item_key").agg(F.flatten(F.collect_list("exact")).alias("exact"), F.collect_list("near").alias("near"))
            .join(items, "item_key")
            .groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "item", "width", "exact", "near")).alias("__places")))


def _matches(place: Column) -> Column:
    """Starts, in the document, of the item's passages that stand there word for word."""
    size, width = F.size(place["item"]), place["width"]

    def starts(at: Column) -> Column:
        same = F.filter(F.sequence(F.lit(0), size - width), lambda s: (at + s >= 0) & (
            F.slice(F.col("__parts"), F.greatest(at + s + 1, F.lit(1)), width) == F.slice(place["item"], s + 1, width)))
        return F.transform(same, lambda s: at + s)
    return F.flatten(F.transform(place["exact"], starts))


def _close(place: Column, share: float) -> Column:
    """Whether the document has this share of the item's words at one of the places, give or take the shift of a near one."""
    def there(at: Column, shifts: range) -> Column:
        hits = F.filter(F.sequence(F.lit(0), F.size(place["item"]) - 1), lambda i: F.array_contains(
            F.array(*[F.get(F.col("__parts"), at + i + d) for d in shifts]), F.get(place["item"], i)))
        return F.size(hits) >= share * F.size(place["item"])
    return F.exists(place["exact"], lambda at: there(at, range(1))) | F.exists(place["near"], lambda at: there(at, range(2 * _SHIFT)))


def mark_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, share: float = 0.05,
                       near: float = 0.8) -> DataFrame:
    """Add to every document which benchmark passages (column ``text`` of ``benchmark``) it holds.

    A passage is ``window`` consecutive words of an item, or the whole of a
    shorter item.  The index lists the positions of each passage's two rarest
    words; moved back by the words' offsets in the item, the lists are
    intersected, and what is left is compared word for word.  Near matches are
    looked for where most of an item's five rarest words stand up to two words
    out of line, so changed, inserted and missing words are allowed for.

    Adds n_words, n_hit (words inside an exact match), item_ids (array of the
    matched items), near_item_ids (items without an exact match of which the
    share ``near`` of words stands in place), and contaminated (n_hit is above 0
    and at least ``share`` of n_words).  A null text has no words.  A document
    without doc_id is not looked up and counts as clean; an item without
    item_id marks words but is not listed.  Existing columns of these names are
    replaced.
    """
    docs = docs.drop("n_words", "n_hit", "item_ids", "near_item_ids", "contaminated")
    words = F.filter(_parts(F.coalesce("text", F.lit(""))), lambda w: w != "")
    items = saved(benchmark.select(F.col("item_id"), words.alias("item")).where(F.size("item") > 0).distinct()
                  .withColumns({"width": F.least(F.size("item"), F.lit(window)), "item_key": F.xxhash64("item_id", "item")}), "items")
    places = saved(_places(docs.select("doc_id", "text").where("text is not null"), items), "places")

    looked = (docs.join(places, "doc_id", "left")
              .withColumn("__parts", _parts(F.coalesce("text", F.lit("")))))
    found = F.transform(F.coalesce("__places", F.array().cast(places.schema["__places"].dataType)),
                        lambda p: F.struct(*[p[c].alias(c) for c in ("item_id", "item", "width", "exact", "near")], _matches(p).alias("starts")))
    exact = F.filter("__found", lambda x: F.size(x["starts"]) > 0)
    close = F.filter("__found", lambda x: (F.size(x["starts"]) == 0) & _close(x, near))
    hit = F.flatten(F.flatten(F.transform(exact, lambda x: F.transform(x["starts"], lambda s: F.sequence(s, s + x["width"] - 1)))))
    gaps = (F.get("__parts", F.lit(0)) == "").cast("int") + ((F.size("__parts") > 1) & (F.element_at("__parts", -1) == "")).cast("int")
    ids = {"item_ids": exact, "near_item_ids": close}
    return (looked.withColumns({"__found": found, "n_words": (F.size("__parts") - gaps).cast("long")})
            .withColumns({"n_hit": F.size(F.array_distinct(hit)).cast("long")}
                         | {name: F.array_compact(F.array_distinct(F.transform(x, lambda p: p["item_id"]))) for name, x in ids.items()})
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.lit(share) * F.col("n_words")))
            .drop("__places", "__parts", "__found"))
