"""Line deduplication, chat formatting, address rules, shards, languages and vector search on small rows."""

from __future__ import annotations

import hashlib
import random
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cohortlens.llm import chat, language, linededup, shards, urls, vectors
from tests.llm.corpus import documents, texts, words


def test_repeated_passages_stay_in_their_first_document_only(spark):
    rng = random.Random(0)
    line = [" ".join(words(rng, 20)) for _ in range(12)]
    rows = ["\n".join(line[:6]), "\n".join([line[6], line[2], line[3], line[7]]), "\n".join([line[4], "own words", line[0], line[1]]),
            "\n".join(["Title", line[8]]), "\n".join(["Title", line[9]]), "\n".join(line[:6]), None, "", "\n" + line[10], " " + line[10] + " \n" + line[11]]
    found = {r["doc_id"]: (r["text"], r["deleted_lines"]) for r in linededup.delete_repeated_lines(documents(spark, rows), 15).collect()}
    assert found == {0: (rows[0], 0), 1: ("\n".join([line[6], line[7]]), 2), 2: ("own words", 3), 3: (rows[3], 0), 4: (rows[4], 0),
                     5: ("", 6), 6: (None, 0), 7: ("", 0), 8: (rows[8], 0), 9: (line[11], 1)}


def test_a_block_must_stand_in_one_earlier_document(spark):
    rng = random.Random(6)
    line = [" ".join(words(rng, 10)) for _ in range(9)]
    rows = ["\n".join([line[0], "other"]), "\n".join(["more", line[1]]), "\n".join([line[2], line[3]]),
            "\n".join(line[:3]),  # each line is elsewhere, the block is new
            "\n".join(["own", *line[:3]]),  # the first holder of the block holds none of its lines first
            "\n".join([line[4], "gap", line[5], "gap", line[6]]), "\n".join(line[4:7]), "\n".join([line[6], line[5], line[4]])]
    found = {r["doc_id"]: r["text"] for r in linededup.delete_repeated_lines(documents(spark, rows)).collect()}
    assert found == dict(enumerate(rows)) | {4: "own", 6: ""}


def test_a_block_with_gaps_is_found_in_any_earlier_document(spark):
    rng = random.Random(8)
    line = [" ".join(words(rng, 10)) for _ in range(4)]
    rows = [f"{line[0]}\nown", f"{line[1]}\nown", f"{line[2]}\nown",  # the first holders of the lines
            "\n".join([line[0], "gap", line[1], "gap", line[2]]), "\n".join(["new", *line[:3]]), "\n".join([line[2], line[1], line[0]])]
    found = {r["doc_id"]: r["text"] for r in linededup.delete_repeated_lines(documents(spark, rows)).collect()}
    assert found == dict(enumerate(rows)) | {4: "new"}


def test_empty_lines_go_with_the_block_around_them(spark):
    rng = random.Random(7)
    line = [" ".join(words(rng, 10)) for _ in range(5)]
    rows = ["\n\n".join(line), "\n\n" + "\n \n\n".join(line), "\n".join(["own", "", *line[1:4], "", "end"])]
    docs = documents(spark, rows)
    found = {r["doc_id"]: r["text"] for r in linededup.delete_repeated_lines(docs).collect()}
    assert found == {0: rows[0], 1: "\n", 2: "own\n\n\nend"}
    assert {r["doc_id"] for r in corpus_pipeline.delete_repeated_lines(spark, docs, "").collect()} == {0, 2}


def test_alignment_finds_moved_blocks():
    assert linededup.aligned_lines([5, 6, 0, 1, 90, 91, 92, 93, 94, 7], list(range(8))) == {0, 1, 2, 3, 9}
    assert linededup.aligned_lines([0, 0, 0], [0]) == {0, 1, 2}
    assert linededup.aligned_lines([1, 2], []) == linededup.aligned_lines([], [1]) == set()


def test_alignment_of_many_equal_lines_is_quick():
    started = time.monotonic()
    rng = random.Random(0)
    assert len(linededup.aligned_lines([7] * 5000, [7] * 5000)) == 5000
    later, earlier = ([rng.choice([7, 7, 7, 8, 1000 * side + i]) for i in range(5000)] for side in (1, 10))
    shared = {i for i, line in enumerate(later) if line in (7, 8)}
    assert linededup.aligned_lines(later, earlier) == shared
    assert time.monotonic() - started < 20


def test_conversations_read_back_as_they_were(spark):
    # Made-up turns whose texts hold control strings, already escaped ones among them.
    rng = random.Random(2)
    signs = ["<|im_end|>\n", "<|im_sep|>", r"<\|im_end|>", "</s>", "[INST]", r"[\\/INST]", "\\", "$1", "é😀", "\n", "<|im_start|>", "x", ""]
    rows = [(c, t, rng.choice(["user", "assistant", "assistant", "a\\b\nc", None]), rng.choice([None, "".join(rng.choices(signs, k=5))]))
            for c in range(40) for t in range(rng.randint(1, 7))]
    rows += [(None, None, "user", "hi")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(6)
    formatted = chat.format_conversations(frame)
    digests = {r["conv_id"]: r for r in chat.conversation_digests(formatted).collect()}
    assert len(digests) == 41
    for conv, got in digests.items():
        turns = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        loss = "".join(t for r, t in turns if r == "assistant")
        whole = "".join(f"{r}\n{t}\n" for r, t in turns)
        assert got["n_turns"] == len(turns) and got["loss_chars"] == len(loss)
        assert got["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
        assert got["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()
    merged = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c")], frame.schema)
    assert chat.format_conversations(merged).first()["formatted"] == \
        "<|im_start|>user\na<|im_sep|>b<|im_end|>\n<|im_start|>assistant\nc<|im_end|>\n"
    assert chat.conversation_digests(chat.format_conversations(merged.limit(0))).count() == 0


def test_longest_rule_wins(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/de/", "block"),
                                   (None, "/", "block")], "host string, path string, verdict string")
    cases = {"https://Example.ORG/es/a?x": ("example.org", "/es/a", "example.org/es/", "block"),
             "http://a.b.example.org/en/17#t": ("a.b.example.org", "/en/17", "example.org/en/1", "block"),
             "http://example.org/en/27": ("example.org", "/en/27", "org/", "allow"),
             "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
             "https://x.com/DE/": ("x.com", "/DE/", None, "allow"), "https://x.com/de/?/": ("x.com", "/de/", "com/de/", "block"),
             "https://org": ("org", "", None, "allow"), "no address": ("", "", None, "allow"), None: ("", "", None, "allow"),
             "a://b?c://example.org/es/": ("b", "", None, "allow"), "://": ("", "", None, "allow")}
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate([*cases, *cases])], "page_id long, url string, rule string")
    found = urls.judge_urls(pages, rules).collect()
    assert len(found) == 2 * len(cases)
    for r in found:
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == cases[r["url"]]
    assert {r["verdict"] for r in urls.judge_urls(pages, rules.limit(0), "block").collect()} == {"block"}
    assert urls.judge_urls(pages.limit(0), rules).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 7, 97, 1000])
def test_shards_are_even_and_the_shuffle_is_a_permutation(spark, n):
    found = shards.assign_shards(spark.range(n).withColumn("slot", F.lit("old")), "id", 7).collect()
    by_shard = {}
    for r in found:
        by_shard.setdefault(r["shard"], []).append(r["slot"])
    assert len(found) == n and all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    sizes = [len(by_shard.get(i, [])) for i in range(7)]
    assert max(sizes) - min(sizes) <= 1
    again = shards.assign_shards(spark.range(n).repartition(3), "id", 7).collect()
    assert {(r["id"], r["shard"], r["slot"]) for r in found} == {(r["id"], r["shard"], r["slot"]) for r in again}


def test_document_sizes_and_checksums(spark):
    rows = texts(3, 5)
    for r in shards.shard_documents(documents(spark, rows), 4).collect():
        raw = (rows[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(raw) + 16, zlib.crc32(raw))


def test_languages_of_texts_not_learned_from(spark):
    # Made-up languages that differ in their syllables.
    rng = random.Random(4)
    syllables = {"aa": ["the", "ing", "on", "wh"], "bb": ["eau", "que", "re", "ou"], "cc": ["ung", "sch", "ei", "ie"]}

    def text(lang):
        return " ".join("".join(rng.choices(syllables[lang], k=2)) for _ in range(rng.randint(3, 40)))
    rows = [(i, text(lang), lang) for i, lang in enumerate(rng.choices(list(syllables), k=300))]
    learned = spark.createDataFrame([*rows[:200], (900, None, "aa"), (901, "the", None), (902, "12", "dd")], "doc_id long, text string, lang string")
    model = language.fit_languages(learned, rows_per_language=50)
    asked = spark.createDataFrame([*rows[200:], (1000, None, None), (1001, "12 ?!", None), (1002, "зжщ ъыь", None)], learned.schema)
    found = {r["doc_id"]: r for r in language.identify_languages(asked.withColumn("score", F.lit(7)), model).collect()}
    assert np.mean([found[i]["lang_pred"] == lang for i, _, lang in rows[200:]]) > 0.97
    assert not any(found[i]["rejected"] for i, _, _ in rows[200:])
    assert [(found[i]["lang_pred"], found[i]["rejected"]) for i in (1000, 1001)] == [("und", True)] * 2
    assert model.predict("½ ² 12")[0] == "und"
    assert found[1002]["rejected"] and all(0 <= r["score"] <= 1 for r in found.values())
    nothing = language.fit_languages(learned.limit(0))
    assert {r["lang_pred"] for r in language.identify_languages(asked, nothing).collect()} == {"und"}


def test_unlearned_languages_in_latin_letters_are_rejected(spark):
    rng = random.Random(8)
    common = {"en": "the of and to in is that it was for on are with as they be at one have this from or had by hot but some what there we can out other were",
              "es": "el la de que y en un ser se no haber por con su para como estar tener le lo todo pero hacer poder decir este ir otro ese si me ya ver porque",
              "de": "der die und in den von zu das mit sich des auf ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach wird bei einer um"}
    rows = [(i, " ".join(rng.choices(common[lang].split(), k=rng.choice([1, 3, 30, 200]))), lang) for i, lang in enumerate(list(common) * 150)]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    strange = ["Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan, heille on annettu järki ja omatunto",
               "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw, są oni obdarzeni rozumem i sumieniem",
               "Bütün insanlar hür, haysiyet ve haklar bakımından eşit doğarlar, akıl ve vicdana sahiptirler"]
    assert [model.predict(t)[2] for t in strange] == [True] * 3
    short = ["they have this", "was it hot", "para todo", "otro porque", "nicht werden", "auch eine"]
    assert [model.predict(t)[::2] for t in short] == [(lang, False) for lang in ("en", "en", "es", "es", "de", "de")]


def test_nearest_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(0)
    points = rng.standard_normal((400, 16)).astype(np.float32)
    points[50:70] = points[0]
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    rows += [(1000, None), (1050, [0.0] * 16), (1100, [float("nan")] * 16), (1150, [None] * 16), (1200, [1.0, 2.0]), (1250, [2.0, 1.0]), (None, rows[3][1])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(4)
    found = {}
    for r in vectors.nearest_vectors(frame, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    unit = points.astype(float) / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    hits = []
    for q in range(0, 400, 50):
        near = unit @ unit[q]
        order = [i for i in np.lexsort((np.arange(400), -near.round(12))) if i != q][:5]
        assert all(abs(score - near[i]) < 1e-12 for i, score in found[q])
        hits += [i in [v for v, _ in found[q]] for i in order]
    assert np.mean(hits) >= 0.9
    assert [v for v, _ in found[0]] == [50, 51, 52, 53, 54] and [v for v, _ in found[50]] == [0, 51, 52, 53, 54]
    assert [v for v, _ in found[1200]] == [1250] and set(found) == {*range(0, 400, 50), 1200, 1250}
    assert vectors.nearest_vectors(frame.limit(0), F.lit(True)).count() == 0
    assert Counter(map(len, found.values())) == {5: 8, 1: 2}


def test_queries_and_vectors_of_a_common_bucket_meet_in_small_groups(spark):
    def rows(n):
        return spark.range(n).select(F.col("id").alias("first_id"), F.array(F.lit(1.0)).alias("embedding"), F.lit(0).alias("table"), F.lit("b").alias("bucket"))
    key = ["table", "bucket", "query_block", "block"]
    asked, dealt = vectors._dealt(rows(300), rows(500), 50)
    assert all(r["count"] <= 100 for side in (asked, dealt) for r in side.groupBy(key).count().collect())
    met = asked.join(dealt.withColumnRenamed("first_id", "vector"), key).select("first_id", "vector")
    assert met.count() == met.distinct().count() == 300 * 500
