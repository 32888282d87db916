"""Conversations as single training texts with a loss mask, by column expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
#: Control strings of common chat templates, with any backslashes that an earlier escape has put after their first sign.
_CONTROL = r"(\|im_(?:start|sep|end)\|>|/?s>|/?INST\]|\|endoftext\|>)"


def escape(text: Column) -> Column:
    r"""Put a backslash into every control string, as in ``<\|im_end|>``, so that none is left in a text."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The exact reverse of ``escape``."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def _role(role: Column) -> Column:
    """A role's name on one line."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\b")), F.lit("\n"), F.lit("\\n")))


def _unrole(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("\\n"), F.lit("\n")), F.lit("\\b"), F.lit("\\"))


def format_conversations(turns: DataFrame, learn: str = "assistant") -> DataFrame:
    """One row per conv_id: the ``formatted`` text and its ``loss_spans``.

    Turns are sorted by ``turn``; neighbours of one role share a block and are
    parted by a mark.  ``loss_spans`` lists start (from 0) and length, in
    characters of ``formatted``, of every text that the role ``learn`` wrote.

    A null text or role is empty.  Turns with the same number are ordered by
    role and text, and repeated rows are repeated turns.  Rows without conv_id
    form one conversation without an id.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    # Each turn as the text put before it and its own escaped text: the block's head only where the role changes.
    opened = sorted_turns.select("conv_id", F.transform("turns", lambda t, i: F.struct(
        F.when((i > 0) & (F.get(F.col("turns"), i - 1)["role"] == t["role"]), F.lit(NEXT))
        .otherwise(F.concat(F.when(i > 0, F.lit(END)).otherwise(F.lit("")), F.lit(START), _role(t["role"]), F.lit("\n"))).alias("head"),
        escape(t["text"]).alias("text"), (t["role"] == learn).alias("learn"))).alias("parts"))
    lengths = F.transform("parts", lambda p: F.struct(F.length(p["head"]).alias("head"), F.length(p["text"]).alias("text"), p["learn"].alias("learn")))
    none = F.array().cast("array<struct<start:int,length:int>>")
    spans = F.aggregate(
        lengths, F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda s, p: F.struct(
            (s["at"] + p["head"] + p["text"]).alias("at"),
            F.when(p["learn"], F.array_append(s["spans"], F.struct((s["at"] + p["head"]).alias("start"), p["text"].alias("length"))))
            .otherwise(s["spans"]).alias("spans")),
        lambda s: s["spans"])
    body = F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["text"])), "")
    return opened.select("conv_id", F.concat(body, F.lit(END)).alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted text was made from."""
    def block(text: Column) -> Column:
        role = _unrole(F.substring_index(F.substring(text, len(START) + 1, 1 << 30), "\n", 1))
        texts = F.substring(text, F.length(F.substring_index(text, "\n", 1)) + 2, F.length(text))
        return F.transform(F.split(texts, r"<\|im_sep\|>"), lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))
    return F.flatten(F.transform(F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda b: b != ""), block))


def read_loss(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from them: turns, learned text and their SHA-256."""
    turns, loss = read_turns(F.col("formatted")), read_loss(F.col("formatted"), F.col("loss_spans"))
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (formatted.withColumns({"turns": turns, "loss": loss})
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(text, 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
