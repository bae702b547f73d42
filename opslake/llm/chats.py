"""Chat formatting with Spark expressions only.

Turns are collected per conversation and sorted, adjacent turns of one role are
merged into one marked block, and the blocks are joined into one text::

    <|im_start|>role
    first text<|im_sep|>next text of the same role<|im_end|>

A text cannot forge a mark: every ``<``, backslashes, ``|`` in it gets one more
backslash, which reading takes away again.  ``loss_spans`` lists start and
length, in characters of the formatted text, of every assistant text.

Defined results: null roles and texts count as empty.  Turns with equal numbers
are ordered by role, then text, a null turn comes first, and repeated rows are
turns of their own.  Rows with a null ``conv_id`` form one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END, NEW_LINE = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n", "<|nl|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _literal(mark: str) -> str:
    return mark.replace("|", r"\|")


def format_chats(turns: DataFrame) -> DataFrame:
    """``conv_id, formatted, loss_spans`` from rows ``conv_id, turn, role, text``."""
    sent = turns.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("sent"))
    sorted_turns = sent.groupBy("conv_id").agg(F.sort_array(F.collect_list("sent")).alias("turns"))
    turns_col, last = F.col("turns"), F.size("turns") - 1

    def piece(turn: Column, i: Column) -> Column:
        """A turn with the marks around it: a role's block opens and closes where the role changes."""
        opens = (i == 0) | (F.get(turns_col, i - 1)["role"] != turn["role"])
        closes = (i == last) | (F.get(turns_col, i + 1)["role"] != turn["role"])
        role = F.replace(escape(turn["role"]), F.lit("\n"), F.lit(NEW_LINE))
        return F.struct(
            F.when(opens, F.concat(F.lit(START), role, F.lit("\n"))).otherwise(F.lit(SEPARATOR)).alias("before"),
            escape(turn["text"]).alias("text"),
            F.when(closes, F.lit(END)).otherwise(F.lit("")).alias("after"),
            (turn["role"] == LEARNED_ROLE).alias("learned"))

    def add_span(so_far: Column, p: Column) -> Column:
        start = so_far["at"] + F.length(p["before"])
        length = F.length(p["text"])
        span = F.struct(start.alias("start"), length.alias("length"))
        return F.struct((start + length + F.length(p["after"])).alias("at"),
                        F.when(p["learned"], F.concat(so_far["spans"], F.array(span)))
                        .otherwise(so_far["spans"]).alias("spans"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    pieces = sorted_turns.select("conv_id", F.transform("turns", piece).alias("pieces"))
    return pieces.select(
        "conv_id",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["before"], p["text"], p["after"])), "").alias("formatted"),
        F.aggregate("pieces", none, add_span)["spans"].alias("loss_spans"))


def read_chats(formatted: DataFrame) -> DataFrame:
    """Back from the formatted text: adds ``turns`` (role, text) and ``loss_texts``."""
    blocks = F.split("formatted", _literal(END), -1)

    def turns_of(block: Column) -> Column:
        head = F.substring_index(block, "\n", 1)
        role = unescape(F.replace(F.substr(head, F.lit(len(START) + 1)), F.lit(NEW_LINE), F.lit("\n")))
        texts = F.split(F.substr(block, F.length(head) + 2), _literal(SEPARATOR), -1)
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return formatted.withColumns({
        "turns": F.flatten(F.transform(F.filter(blocks, lambda b: b != ""), turns_of)),
        "loss_texts": F.transform("loss_spans", lambda s: unescape(F.substr("formatted", s["start"] + 1, s["length"])))})


def chat_digests(formatted: DataFrame) -> DataFrame:
    """What the formatted conversations hold, as counts and digests read back from them."""
    loss = F.array_join("loss_texts", "")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_chats(formatted).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
