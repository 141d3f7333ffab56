"""Chat transcripts as training text, with the spans that a loss should cover.

A transcript looks like ``<|im_start|>role``, a new line, the text,
``<|im_end|>`` and a new line, message after message.  Adjacent turns of one
role share a message and are parted by ``<|im_sep|>``.  Control strings inside
a text are escaped by a backslash after their ``<``, which ``read_back``
removes, so every transcript gives back its turns exactly.

Everything here is Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END, LINE = "<|im_start|>", "<|im_sep|>", "<|im_end|>", "<|line|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_chats(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row for each ``conv_id``: ``formatted`` and ``loss_spans``.

    ``turns`` has conv_id, turn, role and text; null roles and texts count as
    empty, and equal turn numbers are ordered by role, then text.  Rows
    without a conv_id form one conversation.  ``loss_spans`` gives the start
    and length, in characters of ``formatted``, of each text of
    ``trained_role``.
    """
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(LINE))
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("by"), F.coalesce("text", F.lit("")).alias("raw"),
                    role.alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def opens(t: Column, i: Column) -> Column:
        return (i == 0) | (F.get("turns", i - 1)["role"] != t["role"])

    # What stands before each text: a separator inside a message, else the marks between two messages.
    lead = F.transform("turns", lambda t, i: F.when(~opens(t, i), F.lit(SEPARATOR)).otherwise(
        F.concat(F.when(i > 0, F.lit(END + "\n")).otherwise(F.lit("")), F.lit(START), t["role"], F.lit("\n"))))
    chats = chats.withColumn("lead", lead)
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans"))

    def add(done: Column, part: Column) -> Column:
        begin = done["at"] + F.length(part["lead"])
        length = F.length(part["turn"]["text"]).cast("long")
        span = F.struct(begin.alias("start"), length.alias("length"))
        return F.struct((begin + length).alias("at"), F.when(
            part["turn"]["by"] == trained_role, F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    parts = F.arrays_zip(F.col("lead"), F.col("turns").alias("turn"))
    return chats.select(
        "conv_id",
        F.concat(F.array_join(F.zip_with("lead", "turns", lambda a, t: F.concat(a, t["text"])), ""),
                 F.lit(END + "\n")).alias("formatted"),
        F.aggregate(parts, start, add, lambda done: done["spans"]).alias("loss_spans"))


def read_back(chats: DataFrame) -> DataFrame:
    """The turns (role and text) and the texts under the loss mask of formatted chats."""
    messages = F.split("formatted", r"<\|im_end\|>\n")
    messages = F.slice(messages, 1, F.size(messages) - 1)

    def turns(message: Column) -> Column:
        head = F.substring_index(message, "\n", 1)
        role = unescape(F.replace(F.substring(head, len(START) + 1, 1 << 30), F.lit(LINE), F.lit("\n")))
        texts = F.split(F.substring(message, F.length(head) + 2, F.length(message)), r"<\|im_sep\|>")
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    trained = F.transform("loss_spans", lambda s: unescape(
        F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return chats.select("*", F.flatten(F.transform(messages, turns)).alias("turns"), trained.alias("loss_texts"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Counts and digests of each formatted conversation, read back from its output."""
    chats = read_back(format_chats(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join("loss_texts", "")
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
