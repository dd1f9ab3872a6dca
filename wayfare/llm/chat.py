"""Format conversations of typed content parts as training text with a loss mask.

A turn reads `<turn>ROLE`, a line break, its content, `</turn>` and a line
break. No other `<` occurs: in texts and roles it is written `\\l`, and a
backslash `\\b`, so a text can imitate no mark and every text reads back
unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = "array<struct<kind:string,text:string,ref:string,units:int>>"
OPEN, CLOSE = "<turn>", "</turn>\n"

#: Tokens that a placeholder stands for, by kind, from its units: image tiles, seconds of audio, pages.
EXPANSION: Mapping[str, Callable[[Column], Column]] = {
    "image": lambda tiles: 85 + 170 * tiles,
    "audio": lambda seconds: 25 * seconds,
    "document": lambda pages: 600 * pages,
}


def escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("<"), F.lit("\\l"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\b"), F.lit("\\"))


def _visit(part: Column, expansion: Mapping[str, Callable[[Column], Column]]) -> Column:
    """What a part writes, and the tokens and reference of an attachment."""
    units = F.coalesce(part["units"], F.lit(1))
    written, tokens = escaped(F.coalesce(part["text"], F.lit(""))), F.lit(None).cast("long")
    for kind, count in expansion.items():
        written = F.when(part["kind"] == kind, F.lit(f"<{kind}>")).otherwise(written)
        tokens = F.when(part["kind"] == kind, count(units).cast("long")).otherwise(tokens)
    return F.struct(written.alias("written"), part["kind"].alias("kind"), part["ref"].alias("ref"), tokens.alias("tokens"))


def format_chats(turns: DataFrame, learn: str = "assistant", expansion: Mapping[str, Callable[[Column], Column]] = EXPANSION) -> DataFrame:
    """One row per conversation.

    Args:
        turns: conv_id, turn, role and parts (see PARTS); other columns are
            ignored. A part of a kind not in `expansion` is text. Null texts,
            roles and part lists are empty; null units count as one.
        learn: the role whose contents the loss covers.

    Returns conv_id; formatted; loss_spans, the first character (from 0) and
    length of each covered content in `formatted`; attachments, one per
    placeholder in order, with kind, ref and tokens; attachment_tokens. Turns
    follow `turn`, nulls first; equal turns follow role and content, and
    repeated rows stay. Rows without a conv_id form one conversation. An empty
    table gives an empty one.
    """
    role = F.replace(escaped(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit("\\n"))
    visited = F.transform(F.coalesce("parts", F.array().cast(PARTS)), lambda part: _visit(part, expansion))
    rows = turns.select("conv_id", "turn", role.alias("role"), visited.alias("visited"))
    content = F.array_join(F.col("visited.written"), "")
    rows = rows.select("conv_id", F.struct("turn", "role", content.alias("content"), "visited").alias("row"))
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))

    def head(row: Column) -> Column:
        return F.concat(F.lit(OPEN), row["role"], F.lit("\n"))

    written = F.transform("rows", lambda row: F.concat(head(row), row["content"], F.lit(CLOSE)))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<first:int,length:int>>").alias("spans"))

    def step(state: Column, row: Column) -> Column:
        first, length = state["at"] + F.length(head(row)), F.length(row["content"])
        span = F.array(F.struct(first.alias("first"), length.alias("length")))
        spans = F.when(row["role"] == learn, F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct((first + length + len(CLOSE)).alias("at"), spans.alias("spans"))

    attached = F.filter(F.flatten("rows.visited"), lambda part: part["tokens"].isNotNull())
    attached = F.transform(attached, lambda part: F.struct(part["kind"].alias("kind"), part["ref"].alias("ref"), part["tokens"].alias("tokens")))
    return chats.select(
        "conv_id",
        F.array_join(written, "").alias("formatted"),
        F.aggregate("rows", start, step, lambda state: state["spans"]).alias("loss_spans"),
        attached.alias("attachments"),
    ).withColumn("attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, part: n + part["tokens"]))


def text_turns(conversations: DataFrame) -> DataFrame:
    """Rows of plain text as turns of one text part."""
    part = F.struct(F.lit("text").alias("kind"), "text", F.lit(None).cast("string").alias("ref"), F.lit(None).cast("int").alias("units"))
    return conversations.select("conv_id", "turn", "role", F.array(part).alias("parts"))


def read_back(chats: DataFrame) -> DataFrame:
    """Turns, with role and content, and learned text of formatted chats without attachments."""
    turn = F.split("formatted", CLOSE)
    turn = F.transform(F.slice(turn, 1, F.size(turn) - 1), lambda x: F.substring(x, len(OPEN) + 1, F.length(x)))
    role = lambda x: unescaped(F.replace(F.substring_index(x, "\n", 1), F.lit("\\n"), F.lit("\n")))
    content = lambda x: unescaped(F.substr(x, F.length(F.substring_index(x, "\n", 1)) + 2))
    learned = F.transform("loss_spans", lambda span: F.substr("formatted", span["first"] + 1, span["length"]))
    return chats.select(
        "conv_id",
        F.transform(turn, lambda x: F.struct(role(x).alias("role"), content(x).alias("content"))).alias("turns"),
        unescaped(F.array_join(learned, "")).alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation of plain text: sizes and digests of what its formatted text says when read back."""
    said = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["content"], F.lit("\n"))), "")
    return read_back(format_chats(text_turns(conversations))).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
