"""Format conversations of typed content parts as training text, reversibly.

A turn becomes `<|turn|>role<|text|>content<|end|>`. In roles and texts a backslash
is doubled and `|` becomes `\\|`, so no text, and no two texts side by side, can imitate
a marker, and every text can be read back. An image, audio or document part leaves its placeholder in the content,
and an entry in the attachments with its reference and the number of tokens that it
expands to. The loss mask lists the ranges of the formatted text that a model learns to
write: the text parts of assistant turns.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
PART_TYPE = "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
# Tokens that an attachment expands to: one per 28 x 28 pixel patch, 25 per second, 1,500 per page.
PATCH_PIXELS, TOKENS_PER_SECOND, TOKENS_PER_PAGE = 28, 25, 1500


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("|"), F.lit("\\|"))


def unescape(text: Column) -> Column:
    return F.when(F.contains(text, F.lit("\\")), F.regexp_replace(text, r"(?s)\\(.)", "$1")).otherwise(text)


def text_part(text: Column) -> Column:
    """A turn's parts when it holds plain text only."""
    missing = [F.lit(None)] * 5
    return F.array(F.struct(F.lit("text"), text, *missing).cast(PART_TYPE))


def _is_text(part: Column) -> Column:
    return F.coalesce(part["type"] == "text", F.lit(False))


def _render(part: Column) -> Column:
    # A part that has a marker's name is one of unknown type.
    kind = F.when(~part["type"].isin("turn", "end"), escape(part["type"]))
    return F.when(_is_text(part), F.coalesce(escape(part["text"]), F.lit(""))).otherwise(
        F.concat(F.lit("<|"), F.coalesce(kind, F.lit("unknown")), F.lit("|>")))


def _tokens(part: Column) -> Column:
    patches = [F.ceil(F.coalesce(part[side], F.lit(0)) / PATCH_PIXELS) for side in ("width", "height")]
    return (
        F.when(part["type"] == "image", patches[0] * patches[1])
        .when(part["type"] == "audio", F.ceil(F.coalesce(part["seconds"], F.lit(0.0)) * TOKENS_PER_SECOND))
        .when(part["type"] == "document", F.coalesce(part["pages"], F.lit(0)) * TOKENS_PER_PAGE)
        .otherwise(0).cast("bigint"))


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_mask and attachments.

    turns has conv_id, turn, role and parts (array of PART_TYPE). loss_mask holds
    (start, length) in code points, start counted from 1. Turns are ordered by turn,
    nulls first, ties by role and parts; repeated rows are repeated turns. A null
    role, text or list of parts is empty; a part of an unknown type keeps a placeholder
    and expands to no tokens. Other columns are ignored.
    """
    bodies = F.transform(F.coalesce("parts", F.array().cast(f"array<{PART_TYPE}>")), _render)

    def ahead(i: Column) -> Column:
        return F.aggregate(F.slice("bodies", 1, i), F.lit(0), lambda n, body: n + F.length(body))

    order = Window.partitionBy("conv_id").orderBy("turn", "role", "parts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lines = (
        turns.select("conv_id", "turn", "role", "parts", bodies.alias("bodies"))
        .withColumn("head", F.concat(F.lit(TURN), F.coalesce(escape(F.col("role")), F.lit("")), F.lit(TEXT)))
        .withColumn("line", F.concat("head", F.array_join("bodies", ""), F.lit(END)))
        .withColumn("place", F.row_number().over(order))
        .withColumn("begin", F.sum(F.length("line")).over(order) - F.length("line") + F.length("head") + 1)
        .withColumn("spans", F.when(F.col("role") == learned_role, F.filter(
            F.transform("bodies", lambda body, i: F.struct(
                (F.col("begin") + ahead(i)).alias("start"), F.length(body).cast("bigint").alias("length"),
                _is_text(F.get("parts", i)).alias("learned"))),
            lambda span: span["learned"] & (span["length"] > 0))))
        .withColumn("files", F.transform(F.filter("parts", lambda part: ~_is_text(part)), lambda part: F.struct(
            part["type"].alias("type"), part["ref"].alias("ref"), _tokens(part).alias("tokens")))))
    gathered = F.array_sort(F.collect_list(F.struct("place", "line", "spans", "files")))

    def known(column: str) -> Column:
        return F.flatten(F.filter(F.col("t")[column], lambda x: x.isNotNull()))

    return lines.groupBy("conv_id").agg(gathered.alias("t")).select(
        "conv_id", F.array_join("t.line", "").alias("formatted"),
        F.transform(known("spans"), lambda s: F.struct(s["start"].alias("start"), s["length"].alias("length"))).alias("loss_mask"),
        known("files").alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, unescaped; placeholders stay as they are."""
    pieces = F.split(formatted, r"<\|turn\|>")
    return F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), lambda piece: F.struct(
        unescape(F.split_part(piece, F.lit(TEXT), F.lit(1))).alias("role"),
        unescape(F.split_part(F.split_part(piece, F.lit(TEXT), F.lit(2)), F.lit(END), F.lit(1))).alias("text")))


def read_learned_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the ranges."""
    return unescape(F.array_join(F.transform(loss_mask, lambda s: F.substring(formatted, s["start"], s["length"])), ""))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats plain-text conversations (conv_id, turn, role, text) and reads the result back.

    Returns conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed per
    turn), loss_chars and loss_sha256 (of the text under the loss mask), formatted_chars.
    """
    turns = conversations.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts"))
    read = format_conversations(turns).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        read_learned_text(F.col("formatted"), F.col("loss_mask")).alias("learned"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
