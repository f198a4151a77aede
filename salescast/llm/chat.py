"""Chat formatting: conversations with typed content parts as training text.

A turn is written ``<turn ROLE>``, newline, its content, ``</turn>``, newline.
Content parts follow each other on lines of their own: text as it is, and
every image, audio clip or document as a numbered placeholder such as
``<image 0>`` whose reference and expanded length are recorded beside the text.

Text that looks like one of these marks gets a backslash after its ``<``
(``<turn`` becomes ``<\\turn``, ``<\\turn`` becomes ``<\\\\turn``), which
``unescape`` takes away again, so every text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Positions that one attachment takes in a model's input, by kind: pixels of a square image patch, audio positions a second, positions a document page.
PATCH_PIXELS, AUDIO_RATE, PAGE_POSITIONS = 14, 25, 256

PART_TYPE = "struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"

_MARKS = "(/?(?:turn|image|audio|document))"
_OPEN = "(?s)^<turn [^>]*>\n"
_CLOSE = "</turn>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)" + _MARKS, r"<$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\" + _MARKS, "<$1$2")


def text_part(text: Column) -> Column:
    """A turn's content that is only text, as a list of parts."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), *[
        F.lit(None).cast(t).alias(n) for n, t in (("ref", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))
    ])).cast(f"array<{PART_TYPE}>")


def _expanded(part: Column) -> Column:
    """Positions that an attachment takes; unknown sizes count as one unit."""
    patches = F.ceil(F.coalesce(part["width"], F.lit(1)) / PATCH_PIXELS) * F.ceil(F.coalesce(part["height"], F.lit(1)) / PATCH_PIXELS)
    return (
        F.when(part["kind"] == "image", patches)
        .when(part["kind"] == "audio", F.ceil(F.coalesce(part["seconds"], F.lit(1.0)) * AUDIO_RATE))
        .otherwise(F.coalesce(part["pages"], F.lit(1)) * PAGE_POSITIONS).cast("long")
    )


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation from rows (conv_id, turn, role, parts).

    Returns conv_id, n_turns, formatted, loss_spans (byte offset and length,
    in the UTF-8 of ``formatted``, of every assistant turn's content),
    attachments (placeholder, kind, ref, turn, positions; in order of
    appearance) and attachment_positions, their total.

    Null roles, texts and part lists count as empty. Turns with the same
    number are ordered by role and content, so reruns agree; repeated rows are
    repeated turns. A part of an unknown kind is treated as a document. Other
    columns are ignored. A conversation becomes one row, so its size is
    bounded by what one text may hold, not by the table's."""
    part = F.coalesce("parts", F.array().cast(f"array<{PART_TYPE}>"))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), part.alias("parts"))
    attached = F.filter("parts", lambda p: ~p["kind"].eqNullSafe("text") & p["kind"].isNotNull())
    rows = rows.withColumn("attached", attached)
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "parts").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("first", F.coalesce(F.sum(F.size("attached")).over(before), F.lit(0)))

    kind = lambda p: F.when(p["kind"].isin("image", "audio"), p["kind"]).otherwise("document")
    name = lambda p, k: F.concat(F.lit("<"), kind(p), F.lit(" "), k.cast("string"), F.lit(">"))
    numbered = F.transform("attached", lambda p, i: F.struct(
        name(p, F.col("first") + i).alias("placeholder"), kind(p).alias("kind"), p["ref"].alias("ref"), F.col("turn").alias("turn"), _expanded(p).alias("positions")))
    is_text = lambda p: p["kind"].eqNullSafe("text") | p["kind"].isNull()
    earlier = lambda i: F.size(F.filter(F.slice("parts", 1, i), lambda q: ~is_text(q)))
    content = F.when(F.size("attached") == 0, F.array_join(F.transform("parts", lambda p: escape(F.coalesce(p["text"], F.lit("")))), "\n")).otherwise(
        F.array_join(F.transform("parts", lambda p, i: F.when(is_text(p), escape(F.coalesce(p["text"], F.lit("")))).otherwise(name(p, F.col("first") + earlier(i)))), "\n"))
    head = F.concat(F.lit("<turn "), F.url_encode("role"), F.lit(">\n"))
    rows = rows.select("conv_id", "turn", "role", "parts", numbered.alias("attachments"), head.alias("head"), content.alias("content"))

    length = F.octet_length("head") + F.octet_length("content") + len(_CLOSE) + 1
    rows = rows.withColumn("start", F.coalesce(F.sum(length).over(before), F.lit(0)))
    turn = F.struct("start", F.concat("head", "content", F.lit(_CLOSE + "\n")).alias("text"), "attachments",
                    (F.col("role") == "assistant").alias("learn"), F.octet_length("head").alias("skip"), F.octet_length("content").alias("size"))
    out = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    spans = F.transform(F.filter("turns", lambda t: t["learn"]), lambda t: F.struct((t["start"] + t["skip"]).cast("int").alias("start"), t["size"].alias("length")))
    attachments = F.flatten(F.col("turns.attachments"))
    return out.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.array_join("turns.text", "").alias("formatted"), spans.alias("loss_spans"),
        attachments.alias("attachments"), F.aggregate(attachments, F.lit(0).cast("long"), lambda a, x: a + x["positions"]).alias("attachment_positions"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as array<struct<role, text>>."""
    pieces = F.split(formatted, _CLOSE + "\n")
    pieces = F.slice(pieces, 1, F.size(pieces) - 1)
    return F.transform(pieces, lambda p: F.struct(
        F.url_decode(F.regexp_extract(p, "^<turn ([^>]*)>", 1)).alias("role"), unescape(F.regexp_replace(p, _OPEN, "")).alias("text")))


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, as one string."""
    data = F.encode(formatted, "UTF-8")
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.decode(F.substring(data, s["start"] + 1, s["length"]), "UTF-8"))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats plain-text turns (conv_id, turn, role, text) and reads them
    back from the output: per conversation the number of turns, a SHA-256 of
    its roles and texts, the length and SHA-256 of the text that training
    learns from, and the length of the formatted text."""
    done = format_conversations(turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    back = F.array_join(F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    done = done.withColumns({"back": back, "learned": read_loss_text(F.col("formatted"), F.col("loss_spans"))})
    return done.select(
        "conv_id", "n_turns", F.sha2("back", 256).alias("turns_sha256"), F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"), "attachment_positions")
