"""Chat turns as training text, with a loss mask and records of attachments.

Every turn becomes ``<|im_start|>role``, a new line, its content and
``<|im_end|>``; a conversation is its turns in order, nothing between.  Content
is a list of typed parts.  Texts go in escaped, so nobody can write a marker;
images, audio and documents leave a placeholder and a record of what it stands
for.  Everything can be read back.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashgrid.llm.rows import column

START, END, TEXT = "<|im_start|>", "<|im_end|>", "<|text|>"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
# Strings that this or other templates and vocabularies use as signals.
CONTROLS = [START, END, TEXT, *PLACEHOLDERS.values(), "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]

# A backslash after the first character keeps a control string apart from a text that says the same.
_TAILS = "|".join(re.escape(c[1:]) for c in CONTROLS)
_ESCAPE = rf"([<\[])(?=\\*(?:{_TAILS}))"
_UNESCAPE = rf"([<\[])\\(?=\\*(?:{_TAILS}))"

PART_TYPE = "struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"


def escaped(text: Column) -> Column:
    """The text without control strings; ``unescaped`` gives it back exactly."""
    return F.regexp_replace(text, F.lit(_ESCAPE), F.lit(r"$1\\"))


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, F.lit(_UNESCAPE), F.lit("$1"))


def _one_line(role: Column) -> Column:
    return F.replace(F.replace(escaped(role), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def _original_role(line: Column) -> Column:
    parts = F.transform(F.split(line, r"\\\\"), lambda p: F.replace(p, F.lit("\\n"), F.lit("\n")))
    return unescaped(F.array_join(parts, "\\"))


class PartVisitor:
    """What each type of content part puts into the text and how many tokens it will take.

    Images count one token per square of ``patch`` pixels, audio ``per_second``
    and documents ``per_page``, parts of one counting as one.  Texts count none,
    as that depends on the vocabulary.
    """

    def __init__(self, patch: int = 28, per_second: float = 25, per_page: int = 1024):
        self.patch, self.per_second, self.per_page = patch, per_second, per_page

    def text(self, part: Column) -> tuple[Column, Column]:
        return escaped(F.coalesce(part["text"], F.lit(""))), F.lit(0)

    def image(self, part: Column) -> tuple[Column, Column]:
        return F.lit(PLACEHOLDERS["image"]), F.ceil(part["width"] / self.patch) * F.ceil(part["height"] / self.patch)

    def audio(self, part: Column) -> tuple[Column, Column]:
        return F.lit(PLACEHOLDERS["audio"]), F.ceil(part["seconds"] * self.per_second)

    def document(self, part: Column) -> tuple[Column, Column]:
        return F.lit(PLACEHOLDERS["document"]), part["pages"] * self.per_page

    def visit(self, part: Column) -> Column:
        """Struct of the part's text and tokens; a part of another or no type is read as text."""
        content, tokens = self.text(part)
        for kind in PLACEHOLDERS:
            own, count = getattr(self, kind)(part)
            content, tokens = F.when(part["type"] == kind, own).otherwise(content), F.when(part["type"] == kind, count).otherwise(tokens)
        attached = part["type"].isin(*PLACEHOLDERS)
        return F.struct(part["type"].alias("type"), F.coalesce(attached, F.lit(False)).alias("attached"), part["uri"].alias("uri"),
                        content.alias("content"), F.coalesce(tokens, F.lit(0)).cast("long").alias("tokens"))


def text_part(text: Column) -> Column:
    """A text as the only content part of a turn."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text")))


def format_turns(turns: DataFrame, conversation: str = "conv_id", order: str = "turn", role: str = "role",
                 parts: str = "parts", learned: str = "assistant", visitor: PartVisitor | None = None) -> DataFrame:
    """Format every turn; a row per turn with ``conversation``, ``order``, ``role``, ``parts`` and results.

    ``parts`` is an array of ``PART_TYPE``.  Results: ``formatted``, the turn's
    stretch of the conversation; ``offset``, where that starts there;
    ``loss``, the spans of it that hold text of the ``learned`` role, as
    ``start`` and ``length``; ``attachments``, for each placeholder in order its
    type, uri, ``start`` and ``tokens``.  All places count code points.

    Turns of equal number go by role, then content; null numbers come first and
    null conversations form one.  Null roles and texts are empty.
    """
    visitor = visitor or PartVisitor()
    wanted = {f.split(":")[0]: f.split(":")[1] for f in PART_TYPE[7:-1].split(",")}
    given = {f.name for f in turns.schema[parts].dataType.elementType.fields}
    whole = lambda p: F.struct(*((p[n] if n in given else F.lit(None)).cast(t).alias(n) for n, t in wanted.items()))
    seen = F.transform(F.coalesce(column(parts), F.array().cast(turns.schema[parts].dataType)), lambda p: visitor.visit(whole(p)))
    head = F.concat(F.lit(START), _one_line(F.coalesce(column(role), F.lit(""))), F.lit("\n"))
    rows = turns.select(column(conversation).alias("conversation"), column(order).alias("order"), column(role).alias("role"),
                        seen.alias("seen"), head.alias("head"))
    # Each part with where it starts.  Texts are told apart by a marker unless they open the turn.
    marker = lambda p, i: F.when((i > 0) & ~p["attached"], F.lit(TEXT)).otherwise(F.lit(""))
    placed = F.aggregate(
        F.transform("seen", lambda p, i: F.struct(p.alias("part"), marker(p, i).alias("marker"))),
        F.struct(F.char_length("head").cast("long").alias("end"), F.expr(
            "cast(array() as array<struct<start:bigint,length:bigint,attached:boolean,type:string,uri:string,tokens:bigint>>)").alias("parts")),
        lambda done, p: F.struct(
            (done["end"] + F.char_length(p["marker"]) + F.char_length(p["part"]["content"])).cast("long").alias("end"),
            F.concat(done["parts"], F.array(F.struct(
                (done["end"] + F.char_length(p["marker"])).cast("long").alias("start"),
                F.char_length(p["part"]["content"]).cast("long").alias("length"), p["part"]["attached"].alias("attached"),
                p["part"]["type"].alias("type"), p["part"]["uri"].alias("uri"), p["part"]["tokens"].alias("tokens")))).alias("parts")))
    content = F.array_join(F.transform("seen", lambda p, i: F.concat(marker(p, i), p["content"])), "")
    rows = rows.select("conversation", "order", "role", F.concat("head", content, F.lit(END)).alias("formatted"),
                       placed["parts"].alias("parts"))
    texts = F.filter("parts", lambda p: ~p["attached"] & (p["length"] > 0))
    spans = F.transform(texts, lambda p: F.struct(p["start"], p["length"]))
    before = Window.partitionBy("conversation").orderBy("order", "role", "formatted").rowsBetween(Window.unboundedPreceding, -1)
    return rows.select(
        F.col("conversation").alias(conversation), F.col("order").alias(order), F.col("role").alias(role), "formatted",
        F.coalesce(F.sum(F.char_length("formatted")).over(before), F.lit(0)).alias("offset"),
        F.when(F.col("role") == learned, spans).otherwise(F.slice(spans, 1, 0)).alias("loss"),
        F.transform(F.filter("parts", lambda p: p["attached"]), lambda p: F.struct(
            p["type"], p["uri"], p["start"], p["tokens"])).alias("attachments"))


def read_turn(formatted: Column) -> Column:
    """Struct of ``role`` and ``text`` as they were, from a formatted turn; attachments show as placeholders.

    Several text parts come back as one text.
    """
    body = F.substring(formatted, F.lit(len(START) + 1), F.char_length(formatted) - len(START + END))
    role = F.substring_index(body, "\n", 1)
    content = F.substring(body, F.char_length(role) + 2, F.char_length(body))
    texts = F.transform(F.split(content, re.escape(TEXT)), unescaped)
    return F.struct(_original_role(role).alias("role"), F.array_join(texts, "").alias("text"))


def read_loss(formatted: Column, loss: Column) -> Column:
    """The unescaped text under the loss mask of a formatted turn."""
    return F.array_join(F.transform(loss, lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["length"]))), "")
