"""Chat formatting: turns with typed content parts to one training text.

    <|im_start|>role<|im_sep|>content<|im_end|>

Control strings inside roles and texts are escaped by putting a backslash
between ``<`` and ``|`` (one more where some stand already), which reading
back undoes exactly. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Placeholder of each kind of attachment in the formatted text.
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
#: Pixels along a side of an image patch; model tokens per second of audio and per document page.
IMAGE_PATCH, AUDIO_TOKENS, PAGE_TOKENS = 28, 25, 512
PARTS = ("array<struct<type:string,text:string,ref:string,width:int,height:int,"
         "seconds:double,pages:int>>")


def escape(text: Column) -> Column:
    """Text in which no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def text_part(text: Column) -> Column:
    """A text as the only content part of its turn."""
    missing = {"ref": "string", "width": "int", "height": "int", "seconds": "double", "pages": "int"}
    return F.array(F.struct(
        F.lit("text").alias("type"), text.alias("text"),
        *(F.lit(None).cast(kind).alias(name) for name, kind in missing.items())))


def _flatten(parts: Column) -> Column:
    """Text of all parts. Texts between two placeholders are joined first, then escaped.

    Escaped one by one, texts could form a control string where they meet.
    """
    known = F.filter(parts, lambda p: p["type"].isin("text", *PLACEHOLDERS))
    places = F.filter(F.transform(known, lambda p, i: F.when(p["type"] != "text", i + 1)), lambda i: i.isNotNull())
    cuts = F.concat(F.array(F.lit(0)), places, F.array(F.size(known) + 1))
    marks = F.create_map(*(F.lit(x) for pair in PLACEHOLDERS.items() for x in pair))

    def run(end: Column, number: Column) -> Column:
        start = F.get(cuts, number)
        texts = F.transform(F.slice(known, start + 1, end - start - 1), lambda p: F.coalesce(p["text"], F.lit("")))
        return F.concat(escape(F.array_join(texts, "")), F.coalesce(marks[F.get(known, end - 1)["type"]], F.lit("")))

    return F.array_join(F.transform(F.slice(cuts, 2, F.size(cuts) - 1), run), "")


def _expanded_tokens(part: Column) -> Column:
    """Model tokens that an attachment's placeholder stands for; unknown sizes count as 0."""
    patches = F.ceil(part["width"] / IMAGE_PATCH) * F.ceil(part["height"] / IMAGE_PATCH)
    count = (F.when(part["type"] == "image", patches)
             .when(part["type"] == "audio", F.ceil(part["seconds"] * AUDIO_TOKENS))
             .when(part["type"] == "document", part["pages"] * PAGE_TOKENS))
    return F.coalesce(count, F.lit(0)).cast("long")


def format_chats(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One formatted text per conversation.

    ``turns`` has conv_id, turn, role and parts (``PARTS``), one row per turn.
    Rows are ordered by turn; ties by role, then content; a null turn comes
    first. A null role, text or parts counts as empty, parts of unknown type
    leave no trace, and repeated rows stay. Returns

    * formatted: the text;
    * loss_spans: start and length, in code points, of the content of each
      ``trained_role`` turn;
    * attachments: type, ref and tokens of each placeholder, in order.
    """
    parts = F.coalesce("parts", F.array().cast(PARTS))
    attached = F.transform(
        F.filter(parts, lambda p: p["type"].isin(*PLACEHOLDERS)),
        lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"),
                           _expanded_tokens(p).alias("tokens")))
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        _flatten(parts).alias("content"),
        attached.alias("attachments"))
    head = F.concat(F.lit(START), escape(F.col("role")), F.lit(SEPARATOR))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "content")
    length = F.length(head) + F.length("content") + len(END)
    placed = rows.select(
        "conv_id", F.row_number().over(order).alias("place"),
        F.concat(head, "content", F.lit(END)).alias("piece"), "attachments",
        F.when(F.col("role") == trained_role, F.struct(
            (F.sum(length).over(order.rowsBetween(Window.unboundedPreceding, 0))
             - F.length("content") - len(END)).alias("start"),
            F.length("content").cast("long").alias("length"))).alias("span"))
    turn = F.array_sort(F.collect_list(F.struct("place", "piece", "span", "attachments")))
    return placed.groupBy("conv_id").agg(turn.alias("turns")).select(
        "conv_id",
        F.array_join("turns.piece", "").alias("formatted"),
        F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"),
        F.flatten("turns.attachments").alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """Turns of a formatted text: role and content, unescaped; placeholders stay."""
    pieces = F.split(formatted, r"<\|im_start\|>")
    return F.transform(
        F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))),
        lambda p: F.struct(
            unescape(F.substring_index(p, SEPARATOR, 1)).alias("role"),
            unescape(F.regexp_extract(p, r"(?s)<\|im_sep\|>(.*)<\|im_end\|>", 1)).alias("content")))


def loss_texts(formatted: Column, spans: Column) -> Column:
    """The text under each loss span, unescaped."""
    return F.transform(spans, lambda s: unescape(
        F.substring(formatted, s["start"].cast("int") + 1, s["length"].cast("int"))))
