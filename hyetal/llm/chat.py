"""Format conversations of text, image, audio and document parts for training.

A turn reads ``<|im_start|>role<|im_sep|>content<|im_end|>`` and a line feed. Its content is its
parts in order, each attachment as a placeholder that the trainer expands to the recorded number of
tokens. Texts and roles are escaped, so no input can forge a control string. Everything is a
built-in expression.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    least,
    lit,
    posexplode,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from hyetal.llm.spans import substrings
from hyetal.llm.tables import sanitize_text

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"
PART_SCHEMA = (
    "STRUCT<type: STRING, text: STRING, uri: STRING, width: INT, height: INT, seconds: DOUBLE, "
    "pages: INT>"
)
# A row of output holds the turns with this many consecutive numbers.
SECTION_TURNS = 4096


def escape(text: Column | str) -> Column:
    """Put a backslash after each ``<`` that could begin a control string or an escape.

    That includes a ``<`` at the very end, which the next part could complete.
    """
    return regexp_replace(sanitize_text(text), r"<(?=[|\\]|\z)", r"<\\")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return replace(text, lit("<\\"), lit("<"))


def text_parts(text: Column | str) -> Column:
    """The ``parts`` of a turn that is one plain text."""
    return array(struct(lit("text"), text, *[lit(None)] * 5).cast(PART_SCHEMA))


@dataclass(frozen=True)
class PartVisitor:
    """Says for each type of part what stands in the text, and to how many tokens that expands.

    A size that is missing, not positive or not finite gives a null count. Override a ``visit_``
    method to suit another encoder.
    """

    patch_pixels: int = 28
    max_image_tokens: int = 16_384
    tokens_per_second: float = 25.0
    tokens_per_page: int = 1024

    def visit(self, part: Column) -> Column:
        """A struct of ``content``, ``is_text``, ``type``, ``uri`` and ``tokens``.

        A null part, or one without a type, is text. One of an unknown type is an attachment.
        """
        kind = coalesce(part["type"], lit("text"))
        content = lit("<|attachment|>")
        tokens = lit(None)
        for name in ("text", "image", "audio", "document"):
            own_content, own_tokens = getattr(self, f"visit_{name}")(part)
            content = when(kind == name, own_content).otherwise(content)
            tokens = when(kind == name, own_tokens).otherwise(tokens)
        return struct(
            content.alias("content"),
            (kind == "text").alias("is_text"),
            kind.alias("type"),
            part["uri"].alias("uri"),
            tokens.cast("long").alias("tokens"),
        )

    def visit_text(self, part: Column) -> tuple[Column, Column]:
        """The escaped text, which is left for the tokenizer to count."""
        return escape(part["text"]), lit(None)

    def visit_image(self, part: Column) -> tuple[Column, Column]:
        """A token per patch. The encoder scales down what exceeds its limit."""
        across, down = (
            ceil(part[side] / self.patch_pixels) for side in ("width", "height")
        )
        tokens = least(across * down, lit(self.max_image_tokens))
        return lit("<|image|>"), when((across > 0) & (down > 0), tokens)

    def visit_audio(self, part: Column) -> tuple[Column, Column]:
        """A token per frame that is begun."""
        frames = part["seconds"] * self.tokens_per_second
        return lit("<|audio|>"), when((frames > 0) & (frames < 2.0**40), ceil(frames))

    def visit_document(self, part: Column) -> tuple[Column, Column]:
        """A fixed number of tokens per page."""
        pages = part["pages"].cast("long")
        return lit("<|document|>"), when(pages > 0, pages * self.tokens_per_page)


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    section_turns: int = SECTION_TURNS,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts``, an array of ``PART``.

    The result has a row per conversation and ``section``, its turn numbers divided by
    ``section_turns``. Nearly every conversation is one section; an endless one is spread over many
    tasks and loses nothing. Beside ``n_turns`` and the ``formatted`` text, a row holds:

    * ``loss_spans``: ``start`` and exclusive ``end``, in code points, of each text part of the
      trained role;
    * ``attachments``: each placeholder's ``start``, ``type``, ``uri`` and ``tokens``, in order;
    * ``attachment_tokens``: the sum of those counts, null if one is unknown.

    Every row is a turn, repeated or not. Ties go by role and then content, and turns without a
    number come last, in a null section. A null role or array of parts is empty. Rows with a null
    ``conv_id`` are one conversation.
    """
    parts = coalesce("parts", array().cast(f"ARRAY<{PART_SCHEMA}>"))
    visited = turns.select(
        "conv_id",
        call_function("div", col("turn"), lit(section_turns)).alias("section"),
        "turn",
        sanitize_text("role").alias("role"),
        transform(parts, lambda part: visitor.visit(part)).alias("parts"),
    )
    section = Window.partitionBy("conv_id", "section")
    position = row_number().over(section.orderBy("turn", "role", "parts"))
    header = concat(lit(START), escape("role"), lit(SEPARATOR))
    segments = concat(
        array(_markup_segment(header)), "parts", array(_markup_segment(lit(END)))
    )
    flat = visited.withColumn("position", position).select(
        "conv_id",
        "section",
        "position",
        "role",
        posexplode(segments).alias("index", "segment"),
    )

    length = F.length("segment.content")
    placed = flat.withColumn(
        "end", F.sum(length).over(section.orderBy("position", "index"))
    )
    placed = placed.withColumn("start", col("end") - length)
    is_text = col("segment.is_text")
    loss_span = when(is_text & (col("role") == trained_role), struct("start", "end"))
    reference = struct("start", "segment.type", "segment.uri", "segment.tokens")
    sections = placed.groupBy("conv_id", "section").agg(
        F.max("position").cast("long").alias("n_turns"),
        array_join(_collect_ordered(col("segment.content")), "").alias("formatted"),
        _collect_ordered(loss_span).alias("loss_spans"),
        _collect_ordered(when(~is_text, reference)).alias("attachments"),
    )
    total = aggregate("attachments.tokens", lit(0).cast("long"), lambda a, b: a + b)
    return sections.withColumn("attachment_tokens", total)


def parse_turns(formatted: Column | str) -> Column:
    """The ``role`` and ``text`` of each turn in a formatted text, placeholders left in."""
    turns = F.filter(split(formatted, re.escape(END)), lambda turn: turn != "")

    def parse(turn: Column) -> Column:
        header, text = (substring_index(turn, SEPARATOR, side) for side in (1, -1))
        role = substr(header, lit(len(START) + 1))
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return transform(turns, parse)


def extract_trained_text(formatted: Column | str, loss_spans: Column | str) -> Column:
    """All text under the loss mask, unescaped, with nothing between the spans."""
    spans = col(loss_spans) if isinstance(loss_spans, str) else loss_spans
    covered = substrings(formatted, spans["start"], spans["end"])
    return array_join(transform(covered, unescape), "")


def _markup_segment(content: Column) -> Column:
    """A segment of the template itself, which is neither text nor attachment."""
    blanks = [lit(None).alias(name) for name in ("is_text", "type", "uri", "tokens")]
    return struct(content.alias("content"), *blanks)


def _collect_ordered(value: Column) -> Column:
    """An aggregate: the values that are not null, in the order of their segments."""
    keyed = when(value.isNotNull(), struct("position", "index", value.alias("value")))
    return sort_array(collect_list(keyed))["value"]
