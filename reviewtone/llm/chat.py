"""Formatting conversations of typed content parts for training, with built-in functions only.

A turn is written as ``<turn role="user">content</turn>`` and a line break. In its content, text is
escaped as in XML and every other part becomes a placeholder such as ``<image/>``. No text or role
can thus pass for a control string, and the original can always be read back.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    length,
    lit,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    replace,
    row_number,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from reviewtone.llm.batches import sanitize_text

# The fields of a content part. Those that its type has no use for are null.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}

_OPEN_TURN = '<turn role="'
_END_ROLE = '">'
_CLOSE_TURN = "</turn>\n"
_TURN_PATTERN = f'{_OPEN_TURN}([^"]*){_END_ROLE}((?s:.*?)){_CLOSE_TURN}'

# Applied in this order, and undone in the opposite one.
_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), ('"', "&quot;"))

_TOKEN_PATTERN = r"[\p{L}\p{N}]+|\S"


def content_part(kind: str, **fields: Column) -> Column:
    """A part of the type ``text``, ``image``, ``audio`` or ``document``, with the given fields."""
    values = dict.fromkeys(PART_FIELDS, lit(None)) | {"type": lit(kind)} | fields
    return struct(
        *(value.cast(PART_FIELDS[name]).alias(name) for name, value in values.items())
    )


def to_text_messages(rows: DataFrame) -> DataFrame:
    """Rows of ``conv_id``, ``turn``, ``role`` and ``text`` as messages of one text part each."""
    parts = array(content_part("text", text=col("text")))
    return rows.select("conv_id", "turn", "role", parts.alias("parts"))


@dataclass(frozen=True)
class PartVisitor:
    """Flattens a part into its ``rendered`` string and the ``n_tokens`` that it expands to.

    Override a ``visit_`` method to suit another model. A missing or invalid size counts as one
    patch, one second or one page. A part without a type is text; one of an unknown type keeps its
    place and its reference as ``<attachment/>``.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type."""
        return (
            when(_is_text(part), self.visit_text(part))
            .when(part["type"] == "image", self.visit_image(part))
            .when(part["type"] == "audio", self.visit_audio(part))
            .when(part["type"] == "document", self.visit_document(part))
            .otherwise(flattened_part(lit("<attachment/>"), lit(1)))
        )

    def visit_text(self, part: Column) -> Column:
        """Escaped text, estimated at a token for each word and each sign."""
        text = sanitize_text(part["text"])
        return flattened_part(escape(text), regexp_count(text, lit(_TOKEN_PATTERN)))

    def visit_image(self, part: Column) -> Column:
        """A token for each patch."""
        across, down = (
            ceil(_size_or_default(part[s]) / self.patch_pixels)
            for s in ("width", "height")
        )
        return flattened_part(lit("<image/>"), across * down)

    def visit_audio(self, part: Column) -> Column:
        """Tokens at a fixed rate."""
        return flattened_part(
            lit("<audio/>"),
            ceil(_size_or_default(part["seconds"]) * self.tokens_per_second),
        )

    def visit_document(self, part: Column) -> Column:
        """A fixed number of tokens for each page."""
        return flattened_part(
            lit("<document/>"), _size_or_default(part["pages"]) * self.tokens_per_page
        )


@dataclass(frozen=True)
class ChatFormatter:
    """A conversation becomes one row for every ``turns_per_segment`` turn numbers.

    Nearly all are thus one row, while an endless one is spread over many tasks; its segments
    concatenate to the whole. The loss mask covers the text parts of ``trained_role``.
    """

    visitor: PartVisitor = PartVisitor()
    trained_role: str = "assistant"
    turns_per_segment: int = 1024

    def segment(self) -> Column:
        """The segment of a message's ``turn``. The first is 0, and that of a null turn null."""
        return call_function(
            "div", col("turn").cast("bigint"), lit(self.turns_per_segment)
        )

    def format(self, messages: DataFrame) -> DataFrame:
        """Format messages with the columns ``conv_id``, ``turn``, ``role`` and ``parts``.

        Returns ``conv_id``, ``segment``, ``formatted``, ``loss_spans``, ``attachments`` and the
        ``n_tokens`` of all parts. Spans and attachments are in text order, and their ``start``
        counts code points from 0.

        Messages follow ``turn``, with null last, and ties go by role and then by content. Repeated
        messages all stay. A null role, text or list of parts is empty, and the messages without a
        ``conv_id`` form one conversation. Other columns are ignored.
        """
        in_segment = Window.partitionBy("conv_id", "segment")
        numbered = messages.select(
            "conv_id",
            self.segment().alias("segment"),
            "turn",
            sanitize_text("role").alias("role"),
            "parts",
        ).withColumn(
            "message", row_number().over(in_segment.orderBy("turn", "role", "parts"))
        )
        parts = numbered.select(
            *("conv_id", "segment", "message", "role"),
            size("parts").alias("n_parts"),
            posexplode_outer("parts").alias("place", "part"),
        )

        part = col("part")
        place = col("place")
        rendered = col("flat.rendered")
        opening = concat(lit(_OPEN_TURN), escape(col("role")), lit(_END_ROLE))
        before = when(place > 0, "").otherwise(opening)
        after = when(place < col("n_parts") - 1, "").otherwise(_CLOSE_TURN)
        so_far = in_segment.orderBy("message", "place").rowsBetween(
            Window.unboundedPreceding, 0
        )
        start = F.sum(length("piece")).over(so_far) - length(after) - length(rendered)
        pieces = (
            parts.withColumn("flat", self.visitor.visit(part))
            .withColumn("piece", concat(before, rendered, after))
            .withColumn("start", start)
        )

        is_trained = _is_text(part) & (col("role") == self.trained_role)
        span = struct("start", length(rendered).cast("bigint").alias("length"))
        attachment = struct("start", "part.type", "part.uri", "flat.n_tokens")
        return pieces.groupBy("conv_id", "segment").agg(
            array_join(_collect_ordered(col("piece")), "").alias("formatted"),
            _collect_ordered(when(is_trained, span)).alias("loss_spans"),
            _collect_ordered(when(~_is_text(part), attachment)).alias("attachments"),
            F.sum("flat.n_tokens").alias("n_tokens"),
        )


def parse_turns(formatted: Column | str = "formatted") -> Column:
    """The ``role`` and ``text`` of each turn of a formatted conversation; placeholders stay."""
    roles, contents = (
        regexp_extract_all(formatted, lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    return zip_with(
        roles,
        contents,
        lambda role, text: struct(
            unescape(role).alias("role"), unescape(text).alias("text")
        ),
    )


def extract_loss_mask_text(
    formatted: str = "formatted", spans: str = "loss_spans"
) -> Column:
    """All text under the loss mask, unescaped."""
    texts = transform(
        spans, lambda at: substring(formatted, at["start"] + 1, at["length"])
    )
    return unescape(array_join(texts, ""))


def flattened_part(rendered: Column, n_tokens: Column) -> Column:
    """What a ``visit_`` method returns."""
    return struct(rendered.alias("rendered"), n_tokens.cast("bigint").alias("n_tokens"))


def escape(text: Column) -> Column:
    """The text without any character that starts a control string or ends a role."""
    for plain, escaped in _ESCAPES:
        text = replace(text, lit(plain), lit(escaped))
    return text


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    for plain, escaped in reversed(_ESCAPES):
        text = replace(text, lit(escaped), lit(plain))
    return text


def _is_text(part: Column) -> Column:
    return coalesce(part["type"], lit("text")) == "text"


def _size_or_default(value: Column) -> Column:
    return when((value > 0) & (value < 2**31), value.cast("double")).otherwise(1.0)


def _collect_ordered(value: Column) -> Column:
    """The values that are not null, by message and part."""
    entry = when(value.isNotNull(), struct("message", "place", value.alias("value")))
    return sort_array(collect_list(entry))["value"]
