"""ChatML formatting for conversations whose messages are lists of typed content parts.

Each turn is rendered as ``<|im_start|>role\\n...<|im_end|>\\n``, with its parts in order. Text parts are
inlined, and image, audio and document parts become placeholders such as ``<|image|>``.

Every special token starts with ``<|``. In text and roles, a backslash is inserted after any ``<`` that
is followed by ``|``, a backslash or the end of the part. This prevents special token injection, even
across part boundaries, and lets ``parse_turns`` restore the content exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from tallyhouse.llm.columns import let, or_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
LINE_BREAK = "<|br|>"
PART_TYPE = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"


@dataclass(frozen=True)
class PartVisitor:
    """Renders a content part as a ``piece`` struct. Subclasses support new types by adding ``visit_<type>`` methods.

    The fields control how many tokens a placeholder expands to. Media of unknown size counts as one
    patch, second or page. Token counts for text are estimated from byte length.
    """

    bytes_per_token: int = 4
    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type. Null types default to text, and unknown types become ``<|attachment|>``."""
        part_type = coalesce(part["type"], lit("text"))
        method_names = [name for name in dir(self) if name.startswith("visit_")]
        branches = [
            when(part_type == name.removeprefix("visit_"), getattr(self, name)(part))
            for name in method_names
        ]
        return coalesce(*branches, placeholder("attachment", part, lit(1)))

    def visit_text(self, part: Column) -> Column:
        text = or_empty(part["text"])
        return piece(
            "text", escape(text), ceil(octet_length(text) / self.bytes_per_token)
        )

    def visit_image(self, part: Column) -> Column:
        patch_cols, patch_rows = (
            ceil(_positive_or_one(part[dim]) / self.patch_pixels)
            for dim in ("width", "height")
        )
        return placeholder("image", part, patch_cols * patch_rows)

    def visit_audio(self, part: Column) -> Column:
        return placeholder(
            "audio",
            part,
            ceil(_positive_or_one(part["seconds"]) * self.tokens_per_second),
        )

    def visit_document(self, part: Column) -> Column:
        return placeholder(
            "document", part, _positive_or_one(part["pages"]) * self.tokens_per_page
        )


def format_conversations(
    messages: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    turns_per_record: int | None = None,
) -> DataFrame:
    """Format messages with columns ``conv_id``, ``turn``, ``role`` and ``parts`` (an array of ``PART_TYPE``).

    Returns one row per conversation and ``record``, with the formatted ``text``, ``loss_spans`` covering
    the text parts of ``trained_role``, ``attachments`` in placeholder order, and ``n_tokens`` after
    placeholder expansion. Spans and attachments use zero-based UTF-8 byte offsets.

    Each record is built as a single value in one task. By default it holds the whole conversation; if
    that may be too large, set ``turns_per_record`` to split it by turn number before the shuffle.

    Every row becomes a turn, including duplicates. Ties are broken by role and then by content, and
    null turns sort last. Null roles, texts and part lists are treated as empty, and rows with a null id
    form one conversation. Other columns are ignored, and empty input produces no records.
    """
    record_index = (
        floor(col("turn") / turns_per_record)
        if turns_per_record
        else lit(0).cast("long")
    )
    turns = messages.select(
        "conv_id", record_index.alias("record"), "turn", "role", "parts"
    )
    record_window = Window.partitionBy("conv_id", "record")
    turn_window = record_window.orderBy(*map(asc_nulls_last, ("turn", "role", "parts")))
    turns = turns.withColumn("position", row_number().over(turn_window))

    role = replace(escape(or_empty("role")), lit("\n"), lit(LINE_BREAK))
    pieces = concat(
        array(piece("marker", concat(lit(TURN_START), role, lit("\n")), lit(3))),
        transform(coalesce("parts", array()), lambda part: visitor.visit(part)),
        array(piece("marker", lit(TURN_END), lit(2))),
    )
    pieces = (
        turns.select("*", posexplode(pieces).alias("place", "piece"))
        .drop("parts")
        .select("*", "piece.*")
    )
    cumulative_window = record_window.orderBy("position", "place").rowsBetween(
        Window.unboundedPreceding, 0
    )
    pieces = pieces.drop("piece").withColumn(
        "end", F.sum(octet_length("text")).over(cumulative_window)
    )
    pieces = pieces.withColumn("start", col("end") - octet_length("text"))

    def collect_sorted(condition: Column, *fields: str) -> Column:
        return sort_array(collect_list(when(condition, struct("start", *fields))))

    is_loss_span = (
        (col("role") == trained_role) & (col("type") == "text") & (col("text") != "")
    )
    return pieces.groupBy("conv_id", "record").agg(
        array_join(collect_sorted(lit(True), "text")["text"], "").alias("text"),
        collect_sorted(is_loss_span, "end").alias("loss_spans"),
        collect_sorted(
            ~col("type").isin("text", "marker"), "turn", "type", "uri", "n_tokens"
        ).alias("attachments"),
        F.sum("n_tokens").alias("n_tokens"),
    )


def text_parts(text: Column) -> Column:
    """Wrap a plain-text message in an array containing a single text part."""
    return array(struct(lit("text"), or_empty(text), *[lit(None)] * 5).cast(PART_TYPE))


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted record into the ``role`` and unescaped ``text`` of each turn."""

    def parse_turn(body: Column) -> Column:
        role, text = (split(body, "\n", 2)[i] for i in (0, 1))
        role = replace(
            substr(role, lit(len(TURN_START) + 1)), lit(LINE_BREAK), lit("\n")
        )
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return transform(array_remove(split(formatted, rf"\Q{TURN_END}\E"), ""), parse_turn)


def extract_loss_text(formatted: Column, spans: Column) -> Column:
    """Extract, unescape and concatenate the text covered by a formatted record's loss spans."""

    def concat_spans(data: Column) -> Column:
        def extract_span(span: Column) -> Column:
            start = span["start"].cast("int")
            end = span["end"].cast("int")
            return unescape(substring(data, start + 1, end - start).cast("string"))

        return array_join(transform(spans, extract_span), "")

    return let(formatted.cast("binary"), concat_spans)


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(?=[|\\]|\z)", r"<\\")


def unescape(text: Column) -> Column:
    return replace(text, lit("<\\"), lit("<"))


def piece(
    piece_type: str, text: Column, n_tokens: Column, uri: Column | None = None
) -> Column:
    """Build a struct holding a segment of formatted text and its token count."""
    fields = struct(lit(piece_type), text, n_tokens, lit(None) if uri is None else uri)
    return fields.cast(
        "struct<type: string, text: string, n_tokens: long, uri: string>"
    )


def placeholder(part_type: str, part: Column, n_tokens: Column) -> Column:
    return piece(part_type, lit(f"<|{part_type}|>"), n_tokens, part["uri"])


def _positive_or_one(value: Column) -> Column:
    return when((value > 0) & (value < float("inf")), value.cast("double")).otherwise(
        1.0
    )
