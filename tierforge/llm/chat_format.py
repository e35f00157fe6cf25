"""Render conversations of typed content parts as training text with a loss mask.

Each turn is rendered as ``<|turn|>ROLE<|content|>CONTENT<|end|>`` followed by a newline. The
content is the turn's parts in order, separated by newlines. Text is inlined; images, audio and
documents become placeholders, with their URIs and expanded token counts recorded separately.

Texts and roles are escaped to prevent control token injection. Anything that resembles a control
token gets a backslash after its first character (in addition to any already there), which
``unescape`` removes. Only built-in Spark expressions are used.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    floor,
    greatest,
    length,
    lit,
    posexplode,
    regexp_replace,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    split,
    split_part,
    struct,
    substring,
    transform,
    when,
)

from tierforge.llm.corpus import store
from tierforge.llm.expressions import running_total, integer_divide, word_count
from tierforge.operators.joins import broadcast_if_small, join_null_safe

# Schema of a content part. Each part type uses a subset of the fields.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}

_TURN = "<|turn|>"
_CONTENT = "<|content|>"
_END = "<|end|>\n"
_MARKERS_PER_TURN = 3

_SEGMENT_KEY = ("conv_id", "segment")
_TURN_ORDER = ("turn", "role", "parts")

# Matches the first character of a control token: our own markers, <s>, </s>, [INST] and [/INST].
_CONTROL_TOKEN_PATTERN = r"(<(?=\\*+(?:\||/?s>))|\[(?=\\*+/?INST\]))"


def escape(text: Column) -> Column:
    return regexp_replace(text, _CONTROL_TOKEN_PATTERN, r"$1\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, _CONTROL_TOKEN_PATTERN + r"\\", "$1")


def content_part(kind: str | Column, **fields: Column) -> Column:
    """Build a content part struct of type ``kind``. Unspecified fields are null."""
    values = {"type": lit(kind), **fields}
    return struct(
        *(
            lit(values.get(name)).cast(dtype).alias(name)
            for name, dtype in PART_FIELDS.items()
        )
    )


class PartVisitor(ABC):
    """Maps a content part to a value by dispatching on its type.

    A null part or type is treated as text. Unknown types are treated as documents, the most
    general attachment type, so that no part is silently dropped.
    """

    def visit(self, part: Column) -> Column:
        kind = coalesce(part["type"], lit("text"))
        return (
            when(kind == "text", self.text(part))
            .when(kind == "image", self.image(part))
            .when(kind == "audio", self.audio(part))
            .otherwise(self.document(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column: ...

    @abstractmethod
    def image(self, part: Column) -> Column: ...

    @abstractmethod
    def audio(self, part: Column) -> Column: ...

    @abstractmethod
    def document(self, part: Column) -> Column: ...


class _PartRenderer(PartVisitor):
    """Renders a part as escaped text or an attachment placeholder."""

    def text(self, part: Column) -> Column:
        return escape(coalesce(part["text"], lit("")))

    def image(self, part: Column) -> Column:
        return lit("<|image|>")

    def audio(self, part: Column) -> Column:
        return lit("<|audio|>")

    def document(self, part: Column) -> Column:
        return lit("<|document|>")


@dataclass(frozen=True)
class TokenCost(PartVisitor):
    """Counts the tokens a part expands to. A missing size defaults to one tile, second or page."""

    count_text: Callable[[Column], Column] = word_count
    tile_pixels: int = 512
    per_tile: int = 256
    per_second: int = 25
    per_page: int = 600

    def text(self, part: Column) -> Column:
        return self.count_text(coalesce(part["text"], lit("")))

    def image(self, part: Column) -> Column:
        tiles_x, tiles_y = (
            _ceil_at_least_one(part[dim] / self.tile_pixels)
            for dim in ("width", "height")
        )
        return tiles_x * tiles_y * self.per_tile

    def audio(self, part: Column) -> Column:
        return _ceil_at_least_one(part["seconds"]) * self.per_second

    def document(self, part: Column) -> Column:
        return _ceil_at_least_one(part["pages"]) * self.per_page


def text_turns(conversations: DataFrame) -> DataFrame:
    """Convert each turn's plain ``text`` column to a ``parts`` array with a single text part."""
    parts = array(content_part("text", text=col("text")))
    return conversations.select("conv_id", "turn", "role", parts.alias("parts"))


def format_conversations(
    turns: DataFrame,
    cost: PartVisitor = TokenCost(),
    trained_role: str = "assistant",
    turns_per_segment: int = 256,
) -> DataFrame:
    """Render conversation turns as training text with loss spans and attachment metadata.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``parts`` (an array of ``PART_FIELDS``).

    Returns one row per ``conv_id``, ``segment`` and ``section``; concatenating the rows in that
    order gives the full text. A segment is a range of ``turns_per_segment`` turn numbers. It is
    split into multiple sections only if duplicate or null turn numbers push it over that limit.
    This caps the turns per row and distributes very long conversations across tasks.

    The other columns are ``n_turns``, ``formatted``, ``n_tokens`` (including markers and expanded
    attachments), ``loss_spans`` (the text parts of ``trained_role``) and ``attachments`` (``type``,
    ``uri`` and ``n_tokens`` of each placeholder). Both arrays are sorted by position, with
    ``start`` and ``end`` as code point offsets into ``formatted``.

    A null role, text or parts array is treated as empty, and long texts are not truncated. Null
    turn numbers sort last. Rows with duplicate turn numbers are all kept, ordered by role and then
    unescaped content. Rows with a null ``conv_id`` form one conversation. Empty input produces no
    rows, and extra columns are ignored.
    """
    if turns_per_segment < 1:
        raise ValueError("A segment needs at least one turn")

    def normalize_part(part: Column) -> Column:
        fields = {name: part[name] for name in PART_FIELDS if name != "type"}
        return content_part(coalesce(part["type"], lit("text")), **fields)

    default_parts = array(content_part("text"))
    parts = when(size("parts") > 0, transform("parts", normalize_part)).otherwise(
        default_parts
    )
    normalized_df = turns.select(
        "conv_id",
        floor(col("turn") / turns_per_segment).alias("segment"),
        "turn",
        coalesce(col("role"), lit("")).alias("role"),
        parts.alias("parts"),
    )

    section_window = Window.partitionBy(*_SEGMENT_KEY, "section")
    ranked_df = _with_sections(normalized_df, turns_per_segment).withColumn(
        "rank", row_number().over(section_window.orderBy(*_TURN_ORDER))
    )
    is_first_part = col("pos") == 0
    is_last_part = col("pos") == col("n_parts") - 1
    header = concat(lit(_TURN), escape(col("role")), lit(_CONTENT))
    suffix = when(is_last_part, _END).otherwise("\n")
    rendered_part = concat(when(is_first_part, header).otherwise(""), "piece", suffix)
    cumulative_length = running_total(
        length("written"), section_window.orderBy("rank", "pos")
    )
    parts_df = (
        ranked_df.withColumn("n_parts", size("parts"))
        .select(
            *_SEGMENT_KEY, "section", "role", "rank", "n_parts", posexplode("parts")
        )
        .select("*", "col.type", "col.uri")
        .withColumn("piece", _PartRenderer().visit(col("col")))
        .withColumn("n_tokens", cost.visit(col("col")).cast("long"))
        .withColumn("written", rendered_part)
        .withColumn("end", cumulative_length - length(suffix))
        .withColumn("start", col("end") - length("piece"))
    )

    def collect_sorted_spans(condition: Column, *fields: str) -> Column:
        return sort_array(
            collect_list(when(condition, struct("start", "end", *fields)))
        )

    is_text = col("type") == "text"
    return parts_df.groupBy(*_SEGMENT_KEY, "section").agg(
        count_if(is_first_part).alias("n_turns"),
        array_join(collect_sorted_spans(lit(True), "written")["written"], "").alias(
            "formatted"
        ),
        (F.sum("n_tokens") + _MARKERS_PER_TURN * count_if(is_first_part)).alias(
            "n_tokens"
        ),
        collect_sorted_spans(is_text & (col("role") == trained_role)).alias(
            "loss_spans"
        ),
        collect_sorted_spans(~is_text, "type", "uri", "n_tokens").alias("attachments"),
    )


def read_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of turns with unescaped ``role`` and ``text``."""

    def extract_field(turn: Column, position: int) -> Column:
        body = substring(turn, len(_TURN) + 1, length(turn))
        return unescape(split_part(body, lit(_CONTENT), lit(position)))

    turns = F.filter(split(formatted, rf"\Q{_END}\E"), lambda turn: turn != "")
    return transform(
        turns,
        lambda turn: struct(
            extract_field(turn, 1).alias("role"), extract_field(turn, 2).alias("text")
        ),
    )


def read_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract the unescaped text of each loss span, in order."""
    return transform(
        loss_spans,
        lambda span: unescape(
            substring(formatted, span["start"] + 1, span["end"] - span["start"])
        ),
    )


def _with_sections(df: DataFrame, max_turns: int) -> DataFrame:
    """Add ``section``: the turn's zero-based rank in its segment, integer-divided by ``max_turns``.

    This is 0 unless the segment exceeds ``max_turns``, so only oversized segments are ranked.
    """
    oversized_df = (
        df.groupBy(*_SEGMENT_KEY).count().where(col("count") > max_turns).drop("count")
    )
    oversized_df = broadcast_if_small(store(oversized_df, "crowded-segments"))
    first_section = lit(0).cast("long")
    if oversized_df.isEmpty():
        return df.withColumn("section", first_section)
    within_limit_df = join_null_safe(
        df, oversized_df, _SEGMENT_KEY, "left_anti"
    ).withColumn("section", first_section)
    ranked_df = _with_turn_ranks(
        join_null_safe(df, oversized_df, _SEGMENT_KEY, "left_semi")
    )
    section = integer_divide(col("place"), max_turns)
    return within_limit_df.unionByName(
        ranked_df.select(*df.columns, section.alias("section"))
    )


def _with_turn_ranks(df: DataFrame) -> DataFrame:
    """Add ``place``, the turn's zero-based rank within its segment.

    To avoid shuffling a whole segment into one partition, rows are range-partitioned, ranked
    locally, and offset by the segment's row count in preceding partitions. Ties may be ranked in
    any order, so the source partition ID is used as a salt to spread duplicates across partitions.
    """
    partition_id = spark_partition_id()
    repartitioned_df = df.withColumn("lane", partition_id).repartitionByRange(
        *_SEGMENT_KEY, *_TURN_ORDER, "lane"
    )
    materialized_df = store(
        repartitioned_df.withColumn("lane", partition_id), "crowded-turns"
    )
    keys = [*_SEGMENT_KEY, "lane"]
    offset = running_total(
        "count", Window.partitionBy(*_SEGMENT_KEY).orderBy("lane")
    ) - col("count")
    offsets_df = store(
        materialized_df.groupBy(keys).count().select(*keys, offset.alias("earlier")),
        "lanes",
    )
    local_rank = row_number().over(Window.partitionBy(keys).orderBy(*_TURN_ORDER)) - 1
    joined_df = join_null_safe(
        materialized_df, broadcast_if_small(offsets_df), keys, "inner"
    )
    return joined_df.withColumn("place", col("earlier") + local_rank)


def _ceil_at_least_one(value: Column) -> Column:
    return greatest(ceil(value), lit(1))
