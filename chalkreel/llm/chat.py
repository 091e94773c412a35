"""Format conversations as training text with a loss mask, using only native Spark expressions.

Consecutive turns with the same role are rendered as one block::

    <|turn|>user<|text|>Hello<|text|>Anyone there?<|end|>
    <|turn|>assistant<|text|>Yes.<|end|>

Roles and texts are escaped by doubling backslashes and inserting one after the first character of each control
string. This prevents a text from closing its turn or opening another, and lets ``parse_turns`` recover it exactly.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkreel.llm.rows import stored, text_or_empty
from chalkreel.operators.ranking import with_running_offset

TURN = "<|turn|>"
TEXT = "<|text|>"
END = "<|end|>\n"
# This template's marker prefix, plus markers from other common templates that a tokenizer may also recognize.
CONTROL_STRINGS = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
TURNS_PER_PART = 1024

_ESCAPE_PATTERN = "|".join(
    [
        r"\\",
        *(f"{re.escape(text[0])}(?={re.escape(text[1:])})" for text in CONTROL_STRINGS),
    ]
)
_BLOCKS_SCHEMA = "array<struct<role: string, texts: array<string>>>"
_LOSS_MASK_SCHEMA = "array<struct<start: int, end: int>>"
_BOUNDARY_COLUMNS = ("starts_open", "ends_open")


def escape_control_strings(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPE_PATTERN, r"$0\\")


def unescape_control_strings(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def find_long_conversations(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return the ids, as ``long_id``, of conversations with more than ``turns_per_part`` turns."""
    turn_counts = turns.groupBy(F.col("conv_id").alias("long_id")).count()
    return stored(turn_counts.filter(F.col("count") > turns_per_part).drop("count"))


def format_conversations(
    turns: DataFrame, loss_role: str = "assistant", turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Format conversations, returning ``conv_id``, ``part``, ``formatted`` and ``loss_mask``.

    ``turns`` has columns ``conv_id``, ``turn``, ``role`` and ``text``. The mask holds one code point span per
    ``loss_role`` text, excluding markers. To bound task memory, conversations are split into parts of
    ``turns_per_part`` rows, regardless of turn numbers. A block stays open if its role continues in the next part,
    so concatenating the parts in order gives the same text wherever they are split. Mask offsets are relative to the
    start of each part.

    Null roles and texts are treated as empty, and long ones are not truncated. Rows with the same turn number,
    including duplicates, are all kept and ordered by role and text; null turn numbers sort last. Rows with a null
    ``conv_id`` form one conversation. Other columns are ignored, and empty input returns no rows.
    """
    role = F.coalesce("role", F.lit("")).alias("role")
    turn = F.struct(
        F.isnull("turn").alias("unnumbered"),
        "turn",
        role,
        text_or_empty().alias("text"),
    )
    rows = turns.select("conv_id", turn.alias("turn"))
    long_ids = find_long_conversations(turns, turns_per_part)
    short_df, long_df = (
        rows.join(long_ids, F.expr("conv_id <=> long_id"), how)
        for how in ("left_anti", "left_semi")
    )
    parts = _gathered(short_df.withColumn("part", F.lit(0).cast("long"))).withColumns(
        dict.fromkeys(_BOUNDARY_COLUMNS, F.lit(False))
    )
    if not long_ids.isEmpty():
        parts = parts.unionByName(
            _split_into_parts(_rank_turns(long_df), turns_per_part)
        )
    segments = parts.select(
        "conv_id",
        "part",
        _format_segments(
            _merged(F.col("turns")), loss_role, *map(F.col, _BOUNDARY_COLUMNS)
        ).alias("pieces"),
    )
    return segments.select(
        "conv_id",
        "part",
        F.array_join("pieces.text", "").alias("formatted"),
        _build_loss_mask(F.col("pieces")).alias("loss_mask"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a complete formatted conversation into each turn's ``role`` and ``text``, splitting merged turns."""

    def parse_block(fields: Column) -> Column:
        texts = F.slice(fields, 2, F.size(fields))
        return F.transform(
            texts,
            lambda text: F.struct(
                unescape_control_strings(fields[0]).alias("role"),
                unescape_control_strings(text).alias("text"),
            ),
        )

    blocks = F.regexp_extract_all(
        formatted, F.lit(f"(?s){re.escape(TURN)}(.*?){re.escape(END)}")
    )
    return F.flatten(
        F.transform(
            F.transform(blocks, lambda block: F.split(block, re.escape(TEXT))),
            parse_block,
        )
    )


def extract_masked_text(formatted: Column, mask: Column) -> Column:
    """Return the text covered by a loss mask, unescaped and concatenated without separators."""
    texts = F.transform(
        mask,
        lambda span: unescape_control_strings(
            F.substring(formatted, span.start + 1, span.end - span.start)
        ),
    )
    return F.array_join(texts, "")


def _gathered(df: DataFrame) -> DataFrame:
    return df.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )


def _rank_turns(df: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` per conversation. A unique tiebreaker spreads even duplicates across partitions."""
    with_tiebreaker = stored(df.withColumn("copy", F.monotonically_increasing_id()))
    with_offsets = with_running_offset(
        with_tiebreaker, ["conv_id", "turn", "copy"], F.lit(1), "place"
    )
    start_offsets = stored(
        with_offsets.groupBy(F.col("conv_id").alias("long_id")).agg(
            F.min("place").alias("start")
        )
    )
    return with_offsets.join(start_offsets, F.expr("conv_id <=> long_id")).selectExpr(
        "conv_id", "turn", "place - start AS rank"
    )


def _split_into_parts(ranked: DataFrame, size: int) -> DataFrame:
    """Split into parts of ``size`` turns. ``_BOUNDARY_COLUMNS`` flag boundaries with the same role on both sides."""

    def select_boundary_roles(rank_expr: str) -> DataFrame:
        return ranked.filter(f"{rank_expr} % {size} = 0").selectExpr(
            "conv_id", f"{rank_expr} DIV {size} AS cut", "turn.role"
        )

    open_parts = (
        select_boundary_roles("rank")
        .intersect(select_boundary_roles("(rank + 1)"))
        .selectExpr(
            "conv_id AS open_id", "cut", "explode(array(cut - 1, cut)) AS open_part"
        )
    )
    boundaries = stored(
        open_parts.groupBy("open_id", "open_part").agg(
            F.min("cut").alias("first"), F.max("cut").alias("last")
        )
    )
    parts = _gathered(ranked.withColumn("part", F.expr(f"rank DIV {size}")))
    return parts.join(
        boundaries, F.expr("conv_id <=> open_id AND part = open_part"), "left"
    ).selectExpr(
        *parts.columns,
        "first <=> part AS starts_open",
        "last <=> part + 1 AS ends_open",
    )


def _merged(turns: Column) -> Column:
    """Merge consecutive turns with the same role into blocks. ``turns`` must be sorted."""

    def add_turn(blocks: Column, turn: Column) -> Column:
        last_block = F.try_element_at(blocks, F.lit(-1))
        extended_block = last_block.withField(
            "texts", F.array_append(last_block.texts, turn.text)
        )
        new_block = F.struct(turn.role.alias("role"), F.array(turn.text).alias("texts"))
        return F.when(
            last_block.role == turn.role,
            F.array_append(F.slice(blocks, 1, F.size(blocks) - 1), extended_block),
        ).otherwise(F.array_append(blocks, new_block))

    return F.aggregate(turns, F.array().cast(_BLOCKS_SCHEMA), add_turn)


def _format_segments(
    blocks: Column, loss_role: str, starts_open: Column, ends_open: Column
) -> Column:
    """Render blocks as ``text`` segments, flagged ``learned`` if in the loss mask. Open boundaries get no marker."""

    def make_segment(text: Column, in_loss_mask: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), F.lit(in_loss_mask).alias("learned"))

    def format_block(block: Column, index: Column) -> Column:
        text_segments = F.transform(
            block.texts,
            lambda text: F.array(
                make_segment(F.lit(TEXT)),
                make_segment(escape_control_strings(text), block.role == loss_role),
            ),
        )
        header = F.concat(F.lit(TURN), escape_control_strings(block.role))
        prefix = (
            F.when(index > 0, F.concat(F.lit(END), header))
            .when(starts_open, "")
            .otherwise(header)
        )
        return F.concat(F.array(make_segment(prefix)), F.flatten(text_segments))

    return F.concat(
        F.flatten(F.transform(blocks, format_block)),
        F.array(make_segment(F.when(ends_open, "").otherwise(END))),
    )


def _build_loss_mask(segments: Column) -> Column:
    def add_segment(acc: Column, segment: Column) -> Column:
        end = acc.offset + F.length(segment.text)
        updated_spans = F.array_append(
            acc.spans, F.struct(acc.offset.alias("start"), end.alias("end"))
        )
        return F.struct(
            end.alias("offset"),
            F.when(segment.learned, updated_spans).otherwise(acc.spans).alias("spans"),
        )

    initial_state = F.struct(
        F.lit(0).alias("offset"), F.array().cast(_LOSS_MASK_SCHEMA).alias("spans")
    )
    return F.aggregate(segments, initial_state, add_segment, lambda acc: acc.spans)
