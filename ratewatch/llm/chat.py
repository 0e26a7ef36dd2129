"""Format conversations for training, with turn order validation and loss masking.

A declarative template defines the delimiters and a finite-state machine whose states are the roles.
The state machine validates each turn and emits its text segments, each with a loss mask flag.
Only built-in DataFrame functions are used.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    format_string,
    isnull,
    lag,
    lead,
    lit,
    posexplode,
    replace,
    row_number,
    sort_array,
    spark_partition_id,
    split,
    split_part,
    struct,
    substr,
    transform,
    when,
)

from ratewatch.llm.frames import null_to_empty, stored
from ratewatch.operators.grouping import broadcast_if_small, join_null_safe
from ratewatch.workspace import materialize

# Control strings in text are escaped as their index wrapped in these brackets. Index 0 is reserved
# for the opening bracket itself.
_OPEN, _CLOSE = "⟦", "⟧"


def _default_role_transitions() -> dict[str, tuple[str, ...]]:
    return {
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("tool", "assistant"),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters, role transitions and loss mask settings for a chat format.

    Each turn is rendered as ``turn_start``, role, ``role_end``, text and ``turn_end``.
    ``reserved`` lists additional strings that a tokenizer would treat as control tokens. Loss is
    computed on the text of ``trained_roles``, plus their end delimiters if ``trains_turn_end``
    is set.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    first_roles: tuple[str, ...] = ("system", "user")
    transitions: Mapping[str, tuple[str, ...]] = field(
        default_factory=_default_role_transitions
    )
    last_roles: tuple[str, ...] = ("assistant",)
    trained_roles: tuple[str, ...] = ("assistant",)
    trains_turn_end: bool = False

    def __post_init__(self):
        for control in self.control_strings:
            if (
                not control
                or control.isdigit()
                or _OPEN in control
                or _CLOSE in control
            ):
                raise ValueError(
                    f"{control!r} cannot be a control string: it has no escape."
                )
        markers = self.control_strings[:3]
        suffixes = [
            marker[start:] for marker in markers for start in range(1, len(marker))
        ]
        has_nested = sum(
            inner in outer for inner in markers for outer in markers
        ) > len(markers)
        if has_nested or any(marker.startswith(tuple(suffixes)) for marker in markers):
            raise ValueError(
                "Markers that overlap could not be told apart when read back."
            )

    @property
    def control_strings(self) -> tuple[str, ...]:
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        for index, control in enumerate((_OPEN, *self.control_strings)):
            text = replace(text, lit(control), lit(f"{_OPEN}{index}{_CLOSE}"))
        return text

    def unescape(self, text: Column) -> Column:
        for index, control in reversed(list(enumerate((_OPEN, *self.control_strings)))):
            text = replace(text, lit(f"{_OPEN}{index}{_CLOSE}"), lit(control))
        return text


def chat_segments(
    turns: DataFrame, template: ChatTemplate, turns_per_part: int | None = 4096
) -> DataFrame:
    """Expand each turn (``conv_id``, ``turn``, ``role``, ``text``) into three segment rows.

    Returns ``conv_id``, a zero-based ``segment_no``, ``role``, the escaped ``text``, ``loss`` and
    ``problem`` (the turn's validation error, if any). Invalid role transitions and invalid final
    roles are flagged, but no rows are dropped. After an invalid transition, validation resumes
    from the unexpected role.

    Turns are sorted by turn number (nulls last), role and text, and duplicates are kept. Null roles
    and texts become empty strings, and null IDs form one conversation. Text is never truncated,
    extra columns are ignored, and empty input returns no rows. Long conversations are split across
    tasks in chunks of ``turns_per_part`` turn numbers; pass None to disable chunking.
    """
    turns = _with_sort_key(turns)
    if not turns_per_part:
        return _build_segments(_walk(turns, "conv_id"), template, "conv_id")
    chunk_id = call_function("div", col("order.turn").cast("long"), lit(turns_per_part))
    return _build_segments(
        _sequence_turns_partitioned(turns, chunk_id), template, "conv_id"
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate, split_above: int = 4096
) -> DataFrame:
    """Build one training example per conversation from its :func:`chat_segments`.

    Returns ``conv_id``, the formatted ``text``, ``segments`` with loss flags, ``is_valid`` and the
    first ``problem``. Conversations with more than ``split_above`` turns are sorted, validated,
    escaped and aggregated in chunks across tasks; all other texts are shuffled once.
    Prefer :func:`chat_segments` for conversations too large to fit in one row.
    """
    turns = _with_sort_key(turns)
    turn_counts = turns.groupBy("conv_id").count()
    long_conv_ids = stored(
        turn_counts.filter(col("count") > split_above).select("conv_id")
    )
    if long_conv_ids.isEmpty():
        conversations = _collect_segments(_walk(turns, "conv_id"), template, "conv_id")
    else:
        short_df, long_df = (
            join_null_safe(turns, broadcast_if_small(long_conv_ids), ["conv_id"], how)
            for how in ("left_anti", "left_semi")
        )
        conversations = _collect_segments(
            _walk(short_df, "conv_id"), template, "conv_id"
        )
        conversations = conversations.unionByName(
            _collect_segments_partitioned(long_df, template)
        )
    return conversations.select(
        "conv_id",
        array_join("segments.text", "").alias("text"),
        transform("segments", lambda segment: segment.dropFields("segment_no")).alias(
            "segments"
        ),
        col("problem").isNull().alias("is_valid"),
        "problem.problem",
    )


def parse_turns(formatted: Column, template: ChatTemplate) -> Column:
    """Parse a formatted conversation into an array of the original ``role`` and ``text`` pairs."""

    def parse_turn(turn_text: Column) -> Column:
        header, text = (
            split_part(turn_text, lit(template.role_end), lit(n)) for n in (1, 2)
        )
        role = substr(header, lit(len(template.turn_start) + 1))
        role = template.unescape(role)
        text = template.unescape(text)
        return struct(role.alias("role"), text.alias("text"))

    return transform(
        array_remove(split(formatted, re.escape(template.turn_end)), ""), parse_turn
    )


def extract_loss_text(segments: Column, template: ChatTemplate) -> Column:
    """Concatenate the segments included in the loss, in order, and unescape the result."""
    loss_segments = F.filter(segments, lambda segment: segment["loss"])
    return template.unescape(array_join(loss_segments["text"], ""))


def _with_sort_key(turns: DataFrame) -> DataFrame:
    sort_key = struct(isnull("turn"), "turn", null_to_empty("role").alias("role"))
    return turns.select(
        "conv_id", sort_key.alias("order"), null_to_empty("text").alias("text")
    )


def _build_segments(
    sequenced_turns: DataFrame, template: ChatTemplate, group: str
) -> DataFrame:
    """Validate sequenced turns and explode them into segments, keeping the ``group`` column."""
    role = col("role")
    prev_role = col("previous_role")
    is_allowed = when(prev_role.isNull(), role.isin(*template.first_roles))
    for from_role, to_roles in template.transitions.items():
        is_allowed = is_allowed.when(prev_role == from_role, role.isin(*to_roles))
    is_out_of_order = ~is_allowed.otherwise(False)
    is_invalid_last_role = col("is_last") & ~role.isin(*template.last_roles)
    validation_error = (
        when(
            is_out_of_order & prev_role.isNull(),
            format_string("starts with '%s'", role),
        )
        .when(is_out_of_order, format_string("'%s' follows '%s'", role, prev_role))
        .when(is_invalid_last_role, format_string("ends with '%s'", role))
    )

    is_trained_role = role.isin(*template.trained_roles)
    header = concat(
        lit(template.turn_start), template.escape(role), lit(template.role_end)
    )
    segment_specs = [
        (header, lit(False)),
        (template.escape(col("text")), is_trained_role),
        (lit(template.turn_end), is_trained_role & lit(template.trains_turn_end)),
    ]
    segments = array(
        [struct(text.alias("text"), loss.alias("loss")) for text, loss in segment_specs]
    )
    exploded = sequenced_turns.select(
        "*", posexplode(segments).alias("place", "segment")
    )
    return exploded.select(
        group,
        (col("turn_no") * len(segment_specs) + col("place")).alias("segment_no"),
        "role",
        "segment.*",
        validation_error.alias("problem"),
    )


def _collect_segments(
    sequenced_turns: DataFrame, template: ChatTemplate, group: str
) -> DataFrame:
    """Aggregate each group's sorted ``segments`` and first ``problem`` with its segment number."""
    sorted_segments = sort_array(collect_list(struct("segment_no", "text", "loss")))
    indexed_error = when(col("problem").isNotNull(), struct("segment_no", "problem"))
    grouped = _build_segments(sequenced_turns, template, group).groupBy(group)
    return grouped.agg(
        sorted_segments.alias("segments"), F.min(indexed_error).alias("problem")
    )


def _collect_segments_partitioned(
    turns: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Aggregate segments per range partition so the final aggregation only concatenates them.

    Partitions stay balanced even with duplicate or null turn numbers. They are checkpointed because
    the range boundaries are sampled and must not change between reads.
    """
    num_partitions = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = turns.repartitionByRange(num_partitions, "conv_id", "order", "text")
    partitioned = materialize(partitioned.withColumn("slice_no", spark_partition_id()))
    chunks = _collect_segments(
        _sequence_turns_partitioned(partitioned, col("slice_no")), template, "part"
    )
    sorted_chunks = sort_array(collect_list(struct("part.no", "segments")))
    return chunks.groupBy(col("part.conv_id").alias("conv_id")).agg(
        flatten(sorted_chunks["segments"]).alias("segments"),
        F.min("problem").alias("problem"),
    )


def _walk(turns: DataFrame, group: str) -> DataFrame:
    """Add each turn's ``role``, ``turn_no``, ``previous_role`` and ``is_last`` within its group."""
    turn_window = Window.partitionBy(group).orderBy("order", "text")
    return turns.withColumns(
        {
            "role": col("order.role"),
            "turn_no": row_number().over(turn_window).cast("long") - 1,
            "previous_role": lag("order.role").over(turn_window),
            "is_last": lead("order.role").over(turn_window).isNull(),
        }
    )


def _sequence_turns_partitioned(turns: DataFrame, chunk_id: Column) -> DataFrame:
    """Sequence turns within each chunk independently, then adjust for chunk boundaries.

    Later chunks need only the row counts and last roles of the preceding chunks.
    """
    turns = turns.withColumn("part", struct("conv_id", chunk_id.alias("no")))
    chunk_stats = turns.groupBy("part").agg(
        count("*").alias("size"), F.max("order").alias("last")
    )
    chunk_window = Window.partitionBy("part.conv_id").orderBy(
        col("part.no").asc_nulls_last()
    )
    chunk_stats = chunk_stats.select(
        "part",
        (F.sum("size").over(chunk_window) - col("size")).alias("turns_before"),
        lag("last.role").over(chunk_window).alias("entry_role"),
        lead("size").over(chunk_window).isNull().alias("is_last_part"),
    )
    sequenced_turns = _walk(turns.join(chunk_stats, "part"), "part")
    return sequenced_turns.withColumns(
        {
            "turn_no": col("turns_before") + col("turn_no"),
            "previous_role": coalesce("previous_role", "entry_role"),
            "is_last": col("is_last_part") & col("is_last"),
        }
    )
