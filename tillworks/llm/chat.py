"""Chat formatting by prefix-target expansion: one training example for each assistant turn.

Each conversation is formatted once, and every example is a prefix of that text. Long conversations
are split at turn boundaries into parts of bounded size, so that no task or row has to hold an
entire conversation. Only built-in functions are used.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    lead,
    left,
    length,
    lit,
    regexp_replace,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from tillworks.llm.documents import let, text_or_empty
from tillworks.operators.ordered import FirstAfter, SumBefore, range_partition_rows
from tillworks.storage.scratch import materialize, materialized

ASSISTANT = "assistant"
PART_CHARS = 1 << 16

_TURN_SORT_COLUMNS = ["place", "role", "text"]


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``turn_start``, its role, ``role_end``, its text and ``turn_end``.

    Within roles and texts, these delimiters and the ``reserved`` strings are escaped by inserting a
    backslash after their first character, as are variants that already have backslashes there. This
    prevents turn injection, leaves ordinary text unchanged, and is reversed by removing one
    backslash.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    # Strings that common tokenizers treat as control tokens.
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self._controls} | {"\\"}
        if any(
            len(control) < 2 or first_chars & set(control[1:])
            for control in self._controls
        ):
            raise ValueError(
                "control strings must start with a character found inside none of them"
            )

    def render(self, role: Column, text: Column) -> Column:
        """Render one turn from an already escaped role and text."""
        start, separator, end = map(
            lit, (self.turn_start, self.role_end, self.turn_end)
        )
        return concat(start, role, separator, text, end)

    def escape(self, text: Column) -> Column:
        """Escape the control strings in ``text``."""
        return self._rewrite(text, found="", written="\\\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape``."""
        return self._rewrite(text, found="\\\\", written="")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted example into the original ``role`` and ``text`` of each turn."""

        def parse_turn(parts: Column) -> Column:
            text = left(parts[1], length(parts[1]) - len(self.turn_end))
            return struct(
                self.unescape(parts[0]).alias("role"), self.unescape(text).alias("text")
            )

        turns = array_remove(split(formatted, re.escape(self.turn_start)), "")
        return transform(
            turns, lambda turn: let(split(turn, re.escape(self.role_end)), parse_turn)
        )

    @property
    def _controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    def _rewrite(self, text: Column, found: str, written: str) -> Column:
        for first_char in sorted({control[0] for control in self._controls}):
            suffixes = "|".join(
                re.escape(s[1:]) for s in self._controls if s[0] == first_char
            )
            pattern = rf"({re.escape(first_char)}){found}(?=\\*+(?:{suffixes}))"
            text = regexp_replace(text, pattern, f"$1{written}")
        return text


DEFAULT_TEMPLATE = ChatTemplate()


def expand_replies(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    keep_unanswered: bool = True,
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Build one example per assistant turn, with earlier turns as context and the reply as target.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Each
    example has ``conv_id``, ``n_turns``, ``is_last``, the formatted ``text`` and its loss mask,
    which covers that row's code points from ``loss_start`` (zero-based) up to ``loss_stop``.
    With ``keep_unanswered``, a conversation that does not end in a reply gets a final example with
    an empty mask, so that no turn is dropped.

    Nothing is truncated. An example is a single row unless its conversation exceeds roughly
    ``part_chars``, in which case ``is_split`` is true. It then has one row of complete turns for
    each part it spans, and ``offset`` is the number of code points in the example before that row.

    Every input row is a turn, including duplicates. A null role or text is treated as empty, null
    turn numbers sort last, ties are broken by role and text, and null ids form one conversation.
    Empty input produces no examples.
    """
    if part_chars < 1:
        raise ValueError("part_chars must be positive")
    turns = turns.select(
        "conv_id",
        struct(col("turn").isNull().alias("is_unnumbered"), "turn").alias("place"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    n_chars = F.sum(length(template.render(col("role"), col("text")))).alias("n_chars")
    sizes = turns.groupBy(col("conv_id").alias("long_id")).agg(n_chars)
    long_ids = materialize(sizes.where(col("n_chars") > part_chars).select("long_id"))
    is_long = col("conv_id").eqNullSafe(col("long_id"))

    short_parts = _format_short_conversations(
        turns.join(long_ids, is_long, "left_anti"), template, keep_unanswered
    )
    long_parts = _split_long_conversations(
        turns.join(long_ids, is_long, "left_semi"),
        template,
        keep_unanswered,
        part_chars,
    )
    split_rows = (
        _build_final_rows(long_parts)
        .unionByName(_build_context_rows(long_parts))
        .withColumn("is_split", lit(True))
    )
    return (
        _build_final_rows(short_parts)
        .withColumn("is_split", lit(False))
        .unionByName(split_rows)
    )


def trainable_text(template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Return the unescaped text covered by a row's loss mask."""
    start = col("loss_start")
    stop = col("loss_stop")
    return template.unescape(substring("text", start + 1, stop - start))


def _render_turn(template: ChatTemplate) -> Column:
    return template.render(template.escape(col("role")), template.escape(col("text")))


def _format_short_conversations(
    turns: DataFrame, template: ChatTemplate, keep_unanswered: bool
) -> DataFrame:
    """Format each short conversation as a single part."""
    first_part_columns = {
        name: lit(0).cast("long") for name in ("part", "turns_before", "chars_before")
    }
    positioned_turns = turns.repartition("conv_id").withColumns(
        first_part_columns | {"is_final": lit(True)}
    )
    return _format_parts(positioned_turns, template, keep_unanswered)


@materialized
def _split_long_conversations(
    turns: DataFrame, template: ChatTemplate, keep_unanswered: bool, part_chars: int
) -> DataFrame:
    """Split long conversations into parts by bucketing turn start offsets by ``part_chars``."""
    ordered = range_partition_rows(
        turns.withColumn("chat", struct("conv_id")), _TURN_SORT_COLUMNS, ["chat"]
    )
    positioned_turns = ordered.with_columns(
        turns_before=SumBefore(lit(1)),
        chars_before=SumBefore(length(_render_turn(template))),
        next_role=FirstAfter(col("role")),
    ).rows
    part = call_function("div", col("chars_before"), lit(part_chars))
    positioned_turns = positioned_turns.withColumns(
        {"part": part, "is_final": col("next_role").isNull()}
    )
    return _format_parts(
        positioned_turns.repartition("conv_id", "part"), template, keep_unanswered
    )


def _format_parts(
    positioned_turns: DataFrame, template: ChatTemplate, keep_unanswered: bool
) -> DataFrame:
    """Return each part's ``offset``, ``text`` and the ``endings`` of examples that end in it."""
    part_window = Window.partitionBy("conv_id", "part").orderBy(*_TURN_SORT_COLUMNS)
    running_window = part_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = part_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_chars = F.sum(length("rendered")).over(running_window).cast("int")
    loss_stop = n_chars - len(template.turn_end)
    is_reply = col("role") == ASSISTANT
    loss_chars = when(is_reply, length(template.escape(col("text")))).otherwise(0)
    ending = struct(
        (
            F.min("turns_before").over(full_window) + row_number().over(part_window)
        ).alias("n_turns"),
        (
            F.max("is_final").over(full_window)
            & lead("role").over(part_window).isNull()
        ).alias("is_last"),
        n_chars.alias("n_chars"),
        (loss_stop - loss_chars).alias("loss_start"),
        loss_stop.alias("loss_stop"),
    )
    ends_example = is_reply | (col("ending.is_last") & lit(keep_unanswered))
    rendered = sort_array(collect_list(struct("ending.n_turns", "rendered")))[
        "rendered"
    ]
    return (
        positioned_turns.withColumn("rendered", _render_turn(template))
        .withColumn("ending", ending)
        .groupBy("conv_id", "part")
        .agg(
            F.min("chars_before").alias("offset"),
            array_join(rendered, "").alias("text"),
            collect_list(when(ends_example, col("ending"))).alias("endings"),
        )
    )


def _explode_endings(parts: DataFrame) -> DataFrame:
    # Unlike inline, explode lets Spark prune a branch of the plan that a filter has emptied.
    return parts.withColumn("ending", explode("endings")).select(
        "conv_id", "offset", "text", "ending.*"
    )


def _build_final_rows(parts: DataFrame) -> DataFrame:
    """Build each example's final row from its last part, sliced to where the example ends."""
    return _explode_endings(parts).select(
        *("conv_id", "n_turns", "is_last", "offset"),
        left("text", "n_chars").alias("text"),
        *("loss_start", "loss_stop"),
    )


def _build_context_rows(parts: DataFrame) -> DataFrame:
    """Build each example's context rows: one per preceding part, with an empty loss mask."""
    preceding_part = explode(sequence(lit(0), col("part") - 1))
    join_key = struct("conv_id", "part").alias("key")
    context_refs = parts.where("part > 0 AND size(endings) > 0").withColumn(
        "part", preceding_part
    )
    # These few rows expand to a lot of text, so Spark must not coalesce their partitions by size.
    n_partitions = int(parts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        context_refs.select(join_key, "endings")
        .repartition(n_partitions, "key")
        .join(parts.select(join_key, "offset", "text").hint("merge"), "key")
        .withColumn("conv_id", col("key.conv_id"))
        .transform(_explode_endings)
        .withColumns({"loss_start": lit(0), "loss_stop": lit(0)})
        .drop("n_chars")
    )
