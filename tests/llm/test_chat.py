"""Tests for prefix-target expansion of conversations. All chat turns are synthetic."""

from __future__ import annotations

import random
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, spark_partition_id

from tests.llm.support import read_sample_table, with_conflicting_columns
from tests.support import rows, sorted_rows
from tillworks.llm.chat import (
    DEFAULT_TEMPLATE,
    PART_CHARS,
    ChatTemplate,
    expand_replies,
    trainable_text,
)
from tillworks.llm.queries import chat_example_digests
from tillworks.operators.frames import small_frame


def create_turns_df(spark, input_rows):
    return small_frame(
        spark, input_rows, "conv_id long, turn int, role string, text string"
    ).repartition(3)


def parse_examples(examples_df, template=DEFAULT_TEMPLATE):
    parsed_df = examples_df.select(
        "conv_id", template.parse(col("text")), trainable_text(template)
    )
    return sorted_rows(parsed_df)


def test_creates_one_example_per_reply_with_loss_on_that_reply_only(spark):
    messages = [
        ("system", "s"),
        ("user", "q😀"),
        ("assistant", "a"),
        ("user", "r"),
        ("assistant", "bé"),
    ]
    examples_df = expand_replies(
        create_turns_df(spark, [(1, i, *turn) for i, turn in enumerate(messages)])
    )
    assert parse_examples(examples_df) == [(1, messages[:3], "a"), (1, messages, "bé")]
    first = examples_df.where("n_turns = 3").first()
    assert first.text.endswith("<|im_end|><|im_start|>assistant<|im_sep|>a<|im_end|>")
    assert (first.text[first.loss_start : first.loss_stop], first.is_last) == (
        "a",
        False,
    )


def test_keeps_unanswered_turns_with_empty_loss_span_unless_disabled(spark):
    turns_df = create_turns_df(
        spark, [(1, 0, "assistant", "a"), (1, 1, "user", "q"), (2, 0, "user", "alone")]
    )
    answered = (1, [("assistant", "a")], "a")
    assert parse_examples(expand_replies(turns_df)) == [
        answered,
        (1, [("assistant", "a"), ("user", "q")], ""),
        (2, [("user", "alone")], ""),
    ]
    assert parse_examples(expand_replies(turns_df, keep_unanswered=False)) == [answered]


@pytest.mark.parametrize(
    "template", [DEFAULT_TEMPLATE, ChatTemplate("<s>", "[INST]", "</s>", ())]
)
def test_escaping_prevents_turn_injection_and_round_trips(spark, template):
    rng = random.Random(1)
    fragments = [
        "<",
        "\\",
        "|im_end|>",
        "|im_start|>",
        "|im_sep|>",
        "/s>",
        "s>",
        "[",
        "INST]",
        "\n",
        "$1",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(400)]
    input_rows = [
        (i, turn, *message)
        for i, text in enumerate(texts)
        for turn, message in _make_turn_pair(text)
    ]
    examples_df = expand_replies(create_turns_df(spark, input_rows), template)
    assert parse_examples(examples_df, template) == [
        (i, [message for _, message in _make_turn_pair(text)], text)
        for i, text in enumerate(texts)
    ]
    for (text,) in rows(examples_df.select("text")):
        assert text.count(template.turn_start) == text.count(template.turn_end) == 2
        assert not any(reserved in text for reserved in template.reserved)


def test_rejects_template_with_unescapable_delimiters():
    with pytest.raises(ValueError):
        ChatTemplate("###", ":", "\n")


def test_handles_nulls_ties_and_duplicate_rows(spark):
    input_rows = [
        (None, None, "assistant", None),
        (None, 1, None, "x"),
        *[(None, 1, "user", "q")] * 2,
    ]
    examples_df = expand_replies(
        with_conflicting_columns(create_turns_df(spark, input_rows)).withColumn(
            "body", lit(1)
        )
    )
    assert parse_examples(examples_df) == [
        (None, [("", "x"), *[("user", "q")] * 2, ("assistant", "")], "")
    ]
    assert expand_replies(create_turns_df(spark, [])).isEmpty()


@pytest.mark.parametrize("keep_unanswered", [True, False])
def test_reassembled_split_examples_match_unsplit_examples(
    spark, like_a_cluster, keep_unanswered
):
    rng = random.Random(2)
    roles = ["user", "assistant", None]
    texts = [None, "", "<s>é😀", "ok", "long " * 200]
    input_rows = [
        (conv_id, rng.choice([None, *range(20)]), rng.choice(roles), rng.choice(texts))
        for conv_id in [None, 1] * 60 + [2, 3, 3]
    ]

    def collect_examples(**options):
        examples_df = expand_replies(
            create_turns_df(spark, input_rows),
            keep_unanswered=keep_unanswered,
            **options,
        )
        reassembled = {}
        for row in (
            examples_df.withColumn("loss", trainable_text()).orderBy("offset").collect()
        ):
            text, loss_text = reassembled.get(row[:3], ("", ""))
            assert row.offset == len(text)
            reassembled[row[:3]] = (text + row.text, loss_text + row.loss)
        return reassembled

    assert collect_examples(part_chars=150) == collect_examples()


def test_splits_long_conversation_across_rows_and_partitions(spark, like_a_cluster):
    input_rows = [
        (1, i, ("user", "assistant")[i % 2], f"turn {i}") for i in range(2000)
    ]
    examples_df = expand_replies(create_turns_df(spark, input_rows), part_chars=1000)
    row_sizes_df = examples_df.select(
        spark_partition_id().alias("task"), length("text").alias("size")
    )
    partition_stats_df = row_sizes_df.groupBy("task").agg(F.max("size"), F.sum("size"))
    _, max_row_sizes, partition_sizes = zip(*rows(partition_stats_df), strict=True)
    assert max(max_row_sizes) < 1100
    assert max(partition_sizes) < sum(partition_sizes) / 3


@pytest.mark.parametrize("part_chars", [PART_CHARS, 2000])
def test_digests_of_sample_and_long_conversations(spark, part_chars):
    input_rows = sorted(
        tuple(row.values()) for row in read_sample_table("conversations")
    )
    input_rows += [
        (10**6, i, ("user", "assistant")[i % 2], f"turn {i}") for i in range(301)
    ]
    input_rows += [(10**7, 0, "assistant", "long <s> " * 200_000)]
    expected = []
    for conv_id, turns in groupby(input_rows, lambda turn: turn[0]):
        turns = list(turns)
        loss_text = "".join(text for _, _, role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for _, _, role, text in turns)
        expected.append(
            (
                conv_id,
                len(turns),
                _sha256_hex(transcript),
                len(loss_text),
                _sha256_hex(loss_text),
            )
        )
    digests_df = chat_example_digests(create_turns_df(spark, input_rows), part_chars)
    assert [row[:5] for row in sorted_rows(digests_df)] == expected


def _make_turn_pair(text):
    return enumerate([(text, text), ("assistant", text)])


def _sha256_hex(text):
    return sha256(text.encode()).hexdigest()
