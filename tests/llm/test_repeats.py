"""Tests for detecting runs of repeated windows, using synthetic hashes."""

from __future__ import annotations

from unittest.mock import patch

import numpy as np
import pytest

from tests.support import sorted_rows
from tillworks.llm.repeats import PASSAGE_KEY_SCHEMA, WINDOW_DTYPE, repeated_runs
from tillworks.operators.frames import small_frame


@pytest.mark.parametrize("tasks", [1, 3])
@pytest.mark.parametrize(("spare_first", "docs"), [(True, [3]), (False, [1, 3])])
def test_requires_both_hashes_to_match_and_merges_adjacent_windows(
    spark, tasks, spare_first, docs
):
    def generate_windows(batches):
        for batch in batches:
            windows = np.zeros(len(batch), WINDOW_DTYPE)
            for name in batch.schema.names:
                windows[name] = batch[name].to_numpy()
            yield windows

    input_rows = [
        (doc_id, 0, 0, pos, pos + 1, pos, doc_id % 2)
        for doc_id in (3, 2, 1)
        for pos in (0, 1, 2, 5)
    ]
    schema = f"{PASSAGE_KEY_SCHEMA}, start long, stop long, hash long, check long"
    windows_df = small_frame(spark, input_rows, schema).repartition(tasks)
    runs_df = repeated_runs(windows_df, generate_windows, spare_first).select(
        "doc", "start", "stop"
    )
    assert sorted_rows(runs_df) == [
        (doc_id, *run) for doc_id in docs for run in [(0, 3), (5, 6)]
    ]


def test_consumes_all_input_before_emitting_blocks(spark):
    def generate_windows(batches):
        for batch_index in batches:
            windows = np.zeros(200_000, WINDOW_DTYPE)
            windows["hash"] = batch_index * len(windows) + np.arange(len(windows))
            yield windows

    passages_df = small_frame(spark, [], PASSAGE_KEY_SCHEMA)
    with patch.object(
        passages_df, "mapInArrow", wraps=passages_df.mapInArrow
    ) as map_in_arrow_spy:
        repeated_runs(passages_df, generate_windows, spare_first=True)
    input_batches, emitted_blocks = iter(range(3)), []
    for output_batch in map_in_arrow_spy.call_args.args[0](input_batches):
        assert next(input_batches, None) is None
        emitted_blocks += output_batch["block"].to_pylist()
    assert sorted(
        np.frombuffer(b"".join(emitted_blocks), WINDOW_DTYPE)["hash"]
    ) == list(range(600_000))
