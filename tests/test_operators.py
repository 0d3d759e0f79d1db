"""Test operators against brute-force results, using small datasets spread over many partitions."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from tests.made_up import generate_edge_case_shop
from tests.metrics import get_scan_row_counts
from tests.support import STATEMENTS, assert_matches_sql, rows, sorted_rows, write_shop
from tillworks.operators import cooccurrence
from tillworks.operators.controls import count_differing_rows
from tillworks.operators.cooccurrence import TILE_SIZE, Baskets, count_pairs
from tillworks.operators.frames import join_skewed_lookup, small_frame
from tillworks.operators.graphs import connected_components, page_rank
from tillworks.operators.integrity import assign_ids, find_duplicate_values
from tillworks.operators.itemsets import find_frequent_itemsets
from tillworks.operators.merge import upsert
from tillworks.operators.ordered import (
    FirstAfter,
    LastBefore,
    SumBefore,
    range_partition_rows,
    top_per_group,
)
from tillworks.operators.quantiles import with_quantile_scores
from tillworks.plans.analytics.baskets import product_families
from tillworks.plans.quality.order_checks import find_duplicate_orders
from tillworks.sources.shop import Shop
from tillworks.storage.scratch import materialize, shared_folder

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.mark.parametrize("group_by", [["team"], []], ids=["grouped", "global"])
def test_running_aggregates_span_range_partitions(spark, group_by):
    rng = random.Random(3)
    records = [
        (
            step,
            rng.choice([1, 2, 2, 2, 2, 3]),
            rng.randrange(100) if rng.random() < 0.03 else None,
        )
        for step in range(400)
    ]
    ordered = range_partition_rows(
        small_frame(spark, records, "step int, team int, x int"), ["step"], group_by
    )
    value_col = col("x")
    result = ordered.with_columns(
        a=SumBefore(value_col), b=LastBefore(value_col), c=FirstAfter(value_col)
    )

    expected = []
    for step, team, value in records:
        group = [row for row in records if row[1] == team or not group_by]
        non_null = [(pos, x) for pos, _, x in group if x is not None]
        before = [x for pos, x in non_null if pos < step]
        after = [x for pos, x in non_null if pos > step]
        expected.append(
            (step, team, value, sum(before), [None, *before][-1], [*after, None][0])
        )
    assert sorted_rows(result.rows) == expected
    max_partition_rows = (
        ordered.sliced.groupBy("_slice").count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows < len(records) / 4


def test_assigned_ids_are_consecutive_in_order(spark):
    records = [(-step, [None, 0, 7][step % 3]) for step in range(300)]
    assigned_df = assign_ids(
        small_frame(spark, records, "step int, id bigint"), ["step"], above=10
    )
    ids = [(row.id, row.assigned) for row in assigned_df.orderBy("step").collect()]
    assert [row_id for row_id, is_new in ids if is_new] == list(range(11, 211))
    assert [row_id for row_id, is_new in ids if not is_new] == [7] * 100


def test_tied_values_get_same_quantile_score(spark):
    values = [1] * 40 + list(range(2, 60)) + [30] * 25
    df = small_frame(spark, [(value,) for value in values], "x int")
    expected = [
        (x, 1 + 5 * sum(other < x for other in values) // len(values)) for x in values
    ]
    assert sorted_rows(with_quantile_scores(df, {"score": col("x")}, 5)) == sorted(
        expected
    )


def test_text_keys_ignore_case_and_accents_but_not_spaces(spark):
    texts = [
        "José",
        "josé",
        "JOSE",
        "jose ",
        "jo-se",
        "Straße",
        "STRASSE",
        "Ø",
        "o",
        "",
        "",
    ]
    df = small_frame(spark, [(text,) for text in [*texts, None, None]], "key string")
    expected = [("", 2), ("JOSE", 3), ("STRASSE", 2), ("o", 2)]
    assert sorted_rows(find_duplicate_values(df, "key")) == expected


def test_differing_rows_are_counted_on_both_sides(spark):
    assert count_differing_rows(spark.range(9000), spark.range(2, 9001)) == 3
    assert (
        count_differing_rows(spark.range(5), spark.range(5).union(spark.range(1))) == 1
    )
    assert count_differing_rows(spark.range(5), spark.range(5)) == 0


def test_connected_components_handles_chains_stars_and_cycles(spark):
    rng = random.Random(4)
    nodes = rng.sample(range(-1000, 1000), 400)
    chain = nodes[:120]
    star = nodes[120:390]
    cycle = nodes[390:399]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise(cycle + cycle),
    ]
    edges.append((nodes[399], nodes[399]))
    components_df = connected_components(
        small_frame(spark, edges, "one bigint, other bigint")
    )
    assert sorted_rows(components_df) == sorted(
        (node, min(group))
        for group in (chain, star, cycle)
        for node in group
        if node != min(group)
    )


def test_page_rank_matches_power_iteration_and_materializes_to_shared_storage(spark):
    weights = np.triu(np.random.default_rng(4).integers(1, 9, (6, 6)), 1)
    weights += weights.T
    edges = [
        (*endpoints, int(weight))
        for endpoints, weight in np.ndenumerate(weights)
        if weight
    ]
    ranks_df = page_rank(
        small_frame(spark, edges, "node int, neighbour int, weight int"), 5, 0.85
    )
    expected = np.full(6, 1 / 6)
    for _ in range(5):
        expected = 0.15 / 6 + 0.85 * weights @ (expected / weights.sum(axis=1))
    assert [score for _, _, score in sorted_rows(ranks_df)] == pytest.approx(
        expected.tolist()
    )

    shared_dir = shared_folder(spark).removeprefix("file:")
    assert {shared_dir in path for path in ranks_df.inputFiles()} == {True}


def build_baskets(spark, baskets, tile_size=TILE_SIZE):
    lines = [
        (order_id, product_id)
        for order_id, basket in enumerate(baskets)
        for product_id in basket
    ]
    with_duplicates_df = small_frame(
        spark, lines + lines[::7], "order_id bigint, product_id bigint"
    )
    return Baskets.of(with_duplicates_df, tile_size)


def brute_force_itemset_counts(baskets, size, min_support):
    counts = Counter(
        ids for basket in baskets for ids in combinations(sorted(basket), size)
    )
    return {ids: count for ids, count in counts.items() if count >= min_support}


@pytest.mark.parametrize("min_shared", [1, 3])
def test_pair_counts_are_exact_for_oversized_baskets(spark, min_shared):
    rng = random.Random(5)
    baskets = [
        rng.sample(range(40), rng.choice([1, 2, 3, 4, 5, 9, 9])) for _ in range(70)
    ]
    baskets.append(range(40))
    pairs_df = count_pairs(build_baskets(spark, baskets, tile_size=4), min_shared)
    expected = brute_force_itemset_counts(baskets, 2, min_shared)
    assert sorted_rows(pairs_df) == sorted(
        (*ids, count) for ids, count in expected.items()
    )


def test_count_pairs_avoids_pair_explosion_for_very_large_baskets(spark):
    """Enumerating every pair in the two large baskets would produce ten billion rows."""
    baskets = [range(100_000), range(100_000), [5, 6, 100_001]]
    assert rows(count_pairs(build_baskets(spark, baskets), min_shared=3)) == [(5, 6, 3)]


@pytest.mark.parametrize("tile_size", [4, TILE_SIZE])
def test_pair_counts_are_exact_with_min_confidence_in_both_directions(spark, tile_size):
    rng = random.Random(7)
    baskets = [rng.sample(range(25), rng.choice([2, 3, 5, 9, 14])) for _ in range(60)]
    support = brute_force_itemset_counts(baskets, 1, 1)
    pairs_df = count_pairs(build_baskets(spark, baskets, tile_size), 2, Fraction(2, 5))
    assert sorted_rows(pairs_df) == sorted(
        (a, b, count)
        for (a, b), count in brute_force_itemset_counts(baskets, 2, 2).items()
        if 5 * count >= 2 * max(support[a,], support[b,])
    )


def test_product_families_prunes_low_confidence_pairs_in_catalog_wide_orders(spark):
    """Three orders contain all 50,000 products; each product also has 28 single-item orders."""
    lines_df = spark.range(31 * 50_000).selectExpr(
        "if(id < 150000, id div 50000, id) AS order_id", "id % 50000 AS product_id"
    )
    sizes_df = (
        product_families(spark, {"order_items": lines_df})
        .groupBy("family_size")
        .count()
    )
    assert rows(sizes_df) == [(1, 50_000)]


def test_single_oversized_basket_does_not_materialize_all_pairs(spark, monkeypatch):
    rng, materialized_dfs = random.Random(8), []
    baskets = [*(rng.sample(range(400), 12) for _ in range(150)), range(20)]

    def spy_materialize(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(cooccurrence, "materialize", spy_materialize)
    count_pairs(build_baskets(spark, baskets, tile_size=16), 3)
    assert (
        max(df.count() for df in materialized_dfs)
        < len(brute_force_itemset_counts(baskets, 2, 1)) / 10
    )


def test_small_upsert_avoids_sort_merge_join(spark, set_conf, capsys):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    target_df = materialize(
        spark.range(100_000).selectExpr("id", "id AS value", "1 AS sent")
    )
    updates_df = materialize(
        spark.range(99_998, 100_001).selectExpr("id", "0L AS value", "2 AS sent")
    )
    merged_df = upsert(target_df, updates_df, "id", ["sent"])
    assert Counter(merged_df.toArrow()["action"].to_pylist()) == Counter(
        UNCHANGED=99_998, UPDATED=2, INSERTED=1
    )
    merged_df.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out.split("== Initial Plan ==")[0]


def test_large_upsert_scans_each_input_once(spark, like_a_cluster):
    target_df = materialize(
        spark.range(1000).selectExpr("id", "id AS value", "1 AS sent")
    )
    updates_df = materialize(
        spark.range(900, 1200).selectExpr("id", "0L AS value", "2 AS sent")
    )
    assert sorted(
        get_scan_row_counts(lambda: upsert(target_df, updates_df, "id", ["sent"]))
    ) == [300, 1000]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"], ids=["small", "large"])
def test_upsert_with_null_and_duplicate_keys(spark, set_conf, broadcast_limit):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    target_rows = [
        (None, None, None),
        (1, "a", None),
        (1, "b", 9),
        (2, None, 1),
        (3, "c", 1),
    ]
    update_rows = [
        (None, "n", 5),
        (1, "x", 5),
        (2, None, 5),
        (3, None, 5),
        (4, None, None),
    ]
    target_df, updates_df = (
        materialize(small_frame(spark, records, "id int, value string, sent int"))
        for records in (target_rows, update_rows)
    )
    assert sorted_rows(upsert(target_df, updates_df, "id", ["sent"])) == [
        (None, None, None, "UNCHANGED"),
        (None, "n", 5, "INSERTED"),
        (1, "b", 9, "UNCHANGED"),
        (1, "x", 5, "UPDATED"),
        (2, None, 5, "UNCHANGED"),
        (3, None, 5, "UPDATED"),
        (4, None, None, "INSERTED"),
    ]


def test_frequent_itemsets_match_brute_force(spark):
    rng = random.Random(6)
    baskets = [{0, *rng.sample(range(-3, 12), rng.randrange(8))} for _ in range(120)]
    baskets += [range(20, 26)] * 6 + [range(-3, 30)]
    actual = rows(
        find_frequent_itemsets(
            build_baskets(spark, baskets, tile_size=7), min_baskets=7, max_size=4
        )
    )
    expected = [
        item
        for size in (2, 3, 4)
        for item in brute_force_itemset_counts(baskets, size, 7).items()
    ]
    assert sorted((tuple(ids), count) for ids, count in actual) == sorted(expected)


def test_find_duplicate_orders_handles_hash_collisions(spark, tmp_path):
    tables = generate_edge_case_shop()
    baskets = [[1, 1, 2], [1, 2, 2], [2, 1, 1], [2, 2, 1], [3, 3, 3]]
    for order_id, product_ids in enumerate(baskets, 900):
        tables["orders"].append((order_id, 1, "2024-01-01", 3))
        tables["order_items"] += [
            (order_id * 9 + i, order_id, p, 1, 1) for i, p in enumerate(product_ids)
        ]
    data = write_shop(tmp_path, **tables)
    shop = Shop(spark, data)
    duplicates_df = find_duplicate_orders(shop.orders, shop.lines, line_hash=lit(0))
    assert_matches_sql(duplicates_df, STATEMENTS["duplicate_orders"], data)


def test_skewed_lookup_uses_aqe_skew_join(spark, set_conf, capsys):
    set_conf(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    joined_df = join_skewed_lookup(
        skewed_df, skewed_df.groupBy("key").count(), "key"
    ).agg(F.max("count"), F.max("id"))
    assert rows(joined_df) == [(20_000, 59_999)]
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_top_per_group_applies_limit_before_shuffle(spark, capsys):
    numbers_df = spark.range(100).selectExpr("id", "id % 2 AS odd")
    top_df = top_per_group(numbers_df, "odd", [desc("id")], 1)
    assert sorted_rows(top_df) == [(98, 0, 1), (99, 1, 1)]
    top_df.explain()
    assert "row_number(), 1, Partial" in capsys.readouterr().out
