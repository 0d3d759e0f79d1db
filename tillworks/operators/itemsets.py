"""Frequent itemset mining that extends itemsets one product at a time within each basket.

Every pair in a frequent itemset is frequent, so only frequent itemsets are extended, and only with
products from the same basket that form a frequent pair with every member. Products are added in
ascending order of support, which keeps the candidate lists of best sellers short. MLlib's FP-growth
is unsuitable: it has no limit on itemset size, so a few identical large baskets make it enumerate
all of their subsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_size,
    col,
    collect_list,
    count,
    explode,
    sort_array,
    when,
)

from tillworks.operators.cooccurrence import (
    PAIR_COLUMNS,
    Baskets,
    count_pairs,
    with_support,
)
from tillworks.operators.frames import spread, union_all
from tillworks.storage.scratch import materialize


def find_frequent_itemsets(
    baskets: Baskets, min_baskets: int, max_size: int
) -> DataFrame:
    """Return sorted itemsets of 2 to ``max_size`` products in at least ``min_baskets`` baskets."""
    support = materialize(baskets.support().where(col("baskets") >= min_baskets))
    frequent_items = baskets.members().join(support, "product_id", "left_semi")
    pruned = Baskets.of(frequent_items, baskets.tile_size)
    pairs = materialize(with_support(count_pairs(pruned, min_baskets), support))
    directed_pairs = _orient_pairs_by_support(pairs)
    adjacency_lists = materialize(
        directed_pairs.groupBy("newest").agg(collect_list("partner").alias("partners"))
    )

    itemsets_by_size = [
        pairs.select(array(*PAIR_COLUMNS), "shared_baskets").toDF("products", "baskets")
    ]
    singletons = _prune_candidates(
        _extend_itemsets(_init_empty_itemsets(pruned.ordinary)), adjacency_lists
    )
    if pruned.oversize is not None:
        singletons = singletons.union(
            _build_oversize_singletons(pruned.oversize, directed_pairs)
        )
    occurrences = spread(
        materialize(_prune_candidates(_extend_itemsets(singletons), adjacency_lists)),
        "products",
        "candidates",
    )
    for _ in range(3, max_size + 1):
        extended = _extend_itemsets(occurrences)
        counts = extended.groupBy("products").agg(count("*").alias("baskets"))
        itemsets_by_size.append(
            materialize(counts.where(col("baskets") >= min_baskets))
        )
        occurrences = _prune_candidates(
            extended.join(itemsets_by_size[-1], "products", "left_semi"),
            adjacency_lists,
        )
    return union_all(itemsets_by_size)


def _init_empty_itemsets(ordinary_baskets: DataFrame) -> DataFrame:
    """Create an empty itemset per basket of 3 or more products, with those as ``candidates``."""
    return ordinary_baskets.where(array_size("ids") > 2).select(
        array().cast("array<bigint>").alias("products"), col("ids").alias("candidates")
    )


def _build_oversize_singletons(
    oversize_items: DataFrame, directed_pairs: DataFrame
) -> DataFrame:
    """Build the 1-itemsets of oversize baskets using joins, so no row holds a whole basket."""
    items = oversize_items.select("order_id", "product_id")
    return (
        items.toDF("order_id", "newest")
        .join(directed_pairs, "newest")
        .join(items.toDF("order_id", "partner"), ["order_id", "partner"], "left_semi")
        .groupBy("order_id", "newest")
        .agg(collect_list("partner").alias("candidates"))
        .select(array("newest").alias("products"), "candidates")
    )


def _orient_pairs_by_support(pairs: DataFrame) -> DataFrame:
    """Return each pair's lower-support product as ``newest`` and the other as ``partner``."""
    a, b = col("product_a"), col("product_b")
    a_is_rarer = col("baskets_a") <= col("baskets_b")
    oriented = (when(a_is_rarer, a).otherwise(b), when(a_is_rarer, b).otherwise(a))
    return pairs.select(*oriented).toDF("newest", "partner")


def _extend_itemsets(occurrences: DataFrame) -> DataFrame:
    """Extend each itemset by one product, producing one row per candidate."""
    exploded = occurrences.withColumn("newest", explode("candidates"))
    return exploded.withColumn(
        "products", sort_array(array_append("products", col("newest")))
    )


def _prune_candidates(itemsets: DataFrame, adjacency_lists: DataFrame) -> DataFrame:
    """Keep candidates that form a frequent pair with ``newest``; drop itemsets with none left."""
    return (
        itemsets.join(adjacency_lists, "newest")
        .select(
            "products", array_intersect("partners", "candidates").alias("candidates")
        )
        .where(array_size("candidates") > 0)
    )
