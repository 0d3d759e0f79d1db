"""Exact product co-occurrence counts for baskets of any size.

An ordinary basket yields a bounded number of pairs, which are partially aggregated before the
shuffle. Generating all pairs of an oversize basket is expensive and mostly unnecessary, so prefix
filtering is used: a qualifying pair shares several baskets, so it still becomes a candidate if
each product defers its few largest baskets. Deferred baskets are probed afterwards, only for pairs
that could still reach the threshold. The remaining items of oversize baskets are split into tiles,
so no task holds a whole basket.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    call_function,
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from tillworks.operators.frames import join_skewed_lookup, spread, union_all
from tillworks.operators.ordered import SumBefore, range_partition_rows
from tillworks.storage.scratch import materialize

PAIR_COLUMNS = ["product_a", "product_b"]
TILE_SIZE = 512

_BASKET_ITEM_COLUMNS = ["order_id", "product_id"]


@dataclass(frozen=True)
class Baskets:
    """The distinct products of each order, split by basket size.

    ``ordinary`` has one row per basket of up to ``tile_size`` lines, with its sorted ``ids``.
    ``oversize`` has one row per product of each larger basket, with the basket's ``size``; it
    is None if there are no such baskets.
    """

    ordinary: DataFrame
    oversize: DataFrame | None
    tile_size: int

    @classmethod
    def of(cls, order_lines: DataFrame, tile_size: int = TILE_SIZE) -> Baskets:
        """Group order lines into baskets, checking sizes before collecting products into arrays."""
        order_lines = order_lines.select(_BASKET_ITEM_COLUMNS)
        sizes = order_lines.groupBy("order_id").agg(F.count("*").alias("size"))
        oversize_orders = materialize(sizes.where(col("size") > tile_size))
        ordinary = materialize(
            order_lines.join(oversize_orders, "order_id", "left_anti")
            .groupBy("order_id")
            .agg(sort_array(collect_set("product_id")).alias("ids"))
        )
        if oversize_orders.isEmpty():
            return cls(ordinary, None, tile_size)
        oversize_lines = materialize(order_lines.join(oversize_orders, "order_id"))
        return cls(ordinary, materialize(oversize_lines.distinct()), tile_size)

    def members(self) -> DataFrame:
        """Return one row per distinct ``order_id`` and ``product_id``."""
        items = self.ordinary.select("order_id", explode("ids").alias("product_id"))
        return (
            items
            if self.oversize is None
            else items.union(self.oversize.select(_BASKET_ITEM_COLUMNS))
        )

    def count(self) -> int:
        """Return the number of baskets."""
        if self.oversize is None:
            return self.ordinary.count()
        return (
            self.ordinary.count() + self.oversize.select("order_id").distinct().count()
        )

    def support(self) -> DataFrame:
        """Return the number of ``baskets`` that contain each product."""
        return self.members().groupBy("product_id").agg(F.count("*").alias("baskets"))


def count_pairs(
    baskets: Baskets, min_shared: int, min_share: Fraction = Fraction(0)
) -> DataFrame:
    """Return product pairs, lower id first, with ``shared_baskets`` of at least ``min_shared``.

    The shared baskets must also make up at least ``min_share`` of each product's baskets.
    """

    def required_count(support_count: Column) -> Column:
        numerator = support_count * min_share.numerator + min_share.denominator - 1
        rounded_up = call_function("div", numerator, lit(min_share.denominator))
        return greatest(rounded_up, lit(min_shared))

    counts = _count_shared_baskets(_generate_basket_pairs(baskets.ordinary))
    if baskets.oversize is None and not min_share:
        return counts.where(col("shared_baskets") >= min_shared)
    support = materialize(baskets.support().where(col("baskets") >= min_shared))
    if baskets.oversize is not None:
        thresholds = support.select(
            "product_id", required_count(col("baskets")).alias("needed")
        )
        counts = _count_pairs_with_oversize_baskets(baskets, thresholds, min_shared)
    counts = counts.where(col("shared_baskets") >= min_shared)
    if not min_share:
        return counts
    meets_threshold = col("shared_baskets") >= required_count(
        greatest("baskets_a", "baskets_b")
    )
    return with_support(counts, support).where(meets_threshold).select(counts.columns)


def with_support(pairs: DataFrame, support: DataFrame) -> DataFrame:
    """Add ``baskets_a`` and ``baskets_b`` from ``Baskets.support`` to the pair counts."""
    return (
        pairs.join(support.toDF("product_a", "baskets_a"), "product_a")
        .join(support.toDF("product_b", "baskets_b"), "product_b")
        .select(*pairs.columns, "baskets_a", "baskets_b")
    )


def _count_pairs_with_oversize_baskets(
    baskets: Baskets, thresholds: DataFrame, min_shared: int
) -> DataFrame:
    """Count pairs; counts are guaranteed exact only if they meet both products' thresholds."""
    items = materialize(
        baskets.oversize.join(thresholds, "product_id").withColumn(
            "smallness", -col("size")
        )
    )
    ranked = range_partition_rows(
        items, ["smallness", "order_id"], group_by=["product_id"]
    ).with_columns(larger=SumBefore(lit(1)))
    items = materialize(
        ranked.rows.withColumn("held", col("larger") + 1 < col("needed"))
    )
    deferred_items, prefix_items = (
        items.where(col("held") == flag).select(_BASKET_ITEM_COLUMNS)
        for flag in (True, False)
    )
    oversize_stats = materialize(
        items.groupBy("product_id").agg(
            struct(F.count("*").alias("baskets"), F.max("needed").alias("needed"))
        )
    )

    pairs = _generate_basket_pairs(baskets.ordinary).unionByName(
        _generate_tiled_pairs(prefix_items, baskets.tile_size)
    )
    upper_bound = col("shared_baskets") + least("a.baskets", "b.baskets")
    needs_probe = col("a").isNotNull() & col("b").isNotNull()
    needs_probe &= upper_bound >= greatest("a.needed", "b.needed")
    candidates = materialize(
        _count_shared_baskets(pairs)
        .join(oversize_stats.toDF("product_a", "a"), "product_a", "left")
        .join(oversize_stats.toDF("product_b", "b"), "product_b", "left")
        .select(*PAIR_COLUMNS, "shared_baskets", needs_probe.alias("in_reach"))
        .where(col("in_reach") | (col("shared_baskets") >= min_shared))
    )
    probed = _add_deferred_counts(
        candidates.where("in_reach").drop("in_reach"), deferred_items, prefix_items
    )
    return candidates.where("NOT in_reach").drop("in_reach").unionByName(probed)


def _count_shared_baskets(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(PAIR_COLUMNS).agg(F.count("*").alias("shared_baskets"))


def _generate_basket_pairs(ordinary_baskets: DataFrame) -> DataFrame:
    higher_ids = F.slice("ids", col("place") + 2, array_size("ids"))
    return (
        spread(ordinary_baskets, "order_id")
        .select("ids", posexplode("ids").alias("place", "product_a"))
        .select("product_a", explode(higher_ids).alias("product_b"))
    )


def _generate_tiled_pairs(items: DataFrame, tile_size: int) -> DataFrame:
    """Generate pairs for oversize baskets with a tiled self-join that distributes the work."""
    tile_counts = items.groupBy("order_id").agg(
        ceil(F.count("*") / tile_size).alias("tiles")
    )
    tiles = (
        materialize(join_skewed_lookup(items, tile_counts, "order_id"))
        .groupBy(
            "order_id", "tiles", pmod(xxhash64("product_id"), "tiles").alias("tile")
        )
        .agg(collect_list("product_id").alias("ids"))
    )
    other_tiles = tiles.select(
        "order_id", col("tile").alias("other"), col("ids").alias("other_ids")
    )
    return (
        tiles.withColumn("other", explode(sequence("tile", col("tiles") - 1)))
        .join(other_tiles.hint("merge"), ["order_id", "other"])
        .withColumn("one", explode("ids"))
        .withColumn("another", explode("other_ids"))
        .where((col("tile") != col("other")) | (col("one") < col("another")))
        .select(least("one", "another"), greatest("one", "another"))
        .toDF(*PAIR_COLUMNS)
    )


def _add_deferred_counts(
    found: DataFrame, deferred_items: DataFrame, prefix_items: DataFrame
) -> DataFrame:
    """Add the shared oversize baskets that either product deferred to each pair's count."""

    def probe(
        deferred_col: str, partner_col: str, partner_items: DataFrame
    ) -> DataFrame:
        return (
            found.join(deferred_items.toDF("order_id", deferred_col), deferred_col)
            .join(
                partner_items.toDF("order_id", partner_col), ["order_id", partner_col]
            )
            .select(*PAIR_COLUMNS, lit(1).alias("shared_baskets"))
        )

    deferred_by_a = probe("product_a", "product_b", deferred_items.union(prefix_items))
    deferred_by_b_only = probe("product_b", "product_a", prefix_items)
    counts = union_all([found, deferred_by_a, deferred_by_b_only])
    return counts.groupBy(PAIR_COLUMNS).agg(
        F.sum("shared_baskets").alias("shared_baskets")
    )
