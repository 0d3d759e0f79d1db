"""Market basket analysis. A basket is the set of distinct products in one order."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_size, coalesce, col, count

from tillworks.operators.cooccurrence import (
    PAIR_COLUMNS,
    Baskets,
    count_pairs,
    with_support,
)
from tillworks.operators.frames import join_skewed_lookup
from tillworks.operators.graphs import connected_components, page_rank
from tillworks.operators.itemsets import find_frequent_itemsets
from tillworks.sources.shop import Shop, Source
from tillworks.storage.scratch import materialize


def products_bought_together(
    spark: SparkSession, source: Source, min_shared: int = 3
) -> DataFrame:
    """Return co-purchased product pairs with ``lift``: observed over expected shared baskets."""
    baskets = Baskets.of(Shop(spark, source).lines)
    support = materialize(baskets.support())
    pairs = with_support(count_pairs(baskets, min_shared), support)
    scaled_observed = col("shared_baskets").cast("double") * baskets.count()
    scaled_expected = col("baskets_a").cast("double") * col("baskets_b")
    return pairs.withColumn("lift", scaled_observed / scaled_expected)


def frequent_product_sets(
    spark: SparkSession,
    source: Source,
    min_baskets: int = 10,
    min_share: Fraction = Fraction(1, 2000),
    max_size: int = 4,
) -> DataFrame:
    """Return bundle candidates: itemsets that meet both absolute and relative minimum support."""
    baskets = Baskets.of(Shop(spark, source).lines)
    min_support = max(min_baskets, math.ceil(min_share * baskets.count()))
    return find_frequent_itemsets(baskets, min_support, max_size).select(
        array_join(col("products").cast("array<string>"), ",").alias("product_ids"),
        array_size("products").alias("set_size"),
        "baskets",
    )


def product_families(
    spark: SparkSession,
    source: Source,
    min_shared: int = 3,
    min_share: Fraction = Fraction(1, 10),
) -> DataFrame:
    """Group products into families to stock together, using co-purchase connected components.

    An edge requires the shared baskets to be at least ``min_share`` of each product's baskets. A
    family is identified by its lowest product id; a product with no edges forms its own family.
    """
    baskets = Baskets.of(Shop(spark, source).lines)
    edges = count_pairs(baskets, min_shared, min_share)
    components = connected_components(edges.select(PAIR_COLUMNS)).withColumnRenamed(
        "node", "product_id"
    )
    families = materialize(
        baskets.support()
        .join(components, "product_id", "left")
        .select("product_id", coalesce("component", "product_id").alias("family_id"))
    )
    sizes = families.groupBy("family_id").agg(count("*").alias("family_size"))
    return join_skewed_lookup(families, sizes, "family_id").select(
        "product_id", "family_id", "family_size"
    )


def product_copurchase_rank(
    spark: SparkSession,
    source: Source,
    min_shared: int = 3,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph, weighted by shared baskets."""
    baskets = Baskets.of(Shop(spark, source).lines)
    pairs = materialize(count_pairs(baskets, min_shared))
    edges = pairs.toDF("node", "neighbour", "weight").unionByName(
        pairs.toDF("neighbour", "node", "weight")
    )
    return page_rank(edges, iterations, damping).withColumnRenamed("node", "product_id")
