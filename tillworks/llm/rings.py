"""Count links within a large family of near-duplicates without pairwise set comparisons.

Jaccard distance satisfies the triangle inequality, so two sets are linked if their distances to the
family's centroid sum to at most the distance threshold. Each set is assigned a ring: its distance
to the centroid, rounded up to a multiple of a fixed fraction of that threshold. Entire rings are
then linked at once, and only those for which the bound is inconclusive still need comparing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_size,
    col,
    collect_list,
    explode,
    get,
    least,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from tillworks.llm.shingles import JaccardThreshold
from tillworks.operators.frames import join_skewed_lookup
from tillworks.storage.scratch import materialize, materialized

_STEPS = 32
_OUTSIDE_RINGS = _STEPS + 1


@materialized
def in_rings(
    sets: DataFrame, large_families: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Replace each set's ``family`` with a struct of the original ``name`` and the set's ``ring``.

    A centroid contains the tokens found in more than half of a family's ``n_sets`` sets, so it is
    at most twice their mean size. Sets not in ``large_families`` lie outside all rings.
    """
    centroids = materialize(
        sets.join(materialize(large_families), "family")
        .select("family", "n_sets", explode("tokens").alias("token"))
        .groupBy("family", "n_sets", "token")
        .count()
        .where("2 * count > n_sets")
        .groupBy("family")
        .agg(collect_list("token").alias("centre"))
    )
    overlap = array_size(array_intersect("tokens", "centre"))
    union = col("size") + array_size("centre") - col("overlap")
    ring = least(
        threshold.distance_steps(col("overlap"), union, _STEPS), lit(_OUTSIDE_RINGS)
    )
    return (
        sets.join(centroids, "family", "left")
        .withColumn("overlap", overlap)
        .withColumn("family", struct(col("family").alias("name"), ring.alias("ring")))
        .select(*sets.columns)
    )


def are_linked(family: Column, other: Column) -> Column:
    """Return whether every set in one ring is guaranteed to link to every set in the other."""
    return (family["name"] == other["name"]) & (
        family["ring"] + other["ring"] <= _STEPS
    )


def count_ring_links(sets: DataFrame) -> DataFrame:
    """Count, as ``n_links``, the documents linked to each set by the ``are_linked`` bound alone.

    Every such set is linked to the innermost ring, so that ring's ``lowest`` set connects them all.
    """
    ring_members = sets.where(col("family.ring") < _OUTSIDE_RINGS).select(
        "set_id", "copies", "family"
    )
    rings = (
        ring_members.groupBy("family")
        .agg(F.min("set_id").alias("lowest"), F.sum("copies").alias("copies"))
        .groupBy(col("family.name").alias("name"))
        .agg(
            sort_array(collect_list(struct("family", "lowest", "copies"))).alias(
                "rings"
            )
        )
    )
    family = col("family")
    linked_rings = F.filter("rings", lambda ring: are_linked(family, ring["family"]))
    n_documents = aggregate("rings.copies", lit(0).cast("long"), lambda acc, x: acc + x)
    n_self_links = when(are_linked(family, family), col("copies")).otherwise(0)
    return (
        join_skewed_lookup(
            ring_members.withColumn("name", family["name"]), rings, "name"
        )
        .withColumn("rings", linked_rings)
        .where(size("rings") > 0)
        .select("set_id", get("rings", 0)["lowest"], n_documents - n_self_links)
        .toDF("set_id", "lowest", "n_links")
    )
