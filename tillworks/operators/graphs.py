"""Connected components and PageRank, implemented as iterative joins and aggregations.

No step collects a node's neighbours into one row or task. Results are periodically checkpointed to
shared storage to truncate the lineage, so losing an executor reruns only the last few iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from tillworks.operators.frames import join_skewed_lookup
from tillworks.storage.scratch import materialize

_CHECKPOINT_INTERVAL = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the lowest node in that component.

    ``edges`` has two columns, the endpoints of an undirected edge. The lowest node of each
    component is omitted from the result.

    This is the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The number of edges never grows, and the number of iterations is
    logarithmic in the path length.
    """
    endpoints = edges.columns
    edges = materialize(
        edges.select(greatest(*endpoints).alias("high"), least(*endpoints).alias("low"))
        .where(col("high") != col("low"))
        .distinct()
    )
    while True:
        star_edges = materialize(_small_star(_large_star(edges)))
        edges = star_edges.drop("moved")
        if star_edges.where("moved").isEmpty():
            return edges.toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's minimum neighbour, if that is lower."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    return join_skewed_lookup(edges, min_neighbours, "low", "left").select(
        "high",
        coalesce("lowest", "low").alias("low"),
        col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    is_rewired = col("low") != col("lowest")
    return (
        join_skewed_lookup(edges, min_neighbours, "high")
        .groupBy(
            when(is_rewired, col("low")).otherwise(col("high")).alias("high"),
            col("lowest").alias("low"),
        )
        .agg(bool_or(col("moved") | is_rewired).alias("moved"))
    )


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return the degree (``neighbours``) and weighted PageRank ``score`` of each ``node``.

    ``edges`` has ``node``, ``neighbour`` and ``weight``, with every edge in both directions, so
    there are no dangling nodes and the scores sum to 1.
    """
    nodes = materialize(
        edges.groupBy("node").agg(
            count("*").alias("neighbours"), F.sum("weight").alias("total_weight")
        )
    )
    probability = (col("weight") / col("total_weight")).alias("share")
    transitions = materialize(
        edges.join(nodes, "node").select("node", "neighbour", probability)
    )
    uniform_score = 1 / max(nodes.count(), 1)
    new_score = (1 - damping) * uniform_score + damping * F.sum(
        col("score") * col("share")
    )

    scores = nodes.select("node", lit(uniform_score).alias("score"))
    for iteration in range(1, iterations + 1):
        scores = (
            join_skewed_lookup(transitions, scores, "node")
            .groupBy(col("neighbour").alias("node"))
            .agg(new_score.alias("score"))
        )
        if iteration % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
    return nodes.join(scores, "node").select("node", "neighbours", "score")
