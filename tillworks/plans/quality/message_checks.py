"""Data quality checks for incoming order and account messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, nullif, when

from tillworks.functions.text import fold_case_and_accents
from tillworks.operators.frames import join_skewed_lookup, union_all
from tillworks.operators.graphs import connected_components
from tillworks.operators.integrity import count_nulls
from tillworks.schema import ORDERS, USERS
from tillworks.sources.messages import deduplicate_messages
from tillworks.sources.shop import Shop, Source
from tillworks.storage.scratch import materialize

# The id is optional for incoming accounts because it can be generated.
_REQUIRED_COLUMNS = {
    "incoming_orders": ORDERS.columns,
    "incoming_users": USERS.columns[1:],
}


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Return the null count and the first failing message for each required column."""
    shop = Shop(spark, source)
    return union_all(
        count_nulls(
            _to_presence_flags(shop.table(name), columns), columns, "message_id"
        ).select(lit(name).alias("table_name"), "*")
        for name, columns in _REQUIRED_COLUMNS.items()
    )


def account_conflict_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster incoming accounts that conflict on id or email so they can be resolved together.

    Conflicts are transitive, including through stored users. Each message is returned with its
    cluster's minimum message id, message count, stored user count and minimum stored user id.
    """
    shop = Shop(spark, source)
    messages = deduplicate_messages(
        shop.table("incoming_users").select("message_id", "id", "email")
    )
    users = shop.table("users")
    conflict_edges = materialize(
        _build_conflict_edges(messages, users, nullif("id", lit(0))).unionByName(
            _build_conflict_edges(
                messages, users, fold_case_and_accents(nullif("email", lit("")))
            )
        )
    )
    # A stored user has one id and one email, so it connects at most two groups of messages.
    user_edges = (
        conflict_edges.where(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.min("first_claimant").alias("node"),
            F.max("first_claimant").alias("other"),
        )
    )
    edges = conflict_edges.select("message_id", "first_claimant").union(
        user_edges.select("node", "other")
    )
    components = connected_components(edges)

    def with_cluster_id(df: DataFrame) -> DataFrame:
        joined = df.join(components, "node", "left")
        return joined.withColumn("cluster_id", coalesce("component", "node"))

    members = with_cluster_id(messages.select(col("message_id").alias("node")))
    accounts = members.unionByName(
        with_cluster_id(user_edges), allowMissingColumns=True
    )
    clusters = accounts.groupBy("cluster_id").agg(
        count_if(col("user_id").isNull()).alias("messages"),
        count("user_id").alias("stored_users"),
        F.min("user_id").alias("first_user_id"),
    )
    return join_skewed_lookup(members, clusters, "cluster_id").select(
        col("node").alias("message_id"), *clusters.columns
    )


def _to_presence_flags(messages: DataFrame, columns: list[str]) -> DataFrame:
    """Deduplicate messages after replacing values with non-null flags to avoid shuffling text."""
    flags = (when(col(name).isNotNull(), True).alias(name) for name in columns)
    return deduplicate_messages(messages.select("message_id", *flags))


def _build_conflict_edges(
    messages: DataFrame, users: DataFrame, conflict_key: Column
) -> DataFrame:
    """Link each message to the first message and any stored user with the same ``conflict_key``.

    One edge per message yields the same connected components as linking every pair.
    """
    message_keys = messages.select("message_id", conflict_key.alias("claimed")).dropna()
    user_keys = users.select(col("id").alias("user_id"), conflict_key.alias("claimed"))
    key_lookup = (
        message_keys.groupBy("claimed")
        .agg(F.min("message_id").alias("first_claimant"))
        .join(user_keys, "claimed", "left")
    )
    return join_skewed_lookup(message_keys, key_lookup, "claimed").drop("claimed")
