"""Token-group matrix for set similarity search: grouping, candidate generation and verification.

A set's overlap with any member of a group is at most its overlap with the group's token union. This
upper bound allows a whole group to be pruned without comparing its members. See Li, Yu and Koudas,
"LES3: Learning-based Exact Set Similarity Search" (2021).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from tillworks.llm.shingles import JaccardThreshold
from tillworks.operators.frames import join_skewed_lookup
from tillworks.storage.scratch import materialize

# Fixed overhead per member, in tokens. Also caps the member count of a group of small sets.
_MEMBER_WEIGHT = 256
_TOKEN_BATCH_SIZE = 4096
_GROUP_SCHEMA = "set_ids array<long>, sizes array<long>, copies array<long>, union array<long>, holds binary"


def family_sizes(sets: DataFrame, tokens_per_group: int) -> DataFrame:
    """Return each family's set count (``n_sets``) and the number of groups it needs (``parts``)."""
    n_groups = ceil(F.sum(size("tokens") + _MEMBER_WEIGHT) / tokens_per_group)
    return sets.groupBy("family").agg(
        count("*").alias("n_sets"), n_groups.alias("parts")
    )


def build_groups(
    sets: DataFrame, threshold: JaccardThreshold, tokens_per_group: int
) -> DataFrame:
    """Hash-partition the sets of each ``family`` into groups of about ``tokens_per_group`` tokens.

    ``sets`` has ``set_id``, ``size``, ``copies``, ``family`` and the ``tokens`` shared with at
    least one other set, rarest first. Each group has its ``content`` and two subsets of its union
    for prefix filtering: a member shares one of the ``probes`` with any set linked to it, and one
    of the ``keys`` with any larger linked set.
    """
    bucket = pmod(xxhash64("set_id"), col("parts"))

    def collect_prefix_tokens(min_overlap: Column) -> Column:
        prefix_length = greatest(size("tokens") - min_overlap + 1, lit(0)).cast("int")
        return array_distinct(
            flatten(collect_list(F.slice("tokens", 1, prefix_length)))
        )

    # With "family" as a separate grouping key, Spark would reuse the join's partitioning and put
    # each family in a single partition.
    groups = (
        join_skewed_lookup(sets, family_sizes(sets, tokens_per_group), "family")
        .groupBy(struct("family", bucket))
        .agg(
            F.min("family").alias("family"),
            F.min("set_id").alias("group"),
            collect_list(struct("set_id", "size", "copies", "tokens")).alias("members"),
            collect_prefix_tokens(threshold.least_overlap(col("size"))).alias("probes"),
            collect_prefix_tokens(
                threshold.least_overlap_with_larger(col("size"))
            ).alias("keys"),
        )
    )
    content = arrow_udf(_serialize_groups, _GROUP_SCHEMA)("members").alias("content")
    n_members = size("members").alias("n_members")
    return materialize(
        groups.select("group", "family", n_members, "probes", "keys", content)
    )


def pairs_within_groups(groups: DataFrame) -> DataFrame:
    """Pair each group that has more than one member with itself."""
    return groups.where("n_members > 1").select("group", col("group").alias("other"))


def pairs_with_first_group(groups: DataFrame) -> DataFrame:
    """Pair the first group of each family with every other group in that family."""
    first_groups = groups.groupBy("family").agg(F.min("group").alias("other"))
    paired = join_skewed_lookup(
        groups.select("family", "group"), first_groups, "family"
    )
    return paired.where("group != other").select("group", "other")


def pairs_across_groups(
    groups: DataFrame, is_resolved: Callable[[Column, Column], Column]
) -> DataFrame:
    """Return candidate group pairs that share a prefix token, skipping resolved family pairs.

    Families are joined before groups, so family pairs matching ``is_resolved`` are never expanded
    into their many group pairs.
    """
    probes = groups.select(explode("probes").alias("token"), "family", "group")
    keys = groups.select(explode("keys"), "family", "group").toDF(
        "token", "side", "other"
    )
    return (
        join_skewed_lookup(probes, keys.select("token", "side").distinct(), "token")
        .where(~is_resolved(col("family"), col("side")))
        .join(keys, ["token", "side"])
        .where("group != other")
        .select(greatest("group", "other"), least("group", "other"))
        .toDF("group", "other")
        .distinct()
    )


def open_groups(
    groups: DataFrame, pairs: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Find similarity links between the sets of each group pair, without emitting a row per link.

    Returns one row per linked set and group pair. ``n_links`` counts the set's links to documents
    in that pair, and ``lowest`` is the minimum set id in its connected component within the pair.
    """

    def verify_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [
                _compute_group_links(
                    _TokenGroup.read(queries), _TokenGroup.read(members), threshold
                )
                for queries, members in zip(
                    batch["queries"], batch["members"], strict=True
                )
            ]
            yield pa.record_batch(
                list(np.hstack(links)), ["set_id", "lowest", "n_links"]
            )

    contents = groups.select("group", "content")
    return (
        pairs.join(contents.toDF("other", "members"), "other")
        .join(contents.toDF("group", "queries"), "group")
        .select("queries", "members")
        .mapInArrow(verify_pairs, "set_id long, lowest long, n_links long")
    )


@dataclass(frozen=True)
class _TokenGroup:
    """A group of sets. ``holds`` is the incidence matrix of members (rows) by ``union`` tokens."""

    set_ids: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    union: np.ndarray
    holds: np.ndarray

    @staticmethod
    def read(content: pa.StructScalar) -> _TokenGroup:
        set_ids, sizes, copies, union = (
            content[field].values.to_numpy() for field in range(4)
        )
        bits = np.frombuffer(content["holds"].as_buffer(), np.uint8).reshape(
            len(set_ids), -1
        )
        return _TokenGroup(set_ids, sizes, copies, union, np.unpackbits(bits, axis=1))

    def qualifying(
        self, token_indices: np.ndarray, threshold: JaccardThreshold
    ) -> _TokenGroup:
        """Project onto the given tokens and keep the members that can still meet the threshold."""
        incidence = self.holds.take(token_indices, axis=1)
        is_candidate = threshold.is_met(
            incidence.sum(axis=1, dtype=np.int64), self.sizes
        )
        members = (
            self.set_ids[is_candidate],
            self.sizes[is_candidate],
            self.copies[is_candidate],
        )
        return _TokenGroup(*members, self.union[token_indices], incidence[is_candidate])


def _serialize_groups(groups: pa.Array) -> pa.Array:
    contents = []
    for group in groups:
        set_ids, sizes, copies, tokens = group.values.flatten()
        union, token_indices = np.unique(
            tokens.flatten().to_numpy(), return_inverse=True
        )
        incidence = np.zeros((len(tokens), len(union)), bool)
        incidence[
            np.repeat(np.arange(len(tokens)), tokens.value_lengths().to_numpy()),
            token_indices,
        ] = True
        members = (set_ids.to_numpy(), sizes.to_numpy(), copies.to_numpy())
        contents.append((*members, union, np.packbits(incidence, axis=1).tobytes()))
    list_fields = [
        (name, pa.list_(pa.int64())) for name in ("set_ids", "sizes", "copies", "union")
    ]
    return pa.array(contents, pa.struct([*list_fields, ("holds", pa.binary())]))


def _compute_group_links(
    queries: _TokenGroup, members: _TokenGroup, threshold: JaccardThreshold
) -> np.ndarray:
    """Compute the three output columns of ``open_groups`` for one pair of groups."""
    is_same_group = queries.set_ids[0] == members.set_ids[0]
    _, query_columns, member_columns = np.intersect1d(
        queries.union, members.union, assume_unique=True, return_indices=True
    )
    queries = queries.qualifying(query_columns, threshold)
    if len(queries.set_ids) == 0:
        return np.empty((3, 0), np.int64)
    members = members.qualifying(member_columns, threshold)

    overlaps = np.zeros((len(queries.set_ids), len(members.set_ids)), np.int64)
    for start in range(0, len(query_columns), _TOKEN_BATCH_SIZE):
        left, right = (
            group.holds[:, start : start + _TOKEN_BATCH_SIZE]
            for group in (queries, members)
        )
        overlaps += (left.astype(np.float32) @ right.astype(np.float32).T).astype(
            np.int64
        )
    adjacency = threshold.is_met(
        overlaps, queries.sizes[:, None] + members.sizes - overlaps
    )
    adjacency &= queries.set_ids[:, None] < members.set_ids if is_same_group else True

    set_ids = np.concatenate((queries.set_ids, members.set_ids))
    n_links = np.concatenate((adjacency @ members.copies, queries.copies @ adjacency))
    min_labels = np.concatenate(
        _propagate_min_labels(adjacency, queries.set_ids, members.set_ids)
    )
    return np.stack((set_ids, min_labels, n_links))[:, n_links > 0]


def _propagate_min_labels(
    adjacency: np.ndarray, row_labels: np.ndarray, col_labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Propagate minimum labels across the bipartite graph until convergence."""
    sentinel = np.iinfo(np.int64).max
    while True:
        row_labels = np.minimum(
            row_labels,
            np.where(adjacency, col_labels, sentinel).min(axis=1, initial=sentinel),
        )
        new_col_labels = np.minimum(
            col_labels, np.where(adjacency, row_labels[:, None], sentinel).min(axis=0)
        )
        if np.array_equal(new_col_labels, col_labels):
            return row_labels, col_labels
        col_labels = new_col_labels
