"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

Documents with identical shingles are deduplicated into one set, and sets with too many unique
shingles to match any other set are pruned. The rest are partitioned into groups of similar sets. A
set is compared with a group's members only if its overlap with the group's token union is large
enough to meet the threshold.
"""

from __future__ import annotations

from operator import eq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    least,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    struct,
    to_json,
    zeroifnull,
)

from tillworks.llm.documents import (
    DOC_KEY,
    column,
    document_id,
    document_key,
    select_keyed_texts,
    with_document_lookup,
)
from tillworks.llm.rings import are_linked, in_rings, count_ring_links
from tillworks.llm.shingles import JaccardThreshold, with_shingles
from tillworks.llm.token_groups import (
    build_groups,
    family_sizes,
    open_groups,
    pairs_across_groups,
    pairs_with_first_group,
    pairs_within_groups,
)
from tillworks.operators.frames import join_skewed_lookup, spread
from tillworks.operators.graphs import connected_components
from tillworks.storage.scratch import materialize, materialized

GROUP_TOKENS = 1 << 17

_SET_KEY = ["size", "digest"]


def link_near_duplicates(
    docs: DataFrame,
    n_words: int = 5,
    similarity: float = 0.8,
    count_links: bool = True,
    group_tokens: int = GROUP_TOKENS,
) -> DataFrame:
    """Link documents whose sets of ``n_words`` shingles have at least the given Jaccard similarity.

    Adds ``n_shingles``, ``component_id`` (the minimum ``doc_id`` in the connected component),
    ``is_first`` (true for that document) and ``n_links`` (the number of other rows linked
    directly). In a large family, links between close duplicates are counted per ring; more distant
    duplicates are compared by pairs of groups. If ``count_links`` is false, sets already known to
    be connected are not compared. ``group_tokens`` limits group size and does not affect the
    result.

    Null or empty text has no shingles and no links, and long text is not truncated. The threshold
    is inclusive. Null ids sort last, and texts that share an id are ordered by their hash.
    Duplicate rows count as copies of each other. Empty input produces empty output.
    """
    results = _compute_components(
        docs, n_words, JaccardThreshold.at(similarity), count_links, group_tokens
    )
    return with_document_lookup(docs, results, lambda result: result)


def drop_near_duplicates(
    docs: DataFrame, n_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the row with the minimum id, unchanged, from each ``link_near_duplicates`` component.

    Ties between rows with the same id and text go to the row whose other columns sort first.
    """
    results = _compute_components(
        docs, n_words, JaccardThreshold.at(similarity), False, GROUP_TOKENS
    )
    tiebreaker = to_json(
        struct(*(column(name) for name in docs.columns if name != "text"))
    )
    keyed = docs.select(
        *document_key(), tiebreaker.alias("others"), struct("*").alias("row")
    )
    row_number = F.row_number().over(Window.partitionBy(*DOC_KEY).orderBy("others"))
    deduplicated = keyed.withColumn("place", row_number).where("place = 1")
    return deduplicated.join(results.where("is_first"), DOC_KEY, "left_semi").select(
        "row.*"
    )


@materialized
def _compute_components(
    docs: DataFrame,
    n_words: int,
    threshold: JaccardThreshold,
    count_links: bool,
    group_tokens: int,
) -> DataFrame:
    """Compute near-duplicate components, returning one row per document key."""
    texts = select_keyed_texts(docs)
    documents = _summarize_shingle_sets(spread(texts, *DOC_KEY), n_words, threshold)
    sets = materialize(
        documents.where("size > 0")
        .groupBy(*_SET_KEY, "is_loner")
        .agg(F.min(struct(*DOC_KEY)).alias("first"), F.sum("rows").alias("copies"))
        .where("copies > 1 OR NOT is_loner")
        .withColumn("set_id", monotonically_increasing_id())
    )
    candidates = _find_candidate_sets(
        texts, sets.where(~col("is_loner")), n_words, threshold
    )
    find_components = (
        _components_with_link_counts if count_links else _components_without_link_counts
    )
    linked = sets.join(
        find_components(candidates, threshold, group_tokens), "set_id", "left"
    )
    linked = materialize(
        linked.withColumn("component", coalesce("component", "set_id"))
    )

    representatives = linked.groupBy("component").agg(F.min("first").alias("leader"))
    doc_key = struct(*DOC_KEY)
    representative = coalesce("leader", doc_key)
    columns = {
        "n_shingles": col("size"),
        "component_id": document_id(representative["doc"]),
        "is_first": representative == doc_key,
    }
    if count_links:
        columns["n_links"] = zeroifnull("n_links") + zeroifnull(col("copies") - 1)
    joined = documents.join(
        join_skewed_lookup(linked, representatives, "component"), _SET_KEY, "left"
    )
    return joined.select(
        *DOC_KEY, *(value.alias(name) for name, value in columns.items())
    )


@materialized
def _summarize_shingle_sets(
    texts: DataFrame, n_words: int, threshold: JaccardThreshold
) -> DataFrame:
    """Return each document's set key and ``rows`` count, flagging sets that cannot match another.

    Uses prefix filtering. A set's prefix is its smallest tokens: as many as a matching set may
    lack, plus a margin. The prefixes of linked sets overlap by at least the smaller of their
    margins, so a set with fewer prefix tokens in any other prefix is flagged ``is_loner``. This
    check needs only a subset of the tokens.
    """

    def prefix_margin(size: Column) -> Column:
        return least(threshold.least_overlap(size), floor(size / 8) + 16)

    size = col("size")
    min_overlap = threshold.least_overlap(col("size"))
    prefix_size = size - min_overlap + prefix_margin(size)
    prefix = F.slice("tokens", 1, prefix_size.cast("int"))
    prefixes = materialize(with_shingles(texts, n_words).withColumn("tokens", prefix))
    isolated_flags = (
        prefixes.select(*_SET_KEY, explode("tokens").alias("token"))
        .groupBy("token")
        .agg(
            *(F.min(name).alias(name) for name in _SET_KEY),
            F.max("digest").alias("last_digest"),
        )
        .where("digest = last_digest")
        .groupBy(*_SET_KEY)
        .agg((prefix_size - count("*") < prefix_margin(min_overlap)).alias("is_loner"))
    )
    documents = prefixes.groupBy(*DOC_KEY, *_SET_KEY).agg(count("*").alias("rows"))
    return join_skewed_lookup(documents, isolated_flags, _SET_KEY, "left").fillna(
        {"is_loner": False}
    )


@materialized
def _find_candidate_sets(
    texts: DataFrame, sets: DataFrame, n_words: int, threshold: JaccardThreshold
) -> DataFrame:
    """Return sets with enough shared ``tokens`` (rarest first) for a link, and their ``family``.

    The family id is the smallest of a set's typical tokens, which exclude those much rarer than its
    median token. Tokens introduced by a near duplicate's edits are rare, so they seldom change its
    family.
    """
    # The sets grow with the corpus, so always use a shuffle join.
    representative_texts = texts.join(
        sets.select("first.*", "set_id").hint("merge"), DOC_KEY
    ).dropDuplicates(DOC_KEY)
    shingled = materialize(
        with_shingles(representative_texts.select("set_id", "text"), n_words)
    )
    set_tokens = shingled.select("set_id", explode("tokens").alias("token"))
    shared_tokens = set_tokens.groupBy("token").count().where("count > 1")
    ranked = sort_array(collect_list(struct("count", "token"))).alias("ranked")
    median_count = col("ranked")[shiftright(F.size("ranked"), 1)]["count"]
    typical_tokens = F.filter(
        "ranked", lambda entry: 2 * entry["count"] >= median_count
    )
    return (
        join_skewed_lookup(set_tokens, shared_tokens, "token")
        .groupBy("set_id")
        .agg(ranked)
        .join(sets, "set_id")
        .where(F.size("ranked") >= threshold.least_overlap(col("size")))
        .select(
            "set_id",
            "size",
            "copies",
            "ranked.token",
            array_min(typical_tokens["token"]),
        )
        .toDF("set_id", "size", "copies", "tokens", "family")
    )


def _components_with_link_counts(
    sets: DataFrame, threshold: JaccardThreshold, group_tokens: int
) -> DataFrame:
    """Return the ``component`` and ``n_links`` of each linked set."""
    sets = in_rings(
        sets, family_sizes(sets, group_tokens).where("parts > 1"), threshold
    )
    groups = build_groups(sets, threshold, group_tokens)
    groups_to_verify = groups.where(~are_linked(col("family"), col("family")))
    pairs = pairs_within_groups(groups_to_verify).union(
        pairs_across_groups(groups, are_linked)
    )
    links = materialize(
        open_groups(groups, pairs, threshold).union(count_ring_links(sets))
    )
    counts = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    return counts.join(_components_from_links(links), "set_id", "left")


def _components_without_link_counts(
    sets: DataFrame, threshold: JaccardThreshold, group_tokens: int
) -> DataFrame:
    """Return each linked set's ``component``, comparing within families, then across components."""
    groups = build_groups(sets, threshold, group_tokens)
    pairs = pairs_within_groups(groups).union(pairs_with_first_group(groups))
    family_components = _components_from_links(open_groups(groups, pairs, threshold))

    family = coalesce("component", "set_id")
    regrouped = sets.join(family_components, "set_id", "left").withColumn(
        "family", family
    )
    groups = build_groups(regrouped, threshold, group_tokens)
    cross_links = open_groups(groups, pairs_across_groups(groups, eq), threshold)
    return _components_from_links(
        cross_links.select("set_id", "lowest").union(family_components)
    )


def _components_from_links(links: DataFrame) -> DataFrame:
    return connected_components(links.select("set_id", "lowest")).toDF(
        "set_id", "component"
    )
