"""URL filtering with explicit rules, falling back to gradient-boosted trees if no rule matches."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    greatest,
    length,
    lit,
    log1p,
    log2,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    struct,
    substring_index,
    translate,
    when,
    xxhash64,
)

from tillworks.llm.documents import (
    let,
    text_or_empty,
    unused_prefix,
    with_struct_fields,
    with_lookup,
)
from tillworks.storage.scratch import materialize, scratch_scope

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Pseudo-count that shrinks the block rate of rare host suffixes toward the overall rate.
_SUFFIX_SMOOTHING = 20


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on a host or its subdomains with the path prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """A gradient-boosted tree model and the host suffix statistics it uses as features.

    If the training data is empty or has only one class, ``trees`` is None and every URL scores
    ``block_rate``.
    """

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    block_rate: float


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the longest matching ``rule`` and its verdict.

    A URL that is null or lacks ``://`` has an empty host and path. Ties in length go to the first
    rule listed. If no rule matches, ``rule`` and ``verdict`` are null.
    """
    pages = with_struct_fields(
        pages, struct(_extract_host().alias("host"), _extract_path().alias("path"))
    )
    rule_matches = [
        when(
            rule.fits(col("host"), col("path")),
            _rule_verdict_struct(rule.name, rule.verdict),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return with_struct_fields(
        pages, coalesce(*rule_matches, _rule_verdict_struct(None, None))
    )


def train_url_model(
    labelled: DataFrame,
    max_examples: int = 200_000,
    n_trees: int = 20,
    max_depth: int = 4,
) -> UrlModel:
    """Train a classifier on ``url`` and ``verdict``, ignoring null or unrecognized verdicts.

    Suffix statistics cover all labelled rows. The trees are fitted on at most ``max_examples``
    distinct examples, chosen by lowest hash so the sample is independent of partitioning and order.
    """
    examples = labelled.where(col("verdict").isin(ALLOW, BLOCK)).select(
        text_or_empty("url").alias("url"),
        (col("verdict") == BLOCK).cast("int").alias("label"),
    )
    by_suffix = examples.groupBy(_top_level_domain().alias("suffix"))
    suffix_stats = materialize(
        by_suffix.agg(F.count("*").alias("urls"), F.sum("label").alias("blocked"))
    )
    n_urls, n_blocked = suffix_stats.agg(F.sum("urls"), F.sum("blocked")).first()
    if not n_urls:
        return UrlModel(None, suffix_stats, 0.0)
    block_rate = n_blocked / n_urls
    sample_key = xxhash64("url") / 2.0**64 + 0.5
    # Without this pre-filter, every partition would send its own top-N rows to a single task.
    candidates = examples.where(sample_key < 2 * max_examples / n_urls).distinct()
    sample = candidates.orderBy(sample_key, "url", "label").limit(max_examples)
    with scratch_scope(labelled.sparkSession):
        sample = materialize(
            _with_features(materialize(sample), "features", suffix_stats, block_rate)
        )
        if sample.select("label").distinct().count() < 2:
            return UrlModel(None, suffix_stats, block_rate)
        classifier = GBTClassifier(
            maxIter=n_trees, maxDepth=max_depth, stepSize=0.3, seed=0
        )
        return UrlModel(classifier.fit(sample), suffix_stats, block_rate)


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add the columns of ``apply_rules`` and the model's ``block_score``, from 0 to 1.

    If no rule matches, the ``verdict`` is block when the score exceeds ``threshold``. Null URLs are
    scored as empty strings, and long URLs are not truncated. Rows are scored independently, so
    duplicates get the same result and empty input returns no rows. Other columns pass through.
    """
    pages = apply_rules(pages, rules)
    if model.trees is None:
        scored = pages.withColumn("block_score", lit(model.block_rate))
    else:
        features_col, probability_col = (
            unused_prefix(pages) + name for name in ("features", "odds")
        )
        trees = (
            model.trees.copy()
            .setFeaturesCol(features_col)
            .setProbabilityCol(probability_col)
        )
        trees = trees.setRawPredictionCol("").setPredictionCol("")
        scored = (
            trees.transform(
                _with_features(pages, features_col, model.suffixes, model.block_rate)
            )
            .withColumn("block_score", vector_to_array(col(probability_col))[1])
            .drop(features_col, probability_col)
        )
    predicted = when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    return scored.withColumn("verdict", coalesce("verdict", predicted))


def lexical_features() -> dict[str, Column]:
    """Return lexical feature expressions for the ``url`` column, keyed by feature name."""
    url = text_or_empty("url")
    host = _extract_host()
    path = _extract_path()
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)

    def count(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def ratio(text: Column, pattern: str) -> Column:
        return count(text, pattern) / greatest(length(text), lit(1))

    return {
        "length": length(url),
        "host_length": length(host),
        "host_depth": count(host, r"[^.]+"),
        "host_hyphens": count(host, "-"),
        "host_digit_ratio": ratio(host, "[0-9]"),
        "host_entropy": _entropy(host),
        "path_length": length(path),
        "path_depth": count(path, "[^/]+"),
        "digit_ratio": ratio(url, "[0-9]"),
        "entropy": _entropy(url),
        "parameters": count(query, "[^&]+"),
        "extension_length": length(regexp_extract(path, r"\.([^./]*)\z", 1)),
        "suffix_length": length(_top_level_domain()),
    }


def _with_features(
    df: DataFrame, output_col: str, suffix_stats: DataFrame, block_rate: float
) -> DataFrame:
    def build_features(stats: Column) -> Column:
        n_urls, n_blocked = (
            coalesce(stats[field], lit(0)) for field in ("urls", "blocked")
        )
        smoothed_rate = (n_blocked + _SUFFIX_SMOOTHING * block_rate) / (
            n_urls + _SUFFIX_SMOOTHING
        )
        values = array(*lexical_features().values(), log1p(n_urls), smoothed_rate)
        return struct(array_to_vector(values).alias(output_col))

    return with_lookup(df, [_top_level_domain()], suffix_stats, build_features)


def _rule_verdict_struct(rule: str | None, verdict: str | None) -> Column:
    return struct(lit(rule), lit(verdict)).cast("struct<rule: string, verdict: string>")


def _extract_host() -> Column:
    host = regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _extract_path() -> Column:
    return regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, 2)


def _top_level_domain() -> Column:
    return substring_index(_extract_host(), ".", -1)


def _entropy(text: Column) -> Column:
    """Return the Shannon entropy of ``text`` in bits per character."""

    def compute_entropy(value: Column) -> Column:
        def add_term(acc: Column, character: Column) -> Column:
            probability = 1 - length(replace(value, character)) / length(value)
            return acc - probability * log2(probability)

        characters = array_distinct(regexp_extract_all(value, lit("(?s)."), 0))
        return aggregate(characters, lit(0.0), add_term)

    return let(text, compute_entropy)
