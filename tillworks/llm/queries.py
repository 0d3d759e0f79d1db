"""Queries that apply each operator to a full corpus table, reporting long texts as digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_list,
    concat_ws,
    count_if,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from tillworks.llm.bpe import BytePairCodec, round_trip
from tillworks.llm.chat import (
    DEFAULT_TEMPLATE,
    PART_CHARS,
    expand_replies,
    trainable_text,
)
from tillworks.llm.documents import read_table, text_or_empty, with_struct_fields
from tillworks.llm.jaccard import link_near_duplicates
from tillworks.llm.language import identify_languages, train_language_model
from tillworks.llm.packing import split_into_pieces, pack_pieces
from tillworks.llm.quality import evaluate_document_quality
from tillworks.llm.substrings import remove_repeated_passages
from tillworks.llm.suffixes import remove_repeated_bytes
from tillworks.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_rules,
    classify_urls,
    train_url_model,
)
from tillworks.operators.frames import spread

# Explicit allowlist and blocklist rules for sections of the crawl.
SITE_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def chat_example_digests(turns: DataFrame, part_chars: int = PART_CHARS) -> DataFrame:
    """Format conversations as examples, then hash the turns and trainable text parsed from them.

    SHA-256 cannot be computed in parts, so each conversation's text is concatenated into one row.
    """
    examples = expand_replies(turns, part_chars=part_chars)
    # Summarize short conversations separately so that their examples avoid a second shuffle.
    return _summarize_examples(examples.where("NOT is_split")).union(
        _summarize_examples(examples.where("is_split"))
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the 75% that are not ``held_out``."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = _read_documents(spark, data_dir)
    predictions = identify_languages(docs, train_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    codec = BytePairCodec.from_file(folder=tokenizer_dir)
    return with_struct_fields(
        _read_documents(spark, data_dir), round_trip(col("text"), codec)
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _sha256(array_join(col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        _sha256(col("decoded")).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, and whether it and its source pass the rules."""
    return evaluate_document_quality(read_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "rules_failed", "host_failure_rate", "host_blocked"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at 0.9 Jaccard similarity on 3-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    components = link_near_duplicates(docs, n_words=3, similarity=0.9)
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL, using the URLs that match a rule as training data for the rest."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    model = train_url_model(apply_rules(pages, SITE_RULES))
    classified = classify_urls(pages, SITE_RULES, model)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def repeated_passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 20-word windows that occur earlier in the corpus."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=20
    )
    retained_text = _normalize_whitespace(text_or_empty())
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _sha256(retained_text).alias("kept_sha256")
    )


def repeated_byte_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 200-byte substrings that occur anywhere else."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), length=200
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        _sha256(col("kept_bytes")).alias("kept_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return the placement of each piece."""
    codec = BytePairCodec.from_file(folder=tokenizer_dir)
    pieces = split_into_pieces(_read_documents(spark, data_dir), codec)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def _summarize_examples(examples: DataFrame) -> DataFrame:
    def concat_ordered(order_col: str, text: Column) -> Column:
        parts = collect_list(when(text != "", struct(order_col, text.alias("text"))))
        return array_join(sort_array(parts)["text"], "")

    parsed = examples.select(
        *("conv_id", "n_turns", "offset"),
        when(col("is_last"), DEFAULT_TEMPLATE.parse(col("text"))).alias("turns"),
        trainable_text().alias("reply"),
        length("text").alias("n_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    per_conversation = parsed.withColumn("lines", array_join(lines, "")).groupBy(
        "conv_id"
    )
    return per_conversation.agg(
        F.sum(array_size("turns")).alias("n_turns"),
        _sha256(concat_ordered("offset", col("lines"))).alias("turns_sha256"),
        F.sum(length("reply")).alias("loss_chars"),
        _sha256(concat_ordered("n_turns", col("reply"))).alias("loss_sha256"),
        F.sum("n_chars").alias("formatted_chars"),
        count_if(col("offset") == 0).alias("n_examples"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents"), "doc_id")


def _normalize_whitespace(text: Column) -> Column:
    """Trim and collapse whitespace. The regex skips single spaces, which are the common case."""
    return trim(regexp_replace(text, r"\s(?:\s+|(?<! ))", " "))


def _sha256(value: Column) -> Column:
    return sha2(value, 256)
