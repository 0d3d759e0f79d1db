"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All stages
but the last return documents with the input schema preserved. See the individual operators for how
nulls, duplicate rows, empty tables and very long texts are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from tillworks.llm.bpe import BytePairCodec
from tillworks.llm.documents import column, read_table
from tillworks.llm.jaccard import drop_near_duplicates
from tillworks.llm.language import identify_languages, train_language_model
from tillworks.llm.packing import split_into_pieces, pack_pieces
from tillworks.llm.quality import evaluate_document_quality
from tillworks.llm.substrings import remove_repeated_passages
from tillworks.storage.scratch import materialized

MIN_LANGUAGE_SCORE = 0.5
# Text in a trained language compresses to 2-3 bits per byte; unfamiliar text needs 8 or more.
MAX_BITS_PER_BYTE = 6.0


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a source where most documents fail.

    Null and empty texts always fail.
    """
    evaluated_df = evaluate_document_quality(
        _rename_passthrough_columns(docs, "doc_id", "text", "source")
    )
    return _restore_columns(evaluated_df.where("kept"), docs)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently identified as one of the languages in the ``lang`` column.

    Texts with no letters are always dropped. If no document is labelled, all other texts are kept.
    """
    model = train_language_model(docs)
    if not model.trees:
        return docs.where(col("text").rlike(r"\p{L}"))
    is_known = col("score") >= MIN_LANGUAGE_SCORE
    is_known &= col("bits_per_byte") <= MAX_BITS_PER_BYTE
    return _restore_columns(
        identify_languages(_rename_passthrough_columns(docs, "text"), model).where(
            is_known
        ),
        docs,
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest ID per near-duplicate group."""
    return drop_near_duplicates(docs, n_words=5, similarity=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 20 or more words and update ``n_chars``.

    The first occurrence of each passage is kept. No row is dropped, even if its text becomes empty.
    """
    cleaned_df = _restore_columns(
        remove_repeated_passages(_rename_passthrough_columns(docs, "doc_id", "text")),
        docs,
    )
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece's token ``ids`` and sequence position."""
    pieces_df = split_into_pieces(docs, BytePairCodec.from_file())
    return pack_pieces(pieces_df.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir``, materializing each stage."""
    return _run_stages(read_table(spark, sf_dir, "documents"), STAGES, sf_dir)


@materialized
def _run_stages(docs: DataFrame, stages: list, sf_dir: str) -> DataFrame:
    """Run the stages in order and return the materialized output of the last one.

    Each intermediate result is released once the next has been materialized.
    """
    *upstream, (_, stage) = stages
    return stage(
        docs.sparkSession,
        _run_stages(docs, upstream, sf_dir) if upstream else docs,
        sf_dir,
    )


def _rename_passthrough_columns(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Rename non-input columns to their index so that an operator cannot overwrite them."""
    return docs.toDF(
        *(name if name in input_cols else str(i) for i, name in enumerate(docs.columns))
    )


def _restore_columns(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Undo ``_rename_passthrough_columns`` and select only the original columns of ``docs``."""
    names = (
        str(i) if str(i) in df.columns else name for i, name in enumerate(docs.columns)
    )
    return df.select(*map(column, names)).toDF(*docs.columns)
