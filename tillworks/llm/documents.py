"""Shared helpers for text operators: word splitting, document keys and adding result columns.

Each operator returns the input rows with its output columns added. These replace input columns of
the same name (case-insensitive); all other columns pass through, regardless of their names.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    nullif,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from tillworks.session import apply_job_settings

DOC_KEY = ["doc", "variant"]
DOC_KEY_SCHEMA = "doc long, variant long"
SPANS_TYPE = "array<struct<start: long, stop: long>>"

_NULL_ID_SENTINEL = 2**63 - 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Apply the job settings and read a Parquet table from a corpus directory."""
    apply_job_settings(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def split_words(text: Column) -> Column:
    """Split text into non-empty words on ASCII whitespace."""
    return regexp_extract_all(text, lit(r"[^\x20\x09-\x0D]+"), 0)


def document_key() -> list[Column]:
    """Return the ``DOC_KEY`` columns, which identify and order documents.

    Ids may be null or duplicated. Null ids sort last. Rows that share an id are distinguished by a
    hash of their text, so only rows with the same id and text have the same key.
    """
    return [
        coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL)).alias("doc"),
        xxhash64(text_or_empty()).alias("variant"),
    ]


def document_id(doc: Column) -> Column:
    """Recover the original ``doc_id`` from the first column of a document key."""
    return nullif(doc, lit(_NULL_ID_SENTINEL))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's document key and ``text``, replacing null text with an empty string."""
    return docs.select(*document_key(), text_or_empty().alias("text"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating it only once even if they are filtered on."""
    fields = inline(array(struct_col))
    return df.select(
        *map(column, _passthrough_columns(df, df.select(fields).columns)), fields
    )


def with_lookup(
    df: DataFrame,
    join_keys: list[Column],
    lookup: DataFrame,
    build_struct: Callable[[Column], Column],
) -> DataFrame:
    """Left join ``lookup`` on ``join_keys`` and add the fields of ``build_struct(match)``.

    The key columns must come first in ``lookup``. ``match`` is a struct of the remaining columns,
    or null if no row matches.
    """
    prefix = unused_prefix(df)
    key_names = [f"{prefix}{i}" for i in range(len(join_keys))]
    match_name = f"{prefix}match"
    packed_lookup = lookup.select(
        *lookup.columns[: len(join_keys)], struct(*lookup.columns[len(join_keys) :])
    )
    keyed = df.withColumns(dict(zip(key_names, join_keys, strict=True)))
    joined = keyed.join(packed_lookup.toDF(*key_names, match_name), key_names, "left")
    return with_struct_fields(joined, build_struct(col(match_name))).drop(
        *key_names, match_name
    )


def with_document_lookup(
    docs: DataFrame, lookup: DataFrame, build_struct: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``with_lookup`` on ``DOC_KEY``.

    The lookup table grows with the corpus, so it is never broadcast.
    """
    return with_lookup(docs, document_key(), lookup.hint("merge"), build_struct)


def unused_prefix(df: DataFrame) -> str:
    """Return a prefix that makes temporary column names too long to collide with existing ones."""
    return "_" * max(map(len, df.columns))


def column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def _passthrough_columns(df: DataFrame, new_columns: Iterable[str]) -> list[str]:
    replaced = {name.lower() for name in new_columns}
    return [name for name in df.columns if name.lower() not in replaced]
