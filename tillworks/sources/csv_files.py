"""Read CSV files as numbered lines and unload tables to CSV."""

from __future__ import annotations

import logging
import re
from pathlib import PurePosixPath
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    char_length,
    col,
    collect_list,
    count,
    explode,
    left,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from tillworks.errors import ExportRefusedError
from tillworks.functions.coercion import from_text
from tillworks.functions.parsing import (
    closes_quoted_field,
    continues_quoted_field,
    opens_quoted_field,
)
from tillworks.operators.frames import small_frame
from tillworks.operators.ordered import (
    FirstAfter,
    LastBefore,
    SumBefore,
    range_partition_rows,
)
from tillworks.schema import CSV_TABLES, FILE_ORDER, RAW_SCHEMAS, TABLES, Table
from tillworks.storage import files
from tillworks.storage.scratch import materialize

log = logging.getLogger(__name__)

# Strings must round-trip exactly, so whitespace and line breaks are preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
ROWS_PER_FILE = 1_000_000
# File extensions of the compression codecs that Spark can read.
_COMPRESSION_EXTENSIONS = (".gz", ".bz2", ".zst", ".deflate", ".lz4", ".snappy")


class ExportFile(NamedTuple):
    """A file in an export; ``table_name`` is None if it matches none of the ``CSV_TABLES``."""

    export_no: int
    path: str
    file_path: str
    table_name: str | None


def read_text_lines(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    """Recursively read ``paths`` as text lines, each with its file path and block offset."""
    return reader.text(paths, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_block_start").alias("block_start"),
        col("value").alias("line_text"),
    )


def to_csv_lines(raw_lines: DataFrame) -> DataFrame:
    """Add ``line_no`` and ``file_id`` to the output of ``read_text_lines`` and strip line endings.

    ``file_id`` is a hash of the file path.
    """
    sequenced_lines = _with_scan_sequence(raw_lines).withColumn(
        "file_id", xxhash64("file_path")
    )
    return _strip_line_endings(_number_lines(materialize(sequenced_lines)))


def extract_partition_value(name: str) -> Column:
    """Extract the value of a ``<name>=<number>`` partition folder from ``file_path``, or null."""
    return regexp_extract("file_path", rf".*/{name}=(-?[0-9]+)/", 1).try_cast("bigint")


def list_export_files(spark: SparkSession, folder: str) -> list[ExportFile]:
    """List the files under ``folder`` in export order, skipping empty and hidden files.

    A table's files are ``orders.csv``, ``orders-2.csv`` or any ``*.csv`` at any depth under an
    ``orders`` folder, optionally compressed. Multiple exports go in ``export_no=<number>`` folders;
    all other files belong to export 1. Only the path relative to ``folder`` is considered.
    """
    root = PurePosixPath(files.qualify(spark, folder))
    listing = spark.read.load(
        files.escape_glob(folder), "binaryFile", recursiveFileLookup=True
    )
    export_files = []
    for path, file_path in listing.select("path", "_metadata.file_path").collect():
        relative_path = PurePosixPath(path).relative_to(root)
        export_numbers = re.findall(
            r"/export_no=(-?[0-9]+)(?=/)", f"/{relative_path}"
        ) or [1]
        export_files.append(
            ExportFile(
                int(export_numbers[-1]),
                path,
                file_path,
                _infer_table_name(relative_path),
            )
        )
    return sorted(export_files)


def read_export_folder(
    spark: SparkSession, folder: str, newest_only: bool = False, multiline: bool = True
) -> DataFrame:
    """Read the files from ``list_export_files`` once, as numbered lines for the ``exports`` module.

    Files that match no table are logged and skipped. With ``multiline``, quoted fields may contain
    line breaks, as in standard CSV; otherwise every line is a record.
    """
    export_files = list_export_files(spark, folder)
    export_files = [
        file
        for file in export_files
        if file.export_no == export_files[-1].export_no or not newest_only
    ]
    for file in export_files:
        if not file.table_name:
            log.warning(
                "%s is ignored: it is no CSV file of a table that exports fill",
                file.path,
            )
    table_files = [file for file in export_files if file.table_name]
    if not table_files:
        return small_frame(spark, [], RAW_SCHEMAS["export_lines"])

    file_metadata = small_frame(
        spark,
        [
            (file_id, file.file_path, file.export_no, file.table_name)
            for file_id, file in enumerate(table_files, 1)
        ],
        "file_id bigint, file_path string, export_no int, table_name string",
    )
    sequenced_lines = _with_scan_sequence(
        read_text_lines(
            spark.read, [files.escape_glob(file.path) for file in table_files]
        )
    )
    enriched_lines = sequenced_lines.join(file_metadata, "file_path").drop("file_path")
    lines = _number_lines(
        materialize(enriched_lines, partition_by=["export_no", "table_name"])
    )
    return _strip_line_endings(_merge_multiline_records(lines) if multiline else lines)


def unload_table(df: DataFrame, folder: str) -> None:
    """Write ``df`` to a new folder as CSV files with a header.

    Values may contain line breaks, which makes the files unsplittable, so rows per file are capped.
    """
    writer = df.write.options(
        **_CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.csv(folder)


def read_unloaded_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read the output of ``unload_table`` by header name and cast it to the table's schema.

    Reading fails on a mismatched header, a row with the wrong field count or an invalid value.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    columns = []
    for field in table.fields:
        # Stored values are never null, but Spark's CSV reader returns null for empty strings.
        text_expr = f"coalesce({field.name}, '')"
        error_expr = f"raise_error('invalid value for {table.name}.{field.name}: ' || {text_expr})"
        columns.append(
            f"coalesce({from_text(text_expr, field)}, {error_expr}) AS {field.name}"
        )
    return reader.csv(folder).selectExpr(columns)


def _infer_table_name(path: PurePosixPath) -> str | None:
    """Infer a CSV file's target table from its name or, failing that, its nearest table folder."""
    match = re.fullmatch(r"([^-]*).*(?i:\.csv)(\..*)?", path.name, re.DOTALL)
    candidates = [match[1], *reversed(path.parent.parts)] if match else []
    table = next((TABLES[name] for name in candidates if name in TABLES), None)
    if table not in CSV_TABLES:
        return None
    if match[2] and match[2] not in _COMPRESSION_EXTENSIONS:
        raise ExportRefusedError(
            f"{path} seems to hold {table.name}, but cannot be read"
        )
    return table.name


def _with_scan_sequence(raw_lines: DataFrame) -> DataFrame:
    """Add a scan-order ``sequence``. Materialize it, as a rescan may split files differently."""
    return raw_lines.withColumn("sequence", monotonically_increasing_id())


def _number_lines(sequenced_lines: DataFrame) -> DataFrame:
    """Convert the ``sequence`` within each file block to a ``line_no`` within the file.

    A large file is read by many tasks, so block offsets are derived from cumulative line counts.
    """
    block_keys = ["file_id", "block_start"]
    block_stats = sequenced_lines.groupBy(block_keys).agg(
        F.max("sequence").alias("last_sequence"), count("*").alias("lines")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("block_start")
    )
    offsets = block_stats.select(
        *block_keys, (last_line_no - col("last_sequence")).alias("shift")
    )
    return (
        sequenced_lines.join(materialize(offsets), block_keys)
        .withColumn("line_no", col("sequence") + col("shift"))
        .drop("block_start", "sequence", "shift")
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge each record with quoted line breaks into one row, keeping its first line number."""
    quoted_lines = lines.where(col("line_text").contains('"'))
    if quoted_lines.where(opens_quoted_field("line_text")).isEmpty():
        return lines
    span_lines = materialize(
        _record_spans(quoted_lines).select(
            "file_id", "first", explode(sequence("first", "last")).alias("line_no")
        )
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))["line_text"]
    records = materialize(
        lines.join(span_lines, list(FILE_ORDER))
        .groupBy("export_no", "table_name", "file_id", "first")
        .agg(array_join(sorted_lines, "\n").alias("line_text"))
        .withColumnRenamed("first", "line_no")
    )
    return lines.join(span_lines, list(FILE_ORDER), "left_anti").unionByName(records)


def _record_spans(lines: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` line numbers of each multiline record.

    A quoted field runs from its opening line to the next line that cannot continue it. If that line
    does not close it properly, the opening quote is unmatched and only its own line is malformed.
    Some lines could both close and open a field, chaining candidate spans together; every other
    span in such a chain is a record.
    """
    boundaries = materialize(
        lines.where(f"NOT {continues_quoted_field('line_text')}").selectExpr(
            *FILE_ORDER,
            f"{opens_quoted_field('line_text')} AS opens",
            f"{closes_quoted_field('line_text')} AS closes",
        )
    )
    is_candidate_span = col("opens") & col("next.closes")
    return (
        range_partition_rows(boundaries, ["line_no"], group_by=["file_id"])
        .with_columns(
            place=SumBefore(lit(1)), next=FirstAfter(struct("line_no", "closes"))
        )
        .with_columns(
            chain_start=LastBefore(when(~is_candidate_span, col("place") + 1))
        )
        .rows.where(
            is_candidate_span & ((col("place") - zeroifnull("chain_start")) % 2 == 0)
        )
        .selectExpr("file_id", "line_no AS first", "next.line_no AS last")
    )


def _strip_line_endings(lines: DataFrame) -> DataFrame:
    text = col("line_text")
    stripped = when(text.endswith("\r"), left(text, char_length(text) - 1)).otherwise(
        text
    )
    return lines.withColumn("line_text", stripped)
