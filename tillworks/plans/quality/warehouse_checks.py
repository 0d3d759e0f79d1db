"""Data quality checks for warehouse tables: row counts, foreign keys and column values."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from decimal import Decimal
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import DecimalType

from tillworks.operators.controls import verify_tables
from tillworks.operators.frames import small_frame, union_all
from tillworks.operators.integrity import normalize_key, count_violations, find_orphans
from tillworks.schema import DATE, TABLES, TEXT, Field
from tillworks.session import map_concurrently
from tillworks.sources.shop import Shop, Source
from tillworks.storage.warehouse import Version, Warehouse

# Values that are valid for the column type but are almost always errors or placeholders.
_PLAUSIBILITY_CHECKS = {
    "products": {"no_price": "price <= 0", "placeholder_price": "price = 99999999.99"},
    "product_details": {
        "negative_stock": "stock < 0",
        "rating_off_scale": "rating < 0 OR rating > 5",
        "no_weight": "weight <= 0",
    },
    "orders": {
        "negative_total": "total_amount < 0",
        "before_signup": "order_date < created_at",
    },
    "order_items": {"no_quantity": "quantity = 0", "no_price": "unit_price <= 0"},
}

# Profiling identifies a column by its index in this list to keep the grouping keys small.
_COLUMNS = [(name, field) for name, table in TABLES.items() for field in table.fields]
_PROFILE_VALUE_COLUMNS = ("lowest", "highest", "top_value")


def table_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row count of each of the eight tables, flagging empty ones."""
    return verify_tables(Shop(spark, source).warehouse_tables()).drop("control_total")


def warehouse_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each column's range, distinct count and mode to reveal placeholders and skew.

    Values are compared exactly and returned as strings; ties for the mode go to the lowest value.
    Each column is scanned once, with partial aggregation before the shuffle. Numbers and dates
    are encoded as integers for counting, and only the reported values are converted to strings.
    """
    shop = Shop(spark, source)
    tables = {name: shop.table(name) for name in TABLES}
    text_stats = _profile_columns(
        _unpivot_tables(tables, lambda field: field.type == TEXT)
    )
    numeric_stats = _profile_columns(
        _unpivot_tables(tables, lambda field: field.type != TEXT)
    )
    numeric_stats = numeric_stats.withColumns(
        {name: expr(_decode_value_sql(name)) for name in _PROFILE_VALUE_COLUMNS}
    )
    column_metadata = [
        (index, name, field.name) for index, (name, field) in enumerate(_COLUMNS)
    ]
    columns = small_frame(
        spark, column_metadata, "column_no int, table_name string, column_name string"
    )
    return (
        columns.join(text_stats.union(numeric_stats), "column_no", "left")
        .drop("column_no")
        .fillna(0)
    )


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return every orphaned row, once per violated foreign key."""
    tables = Shop(spark, source).warehouse_tables()
    return union_all(
        find_orphans(
            tables[child.name], foreign_key, tables[foreign_key.parent]
        ).select(
            lit(child.name).alias("child_table"),
            lit(foreign_key.name).alias("child_column"),
            col(child.key.name).cast("string").alias("child_key"),
            lit(foreign_key.parent).alias("parent_table"),
            col(foreign_key.name).cast("string").alias("missing_value"),
        )
        for child in TABLES.values()
        for foreign_key in child.foreign_keys
    )


def check_plausibility(spark: SparkSession, source: Source) -> DataFrame:
    """Count rows that pass load validation but would distort a report, such as ratings above 5."""
    shop = Shop(spark, source)
    tables = {name: shop.table(name) for name in _PLAUSIBILITY_CHECKS}
    tables["orders"] = tables["orders"].join(shop.users, "user_id", "left")
    return union_all(
        count_violations(
            tables[name],
            {rule: expr(sql) for rule, sql in rules.items()},
            TABLES[name].key.name,
        ).select(lit(name).alias("table_name"), "*")
        for name, rules in _PLAUSIBILITY_CHECKS.items()
    )


def orphan_cascade(
    spark: SparkSession, source: Source, target_dir: str | None = None
) -> DataFrame:
    """Write a warehouse that satisfies every foreign key constraint.

    A row whose parent is missing (``orphan``) or was itself removed (``cascaded``) goes to the
    table ``<name>_quarantine`` with that reason. Returns each table's row counts before and after.
    """
    shop = Shop(spark, source)
    warehouse = Warehouse(spark, target_dir)
    staged: dict[str, Version] = {}
    sorter = TopologicalSorter(
        {
            name: [key.parent for key in table.foreign_keys]
            for name, table in TABLES.items()
        }
    )
    sorter.prepare()
    while ready := sorter.get_ready():
        staged |= map_concurrently(
            spark, partial(_stage_by_outcome, warehouse, shop, staged), ready
        )
        sorter.done(*ready)

    release = {}
    for name, version in staged.items():
        release[name] = warehouse.partition(version, "fate", "kept").showing(
            TABLES[name].columns
        )
        release[f"{name}_quarantine"] = warehouse.partition(version, "fate", "removed")
    warehouse.publish(release)
    return union_all(
        warehouse.read_version(version).agg(
            lit(name).alias("table_name"),
            count("*").alias("rows_before"),
            count_if(col("reason") == "orphan").alias("orphans"),
            count_if(col("reason") == "cascaded").alias("cascaded"),
            count_if(col("fate") == "kept").alias("rows_after"),
        )
        for name, version in staged.items()
    )


def _unpivot_tables(
    tables: Mapping[str, DataFrame], wanted: Callable[[Field], bool]
) -> DataFrame:
    """Unpivot the columns matching ``wanted`` into rows of ``column_no`` and ``value``."""
    unpivoted = []
    for name, df in tables.items():
        if struct_exprs := [
            _encode_value_sql(name, field)
            for field in TABLES[name].fields
            if wanted(field)
        ]:
            unpivoted.append(df.selectExpr(f"inline(array({', '.join(struct_exprs)}))"))
    return union_all(unpivoted)


def _encode_value_sql(table_name: str, field: Field) -> str:
    """Build SQL for a (column_no, value) struct, encoding non-text as order-preserving integers."""
    if isinstance(field.type, DecimalType):
        numeric_sql = f"{field.name} * {10**field.type.scale}"
    else:
        numeric_sql = f"unix_date({field.name})" if field.type == DATE else field.name
    value_sql = field.name if field.type == TEXT else f"bigint({numeric_sql})"
    return f"struct({_COLUMNS.index((table_name, field))} AS column_no, {value_sql} AS value)"


def _decode_value_sql(encoded_col: str) -> str:
    """Build SQL that decodes an ``_encode_value_sql`` integer to its original value as a string."""
    decode_exprs = {}
    for index, (_, field) in enumerate(_COLUMNS):
        if field.type == DATE:
            decode_exprs[index] = f"date_from_unix_date(int({encoded_col}))"
        elif isinstance(field.type, DecimalType):
            decode_exprs[index] = (
                f"{encoded_col} * {Decimal(10) ** -field.type.scale:f}"
            )
    branches = " ".join(
        f"WHEN {index} THEN string({sql})" for index, sql in decode_exprs.items()
    )
    return f"CASE column_no {branches} ELSE string({encoded_col}) END"


def _profile_columns(unpivoted: DataFrame) -> DataFrame:
    """Compute each column's counts, min, max and mode. Null counts as a value and sorts first.

    Spark uses a sort-based aggregate for structs, so a column's values with the same frequency
    are first reduced to one row. That leaves O(sqrt(n)) rows to sort for a column of n rows.
    """
    frequency_groups = (
        unpivoted.groupBy("column_no", "value")
        .count()
        .groupBy("column_no", "count", isnull("value"))
        .agg(
            count("*").alias("tied"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    return frequency_groups.groupBy("column_no").agg(
        F.sum(col("count") * col("tied")).alias("row_count"),
        F.sum("tied").alias("distinct_values"),
        F.min(struct("low"))["low"].alias("lowest"),
        F.max("high").alias("highest"),
        min_by("low", struct(-col("count"), "low")).alias("top_value"),
        F.max("count").alias("top_count"),
    )


def _stage_by_outcome(
    warehouse: Warehouse, shop: Shop, staged_parents: dict[str, Version], name: str
) -> Version:
    """Stage a table in a single write, with valid and quarantined rows in separate partitions."""
    table = TABLES[name]
    df = shop.table(name)
    is_orphan = is_cascaded = lit(False)
    for foreign_key in table.foreign_keys:
        parent = TABLES[foreign_key.parent]
        key_col = f"{parent.name}_key"
        outcome_col = f"{parent.name}_fate"
        parent_df = warehouse.read_version(staged_parents[parent.name])
        parent_outcomes = parent_df.select(
            normalize_key(parent_df, parent.key.name), "fate"
        ).toDF(key_col, outcome_col)
        df = df.join(
            parent_outcomes, normalize_key(df, foreign_key.name) == col(key_col), "left"
        )
        is_orphan |= col(outcome_col).isNull()
        is_cascaded |= col(outcome_col) == "removed"
    reason = when(is_orphan, "orphan").when(is_cascaded, "cascaded")
    outcome = when(reason.isNull(), "kept").otherwise("removed")
    classified = df.select(
        *table.columns, reason.alias("reason"), outcome.alias("fate")
    )
    return warehouse.stage(name, classified, partition_by=["fate"])
