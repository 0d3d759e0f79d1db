"""The shop's data model: eight warehouse tables with their constraints, and four raw inputs.

Parquet does not enforce key, length or NOT NULL constraints, so they are declared once here and
applied to whole tables by the loading and data quality jobs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
BIGINT = LongType()
INT = IntegerType()
DATE = DateType()
PRICE = DecimalType(10, 2)
ORDER_TOTAL = DecimalType(12, 2)
RATING = DecimalType(3, 2)
WEIGHT = DecimalType(8, 2)
MONEY_SUM = DecimalType(38, 2)


@dataclass(frozen=True)
class Field:
    """A required column of a warehouse table.

    ``max_length`` is in code points, ``bounds`` is inclusive, ``default`` applies when a source
    omits the column, and ``parent`` names the table that a foreign key references.
    """

    name: str
    type: DataType
    max_length: int | None = None
    bounds: tuple[int, int] | None = None
    default: int | None = None
    parent: str | None = None


@dataclass(frozen=True)
class Table:
    """A warehouse table, whose first field is its primary key.

    ``unique`` names a text column with a case- and accent-insensitive unique constraint.
    ``control`` is the SQL expression summed as a control total to reconcile a load or copy.
    """

    name: str
    fields: tuple[Field, ...]
    control: str
    unique: str | None = None

    @property
    def key(self) -> Field:
        return self.fields[0]

    @property
    def text_key(self) -> str | None:
        """The name of the primary key if it is text, otherwise of the unique column, if any."""
        return self.key.name if self.key.type == TEXT else self.unique

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


COUNTRIES = Table(
    "countries",
    (
        Field("code", TEXT, max_length=2),
        Field("name", TEXT, max_length=100),
        Field("region", TEXT, max_length=50),
        Field("population", BIGINT, bounds=(0, 4_294_967_295)),
    ),
    control="population",
)
CATEGORIES = Table(
    "categories",
    (
        Field("id", BIGINT),
        Field("slug", TEXT, max_length=50),
        Field("name", TEXT, max_length=100),
    ),
    control="char_length(name)",
    unique="slug",
)
USERS = Table(
    "users",
    (
        Field("id", BIGINT),
        Field("name", TEXT, max_length=150),
        Field("email", TEXT, max_length=255),
        Field("country_code", TEXT, max_length=2, parent="countries"),
        Field("created_at", DATE),
    ),
    control="char_length(name)",
    unique="email",
)
PRODUCTS = Table(
    "products",
    (
        Field("id", BIGINT),
        Field("name", TEXT, max_length=255),
        Field("price", PRICE),
        Field("category_id", BIGINT, parent="categories"),
    ),
    control="price",
)
PRODUCT_DETAILS = Table(
    "product_details",
    (
        Field("product_id", BIGINT, parent="products"),
        Field("stock", INT, default=0),
        Field("rating", RATING, default=0),
        Field("weight", WEIGHT, default=0),
    ),
    control="stock",
)
ORDERS = Table(
    "orders",
    (
        Field("id", BIGINT),
        Field("user_id", BIGINT, parent="users"),
        Field("order_date", DATE),
        Field("total_amount", ORDER_TOTAL),
    ),
    control="total_amount",
)
ORDER_ITEMS = Table(
    "order_items",
    (
        Field("id", BIGINT),
        Field("order_id", BIGINT, parent="orders"),
        Field("product_id", BIGINT, parent="products"),
        Field("quantity", INT),
        Field("unit_price", PRICE),
    ),
    control="quantity * unit_price",
)
SHIPPING_REGIONS = Table(
    "shipping_regions",
    (
        Field("country_code", TEXT, max_length=2, parent="countries"),
        Field("region", TEXT, max_length=50),
        Field("shipping_zone", TEXT, max_length=10),
        Field("estimated_days", INT),
    ),
    control="estimated_days",
)

# In dependency order: parent tables precede the tables that reference them.
TABLES = {
    table.name: table
    for table in (
        COUNTRIES,
        CATEGORIES,
        USERS,
        PRODUCTS,
        PRODUCT_DETAILS,
        ORDERS,
        ORDER_ITEMS,
        SHIPPING_REGIONS,
    )
}

# Product details come from the feed; every other table comes from a CSV export.
CSV_TABLES = tuple(table for table in TABLES.values() if table is not PRODUCT_DETAILS)

RAW_SCHEMAS = {
    "export_lines": (
        "file_id bigint, line_no bigint, export_no int, table_name string, line_text string"
    ),
    "feed_pages": (
        "page_id bigint, fetch_id bigint, page_skip bigint, fetched_at timestamp_ntz, body string"
    ),
    "incoming_orders": (
        "message_id bigint, sent_at timestamp_ntz, "
        "id bigint, user_id bigint, order_date date, total_amount decimal(12,2)"
    ),
    "incoming_users": (
        "message_id bigint, sent_at timestamp_ntz, "
        "id bigint, name string, email string, country_code string, created_at date"
    ),
}

# Sort keys that define the order of raw rows.
FILE_ORDER = ("file_id", "line_no")
ARRIVAL_ORDER = ("fetched_at", "page_id", "pos")
SENT_ORDER = ("sent_at", "message_id")

# Merged rows keep these hidden columns so late-arriving data cannot overwrite newer data.
ARRIVAL_COLUMNS = "fetched_at timestamp_ntz, page_id bigint, pos int"
SENT_COLUMNS = "sent_at timestamp_ntz, message_id bigint"
