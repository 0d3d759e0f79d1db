"""Run read-only SQL against a loaded warehouse from any session."""

from __future__ import annotations

import re

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from tillworks.errors import StatementNotAllowedError
from tillworks.schema import TABLES
from tillworks.sources.shop import Shop, Source
from tillworks.storage.warehouse import Warehouse

CATEGORY_SALES_BY_REGION = """
SELECT
    countries.region,
    products.category_id,
    count(DISTINCT users.id) AS buyers,
    sum(quantity) AS units,
    CAST(sum(quantity * unit_price) AS DECIMAL(38, 2)) AS revenue
FROM order_items
JOIN products ON products.id = order_items.product_id
JOIN categories ON categories.id = products.category_id
JOIN (
    orders
    JOIN users ON users.id = orders.user_id
    JOIN countries
        ON countries.code COLLATE UNICODE_CI_AI = users.country_code COLLATE UNICODE_CI_AI
) ON orders.id = order_items.order_id
GROUP BY countries.region, products.category_id
"""

_METADATA_STATEMENT_PATTERN = re.compile(
    r"\s*(SHOW|DESC|DESCRIBE|EXPLAIN)\s", re.IGNORECASE
)


def query_warehouse(spark: SparkSession, root: str, statement: str) -> DataFrame:
    """Run a read-only statement against the warehouse at ``root``, exposing its tables by name.

    The currently published snapshot is registered as temporary views in an isolated session, so
    queries and concurrent loads do not interfere. Only queries, SHOW, DESCRIBE and EXPLAIN are
    allowed. This guards against mistakes but is not access control.
    """
    query_session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if query_session.conf.isModifiable(name):
            query_session.conf.set(name, value)
    warehouse = Warehouse.open(query_session, root)
    statement = statement.rstrip().rstrip(";")
    if not _METADATA_STATEMENT_PATTERN.match(statement):
        try:
            query_session._jsparkSession.sessionState().sqlParser().parseQuery(
                f"({statement}\n)"
            )
        except ParseException as error:
            raise StatementNotAllowedError(
                f"not a reading statement: {error}"
            ) from None
    for name in warehouse:
        warehouse.read(name).createTempView(name)
    return query_session.sql(statement)


def warehouse_read_only_sql(
    spark: SparkSession,
    source: Source,
    target_dir: str | None = None,
    statement: str = CATEGORY_SALES_BY_REGION,
) -> DataFrame:
    """Run read-only SQL, by default returning buyers, units and revenue by region and category.

    If the source is not already a warehouse, it is written to one first.
    """
    shop = Shop(spark, source)
    if all(shop.stored_folders(name) for name in TABLES):
        return query_warehouse(spark, str(source), statement)
    warehouse = Warehouse(spark, target_dir)
    warehouse.seed(shop.warehouse_tables())
    return query_warehouse(spark, warehouse.root, statement)
