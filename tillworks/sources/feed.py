"""Parse responses from the supplier's paginated product feed.

A response body looks like ``{"products": [{"id": 7, "stock": 12, "rating": 4.31, "weight": 2}],
"total": 1}``. A *fetch* is one pass through the feed: it requests offsets 0, 30, 60, ... until
a page reaches the total it reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, posexplode, posexplode_outer

from tillworks.functions.coercion import from_json_number
from tillworks.functions.parsing import (
    get_wrapped_json_value,
    exceeds_json_limits,
    parse_wrapped_json,
)
from tillworks.operators.frames import join_skewed_lookup, spread, with_pushdown_barrier
from tillworks.schema import ARRIVAL_ORDER, BIGINT, PRODUCT_DETAILS, Field
from tillworks.session import ALLOW_DUPLICATE_KEYS_CONF, apply_job_settings

PAGE_SIZE = 30
MEASURES = ("stock", "rating", "weight")
RECORD_KEYS = ("id", *MEASURES)

_RECORDS_SCHEMA = (
    f"array<struct<{', '.join(f'{key}: variant' for key in RECORD_KEYS)}>>"
)


def parse_pages(responses: DataFrame) -> DataFrame:
    """Parse each response's ``body`` into ``records``, ``record_count`` and ``total``.

    ``readable`` is true if the body is a JSON object with a products array and an integer total.
    Other responses have no records; ``over_limit`` flags those that may be valid JSON but exceed
    the limits of Spark's parser.
    """
    apply_job_settings(responses.sparkSession)
    if responses.sparkSession.conf.get(ALLOW_DUPLICATE_KEYS_CONF).lower() != "true":
        raise ValueError(
            f"{ALLOW_DUPLICATE_KEYS_CONF} must be true, or pages that repeat a key are lost"
        )
    parsed = with_pushdown_barrier(
        spread(responses, "page_id"), "json", parse_wrapped_json("body")
    )
    total_expr = from_json_number(
        get_wrapped_json_value("json", "total"), Field("total", BIGINT)
    )
    records_expr = f"if(total IS NULL, NULL, {get_wrapped_json_value('json', 'products', _RECORDS_SCHEMA)})"
    pages = with_pushdown_barrier(
        parsed.withColumn("total", expr(total_expr)), "records", records_expr
    )
    return pages.selectExpr(
        "* EXCEPT (json)",
        "array_size(records) AS record_count",
        "records IS NOT NULL AS readable",
        f"if(json IS NULL, {exceeds_json_limits('body')}, false) AS over_limit",
    )


def flatten_pages(pages: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode parsed ``pages`` into one row per record, with its position ``pos`` and typed values.

    A measure is 0 when its key is absent and null when its value is invalid or the record has no
    id. ``valid`` is true if all four values are non-null. With ``keep_empty``, a page without
    records is kept as one row with a null ``pos``.
    """
    explode = posexplode_outer if keep_empty else posexplode
    page_columns = [
        column for column in pages.columns if column not in ("body", "records")
    ]
    records = pages.select("*", explode("records").alias("pos", "record"))
    typed_fields = ", ".join(
        f"{from_json_number(f'record.{key}', field)} AS {field.name}"
        for key, field in zip(RECORD_KEYS, PRODUCT_DETAILS.fields, strict=True)
    )
    return with_pushdown_barrier(
        records, "typed", f"struct({typed_fields})"
    ).selectExpr(
        *page_columns,
        "pos",
        "typed.product_id",
        *(
            f"if(typed.product_id IS NULL, NULL, typed.{name}) AS {name}"
            for name in MEASURES
        ),
        " AND ".join(f"typed.{name} IS NOT NULL" for name in PRODUCT_DETAILS.columns)
        + " AS valid",
    )


def valid_readings(responses: DataFrame) -> DataFrame:
    """Return the valid records from all readable pages, with their ``ARRIVAL_ORDER`` columns."""
    records = flatten_pages(parse_pages(responses))
    return records.where("valid").select(*PRODUCT_DETAILS.columns, *ARRIVAL_ORDER)


def keep_known_products(records: DataFrame, products: DataFrame) -> DataFrame:
    """Return the records whose ``product_id`` is in the catalog."""
    return records.join(products.select("product_id"), "product_id", "left_semi")


def walk_fetches(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Replay pagination over the parsed ``pages``, returning one row per fetch and visited offset.

    Each row has the ``page_id``, ``total`` and ``record_count`` of the latest readable page at its
    ``page_skip``. If there is none, they are null and the fetch ends there, incomplete;
    ``over_limit`` flags whether a response at that offset exceeded the parser's limits. ``pages``
    is read twice, so it should be materialized.

    Following pages sequentially would put a whole fetch in one task. Instead, each response emits
    candidate offsets: 0, its own and the next. Pagination ends at the lowest candidate that has no
    page or whose page reaches its total, which is a simple aggregation.
    """
    is_valid_offset = f"page_skip >= 0 AND page_skip % {page_size} = 0"
    next_offset = f"try_add(page_skip, {page_size})"
    offsets_expr = f"explode(if({is_valid_offset}, array(0, page_skip, coalesce({next_offset}, 0)), array(0)))"
    page_struct = "struct(fetched_at, page_id, total, record_count)"
    candidates = (
        pages.withColumn("offset", expr(offsets_expr))
        .groupBy("fetch_id", "offset")
        .agg(
            expr(
                f"max({page_struct}) FILTER (WHERE readable AND page_skip = offset) AS page"
            ),
            expr("bool_or(over_limit AND page_skip = offset) AS over_limit"),
        )
        .selectExpr("fetch_id", "offset AS page_skip", "page.*", "over_limit")
    )
    end_offsets = (
        candidates.where(f"({next_offset} < total) IS NOT TRUE")
        .groupBy("fetch_id")
        .agg(F.min("page_skip").alias("end_skip"))
    )
    visited = join_skewed_lookup(candidates, end_offsets, "fetch_id").where(
        "page_skip <= end_skip"
    )
    return visited.drop("fetched_at", "end_skip")
