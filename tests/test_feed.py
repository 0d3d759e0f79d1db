"""Tests for product feed parsing (against Python's JSON parser) and fetching from a fake service."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.made_up import make_fake_urlopen
from tests.support import rows, sorted_rows
from tillworks.errors import FeedUnreachableError
from tillworks.operators.frames import small_frame
from tillworks.plans.loading.enrichment import feed_failed_fetches
from tillworks.plans.loading.feed_jobs import (
    fetch_live_feed,
    land_feed,
    summarize_fetches,
)
from tillworks.schema import RAW_SCHEMAS
from tillworks.sources import feed_client
from tillworks.sources.feed import MEASURES, flatten_pages, parse_pages
from tillworks.sources.feed_client import http_transport
from tillworks.storage.warehouse import Warehouse

# Synthetic test data: edge cases and deliberately malformed JSON.
JSON_VALUES = [
    *"7 -0 5.0 1e0 1E2 4.495 4.495e0 449.5e-2 -4.495 9.994 9.995 0.004 999999.995".split(),
    *"2147483647 2147483648 9223372036854775807 9223372036854775808 1e999 1e-999".split(),
    *'null true "7" "" [7] {"id":7} 4.4949999999999999999 4.4949999999999999999e0'.split(),
    "4.494" + "9" * 60,
    "1" + "0" * 60,
    *"44949999999999999999e-19 4494999999999.9999999e-12 4494999999.999999999E-9".split(),
    *"44950000000000000000e-19 0.00000000000000000044949999999999999999e19".split(),
]
RECORDS = [
    *(f'{{"id":{value},"stock":1}}' for value in JSON_VALUES),
    *(
        f'{{ "id" : 1, "{key}" :\n{value} }}'
        for key in MEASURES
        for value in JSON_VALUES
    ),
    *JSON_VALUES,
    '{"id":1,"stock":2,"stock":3}',
    '{"ID":1}',
    '{"\\u0069d":1,"Stock":5,"depot":{"id":2,"stock":null},"note":"\\"rating\\":9"}',
    '"{\\"id\\":1}"',
    "{}",
]
RESPONSE_BODIES = [
    f'{{"products":[{",".join(RECORDS)}],"total":1}}',
    *(f'{{"products":[{{"id":1}}],"total":{value}}}' for value in JSON_VALUES),
    *(f'{{"products":{value},"total":1}}' for value in ['"[1]"', "{}", "null", "[]"]),
    *(
        '{"products":[{"id":1}],"total":1}' + suffix
        for suffix in [" \n", " x", "]", ",1", "}", "{}"]
    ),
    '{"products":[{"id":1}],"total":1},"end of body"] garbage',
    '[{"products":[{"id":1}],"total":1}]',
    '{"products":[{"id":1},],"total":1}',
    '{"products":[{"id":01}],"total":1}',
    "{'products':[{'id':1}],'total':1}",
    '{"products":[{"id":1}]}',
    '{"total":1,"products":[{"id":1}',
    "",
    None,
]


def parse_integer(value, bits):
    return (
        value
        if type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
        else None
    )


def parse_amount(value, limit):
    if type(value) not in (int, Decimal) or abs(value) >= limit:
        return None
    rounded = Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return rounded if abs(rounded) < limit else None


def reference_parse_feed(body):
    try:
        document = json.loads(body, parse_float=Decimal)
        is_valid_page = (
            type(document["products"]) is list
            and parse_integer(document["total"], 64) is not None
        )
    except (TypeError, ValueError, KeyError):
        return
    for pos, record in enumerate(document["products"] if is_valid_page else []):
        values = [None] * 4
        if type(record) is dict and parse_integer(record.get("id"), 64) is not None:
            stock, rating, weight = (
                record.get(key, 0) for key in ("stock", "rating", "weight")
            )
            values = [
                record["id"],
                parse_integer(stock, 32),
                parse_amount(rating, 10),
                parse_amount(weight, 10**6),
            ]
        yield pos, *values, None not in values


def test_parsed_records_match_reference_parser(spark):
    responses = [
        (n, 1, 0, datetime(2025, 7, 1), body) for n, body in enumerate(RESPONSE_BODIES)
    ]
    records_df = flatten_pages(
        parse_pages(small_frame(spark, responses, RAW_SCHEMAS["feed_pages"]))
    )
    actual_df = records_df.select(
        "page_id", "pos", "product_id", "stock", "rating", "weight", "valid"
    )
    expected = [
        (n, *record)
        for n, body in enumerate(RESPONSE_BODIES)
        for record in reference_parse_feed(body)
    ]
    assert sorted_rows(actual_df) == expected


def create_endpoints_df(spark, *paths):
    endpoints = [
        (fetch_id, f"https://feed.example/{path}")
        for fetch_id, path in enumerate(paths)
    ]
    return small_frame(spark, endpoints, "fetch_id bigint, endpoint string")


def test_fetch_paginates_by_reported_total_and_retries(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(feed_client, "PAGES_PER_WAVE", 4)
    transport = http_transport(pause=0, connections=2, open_url=make_fake_urlopen())
    paths = (
        "steady/0 steady/30 steady/31?key=1 steady/194 flaky/45 grows/40 gap/90".split()
    )
    warehouse = Warehouse(spark, str(tmp_path))
    land_feed(warehouse, create_endpoints_df(spark, *paths), transport)
    pages_df = warehouse.read("feed_pages")
    assert sorted_rows(summarize_fetches(pages_df)) == [
        (0, 1, 1, 0, 0, True),
        (1, 1, 1, 30, 30, True),
        (2, 2, 2, 31, 31, True),
        (3, 7, 7, 194, 194, True),
        (4, 2, 2, 45, 45, True),
        (5, 3, 3, 80, 80, True),
        (6, 3, 1, 30, 90, False),
    ]
    assert pages_df.select("page_id").distinct().count() == pages_df.count()
    ordered_pages_df = pages_df.where("fetch_id = 3").orderBy("fetched_at", "page_id")
    assert [row.page_skip for row in ordered_pages_df.collect()] == list(
        range(0, 194, 30)
    )


def test_fetches_are_appended_and_unreachable_feed_raises(spark, tmp_path):
    transport = http_transport(pause=0, connections=1, open_url=make_fake_urlopen())
    target = str(tmp_path)
    summary_df = fetch_live_feed(
        spark, "https://feed.example/steady/3", target, transport
    )
    assert rows(summary_df) == [(1, 1, 1, 3, 3, True)]
    with pytest.raises(FeedUnreachableError):
        fetch_live_feed(spark, "https://feed.example/down/3", target, transport)
    pages_df = Warehouse(spark, target).read("feed_pages").orderBy("page_id")
    assert rows(pages_df.selectExpr("fetch_id", "body IS NULL")) == [
        (1, False),
        (2, True),
    ]


def test_extra_requests_are_bounded_when_total_shrinks(spark, tmp_path):
    transport = http_transport(pause=0, connections=2, open_url=make_fake_urlopen())
    endpoints_df = create_endpoints_df(spark, "shrinks/60", "steady/2000")
    pages_df = land_feed(Warehouse(spark, str(tmp_path)), endpoints_df, transport)
    expected = [(0, 17, 2, 60, 60, True), (1, 67, 67, 2000, 2000, True)]
    assert sorted_rows(summarize_fetches(pages_df)) == expected


def test_page_exceeding_parser_limits_reports_specific_cause(spark):
    oversized_values = [
        "1" * 1001,
        '"' + "x" * 21_000_000 + '"',
        "[" * 1100 + "]" * 1100,
    ]
    oversized_values.append('{"' + "k" * 50_001 + '":1}')
    # The last synthetic value is deliberately truncated.
    extra_values = [
        *oversized_values,
        "[" * 900 + "]" * 900,
        '"' + "[1" * 2000 + "1" * 2000,
    ]
    bodies = [f'{{"products":[],"total":0,"extra":{extra}}}' for extra in extra_values]
    responses = [(n, n, 0, datetime(2025, 7, 1), body) for n, body in enumerate(bodies)]
    source = {
        "feed_pages": small_frame(spark, responses, RAW_SCHEMAS["feed_pages"]),
        "products": spark.range(0),
    }
    assert sorted_rows(
        feed_failed_fetches(spark, source).select("fetch_id", "cause")
    ) == [
        *(
            (n, "page beyond the limits of the JSON parser")
            for n in range(len(oversized_values))
        ),
        (len(extra_values) - 1, "no readable page"),
    ]


def test_parse_pages_requires_allow_duplicate_keys(spark, set_conf):
    set_conf({"spark.sql.variant.allowDuplicateKeys": "false"})
    with pytest.raises(ValueError, match="allowDuplicateKeys"):
        parse_pages(small_frame(spark, [], RAW_SCHEMAS["feed_pages"]))
