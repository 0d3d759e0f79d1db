"""HTTP client that fetches pages of the product feed in parallel."""

from __future__ import annotations

import http.client
import json
import logging
import time
import urllib.request
from collections.abc import Callable
from contextlib import AbstractContextManager

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    format_string,
    greatest,
    least,
    lit,
    localtimestamp,
    max_by,
    monotonically_increasing_id,
    pandas_udf,
    sequence,
    when,
)

from tillworks.operators.frames import join_skewed_lookup, union_all
from tillworks.sources.feed import PAGE_SIZE, RECORD_KEYS, parse_pages, walk_fetches
from tillworks.storage.scratch import materialize

# Takes requests with a ``url`` and adds each response's ``body``, or null if none was received.
Transport = Callable[[DataFrame], DataFrame]

# Bounds on how many pages a batch prefetches based on the reported total. Within them, a batch
# requests as many pages as the fetch has already read, so a shrinking total wastes few requests.
FIRST_WAVE_PAGES = 16
PAGES_PER_WAVE = 10_000


def http_transport(
    timeout: float = 30,
    max_attempts: int = 3,
    pause: float = 1,
    connections: int = 16,
    open_url: Callable[..., AbstractContextManager] = urllib.request.urlopen,
) -> Transport:
    """Build a transport that sends requests from the executors, at most ``connections`` at a time.

    Timeouts, error statuses and non-JSON responses are retried with exponential backoff, starting
    at ``pause`` seconds. If all attempts fail, the last body received is kept.
    """

    def fetch_body(url: str) -> str | None:
        request = urllib.request.Request(url, headers={"User-Agent": "tillworks"})
        body = None
        for attempt in range(max_attempts):
            if attempt:
                time.sleep(pause * 2 ** (attempt - 1))
            try:
                with open_url(request, timeout=timeout) as response:
                    body = response.read().decode(errors="replace")
                json.loads(body)
                break
            except (OSError, http.client.HTTPException, json.JSONDecodeError) as error:
                logging.getLogger(__name__).warning(
                    "no usable answer from %s: %s", url, error
                )
        return body

    @pandas_udf("string")
    def fetch_bodies(urls: pd.Series) -> pd.Series:
        return urls.map(fetch_body)

    def send_requests(requests: DataFrame) -> DataFrame:
        body = fetch_bodies.asNondeterministic()("url")
        return requests.repartition(connections, "url").withColumn("body", body)

    return send_requests


def page_url(endpoint: Column, offset: Column, page_size: int = PAGE_SIZE) -> Column:
    """Build the URL of one page, requesting only the fields that the warehouse stores."""
    separator = when(endpoint.contains("?"), "&").otherwise("?")
    query = f"limit={page_size}&skip=%d&select={','.join(RECORD_KEYS)}"
    return concat(endpoint, separator, format_string(query, offset))


def fetch_feed(
    endpoints: DataFrame,
    transport: Transport,
    page_size: int = PAGE_SIZE,
    after_page_id: int = 0,
) -> DataFrame:
    """Page through each of ``endpoints`` (``fetch_id``, ``endpoint``) and return the responses.

    The first batch requests offset 0. Each later batch requests further offsets in parallel, based
    on the latest reported total, until every fetch completes or stops at an unreadable page.
    Each batch is materialized before use, so reading the result does not resend any requests.
    """
    batches: list[DataFrame] = []
    pages: list[DataFrame] = []
    offsets = endpoints.withColumn("page_skip", lit(0).cast("bigint"))
    while True:
        batches.append(
            materialize(transport(_build_requests(offsets, page_size, after_page_id)))
        )
        pages.append(
            materialize(parse_pages(batches[-1]).drop("url", "body", "records"))
        )
        offsets = materialize(_next_offsets(union_all(pages), page_size))
        if offsets.isEmpty():
            return union_all(batches).select(
                "page_id", "fetch_id", "page_skip", "fetched_at", "body"
            )
        after_page_id = batches[-1].agg(F.max("page_id")).first()[0]


def _build_requests(
    offsets: DataFrame, page_size: int, after_page_id: int
) -> DataFrame:
    """Build a batch of requests. Page ids increase with offset, so later pages count as newer."""
    return offsets.orderBy("fetch_id", "page_skip").withColumns(
        {
            "page_id": monotonically_increasing_id() + after_page_id + 1,
            "fetched_at": localtimestamp(),
            "url": page_url(col("endpoint"), col("page_skip"), page_size),
        }
    )


def _next_offsets(pages: DataFrame, page_size: int) -> DataFrame:
    """Return the next offsets for fetches that continue beyond the pages requested so far."""
    last_pages = pages.groupBy("fetch_id", "endpoint").agg(
        F.max("page_skip").alias("last_skip"),
        max_by("total", "page_skip").alias("last_total"),
    )
    min_lookahead, max_lookahead = (
        lit(count * page_size) for count in (FIRST_WAVE_PAGES, PAGES_PER_WAVE)
    )
    lookahead = least(greatest("last_skip", min_lookahead), max_lookahead)
    max_offset = least(col("last_total") - 1, col("last_skip") + lookahead)
    offsets = sequence("page_skip", max_offset, lit(page_size))
    return (
        join_skewed_lookup(walk_fetches(pages, page_size), last_pages, "fetch_id")
        .where(col("page_skip") > col("last_skip"))
        .select("fetch_id", "endpoint", explode(offsets).alias("page_skip"))
    )
