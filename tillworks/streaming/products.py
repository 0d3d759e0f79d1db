"""Streaming jobs that incrementally update product details and stock alerts from feed pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tillworks.functions.labels import DEFAULT_STOCK_POLICY, STOCK_OK, StockPolicy
from tillworks.operators.frames import near, union_all
from tillworks.operators.merge import latest_per_key
from tillworks.operators.ordered import LastBefore, range_partition_rows
from tillworks.schema import ARRIVAL_ORDER, PRODUCT_DETAILS
from tillworks.sources.feed import keep_known_products, valid_readings
from tillworks.sources.shop import Shop, Source
from tillworks.storage.scratch import materialize, output_folder
from tillworks.streaming.runner import AVAILABLE_NOW, Pace, open_stream, run_stream
from tillworks.streaming.sinks import BatchLog, KeyedTable

_ALERT_KEY = ["page_id", "pos"]
_ALERTS_SCHEMA = "page_id bigint, pos int, product_id bigint, stock int, old_level string, new_level string"


def stream_product_enrichment(
    spark: SparkSession,
    source: Source,
    target_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest valid feed record, with its page ID, for each catalog product.

    The streaming state tracks the latest record by ``ARRIVAL_ORDER`` rather than delivery order,
    so a page that is delivered late never overwrites newer values.
    """
    output_dir = output_folder(spark, target_dir)
    shop = Shop(spark, source)
    readings = valid_readings(open_stream(spark, shop, "feed_pages", output_dir, pace))
    latest = latest_per_key(readings, ["product_id"], ARRIVAL_ORDER).select(
        *PRODUCT_DETAILS.columns, "page_id"
    )
    details = KeyedTable(
        spark, f"{output_dir}/product_details", latest.schema, ["product_id"]
    )
    run_stream(
        keep_known_products(latest, shop.products), details.update, output_dir, pace
    )
    return details.read()


def stream_stock_alerts(
    spark: SparkSession,
    source: Source,
    target_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    policy: StockPolicy = DEFAULT_STOCK_POLICY,
) -> DataFrame:
    """Maintain a table of the feed records that change a catalog product's stock level.

    A late page can fall between processed records and add or retract alerts. All readings are
    therefore retained, each product's alerts are recomputed from its earliest new reading, and the
    differences are written. Only products with late readings need their history; the others
    continue from their latest stored reading.
    """
    output_dir = output_folder(spark, target_dir)
    shop = Shop(spark, source)
    stream = valid_readings(open_stream(spark, shop, "feed_pages", output_dir, pace))
    readings = BatchLog(
        spark, f"{output_dir}/readings", stream.schema, ["product_id", *ARRIVAL_ORDER]
    )
    last_readings = KeyedTable(
        spark, f"{output_dir}/last_readings", stream.schema, ["product_id"]
    )
    alerts = KeyedTable(spark, f"{output_dir}/stock_alerts", _ALERTS_SCHEMA, _ALERT_KEY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        readings.add(
            keep_known_products(batch_df, near(shop.products, batch_df, "product_id")),
            batch_id,
        )
        incoming = readings.added_in(batch_id)
        last_stored = materialize(last_readings.before(batch_id, incoming))
        latest = latest_per_key(
            last_stored.unionByName(incoming), ["product_id"], ARRIVAL_ORDER
        )
        last_readings.update(latest, batch_id)
        affected = materialize(
            _affected_readings(readings.read(batch_id - 1), last_stored, incoming)
        )
        existing_alerts = alerts.before(batch_id, affected.where("reassess"))
        alerts.revise(existing_alerts, _level_changes(affected, policy), batch_id)

    run_stream(stream, process_batch, output_dir, pace)
    return alerts.read()


def _affected_readings(
    history: DataFrame, last_stored: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Return readings flagged ``reassess``, plus each product's preceding reading as a baseline."""
    sort_key = struct(*ARRIVAL_ORDER)
    lower_bounds = materialize(
        incoming.groupBy("product_id").agg(F.min(sort_key).alias("start"))
    )

    def add_flag(readings: DataFrame) -> DataFrame:
        joined = readings.join(lower_bounds, "product_id")
        return joined.select(
            *incoming.columns, (sort_key >= col("start")).alias("reassess")
        )

    late_ids = add_flag(last_stored).where("reassess").select("product_id")
    late_history = near(history, late_ids, "product_id").join(
        late_ids, "product_id", "left_semi"
    )
    combined = union_all(
        [
            add_flag(last_stored).where("NOT reassess"),
            add_flag(late_history),
            add_flag(incoming),
        ]
    )
    preceding = latest_per_key(
        combined.where("NOT reassess"), ["product_id"], ARRIVAL_ORDER
    )
    return combined.where("reassess").unionByName(preceding)


def _level_changes(readings: DataFrame, policy: StockPolicy) -> DataFrame:
    """Return readings flagged ``reassess`` that change a product's stock level (initially OK)."""
    levels = readings.withColumn("new_level", policy.level()).drop("rating", "weight")
    return (
        range_partition_rows(levels, ARRIVAL_ORDER, group_by=["product_id"])
        .with_columns(old_level=LastBefore(col("new_level")))
        .rows.fillna({"old_level": STOCK_OK})
        .where("reassess AND old_level <> new_level")
        .select(*_ALERT_KEY, "product_id", "stock", "old_level", "new_level")
    )
