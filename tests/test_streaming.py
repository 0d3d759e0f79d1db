"""Test that streaming jobs match batch results regardless of micro-batch boundaries and restarts."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql.functions import col, lit

from tests.made_up import generate_edge_case_shop, make_fake_urlopen
from tests.support import (
    STATEMENTS,
    add_parquet_file,
    assert_matches_sql,
    sorted_rows,
    write_shop,
)
from tillworks.errors import SourceError
from tillworks.operators.frames import near, small_frame
from tillworks.plans.loading.feed_jobs import fetch_live_feed
from tillworks.sources.feed_client import http_transport
from tillworks.sources.shop import Shop
from tillworks.storage.warehouse import Warehouse
from tillworks.streaming import csv_ingest, orders, products, sinks
from tillworks.streaming.runner import Pace, run_stream
from tillworks.streaming.sinks import KeyedTable, read_stream_table

STREAMED_TABLES = {
    orders.stream_sales_volume: ["incoming_orders"],
    orders.stream_first_orders: ["incoming_orders"],
    orders.stream_order_reconciliation: ["orders", "order_items"],
    orders.stream_best_sellers: ["order_items"],
    products.stream_product_enrichment: ["feed_pages"],
    products.stream_stock_alerts: ["feed_pages"],
}
ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


@pytest.fixture
def stop_once(monkeypatch, set_conf):
    """Fail the stream once, after its second micro-batch is written but before Spark commits it."""
    set_conf({"spark.sql.shuffle.partitions": "2"})
    batch_ids_to_fail = {1}

    def run_stream_with_failure(stream_df, write_batch, directory, trigger):
        def write_batch_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id in batch_ids_to_fail:
                batch_ids_to_fail.clear()
                raise InterruptedError("stopped by the test")

        run_stream(stream_df, write_batch_then_fail, directory, trigger)

    for module in (orders, products, csv_ingest):
        monkeypatch.setattr(module, "run_stream", run_stream_with_failure)


@pytest.mark.usefixtures("stop_once")
@pytest.mark.parametrize("job", STREAMED_TABLES, ids=lambda job: job.__name__)
def test_out_of_order_input_and_restart_do_not_change_result(spark, tmp_path, job):
    tables = generate_edge_case_shop(seed=5)
    streamed = {name: tables[name] for name in STREAMED_TABLES[job]}
    for records in streamed.values():
        random.Random(8).shuffle(records)
    data = write_shop(
        tmp_path / "data", **tables | {name: t[0::3] for name, t in streamed.items()}
    )
    target = str(tmp_path / "target")

    for name, records in streamed.items():
        add_parquet_file(data, name, records[1::3])
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        job(spark, data, target, ONE_FILE_PER_BATCH)
    for name, records in streamed.items():
        add_parquet_file(data, name, records[2::3])
    assert_matches_sql(
        job(spark, data, target, ONE_FILE_PER_BATCH), STATEMENTS[job.__name__], data
    )


@pytest.mark.usefixtures("stop_once")
def test_each_csv_file_is_ingested_exactly_once_using_its_own_header(
    spark, set_conf, tmp_path
):
    set_conf({"spark.sql.files.maxPartitionBytes": "1000"})
    header = "id,order_id,product_id,quantity,unit_price\n"

    def write_csv(file_id, content):
        partition_dir = tmp_path / "landing" / "export_no=4" / f"file_id={file_id}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "lines.csv").write_text(content)

    def ingest():
        landing_dir = str(tmp_path / "landing")
        target = str(tmp_path / "target")
        return sorted_rows(
            csv_ingest.ingest_order_line_files(spark, landing_dir, target, Pace(2))
        )

    # The invalid records are synthetic test data.
    write_csv(1, header + "1,1,1,2,1.50\n" * 300 + "2,1,1,two,1\n")
    write_csv(
        2,
        'unit_price,x,quantity,id,order_id,product_id\r\n19.995,"a,b",-1,3,1,1\r\n\r\n1,"\r\n',
    )
    write_csv(3, header)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        ingest()
    write_csv(4, "id,quantity\n4,1\n")
    expected = [
        (1, 4, 300, 1, Decimal(900)),
        (2, 4, 1, 1, Decimal(-20)),
        (4, 4, 0, 1, Decimal(0)),
    ]
    assert ingest() == expected
    assert ingest() == expected
    quarantine_df = read_stream_table(spark, str(tmp_path / "target" / "quarantine"))
    assert sorted_rows(
        quarantine_df.select("file_id", "line_no", "line_text", "reason")
    ) == [
        (1, 302, "2,1,1,two,1", "bad_value"),
        (2, 4, '1,"', "malformed"),
        (4, 2, "4,1", "malformed"),
    ]


def test_keyed_table_matches_reference_dict_across_compactions_and_replays(
    spark, tmp_path
):
    rng = random.Random(9)
    schema = "key int, value int"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], merge_every=2)
    states = [{}]
    for batch_id in range(6):
        changes = {rng.randrange(8): rng.randrange(3) for _ in range(5)}
        for _ in range(1 + batch_id % 3 // 2):
            batch_df = small_frame(spark, changes.items(), schema)
            table.update(batch_df, batch_id, withdraw=col("value") == 0)
        states.append(
            {key: value for key, value in (states[-1] | changes).items() if value}
        )
    for batch_id, state in enumerate(states, -1):
        assert sorted_rows(table.read(batch_id)) == sorted(state.items())
    assert sorted_rows(read_stream_table(spark, str(tmp_path))) == sorted(
        states[-1].items()
    )
    with pytest.raises(SourceError, match="another layout"):
        KeyedTable(spark, str(tmp_path), schema, ["value"], merge_every=2)


@pytest.mark.parametrize("job", STREAMED_TABLES, ids=lambda job: job.__name__)
def test_warehouse_stream_reads_appends_and_rejects_unsupported_usage(
    spark, tmp_path, job
):
    data = write_shop(tmp_path / "data", **generate_edge_case_shop(seed=5))
    shop = Shop(spark, data)
    target = str(tmp_path / "target")
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    static_tables = {"users", "products", "orders"} - set(STREAMED_TABLES[job])
    warehouse.replace({name: shop.table(name) for name in static_tables})
    with pytest.raises(SourceError, match="has no table"):
        job(spark, warehouse.root, target)

    for bucket in (0, 1):
        for name in STREAMED_TABLES[job]:
            warehouse.append(
                name, shop.table(name).where(f"pmod(hash(*), 2) = {bucket}")
            )
        result_df = job(spark, warehouse.root, target)
    assert_matches_sql(result_df, STATEMENTS[job.__name__], data)

    with pytest.raises(SourceError, match="cannot wait"):
        job(spark, warehouse.root, target, Pace(interval="1 second"))
    warehouse.replace({name: shop.table(name) for name in STREAMED_TABLES[job]})
    with pytest.raises(SourceError, match="has been replaced"):
        job(spark, warehouse.root, target)


@pytest.mark.parametrize("job", STREAMED_TABLES, ids=lambda job: job.__name__)
def test_missing_source_path_raises_error(spark, tmp_path, job):
    with pytest.raises((SourceError, AnalysisException), match="nowhere"):
        job(spark, str(tmp_path / "nowhere"))


def test_enrichment_stream_consumes_fetched_pages(spark, tmp_path):
    root = str(tmp_path)
    Warehouse(spark, root).replace({"products": spark.range(39, 45)})
    transport = http_transport(pause=0, connections=1, open_url=make_fake_urlopen())
    fetch_live_feed(spark, "https://feed.example/steady/40", root, transport)
    details_df = products.stream_product_enrichment(spark, root)
    assert sorted_rows(details_df.select("product_id", "stock")) == [(39, 39), (40, 40)]


def test_lookup_scan_size_stays_bounded_as_history_grows(spark, tmp_path, monkeypatch):
    dir_counts, rows_read = [], []

    def spy_near(*args):
        filtered_df = near(*args)
        execution = filtered_df._jdf.queryExecution()
        execution.toRdd().count()
        scan = execution.executedPlan().collectLeaves().head()
        rows_read.append(scan.metrics().apply("numOutputRows").value())
        dir_counts.append(
            len({path.rsplit("/", 1)[0] for path in filtered_df.inputFiles()})
        )
        return filtered_df

    monkeypatch.setattr(sinks, "near", spy_near)
    for batch_id in range(28):
        # Reopen the table for each micro-batch to simulate a restart.
        table = KeyedTable(
            spark, str(tmp_path), "id long, batch int", ["id"], merge_every=3
        )
        new_keys_df = spark.range(5000 * batch_id + 1, 5000 * batch_id + 5001)
        batch_df = new_keys_df.union(spark.range(1)).withColumn("batch", lit(batch_id))
        assert sorted_rows(table.before(batch_id, batch_df)) == [(0, batch_id - 1)] * (
            batch_id > 0
        )
        table.update(batch_df, batch_id)
    assert max(dir_counts) <= 6 and dir_counts[-1] == 1
    assert max(rows_read) <= 7000 < table.read().count() / 20
