"""Streaming loads restart from their checkpoint without duplicates and end equal to the batch load."""

import tempfile

from pyspark.sql import functions as F

from starloom.plans import flights, jobs, retail
from starloom.sources.feeds import FEED_SCHEMAS, FLIGHT_FEED_SCHEMA, SALES_FEED_SCHEMA, TICKET_FEED_SCHEMA, read_named_feed
from starloom.sources.warehouse import Warehouse
from starloom.streaming import loads


def _land(df, folder, name, bounds):
    """Write a feed as several files, in line order, so a stream sees several batches."""
    for i, (lo, hi) in enumerate(bounds):
        part = df.where((F.col("line_no") > lo) & (F.col("line_no") <= hi)).coalesce(1)
        part.write.mode("append").parquet(f"{folder}/{name}_{i:03d}")


def test_sales_stream_restarts_and_matches_batch(spark, data_dir):
    feeds = f"{data_dir}/sf0.001"
    landing = tempfile.mkdtemp(prefix="starloom-landing-")
    sales = read_named_feed(spark, feeds, "sales_feed")
    _land(sales, landing, "sales", [(0, 600), (600, 1200), (1200, 10**9)])
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="starloom-stream-wh-"))
    retail.load_purchases(read_named_feed(spark, feeds, "purchase_feed"), wh)
    ckpt = wh.path("_streams/sales")
    first = spark.readStream.schema(SALES_FEED_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{landing}/sales_000")
    loads.run_to_end(loads.sales_stream_load(first, wh, ckpt))
    # restart over the whole landing area: the first folder's lines must not be written twice
    everything = spark.readStream.schema(SALES_FEED_SCHEMA).option("recursiveFileLookup", "true").parquet(landing)
    loads.run_to_end(loads.sales_stream_load(everything, wh, ckpt + "-all"))
    fact = retail.fact_with_codes(wh, "sales_fact")
    assert fact.count() == fact.select("line_no").distinct().count()
    batch_wh = Warehouse(spark, tempfile.mkdtemp(prefix="starloom-batch-wh-"))
    retail.load_purchases(read_named_feed(spark, feeds, "purchase_feed"), batch_wh)
    expected = retail.load_sales(sales, batch_wh).loaded
    assert fact.exceptAll(expected).count() == 0 and expected.exceptAll(fact).count() == 0


def test_flight_streams_go_on_from_their_checkpoint_and_match_the_batch_load(spark, data_dir):
    feeds = f"{data_dir}/sf0.001"
    landing = tempfile.mkdtemp(prefix="starloom-landing-")
    f, t = read_named_feed(spark, feeds, "flight_feed"), read_named_feed(spark, feeds, "ticket_feed")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="starloom-stream-wh-"))

    def run():
        streams = [
            spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{landing}/{name}")
            for name, schema in (("flights", FLIGHT_FEED_SCHEMA), ("tickets", TICKET_FEED_SCHEMA))
        ]
        loads.run_to_end(loads.flight_stream_load(*streams, wh, wh.path("_streams/flights")))
        return flights.table(wh, "ticket_fact").count()

    _land(f, landing, "flights/part", [(0, 200)])
    _land(t, landing, "tickets/part", [(0, 150)])
    first = run()
    _land(t, f"{landing}/tickets", "late", [(150, 10**9)])  # tickets whose flight rows came before the stop
    second = run()
    _land(f, f"{landing}/flights", "late", [(200, 10**9)])
    assert 0 < first < second < run() == run()
    cols = ["record_id", "passenger_id", "airline_code", "origin_airport", "destination_airport", "booking_datetime", "status"]
    streamed = flights.fact_with_codes(wh).select(cols)
    batch = flights.load_flights(f, t, Warehouse(spark, tempfile.mkdtemp(prefix="starloom-batch-wh-"))).loaded.select(cols)
    assert streamed.count() == streamed.select("record_id").distinct().count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_streamed_reports_take_feeds_stored_as_one_file_or_as_folders(spark, data_dir):
    feeds, folder = f"{data_dir}/sf0.001", tempfile.mkdtemp(prefix="starloom-feeds-")
    for name in FEED_SCHEMAS:
        read_named_feed(spark, feeds, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for report in (jobs.streaming_daily_sales, jobs.streaming_monthly_tickets):
        from_files, from_folders = report(spark, feeds).collect(), report(spark, folder).collect()
        assert from_files and sorted(from_files) == sorted(from_folders)
