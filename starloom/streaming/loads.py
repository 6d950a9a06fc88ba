"""Streaming loads and running totals.

Feeds arrive as file streams.  Each micro-batch runs the same insert-only
load as the batch jobs through ``foreachBatch``; because the loads skip rows
whose line number or record is already stored and dimensions are extended
insert-only, a micro-batch replayed after a restart adds nothing.  Progress is
checkpointed below the warehouse, in the shared checkpoint folder.

Running totals read the fact table's appended files as a second stream and
keep a stateful aggregation (no watermark, so late rows still update their
own day or month).  The state holds one row per calendar day or month, a size
fixed by the calendar, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starloom.plans import flights, retail
from starloom.sources.warehouse import Warehouse

#: All batches of a stream count as one load, as their lines are numbered through.
STREAMED = "stream"


def read_feed_stream(
    spark: SparkSession, path: str, schema: T.StructType, pattern: str = "*.parquet", files_per_batch: int | None = None
) -> DataFrame:
    """Feed files, those in a folder whose names match ``pattern`` or a single one, as a stream with the declared schema.

    Files are taken in arrival order; ``files_per_batch`` caps each micro-batch.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")  # Spark streams a single file only where the path is a pattern


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now stream to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# -- sales ----------------------------------------------------------------------
def sales_stream_load(sales: DataFrame, wh: Warehouse, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start loading a stream of sales lines into the sales fact.

    Products and branches must already be loaded from purchases.  Each batch
    is checked, cleaned and looked up as in :func:`retail.load_sales`; a line
    with an unknown product fails the batch before it writes anything, which
    stops the stream.  Rejected lines are appended to ``sales_rejects``.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        load = retail.load_sales(batch, wh, load_id=STREAMED)
        stored = wh.read("sales_rejects").select("line_no") if wh.exists("sales_rejects") else None
        rejects = load.rejects if stored is None else load.rejects.join(stored, "line_no", "left_anti")
        wh.append(rejects, "sales_rejects")

    writer = sales.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def daily_sales_totals(spark: SparkSession, wh: Warehouse, checkpoint: str, result: str = "daily_sales") -> StreamingQuery:
    """Start keeping units, amount and line count per day over appended sales facts.

    Reads the fact's Parquet files as a stream (each file once), aggregates
    per ``date_key`` with checkpointed state, and rewrites the small result
    table after every batch.
    """
    facts = spark.readStream.schema(retail.SALES_FACT_SCHEMA).parquet(wh.path("sales_fact"))
    totals = facts.groupBy("date_key").agg(
        F.sum("units").cast("bigint").alias("units_sold"),
        F.sum("amount").cast("decimal(24,2)").alias("sales_amount"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        wh.overwrite(batch.coalesce(1), result)

    return (
        totals.writeStream.outputMode("complete").foreachBatch(publish)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


# -- flights ----------------------------------------------------------------------
def flight_stream_load(
    flight_rows: DataFrame, ticket_rows: DataFrame, wh: Warehouse, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start loading streams of flight and ticket rows.

    The streams are joined as they arrive: Spark keeps the rows of both sides as state below ``checkpoint``, so a ticket finds
    its flight rows whichever comes first, and a batch costs what it brings, not what came before it.  Each batch of new pairs
    is loaded like a feed of its own; a record already in the fact gains nothing from a later copy.  A query that is started
    again with the same checkpoint goes on where it stopped.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        flights.load_pairs(flights.clean_raw_pairs(batch, ["record_id", "flight_line_no"]), wh, load_id=f"stream-{batch_id}")

    writer = flights.pair_raw(flight_rows, ticket_rows).writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def monthly_ticket_totals(spark: SparkSession, wh: Warehouse, checkpoint: str, result: str = "monthly_tickets") -> StreamingQuery:
    """Start keeping tickets per booking year and month over appended ticket facts."""
    facts = spark.readStream.schema(flights.FACT_SCHEMA).parquet(wh.path("ticket_fact"))
    key = F.col("booking_datetime_key")
    totals = facts.groupBy(
        (key / F.lit(10_000_000_000)).cast("int").alias("year"),
        ((key / F.lit(100_000_000)).cast("bigint") % 100).cast("int").alias("month"),
    ).agg(F.count(F.lit(1)).cast("bigint").alias("tickets"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        wh.overwrite(batch.coalesce(1), result)

    return (
        totals.writeStream.outputMode("complete").foreachBatch(publish)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
