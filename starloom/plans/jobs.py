"""Jobs over a folder of feeds: each takes ``(spark, feeds_dir)`` and returns a DataFrame.

``feeds_dir`` holds ``flight_feed``, ``ticket_feed``, ``purchase_feed`` and
``sales_feed`` as Parquet.  Load jobs run a fresh load into a new warehouse
below the shared checkpoint folder each time they are called.  Reports read a
warehouse loaded once per Spark application and feeds folder, as a reporting
team queries the warehouse its nightly load produced.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.dimensions import extend_dimensions
from starloom.operators.olap import cube_query as browse_cube
from starloom.plans import flight_reports as fr
from starloom.plans import passenger_history as history
from starloom.plans import flight_deliveries, flights, margins, quality, retail, retail_deliveries, retail_summary
from starloom.plans import retail_reports as rr
from starloom.session import apply_recommended_conf, scratch_path
from starloom.sources.feeds import FLIGHT_FEED_SCHEMA, SALES_FEED_SCHEMA, TICKET_FEED_SCHEMA, read_named_feed
from starloom.streaming import loads
from starloom.sources.warehouse import Warehouse

_LOADED: dict[tuple[str, str, str], Warehouse] = {}


def _memo_key(spark: SparkSession, feeds_dir: str, kind: str) -> tuple[str, str, str]:
    """Changes with the folder's feeds: a replaced file is loaded anew."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(feeds_dir)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    state = []
    for table in files.listStatus(folder):
        if table.getPath().getName().endswith("_feed.parquet"):
            parts = files.listStatus(table.getPath()) if table.isDirectory() else [table]
            state += [f"{p.getPath()} {p.getLen()} {p.getModificationTime()}" for p in parts]
    return (spark.sparkContext.applicationId, "\n".join(sorted(state)) or feeds_dir, kind)


def fresh_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """A new, empty warehouse below the shared checkpoint folder."""
    apply_recommended_conf(spark)
    return Warehouse(spark, scratch_path(spark, label))


def catalogued_warehouse(spark: SparkSession, kind: str, create: Callable[[Warehouse, str], None]) -> Warehouse:
    """A fresh warehouse whose tables SQL reads by name, in a database of its own."""
    wh = fresh_warehouse(spark, kind)
    create(wh, wh.root.rsplit("/", 1)[-1].replace("-", "_"))
    return wh


def load_retail(spark: SparkSession, feeds_dir: str, wh: Warehouse) -> tuple[retail.RetailLoad, retail.RetailLoad]:
    """Purchases, then sales, from ``feeds_dir`` into ``wh``."""
    bought = retail.load_purchases(read_named_feed(spark, feeds_dir, "purchase_feed"), wh)
    sold = retail.load_sales(read_named_feed(spark, feeds_dir, "sales_feed"), wh)
    return bought, sold


def purchases_warehouse(spark: SparkSession, feeds_dir: str) -> Warehouse:
    """The retail warehouse of ``feeds_dir`` with purchases loaded, once per application."""
    key = _memo_key(spark, feeds_dir, "purchases")
    if key not in _LOADED:
        wh = catalogued_warehouse(spark, "retail", retail.create_tables)
        retail.load_purchases(read_named_feed(spark, feeds_dir, "purchase_feed"), wh)
        _LOADED[key] = wh
    return _LOADED[key]


def retail_warehouse(spark: SparkSession, feeds_dir: str) -> Warehouse:
    """The retail warehouse of ``feeds_dir`` with purchases and sales loaded, once per application."""
    key = _memo_key(spark, feeds_dir, "retail")
    if key not in _LOADED:
        wh = purchases_warehouse(spark, feeds_dir)
        retail.load_sales(read_named_feed(spark, feeds_dir, "sales_feed"), wh)
        _LOADED[key] = wh
    return _LOADED[key]


# -- retail: cleaning, dimensions and loads ------------------------------
def purchase_feed_clean(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Purchase lines with repaired date key, defaulted supplier and line amount."""
    apply_recommended_conf(spark)
    lines = retail.clean_purchase_lines(read_named_feed(spark, feeds_dir, "purchase_feed"))
    return lines.select(retail.PURCHASE_CLEAN_COLUMNS)


def sales_feed_clean(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sales lines with repaired date key and line amount."""
    apply_recommended_conf(spark)
    lines = retail.clean_sales_lines(read_named_feed(spark, feeds_dir, "sales_feed"))
    return lines.select(retail.SALES_CLEAN_COLUMNS)


def _retail_dim(spark: SparkSession, feeds_dir: str, name: str) -> DataFrame:
    wh = purchases_warehouse(spark, feeds_dir)
    schema = retail.RETAIL_TABLES[name][0]
    return retail.table(wh, name).select(schema.fieldNames())


def _sales_dim(spark: SparkSession, feeds_dir: str, name: str) -> DataFrame:
    """A dimension that sales lines alone define; it needs no product or branch."""
    wh = fresh_warehouse(spark, name)
    extend_dimensions(wh, read_named_feed(spark, feeds_dir, "sales_feed"), "line_no", retail.member_sources(name))
    return retail.table(wh, name)


def product_dimension(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Products from purchase lines, keyed in code order."""
    return _retail_dim(spark, feeds_dir, "product")


def branch_dimension(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Branches from purchase lines, keyed in code order."""
    return _retail_dim(spark, feeds_dir, "branch")


def supplier_dimension(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Suppliers from purchase lines, blank codes under a catch-all member."""
    return _retail_dim(spark, feeds_dir, "supplier")


def customer_dimension(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Customers from sales lines, keyed in code order."""
    return _sales_dim(spark, feeds_dir, "customer")


def seller_dimension(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sellers from sales lines, keyed in code order."""
    return _sales_dim(spark, feeds_dir, "seller")


def purchases_load(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """A fresh purchases load; returns the stored fact rows with natural codes."""
    wh = fresh_warehouse(spark, "purchases")
    return retail.load_purchases(read_named_feed(spark, feeds_dir, "purchase_feed"), wh).loaded


def sales_load(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """A fresh purchases-then-sales load; returns the stored sales fact rows."""
    wh = fresh_warehouse(spark, "sales")
    return load_retail(spark, feeds_dir, wh)[1].loaded


def purchase_rejects(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Purchase lines not stored, with the first failing check."""
    wh = fresh_warehouse(spark, "purchases")
    return retail.load_purchases(read_named_feed(spark, feeds_dir, "purchase_feed"), wh).rejects


def sales_rejects(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sales lines not stored, with the first failing check."""
    wh = fresh_warehouse(spark, "sales")
    return load_retail(spark, feeds_dir, wh)[1].rejects.select("line_no", "reason")


def _deliveries(spark: SparkSession, feeds_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{feeds_dir.rstrip('/')}/{name}.parquet")


def retail_delivery_load(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Load all deliveries of purchases and sales files; returns what each file added."""
    wh = fresh_warehouse(spark, "retail-deliveries")
    return retail_deliveries.load_retail_deliveries(_deliveries(spark, feeds_dir, "retail_deliveries"), wh).report


def retail_summary_refresh(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Load the deliveries in two parts, the stored summary taking in what each added; returns the summary per month, product and branch."""
    wh = fresh_warehouse(spark, "retail-summary")
    deliveries = _deliveries(spark, feeds_dir, "retail_deliveries")
    half = deliveries.agg(F.percentile_approx("delivery_id", 0.5)).first()[0] or 0
    for part in (F.col("delivery_id") <= half, F.col("delivery_id") > half):
        retail_deliveries.load_retail_deliveries(deliveries.where(part), wh)
        retail_summary.refresh(wh)
    return retail_summary.by_month(wh)


def flight_delivery_load(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Load all deliveries of flight and ticket files; returns the stored tickets."""
    wh = fresh_warehouse(spark, "flight-deliveries")
    return flight_deliveries.load_flight_deliveries(_deliveries(spark, feeds_dir, "flight_deliveries"), wh).loaded


# -- retail reports ------------------------------------------------------
def sales_by_year_category(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sales amount per year and product category."""
    return rr.sales_by_year_category(retail_warehouse(spark, feeds_dir))


def purchases_by_supplier(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Purchase amount per supplier name."""
    return rr.purchases_by_supplier(purchases_warehouse(spark, feeds_dir))


def sales_by_region_branch(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sales amount per region and branch name."""
    return rr.sales_by_region_branch(retail_warehouse(spark, feeds_dir))


def sales_by_year(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sales amount per year."""
    return rr.sales_by_year(retail_warehouse(spark, feeds_dir))


def top_customers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The five biggest customers by name and type."""
    return rr.top_customers(retail_warehouse(spark, feeds_dir))


def bought_vs_sold(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Units bought and sold per product name, true totals."""
    return rr.bought_vs_sold(retail_warehouse(spark, feeds_dir))


def bought_vs_sold_fan_out(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Units bought and sold per product name, each side multiplied by the other's rows."""
    return rr.bought_vs_sold(retail_warehouse(spark, feeds_dir), fan_out=True)


def units_sold_by_product(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Units sold per product member."""
    return rr.units_sold_by_product(retail_warehouse(spark, feeds_dir))


def units_bought_by_product_quarter(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Units bought per product, year and quarter."""
    return rr.units_bought_by_product_quarter(purchases_warehouse(spark, feeds_dir))


def units_bought_by_brand(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Units bought per brand."""
    return rr.units_bought_by_brand(purchases_warehouse(spark, feeds_dir))


def units_sold_by_seller_month(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Units sold per seller and month of year."""
    return rr.units_sold_by_seller_month(retail_warehouse(spark, feeds_dir))


def units_sold_by_branch_year(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Units sold per branch and year."""
    return rr.units_sold_by_branch_year(retail_warehouse(spark, feeds_dir))


def cost_vs_price(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Average cost against average price per product, branch and month."""
    return rr.cost_vs_price(retail_warehouse(spark, feeds_dir))


def rollup_calendar(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sales over the calendar hierarchy with all subtotals."""
    return rr.rollup_calendar(retail_warehouse(spark, feeds_dir))


def rollup_catalog(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sales over category > brand > product."""
    return rr.rollup_catalog(retail_warehouse(spark, feeds_dir))


def rollup_geography(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sales over region > department > branch."""
    return rr.rollup_geography(retail_warehouse(spark, feeds_dir))


def rollup_customers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sales over customer type > customer."""
    return rr.rollup_customers(retail_warehouse(spark, feeds_dir))


def retail_cube(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sales for every grouping of year, region and category."""
    return rr.retail_cube(retail_warehouse(spark, feeds_dir))


def retail_summary_table(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The monthly sales summary, written partitioned by year and read back."""
    return rr.write_summary_table(retail_warehouse(spark, feeds_dir))


def sales_margin_fifo(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Profit of every sales line from what its very units had cost, first bought being first sold."""
    return margins.sales_margins(retail_warehouse(spark, feeds_dir))


def inventory_by_month(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Stock of every product at every branch after each month with purchases or sales."""
    return rr.inventory_by_month(retail_warehouse(spark, feeds_dir))


def product_sales_all_members(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every product with its sales, unsold ones included."""
    return rr.product_sales_all_members(retail_warehouse(spark, feeds_dir))


def units_bought_sold_by_category_year(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Purchases and sales side by side per category and year."""
    return rr.units_bought_sold_by_category_year(retail_warehouse(spark, feeds_dir))


def approx_distinct_customers_by_branch_year(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Estimated distinct customers per branch and year."""
    return rr.approx_distinct_customers_by_branch_year(retail_warehouse(spark, feeds_dir))


def catalog_drill_down(spark: SparkSession, feeds_dir: str, categoria: str = "Lacteos") -> DataFrame:
    """Units and amount per brand within one category (dairy by default)."""
    return rr.catalog_drill_down(retail_warehouse(spark, feeds_dir), categoria)


def purchases_by_branch_supplier_year(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Purchase units and amount per branch, supplier and year."""
    return rr.purchases_by_branch_supplier_year(purchases_warehouse(spark, feeds_dir))


def cube_query(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """A cube browse: units and amount bought and sold by year and region, with subtotals."""
    model = rr.retail_model(retail_warehouse(spark, feeds_dir))
    out = browse_cube(
        model, ["units_bought", "purchase_amount", "units_sold", "sales_amount"],
        ["calendar.year", "branch.region"], totals="rollup",
    )
    return out.select(
        F.col("`calendar.year`").alias("year"), F.col("`branch.region`").alias("region"), "totals",
        "units_bought", "purchase_amount", "units_sold", "sales_amount",
    )


# -- flights --------------------------------------------------------------------
def _flight_feeds(spark: SparkSession, feeds_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_named_feed(spark, feeds_dir, "flight_feed"), read_named_feed(spark, feeds_dir, "ticket_feed")


def flight_warehouse(spark: SparkSession, feeds_dir: str) -> Warehouse:
    """The flight warehouse of ``feeds_dir`` for this application, loaded on first use."""
    key = _memo_key(spark, feeds_dir, "flights")
    if key not in _LOADED:
        wh = catalogued_warehouse(spark, "flights", flights.create_tables)
        flights.load_flights(*_flight_feeds(spark, feeds_dir), wh)
        _LOADED[key] = wh
    return _LOADED[key]


def _pairs(spark: SparkSession, feeds_dir: str) -> DataFrame:
    apply_recommended_conf(spark)
    return flights.clean_pairs(*_flight_feeds(spark, feeds_dir))


def flight_feed_clean(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Typed staging rows of the flight feed."""
    apply_recommended_conf(spark)
    return flights.clean_flight_rows(_flight_feeds(spark, feeds_dir)[0])


def ticket_feed_clean(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Typed staging rows of the ticket feed."""
    apply_recommended_conf(spark)
    return flights.clean_ticket_rows(_flight_feeds(spark, feeds_dir)[1])


def flight_ticket_merge(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Tickets paired with the flight rows of their record, raw values."""
    pairs = flights.pair_raw(*_flight_feeds(spark, feeds_dir))
    return pairs.select("record_id", "flight_line_no", "passenger_id", "status")


def flight_star_load(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """A fresh flight load; returns one stored ticket per record with natural values."""
    wh = fresh_warehouse(spark, "flights")
    return flights.load_flights(*_flight_feeds(spark, feeds_dir), wh).loaded


def flight_fact_rejects(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Pairs a fresh flight load did not store, with reasons."""
    wh = fresh_warehouse(spark, "flights")
    return flights.load_flights(*_flight_feeds(spark, feeds_dir), wh).rejects


def _flight_dim(spark: SparkSession, feeds_dir: str, name: str) -> DataFrame:
    return flights.table(flight_warehouse(spark, feeds_dir), name)


def passenger_dimension(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Passengers, first pair winning on conflicting attributes."""
    return _flight_dim(spark, feeds_dir, "passenger").select(
        "passenger_id", "passenger_key", "passenger_gender", "passenger_age", "passenger_nationality"
    )


def airline_dimension(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Airlines with the first-seen raw name."""
    return _flight_dim(spark, feeds_dir, "airline").select("airline_code", "airline_key", "airline_name")


def airport_dimension(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Airports of both roles."""
    return _flight_dim(spark, feeds_dir, "airport").select("airport_code", "airport_key")


def flight_datetime_dimension(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Distinct booking, departure and arrival times with their parts."""
    return _flight_dim(spark, feeds_dir, "datetime").select("dt", "datetime_key", "year", "month", "day", "hour", "minute")


def flight_code_dimensions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The five single-code dimensions, stacked."""
    wh = flight_warehouse(spark, feeds_dir)
    parts = [
        flights.table(wh, name).select(
            F.lit(name).alias("dimension"), F.col(col).alias("member_value"), F.col(key).alias("member_key")
        )
        for name, (col, key) in flights.CODE_DIMENSIONS.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def flight_missing_key_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Pairs whose booking, passenger, airline or airport cannot resolve."""
    return fr.missing_key_counts(_pairs(spark, feeds_dir))


def flight_unresolved_airports(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The first ten pairs missing an airport, with the total."""
    return fr.unresolved_airports(_pairs(spark, feeds_dir))


def flight_record_duplicates(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Flight records delivered more than once, and how many versions."""
    return fr.record_duplicates(_flight_feeds(spark, feeds_dir)[0])


def passenger_attribute_conflicts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Passengers whose tickets disagree on gender, age or nationality."""
    return fr.passenger_conflicts(_pairs(spark, feeds_dir))


def top_destinations(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The five destinations with most tickets."""
    return fr.top_destinations(flight_warehouse(spark, feeds_dir))


def top_routes(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The five directed routes with most tickets."""
    return fr.top_routes(flight_warehouse(spark, feeds_dir))


def tickets_by_gender(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Tickets per passenger gender."""
    return fr.tickets_by_gender(flight_warehouse(spark, feeds_dir))


def top_airlines_by_delay(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The ten airline names with the highest mean delay."""
    return fr.top_airlines_by_delay(flight_warehouse(spark, feeds_dir))


def top_airlines_by_duration(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The ten airline names with the longest mean duration."""
    return fr.top_airlines_by_duration(flight_warehouse(spark, feeds_dir))


def tickets_by_status(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Tickets per flight status."""
    return fr.tickets_by_status(flight_warehouse(spark, feeds_dir))


def revenue_by_channel(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """US-dollar revenue per sales channel."""
    return fr.revenue_by_channel(flight_warehouse(spark, feeds_dir))


def revenue_by_payment(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """US-dollar revenue per payment method."""
    return fr.revenue_by_payment(flight_warehouse(spark, feeds_dir))


def tickets_by_booking_month(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Tickets per booking year and month."""
    return fr.tickets_by_booking_month(flight_warehouse(spark, feeds_dir))


def avg_bags_by_cabin(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Mean bags per ticket per cabin."""
    return fr.avg_bags_by_cabin(flight_warehouse(spark, feeds_dir))


def flight_scorecard(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The one-row dashboard card."""
    return fr.flight_scorecard(flight_warehouse(spark, feeds_dir))


#: The dashboard's example slice: premium cabins booked in the summer months.
SUMMER_PREMIUM_SLICE = {"cabin_class": ["BUSINESS", "FIRST"], "booking_month": [6, 7, 8]}
#: The trend line's example slice: the two online channels.
ONLINE_CHANNEL_SLICE = {"sales_channel": ["WEB", "APP"]}


def flight_scorecard_sliced(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The dashboard card under a slice on cabin and booking month."""
    return fr.flight_scorecard(flight_warehouse(spark, feeds_dir), SUMMER_PREMIUM_SLICE)


def flight_dashboard_slices(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The scorecard for every combination of channel, payment, currency and status."""
    return fr.scorecard_cube(flight_warehouse(spark, feeds_dir))


def flight_dashboard_refresh(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The data of every dashboard chart for each value of every slicer."""
    return fr.dashboard_refresh(flight_warehouse(spark, feeds_dir))


def revenue_kpi(spark: SparkSession, feeds_dir: str, target: str = "100000000.00") -> DataFrame:
    """Revenue against a goal."""
    return fr.revenue_kpi(flight_warehouse(spark, feeds_dir), target)


def delay_kpi(spark: SparkSession, feeds_dir: str, target: float = 15.0) -> DataFrame:
    """Mean delay against a 15-minute target."""
    return fr.delay_kpi(flight_warehouse(spark, feeds_dir), target)


def monthly_ticket_trend(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Tickets per booking month under the online-channel slice."""
    return fr.tickets_by_booking_month(flight_warehouse(spark, feeds_dir), ONLINE_CHANNEL_SLICE)


def revenue_by_airline(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Revenue and tickets per airline name."""
    return fr.revenue_by_airline(flight_warehouse(spark, feeds_dir))


def airline_revenue_waterfall(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each airline's step towards total revenue."""
    return fr.airline_revenue_waterfall(flight_warehouse(spark, feeds_dir))


def gender_share(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each gender's share of tickets."""
    return fr.gender_share(flight_warehouse(spark, feeds_dir))


def rollup_flight_time(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Tickets and revenue over booking year > month > day."""
    return fr.rollup_flight_time(flight_warehouse(spark, feeds_dir))


def rollup_airline(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Tickets and revenue over airline name > code."""
    return fr.rollup_airline(flight_warehouse(spark, feeds_dir))


def rollup_demographics(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Tickets over nationality > gender."""
    return fr.rollup_demographics(flight_warehouse(spark, feeds_dir))


def flight_time_drill_down(spark: SparkSession, feeds_dir: str, year: int = 2024, month: int = 3) -> DataFrame:
    """Tickets and revenue per day of one booking month (March 2024 by default)."""
    return fr.flight_time_drill_down(flight_warehouse(spark, feeds_dir), year, month)


def approx_distinct_passengers_by_month(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Estimated distinct passengers per booking month."""
    return fr.approx_distinct_passengers_by_month(flight_warehouse(spark, feeds_dir))


# -- load lifecycle ---------------------------------------------------------------
def _snapshot(wh: Warehouse, names: list[str], schemas: dict, label: str) -> None:
    for name in names:
        wh.overwrite(wh.read(name, schemas[name]), f"_{label}/{name}")


def flight_load_rerun(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Load twice on the same feeds; report counts and changed rows per table."""
    wh = fresh_warehouse(spark, "flights-rerun")
    feeds = _flight_feeds(spark, feeds_dir)
    flights.load_flights(*feeds, wh)
    names = list(flights.FLIGHT_TABLES)
    _snapshot(wh, names, flights.FLIGHT_TABLES, "first")
    flights.load_flights(*feeds, wh)
    rows = []
    for name in names:
        first = wh.read(f"_first/{name}", flights.FLIGHT_TABLES[name])
        second = flights.table(wh, name)
        label = "ticket_fact" if name == "ticket_fact" else name
        rows.append((label, first.count(), second.count(), first.exceptAll(second).count()))
    return spark.createDataFrame(rows, "table_name string, rows_after_first bigint, rows_after_second bigint, changed_rows bigint")


def flight_load_restart(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Stop a load after its dimensions, run it again, and return the final fact."""
    wh = fresh_warehouse(spark, "flights-restart")
    feeds = _flight_feeds(spark, feeds_dir)
    try:
        flights.load_flights(*feeds, wh, stop_after="dimensions")
    except flights.LoadStopped:
        pass
    flights.load_flights(*feeds, wh)
    return flights.fact_with_codes(wh).select(
        "record_id", "passenger_id", "airline_code", "origin_airport", "destination_airport",
        "booking_datetime", "status", "ticket_price_usd_est", "delay_min",
    )


def flight_incremental_load(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Load tickets of the first half of the ticket feed, then the rest; return passengers and their batch."""
    wh = fresh_warehouse(spark, "flights-incremental")
    flight_rows, ticket_rows = _flight_feeds(spark, feeds_dir)
    half = (ticket_rows.agg(F.max("line_no")).first()[0] or 0) // 2
    first_tickets = ticket_rows.where(F.col("line_no") <= half)
    first_flights = flight_rows.join(first_tickets.select(F.col("line_no").alias("record_id")), "record_id", "left_semi")
    flights.load_flights(first_flights, first_tickets, wh, load_id="batch1")
    top = flights.table(wh, "passenger").agg(F.max("passenger_key")).first()[0] or 0
    flights.load_flights(
        flight_rows.join(first_flights.select("line_no"), "line_no", "left_anti"),
        ticket_rows.where(F.col("line_no") > half), wh, load_id="batch2",
    )
    members = flights.table(wh, "passenger")
    return members.select(
        "passenger_id", "passenger_key", F.when(F.col("passenger_key") <= top, 1).otherwise(2).cast("int").alias("first_batch")
    )


def passenger_history(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every version of each passenger's gender, age and nationality with its period."""
    wh = fresh_warehouse(spark, "passenger-history")
    return history.build_history(wh, flights.load_flights(*_flight_feeds(spark, feeds_dir), wh).pairs)


def warehouse_row_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Row count of every table of both warehouses after all loads."""
    fwh, rwh = flight_warehouse(spark, feeds_dir), retail_warehouse(spark, feeds_dir)
    rows = [("flights", name, flights.table(fwh, name).count()) for name in flights.FLIGHT_TABLES]
    rows += [("retail", name, retail.table(rwh, name).count()) for name in retail.RETAIL_TABLES]
    return spark.createDataFrame(rows, "warehouse string, table_name string, row_count bigint")


def warehouse_key_audit(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """What every foreign key of both loaded warehouses points to."""
    return quality.check_stored_keys(flight_warehouse(spark, feeds_dir), retail_warehouse(spark, feeds_dir))


def retail_full_refresh(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Load, empty everything but the calendar, reload; counts and smallest keys."""
    wh = fresh_warehouse(spark, "retail-refresh")
    load_retail(spark, feeds_dir, wh)
    retail.full_refresh(wh)
    load_retail(spark, feeds_dir, wh)
    rows = []
    for name, (_, key) in retail.RETAIL_TABLES.items():
        t = retail.table(wh, name)
        agg = t.agg(F.count(F.lit(1)).alias("n"), (F.min(key) if key else F.lit(None).cast("bigint")).alias("k")).first()
        rows.append((name, agg["n"], agg["k"]))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, min_key bigint")


def sales_orphan_codes(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sales codes with no dimension member, per relationship."""
    return quality.orphan_codes(
        read_named_feed(spark, feeds_dir, "sales_feed"),
        purchases_warehouse(spark, feeds_dir),
    )


def retail_dimension_conflicts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Retail codes whose lines disagree on attributes."""
    return quality.retail_conflicts(
        read_named_feed(spark, feeds_dir, "purchase_feed"), read_named_feed(spark, feeds_dir, "sales_feed")
    )


# -- streams ------------------------------------------------------------------------
def _sales_streamed(spark: SparkSession, feeds_dir: str) -> Warehouse:
    wh = fresh_warehouse(spark, "sales-stream")
    retail.load_purchases(read_named_feed(spark, feeds_dir, "purchase_feed"), wh)
    lines = loads.read_feed_stream(spark, f"{feeds_dir.rstrip('/')}/sales_feed.parquet", SALES_FEED_SCHEMA)
    loads.run_to_end(loads.sales_stream_load(lines, wh, wh.path("_streams/sales_load")))
    return wh


def sales_stream_load(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sales lines loaded from a stream; returns the stored fact with natural codes."""
    return retail.fact_with_codes(_sales_streamed(spark, feeds_dir), "sales_fact")


def streaming_daily_sales(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Daily sales totals kept by a stateful stream over the streamed sales fact."""
    wh = _sales_streamed(spark, feeds_dir)
    loads.run_to_end(loads.daily_sales_totals(spark, wh, wh.path("_streams/daily_sales")))
    return wh.read("daily_sales").select("date_key", "units_sold", "sales_amount", "lines")


def _flights_streamed(spark: SparkSession, feeds_dir: str) -> Warehouse:
    wh = fresh_warehouse(spark, "flights-stream")
    flight_rows = loads.read_feed_stream(spark, f"{feeds_dir.rstrip('/')}/flight_feed.parquet", FLIGHT_FEED_SCHEMA)
    ticket_rows = loads.read_feed_stream(spark, f"{feeds_dir.rstrip('/')}/ticket_feed.parquet", TICKET_FEED_SCHEMA)
    loads.run_to_end(loads.flight_stream_load(flight_rows, ticket_rows, wh, wh.path("_streams/flight_load")))
    return wh


def flight_stream_load(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Both flight feeds loaded from streams; returns the stored tickets with natural values."""
    return flights.fact_with_codes(_flights_streamed(spark, feeds_dir)).select(
        "record_id", "passenger_id", "airline_code", "origin_airport", "destination_airport",
        "booking_datetime", "status", "ticket_price_usd_est", "delay_min",
    )


def streaming_monthly_tickets(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Tickets per booking month kept by a stateful stream over the streamed ticket fact."""
    wh = _flights_streamed(spark, feeds_dir)
    loads.run_to_end(loads.monthly_ticket_totals(spark, wh, wh.path("_streams/monthly_tickets")))
    return wh.read("monthly_tickets").select("year", "month", "tickets")
