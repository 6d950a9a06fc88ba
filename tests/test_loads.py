"""Load invariants: nothing lost, reruns idempotent, stops resumable, failures on purpose."""

import pytest
from pyspark.sql import functions as F

from starloom.operators.dimensions import extend_dimensions
from starloom.plans import flight_reports as fr
from starloom.plans import flights, jobs, margins, retail
from starloom.plans.retail_reports import bought_vs_sold
from starloom.sources.feeds import FeedFormatError, read_named_feed


@pytest.fixture(scope="module")
def feeds(data_dir):
    return f"{data_dir}/sf0.001"


def test_purchases_loaded_plus_rejected_is_input(spark, feeds, warehouse):
    feed = read_named_feed(spark, feeds, "purchase_feed")
    load = retail.load_purchases(feed, warehouse)
    assert load.loaded.count() + load.rejects.count() == feed.count()
    keys = retail.table(warehouse, "product").orderBy("cod_producto").select("product_key").collect()
    assert [r[0] for r in keys] == list(range(1, len(keys) + 1))


def test_flight_pairs_are_loaded_or_rejected(spark, feeds, warehouse):
    f, t = read_named_feed(spark, feeds, "flight_feed"), read_named_feed(spark, feeds, "ticket_feed")
    load = flights.load_flights(f, t, warehouse)
    assert load.pairs.count() == load.loaded.count() + load.rejects.count()
    fact = flights.table(warehouse, "ticket_fact")
    assert fact.count() == fact.select("record_id").distinct().count() == load.loaded.count()
    for key, dim in [("passenger_key", "passenger"), ("airline_key", "airline"), ("cabin_key", "cabin")]:
        members = flights.table(warehouse, dim).select(key)
        assert fact.join(members, key, "left_anti").count() == 0


def test_flight_rerun_changes_nothing(spark, feeds):
    out = {r.table_name: r for r in jobs.flight_load_rerun(spark, feeds).collect()}
    assert set(out) == set(flights.FLIGHT_TABLES)
    assert all(r.rows_after_first == r.rows_after_second and r.changed_rows == 0 for r in out.values())


def test_restart_equals_one_clean_run(spark, feeds):
    restarted = jobs.flight_load_restart(spark, feeds)
    clean = jobs.flight_star_load(spark, feeds).select(restarted.columns)
    assert restarted.exceptAll(clean).count() == 0 and clean.exceptAll(restarted).count() == 0


def test_restart_after_partial_fact(spark, feeds, warehouse):
    f, t = read_named_feed(spark, feeds, "flight_feed"), read_named_feed(spark, feeds, "ticket_feed")
    with pytest.raises(flights.LoadStopped):
        flights.load_flights(f, t, warehouse, stop_after="dimensions")
    pairs = warehouse.read("_pairs_flights")
    part = flights.chosen_pairs(pairs).where(F.col("record_id") <= 100)
    warehouse.append(flights.resolve_keys(warehouse, part), "ticket_fact")
    done = flights.load_flights(f, t, warehouse)
    fact = flights.table(warehouse, "ticket_fact")
    assert fact.count() == fact.select("record_id").distinct().count() == done.loaded.count()


def test_incremental_keys_grow(spark, feeds):
    members = jobs.flight_incremental_load(spark, feeds)
    first = members.where("first_batch = 1").agg(F.max("passenger_key")).first()[0]
    second = members.where("first_batch = 2").agg(F.min("passenger_key")).first()[0]
    assert second is None or second > first
    assert members.count() == members.select("passenger_id").distinct().count()


def test_full_refresh_restarts_keys(spark, feeds):
    rows = {r.table_name: r for r in jobs.retail_full_refresh(spark, feeds).collect()}
    assert rows["calendar"].row_count == 5844
    assert all(rows[n].min_key == 1 for n in ("product", "branch", "supplier", "customer", "seller"))


def test_unknown_product_fails_sales_load(spark, feeds, warehouse):
    retail.load_purchases(read_named_feed(spark, feeds, "purchase_feed"), warehouse)
    sales = read_named_feed(spark, feeds, "sales_feed").withColumn(
        "cod_producto", F.when(F.col("line_no") == 1, F.lit("PR999999")).otherwise(F.col("cod_producto"))
    )
    with pytest.raises(retail.UnknownProductError):
        retail.load_sales(sales, warehouse)
    assert not warehouse.exists("sales_fact")


def test_layout_checks_fail(spark, feeds, warehouse):
    feed = read_named_feed(spark, feeds, "purchase_feed")
    wide = feed.withColumn("cod_producto", F.when(F.col("line_no") == 2, F.lit("X" * 11)).otherwise(F.col("cod_producto")))
    with pytest.raises(FeedFormatError):
        retail.load_purchases(wide, warehouse)
    junk = feed.withColumn("unidades", F.when(F.col("line_no") == 2, F.lit("12x")).otherwise(F.col("unidades")))
    with pytest.raises(FeedFormatError):
        retail.load_purchases(junk, warehouse)
    bad_date = feed.withColumn("fecha", F.when(F.col("line_no") == 2, F.lit("31/02/2020")).otherwise(F.col("fecha")))
    with pytest.raises(retail.BadDateError):
        retail.load_purchases(bad_date, warehouse)


def test_fan_out_reproduces_row_pairing(spark, warehouse):
    # One product bought twice (10, 20) and sold three times (1, 2, 3).
    spark_rows = [
        (1, "01/01/2020", "P0001", "Sup", "PR000001", "Thing", "B", "C", "S101", "Br", "R", "D", "10", "1.00"),
        (2, "02/01/2020", "P0001", "Sup", "PR000001", "Thing", "B", "C", "S101", "Br", "R", "D", "20", "1.00"),
        (3, "02/01/2020", "P0001", "Sup", "PR000002", "Other", "B", "C", "S101", "Br", "R", "D", "5", "1.00"),
    ]
    from starloom.sources.feeds import PURCHASE_FEED_SCHEMA, SALES_FEED_SCHEMA

    retail.load_purchases(spark.createDataFrame(spark_rows, PURCHASE_FEED_SCHEMA), warehouse)
    sales_rows = [
        (i, "03/01/2020", "C000000001", "Cli", "MINORISTA", "V01", "Sel", "PR000001", "Thing", "B", "C", "S101", "Br", "R", "D", str(i), "2.00")
        for i in (1, 2, 3)
    ]
    retail.load_sales(spark.createDataFrame(sales_rows, SALES_FEED_SCHEMA), warehouse)
    true = {r.nombre_producto: (r.units_bought, r.units_sold) for r in bought_vs_sold(warehouse).collect()}
    fan = {r.nombre_producto: (r.units_bought, r.units_sold) for r in bought_vs_sold(warehouse, fan_out=True).collect()}
    assert true == {"Thing": (30, 6), "Other": (5, None)}
    assert fan == {"Thing": (90, 12), "Other": (5, None)}


def test_attributes_are_fetched_without_moving_all_rows(spark, warehouse, monkeypatch):
    plans, overwrite = [], warehouse.overwrite

    def seen(df, name, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        overwrite(df, name, **options)

    monkeypatch.setattr(warehouse, "overwrite", seen)
    rows = spark.createDataFrame([(i, f"c{i % 5}", f"name {i}", "type") for i in range(50)], "line_no long, cod_cliente string, nombre_cliente string, tipo_cliente string")
    extend_dimensions(warehouse, rows, "line_no", retail.member_sources("customer"))
    assert "BroadcastHashJoin" in plans[-1] and "LeftSemi" in plans[-1]
    assert {(r.cod_cliente, r.customer_key, r.nombre_cliente) for r in retail.table(warehouse, "customer").collect()} == {(f"c{i}", i + 1, f"name {i}") for i in range(5)}


def test_staged_sales_lines_leave_out_what_purchases_describe(spark, data_dir):
    wh = jobs.fresh_warehouse(spark, "staged-sales")
    jobs.load_retail(spark, f"{data_dir}/sf0.001", wh)
    staged = spark.read.parquet(wh.path("_sales_staging/*")).columns
    assert {"cod_producto", "cod_sucursal", "nombre_cliente", "nombre_vendedor"} <= set(staged)
    assert not {"fecha", "nombre_producto", "marca_producto", "categoria", "nombre_sucursal", "region", "departamento"} & set(staged)


def test_margins_sum_units_per_year_first(spark, data_dir):
    wh = jobs.retail_warehouse(spark, f"{data_dir}/sf0.001")
    lines = retail.purchases(wh)
    placed = margins.stretches(lines)
    plan = placed._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [product_key" in plan and "date_key" not in plan[plan.rindex("Aggregate [product_key"):].split("\n")[0]
    ends = placed.groupBy("product_key", "branch_key").agg(F.min("first").alias("a"), F.max("past").alias("b"))
    sums = lines.groupBy("product_key", "branch_key").agg(F.sum("units").alias("n"))
    assert all(r.a == 0 and r.b == r.n for r in ends.join(sums, ["product_key", "branch_key"]).collect())


def test_months_are_spelled_out_after_tickets_are_summed(spark, data_dir):
    plan = fr.dashboard_refresh(jobs.flight_warehouse(spark, f"{data_dir}/sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "format_string" in plan and "format_string" not in plan[plan.rindex("Aggregate ["):]
