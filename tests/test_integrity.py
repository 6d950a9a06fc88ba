"""Foreign keys of stored tables, tables in the catalog, and retail files that follow one another."""

import pytest
from pyspark.sql import functions as F

from starloom.operators.integrity import repeated_values
from starloom.plans import flights, jobs, quality, retail
from starloom.sources.feeds import read_named_feed
from starloom.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def feeds(data_dir):
    return f"{data_dir}/sf0.001"


def _copy(spark, wh, schemas, folder):
    """The stored tables in a folder of their own, for a test to break."""
    new = Warehouse(spark, str(folder))
    for name, schema in schemas.items():
        new.overwrite(wh.read(name, schema), name)
    return new


@pytest.fixture()
def stored(spark, feeds, tmp_path):
    flight_wh = _copy(spark, jobs.flight_warehouse(spark, feeds), flights.FLIGHT_TABLES, tmp_path / "flights")
    retail_wh = _copy(spark, jobs.retail_warehouse(spark, feeds), {n: s for n, (s, _) in retail.RETAIL_TABLES.items()}, tmp_path / "retail")
    return flight_wh, retail_wh


def test_loaded_facts_have_no_orphans(spark, feeds):
    found = {(r.fact, r.role): r for r in jobs.warehouse_key_audit(spark, feeds).collect()}
    assert len(found) == 21
    assert all(r.orphan_rows == r.repeated_keys == 0 for r in found.values())
    assert all(r.null_keys == 0 or r.role in ("departure", "arrival") for r in found.values())
    sold = retail.sales(jobs.retail_warehouse(spark, feeds))
    customer = found["sales_fact", "customer"]
    assert (customer.fact_rows, customer.members_used) == (sold.count(), sold.select("customer_key").distinct().count())


def test_a_deleted_and_a_doubled_member_are_found(spark, stored):
    flight_wh, retail_wh = stored
    airports = flights.table(flight_wh, "airport").collect()
    origins = {r[0]: r[1] for r in flights.table(flight_wh, "ticket_fact").groupBy("origin_airport_key").count().collect()}
    lost = next(iter(origins))
    flight_wh.overwrite(spark.createDataFrame([r for r in airports if r.airport_key != lost], flights.AIRPORT_SCHEMA), "airport")
    sellers = retail.table(retail_wh, "seller").collect()
    retail_wh.overwrite(spark.createDataFrame([*sellers, sellers[0]], retail.SELLER_SCHEMA), "seller")
    found = {(r.fact, r.role): r for r in quality.check_stored_keys(flight_wh, retail_wh).collect()}
    origin, seller = found["ticket_fact", "origin_airport"], found["sales_fact", "seller"]
    assert (origin.orphan_rows, origin.members_used, origin.members) == (origins[lost], len(origins) - 1, len(airports) - 1)
    assert (seller.repeated_keys, seller.members, seller.orphan_rows) == (2, len(sellers) + 1, 0)  # its key and its code


def test_a_record_stored_twice_fails_the_check(spark, stored):
    flight_wh, retail_wh = stored
    flight_wh.append(flights.table(flight_wh, "ticket_fact").limit(1), "ticket_fact")
    with pytest.raises(quality.RepeatedKeyError):
        quality.check_stored_keys(flight_wh, retail_wh)


def test_repeated_values_are_compared_exactly(spark):
    rows = spark.createDataFrame([("a",), ("b",), ("a",), (None,), (None,)], "k string")
    assert [tuple(r) for r in repeated_values(rows, "k").collect()] == [("a", 2)]


def test_tables_exist_empty_and_sql_reads_what_loads_add(spark, feeds, warehouse):
    retail.create_tables(warehouse, "typed_retail_test")
    flights.create_tables(warehouse, "typed_retail_test")
    for name, (schema, _) in retail.RETAIL_TABLES.items():
        table = spark.table(f"typed_retail_test.{name}")
        assert table.isEmpty() and {(f.name, f.dataType) for f in table.schema} == {(f.name, f.dataType) for f in schema}
    load = retail.load_purchases(read_named_feed(spark, feeds, "purchase_feed"), warehouse)
    years = spark.sql("select year, count(*) n from typed_retail_test.purchase_fact group by year").collect()
    assert sum(r.n for r in years) == load.loaded.count() > 0 and None not in {r.year for r in years}
    assert spark.table("typed_retail_test.product").count() == retail.table(warehouse, "product").count() > 0


def test_a_second_file_adds_all_its_lines_and_a_rerun_none(spark, feeds, warehouse):
    bought, sold = read_named_feed(spark, feeds, "purchase_feed"), read_named_feed(spark, feeds, "sales_feed")
    other = bought.withColumn("unidades", F.lit("7"))  # another file, its lines numbered alike
    first, second = retail.load_purchases(bought, warehouse), retail.load_purchases(other, warehouse)
    assert retail.purchases(warehouse).count() == first.loaded.count() + second.loaded.count() == 2 * first.loaded.count()
    assert {r.units for r in second.loaded.select("units").distinct().collect()} == {7}
    assert first.rejects.count() == second.rejects.count()
    retail.load_purchases(other, warehouse)
    assert retail.purchases(warehouse).count() == 2 * first.loaded.count()
    part = retail.load_sales(sold.where("line_no <= 100"), warehouse, load_id="day")
    whole = retail.load_sales(sold, warehouse, load_id="day")  # the same file, grown since
    assert retail.sales(warehouse).count() == whole.loaded.count() > part.loaded.count() > 0
