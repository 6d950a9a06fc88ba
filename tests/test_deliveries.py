"""Delivered files.  All deliveries here are made up for the tests."""

from decimal import Decimal

from starloom.plans.flight_deliveries import load_flight_deliveries
from starloom.plans.retail_deliveries import load_retail_deliveries
from starloom.sources.deliveries import file_lines

BOUGHT = "fecha,cod_proveedor,nombre_proveedor,cod_producto,nombre_producto,marca_producto,categoria,cod_sucursal,nombre_sucursal,region,departamento,unidades,costo_unitario"
SOLD = "fecha,cod_cliente,nombre_cliente,tipo_cliente,cod_vendedor,nombre_vendedor,cod_producto,nombre_producto,marca_producto,categoria,cod_sucursal,nombre_sucursal,region,departamento,unidades,precio_unitario"
FLIGHTS = "record_id,airline_code,airline_name,flight_number,origin_airport,destination_airport,departure_datetime,arrival_datetime,duration_min,delay_min,aircraft_type,status,cabin_class,seat"
TICKETS = "passenger_id;passenger_gender;passenger_age;passenger_nationality;booking_datetime;sales_channel;payment_method;ticket_price;ticket_price_usd_est;currency;bags_total;bags_checked"


def _file(*lines, end="\r\n"):
    return "".join(line + end for line in lines)


def _bought(product, units=2, cost="10.50", date="03/08/Z018", supplier="P0001"):
    return f"{date},{supplier},Sup,{product},Soap,B,Cat,S101,Branch,R,D,{units},{cost}"


def _sold(product, units=1, branch="S101", customer="C1"):
    return f"4/8/2018,{customer},Ann,MINORISTA,V01,Sel,{product},Soap,B,Cat,{branch},Branch,R,D,{units},20.00"


def test_fields_go_by_header_name_and_quotes_enclose_separators(spark):
    texts = [(1, 'b,a\r\n\r\n"x, ""y""",1\r\n2\n,"",3'), (2, None), (3, ""), (4, "a")]
    rows = file_lines(spark.createDataFrame(texts, "delivery_id long, t string"), "t", ["a", "b", "c"], quoted=True, skip_blank=True)
    assert sorted(tuple(r) for r in rows.collect()) == [
        (1, 1, 0, "1", 'x, "y"', None), (1, 2, -1, None, "2", None), (1, 3, 1, None, None, None),
    ]


def test_retail_deliveries_fail_by_file_and_load_once(spark, warehouse):
    deliveries = spark.createDataFrame([
        (1, _file(BOUGHT, _bought("PR1"), _bought("PR1")), _file(SOLD, _sold("PR1"), _sold("PR1", branch="S999"))),
        (2, _file(BOUGHT, _bought("PR2", cost="250000000.00")), _file(SOLD, _sold("PR1", units=3))),  # cost too large
        (3, _file(BOUGHT, _bought("PR3", supplier="")), _file(SOLD, _sold("PR4"))),  # PR4 comes one delivery later
        (4, _file(BOUGHT, _bought("PR4"), _bought("PR1", date="")), _file(SOLD, _sold("PR4"), "4/8/2018,C1")),  # short line
        (5, None, _file(SOLD, _sold("PR2"))),  # PR2 was only in a failed file
        (6, _file(BOUGHT, _bought("PR1", date="31/02/2018")), _file(SOLD, _sold("PR4", customer=""))),
    ], "delivery_id long, purchases_csv string, sales_csv string")
    nothing = (0, 0, Decimal("0.00"))
    expected = {
        (1, "purchases", "loaded", 2, 0, Decimal("42.00")), (1, "sales", "loaded", 1, 1, Decimal("20.00")),
        (2, "purchases", "failed", *nothing), (2, "sales", "loaded", 1, 0, Decimal("60.00")),
        (3, "purchases", "loaded", 1, 0, Decimal("21.00")), (3, "sales", "failed", *nothing),
        (4, "purchases", "loaded", 1, 1, Decimal("21.00")), (4, "sales", "failed", *nothing),
        (5, "purchases", "loaded", *nothing), (5, "sales", "failed", *nothing),
        (6, "purchases", "failed", *nothing), (6, "sales", "loaded", 0, 1, Decimal("0.00")),
    }
    load = load_retail_deliveries(deliveries.where("delivery_id <= 2"), warehouse)
    assert {tuple(r) for r in load.report.collect()} == {r for r in expected if r[0] <= 2}
    load = load_retail_deliveries(deliveries, warehouse)
    assert sorted(tuple(r) for r in load.report.collect()) == sorted(expected)
    assert sorted((r.delivery_id, r.feed, r.reason) for r in load.rejects.collect()) == [
        (4, "purchases", "date_outside_calendar"), (6, "sales", "unknown_customer"),
    ]
    assert sorted((r.cod_producto, r.product_key) for r in warehouse.read("product").collect()) == [("PR1", 1), ("PR3", 2), ("PR4", 3)]


def test_flight_deliveries_pair_by_position_and_load_once(spark, warehouse):
    def flight(record, name="Air", airline="aa", extra=""):
        return f'{record},{airline},"{name}",AA1,AOP,{"" if record == 3 else "XBN"},01/02/2023 10:00,01/02/2023 11:00,60,,A320,ON_TIME,ECONOMY,1A{extra}'

    def ticket(n):
        return f"Passenger-{n};M;30;GTM;01/01/2023 09:30;WEB;CARD;77,60;77.60;USD;1;1"

    deliveries = spark.createDataFrame([
        (1, _file(FLIGHTS, flight(2, "Air, Late"), flight(1), flight(2), flight(3), flight(9)), _file(TICKETS, ticket("a"), "", ticket("b"), ticket("c"), end="\n")),
        (2, _file(FLIGHTS, flight(1, "Other"), flight(2, extra=",x")), _file(TICKETS, ticket("d"), ticket("e"))),
        (3, _file(FLIGHTS, flight(1, "Renamed")), _file(TICKETS, ticket("A"))),
        (4, None, _file(TICKETS, ticket("f"))),
    ], "delivery_id long, flights_csv string, tickets_csv string")
    for _ in range(2):
        load = load_flight_deliveries(deliveries, warehouse)
        stored = load.loaded.select("delivery_id", "record_id", "passenger_id", "airline_name", "ticket_price", "delay_min")
        assert sorted(tuple(r) for r in stored.collect()) == [
            (1, 1, "passenger-a", "Air, Late", Decimal("77.60"), 0), (1, 2, "passenger-b", "Air, Late", Decimal("77.60"), 0),
            (3, 1, "passenger-a", "Air, Late", Decimal("77.60"), 0),
        ]
        assert [tuple(r) for r in load.failed.collect()] == [(2, "surplus fields")]
        assert sorted((r.delivery_id, r.flight_line_no, *r.reasons) for r in load.rejects.collect()) == [
            (1, 3, "duplicate_record_id"), (1, 4, "destination_airport"),
        ]
