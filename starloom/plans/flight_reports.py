"""Reports, dashboard datasets and audits over the flight-ticket warehouse.

Time roles carry smart ``yyyyMMddHHmmss`` keys, so booking year, month and day
come from key arithmetic instead of a join with the (growing) date-time
dimension.  Facts are aggregated on their foreign keys before dimension
attributes are joined in.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.olap import kpi_vs_target, rollup_levels, running_contribution, share_of_total, top_k
from starloom.plans.flights import CODE_DIMENSIONS, table
from starloom.sources.warehouse import Warehouse

REVENUE = "decimal(28,2)"


def _booking(part: str) -> Column:
    key = F.col("booking_datetime_key")
    div = {"year": 10_000_000_000, "month": 100_000_000, "day": 1_000_000}[part]
    value = (key / F.lit(div)).cast("bigint")
    return (value if part == "year" else value % 100).cast("int")


def fact(wh: Warehouse) -> DataFrame:
    return table(wh, "ticket_fact")


def _revenue(name: str = "revenue_usd") -> Column:
    return F.sum("ticket_price_usd_est").cast(REVENUE).alias(name)


def _tickets(name: str = "tickets") -> Column:
    return F.count(F.lit(1)).alias(name)


def _resum(name: str, dtype: str) -> Column:
    return F.sum(name).cast(dtype).alias(name)


#: Slicer attribute -> (dimension, its key, the fact's key).
SLICER_DIMENSIONS = {
    **{attr: (name, key, key) for name, (attr, key) in CODE_DIMENSIONS.items()},
    "airline_code": ("airline", "airline_key", "airline_key"),
    "airline_name": ("airline", "airline_key", "airline_key"),
    "passenger_gender": ("passenger", "passenger_key", "passenger_key"),
    "passenger_nationality": ("passenger", "passenger_key", "passenger_key"),
    "origin_airport": ("airport", "airport_key", "origin_airport_key"),
    "destination_airport": ("airport", "airport_key", "destination_airport_key"),
}


def sliced(wh: Warehouse, slicers: Mapping[str, Sequence[object]] | None) -> DataFrame:
    """The fact restricted to a slice: OR within an attribute, AND across.

    Attributes: those of :data:`SLICER_DIMENSIONS` (filtered on their
    dimension and semi-joined), ``booking_year``, ``booking_month`` and
    ``booking_day`` (from the booking key), and ``status`` (on the fact).
    """
    out = fact(wh)
    for attr, values in (slicers or {}).items():
        values = list(values)
        if attr in SLICER_DIMENSIONS:
            name, key, fact_key = SLICER_DIMENSIONS[attr]
            column = "airport_code" if name == "airport" else attr
            members = table(wh, name).where(F.col(column).isin(values)).select(F.col(key).alias(fact_key))
            out = out.join(members, fact_key, "left_semi")
        elif attr in ("booking_year", "booking_month", "booking_day"):
            out = out.where(_booking(attr.removeprefix("booking_")).isin(values))
        elif attr == "status":
            out = out.where(F.col("status").isin(values))
        else:
            raise ValueError(f"unknown slicer attribute {attr!r}")
    return out


def _by_member(wh: Warehouse, dim: str, key: str, attrs: Sequence[str], measures: Sequence[Column], facts: DataFrame | None = None) -> DataFrame:
    per_key = (facts if facts is not None else fact(wh)).groupBy(key).agg(*measures)
    return per_key.join(table(wh, dim).select(key, *attrs), key)


# -- the fixed reports -------------------------------------------------------------
def top_destinations(wh: Warehouse, k: int = 5) -> DataFrame:
    per = _by_member(wh, "airport", "airport_key", ["airport_code"], [_tickets()],
                     fact(wh).withColumnRenamed("destination_airport_key", "airport_key"))
    per = per.select(F.col("airport_code").alias("destination_airport"), "tickets")
    ranked = top_k(per, [F.col("tickets").desc(), F.col("destination_airport").asc()], k)
    return ranked.select("position", "destination_airport", "tickets")


def top_routes(wh: Warehouse, k: int = 5) -> DataFrame:
    per = fact(wh).groupBy("origin_airport_key", "destination_airport_key").agg(_tickets())
    airports = table(wh, "airport")
    per = per.join(airports.select(F.col("airport_key").alias("origin_airport_key"), F.col("airport_code").alias("origin_airport")), "origin_airport_key")
    per = per.join(
        airports.select(F.col("airport_key").alias("destination_airport_key"), F.col("airport_code").alias("destination_airport")),
        "destination_airport_key",
    )
    ranked = top_k(per, [F.col("tickets").desc(), F.col("origin_airport").asc(), F.col("destination_airport").asc()], k)
    return ranked.select("position", "origin_airport", "destination_airport", "tickets")


def tickets_by_gender(wh: Warehouse) -> DataFrame:
    """Tickets (not passengers) per the passenger dimension's gender."""
    per = _by_member(wh, "passenger", "passenger_key", ["passenger_gender"], [_tickets()])
    return per.groupBy("passenger_gender").agg(_resum("tickets", "bigint")).orderBy(F.col("tickets").desc())


def _airline_means(wh: Warehouse, column: str, name: str, k: int) -> DataFrame:
    per = _by_member(wh, "airline", "airline_key", ["airline_name"],
                     [F.sum(column).alias("_sum"), F.count(column).alias("_n")])
    means = per.groupBy("airline_name").agg(
        F.try_divide(F.sum("_sum").cast("double"), F.sum("_n").cast("double")).alias(name)
    )
    ranked = top_k(means, [F.col(name).desc_nulls_last(), F.col("airline_name").asc()], k)
    return ranked.select("position", "airline_name", name)


def top_airlines_by_delay(wh: Warehouse, k: int = 10) -> DataFrame:
    """Highest mean delay per airline name; missing delays were stored as 0."""
    return _airline_means(wh, "delay_min", "avg_delay_min", k)


def top_airlines_by_duration(wh: Warehouse, k: int = 10) -> DataFrame:
    """Longest mean duration per airline name; missing durations are skipped."""
    return _airline_means(wh, "duration_min", "avg_duration_min", k)


def tickets_by_status(wh: Warehouse) -> DataFrame:
    return fact(wh).groupBy("status").agg(_tickets()).orderBy(F.col("tickets").desc())


def revenue_by_channel(wh: Warehouse) -> DataFrame:
    per = _by_member(wh, "sales_channel", "sales_channel_key", ["sales_channel"], [_revenue()])
    return per.select("sales_channel", "revenue_usd").orderBy(F.col("revenue_usd").desc())


def revenue_by_payment(wh: Warehouse) -> DataFrame:
    per = _by_member(wh, "payment_method", "payment_method_key", ["payment_method"], [_revenue()])
    return per.select("payment_method", "revenue_usd").orderBy(F.col("revenue_usd").desc())


def tickets_by_booking_month(wh: Warehouse, slicers: Mapping[str, Sequence[object]] | None = None) -> DataFrame:
    rows = sliced(wh, slicers)
    out = rows.groupBy(_booking("year").alias("year"), _booking("month").alias("month")).agg(_tickets())
    return out.orderBy("year", "month")


def avg_bags_by_cabin(wh: Warehouse) -> DataFrame:
    per = _by_member(wh, "cabin", "cabin_key", ["cabin_class"], [F.avg("bags_total").alias("avg_bags_total")])
    return per.select("cabin_class", "avg_bags_total").orderBy(F.col("avg_bags_total").desc())


# -- dashboard ----------------------------------------------------------------------
def flight_scorecard(wh: Warehouse, slicers: Mapping[str, Sequence[object]] | None = None) -> DataFrame:
    """One row: tickets, revenue, mean delay and cancelled fraction (0 with no tickets)."""
    rows = sliced(wh, slicers)
    cancelled = F.count_if(F.col("status") == F.lit("CANCELLED"))
    return rows.agg(
        F.count(F.lit(1)).cast("bigint").alias("tickets"),
        _revenue(),
        F.avg(F.col("delay_min").cast("double")).alias("avg_delay_min"),
        F.coalesce(F.try_divide(cancelled.cast("double"), F.count(F.lit(1)).cast("double")), F.lit(0.0)).alias("cancelled_fraction"),
    )


#: Slicers of the scorecard cube: attribute -> (dimension, key); ``status`` stands on the fact.
CARD_SLICERS = {
    "sales_channel": ("sales_channel", "sales_channel_key"),
    "payment_method": ("payment_method", "payment_method_key"),
    "currency": ("currency", "currency_key"),
}


def _card_sums() -> list[Column]:
    """Additive parts of the scorecard over fact rows."""
    return [
        _tickets(), _revenue(), F.sum("delay_min").alias("delay_min_total"), F.count("delay_min").alias("delays"),
        F.count_if(F.col("status") == F.lit("CANCELLED")).alias("cancelled"),
    ]


def _card_resums() -> list[Column]:
    """The same parts, summed again over coarser groups."""
    return [_resum("revenue_usd", REVENUE), *[_resum(c, "bigint") for c in ("tickets", "delay_min_total", "delays", "cancelled")]]


def _card_measures() -> list[Column]:
    """The scorecard's mean and fraction from its additive parts."""
    return [
        F.try_divide(F.col("delay_min_total").cast("double"), F.col("delays").cast("double")).alias("avg_delay_min"),
        F.coalesce(F.try_divide(F.col("cancelled").cast("double"), F.col("tickets").cast("double")), F.lit(0.0)).alias("cancelled_fraction"),
    ]


def scorecard_cube(wh: Warehouse) -> DataFrame:
    """The scorecard for every combination of channel, payment, currency and status, each one value or all.

    ``totals`` is a bit mask of the slicers set to all (8 channel, 4 payment, 2 currency, 1 status), which tells "all"
    from a NULL status.  The fact is summed once per combination of its keys; the 16 groupings run over those few sums.
    """
    slicers = [*CARD_SLICERS, "status"]
    sums = fact(wh).groupBy(*[key for _, key in CARD_SLICERS.values()], "status").agg(*_card_sums())
    for attr, (dim, key) in CARD_SLICERS.items():
        sums = sums.join(table(wh, dim).select(key, attr), key)
    cube = sums.cube(*slicers).agg(F.grouping_id().cast("int").alias("totals"), *_card_resums())
    return cube.select("totals", *slicers, "tickets", "revenue_usd", *_card_measures(), "delay_min_total", "cancelled")


def _month_text() -> Column:
    return F.format_string("%04d-%02d", F.col("booking_year"), F.col("booking_month"))


def ticket_attributes(wh: Warehouse) -> DataFrame:
    """Fact measures with every attribute that a dashboard can slice by."""
    rows = fact(wh).withColumns({"booking_year": _booking("year"), "booking_month": _booking("month")})
    rows = rows.join(table(wh, "passenger").select("passenger_key", "passenger_nationality", "passenger_gender"), "passenger_key")
    rows = rows.join(table(wh, "airline").select("airline_key", "airline_code", "airline_name"), "airline_key")
    for role in ("origin_airport", "destination_airport"):
        airports = table(wh, "airport").select(F.col("airport_key").alias(f"{role}_key"), F.col("airport_code").alias(role))
        rows = rows.join(airports, f"{role}_key")
    for name, (attr, key) in CODE_DIMENSIONS.items():
        rows = rows.join(table(wh, name).select(key, attr), key)
    return rows


#: Attributes that the dashboard refresh slices by.
DASHBOARD_SLICERS = (
    "airline_name", "airline_code", "origin_airport", "destination_airport", "passenger_nationality", "passenger_gender",
    "aircraft_type", "cabin_class", "sales_channel", "payment_method", "currency", "status", "booking_month",
)


def dashboard_refresh(wh: Warehouse, slicers: Sequence[str] = DASHBOARD_SLICERS) -> DataFrame:
    """The data of every chart (card, month, airline, gender) for each value of every slicer.

    Slicer ``none`` is the unsliced dashboard.  Each ticket is first summed per slicer value, month, airline and gender,
    inside its partition as far as possible; the charts are coarser sums of that result.
    """
    def choice(name: str, value: Column) -> Column:
        return F.struct(F.lit(name).alias("slicer"), value.cast("string").alias("slicer_value"))

    choices = F.array(choice("none", F.lit(None)), *[choice(s, F.col(s)) for s in slicers])
    charted = ["booking_year", "booking_month", "airline_name", "passenger_gender"]
    rows = ticket_attributes(wh).select("ticket_price_usd_est", "delay_min", "status", *charted, F.inline(choices))
    fine = rows.groupBy("slicer", "slicer_value", *charted).agg(*_card_sums())
    charts = F.array(*[
        F.struct(F.lit(chart).alias("chart"), item.cast("string").alias("item"))
        for chart, item in (
            ("card", F.lit(None)), ("month", _month_text()), ("airline", F.col("airline_name")), ("gender", F.col("passenger_gender")),
        )
    ])
    parts = ("tickets", "revenue_usd", "delay_min_total", "delays", "cancelled")
    per_chart = fine.select("slicer", "slicer_value", *parts, F.inline(charts))
    keys = ["slicer", "slicer_value", "chart", "item"]
    return per_chart.groupBy(*keys).agg(*_card_resums()).select(*keys, "tickets", "revenue_usd", *_card_measures())


def revenue_kpi(wh: Warehouse, target: str) -> DataFrame:
    """Total revenue against ``target`` (a decimal text such as ``'100000000.00'``), higher is better."""
    total = F.sum("ticket_price_usd_est").cast("decimal(38,2)")
    agg = fact(wh).agg(total.alias("v"))
    return agg.select(*kpi_vs_target(F.col("v"), F.lit(target).cast("decimal(38,2)"), higher_is_better=True)).select(
        F.col("kpi_value").cast("decimal(38,2)"), F.col("target").cast("decimal(38,2)"),
        F.col("difference").cast("decimal(38,2)"), "met",
    )


def delay_kpi(wh: Warehouse, target: float = 15.0) -> DataFrame:
    """Mean delay against ``target`` minutes, lower is better."""
    agg = fact(wh).agg(F.avg(F.col("delay_min").cast("double")).alias("v"))
    return agg.select(*kpi_vs_target(F.col("v"), F.lit(float(target)), higher_is_better=False))


def revenue_by_airline(wh: Warehouse, slicers: Mapping[str, Sequence[object]] | None = None) -> DataFrame:
    per = _by_member(wh, "airline", "airline_key", ["airline_name"], [_revenue(), _tickets()], sliced(wh, slicers))
    return per.groupBy("airline_name").agg(_resum("revenue_usd", REVENUE), _resum("tickets", "bigint"))


def airline_revenue_waterfall(wh: Warehouse, slicers: Mapping[str, Sequence[object]] | None = None) -> DataFrame:
    bars = revenue_by_airline(wh, slicers).select("airline_name", F.coalesce("revenue_usd", F.lit(0)).cast("decimal(38,2)").alias("revenue"))
    steps = running_contribution(bars, "revenue", [F.col("revenue").desc(), F.col("airline_name").asc()])
    return steps.select(
        "step", "airline_name", F.col("start_value").cast("decimal(38,2)"),
        F.col("contribution").cast("decimal(38,2)"), F.col("end_value").cast("decimal(38,2)"),
    )


def gender_share(wh: Warehouse) -> DataFrame:
    return share_of_total(tickets_by_gender(wh), "tickets").select("passenger_gender", "tickets", "share")


def _measures() -> list[Column]:
    return [_resum("tickets", "bigint"), _resum("revenue_usd", REVENUE)]


def rollup_flight_time(wh: Warehouse) -> DataFrame:
    per_day = fact(wh).groupBy(
        _booking("year").alias("year"), _booking("month").alias("month"), _booking("day").alias("day")
    ).agg(_tickets(), _revenue())
    out = rollup_levels(per_day, ["year", "month", "day"], ["year", "month", "day"], _measures())
    return out.select("hier_level", "year", "month", "day", "tickets", "revenue_usd")


def rollup_airline(wh: Warehouse) -> DataFrame:
    per = _by_member(wh, "airline", "airline_key", ["airline_name", "airline_code"], [_tickets(), _revenue()])
    out = rollup_levels(per, ["airline_name", "airline_code"], ["name", "code"], _measures())
    return out.select("hier_level", "airline_name", "airline_code", "tickets", "revenue_usd")


def rollup_demographics(wh: Warehouse) -> DataFrame:
    per = _by_member(wh, "passenger", "passenger_key", ["passenger_nationality", "passenger_gender"], [_tickets()])
    out = rollup_levels(per, ["passenger_nationality", "passenger_gender"], ["nationality", "gender"], [_resum("tickets", "bigint")])
    return out.select("hier_level", "passenger_nationality", "passenger_gender", "tickets")


def flight_time_drill_down(wh: Warehouse, year: int, month: int) -> DataFrame:
    rows = fact(wh).where((_booking("year") == year) & (_booking("month") == month))
    return rows.groupBy(_booking("day").alias("day")).agg(_tickets(), _revenue())


def approx_distinct_passengers_by_month(wh: Warehouse, relative_error: float = 0.01) -> DataFrame:
    """Tickets and an estimate of distinct passengers per booking month (mergeable sketches)."""
    return fact(wh).groupBy(_booking("year").alias("year"), _booking("month").alias("month")).agg(
        _tickets(), F.approx_count_distinct("passenger_key", relative_error).cast("double").alias("distinct_passengers")
    )


# -- audits ------------------------------------------------------------------------
def missing_key_counts(pairs: DataFrame) -> DataFrame:
    """Pairs whose booking, passenger, airline or airport value cannot resolve."""
    checks = {
        "booking": "booking_datetime", "passenger": "passenger_id", "airline": "airline_code",
        "origin_airport": "origin_airport", "destination_airport": "destination_airport",
    }
    counts = pairs.agg(*[F.count_if(F.col(c).isNull()).alias(k) for k, c in checks.items()])
    return counts.unpivot([], list(checks), "key_name", "missing").select("key_name", F.col("missing").cast("bigint"))


def unresolved_airports(pairs: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` pairs by flight line missing an airport, with the total count."""
    missing = pairs.where(F.col("origin_airport").isNull() | F.col("destination_airport").isNull())
    total = missing.count()
    first = missing.orderBy("flight_line_no").limit(n)
    return first.select(
        "record_id", "flight_line_no", "origin_airport", "destination_airport", F.lit(total).cast("bigint").alias("total_unresolved")
    )


def record_duplicates(flights: DataFrame) -> DataFrame:
    """Records on two or more feed rows, with how many distinct contents they carry.

    Record numbers are counted first, so only repeated records are compared; first per (record, exact content), then per
    record, so a record's copies are never gathered on one task.
    """
    often = flights.groupBy(F.col("record_id").alias("_id")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_id")
    flights = flights.join(often, F.col("record_id").eqNullSafe(F.col("_id")), "left_semi")
    content = [c for c in flights.columns if c not in ("line_no", "record_id")]
    per_version = flights.groupBy("record_id", *content).agg(F.count(F.lit(1)).alias("_n"), F.min("line_no").alias("_first"))
    per_record = per_version.groupBy("record_id").agg(
        F.sum("_n").cast("bigint").alias("row_count"), F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.min("_first").alias("first_line_no"),
    )
    return per_record.where(F.col("row_count") >= 2)


def passenger_conflicts(pairs: DataFrame) -> DataFrame:
    """Passengers whose pairs disagree on gender, age or nationality (NULL is a value).

    The smallest and largest hash of each value tell who has more than one; only their pairs are counted exactly.
    """
    people = pairs.where(F.col("passenger_id").isNotNull())
    hashes = {c: F.xxhash64(c) for c in ("passenger_gender", "passenger_age", "passenger_nationality")}
    ends = people.groupBy("passenger_id").agg(*[end(h).alias(f"{name}_{c}") for c, h in hashes.items() for name, end in (("low", F.min), ("high", F.max))])
    mixed = ends.where(" or ".join(f"low_{c} <> high_{c}" for c in hashes)).select("passenger_id")
    people = people.join(mixed, "passenger_id", "left_semi")
    per = people.groupBy("passenger_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("tickets"),
        F.count_distinct(F.struct("passenger_gender")).cast("bigint").alias("genders"),
        F.count_distinct(F.struct("passenger_age")).cast("bigint").alias("ages"),
        F.count_distinct(F.struct("passenger_nationality")).cast("bigint").alias("nationalities"),
        F.min_by("passenger_gender", "flight_line_no").alias("kept_gender"),
    )
    return per.where((F.col("genders") > 1) | (F.col("ages") > 1) | (F.col("nationalities") > 1))

