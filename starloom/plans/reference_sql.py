"""Reference SQL (DuckDB dialect) over the raw feeds, used to test the Spark jobs.

Each statement recomputes a report from ``flight_feed``, ``ticket_feed``,
``purchase_feed`` and ``sales_feed`` with plain window functions and joins on
natural codes, sharing no code with the Spark jobs.  Output columns are cast
to the types the jobs return.
"""

from __future__ import annotations

# Unicode White_Space characters (as regular-expression class members).
_WS = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _code(col: str) -> str:
    """Trim Unicode white space, upper-case, null out placeholder tokens."""
    norm = f"upper(regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g'))"
    return f"(CASE WHEN {norm} IN ('', 'NAN', 'NONE', 'NULL') THEN NULL ELSE {norm} END)"


def _ts(col: str) -> str:
    return f"coalesce(try_strptime({col}, '%d/%m/%Y %H:%M'), try_strptime({col}, '%m-%d-%Y %I:%M %p'))"


def _whole(col: str) -> str:
    d = f"TRY_CAST({col} AS DECIMAL(38,6))"
    return f"(CASE WHEN {d} = floor({d}) THEN TRY_CAST({d} AS INTEGER) END)"


def _first(source: str, key: str, order: str, where: str = "TRUE", columns: str = "* EXCLUDE (rn)") -> str:
    """The first row per ``key`` in ``order``, keeping ``columns``."""
    return (
        f"(SELECT {columns} FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS rn "
        f"FROM {source} WHERE {where}) WHERE rn = 1)"
    )


_GENDER = (
    f"CASE {_code('passenger_gender')} WHEN 'M' THEN 'M' WHEN 'MASCULINO' THEN 'M' WHEN 'MALE' THEN 'M' "
    "WHEN 'F' THEN 'F' WHEN 'FEMENINO' THEN 'F' WHEN 'FEMALE' THEN 'F' WHEN 'X' THEN 'X' WHEN 'NB' THEN 'X' "
    "WHEN 'NOBINARIO' THEN 'X' WHEN 'NO_BINARIO' THEN 'X' WHEN 'NONBINARY' THEN 'X' ELSE 'U' END"
)

_MANDATORY = (
    "aircraft_type", "airline_code", "booking_datetime", "cabin_class", "currency",
    "destination_airport", "origin_airport", "passenger_id", "payment_method", "sales_channel",
)
_VALID = " AND ".join(f"{c} IS NOT NULL" for c in _MANDATORY)

#: Cleaned flight rows, ticket rows, their pairs, the stored tickets (one per
#: record) and the passenger and airline members.
FLIGHT_BASE = f"""
WITH fl AS (
  SELECT line_no AS flight_line_no, record_id,
         {_code('airline_code')} AS airline_code, airline_name, flight_number,
         {_code('origin_airport')} AS origin_airport, {_code('destination_airport')} AS destination_airport,
         {_ts('departure_datetime')} AS departure_datetime, {_ts('arrival_datetime')} AS arrival_datetime,
         {_whole('duration_min')} AS duration_min, coalesce({_whole('delay_min')}, 0) AS delay_min,
         {_code('aircraft_type')} AS aircraft_type, {_code('status')} AS status,
         {_code('cabin_class')} AS cabin_class, seat
  FROM flight_feed
), tk AS (
  SELECT line_no AS ticket_line_no, lower(passenger_id) AS passenger_id, {_GENDER} AS passenger_gender,
         {_whole('passenger_age')} AS passenger_age, {_code('passenger_nationality')} AS passenger_nationality,
         {_ts('booking_datetime')} AS booking_datetime, {_code('sales_channel')} AS sales_channel,
         {_code('payment_method')} AS payment_method,
         TRY_CAST(replace(ticket_price, ',', '.') AS DECIMAL(18,2)) AS ticket_price,
         TRY_CAST(ticket_price_usd_est AS DECIMAL(18,2)) AS ticket_price_usd_est,
         {_code('currency')} AS currency, {_whole('bags_total')} AS bags_total, {_whole('bags_checked')} AS bags_checked
  FROM ticket_feed
), pr AS (
  SELECT * FROM fl JOIN tk ON fl.record_id = tk.ticket_line_no
), ft AS {_first('pr', 'record_id', 'flight_line_no', _VALID)},
pax AS {_first('pr', 'passenger_id', 'flight_line_no', 'passenger_id IS NOT NULL',
                'passenger_id, passenger_gender, passenger_age, passenger_nationality')},
al AS {_first('pr', 'airline_code', 'flight_line_no', 'airline_code IS NOT NULL', 'airline_code, airline_name')}
"""

#: Cleaned purchase and sales lines, the five members and the stored lines.
RETAIL_BASE = f"""
WITH p0 AS (
  SELECT line_no, CAST(try_strptime(replace(fecha, 'Z', '2'), '%d/%m/%Y') AS DATE) AS d,
         CASE WHEN cod_proveedor IS NULL OR cod_proveedor = '' THEN 'P0000' ELSE cod_proveedor END AS cod_proveedor,
         (cod_proveedor IS NULL OR cod_proveedor = '') AS supplier_blank,
         nombre_proveedor, cod_producto, nombre_producto, marca_producto, categoria,
         cod_sucursal, nombre_sucursal, region, departamento,
         CAST(trunc(abs(coalesce(TRY_CAST(unidades AS DECIMAL(38,2)), 0))) AS INTEGER) AS units,
         abs(coalesce(TRY_CAST(costo_unitario AS DECIMAL(10,2)), 0)) AS unit_cost
  FROM purchase_feed
), p AS (
  SELECT *, CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key,
         CAST(units * unit_cost AS DECIMAL(14,2)) AS amount
  FROM p0
), s0 AS (
  SELECT line_no, CAST(try_strptime(replace(fecha, 'Z', '2'), '%d/%m/%Y') AS DATE) AS d,
         cod_cliente, nombre_cliente, tipo_cliente, cod_vendedor, nombre_vendedor,
         cod_producto, nombre_producto, marca_producto, categoria, cod_sucursal, nombre_sucursal, region, departamento,
         CAST(trunc(abs(coalesce(TRY_CAST(unidades AS DECIMAL(38,2)), 0))) AS INTEGER) AS units,
         abs(coalesce(TRY_CAST(precio_unitario AS DECIMAL(10,2)), 0)) AS unit_price
  FROM sales_feed
), s AS (
  SELECT *, CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key,
         CAST(units * unit_price AS DECIMAL(14,2)) AS amount
  FROM s0
), product AS {_first('p', 'cod_producto', 'line_no', 'cod_producto IS NOT NULL',
                      'cod_producto, nombre_producto, marca_producto, categoria')},
branch AS {_first('p', 'cod_sucursal', 'line_no', 'cod_sucursal IS NOT NULL',
                  'cod_sucursal, nombre_sucursal, departamento, region')},
supplier AS (
  SELECT c.cod_proveedor,
         CASE WHEN c.cod_proveedor = 'P0000' THEN coalesce(l.nombre_proveedor, 'UNKNOWN') ELSE l.nombre_proveedor END
           AS nombre_proveedor
  FROM (SELECT DISTINCT cod_proveedor FROM p) c
  LEFT JOIN {_first('p', 'cod_proveedor', 'line_no', 'NOT supplier_blank', 'cod_proveedor, nombre_proveedor')} l
    ON c.cod_proveedor = l.cod_proveedor
), customer AS {_first('s', 'cod_cliente', 'line_no', 'cod_cliente IS NOT NULL', 'cod_cliente, nombre_cliente, tipo_cliente')},
seller AS {_first('s', 'cod_vendedor', 'line_no', 'cod_vendedor IS NOT NULL', 'cod_vendedor, nombre_vendedor')},
pl AS (
  SELECT * FROM p
  WHERE cod_producto IN (SELECT cod_producto FROM product) AND cod_sucursal IN (SELECT cod_sucursal FROM branch)
    AND cod_proveedor IN (SELECT cod_proveedor FROM supplier) AND date_key BETWEEN 20150101 AND 20301231
), sl AS (
  SELECT * FROM s
  WHERE cod_sucursal IN (SELECT cod_sucursal FROM branch) AND cod_cliente IN (SELECT cod_cliente FROM customer)
    AND cod_vendedor IN (SELECT cod_vendedor FROM seller) AND date_key BETWEEN 20150101 AND 20301231
)
"""

_M = "CAST(sum(units) AS BIGINT)"
_A = "CAST(sum(amount) AS DECIMAL(24,2))"

# -- retail ------------------------------------------------------------------
PURCHASE_FEED_CLEAN_SQL = RETAIL_BASE + """
SELECT line_no, date_key, cod_proveedor, cod_producto, cod_sucursal, units,
       CAST(unit_cost AS DECIMAL(10,2)) AS unit_cost, amount FROM p"""

SALES_FEED_CLEAN_SQL = RETAIL_BASE + """
SELECT line_no, date_key, cod_cliente, cod_vendedor, cod_producto, cod_sucursal, units,
       CAST(unit_price AS DECIMAL(10,2)) AS unit_price, amount FROM s"""

PRODUCT_DIMENSION_SQL = RETAIL_BASE + """
SELECT CAST(row_number() OVER (ORDER BY cod_producto) AS BIGINT) AS product_key, cod_producto, nombre_producto,
       marca_producto, categoria FROM product"""

BRANCH_DIMENSION_SQL = RETAIL_BASE + """
SELECT CAST(row_number() OVER (ORDER BY cod_sucursal) AS BIGINT) AS branch_key, cod_sucursal, nombre_sucursal,
       departamento, region FROM branch"""

SUPPLIER_DIMENSION_SQL = RETAIL_BASE + """
SELECT CAST(row_number() OVER (ORDER BY cod_proveedor) AS BIGINT) AS supplier_key, cod_proveedor, nombre_proveedor
FROM supplier"""

CUSTOMER_DIMENSION_SQL = RETAIL_BASE + """
SELECT CAST(row_number() OVER (ORDER BY cod_cliente) AS BIGINT) AS customer_key, cod_cliente, nombre_cliente,
       tipo_cliente FROM customer"""

SELLER_DIMENSION_SQL = RETAIL_BASE + """
SELECT CAST(row_number() OVER (ORDER BY cod_vendedor) AS BIGINT) AS seller_key, cod_vendedor, nombre_vendedor
FROM seller"""

PURCHASES_LOAD_SQL = RETAIL_BASE + """
SELECT line_no, date_key, cod_producto, cod_sucursal, cod_proveedor, units, CAST(unit_cost AS DECIMAL(10,2)) AS unit_cost,
       CAST(NULL AS DECIMAL(10,2)) AS unit_price, amount FROM pl"""

SALES_LOAD_SQL = RETAIL_BASE + """
SELECT line_no, date_key, cod_producto, cod_sucursal, cod_cliente, cod_vendedor, units,
       CAST(unit_price AS DECIMAL(10,2)) AS unit_price, amount FROM sl"""

PURCHASE_REJECTS_SQL = RETAIL_BASE + """
SELECT line_no,
       CASE WHEN cod_producto IS NULL OR cod_producto NOT IN (SELECT cod_producto FROM product) THEN 'unknown_product'
            WHEN cod_sucursal IS NULL OR cod_sucursal NOT IN (SELECT cod_sucursal FROM branch) THEN 'unknown_branch'
            WHEN cod_proveedor NOT IN (SELECT cod_proveedor FROM supplier) THEN 'unknown_supplier'
            ELSE 'date_outside_calendar' END AS reason,
       date_key
FROM p WHERE line_no NOT IN (SELECT line_no FROM pl)"""

SALES_REJECTS_SQL = RETAIL_BASE + """
SELECT line_no,
       CASE WHEN cod_sucursal IS NULL OR cod_sucursal NOT IN (SELECT cod_sucursal FROM branch) THEN 'unknown_branch'
            WHEN cod_cliente IS NULL OR cod_cliente NOT IN (SELECT cod_cliente FROM customer) THEN 'unknown_customer'
            WHEN cod_vendedor IS NULL OR cod_vendedor NOT IN (SELECT cod_vendedor FROM seller) THEN 'unknown_seller'
            ELSE 'date_outside_calendar' END AS reason
FROM s WHERE line_no NOT IN (SELECT line_no FROM sl)"""

SALES_ORPHAN_CODES_SQL = RETAIL_BASE + """
SELECT 'product' AS relationship, cod_producto AS code, CAST(count(*) AS BIGINT) AS lines FROM s
WHERE cod_producto IS NULL OR cod_producto NOT IN (SELECT cod_producto FROM product) GROUP BY 2
UNION ALL
SELECT 'branch', cod_sucursal, CAST(count(*) AS BIGINT) FROM s
WHERE cod_sucursal IS NULL OR cod_sucursal NOT IN (SELECT cod_sucursal FROM branch) GROUP BY 2
UNION ALL
SELECT 'customer', cod_cliente, CAST(count(*) AS BIGINT) FROM s
WHERE cod_cliente IS NULL OR cod_cliente NOT IN (SELECT cod_cliente FROM customer) GROUP BY 2
UNION ALL
SELECT 'seller', cod_vendedor, CAST(count(*) AS BIGINT) FROM s
WHERE cod_vendedor IS NULL OR cod_vendedor NOT IN (SELECT cod_vendedor FROM seller) GROUP BY 2"""

RETAIL_DIMENSION_CONFLICTS_SQL = RETAIL_BASE + """
, t AS (
  SELECT 'product' AS dimension, cod_producto AS code, [nombre_producto, marca_producto, categoria] AS tup FROM p
  WHERE cod_producto IS NOT NULL
  UNION ALL SELECT 'branch', cod_sucursal, [nombre_sucursal, departamento, region] FROM p WHERE cod_sucursal IS NOT NULL
  UNION ALL SELECT 'supplier', cod_proveedor, [nombre_proveedor] FROM p
  UNION ALL SELECT 'customer', cod_cliente, [nombre_cliente, tipo_cliente] FROM s WHERE cod_cliente IS NOT NULL
  UNION ALL SELECT 'seller', cod_vendedor, [nombre_vendedor] FROM s WHERE cod_vendedor IS NOT NULL
)
SELECT dimension, code, CAST(count(DISTINCT tup) AS BIGINT) AS versions, CAST(count(*) AS BIGINT) AS lines
FROM t GROUP BY 1, 2 HAVING count(DISTINCT tup) > 1"""

SALES_BY_YEAR_CATEGORY_SQL = RETAIL_BASE + f"""
SELECT CAST(sl.date_key // 10000 AS INTEGER) AS year, product.categoria, {_A} AS total_sales
FROM sl JOIN product USING (cod_producto) GROUP BY 1, 2 ORDER BY 1, 3 DESC"""

PURCHASES_BY_SUPPLIER_SQL = RETAIL_BASE + f"""
SELECT supplier.nombre_proveedor, {_A} AS total_purchases
FROM pl JOIN supplier USING (cod_proveedor) GROUP BY 1 ORDER BY 2 DESC"""

SALES_BY_REGION_BRANCH_SQL = RETAIL_BASE + f"""
SELECT branch.region, branch.nombre_sucursal, {_A} AS total_sales
FROM sl JOIN branch USING (cod_sucursal) GROUP BY 1, 2 ORDER BY 1, 3 DESC"""

SALES_BY_YEAR_SQL = RETAIL_BASE + f"""
SELECT CAST(date_key // 10000 AS INTEGER) AS year, {_A} AS total_sales FROM sl GROUP BY 1 ORDER BY 1"""

TOP_CUSTOMERS_SQL = RETAIL_BASE + f"""
SELECT CAST(row_number() OVER (ORDER BY total_bought DESC, nombre_cliente, tipo_cliente) AS INTEGER) AS position,
       nombre_cliente, tipo_cliente, total_bought
FROM (SELECT customer.nombre_cliente, customer.tipo_cliente, {_A} AS total_bought
      FROM sl JOIN customer USING (cod_cliente) GROUP BY 1, 2)
ORDER BY total_bought DESC, nombre_cliente, tipo_cliente LIMIT 5"""

_PER_PRODUCT = """
, b AS (SELECT cod_producto, sum(units) AS bu, count(*) AS bn FROM pl GROUP BY 1),
v AS (SELECT cod_producto, sum(units) AS vu, count(*) AS vn FROM sl GROUP BY 1)
"""

BOUGHT_VS_SOLD_SQL = RETAIL_BASE + _PER_PRODUCT + """
SELECT product.nombre_producto, CAST(sum(bu) AS BIGINT) AS units_bought, CAST(sum(vu) AS BIGINT) AS units_sold
FROM product LEFT JOIN b USING (cod_producto) LEFT JOIN v USING (cod_producto) GROUP BY 1"""

BOUGHT_VS_SOLD_FAN_OUT_SQL = RETAIL_BASE + _PER_PRODUCT + """
SELECT product.nombre_producto,
       CAST(sum(bu * greatest(coalesce(vn, 0), 1)) AS BIGINT) AS units_bought,
       CAST(sum(vu * greatest(coalesce(bn, 0), 1)) AS BIGINT) AS units_sold
FROM product LEFT JOIN b USING (cod_producto) LEFT JOIN v USING (cod_producto) GROUP BY 1"""

UNITS_SOLD_BY_PRODUCT_SQL = RETAIL_BASE + f"""
SELECT cod_producto, product.nombre_producto, {_M} AS units_sold FROM sl JOIN product USING (cod_producto) GROUP BY 1, 2"""

UNITS_BOUGHT_BY_PRODUCT_QUARTER_SQL = RETAIL_BASE + f"""
SELECT cod_producto, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter, {_M} AS units_bought
FROM pl GROUP BY 1, 2, 3"""

UNITS_BOUGHT_BY_BRAND_SQL = RETAIL_BASE + f"""
SELECT product.marca_producto, {_M} AS units_bought FROM pl JOIN product USING (cod_producto) GROUP BY 1"""

UNITS_SOLD_BY_SELLER_MONTH_SQL = RETAIL_BASE + f"""
SELECT cod_vendedor, seller.nombre_vendedor, CAST(month(d) AS INTEGER) AS month, {_M} AS units_sold
FROM sl JOIN seller USING (cod_vendedor) GROUP BY 1, 2, 3"""

UNITS_SOLD_BY_BRANCH_YEAR_SQL = RETAIL_BASE + f"""
SELECT cod_sucursal, branch.nombre_sucursal, branch.departamento, CAST(year(d) AS INTEGER) AS year, {_M} AS units_sold
FROM sl JOIN branch USING (cod_sucursal) GROUP BY 1, 2, 3, 4"""

COST_VS_PRICE_SQL = RETAIL_BASE + """
, c AS (SELECT cod_producto, cod_sucursal, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
               CASE WHEN sum(units) = 0 THEN NULL ELSE CAST(sum(amount) AS DOUBLE) / sum(units) END AS avg_cost
        FROM pl GROUP BY 1, 2, 3, 4),
q AS (SELECT cod_producto, cod_sucursal, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
             CASE WHEN sum(units) = 0 THEN NULL ELSE CAST(sum(amount) AS DOUBLE) / sum(units) END AS avg_price
      FROM sl GROUP BY 1, 2, 3, 4)
SELECT cod_producto, cod_sucursal, year, month, avg_cost, avg_price, avg_price - avg_cost AS margin
FROM c FULL OUTER JOIN q USING (cod_producto, cod_sucursal, year, month)"""

ROLLUP_CALENDAR_SQL = RETAIL_BASE + f"""
SELECT CASE grouping(y, qq, m, dd) WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'quarter' WHEN 7 THEN 'year'
            ELSE 'all' END AS hier_level,
       y AS year, qq AS quarter, m AS month, dd AS day, {_M} AS units_sold, {_A} AS sales_amount
FROM (SELECT *, CAST(year(d) AS INTEGER) AS y, CAST(quarter(d) AS INTEGER) AS qq, CAST(month(d) AS INTEGER) AS m,
             CAST(day(d) AS INTEGER) AS dd FROM sl)
GROUP BY ROLLUP (y, qq, m, dd)"""

ROLLUP_CATALOG_SQL = RETAIL_BASE + f"""
SELECT CASE grouping(product.categoria, product.marca_producto, cod_producto) WHEN 0 THEN 'product' WHEN 1 THEN 'brand'
            WHEN 3 THEN 'category' ELSE 'all' END AS hier_level,
       product.categoria, product.marca_producto, cod_producto,
       CASE WHEN grouping(cod_producto) = 0 THEN max(product.nombre_producto) END AS nombre_producto,
       {_M} AS units_sold, {_A} AS sales_amount
FROM sl JOIN product USING (cod_producto)
GROUP BY ROLLUP (product.categoria, product.marca_producto, cod_producto)"""

ROLLUP_GEOGRAPHY_SQL = RETAIL_BASE + f"""
SELECT CASE grouping(branch.region, branch.departamento, cod_sucursal) WHEN 0 THEN 'branch' WHEN 1 THEN 'department'
            WHEN 3 THEN 'region' ELSE 'all' END AS hier_level,
       branch.region, branch.departamento, cod_sucursal,
       CASE WHEN grouping(cod_sucursal) = 0 THEN max(branch.nombre_sucursal) END AS nombre_sucursal,
       {_M} AS units_sold, {_A} AS sales_amount
FROM sl JOIN branch USING (cod_sucursal)
GROUP BY ROLLUP (branch.region, branch.departamento, cod_sucursal)"""

ROLLUP_CUSTOMERS_SQL = RETAIL_BASE + f"""
SELECT CASE grouping(customer.tipo_cliente, cod_cliente) WHEN 0 THEN 'customer' WHEN 1 THEN 'type' ELSE 'all' END
         AS hier_level,
       customer.tipo_cliente, cod_cliente,
       CASE WHEN grouping(cod_cliente) = 0 THEN max(customer.nombre_cliente) END AS nombre_cliente,
       {_M} AS units_sold, {_A} AS sales_amount
FROM sl JOIN customer USING (cod_cliente)
GROUP BY ROLLUP (customer.tipo_cliente, cod_cliente)"""

RETAIL_CUBE_SQL = RETAIL_BASE + f"""
SELECT CAST(grouping(y, branch.region, product.categoria) AS INTEGER) AS totals, y AS year, branch.region,
       product.categoria, {_M} AS units_sold, {_A} AS sales_amount
FROM (SELECT *, CAST(date_key // 10000 AS INTEGER) AS y FROM sl) f
JOIN branch USING (cod_sucursal) JOIN product USING (cod_producto)
GROUP BY CUBE (y, branch.region, product.categoria)"""

RETAIL_SUMMARY_TABLE_SQL = RETAIL_BASE + f"""
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, cod_producto, cod_sucursal,
       {_M} AS units_sold, {_A} AS sales_amount, CAST(count(*) AS BIGINT) AS lines
FROM sl GROUP BY 1, 2, 3, 4"""

PRODUCT_SALES_ALL_MEMBERS_SQL = RETAIL_BASE + """
SELECT product.cod_producto, product.nombre_producto, CAST(sum(sl.units) AS BIGINT) AS units_sold,
       CAST(sum(sl.amount) AS DECIMAL(24,2)) AS sales_amount, CAST(count(sl.line_no) AS BIGINT) AS sales_lines
FROM product LEFT JOIN sl ON product.cod_producto = sl.cod_producto GROUP BY 1, 2"""

UNITS_BOUGHT_SOLD_BY_CATEGORY_YEAR_SQL = RETAIL_BASE + """
, b AS (SELECT product.categoria, CAST(pl.date_key // 10000 AS INTEGER) AS year, CAST(sum(units) AS BIGINT) AS units_bought,
               CAST(sum(amount) AS DECIMAL(24,2)) AS purchase_amount FROM pl JOIN product USING (cod_producto) GROUP BY 1, 2),
v AS (SELECT product.categoria, CAST(sl.date_key // 10000 AS INTEGER) AS year, CAST(sum(units) AS BIGINT) AS units_sold,
             CAST(sum(amount) AS DECIMAL(24,2)) AS sales_amount FROM sl JOIN product USING (cod_producto) GROUP BY 1, 2)
SELECT categoria, year, units_bought, purchase_amount, units_sold, sales_amount
FROM b FULL OUTER JOIN v USING (categoria, year)"""

CATALOG_DRILL_DOWN_SQL = RETAIL_BASE + f"""
SELECT product.marca_producto, {_M} AS units_sold, {_A} AS sales_amount
FROM sl JOIN product USING (cod_producto) WHERE product.categoria = 'Lacteos' GROUP BY 1"""

PURCHASES_BY_BRANCH_SUPPLIER_YEAR_SQL = RETAIL_BASE + f"""
SELECT cod_sucursal, cod_proveedor, supplier.nombre_proveedor, CAST(date_key // 10000 AS INTEGER) AS year,
       {_M} AS units_bought, {_A} AS purchase_amount
FROM pl JOIN supplier USING (cod_proveedor) GROUP BY 1, 2, 3, 4"""

RETAIL_FULL_REFRESH_SQL = RETAIL_BASE + """
SELECT 'calendar' AS table_name, CAST(5844 AS BIGINT) AS row_count, CAST(NULL AS BIGINT) AS min_key
UNION ALL SELECT 'product', count(*), 1 FROM product
UNION ALL SELECT 'branch', count(*), 1 FROM branch
UNION ALL SELECT 'supplier', count(*), 1 FROM supplier
UNION ALL SELECT 'customer', count(*), 1 FROM customer
UNION ALL SELECT 'seller', count(*), 1 FROM seller
UNION ALL SELECT 'purchase_fact', count(*), NULL FROM pl
UNION ALL SELECT 'sales_fact', count(*), NULL FROM sl"""

# -- flights -------------------------------------------------------------------
_REV = "CAST(sum(ticket_price_usd_est) AS DECIMAL(28,2))"
_BY_YEAR = "CAST(year(booking_datetime) AS INTEGER)"
_BY_MONTH = "CAST(month(booking_datetime) AS INTEGER)"

FLIGHT_FEED_CLEAN_SQL = FLIGHT_BASE + """
SELECT flight_line_no AS line_no, record_id, airline_code, airline_name, flight_number, origin_airport,
       destination_airport, departure_datetime, arrival_datetime, duration_min, delay_min, aircraft_type, status,
       cabin_class, seat FROM fl"""

TICKET_FEED_CLEAN_SQL = FLIGHT_BASE.replace(
    "lower(passenger_id) AS passenger_id", "passenger_id AS passenger_id"
) + """
SELECT ticket_line_no AS line_no, passenger_id, passenger_gender, passenger_age, passenger_nationality,
       booking_datetime, sales_channel, payment_method, ticket_price, ticket_price_usd_est, currency,
       bags_total, bags_checked FROM tk"""

FLIGHT_TICKET_MERGE_SQL = """
SELECT f.record_id, f.line_no AS flight_line_no, t.passenger_id, f.status
FROM flight_feed f JOIN ticket_feed t ON f.record_id = t.line_no"""

FLIGHT_STAR_LOAD_SQL = FLIGHT_BASE + """
SELECT record_id, passenger_id, airline_code, origin_airport, destination_airport, aircraft_type, cabin_class,
       sales_channel, payment_method, currency, booking_datetime, departure_datetime, arrival_datetime,
       flight_number, seat, status, ticket_price, ticket_price_usd_est, duration_min, delay_min, bags_total,
       bags_checked FROM ft"""

_FACT_CODES = """
SELECT record_id, passenger_id, airline_code, origin_airport, destination_airport, booking_datetime, status,
       ticket_price_usd_est, delay_min FROM ft"""
FLIGHT_LOAD_RESTART_SQL = FLIGHT_BASE + _FACT_CODES

FLIGHT_FACT_REJECTS_SQL = FLIGHT_BASE + """
SELECT record_id, flight_line_no,
       CASE WHEN len(r) > 0 THEN r ELSE ['duplicate_record_id'] END AS reasons
FROM (SELECT record_id, flight_line_no,
             list_filter([""" + ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in _MANDATORY) + """],
                         lambda x: x IS NOT NULL) AS r
      FROM pr WHERE flight_line_no NOT IN (SELECT flight_line_no FROM ft))"""

FLIGHT_MISSING_KEY_COUNTS_SQL = FLIGHT_BASE + """
SELECT 'booking' AS key_name, CAST(count(*) FILTER (WHERE booking_datetime IS NULL) AS BIGINT) AS missing FROM pr
UNION ALL SELECT 'passenger', count(*) FILTER (WHERE passenger_id IS NULL) FROM pr
UNION ALL SELECT 'airline', count(*) FILTER (WHERE airline_code IS NULL) FROM pr
UNION ALL SELECT 'origin_airport', count(*) FILTER (WHERE origin_airport IS NULL) FROM pr
UNION ALL SELECT 'destination_airport', count(*) FILTER (WHERE destination_airport IS NULL) FROM pr"""

FLIGHT_UNRESOLVED_AIRPORTS_SQL = FLIGHT_BASE + """
, u AS (SELECT * FROM pr WHERE origin_airport IS NULL OR destination_airport IS NULL)
SELECT record_id, flight_line_no, origin_airport, destination_airport,
       CAST((SELECT count(*) FROM u) AS BIGINT) AS total_unresolved
FROM u ORDER BY flight_line_no LIMIT 10"""

FLIGHT_RECORD_DUPLICATES_SQL = """
SELECT record_id, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT [airline_code, airline_name, flight_number, origin_airport, destination_airport,
                            departure_datetime, arrival_datetime, duration_min, delay_min, aircraft_type, status,
                            cabin_class, seat]) AS BIGINT) AS versions,
       min(line_no) AS first_line_no
FROM flight_feed GROUP BY record_id HAVING count(*) >= 2"""

PASSENGER_ATTRIBUTE_CONFLICTS_SQL = FLIGHT_BASE + """
, c AS (
  SELECT passenger_id, CAST(count(*) AS BIGINT) AS tickets,
         CAST(count(DISTINCT [passenger_gender]) AS BIGINT) AS genders,
         CAST(count(DISTINCT [CAST(passenger_age AS VARCHAR)]) AS BIGINT) AS ages,
         CAST(count(DISTINCT [passenger_nationality]) AS BIGINT) AS nationalities
  FROM pr WHERE passenger_id IS NOT NULL GROUP BY 1)
SELECT c.passenger_id, tickets, genders, ages, nationalities, pax.passenger_gender AS kept_gender
FROM c JOIN pax USING (passenger_id) WHERE genders > 1 OR ages > 1 OR nationalities > 1"""

TOP_DESTINATIONS_SQL = FLIGHT_BASE + """
SELECT CAST(row_number() OVER (ORDER BY tickets DESC, destination_airport) AS INTEGER) AS position, *
FROM (SELECT destination_airport, CAST(count(*) AS BIGINT) AS tickets FROM ft GROUP BY 1)
ORDER BY tickets DESC, destination_airport LIMIT 5"""

TOP_ROUTES_SQL = FLIGHT_BASE + """
SELECT CAST(row_number() OVER (ORDER BY tickets DESC, origin_airport, destination_airport) AS INTEGER) AS position, *
FROM (SELECT origin_airport, destination_airport, CAST(count(*) AS BIGINT) AS tickets FROM ft GROUP BY 1, 2)
ORDER BY tickets DESC, origin_airport, destination_airport LIMIT 5"""

TICKETS_BY_GENDER_SQL = FLIGHT_BASE + """
SELECT pax.passenger_gender, CAST(count(*) AS BIGINT) AS tickets
FROM ft JOIN pax USING (passenger_id) GROUP BY 1"""

TOP_AIRLINES_BY_DELAY_SQL = FLIGHT_BASE + """
SELECT CAST(row_number() OVER (ORDER BY avg_delay_min DESC, airline_name) AS INTEGER) AS position, *
FROM (SELECT al.airline_name, avg(CAST(ft.delay_min AS DOUBLE)) AS avg_delay_min
      FROM ft JOIN al USING (airline_code) GROUP BY 1)
ORDER BY avg_delay_min DESC, airline_name LIMIT 10"""

TOP_AIRLINES_BY_DURATION_SQL = FLIGHT_BASE + """
SELECT CAST(row_number() OVER (ORDER BY avg_duration_min DESC NULLS LAST, airline_name) AS INTEGER) AS position, *
FROM (SELECT al.airline_name, avg(CAST(ft.duration_min AS DOUBLE)) AS avg_duration_min
      FROM ft JOIN al USING (airline_code) GROUP BY 1)
ORDER BY avg_duration_min DESC NULLS LAST, airline_name LIMIT 10"""

TICKETS_BY_STATUS_SQL = FLIGHT_BASE + "SELECT status, CAST(count(*) AS BIGINT) AS tickets FROM ft GROUP BY 1"

REVENUE_BY_CHANNEL_SQL = FLIGHT_BASE + f"SELECT sales_channel, {_REV} AS revenue_usd FROM ft GROUP BY 1"

REVENUE_BY_PAYMENT_SQL = FLIGHT_BASE + f"SELECT payment_method, {_REV} AS revenue_usd FROM ft GROUP BY 1"

TICKETS_BY_BOOKING_MONTH_SQL = FLIGHT_BASE + f"""
SELECT {_BY_YEAR} AS year, {_BY_MONTH} AS month, CAST(count(*) AS BIGINT) AS tickets FROM ft GROUP BY 1, 2"""

MONTHLY_TICKET_TREND_SQL = FLIGHT_BASE + f"""
SELECT {_BY_YEAR} AS year, {_BY_MONTH} AS month, CAST(count(*) AS BIGINT) AS tickets FROM ft
WHERE sales_channel IN ('WEB', 'APP') GROUP BY 1, 2"""

AVG_BAGS_BY_CABIN_SQL = FLIGHT_BASE + """
SELECT cabin_class, avg(CAST(bags_total AS DOUBLE)) AS avg_bags_total FROM ft GROUP BY 1"""

_SCORECARD = f"""
SELECT CAST(count(*) AS BIGINT) AS tickets, {_REV} AS revenue_usd, avg(CAST(delay_min AS DOUBLE)) AS avg_delay_min,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE CAST(count(*) FILTER (WHERE status = 'CANCELLED') AS DOUBLE) / count(*) END AS cancelled_fraction
FROM ft"""
FLIGHT_SCORECARD_SQL = FLIGHT_BASE + _SCORECARD

FLIGHT_SCORECARD_SLICED_SQL = FLIGHT_BASE + _SCORECARD + """
WHERE cabin_class IN ('BUSINESS', 'FIRST') AND month(booking_datetime) IN (6, 7, 8)"""

REVENUE_KPI_SQL = FLIGHT_BASE + """
SELECT v AS kpi_value, CAST(100000000.00 AS DECIMAL(38,2)) AS target,
       CAST(v - CAST(100000000.00 AS DECIMAL(38,2)) AS DECIMAL(38,2)) AS difference, v >= 100000000.00 AS met
FROM (SELECT CAST(sum(ticket_price_usd_est) AS DECIMAL(38,2)) AS v FROM ft)"""

DELAY_KPI_SQL = FLIGHT_BASE + """
SELECT v AS kpi_value, 15.0::DOUBLE AS target, v - 15.0 AS difference, v <= 15.0 AS met
FROM (SELECT avg(CAST(delay_min AS DOUBLE)) AS v FROM ft)"""

REVENUE_BY_AIRLINE_SQL = FLIGHT_BASE + f"""
SELECT al.airline_name, {_REV} AS revenue_usd, CAST(count(*) AS BIGINT) AS tickets
FROM ft JOIN al USING (airline_code) GROUP BY 1"""

AIRLINE_REVENUE_WATERFALL_SQL = FLIGHT_BASE + f"""
, r AS (SELECT al.airline_name, CAST(coalesce({_REV}, 0) AS DECIMAL(38,2)) AS rev FROM ft JOIN al USING (airline_code) GROUP BY 1)
SELECT CAST(row_number() OVER w AS INTEGER) AS step, airline_name,
       CAST(coalesce(sum(rev) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS DECIMAL(38,2)) AS start_value,
       rev AS contribution,
       CAST(sum(rev) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS end_value
FROM r WINDOW w AS (ORDER BY rev DESC, airline_name)"""

GENDER_SHARE_SQL = FLIGHT_BASE + """
SELECT passenger_gender, tickets, CAST(tickets AS DOUBLE) / sum(tickets) OVER () AS share
FROM (SELECT pax.passenger_gender, CAST(count(*) AS BIGINT) AS tickets FROM ft JOIN pax USING (passenger_id) GROUP BY 1)"""

ROLLUP_FLIGHT_TIME_SQL = FLIGHT_BASE + f"""
SELECT CASE grouping(y, m, d) WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all' END AS hier_level,
       y AS year, m AS month, d AS day, CAST(count(*) AS BIGINT) AS tickets, {_REV} AS revenue_usd
FROM (SELECT *, {_BY_YEAR} AS y, {_BY_MONTH} AS m, CAST(day(booking_datetime) AS INTEGER) AS d FROM ft)
GROUP BY ROLLUP (y, m, d)"""

ROLLUP_AIRLINE_SQL = FLIGHT_BASE + f"""
SELECT CASE grouping(al.airline_name, airline_code) WHEN 0 THEN 'code' WHEN 1 THEN 'name' ELSE 'all' END AS hier_level,
       al.airline_name, airline_code, CAST(count(*) AS BIGINT) AS tickets, {_REV} AS revenue_usd
FROM ft JOIN al USING (airline_code) GROUP BY ROLLUP (al.airline_name, airline_code)"""

ROLLUP_DEMOGRAPHICS_SQL = FLIGHT_BASE + """
SELECT CASE grouping(pax.passenger_nationality, pax.passenger_gender) WHEN 0 THEN 'gender' WHEN 1 THEN 'nationality'
            ELSE 'all' END AS hier_level,
       pax.passenger_nationality, pax.passenger_gender, CAST(count(*) AS BIGINT) AS tickets
FROM ft JOIN pax USING (passenger_id) GROUP BY ROLLUP (pax.passenger_nationality, pax.passenger_gender)"""

FLIGHT_TIME_DRILL_DOWN_SQL = FLIGHT_BASE + f"""
SELECT CAST(day(booking_datetime) AS INTEGER) AS day, CAST(count(*) AS BIGINT) AS tickets, {_REV} AS revenue_usd
FROM ft WHERE year(booking_datetime) = 2024 AND month(booking_datetime) = 3 GROUP BY 1"""

_CARD = f"""CAST(count(*) AS BIGINT) AS tickets, {_REV} AS revenue_usd, avg(delay_min) AS avg_delay_min,
       count(*) FILTER (status = 'CANCELLED') / count(*) AS cancelled_fraction"""

FLIGHT_DASHBOARD_SLICES_SQL = FLIGHT_BASE + f"""
SELECT CAST(grouping(sales_channel, payment_method, currency, status) AS INTEGER) AS totals,
       sales_channel, payment_method, currency, status, {_CARD},
       CAST(sum(delay_min) AS BIGINT) AS delay_min_total, count(*) FILTER (status = 'CANCELLED') AS cancelled
FROM ft GROUP BY CUBE (sales_channel, payment_method, currency, status)"""

_SLICED_TICKETS = " UNION ALL ".join(
    f"SELECT '{name}' AS slicer, CAST({value} AS VARCHAR) AS slicer_value, * FROM tickets"
    for name, value in (
        ("none", "NULL"), ("airline_name", "name"), ("airline_code", "airline_code"), ("origin_airport", "origin_airport"),
        ("destination_airport", "destination_airport"), ("passenger_nationality", "nationality"), ("passenger_gender", "gender"),
        ("aircraft_type", "aircraft_type"), ("cabin_class", "cabin_class"), ("sales_channel", "sales_channel"),
        ("payment_method", "payment_method"), ("currency", "currency"), ("status", "status"), ("booking_month", "month(booking_datetime)"),
    )
)
_CHARTED_TICKETS = " UNION ALL ".join(
    f"SELECT slicer, slicer_value, '{chart}' AS chart, {item} AS item, {_CARD} FROM sliced GROUP BY ALL"
    for chart, item in (
        ("card", "CAST(NULL AS VARCHAR)"), ("month", "strftime(booking_datetime, '%Y-%m')"), ("airline", "name"), ("gender", "gender"),
    )
)
FLIGHT_DASHBOARD_REFRESH_SQL = FLIGHT_BASE + f"""
, tickets AS (
  SELECT ft.*, al.airline_name AS name, pax.passenger_gender AS gender, pax.passenger_nationality AS nationality
  FROM ft JOIN al USING (airline_code) JOIN pax USING (passenger_id)
), sliced AS ({_SLICED_TICKETS})
{_CHARTED_TICKETS}"""

INVENTORY_BY_MONTH_SQL = RETAIL_BASE + """
, moves AS (
  SELECT cod_producto, cod_sucursal, d, units AS bought, 0 AS sold FROM pl
  UNION ALL SELECT cod_producto, cod_sucursal, d, 0, units FROM sl
), months AS (
  SELECT cod_producto, cod_sucursal, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
         CAST(sum(bought) AS BIGINT) AS units_bought, CAST(sum(sold) AS BIGINT) AS units_sold
  FROM moves GROUP BY ALL
)
SELECT *, CAST(sum(units_bought - units_sold) OVER (PARTITION BY cod_producto, cod_sucursal ORDER BY year, month) AS BIGINT)
            AS closing_stock
FROM months"""

_IN_UNIT_ORDER = "(PARTITION BY cod_producto, cod_sucursal ORDER BY date_key, line_no)"
SALES_MARGIN_FIFO_SQL = RETAIL_BASE + f"""
, bu AS (SELECT *, sum(units) OVER {_IN_UNIT_ORDER} AS past FROM pl)
, so AS (SELECT *, sum(units) OVER {_IN_UNIT_ORDER} AS past FROM sl)
, met AS (
  SELECT so.line_no, least(so.past, bu.past) - greatest(so.past - so.units, bu.past - bu.units) AS common, bu.unit_cost
  FROM so JOIN bu ON so.cod_producto = bu.cod_producto AND so.cod_sucursal = bu.cod_sucursal
               AND so.past - so.units < bu.past AND bu.past - bu.units < so.past
), costs AS (
  SELECT line_no, sum(common) AS costed_units, sum(CAST(common AS DECIMAL(12,0)) * unit_cost) AS cost FROM met WHERE common > 0 GROUP BY 1
)
SELECT line_no, cod_producto, cod_sucursal, units, CAST(coalesce(costed_units, 0) AS BIGINT) AS costed_units,
       CAST(coalesce(cost, 0) AS DECIMAL(24,2)) AS cost,
       CAST(CAST(coalesce(costed_units, 0) AS DECIMAL(12,0)) * unit_price - coalesce(cost, 0) AS DECIMAL(24,2)) AS profit
FROM sl LEFT JOIN costs USING (line_no)"""

_IN_BOOKING_ORDER = "(PARTITION BY passenger_id ORDER BY booking_datetime, record_id)"
PASSENGER_HISTORY_SQL = FLIGHT_BASE + f"""
, filled AS (
  SELECT passenger_id, record_id, booking_datetime,
         coalesce(last_value(nullif(passenger_gender, 'U') IGNORE NULLS) OVER w, 'U') AS gender,
         last_value(passenger_age IGNORE NULLS) OVER w AS age, last_value(passenger_nationality IGNORE NULLS) OVER w AS nationality
  FROM ft WINDOW w AS {_IN_BOOKING_ORDER}
), marked AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 OR gender <> lag(gender) OVER w OR age IS DISTINCT FROM lag(age) OVER w
                   OR nationality IS DISTINCT FROM lag(nationality) OVER w THEN 1 ELSE 0 END AS changed
  FROM filled WINDOW w AS {_IN_BOOKING_ORDER}
), numbered AS (
  SELECT *, CAST(sum(changed) OVER {_IN_BOOKING_ORDER} AS INTEGER) AS version FROM marked
), periods AS (
  SELECT passenger_id, version, min(booking_datetime) AS valid_from, any_value(gender) AS passenger_gender,
         any_value(age) AS passenger_age, any_value(nationality) AS passenger_nationality, CAST(count(*) AS BIGINT) AS tickets
  FROM numbered GROUP BY 1, 2
)
SELECT passenger_id, version, valid_from, lead(valid_from) OVER (PARTITION BY passenger_id ORDER BY version) AS valid_to,
       passenger_gender, passenger_age, passenger_nationality, tickets
FROM periods"""

STREAMING_MONTHLY_TICKETS_SQL = TICKETS_BY_BOOKING_MONTH_SQL
FLIGHT_STREAM_LOAD_SQL = FLIGHT_LOAD_RESTART_SQL
SALES_STREAM_LOAD_SQL = SALES_LOAD_SQL
STREAMING_DAILY_SALES_SQL = RETAIL_BASE + f"""
SELECT date_key, {_M} AS units_sold, {_A} AS sales_amount, CAST(count(*) AS BIGINT) AS lines FROM sl GROUP BY 1"""

#: Query name -> reference SQL, for the queries whose result SQL states exactly.
REFERENCE_SQL = {
    "purchase_feed_clean": PURCHASE_FEED_CLEAN_SQL,
    "sales_feed_clean": SALES_FEED_CLEAN_SQL,
    "product_dimension": PRODUCT_DIMENSION_SQL,
    "branch_dimension": BRANCH_DIMENSION_SQL,
    "supplier_dimension": SUPPLIER_DIMENSION_SQL,
    "customer_dimension": CUSTOMER_DIMENSION_SQL,
    "seller_dimension": SELLER_DIMENSION_SQL,
    "purchases_load": PURCHASES_LOAD_SQL,
    "sales_load": SALES_LOAD_SQL,
    "purchase_rejects": PURCHASE_REJECTS_SQL,
    "sales_rejects": SALES_REJECTS_SQL,
    "sales_orphan_codes": SALES_ORPHAN_CODES_SQL,
    "retail_dimension_conflicts": RETAIL_DIMENSION_CONFLICTS_SQL,
    "retail_full_refresh": RETAIL_FULL_REFRESH_SQL,
    "sales_margin_fifo": SALES_MARGIN_FIFO_SQL,
    "sales_by_year_category": SALES_BY_YEAR_CATEGORY_SQL,
    "purchases_by_supplier": PURCHASES_BY_SUPPLIER_SQL,
    "sales_by_region_branch": SALES_BY_REGION_BRANCH_SQL,
    "sales_by_year": SALES_BY_YEAR_SQL,
    "top_customers": TOP_CUSTOMERS_SQL,
    "bought_vs_sold": BOUGHT_VS_SOLD_SQL,
    "bought_vs_sold_fan_out": BOUGHT_VS_SOLD_FAN_OUT_SQL,
    "units_sold_by_product": UNITS_SOLD_BY_PRODUCT_SQL,
    "units_bought_by_product_quarter": UNITS_BOUGHT_BY_PRODUCT_QUARTER_SQL,
    "units_bought_by_brand": UNITS_BOUGHT_BY_BRAND_SQL,
    "units_sold_by_seller_month": UNITS_SOLD_BY_SELLER_MONTH_SQL,
    "units_sold_by_branch_year": UNITS_SOLD_BY_BRANCH_YEAR_SQL,
    "cost_vs_price": COST_VS_PRICE_SQL,
    "rollup_calendar": ROLLUP_CALENDAR_SQL,
    "rollup_catalog": ROLLUP_CATALOG_SQL,
    "rollup_geography": ROLLUP_GEOGRAPHY_SQL,
    "rollup_customers": ROLLUP_CUSTOMERS_SQL,
    "retail_cube": RETAIL_CUBE_SQL,
    "retail_summary_table": RETAIL_SUMMARY_TABLE_SQL,
    "product_sales_all_members": PRODUCT_SALES_ALL_MEMBERS_SQL,
    "units_bought_sold_by_category_year": UNITS_BOUGHT_SOLD_BY_CATEGORY_YEAR_SQL,
    "catalog_drill_down": CATALOG_DRILL_DOWN_SQL,
    "purchases_by_branch_supplier_year": PURCHASES_BY_BRANCH_SUPPLIER_YEAR_SQL,
    "flight_feed_clean": FLIGHT_FEED_CLEAN_SQL,
    "ticket_feed_clean": TICKET_FEED_CLEAN_SQL,
    "flight_ticket_merge": FLIGHT_TICKET_MERGE_SQL,
    "flight_star_load": FLIGHT_STAR_LOAD_SQL,
    "flight_load_restart": FLIGHT_LOAD_RESTART_SQL,
    "passenger_history": PASSENGER_HISTORY_SQL,
    "flight_fact_rejects": FLIGHT_FACT_REJECTS_SQL,
    "flight_missing_key_counts": FLIGHT_MISSING_KEY_COUNTS_SQL,
    "flight_unresolved_airports": FLIGHT_UNRESOLVED_AIRPORTS_SQL,
    "flight_record_duplicates": FLIGHT_RECORD_DUPLICATES_SQL,
    "passenger_attribute_conflicts": PASSENGER_ATTRIBUTE_CONFLICTS_SQL,
    "top_destinations": TOP_DESTINATIONS_SQL,
    "top_routes": TOP_ROUTES_SQL,
    "tickets_by_gender": TICKETS_BY_GENDER_SQL,
    "top_airlines_by_delay": TOP_AIRLINES_BY_DELAY_SQL,
    "top_airlines_by_duration": TOP_AIRLINES_BY_DURATION_SQL,
    "tickets_by_status": TICKETS_BY_STATUS_SQL,
    "revenue_by_channel": REVENUE_BY_CHANNEL_SQL,
    "revenue_by_payment": REVENUE_BY_PAYMENT_SQL,
    "tickets_by_booking_month": TICKETS_BY_BOOKING_MONTH_SQL,
    "monthly_ticket_trend": MONTHLY_TICKET_TREND_SQL,
    "avg_bags_by_cabin": AVG_BAGS_BY_CABIN_SQL,
    "flight_scorecard": FLIGHT_SCORECARD_SQL,
    "flight_scorecard_sliced": FLIGHT_SCORECARD_SLICED_SQL,
    "revenue_kpi": REVENUE_KPI_SQL,
    "delay_kpi": DELAY_KPI_SQL,
    "revenue_by_airline": REVENUE_BY_AIRLINE_SQL,
    "airline_revenue_waterfall": AIRLINE_REVENUE_WATERFALL_SQL,
    "gender_share": GENDER_SHARE_SQL,
    "rollup_flight_time": ROLLUP_FLIGHT_TIME_SQL,
    "rollup_airline": ROLLUP_AIRLINE_SQL,
    "rollup_demographics": ROLLUP_DEMOGRAPHICS_SQL,
    "flight_time_drill_down": FLIGHT_TIME_DRILL_DOWN_SQL,
    "flight_stream_load": FLIGHT_STREAM_LOAD_SQL,
    "streaming_monthly_tickets": STREAMING_MONTHLY_TICKETS_SQL,
    "sales_stream_load": SALES_STREAM_LOAD_SQL,
    "streaming_daily_sales": STREAMING_DAILY_SALES_SQL,
    "flight_dashboard_slices": FLIGHT_DASHBOARD_SLICES_SQL,
    "flight_dashboard_refresh": FLIGHT_DASHBOARD_REFRESH_SQL,
    "inventory_by_month": INVENTORY_BY_MONTH_SQL,
}
