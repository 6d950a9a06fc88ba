"""starloom: dimensional ETL and OLAP analytics on Spark.

Dirty delimited feeds are cleaned with built-in column expressions, loaded into
star and constellation schemas with repeatable surrogate keys, audited for every
rejected row, and queried with measures, hierarchy rollups, cubes, drill-across
comparisons, KPIs and top-k reports.  Every step is a DataFrame job that
Catalyst plans and Spark runs in parallel.
"""

__version__ = "0.1.0"
