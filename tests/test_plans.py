"""Plan shape: reports stay JVM-side, never pair rows all-to-all, and prune columns at the scan."""

import pytest

from starloom.plans import flight_reports as fr
from starloom.plans import jobs
from starloom.plans import retail_reports as rr


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "build",
    [
        lambda s, d: rr.sales_by_year_category(jobs.retail_warehouse(s, d)),
        lambda s, d: rr.cost_vs_price(jobs.retail_warehouse(s, d)),
        lambda s, d: rr.bought_vs_sold(jobs.retail_warehouse(s, d), fan_out=True),
        lambda s, d: fr.top_routes(jobs.flight_warehouse(s, d)),
        lambda s, d: fr.rollup_demographics(jobs.flight_warehouse(s, d)),
        lambda s, d: fr.flight_scorecard(jobs.flight_warehouse(s, d), jobs.SUMMER_PREMIUM_SLICE),
    ],
)
def test_reports_have_no_python_or_cartesian_steps(spark, data_dir, build):
    plan = _plan(build(spark, f"{data_dir}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    df = rr.sales_by_year(jobs.retail_warehouse(spark, f"{data_dir}/sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<date_key:int,amount:decimal(14,2)>" in plan


def test_year_slice_prunes_fact_partitions(spark, data_dir):
    from pyspark.sql import functions as F

    from starloom.plans.retail import sales

    df = sales(jobs.retail_warehouse(spark, f"{data_dir}/sf0.001")).where(F.col("year") == 2020)
    assert "PartitionFilters: [isnotnull(year" in _plan(df)
