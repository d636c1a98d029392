"""Physical plans: pruning and no Python in the jobs."""

from __future__ import annotations

import pytest

from refresco.plans import feed_reports, view_reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        view_reports.sales_view,
        view_reports.geo_rollup,
        view_reports.product_region_cube,
        view_reports.top_products_per_department,
        view_reports.cumulative_sales_by_department,
        view_reports.month_over_month_growth,
        view_reports.monthly_region_pivot,
        view_reports.dimension_key_check,
        view_reports.approx_sale_quantiles,
        feed_reports.cleanse_operations,
        feed_reports.quarantine_rejects,
        feed_reports.corrections_history,
        feed_reports.etl_reconciliation,
        feed_reports.feed_vs_loaded_diff,
    ],
    ids=lambda job: job.__name__,
)
def test_jobs_run_without_python_workers(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    assert not [node for node in PYTHON_NODES if node in plan]


def test_region_read_scans_one_partition(spark, data_dir):
    df = feed_reports.sales_of_region(spark, f"{data_dir}/sf0.001", region=2)
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(id_region" in plan
    assert "(id_region" in plan and "= 2)" in plan
    assert {r.id_region for r in df.select("id_region").distinct().collect()} <= {2}


def test_reconciliation_line_count_reads_one_column(spark, data_dir):
    plan = _plan(feed_reports.etl_reconciliation(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<archivo:string>" in plan
