"""Physical plans: work stays in the JVM, filters reach the scan, shuffles are few."""

import os

import pytest

from docframe.operators.merge import merge_changes
from docframe.plans import sales_filters, sales_reports, sales_upkeep
from docframe.sources.tables import read_table


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("job", [
    sales_reports.sales_summary, sales_reports.monthly_sum_count, sales_reports.group_collect,
    sales_reports.top_reps_by_department, sales_reports.lookup_reps, sales_reports.approx_sale_quantiles,
    sales_reports.sample_documents, sales_filters.filter_expr, sales_filters.expr_arithmetic_cond,
    
    sales_reports.rep_department_share, sales_reports.department_month_over_month,
    sales_reports.rep_roster_mismatch,
])
def test_no_python_in_query_plans(spark, sf, job):
    text = plan(job(spark, sf))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_flagship_has_one_exchange_and_pushed_filters(spark, sf):
    text = plan(sales_reports.sales_summary(spark, sf))
    assert text.count("Exchange hashpartitioning") == 1
    assert "PushedFilters: [Or(And(GreaterThan(SaleNo,20),LessThan(SaleNo,40)),EqualTo(Name,Kalo Renvo))]" in text
    assert "ReadSchema: struct<ID:int,Name:string,Department:string,SaleNo:int>" in text


def test_projection_prunes_columns(spark, sf):
    text = plan(sales_filters.project_fields(spark, sf))
    assert "ReadSchema: struct<ID:int,Name:string,SaleNo:int>" in text


def test_top_k_is_cut_before_the_shuffle(spark, sf):
    text = plan(sales_reports.top_reps_by_department(spark, sf))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_lookup_broadcasts_the_aggregated_roster(spark, sf):
    text = plan(sales_reports.lookup_reps(spark, sf))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_merge_never_shuffles_the_collection(spark, sf):
    text = plan(merge_changes(read_table(spark, sf, "sale_docs"), read_table(spark, sf, "doc_changes")))
    scans = [line for line in text.splitlines() if "sale_docs.parquet" in line]
    assert scans and "BroadcastHashJoin" in text
    assert "Exchange hashpartitioning(_id" not in text


def test_bounded_broadcast_checks_rows_and_bytes(spark):
    from docframe.operators.joins import bounded_broadcast
    small = spark.range(10).selectExpr("id", "repeat('x', 100) AS pad")
    left = spark.range(100000)
    hinted = left.join(bounded_broadcast(small), "id")
    assert "BroadcastHashJoin" in plan(hinted)
    assert bounded_broadcast(small, max_rows=5) is small
    assert bounded_broadcast(small, max_bytes=500) is small
    assert bounded_broadcast(small) is not small


def test_latest_documents_need_no_sort(spark, sf):
    assert "rangepartitioning" not in plan(sales_upkeep.latest_sale_per_rep(spark, sf))
