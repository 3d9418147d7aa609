"""Plan checks: no Python UDF, no Cartesian product or nested-loop join, filters reach the scan."""

import pytest

from fundlake.plans import jobs

BATCH_JOBS = [
    "stg_transactions", "int_transaction_enriched", "fct_transactions", "agg_daily_fund_performance",
    "agg_weekly_investor_activity", "agg_customer_segmentation", "agg_fund_manager_performance",
    "agg_portfolio_composition", "fct_account_balances", "quality_report", "check_constraints", "integrity_report",
    "check_nav_completeness", "check_market_consistency", "check_rating_coverage", "portfolio_valuation",
    "fund_suitability", "trailing_return", "fund_beta_correlation", "star_ratings", "holdings_from_transactions",
    "table_changes", "scd2_history", "fill_balance_gaps", "index_daily_change", "incremental_extract", "buy_sell_timing",
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_has_no_python_or_cartesian_operators(spark, sf001, name):
    p = plan(getattr(jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in p, f"{name} plans {bad}"


def test_filters_and_columns_reach_the_scan(spark, sf001):
    p = plan(jobs.risk_adjusted_returns(spark, sf001))
    assert "PushedFilters" in p
    scan = [line for line in p.splitlines() if "FileScan parquet" in line and "nav_data" in line]
    assert scan and "file_row" in scan[0] and "total_assets" not in scan[0].split("ReadSchema")[1]
