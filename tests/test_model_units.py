"""Hand-computed cases for the intermediate, star and report models."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from fundlake.operators import intermediate as I
from fundlake.operators import reports as R
from fundlake.operators import star as M

D = Decimal
RUN = "2026-02-02 02:00:00"


def test_dim_dates(spark):
    d = M.dim_dates(spark)
    assert d.count() == 4017
    assert d.agg(F.max("date")).first()[0] == dt.date(2030, 12, 30)
    r = {x.date: x for x in d.where(F.col("date").isin(dt.date(2026, 2, 1), dt.date(2027, 1, 1))).collect()}
    a = r[dt.date(2026, 2, 1)]
    assert (a.day_of_week, a.is_weekend, a.is_yesterday, a.day_name, a.month_name_short) == (0, True, True, "Sunday", "Feb")
    assert r[dt.date(2027, 1, 1)].is_last_7_days is True


def test_running_return(spark):
    rows = [
        (1, 7, dt.date(2026, 1, 1), D("0"), D("5"), D("0"), D("0"), D("5"), 0.0, D("0")),
        (2, 7, dt.date(2026, 1, 2), D("5"), D("110"), D("100"), D("0"), D("5"), 0.0, D("100")),
    ]
    bal = spark.createDataFrame(
        rows,
        "balance_id bigint, account_id bigint, balance_date date, opening_balance decimal(15,2), closing_balance decimal(15,2), "
        "net_deposits decimal(15,2), net_withdrawals decimal(15,2), net_investment_gain decimal(15,2), daily_change_pct double, "
        "net_flow decimal(16,2)",
    ).withColumn("daily_balance_change", F.col("closing_balance") - F.col("opening_balance"))
    ia = spark.createDataFrame(
        [(1, "x", "Retail", "Moderate", 7, "A7", "IRA", "USD")],
        "investor_id bigint, investor_name string, customer_segment string, risk_profile string, account_id bigint, "
        "account_number string, account_type string, currency string",
    )
    out = I.int_account_daily_balances(bal, ia, RUN).orderBy("balance_date").collect()
    assert [r.total_return_pct for r in out] == [0.0, 10.0]
    assert out[-1].cumulative_deposits == D("100")


def test_moving_means_count_rows_and_missing_benchmark(spark):
    nav = spark.createDataFrame(
        [(dt.date(2026, 1, 1), "MF1", D("10"), D("1"), 1.0), (dt.date(2026, 1, 15), "MF1", D("20"), D("2"), 1.0), (dt.date(2026, 2, 1), "MF1", D("30"), D("3"), 1.0)],
        "nav_date date, fund_code string, nav decimal(18,4), change_percent decimal(6,2), total_assets_millions double",
    )
    funds = spark.createDataFrame(
        [(1, "MF1", "A", "Equity", "ETF", "S&P 500", 1, "m")],
        "fund_id bigint, fund_code string, fund_name string, fund_category string, fund_type string, benchmark_index string, "
        "manager_id bigint, manager_name string",
    )
    market = spark.createDataFrame(
        [(dt.date(2026, 1, 1), "SP500", D("5"))], "market_date date, index_name string, change_percent decimal(6,2)"
    )
    out = I.int_daily_fund_nav(nav, funds, market, RUN).orderBy("nav_date").collect()
    assert [r.nav_7day_ma for r in out] == [10.0, 15.0, 20.0]
    assert [r.excess_return_pct for r in out] == [1.0, 2.0, 3.0]
    assert all(r.benchmark_name is None for r in out)


def test_moving_means_are_exact_and_do_not_add_up_every_window(spark, capsys):
    values = [D("0.0001") * (i * i * 7919 % 1_000_003) + D("90000000000000" if i == 3 else 1) for i in range(45)]
    nav = spark.createDataFrame(
        [(dt.date(2026, 1, 1) + dt.timedelta(i), "MF1", v, D("1"), 1.0) for i, v in enumerate(values)],
        "nav_date date, fund_code string, nav decimal(18,4), change_percent decimal(6,2), total_assets_millions double",
    )
    funds = spark.sql(
        "select 1L fund_id, 'MF1' fund_code, 'A' fund_name, 'Equity' fund_category, 'ETF' fund_type, "
        "'SP500' benchmark_index, 1L manager_id, 'm' manager_name"
    )
    market = spark.sql("select date'2026-01-01' market_date, 'SP500' index_name, 5.00 change_percent")
    out = I.int_daily_fund_nav(nav, funds, market, RUN).orderBy("nav_date")
    for rows, name in ((7, "nav_7day_ma"), (30, "nav_30day_ma")):
        last = [values[max(0, i - rows + 1) : i + 1] for i in range(len(values))]
        assert [r[name] for r in out.collect()] == [float(round(sum(v) / len(v), 8)) for v in last]
    out.explain()
    plan = capsys.readouterr().out
    assert "unboundedpreceding" in plan and "-29, currentrow" not in plan and "-6, currentrow" not in plan


def test_performance_metrics_single_row(spark):
    nav = spark.createDataFrame(
        [(dt.date(2026, 1, 26), 1, "MF1", "A", "Equity", 1, "m", D("10"), D("1.50"), 5.0, 1.5)],
        "nav_date date, fund_id bigint, fund_code string, fund_name string, fund_category string, manager_id bigint, "
        "manager_name string, nav decimal(18,4), nav_change_pct decimal(6,2), aum_millions double, excess_return_pct double",
    )
    r = I.int_fund_performance_metrics(nav, "2026-02-02", RUN).collect()[0]
    assert r.return_1week_pct == 1.5 and r.volatility_1year is None and r.sharpe_ratio_1year == 0.0
    assert r.current_nav == D("10") and r.latest_date == dt.date(2026, 1, 26)


def test_latest_rating_and_fund_without_rating(spark):
    funds = spark.createDataFrame(
        [(1, "MF1", 1), (2, "MF2", None)], "fund_id bigint, fund_code string, manager_id bigint"
    )
    for c, t in [("fund_name", "string"), ("fund_category", "string"), ("fund_type", "string"), ("inception_date", "date"),
                 ("fund_age_years", "int"), ("expense_ratio", "decimal(5,4)"), ("expense_ratio_bps", "double"),
                 ("minimum_investment", "decimal(15,2)"), ("aum_millions", "decimal(15,2)"), ("benchmark_index", "string")]:
        funds = funds.withColumn(c, F.lit(None).cast(t))
    mgrs = spark.createDataFrame(
        [(1, "M1", "Ann Lee", 10, 5, "Mid-Level", "Equity")],
        "manager_id bigint, manager_code string, full_name string, years_experience int, tenure_years int, experience_level string, specialization string",
    )
    meta = spark.createDataFrame(
        [("MF1", "grow", "High", 5, "Monthly", "Taxable")],
        "fund_code string, investment_objective string, risk_rating string, risk_score int, dividend_frequency string, tax_treatment string",
    )
    ratings = spark.createDataFrame(
        [(dt.date(2025, 12, 1), "A", "MF1", 3, 50.0, "Neutral"), (dt.date(2026, 1, 1), "A", "MF1", 4, 60.0, "Positive"),
         (dt.date(2026, 1, 1), "B", "MF1", 2, 70.0, "Negative")],
        "report_date date, vendor string, fund_code string, overall_rating int, composite_score double, analyst_outlook string",
    )
    out = {r.fund_id: r for r in I.int_fund_manager_assignments(funds, mgrs, meta, ratings, RUN).collect()}
    assert out[1].overall_rating == 2 and out[1].analyst_outlook == "Negative" and out[1].manager_name == "Ann Lee"
    assert out[2].overall_rating is None and out[2].manager_name is None and out[2].risk_score is None


def _fact(spark, rows):
    return spark.createDataFrame(
        rows,
        "transaction_id bigint, investor_key string, fund_key string, account_id bigint, transaction_type string, "
        "transaction_date date, transaction_status string, amount decimal(15,2), fees decimal(15,2), net_amount decimal(15,2), "
        "buy_amount decimal(15,2), sell_amount decimal(15,2), transaction_date_key string",
    )


def test_weekly_activity_merges_year_end_into_week_one(spark):
    dates = M.dim_dates(spark)
    key = {r.date: r.date_key for r in dates.where(F.col("date").isin(dt.date(2024, 1, 2), dt.date(2024, 12, 30))).collect()}
    f = _fact(spark, [
        (1, "k", "f", 1, "BUY", dt.date(2024, 1, 2), "COMPLETED", D("10"), D("1"), D("9"), D("9"), D("0"), key[dt.date(2024, 1, 2)]),
        (2, "k", "f", 1, "SELL", dt.date(2024, 12, 30), "COMPLETED", D("20"), D("1"), D("19"), D("0"), D("19"), key[dt.date(2024, 12, 30)]),
        (3, "k", "f", 1, "SELL", dt.date(2024, 12, 30), "FAILED", D("20"), D("1"), D("19"), D("0"), D("19"), key[dt.date(2024, 12, 30)]),
    ])
    inv = spark.createDataFrame([("k", 1, "x")], "investor_key string, investor_id bigint, investor_name string")
    for c in ("customer_segment", "risk_profile", "city", "state", "country"):
        inv = inv.withColumn(c, F.lit(None).cast("string"))
    out = R.agg_weekly_investor_activity(f, inv, dates, RUN).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.year, r.week_of_year, r.transaction_count, r.buy_count, r.sell_count) == (2024, 1, 2, 1, 1)
    assert (r.week_start_date, r.week_end_date) == (dt.date(2024, 1, 2), dt.date(2024, 12, 30))
    assert r.net_flow == D("28") and r.investor_flow_type == "Net Depositor"


def test_segmentation_for_an_investor_without_activity(spark):
    inv = spark.createDataFrame(
        [("k", 1, "x", dt.date(2025, 1, 1))], "investor_key string, investor_id bigint, investor_name string, registration_date date"
    )
    for c, t in [("customer_segment", "string"), ("risk_profile", "string"), ("age", "int"), ("city", "string"), ("state", "string"), ("country", "string")]:
        inv = inv.withColumn(c, F.lit(None).cast(t))
    f = _fact(spark, [])
    bal = spark.createDataFrame([], "investor_key string, balance_date date, closing_balance decimal(15,2), total_return_pct double")
    r = R.agg_customer_segmentation(inv, f, bal, "2026-02-02", RUN).collect()[0]
    assert (r.total_transactions, r.lifetime_value, r.current_balance, r.avg_balance) == (0, D("0"), D("0"), 0.0)
    assert (r.activity_level, r.value_tier, r.engagement_status) == ("Occasional", "Starter", "Churned")
    assert r.days_since_last_transaction is None and r.days_as_customer == 397


def test_manager_weighted_return(spark):
    metrics = spark.createDataFrame(
        [(1, 1, 100.0, 2.0, 2.0, dt.date(2026, 2, 1)), (2, 1, 100.0, None, None, dt.date(2026, 1, 30))],
        "fund_id bigint, manager_id bigint, current_aum_millions double, return_1month_pct double, return_1year_pct double, latest_date date",
    )
    for c in ("volatility_1year", "sharpe_ratio_1year", "excess_return_1year_pct"):
        metrics = metrics.withColumn(c, F.lit(None).cast("double"))
    mgr = spark.createDataFrame([("k", 1, "m")], "manager_key string, manager_id bigint, manager_name string")
    for c, t in [("years_experience", "int"), ("tenure_years", "int"), ("experience_level", "string"), ("specialization", "string")]:
        mgr = mgr.withColumn(c, F.lit(None).cast(t))
    r = R.agg_fund_manager_performance(metrics, mgr, RUN).collect()[0]
    assert (r.weighted_return_1year_pct, r.avg_return_1year_pct, r.funds_managed) == (1.0, 2.0, 2)
    assert r.performance_tier == "Average" and r.as_of_date == dt.date(2026, 2, 1)


def test_portfolio_shares(spark):
    h = spark.createDataFrame(
        [(1, 10, 1, D("300"), D("200"), D("100"), 50.0), (2, 10, 2, D("100"), D("150"), D("-50"), -33.3)],
        "holding_id bigint, account_id bigint, fund_id bigint, current_value decimal(15,2), cost_basis decimal(31,8), "
        "unrealized_gain_loss decimal(32,8), unrealized_return_pct double",
    )
    ia = spark.createDataFrame([(10, 1, "x", "Retail", "Moderate")], "account_id bigint, investor_id bigint, investor_name string, customer_segment string, risk_profile string")
    f = spark.createDataFrame([(1, "Equity"), (2, "Debt")], "fund_id bigint, fund_category string")
    out = {r.fund_category: r for r in R.agg_portfolio_composition(h, ia, f, RUN).collect()}
    assert (out["Equity"].pct_of_portfolio, out["Debt"].pct_of_portfolio) == (75.0, 25.0)
    assert (out["Equity"].performance_status, out["Debt"].performance_status) == ("Profitable", "Loss")
    assert out["Equity"].portfolio_total_value == D("400")


def test_daily_performance_with_only_failed_trades(spark):
    dates = M.dim_dates(spark)
    d = dt.date(2026, 1, 5)
    dk = dates.where(F.col("date") == d).first().date_key
    nav = spark.createDataFrame(
        [("fk", dk, d, D("10"), D("0"), 1.0, None, 0.0)],
        "fund_key string, nav_date_key string, nav_date date, nav decimal(18,4), nav_change_pct decimal(6,2), aum_millions double, "
        "benchmark_change_pct decimal(6,2), excess_return_pct double",
    )
    f = _fact(spark, [(1, "k", "fk", 1, "BUY", d, "FAILED", D("10"), D("1"), D("9"), D("9"), D("0"), dk)])
    fnd = spark.createDataFrame([("fk", 1, "MF1", "A", "Equity", "m")], "fund_key string, fund_id bigint, fund_code string, fund_name string, fund_category string, manager_name string")
    r = R.agg_daily_fund_performance(nav, f, fnd, dates, RUN).collect()[0]
    assert (r.transaction_count, r.total_buy_amount, r.performance_direction, r.vs_benchmark) == (0, D("0"), "Flat", "In-line")


def test_conformed_lookups_equal_the_joins(spark, sf001):
    from fundlake.plans.models import FundModels
    from tests.compare import rows_of_spark

    m = FundModels(spark, sf001)
    joined = M.fct_transactions(m.int_transaction_enriched, m.dim_investors, m.dim_funds, m.dim_dates, RUN)
    assert rows_of_spark(joined) == rows_of_spark(m.fct_transactions)
    joined_b = M.fct_account_balances(m.int_account_daily_balances, m.dim_investors, m.dim_dates, RUN)
    assert rows_of_spark(joined_b) == rows_of_spark(m.fct_account_balances)
    joined_n = M.fct_daily_nav(m.int_daily_fund_nav, m.dim_funds, m.dim_dates, RUN)
    assert rows_of_spark(joined_n) == rows_of_spark(m.fct_daily_nav)
