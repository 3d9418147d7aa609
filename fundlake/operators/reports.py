"""Aggregate reports over the star schema.

Every report aggregates its fact before joining dimensions, which keeps the
shuffles small and prevents fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake import DEFAULT_AS_OF, DEFAULT_RUN_TS
from fundlake.functions import as_date, as_timestamp_ntz

COMPLETED = "COMPLETED"


def _sign_label(col, positive: str, negative: str, other: str):
    return F.when(col > 0, positive).when(col < 0, negative).otherwise(other)


def agg_daily_fund_performance(
    daily_nav: DataFrame,
    transactions: DataFrame,
    dim_fnd: DataFrame,
    dim_dt: DataFrame,
    run_ts=DEFAULT_RUN_TS,
) -> DataFrame:
    """Per fund and NAV day: NAV, change, excess return and the day's completed trading totals."""
    zero = F.lit(0).cast("decimal(25,2)")
    tx = (
        transactions.where(F.col("transaction_status") == COMPLETED)
        .groupBy("fund_key", "transaction_date")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.sum("buy_amount").alias("total_buy_amount"),
            F.sum("sell_amount").alias("total_sell_amount"),
            F.sum("net_amount").alias("net_transaction_amount"),
        )
        .alias("tx")
    )
    n = daily_nav.alias("n")
    f = dim_fnd.select("fund_key", "fund_id", "fund_code", "fund_name", "fund_category", "manager_name").alias("f")
    d = dim_dt.select("date_key", "date", "year", "month", "quarter", "month_name", "is_weekday").alias("d")
    j = (
        n.join(f, F.col("n.fund_key") == F.col("f.fund_key"), "inner")
        .join(d, F.col("n.nav_date_key") == F.col("d.date_key"), "inner")
        .join(
            tx,
            (F.col("n.fund_key") == F.col("tx.fund_key")) & (F.col("n.nav_date") == F.col("tx.transaction_date")),
            "left",
        )
    )
    return j.select(
        "d.date",
        "d.year",
        "d.month",
        "d.quarter",
        "d.month_name",
        "d.is_weekday",
        F.col("n.fund_key").alias("fund_key"),
        "f.fund_id",
        "f.fund_code",
        "f.fund_name",
        "f.fund_category",
        "f.manager_name",
        "n.nav",
        "n.nav_change_pct",
        "n.aum_millions",
        "n.benchmark_change_pct",
        "n.excess_return_pct",
        F.coalesce(F.col("tx.transaction_count"), F.lit(0).cast("bigint")).alias("transaction_count"),
        F.coalesce(F.col("tx.total_buy_amount"), zero).alias("total_buy_amount"),
        F.coalesce(F.col("tx.total_sell_amount"), zero).alias("total_sell_amount"),
        F.coalesce(F.col("tx.net_transaction_amount"), zero).alias("net_transaction_amount"),
        _sign_label(F.col("n.nav_change_pct"), "Positive", "Negative", "Flat").alias("performance_direction"),
        _sign_label(F.col("n.excess_return_pct"), "Outperforming", "Underperforming", "In-line").alias(
            "vs_benchmark"
        ),
        as_timestamp_ntz(run_ts).alias("built_at"),
    )


def agg_weekly_investor_activity(
    transactions: DataFrame, dim_inv: DataFrame, dim_dt: DataFrame, run_ts=DEFAULT_RUN_TS
) -> DataFrame:
    """Weekly completed activity per investor, keyed by calendar year and ISO week.

    Pairing the calendar year with the ISO week puts 2024-12-30 into (2024, week 1).
    ``transaction_id`` is the fact's key, so its distinct counts are plain counts.
    An investor uses few accounts and funds in a week; counting them as sets spares
    the copy of every transaction that each ``countDistinct`` makes.
    """
    c = F.col
    d = dim_dt.select("date_key", "year", "week_of_year").alias("d")
    t = transactions.where(c("transaction_status") == COMPLETED).alias("t")
    weekly = (
        t.join(d, c("t.transaction_date_key") == c("d.date_key"), "inner")
        .groupBy("d.year", "d.week_of_year", "t.investor_key")
        .agg(
            F.min("t.transaction_date").alias("week_start_date"),
            F.max("t.transaction_date").alias("week_end_date"),
            F.count(c("t.transaction_id")).alias("transaction_count"),
            F.count(F.when(c("t.transaction_type") == "BUY", c("t.transaction_id"))).alias("buy_count"),
            F.count(F.when(c("t.transaction_type") == "SELL", c("t.transaction_id"))).alias("sell_count"),
            F.size(F.collect_set("t.account_id")).cast("bigint").alias("active_accounts"),
            F.size(F.collect_set("t.fund_key")).cast("bigint").alias("funds_transacted"),
            F.sum("t.buy_amount").alias("total_deposits"),
            F.sum("t.sell_amount").alias("total_withdrawals"),
            F.sum("t.net_amount").alias("net_flow"),
            F.sum("t.fees").alias("total_fees_paid"),
            F.avg(c("t.amount").cast("double")).alias("avg_transaction_size"),
        )
        .alias("w")
    )
    inv = dim_inv.alias("i")
    j = weekly.join(inv, c("w.investor_key") == c("i.investor_key"), "inner")
    return j.select(
        "w.year",
        "w.week_of_year",
        "w.week_start_date",
        "w.week_end_date",
        c("w.investor_key").alias("investor_key"),
        "i.investor_id",
        "i.investor_name",
        "i.customer_segment",
        "i.risk_profile",
        "i.city",
        "i.state",
        "i.country",
        "w.transaction_count",
        "w.buy_count",
        "w.sell_count",
        "w.active_accounts",
        "w.funds_transacted",
        "w.total_deposits",
        "w.total_withdrawals",
        "w.net_flow",
        "w.total_fees_paid",
        _sign_label(c("w.net_flow"), "Net Depositor", "Net Withdrawer", "Neutral").alias("investor_flow_type"),
        "w.avg_transaction_size",
        as_timestamp_ntz(run_ts).alias("built_at"),
    )


def agg_customer_segmentation(
    dim_inv: DataFrame,
    transactions: DataFrame,
    balances: DataFrame,
    as_of=DEFAULT_AS_OF,
    run_ts=DEFAULT_RUN_TS,
) -> DataFrame:
    """Every investor with lifetime trading measures, recent balances and three tiers.

    ``current_balance`` is the largest single closing balance of the last 30
    days over all accounts, not the latest total.
    """
    c = F.col
    d = as_date(as_of)
    tx = (
        transactions.where(c("transaction_status") == COMPLETED)
        .groupBy("investor_key")
        .agg(
            F.count(F.lit(1)).alias("total_transactions"),
            F.sum("net_amount").alias("lifetime_value"),
            F.avg(c("net_amount").cast("double")).alias("avg_transaction_value"),
            F.min("transaction_date").alias("first_transaction_date"),
            F.max("transaction_date").alias("last_transaction_date"),
            F.countDistinct("fund_key").alias("funds_invested_in"),
        )
        .alias("tx")
    )
    bal = (
        balances.where(c("balance_date") >= F.date_sub(d, 30))
        .groupBy("investor_key")
        .agg(
            F.max("closing_balance").alias("current_balance"),
            F.avg(c("closing_balance").cast("double")).alias("avg_balance"),
            F.max("total_return_pct").alias("total_return_pct"),
        )
        .alias("bal")
    )
    i = dim_inv.alias("i")
    j = i.join(tx, c("i.investor_key") == c("tx.investor_key"), "left").join(
        bal, c("i.investor_key") == c("bal.investor_key"), "left"
    )
    total = F.coalesce(c("tx.total_transactions"), F.lit(0).cast("bigint"))
    balance = F.coalesce(c("bal.current_balance"), F.lit(0).cast("decimal(15,2)"))
    recency = F.datediff(d, c("tx.last_transaction_date"))
    return j.select(
        c("i.investor_key").alias("investor_key"),
        "i.investor_id",
        "i.investor_name",
        "i.customer_segment",
        "i.risk_profile",
        "i.age",
        "i.registration_date",
        "i.city",
        "i.state",
        "i.country",
        total.alias("total_transactions"),
        F.coalesce(c("tx.lifetime_value"), F.lit(0).cast("decimal(25,2)")).alias("lifetime_value"),
        "tx.last_transaction_date",
        "tx.first_transaction_date",
        F.coalesce(c("tx.avg_transaction_value"), F.lit(0.0)).alias("avg_transaction_value"),
        F.coalesce(c("tx.funds_invested_in"), F.lit(0).cast("bigint")).alias("funds_invested_in"),
        balance.alias("current_balance"),
        F.coalesce(c("bal.avg_balance"), F.lit(0.0)).alias("avg_balance"),
        F.coalesce(c("bal.total_return_pct"), F.lit(0.0)).alias("total_return_pct"),
        recency.cast("int").alias("days_since_last_transaction"),
        F.datediff(d, c("i.registration_date")).cast("int").alias("days_as_customer"),
        F.when(total >= 50, "Very Active")
        .when(total >= 20, "Active")
        .when(total >= 5, "Moderate")
        .otherwise("Occasional")
        .alias("activity_level"),
        F.when(balance >= 100000, "High Value")
        .when(balance >= 50000, "Medium Value")
        .when(balance >= 10000, "Growing")
        .otherwise("Starter")
        .alias("value_tier"),
        F.when(recency <= 30, "Active")
        .when(recency <= 90, "At Risk")
        .when(recency <= 180, "Dormant")
        .otherwise("Churned")
        .alias("engagement_status"),
        as_timestamp_ntz(run_ts).alias("built_at"),
    )


def _weighted_mean(value, weight):
    total = F.sum(weight)
    return F.when(total == 0, F.lit(None).cast("double")).otherwise(F.sum(value * weight) / total)


def agg_fund_manager_performance(
    fund_metrics: DataFrame, dim_mgr: DataFrame, run_ts=DEFAULT_RUN_TS
) -> DataFrame:
    """Per manager with at least one fund: AUM, weighted and plain mean returns, risk and a tier.

    In the weighted means a fund with a null return adds its AUM to the weight
    total but nothing to the weighted sum.
    """
    c = F.col
    per_mgr = (
        fund_metrics.groupBy("manager_id")
        .agg(
            F.countDistinct("fund_id").alias("funds_managed"),
            F.sum("current_aum_millions").alias("total_aum_millions"),
            F.avg("current_aum_millions").alias("avg_fund_aum_millions"),
            _weighted_mean(c("return_1month_pct"), c("current_aum_millions")).alias("weighted_return_1month_pct"),
            _weighted_mean(c("return_1year_pct"), c("current_aum_millions")).alias("weighted_return_1year_pct"),
            F.avg("return_1month_pct").alias("avg_return_1month_pct"),
            F.avg("return_1year_pct").alias("avg_return_1year_pct"),
            F.max("return_1year_pct").alias("best_fund_return_1year_pct"),
            F.min("return_1year_pct").alias("worst_fund_return_1year_pct"),
            F.avg("volatility_1year").alias("avg_volatility_1year"),
            F.avg("sharpe_ratio_1year").alias("avg_sharpe_ratio_1year"),
            F.avg("excess_return_1year_pct").alias("avg_excess_return_1year_pct"),
            F.max("latest_date").alias("as_of_date"),
        )
        .alias("p")
    )
    m = dim_mgr.alias("m")
    j = per_mgr.join(m, c("p.manager_id") == c("m.manager_id"), "inner")
    ret = c("p.avg_return_1year_pct")
    return j.select(
        "m.manager_key",
        c("m.manager_id").alias("manager_id"),
        "m.manager_name",
        "m.years_experience",
        "m.tenure_years",
        "m.experience_level",
        "m.specialization",
        "p.funds_managed",
        "p.total_aum_millions",
        "p.avg_fund_aum_millions",
        "p.weighted_return_1month_pct",
        "p.weighted_return_1year_pct",
        "p.avg_return_1month_pct",
        "p.avg_return_1year_pct",
        "p.best_fund_return_1year_pct",
        "p.worst_fund_return_1year_pct",
        "p.avg_volatility_1year",
        "p.avg_sharpe_ratio_1year",
        "p.avg_excess_return_1year_pct",
        F.when(ret > 10, "Top Performer")
        .when(ret > 5, "Above Average")
        .when(ret > 0, "Average")
        .otherwise("Below Average")
        .alias("performance_tier"),
        "p.as_of_date",
        as_timestamp_ntz(run_ts).alias("built_at"),
    )


def agg_portfolio_composition(
    stg_holdings: DataFrame, investor_accounts: DataFrame, dim_fnd: DataFrame, run_ts=DEFAULT_RUN_TS
) -> DataFrame:
    """Per investor and fund category: holdings, value, cost, gain and share of the portfolio.

    The investor total is a window over the aggregate (already small), not a
    second aggregate joined back.
    """
    c = F.col
    h = stg_holdings.alias("h")
    ia = investor_accounts.select("account_id", "investor_id", "investor_name", "customer_segment", "risk_profile").alias(
        "ia"
    )
    f = dim_fnd.select("fund_id", "fund_category").alias("f")
    j = h.join(ia, c("h.account_id") == c("ia.account_id"), "inner").join(f, c("h.fund_id") == c("f.fund_id"), "inner")
    per_cat = j.groupBy("ia.investor_id", "ia.investor_name", "ia.customer_segment", "ia.risk_profile", "f.fund_category").agg(
        F.count(c("h.holding_id")).alias("holdings_count"),
        F.countDistinct(c("h.fund_id")).alias("funds_in_category"),
        F.sum("h.current_value").alias("total_value"),
        F.sum("h.cost_basis").alias("total_cost_basis"),
        F.sum("h.unrealized_gain_loss").alias("total_unrealized_gain_loss"),
        F.avg("h.unrealized_return_pct").alias("avg_unrealized_return_pct"),
    )
    total = F.sum("total_value").over(Window.partitionBy("investor_id")).cast("decimal(25,2)")
    out = per_cat.withColumn("built_at", as_timestamp_ntz(run_ts)).withColumn("portfolio_total_value", total)
    return out.select(
        "investor_id",
        "investor_name",
        "customer_segment",
        "risk_profile",
        "fund_category",
        "holdings_count",
        "funds_in_category",
        "total_value",
        "total_cost_basis",
        "total_unrealized_gain_loss",
        "avg_unrealized_return_pct",
        "built_at",
        "portfolio_total_value",
        F.when(c("portfolio_total_value") == 0, F.lit(None).cast("double"))
        .otherwise(c("total_value").cast("double") / c("portfolio_total_value").cast("double") * 100.0)
        .alias("pct_of_portfolio"),
        _sign_label(c("total_unrealized_gain_loss"), "Profitable", "Loss", "Break-even").alias("performance_status"),
    )
