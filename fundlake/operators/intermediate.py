"""Intermediate models: conformed joins, running totals and fund metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fundlake import DEFAULT_AS_OF, DEFAULT_RUN_TS
from fundlake.functions import as_date, as_timestamp_ntz
from fundlake.operators.versions import latest_per_key


def int_investor_accounts(stg_investors: DataFrame, stg_accounts: DataFrame, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """One row per account of a kept investor, with days from registration to opening."""
    i = stg_investors.alias("i")
    a = stg_accounts.alias("a")
    return i.join(a, F.col("i.investor_id") == F.col("a.investor_id"), "inner").select(
        F.col("i.investor_id").alias("investor_id"),
        F.col("i.full_name").alias("investor_name"),
        "i.email",
        "i.age",
        "i.registration_date",
        "i.kyc_status",
        "i.risk_profile",
        "i.customer_segment",
        "i.city",
        "i.state",
        "i.country",
        "a.account_id",
        "a.account_number",
        "a.account_type",
        "a.account_status",
        "a.currency",
        "a.opening_date",
        "a.closing_date",
        "a.total_balance",
        "a.account_age_days",
        "a.is_currently_active",
        F.datediff(F.col("a.opening_date"), F.col("i.registration_date")).cast("int").alias("days_to_first_account"),
        as_timestamp_ntz(run_ts).alias("built_at"),
    )


def latest_rating_per_fund(stg_ratings: DataFrame) -> DataFrame:
    """The most recent staged rating of each fund over all vendors.

    Ties on the report date go to the greater vendor text, then the greater
    overall rating, then the greater composite score.
    """
    c = F.col
    return latest_per_key(
        stg_ratings,
        ["fund_code"],
        [
            c("report_date").desc_nulls_last(),
            c("vendor").desc_nulls_last(),
            c("overall_rating").desc_nulls_last(),
            c("composite_score").desc_nulls_last(),
        ],
    )


def int_fund_manager_assignments(
    stg_funds: DataFrame,
    stg_managers: DataFrame,
    stg_metadata: DataFrame,
    stg_ratings: DataFrame,
    run_ts=DEFAULT_RUN_TS,
) -> DataFrame:
    """One row per staged fund with its manager, metadata and latest rating (left joins).

    All four inputs are sized by the fund count, so Spark broadcasts them.
    """
    f = stg_funds.alias("f")
    m = stg_managers.alias("m")
    md = stg_metadata.alias("md")
    r = latest_rating_per_fund(stg_ratings).alias("r")
    joined = (
        f.join(m, F.col("f.manager_id") == F.col("m.manager_id"), "left")
        .join(md, F.col("f.fund_code") == F.col("md.fund_code"), "left")
        .join(r, F.col("f.fund_code") == F.col("r.fund_code"), "left")
    )
    return joined.select(
        "f.fund_id",
        "f.fund_code",
        "f.fund_name",
        "f.fund_category",
        "f.fund_type",
        "f.inception_date",
        "f.fund_age_years",
        "f.expense_ratio",
        "f.expense_ratio_bps",
        "f.minimum_investment",
        "f.aum_millions",
        "f.benchmark_index",
        F.col("f.manager_id").alias("manager_id"),
        "m.manager_code",
        F.col("m.full_name").alias("manager_name"),
        F.col("m.years_experience").alias("manager_experience"),
        F.col("m.tenure_years").alias("manager_tenure"),
        "m.experience_level",
        F.col("m.specialization").alias("manager_specialization"),
        "md.investment_objective",
        "md.risk_rating",
        F.col("md.risk_score").alias("risk_score"),
        "md.dividend_frequency",
        "md.tax_treatment",
        "r.overall_rating",
        "r.composite_score",
        "r.analyst_outlook",
        as_timestamp_ntz(run_ts).alias("built_at"),
    )


def int_transaction_enriched(
    stg_transactions: DataFrame,
    investor_accounts: DataFrame,
    fund_assignments: DataFrame,
    run_ts=DEFAULT_RUN_TS,
) -> DataFrame:
    """Transactions with investor, account, fund and manager attributes and buy/sell amounts."""
    t = stg_transactions.alias("t")
    ia = investor_accounts.alias("ia")
    fa = fund_assignments.alias("fa")
    joined = t.join(ia, F.col("t.account_id") == F.col("ia.account_id"), "inner").join(
        fa, F.col("t.fund_id") == F.col("fa.fund_id"), "inner"
    )
    zero = F.lit(0).cast("decimal(15,2)")
    ttype = F.col("t.transaction_type")
    return joined.select(
        "t.transaction_id",
        "t.transaction_number",
        "t.transaction_type",
        "t.transaction_date",
        "t.settlement_date",
        "t.settlement_lag_days",
        "t.transaction_status",
        "t.channel",
        "t.units",
        "t.price_per_unit",
        "t.amount",
        "t.fees",
        "t.fee_percentage",
        "t.tax_amount",
        "t.net_amount",
        "ia.investor_id",
        "ia.investor_name",
        "ia.customer_segment",
        "ia.risk_profile",
        "ia.city",
        "ia.state",
        "ia.country",
        F.col("t.account_id").alias("account_id"),
        "ia.account_number",
        "ia.account_type",
        "ia.currency",
        F.col("t.fund_id").alias("fund_id"),
        "fa.fund_code",
        "fa.fund_name",
        "fa.fund_category",
        "fa.fund_type",
        "fa.expense_ratio_bps",
        "fa.manager_id",
        "fa.manager_name",
        F.when(ttype == "BUY", F.col("t.net_amount")).otherwise(zero).alias("buy_amount"),
        F.when(ttype == "SELL", F.abs(F.col("t.net_amount"))).otherwise(zero).alias("sell_amount"),
        "t.created_at",
        as_timestamp_ntz(run_ts).alias("built_at"),
    )


def int_account_daily_balances(
    stg_balances: DataFrame, investor_accounts: DataFrame, run_ts=DEFAULT_RUN_TS
) -> DataFrame:
    """Daily balances with running deposits, withdrawals and gains per account.

    The running sums use the default RANGE frame, so rows sharing a date share
    a total. The window and the join are both keyed by account_id, so the join
    reuses the window's partitioning.
    """
    w = Window.partitionBy("account_id").orderBy("balance_date").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = stg_balances.select(
        "*",
        F.sum("net_deposits").over(w).alias("cumulative_deposits"),
        F.sum("net_withdrawals").over(w).alias("cumulative_withdrawals"),
        F.sum("net_investment_gain").over(w).alias("cumulative_investment_gain"),
    ).alias("b")
    ia = investor_accounts.alias("ia")
    joined = running.join(ia, F.col("b.account_id") == F.col("ia.account_id"), "inner")
    dep = F.col("b.cumulative_deposits")
    return joined.select(
        "b.balance_date",
        "ia.investor_id",
        "ia.investor_name",
        "ia.customer_segment",
        "ia.risk_profile",
        F.col("b.account_id").alias("account_id"),
        "ia.account_number",
        "ia.account_type",
        "ia.currency",
        "b.opening_balance",
        "b.closing_balance",
        "b.daily_balance_change",
        "b.daily_change_pct",
        "b.net_deposits",
        "b.net_withdrawals",
        "b.net_flow",
        "b.net_investment_gain",
        "b.cumulative_deposits",
        "b.cumulative_withdrawals",
        "b.cumulative_investment_gain",
        F.when(dep > 0, F.col("b.cumulative_investment_gain").cast("double") / dep.cast("double") * 100.0)
        .otherwise(F.lit(0.0))
        .alias("total_return_pct"),
        as_timestamp_ntz(run_ts).alias("built_at"),
    )


def _mean_of_last(rows: int, w: WindowSpec) -> Column:
    """Mean NAV of the last ``rows`` rows, from the running ``nav_sum`` and ``nav_count``.

    Two running totals are subtracted, which is exact for decimals and costs the
    same for every length. The quotient is rounded to 8 digits, as ``avg`` does.
    """
    total = F.col("nav_sum") - F.coalesce(F.lag("nav_sum", rows).over(w), F.lit(0))
    count = F.col("nav_count") - F.lag("nav_count", rows, 0).over(w)
    return F.when(count > 0, (total / count.cast("decimal(20,0)")).cast("decimal(22,8)").cast("double"))


def int_daily_fund_nav(
    stg_nav: DataFrame, fund_assignments: DataFrame, stg_market: DataFrame, run_ts=DEFAULT_RUN_TS
) -> DataFrame:
    """Daily NAV per fund with 7- and 30-row moving means and benchmark excess return.

    Moving means count rows, not calendar days. The benchmark is matched on the
    exact index name, so a fund whose benchmark is spelled differently from the
    market feed gets no benchmark and its excess return equals its own change.
    """
    w = Window.partitionBy("fund_code").orderBy("nav_date")
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = stg_nav.select(
        "nav_date",
        "fund_code",
        "nav",
        "change_percent",
        "total_assets_millions",
        F.sum("nav").over(so_far).alias("nav_sum"),
        F.count("nav").over(so_far).alias("nav_count"),
    )
    n = running.select(
        "*", _mean_of_last(7, w).alias("nav_7day_ma"), _mean_of_last(30, w).alias("nav_30day_ma")
    ).alias("n")
    f = fund_assignments.alias("f")
    m = stg_market.select("market_date", "index_name", "change_percent").alias("m")
    joined = n.join(f, F.col("n.fund_code") == F.col("f.fund_code"), "inner").join(
        m,
        (F.col("n.nav_date") == F.col("m.market_date")) & (F.col("f.benchmark_index") == F.col("m.index_name")),
        "left",
    )
    return joined.select(
        "n.nav_date",
        "f.fund_id",
        F.col("n.fund_code").alias("fund_code"),
        "f.fund_name",
        "f.fund_category",
        "f.fund_type",
        "f.benchmark_index",
        "f.manager_id",
        "f.manager_name",
        "n.nav",
        F.col("n.change_percent").alias("nav_change_pct"),
        F.col("n.total_assets_millions").alias("aum_millions"),
        "n.nav_7day_ma",
        "n.nav_30day_ma",
        F.col("m.index_name").alias("benchmark_name"),
        F.col("m.change_percent").alias("benchmark_change_pct"),
        (
            F.col("n.change_percent").cast("double")
            - F.coalesce(F.col("m.change_percent").cast("double"), F.lit(0.0))
        ).alias("excess_return_pct"),
        as_timestamp_ntz(run_ts).alias("built_at"),
    )


def int_fund_performance_metrics(
    daily_fund_nav: DataFrame, as_of=DEFAULT_AS_OF, run_ts=DEFAULT_RUN_TS
) -> DataFrame:
    """Per fund: latest NAV and AUM, mean daily change over trailing windows, volatility, Sharpe proxy.

    A window W(n) holds the rows dated on or after ``as_of`` - n days, with no
    upper bound. The "returns" are means of daily changes, not period returns.
    """
    d = as_date(as_of)
    c = F.col
    latest = F.max("nav_date").over(Window.partitionBy("fund_id"))
    rows = daily_fund_nav.withColumn("_latest_date", latest)
    on_latest = c("nav_date") == c("_latest_date")
    chg = c("nav_change_pct").cast("double")

    def since(days):
        return c("nav_date") >= F.date_sub(d, days)

    agg = rows.groupBy("fund_id", "fund_code", "fund_name", "fund_category", "manager_id", "manager_name").agg(
        F.max("nav_date").alias("latest_date"),
        F.max(F.when(on_latest, c("nav"))).alias("current_nav"),
        F.max(F.when(on_latest, c("aum_millions"))).alias("current_aum_millions"),
        F.avg(F.when(since(7), chg)).alias("return_1week_pct"),
        F.avg(F.when(since(30), chg)).alias("return_1month_pct"),
        F.avg(F.when(since(90), chg)).alias("return_3month_pct"),
        F.avg(F.when(since(365), chg)).alias("return_1year_pct"),
        F.stddev_samp(F.when(since(30), chg)).alias("volatility_1month"),
        F.stddev_samp(F.when(since(365), chg)).alias("volatility_1year"),
        F.avg(F.when(since(30), c("excess_return_pct"))).alias("excess_return_1month_pct"),
        F.avg(F.when(since(365), c("excess_return_pct"))).alias("excess_return_1year_pct"),
    )
    return agg.select(
        "fund_id",
        "fund_code",
        "fund_name",
        "fund_category",
        "manager_id",
        "manager_name",
        "latest_date",
        "current_nav",
        "current_aum_millions",
        "return_1week_pct",
        "return_1month_pct",
        "return_3month_pct",
        "return_1year_pct",
        "volatility_1month",
        "volatility_1year",
        "excess_return_1month_pct",
        "excess_return_1year_pct",
        F.when(c("volatility_1year") > 0, c("return_1year_pct") / c("volatility_1year"))
        .otherwise(F.lit(0.0))
        .alias("sharpe_ratio_1year"),
        as_timestamp_ntz(run_ts).alias("built_at"),
    )
