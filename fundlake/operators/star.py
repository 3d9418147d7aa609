"""Star schema: type-1 dimensions with hashed surrogate keys, and three facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake import DEFAULT_AS_OF, DEFAULT_RUN_TS
from fundlake.functions import as_date, as_timestamp_ntz, surrogate_key

# The calendar spans these dates; its end is exclusive, so the last day is 2030-12-30.
CALENDAR_START = "2020-01-01"
CALENDAR_END = "2030-12-31"


def dim_dates(
    spark: SparkSession,
    start=CALENDAR_START,
    end=CALENDAR_END,
    as_of=DEFAULT_AS_OF,
    run_ts=DEFAULT_RUN_TS,
) -> DataFrame:
    """One row per day from ``start`` up to, not including, ``end``.

    Day of week counts Sunday as 0; weeks are ISO weeks; the fiscal year is the
    calendar year. The trailing-day flags have no upper bound.
    """
    d = as_date(as_of)
    days = spark.range(1).select(
        F.explode(F.sequence(as_date(start), F.date_sub(as_date(end), 1), F.expr("interval 1 day"))).alias("date")
    )
    dt = F.col("date")
    dow = (F.dayofweek(dt) - 1).cast("int")
    return days.select(
        surrogate_key(dt).alias("date_key"),
        dt,
        F.year(dt).alias("year"),
        F.quarter(dt).alias("quarter"),
        F.month(dt).alias("month"),
        F.weekofyear(dt).alias("week_of_year"),
        F.dayofmonth(dt).alias("day_of_month"),
        dow.alias("day_of_week"),
        F.dayofyear(dt).alias("day_of_year"),
        F.date_format(dt, "MMMM").alias("month_name"),
        F.date_format(dt, "MMM").alias("month_name_short"),
        F.date_format(dt, "EEEE").alias("day_name"),
        F.date_format(dt, "EEE").alias("day_name_short"),
        dow.isin(0, 6).alias("is_weekend"),
        (~dow.isin(0, 6)).alias("is_weekday"),
        F.year(dt).alias("fiscal_year"),
        F.quarter(dt).alias("fiscal_quarter"),
        (dt == d).alias("is_today"),
        (dt == F.date_sub(d, 1)).alias("is_yesterday"),
        (dt >= F.date_sub(d, 7)).alias("is_last_7_days"),
        (dt >= F.date_sub(d, 30)).alias("is_last_30_days"),
        (dt >= F.date_sub(d, 90)).alias("is_last_90_days"),
        as_timestamp_ntz(run_ts).alias("built_at"),
    )


def dim_investors(stg_investors: DataFrame, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """One row per staged investor; the second address line and the flag are dropped."""
    return stg_investors.select(
        surrogate_key("investor_id").alias("investor_key"),
        "investor_id",
        F.col("full_name").alias("investor_name"),
        "first_name",
        "last_name",
        "email",
        "phone",
        "date_of_birth",
        "age",
        "registration_date",
        "kyc_status",
        "risk_profile",
        "customer_segment",
        "address_line1",
        "city",
        "state",
        "postal_code",
        "country",
        "is_active",
        "created_at",
        "updated_at",
        as_timestamp_ntz(run_ts).alias("built_at"),
    )


def dim_funds(fund_assignments: DataFrame, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """One row per fund with manager, metadata and latest-rating attributes."""
    cols = [c for c in fund_assignments.columns if c not in ("aum_millions", "built_at")]
    return fund_assignments.select(
        surrogate_key("fund_id").alias("fund_key"), *cols, as_timestamp_ntz(run_ts).alias("built_at")
    )


def dim_fund_managers(stg_managers: DataFrame, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """One row per staged manager."""
    return stg_managers.select(
        surrogate_key("manager_id").alias("manager_key"),
        "manager_id",
        "manager_code",
        F.col("full_name").alias("manager_name"),
        "first_name",
        "last_name",
        "email",
        "years_experience",
        "education",
        "specialization",
        "experience_level",
        "hire_date",
        "tenure_years",
        "is_active",
        "created_at",
        "updated_at",
        as_timestamp_ntz(run_ts).alias("built_at"),
    )


def _investor_lookup(facts: DataFrame, dim_inv: DataFrame, conformed: bool):
    """Attach ``investor_key`` to fact rows (alias ``t``) by ``investor_id``.

    When the facts were built from the same staged investors as the dimension
    (``conformed``), every row finds its investor, and the key is the same
    hash of the id, so it is computed in place instead of shuffling the fact
    against a dimension that grows with the data.
    """
    if conformed:
        return facts, surrogate_key(F.col("t.investor_id")).alias("investor_key")
    inv = dim_inv.select("investor_key", "investor_id").alias("inv")
    return facts.join(inv, F.col("t.investor_id") == F.col("inv.investor_id"), "inner"), F.col("inv.investor_key")


def _fund_lookup(facts: DataFrame, dim_fnd: DataFrame, conformed: bool, alias: str):
    """Attach ``fund_key`` by ``fund_id``; in place when the facts come from the dimension's own source."""
    if conformed:
        return facts, surrogate_key(F.col(f"{alias}.fund_id")).alias("fund_key")
    fnd = dim_fnd.select("fund_key", "fund_id").alias("fnd")
    return facts.join(fnd, F.col(f"{alias}.fund_id") == F.col("fnd.fund_id"), "inner"), F.col("fnd.fund_key")


def _date_lookup(facts: DataFrame, dim_dt: DataFrame, date_col: str, conformed: bool, calendar=(CALENDAR_START, CALENDAR_END)):
    """Keep facts dated inside the calendar and attach the date key.

    The calendar holds every day from its start up to, not including, its
    end, so for conformed facts the inner join is a range filter and the key
    the hash of the date: no join and no shuffle of the fact.
    """
    d = F.col(date_col)
    if conformed:
        inside = (d >= as_date(calendar[0])) & (d < as_date(calendar[1]))
        return facts.where(inside), surrogate_key(d).alias("date_key")
    dt = dim_dt.select("date_key", "date").alias("dt")
    return facts.join(dt, d == F.col("dt.date"), "inner"), F.col("dt.date_key")


def fct_transactions(
    enriched: DataFrame,
    dim_inv: DataFrame,
    dim_fnd: DataFrame,
    dim_dt: DataFrame,
    run_ts=DEFAULT_RUN_TS,
    conformed: bool = False,
) -> DataFrame:
    """One row per enriched transaction that finds its investor, fund and date.

    Funds and dates are bounded dimensions and are broadcast by Spark's size
    check; investors grow with the data and join by a shuffle. With
    ``conformed`` inputs (enriched rows built from the dimensions' own
    sources) all three lookups are computed in place instead.
    """
    t = enriched.alias("t")
    j, fund_key = _fund_lookup(t, dim_fnd, conformed, "t")
    j, date_key = _date_lookup(j, dim_dt, "t.transaction_date", conformed)
    j, investor_key = _investor_lookup(j, dim_inv, conformed)
    return j.select(
        surrogate_key(F.col("t.transaction_id")).alias("transaction_key"),
        "t.transaction_id",
        "t.transaction_number",
        investor_key,
        fund_key,
        date_key.alias("transaction_date_key"),
        "t.account_id",
        "t.account_number",
        "t.account_type",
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
        "t.tax_amount",
        "t.net_amount",
        "t.buy_amount",
        "t.sell_amount",
        "t.fee_percentage",
        F.col("t.created_at").alias("transaction_created_at"),
        as_timestamp_ntz(run_ts).alias("built_at"),
    )


def fct_daily_nav(
    daily_fund_nav: DataFrame, dim_fnd: DataFrame, dim_dt: DataFrame, run_ts=DEFAULT_RUN_TS, conformed: bool = False
) -> DataFrame:
    """One row per fund and NAV day with fund and date keys; no natural fund id is kept."""
    n = daily_fund_nav.alias("n")
    j, fund_key = _fund_lookup(n, dim_fnd, conformed, "n")
    j, date_key = _date_lookup(j, dim_dt, "n.nav_date", conformed)
    return j.select(
        surrogate_key(F.col("n.fund_id"), F.col("n.nav_date")).alias("daily_nav_key"),
        fund_key,
        date_key.alias("nav_date_key"),
        "n.nav_date",
        "n.nav",
        "n.nav_change_pct",
        "n.aum_millions",
        "n.nav_7day_ma",
        "n.nav_30day_ma",
        "n.benchmark_name",
        "n.benchmark_change_pct",
        "n.excess_return_pct",
        as_timestamp_ntz(run_ts).alias("built_at"),
    )


def fct_account_balances(
    account_daily: DataFrame,
    dim_inv: DataFrame,
    dim_dt: DataFrame,
    run_ts=DEFAULT_RUN_TS,
    conformed: bool = False,
) -> DataFrame:
    """One row per account and day with investor and date keys and running totals."""
    b = account_daily.alias("t")
    j, date_key = _date_lookup(b, dim_dt, "t.balance_date", conformed)
    j, investor_key = _investor_lookup(j, dim_inv, conformed)
    return j.select(
        surrogate_key(F.col("t.account_id"), F.col("t.balance_date")).alias("account_balance_key"),
        investor_key,
        date_key.alias("balance_date_key"),
        "t.account_id",
        "t.account_number",
        "t.account_type",
        "t.currency",
        "t.balance_date",
        "t.opening_balance",
        "t.closing_balance",
        "t.daily_balance_change",
        "t.daily_change_pct",
        "t.net_deposits",
        "t.net_withdrawals",
        "t.net_flow",
        "t.net_investment_gain",
        "t.cumulative_deposits",
        "t.cumulative_withdrawals",
        "t.cumulative_investment_gain",
        "t.total_return_pct",
        as_timestamp_ntz(run_ts).alias("built_at"),
    )
