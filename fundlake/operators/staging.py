"""Staging models: one cleaned row per current source row.

Each model filters first and then computes all columns in a single ``select``,
so that filters, flags and derived columns see the raw value of a column and
never its cleaned namesake. ``data_quality_flag`` is the first matching rule;
flagged rows are kept.

Extract-log inputs must already be collapsed to their current rows
(``operators.versions.current_rows``); feed inputs are deduplicated here by
their own grain, latest file first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake import DEFAULT_AS_OF
from fundlake.functions import (
    as_date,
    first_match,
    lower_trim,
    pct_or_zero,
    title_case,
    upper_trim,
    year_diff,
)
from fundlake.operators.versions import latest_per_key

# Accepted raw values, case-sensitive, as the source database defines them.
ACCOUNT_TYPES = ["JOINT", "IRA", "CORPORATE", "REGULAR", "ROTH_IRA"]
CURRENCIES = ["USD", "EUR", "GBP", "INR"]
# Risk ratings of the metadata feed and their 1-to-5 scores, exact text.
RISK_SCORES = {"Low": 1, "Low-Medium": 2, "Medium": 3, "Medium-High": 4, "High": 5}
ANALYST_OUTLOOKS = ["Positive", "Neutral", "Negative", "Under Review"]

LINEAGE = (
    "source_file_name",
    "source_file_row_number",
    "file_content_key",
    "file_last_modified_timestamp",
    "load_timestamp",
    "load_source",
)


def stg_investors(investors: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Active, real investors with standardized text, age and a quality flag."""
    d = as_date(as_of)
    c = F.col
    kept = investors.where(
        c("investor_id").isNotNull()
        & c("first_name").isNotNull()
        & c("last_name").isNotNull()
        & c("email").isNotNull()
        & (c("is_active") == F.lit(True))
        & ~c("email").like("%test%")
        & ~c("email").like("%@example.com")
    )
    return kept.select(
        "investor_id",
        title_case("first_name").alias("first_name"),
        title_case("last_name").alias("last_name"),
        F.concat(F.trim(c("first_name")), F.lit(" "), F.trim(c("last_name"))).alias("full_name"),
        lower_trim("email").alias("email"),
        "phone",
        "date_of_birth",
        year_diff(c("date_of_birth"), d).alias("age"),
        "registration_date",
        upper_trim("kyc_status").alias("kyc_status"),
        title_case("risk_profile").alias("risk_profile"),
        title_case("customer_segment").alias("customer_segment"),
        F.trim(c("address_line1")).alias("address_line1"),
        F.trim(c("address_line2")).alias("address_line2"),
        title_case("city").alias("city"),
        upper_trim("state").alias("state"),
        F.trim(c("postal_code")).alias("postal_code"),
        upper_trim("country").alias("country"),
        "is_active",
        "created_at",
        "updated_at",
        "load_timestamp",
        first_match(
            [
                (c("email").isNull(), "Missing Email"),
                (c("date_of_birth").isNull(), "Missing DOB"),
                (c("kyc_status") == "REJECTED", "KYC Rejected"),
            ]
        ).alias("data_quality_flag"),
    )


def stg_accounts(accounts: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Accounts of known type and currency with age, an active flag and a quality flag."""
    d = as_date(as_of)
    c = F.col
    kept = accounts.where(
        c("account_id").isNotNull()
        & c("account_number").isNotNull()
        & c("investor_id").isNotNull()
        & c("account_type").isin(ACCOUNT_TYPES)
        & c("currency").isin(CURRENCIES)
    )
    return kept.select(
        "account_id",
        upper_trim("account_number").alias("account_number"),
        "investor_id",
        upper_trim("account_type").alias("account_type"),
        upper_trim("account_status").alias("account_status"),
        upper_trim("currency").alias("currency"),
        "opening_date",
        "closing_date",
        F.datediff(F.coalesce(c("closing_date"), d), c("opening_date")).cast("int").alias("account_age_days"),
        "total_balance",
        "created_at",
        "updated_at",
        "load_timestamp",
        F.coalesce((c("account_status") == "ACTIVE") & c("closing_date").isNull(), F.lit(False)).alias(
            "is_currently_active"
        ),
        first_match(
            [
                (c("total_balance") < 0, "Negative Balance"),
                ((c("account_status") == "CLOSED") & (c("total_balance") > 0), "Closed with Balance"),
            ]
        ).alias("data_quality_flag"),
    )


def stg_transactions(transactions: DataFrame) -> DataFrame:
    """Fund transactions with defaulted fees, fee percent, settlement lag and amount flags.

    Deposits and withdrawals carry no fund and are dropped, as are rows without
    a status or with status CANCELLED.
    """
    c = F.col
    kept = transactions.where(
        c("transaction_id").isNotNull()
        & c("transaction_number").isNotNull()
        & c("account_id").isNotNull()
        & c("fund_id").isNotNull()
        & c("transaction_date").isNotNull()
        & c("amount").isNotNull()
        & c("transaction_status").isNotNull()
        & (c("transaction_status") != "CANCELLED")
    )
    zero = F.lit(0).cast("decimal(15,2)")
    return kept.select(
        "transaction_id",
        upper_trim("transaction_number").alias("transaction_number"),
        "account_id",
        "fund_id",
        upper_trim("transaction_type").alias("transaction_type"),
        "transaction_date",
        "settlement_date",
        upper_trim("transaction_status").alias("transaction_status"),
        upper_trim("channel").alias("channel"),
        "units",
        "price_per_unit",
        "amount",
        F.coalesce(c("fees"), zero).alias("fees"),
        F.coalesce(c("tax_amount"), zero).alias("tax_amount"),
        "net_amount",
        F.when(c("amount") == 0, F.lit(0.0))
        .otherwise(c("fees").cast("double") / c("amount").cast("double") * F.lit(100.0))
        .alias("fee_percentage"),
        F.datediff(c("settlement_date"), c("transaction_date")).cast("int").alias("settlement_lag_days"),
        "notes",
        "created_at",
        "updated_at",
        "load_timestamp",
        first_match(
            [
                ((c("transaction_type") == "BUY") & (c("amount") <= 0), "Invalid Buy Amount"),
                ((c("transaction_type") == "SELL") & (c("amount") >= 0), "Invalid Sell Amount"),
                (c("settlement_date") < c("transaction_date"), "Settlement Before Transaction"),
                (c("net_amount") != c("amount") - c("fees") - c("tax_amount"), "Amount Mismatch"),
            ]
        ).alias("data_quality_flag"),
    )


def stg_fund_holdings(holdings: DataFrame) -> DataFrame:
    """Positive positions with cost basis, unrealized gain and return."""
    c = F.col
    kept = holdings.where(
        c("holding_id").isNotNull()
        & c("account_id").isNotNull()
        & c("fund_id").isNotNull()
        & (c("units_held") > 0)
        & (c("current_value") > 0)
    )
    basis = c("units_held") * c("average_cost_per_unit")
    gain = c("current_value") - basis
    return kept.select(
        "holding_id",
        "account_id",
        "fund_id",
        "units_held",
        "average_cost_per_unit",
        "current_value",
        "last_transaction_date",
        basis.alias("cost_basis"),
        gain.alias("unrealized_gain_loss"),
        pct_or_zero(gain, basis).alias("unrealized_return_pct"),
        "created_at",
        "updated_at",
        "load_timestamp",
        first_match(
            [
                (c("units_held") <= 0, "Invalid Units"),
                (c("current_value") <= 0, "Invalid Value"),
                (c("average_cost_per_unit") <= 0, "Invalid Cost Basis"),
            ]
        ).alias("data_quality_flag"),
    )


def stg_account_balances(balances: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily balances up to ``as_of`` with change, percent change, net flow and flags."""
    d = as_date(as_of)
    c = F.col
    kept = balances.where(
        c("balance_id").isNotNull()
        & c("account_id").isNotNull()
        & c("balance_date").isNotNull()
        & (c("balance_date") <= d)
    )
    change = c("closing_balance") - c("opening_balance")
    pct = pct_or_zero(change, c("opening_balance"))
    expected = c("opening_balance") + c("net_deposits") - c("net_withdrawals") + c("net_investment_gain")
    return kept.select(
        "balance_id",
        "account_id",
        "balance_date",
        "opening_balance",
        "closing_balance",
        "net_deposits",
        "net_withdrawals",
        "net_investment_gain",
        change.alias("daily_balance_change"),
        pct.alias("daily_change_pct"),
        (c("net_deposits") - c("net_withdrawals")).alias("net_flow"),
        "created_at",
        "updated_at",
        "load_timestamp",
        first_match(
            [
                (F.abs(c("closing_balance") - expected) > F.lit(0.01), "Balance Arithmetic Error"),
                (c("opening_balance") < 0, "Negative Opening Balance"),
                (c("closing_balance") < 0, "Negative Closing Balance"),
                (F.abs(pct) > 50, "Unusual Movement"),
            ]
        ).alias("data_quality_flag"),
    )


def stg_funds(funds: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Active funds with standardized codes, age, expense ratio in percent and flags.

    ``expense_ratio_bps`` is the ratio times 100, so a percent despite its name.
    """
    d = as_date(as_of)
    c = F.col
    kept = funds.where(
        c("fund_id").isNotNull()
        & c("fund_code").isNotNull()
        & c("fund_name").isNotNull()
        & (c("is_active") == F.lit(True))
    )
    return kept.select(
        "fund_id",
        upper_trim("fund_code").alias("fund_code"),
        F.trim(c("fund_name")).alias("fund_name"),
        title_case("fund_category").alias("fund_category"),
        upper_trim("fund_type").alias("fund_type"),
        "manager_id",
        "inception_date",
        year_diff(c("inception_date"), d).alias("fund_age_years"),
        "expense_ratio",
        (c("expense_ratio") * 100).cast("double").alias("expense_ratio_bps"),
        "minimum_investment",
        "aum_millions",
        F.trim(c("benchmark_index")).alias("benchmark_index"),
        "is_active",
        "created_at",
        "updated_at",
        "load_timestamp",
        first_match(
            [
                ((c("expense_ratio") < 0) | (c("expense_ratio") > F.lit(0.05)), "Invalid Expense Ratio"),
                (c("minimum_investment") < 0, "Invalid Min Investment"),
                (c("aum_millions") < 0, "Invalid AUM"),
                (c("inception_date") > d, "Future Inception Date"),
            ]
        ).alias("data_quality_flag"),
    )


def experience_level(years):
    return (
        F.when(years < 5, "Junior")
        .when(years <= 15, "Mid-Level")
        .when(years <= 25, "Senior")
        .otherwise("Expert")
    )


def stg_fund_managers(managers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Active managers with standardized text, tenure, experience level and flags."""
    d = as_date(as_of)
    c = F.col
    kept = managers.where(
        c("manager_id").isNotNull()
        & c("manager_code").isNotNull()
        & c("first_name").isNotNull()
        & c("last_name").isNotNull()
        & (c("is_active") == F.lit(True))
    )
    return kept.select(
        "manager_id",
        upper_trim("manager_code").alias("manager_code"),
        title_case("first_name").alias("first_name"),
        title_case("last_name").alias("last_name"),
        F.concat(F.trim(c("first_name")), F.lit(" "), F.trim(c("last_name"))).alias("full_name"),
        lower_trim("email").alias("email"),
        "years_experience",
        F.trim(c("education")).alias("education"),
        title_case("specialization").alias("specialization"),
        "hire_date",
        year_diff(c("hire_date"), d).alias("tenure_years"),
        "is_active",
        "created_at",
        "updated_at",
        "load_timestamp",
        experience_level(c("years_experience")).alias("experience_level"),
        first_match(
            [
                ((c("years_experience") < 0) | (c("years_experience") > 50), "Invalid Experience"),
                (c("hire_date") > d, "Future Hire Date"),
                (c("email").isNull(), "Missing Email"),
            ]
        ).alias("data_quality_flag"),
    )


def _latest_file_row(df: DataFrame, grain: list) -> DataFrame:
    return latest_per_key(
        df,
        grain,
        [F.col("file_last_modified_timestamp").desc_nulls_last(), F.col("source_file_row_number").desc_nulls_last()],
    )


def stg_nav_data(nav: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One NAV per fund code and day from the latest file, up to ``as_of``.

    ``nav`` is the landed NAV feed with lineage columns. Unknown fund codes are kept.
    """
    d = as_date(as_of)
    c = F.col
    latest = _latest_file_row(nav, [c("date"), upper_trim("fund_code")])
    kept = latest.where(
        c("date").isNotNull() & c("fund_code").isNotNull() & (c("nav") > 0) & (c("date") <= d)
    )
    return kept.select(
        c("date").alias("nav_date"),
        upper_trim("fund_code").alias("fund_code"),
        F.trim(c("fund_name")).alias("fund_name"),
        "nav",
        "change_percent",
        "total_assets",
        (c("nav").cast("double") * c("change_percent").cast("double") / 100.0).alias("nav_absolute_change"),
        (c("total_assets").cast("double") / 1_000_000.0).alias("total_assets_millions"),
        *LINEAGE,
        first_match(
            [
                (c("nav") <= 0, "Invalid NAV"),
                (F.abs(c("change_percent")) > 10, "Unusual Movement"),
                (c("total_assets") <= 0, "Invalid Assets"),
                (c("date") > d, "Future Date"),
            ]
        ).alias("data_quality_flag"),
    )


def stg_fund_metadata(metadata: DataFrame) -> DataFrame:
    """One attribute row per fund code from the latest upload, with a 1-to-5 risk score."""
    c = F.col
    latest = _latest_file_row(metadata, [upper_trim("fund_code")])
    kept = latest.where(c("fund_code").isNotNull() & c("fund_name").isNotNull())
    score = None
    for label, value in RISK_SCORES.items():
        cond = c("risk_rating") == label
        score = F.when(cond, F.lit(value)) if score is None else score.when(cond, F.lit(value))
    return kept.select(
        upper_trim("fund_code").alias("fund_code"),
        F.trim(c("fund_name")).alias("fund_name"),
        title_case("fund_category").alias("fund_category"),
        "inception_date",
        F.trim(c("manager_name")).alias("manager_name"),
        F.trim(c("investment_objective")).alias("investment_objective"),
        "minimum_investment",
        F.trim(c("dividend_frequency")).alias("dividend_frequency"),
        title_case("risk_rating").alias("risk_rating"),
        F.trim(c("tax_treatment")).alias("tax_treatment"),
        *LINEAGE,
        score.cast("int").alias("risk_score"),
        first_match(
            [
                (c("fund_code").isNull(), "Missing Fund Code"),
                (c("investment_objective").isNull(), "Missing Objective"),
                (c("risk_rating").isNotNull() & ~c("risk_rating").isin(list(RISK_SCORES)), "Invalid Risk Rating"),
            ]
        ).alias("data_quality_flag"),
    )


def stg_market_data(flat_market: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One value per index and day from the latest document, up to ``as_of``.

    ``flat_market`` is the flattened market feed (``sources.feeds.flatten_market``).
    Closed days keep their null values.
    """
    d = as_date(as_of)
    c = F.col
    order = [c("file_last_modified_timestamp").desc_nulls_last()]
    if "element_position" in flat_market.columns:
        order.append(c("element_position").asc())
    latest = latest_per_key(flat_market, [c("date"), upper_trim("index_name")], order)
    kept = latest.where(c("date").isNotNull() & c("index_name").isNotNull() & (c("date") <= d))
    return kept.select(
        c("date").alias("market_date"),
        upper_trim("index_name").alias("index_name"),
        upper_trim("ticker").alias("ticker"),
        c("value").alias("index_value"),
        "change_percent",
        (c("value").cast("double") * c("change_percent").cast("double") / 100.0).alias("index_absolute_change"),
        F.trim(c("note")).alias("note"),
        "source_file_name",
        F.lit(1).cast("bigint").alias("source_file_row_number"),
        F.lit(None).cast("string").alias("file_content_key"),
        "file_last_modified_timestamp",
        c("load_timestamp").cast("timestamp_ntz").alias("load_timestamp"),
        F.lit("PIPE").alias("load_source"),
        first_match(
            [
                (c("value") <= 0, "Invalid Index Value"),
                (F.abs(c("change_percent")) > 15, "Unusual Market Movement"),
                (c("date") > d, "Future Date"),
            ]
        ).alias("data_quality_flag"),
    )


def latest_rating_documents(flat_ratings: DataFrame) -> DataFrame:
    """Rows of the latest document per report date and vendor (a fund listed twice stays twice)."""
    c = F.col
    w = Window.partitionBy(c("report_date"), upper_trim("vendor"))
    return (
        flat_ratings.withColumn("_latest", F.max("file_last_modified_timestamp").over(w))
        .where(c("file_last_modified_timestamp") == c("_latest"))
        .drop("_latest")
    )


def composite_score(ret, risk, expense):
    """0.4 x return + 0.3 x (100 - risk) + 0.3 x (100 - expense), exact, then as a double."""
    return (
        F.lit(0.4).cast("decimal(2,1)") * ret
        + F.lit(0.3).cast("decimal(2,1)") * (F.lit(100) - risk)
        + F.lit(0.3).cast("decimal(2,1)") * (F.lit(100) - expense)
    ).cast("double")


def stg_ratings_data(flat_ratings: DataFrame) -> DataFrame:
    """1-to-5 star vendor ratings of each report's latest document, with composite score.

    ``flat_ratings`` is the flattened ratings feed (``sources.feeds.flatten_ratings``).
    """
    c = F.col
    kept = latest_rating_documents(flat_ratings).where(
        c("report_date").isNotNull()
        & c("vendor").isNotNull()
        & c("fund_code").isNotNull()
        & c("overall_rating").between(1, 5)
    )

    def out_of_range(x):
        return (c(x) < 0) | (c(x) > 100)

    return kept.select(
        "report_date",
        upper_trim("vendor").alias("vendor"),
        upper_trim("fund_code").alias("fund_code"),
        F.trim(c("fund_name")).alias("fund_name"),
        "overall_rating",
        "risk_score",
        "return_score",
        "expense_score",
        "category_rank",
        title_case("analyst_outlook").alias("analyst_outlook"),
        composite_score(c("return_score"), c("risk_score"), c("expense_score")).alias("composite_score"),
        "source_file_name",
        F.lit(1).cast("bigint").alias("source_file_row_number"),
        F.lit(None).cast("string").alias("file_content_key"),
        "file_last_modified_timestamp",
        c("load_timestamp").cast("timestamp_ntz").alias("load_timestamp"),
        F.lit("PIPE").alias("load_source"),
        first_match(
            [
                (~c("overall_rating").between(1, 5), "Invalid Overall Rating"),
                (out_of_range("risk_score"), "Invalid Risk Score"),
                (out_of_range("return_score"), "Invalid Return Score"),
                (out_of_range("expense_score"), "Invalid Expense Score"),
                (
                    c("analyst_outlook").isNotNull() & ~c("analyst_outlook").isin(ANALYST_OUTLOOKS),
                    "Invalid Outlook",
                ),
            ]
        ).alias("data_quality_flag"),
    )
