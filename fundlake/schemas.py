"""Fixed schemas of the eleven inputs. No load infers a schema."""

from __future__ import annotations

from pyspark.sql.types import StructType

EXTRACT_SCHEMAS = {
    "investors": (
        "investor_id BIGINT, first_name STRING, last_name STRING, email STRING, phone STRING, date_of_birth DATE, "
        "registration_date DATE, kyc_status STRING, risk_profile STRING, customer_segment STRING, "
        "address_line1 STRING, address_line2 STRING, city STRING, state STRING, postal_code STRING, country STRING, "
        "is_active BOOLEAN, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
    ),
    "fund_managers": (
        "manager_id BIGINT, manager_code STRING, first_name STRING, last_name STRING, email STRING, "
        "years_experience INT, education STRING, specialization STRING, is_active BOOLEAN, hire_date DATE, "
        "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
    ),
    "funds": (
        "fund_id BIGINT, fund_code STRING, fund_name STRING, fund_category STRING, fund_type STRING, manager_id BIGINT, "
        "inception_date DATE, expense_ratio DECIMAL(5,4), minimum_investment DECIMAL(15,2), "
        "aum_millions DECIMAL(15,2), benchmark_index STRING, is_active BOOLEAN, created_at TIMESTAMP_NTZ, "
        "updated_at TIMESTAMP_NTZ"
    ),
    "accounts": (
        "account_id BIGINT, account_number STRING, investor_id BIGINT, account_type STRING, account_status STRING, "
        "opening_date DATE, closing_date DATE, total_balance DECIMAL(15,2), currency STRING, created_at TIMESTAMP_NTZ, "
        "updated_at TIMESTAMP_NTZ"
    ),
    "fund_holdings": (
        "holding_id BIGINT, account_id BIGINT, fund_id BIGINT, units_held DECIMAL(15,4), "
        "average_cost_per_unit DECIMAL(15,4), current_value DECIMAL(15,2), last_transaction_date DATE, "
        "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
    ),
    "fund_transactions": (
        "transaction_id BIGINT, transaction_number STRING, account_id BIGINT, fund_id BIGINT, transaction_type STRING, "
        "transaction_date DATE, settlement_date DATE, units DECIMAL(15,4), price_per_unit DECIMAL(15,4), "
        "amount DECIMAL(15,2), fees DECIMAL(15,2), tax_amount DECIMAL(15,2), net_amount DECIMAL(15,2), "
        "transaction_status STRING, channel STRING, notes STRING, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
    ),
    "account_balances": (
        "balance_id BIGINT, account_id BIGINT, balance_date DATE, opening_balance DECIMAL(15,2), "
        "closing_balance DECIMAL(15,2), net_deposits DECIMAL(15,2), net_withdrawals DECIMAL(15,2), "
        "net_investment_gain DECIMAL(15,2), created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
    ),
}

NAV_CSV_SCHEMA = (
    "date DATE, fund_code STRING, fund_name STRING, nav DECIMAL(18,4), change_percent DECIMAL(6,2), "
    "total_assets DECIMAL(20,2)"
)
METADATA_CSV_SCHEMA = (
    "fund_code STRING, fund_name STRING, fund_category STRING, inception_date DATE, manager_name STRING, "
    "investment_objective STRING, minimum_investment DECIMAL(12,2), dividend_frequency STRING, risk_rating STRING, "
    "tax_treatment STRING"
)
MARKET_DOCUMENT_SCHEMA = (
    "date DATE, indices ARRAY<STRUCT<index_name: STRING, ticker: STRING, value: DECIMAL(18,4), "
    "change_percent: DECIMAL(6,2), note: STRING, error: STRING>>"
)
RATINGS_DOCUMENT_SCHEMA = (
    "report_date DATE, vendor STRING, ratings ARRAY<STRUCT<fund_code: STRING, fund_name: STRING, "
    "overall_rating: INT, risk_score: DECIMAL(5,2), return_score: DECIMAL(5,2), expense_score: DECIMAL(5,2), "
    "category_rank: INT, analyst_outlook: STRING>>"
)


def struct(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


# The landed tables as stored: extract logs carry their extract date, feed tables the file they came in.
FEED_RECORD_COLUMNS = "file_name STRING, file_row BIGINT, file_modified_at TIMESTAMP"
LANDED_SCHEMAS = {
    **{t: f"{ddl}, extract_date DATE" for t, ddl in EXTRACT_SCHEMAS.items()},
    "nav_data": f"{NAV_CSV_SCHEMA}, {FEED_RECORD_COLUMNS}",
    "fund_metadata": f"{METADATA_CSV_SCHEMA}, {FEED_RECORD_COLUMNS}",
    "market_feed": f"{MARKET_DOCUMENT_SCHEMA}, file_name STRING, file_modified_at TIMESTAMP",
    "ratings_feed": f"{RATINGS_DOCUMENT_SCHEMA}, file_name STRING, file_modified_at TIMESTAMP",
}
