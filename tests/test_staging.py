"""Hand-computed cases for the staging models and the shared helpers."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from fundlake.functions import title_case
from fundlake.operators import staging as S
from fundlake.sources.feeds import flatten_market, flatten_ratings

D = Decimal
TS = dt.datetime(2025, 1, 1, 0, 0)


def test_title_case(spark):
    df = spark.createDataFrame(
        [(" ana",), ("RUIZ-LEE",), ("o'neil",), ("MONEY_MARKET",), ("low-medium",), ("",), (None,), ("\tab\tcd",)],
        "s string",
    )
    got = [r[0] for r in df.select(title_case("s")).collect()]
    assert got == ["Ana", "Ruiz-Lee", "O'neil", "Money_Market", "Low-Medium", "", None, "\tAb\tCd"]


INV = (
    "investor_id bigint, first_name string, last_name string, email string, phone string, date_of_birth date, "
    "registration_date date, kyc_status string, risk_profile string, customer_segment string, address_line1 string, "
    "address_line2 string, city string, state string, postal_code string, country string, is_active boolean, "
    "created_at timestamp_ntz, updated_at timestamp_ntz, load_timestamp timestamp_ntz"
)


def _inv(i, first, last, email, dob=dt.date(2000, 12, 31), kyc="APPROVED", active=True):
    return (i, first, last, email, None, dob, dt.date(2020, 1, 1), kyc, "MODERATE", "HNI", " 1 Main ", None,
            "new york", " ny ", " 10001 ", "usa", active, TS, TS, TS)


def test_stg_investors_cleaning_and_filters(spark):
    rows = [
        _inv(1, " ana", "RUIZ-LEE", "Ana@X.org"),
        _inv(2, "b", "c", None),
        _inv(3, "b", "c", "rej@x.org", kyc="REJECTED"),
        _inv(9, "b", "c", "latest@x.org"),
        _inv(4, "b", "c", "a@example.com"),
        _inv(5, "b", "c", "TEST@x.org", dob=None),
        _inv(6, "b", "c", "x@test.org"),
        _inv(7, "b", "c", "in@active.org", active=False),
        _inv(8, "b", "c", "n@x.org", active=None),
    ]
    out = {r["investor_id"]: r for r in S.stg_investors(spark.createDataFrame(rows, INV), "2026-02-02").collect()}
    assert sorted(out) == [1, 3, 5]
    a = out[1]
    assert (a.first_name, a.last_name, a.full_name, a.email, a.age) == ("Ana", "Ruiz-Lee", "ana RUIZ-LEE", "ana@x.org", 26)
    assert (a.city, a.state, a.country, a.address_line1, a.postal_code) == ("New York", "NY", "USA", "1 Main", "10001")
    assert a.risk_profile == "Moderate" and a.customer_segment == "Hni"
    assert out[1].data_quality_flag == "Valid"
    assert out[3].data_quality_flag == "KYC Rejected"
    # 'TEST@x.org' passes the case-sensitive filter; a missing date of birth wins over other rules.
    assert out[5].data_quality_flag == "Missing DOB"


ACC = (
    "account_id bigint, account_number string, investor_id bigint, account_type string, account_status string, "
    "opening_date date, closing_date date, total_balance decimal(15,2), currency string, created_at timestamp_ntz, "
    "updated_at timestamp_ntz, load_timestamp timestamp_ntz"
)


def test_stg_accounts(spark):
    o = dt.date(2026, 1, 1)
    rows = [
        (1, "a1", 1, "ira", "ACTIVE", o, None, D("1.00"), "USD", TS, TS, TS),
        (2, "a2", 1, "IRA", "CLOSED", o, None, D("5.00"), "USD", TS, TS, TS),
        (3, "a3", 1, "JOINT", "ACTIVE", o, None, D("-1.00"), "USD", TS, TS, TS),
        (4, "a4", 1, "JOINT", "ACTIVE", o, dt.date(2026, 1, 11), D("0.00"), "USD", TS, TS, TS),
        (5, "a5", 1, "JOINT", "ACTIVE", o, None, D("0.00"), "usd", TS, TS, TS),
        (6, "a6", 1, "JOINT", None, o, None, None, "EUR", TS, TS, TS),
    ]
    out = {r.account_id: r for r in S.stg_accounts(spark.createDataFrame(rows, ACC), "2026-02-02").collect()}
    assert sorted(out) == [2, 3, 4, 6]
    assert out[2].data_quality_flag == "Closed with Balance" and out[2].account_age_days == 32
    assert out[3].data_quality_flag == "Negative Balance" and out[3].is_currently_active is True
    assert out[4].account_age_days == 10 and out[4].is_currently_active is False
    assert out[6].is_currently_active is False and out[6].data_quality_flag == "Valid"
    assert out[2].account_number == "A2"


TX = (
    "transaction_id bigint, transaction_number string, account_id bigint, fund_id bigint, transaction_type string, "
    "transaction_date date, settlement_date date, units decimal(15,4), price_per_unit decimal(15,4), "
    "amount decimal(15,2), fees decimal(15,2), tax_amount decimal(15,2), net_amount decimal(15,2), "
    "transaction_status string, channel string, notes string, created_at timestamp_ntz, updated_at timestamp_ntz, "
    "load_timestamp timestamp_ntz"
)


def _tx(i, ttype, amount, fees, net, status="COMPLETED", fund=1, tdate=dt.date(2025, 1, 2), sdate=dt.date(2025, 1, 3), tax=D("0")):
    return (i, f"t{i}", 1, fund, ttype, tdate, sdate, None, None, amount, fees, tax, net, status, "online", None, TS, TS, TS)


def test_stg_transactions(spark):
    rows = [
        _tx(1, "BUY", D("100"), None, D("90")),
        _tx(2, "SELL", D("100"), D("1"), D("99")),
        _tx(3, "DEPOSIT", D("100"), D("0"), D("100"), fund=None),
        _tx(4, "BUY", D("100"), D("0"), D("100"), status=None),
        _tx(5, "BUY", D("100"), D("0"), D("100"), status="CANCELLED"),
        _tx(6, "BUY", D("0"), D("0"), D("0")),
        _tx(7, "BUY", D("100"), D("2"), D("98"), sdate=dt.date(2025, 1, 1)),
        _tx(8, "BUY", D("100"), D("2"), D("90")),
    ]
    out = {r.transaction_id: r for r in S.stg_transactions(spark.createDataFrame(rows, TX)).collect()}
    assert sorted(out) == [1, 2, 6, 7, 8]
    assert out[1].fees == D("0.00") and out[1].fee_percentage is None and out[1].data_quality_flag == "Valid"
    assert out[2].data_quality_flag == "Invalid Sell Amount" and out[2].fee_percentage == 1.0
    assert out[6].data_quality_flag == "Invalid Buy Amount" and out[6].fee_percentage == 0.0
    assert out[7].data_quality_flag == "Settlement Before Transaction" and out[7].settlement_lag_days == -1
    assert out[8].data_quality_flag == "Amount Mismatch"
    assert out[1].channel == "ONLINE"


HOLD = (
    "holding_id bigint, account_id bigint, fund_id bigint, units_held decimal(15,4), "
    "average_cost_per_unit decimal(15,4), current_value decimal(15,2), last_transaction_date date, "
    "created_at timestamp_ntz, updated_at timestamp_ntz, load_timestamp timestamp_ntz"
)


def test_stg_fund_holdings(spark):
    rows = [
        (1, 1, 1, D("10"), D("8"), D("100"), None, TS, TS, TS),
        (2, 1, 1, D("10"), D("0"), D("100"), None, TS, TS, TS),
        (3, 1, 1, D("10"), None, D("100"), None, TS, TS, TS),
        (4, 1, 1, D("0"), D("8"), D("100"), None, TS, TS, TS),
        (5, 1, 1, D("10"), D("8"), None, None, TS, TS, TS),
    ]
    out = {r.holding_id: r for r in S.stg_fund_holdings(spark.createDataFrame(rows, HOLD)).collect()}
    assert sorted(out) == [1, 2, 3]
    assert (out[1].cost_basis, out[1].unrealized_gain_loss, out[1].unrealized_return_pct) == (D("80"), D("20"), 25.0)
    assert out[2].unrealized_return_pct == 0.0 and out[2].data_quality_flag == "Invalid Cost Basis"
    assert out[3].cost_basis is None and out[3].unrealized_return_pct == 0.0 and out[3].data_quality_flag == "Valid"


BAL = (
    "balance_id bigint, account_id bigint, balance_date date, opening_balance decimal(15,2), "
    "closing_balance decimal(15,2), net_deposits decimal(15,2), net_withdrawals decimal(15,2), "
    "net_investment_gain decimal(15,2), created_at timestamp_ntz, updated_at timestamp_ntz, load_timestamp timestamp_ntz"
)


def test_stg_account_balances(spark):
    d = dt.date(2026, 1, 5)
    z = D("0")
    rows = [
        (1, 1, d, D("100"), D("100.01"), z, z, z, TS, TS, TS),
        (2, 1, d, D("100"), D("100.02"), z, z, z, TS, TS, TS),
        (3, 1, d, D("-5"), D("-5"), z, z, z, TS, TS, TS),
        (4, 1, d, D("100"), D("151"), D("51"), z, z, TS, TS, TS),
        (5, 1, d, z, D("10"), D("10"), z, z, TS, TS, TS),
        (6, 1, d, D("100"), D("100"), None, z, z, TS, TS, TS),
        (7, 1, dt.date(2026, 2, 3), D("1"), D("1"), z, z, z, TS, TS, TS),
    ]
    out = {r.balance_id: r for r in S.stg_account_balances(spark.createDataFrame(rows, BAL), "2026-02-02").collect()}
    assert sorted(out) == [1, 2, 3, 4, 5, 6]
    assert out[1].data_quality_flag == "Valid"
    assert out[2].data_quality_flag == "Balance Arithmetic Error"
    assert out[3].data_quality_flag == "Negative Opening Balance"
    assert out[4].data_quality_flag == "Unusual Movement" and out[4].daily_change_pct == 51.0
    assert out[5].daily_change_pct == 0.0
    assert out[6].data_quality_flag == "Valid" and out[6].net_flow is None


FUNDS = (
    "fund_id bigint, fund_code string, fund_name string, fund_category string, fund_type string, manager_id bigint, "
    "inception_date date, expense_ratio decimal(5,4), minimum_investment decimal(15,2), aum_millions decimal(15,2), "
    "benchmark_index string, is_active boolean, created_at timestamp_ntz, updated_at timestamp_ntz, "
    "load_timestamp timestamp_ntz"
)


def test_stg_funds(spark):
    rows = [
        (1, " mf1 ", " Fund A ", "MONEY_MARKET", "etf", 1, dt.date(2020, 1, 1), D("0.0125"), D("1"), D("1"), " S&P 500 ", True, TS, TS, TS),
        (2, "mf2", "B", "EQUITY", "ETF", 1, dt.date(2026, 3, 1), D("0.0600"), D("1"), D("1"), None, True, TS, TS, TS),
        (3, "mf3", "C", "EQUITY", "ETF", 1, dt.date(2026, 3, 1), D("0.0100"), D("-1"), D("1"), None, True, TS, TS, TS),
        (4, "mf4", "D", "EQUITY", "ETF", 1, dt.date(2026, 3, 1), D("0.0100"), D("1"), D("1"), None, True, TS, TS, TS),
        (5, "mf5", "E", "EQUITY", "ETF", 1, dt.date(2020, 3, 1), D("0.0100"), D("1"), D("1"), None, False, TS, TS, TS),
    ]
    out = {r.fund_id: r for r in S.stg_funds(spark.createDataFrame(rows, FUNDS), "2026-02-02").collect()}
    assert sorted(out) == [1, 2, 3, 4]
    f = out[1]
    assert (f.fund_code, f.fund_name, f.fund_category, f.fund_type, f.benchmark_index) == ("MF1", "Fund A", "Money_Market", "ETF", "S&P 500")
    assert f.expense_ratio_bps == 1.25 and f.fund_age_years == 6
    assert out[2].data_quality_flag == "Invalid Expense Ratio"
    assert out[3].data_quality_flag == "Invalid Min Investment"
    assert out[4].data_quality_flag == "Future Inception Date"


MGR = (
    "manager_id bigint, manager_code string, first_name string, last_name string, email string, years_experience int, "
    "education string, specialization string, is_active boolean, hire_date date, created_at timestamp_ntz, "
    "updated_at timestamp_ntz, load_timestamp timestamp_ntz"
)


def test_stg_fund_managers_experience_levels(spark):
    years = [4, 5, 15, 16, 25, 26, None, -1, 51]
    rows = [(i, f"m{i}", "a", "b", "x@y.z", y, None, "fixed income", True, dt.date(2020, 1, 1), TS, TS, TS) for i, y in enumerate(years)]
    out = {r.manager_id: r for r in S.stg_fund_managers(spark.createDataFrame(rows, MGR), "2026-02-02").collect()}
    levels = [out[i].experience_level for i in range(len(years))]
    assert levels == ["Junior", "Mid-Level", "Mid-Level", "Senior", "Senior", "Expert", "Expert", "Junior", "Expert"]
    assert out[7].data_quality_flag == "Invalid Experience" and out[8].data_quality_flag == "Invalid Experience"
    assert out[0].specialization == "Fixed Income" and out[0].tenure_years == 6


NAV = (
    "date date, fund_code string, fund_name string, nav decimal(18,4), change_percent decimal(6,2), "
    "total_assets decimal(20,2), source_file_name string, source_file_row_number bigint, file_content_key string, "
    "file_last_modified_timestamp timestamp, load_timestamp timestamp_ntz, load_source string"
)


def test_stg_nav_data(spark):
    t1, t2 = dt.datetime(2026, 1, 2), dt.datetime(2026, 1, 9)
    d = dt.date(2026, 1, 1)
    rows = [
        (d, "mf1", "A", D("10"), D("10.00"), D("1"), "f1", 1, None, t1, None, "PIPE"),
        (d, " MF1 ", "A", D("11"), D("10.01"), D("1"), "f1", 1, None, t2, None, "PIPE"),
        (d, "mf2", "B", D("0"), D("1"), D("1"), "f1", 2, None, t1, None, "PIPE"),
        (dt.date(2026, 2, 3), "mf3", "C", D("1"), D("1"), D("1"), "f1", 3, None, t1, None, "PIPE"),
        (d, "mf4", "D", D("1"), D("1"), D("0"), "f1", 4, None, t1, None, "PIPE"),
        (d, "mf5", "E", D("1"), D("10.00"), D("5"), "f1", 5, None, t1, None, "PIPE"),
    ]
    out = {r.fund_code: r for r in S.stg_nav_data(spark.createDataFrame(rows, NAV), "2026-02-02").collect()}
    assert sorted(out) == ["MF1", "MF4", "MF5"]
    assert out["MF1"].nav == D("11") and out["MF1"].data_quality_flag == "Unusual Movement"
    assert out["MF4"].data_quality_flag == "Invalid Assets"
    assert out["MF5"].data_quality_flag == "Valid" and out["MF5"].total_assets_millions == 5e-6


META = (
    "fund_code string, fund_name string, fund_category string, inception_date date, manager_name string, "
    "investment_objective string, minimum_investment decimal(12,2), dividend_frequency string, risk_rating string, "
    "tax_treatment string, source_file_name string, source_file_row_number bigint, file_content_key string, "
    "file_last_modified_timestamp timestamp, load_timestamp timestamp_ntz, load_source string"
)


def test_stg_fund_metadata_risk_scores(spark):
    t = dt.datetime(2026, 1, 1)
    ratings = ["High", "high", "Moderate", None, "Low-Medium", " Low"]
    rows = [(f"mf{i}", "n", "EQUITY", None, " m ", "grow", D("1"), "None", r, "Taxable", "f", i, None, t, None, "PIPE") for i, r in enumerate(ratings)]
    rows.append(("mf6", "n", "money_market", None, "m", None, D("1"), None, "Low", "t", "f", 9, None, t, None, "PIPE"))
    out = {r.fund_code: r for r in S.stg_fund_metadata(spark.createDataFrame(rows, META)).collect()}
    assert [out[f"MF{i}"].risk_score for i in range(6)] == [5, None, None, None, 2, None]
    flags = [out[f"MF{i}"].data_quality_flag for i in range(6)]
    assert flags == ["Valid", "Invalid Risk Rating", "Invalid Risk Rating", "Valid", "Valid", "Invalid Risk Rating"]
    assert out["MF6"].data_quality_flag == "Missing Objective" and out["MF6"].fund_category == "Money_Market"
    assert out["MF0"].dividend_frequency == "None" and out["MF1"].risk_rating == "High"


def test_flatten_empty_documents_give_no_rows(spark):
    m = spark.createDataFrame(
        [(dt.date(2026, 1, 1), [], "a", dt.datetime(2026, 1, 1)), (dt.date(2026, 1, 2), None, "b", dt.datetime(2026, 1, 2))],
        "date date, indices array<struct<index_name:string,ticker:string,value:decimal(18,4),change_percent:decimal(6,2),note:string,error:string>>, file_name string, file_modified_at timestamp",
    )
    assert flatten_market(m).count() == 0
    r = spark.createDataFrame(
        [(dt.date(2026, 1, 1), "v", [], "a", dt.datetime(2026, 1, 1))],
        "report_date date, vendor string, ratings array<struct<fund_code:string,fund_name:string,overall_rating:int,risk_score:decimal(5,2),return_score:decimal(5,2),expense_score:decimal(5,2),category_rank:int,analyst_outlook:string>>, file_name string, file_modified_at timestamp",
    )
    assert flatten_ratings(r).count() == 0


def test_market_closed_day_is_valid_and_ratings_composite(spark):
    m = spark.createDataFrame(
        [(dt.date(2026, 1, 3), [("SP500", "^GSPC", None, None, "Market closed", None)], "a", dt.datetime(2026, 1, 4))],
        "date date, indices array<struct<index_name:string,ticker:string,value:decimal(18,4),change_percent:decimal(6,2),note:string,error:string>>, file_name string, file_modified_at timestamp",
    )
    row = S.stg_market_data(flatten_market(m), "2026-02-02").collect()[0]
    assert row.index_value is None and row.data_quality_flag == "Valid"
    r = spark.createDataFrame(
        [(dt.date(2026, 1, 1), " v ", [("mf1", "A", 4, D("7"), D("8"), D("6"), 1, "positive "), ("mf2", "B", 6, D("1"), D("1"), D("1"), 1, None), ("mf3", "C", 3, D("101"), D("1"), D("1"), 1, "Bullish")], "a", dt.datetime(2026, 1, 1))],
        "report_date date, vendor string, ratings array<struct<fund_code:string,fund_name:string,overall_rating:int,risk_score:decimal(5,2),return_score:decimal(5,2),expense_score:decimal(5,2),category_rank:int,analyst_outlook:string>>, file_name string, file_modified_at timestamp",
    )
    out = {x.fund_code: x for x in S.stg_ratings_data(flatten_ratings(r)).collect()}
    assert sorted(out) == ["MF1", "MF3"]
    assert abs(out["MF1"].composite_score - 59.3) < 1e-9 and out["MF1"].data_quality_flag == "Invalid Outlook"
    assert out["MF1"].analyst_outlook == "Positive" and out["MF1"].vendor == "V"
    assert out["MF3"].data_quality_flag == "Invalid Risk Score"
