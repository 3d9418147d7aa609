"""Analytics, version history and quality operators on small built rows.

Where a result has no reference SQL it is checked against a brute-force
computation in plain Python, a law, or planted faults.
"""

import datetime as dt
import itertools
from decimal import Decimal

from pyspark.sql import functions as F

from fundlake.operators import analytics as A
from fundlake.operators import quality as Q
from fundlake.operators.versions import current_rows
from fundlake.plans import jobs
from fundlake.sources.tables import read_table

D = Decimal


def test_fund_suitability_equals_brute_force(spark):
    balances = [D("-5"), D("0"), D("0.50"), D("1"), D("1.01"), D("999.99"), D("1000"), D("1000.01"), D("123456789.12"), None]
    minimums = [D("-10"), D("0"), D("1"), D("1000"), D("1000.00"), D("5000"), D("1e8"), None]
    accounts = spark.createDataFrame(
        [(i, b, i % 4 != 3) for i, b in enumerate(balances)], "account_id bigint, total_balance decimal(15,2), is_currently_active boolean"
    )
    meta = spark.createDataFrame([(f"F{j}", m) for j, m in enumerate(minimums)], "fund_code string, minimum_investment decimal(12,2)")
    got = {(r.account_id, r.fund_code) for r in A.fund_suitability(accounts, meta).collect()}
    want = {
        (i, f"F{j}")
        for (i, b), (j, m) in itertools.product(enumerate(balances), enumerate(minimums))
        if i % 4 != 3 and b is not None and m is not None and b >= m
    }
    assert got == want


def test_trailing_return_equals_brute_force(spark):
    days = [dt.date(2026, 1, 1) + dt.timedelta(days=k) for k in (0, 3, 29, 30, 31, 45, 61, 90)]
    navs = [D(str(10 + k)) for k in range(len(days))]
    rows = [("MF1", d, n) for d, n in zip(days, navs)] + [("MF2", days[0], D("5"))]
    df = spark.createDataFrame(rows, "fund_code string, nav_date date, nav decimal(18,4)")
    got = {(r.fund_code, r.nav_date): (r.base_date, r.return_pct) for r in A.trailing_return(df, 30).collect()}
    for code, d, n in rows:
        base = [(bd, bn) for c, bd, bn in rows if c == code and bd <= d - dt.timedelta(days=30)]
        if not base:
            assert got[(code, d)] == (None, None)
        else:
            bd, bn = max(base)
            assert got[(code, d)][0] == bd
            assert abs(got[(code, d)][1] - (float(n) / float(bn) - 1) * 100) < 1e-9


def test_beta_and_correlation_against_formula(spark):
    xs = [1.0, -2.0, 0.5, 3.0, 0.0]
    ys = [2.0, -3.5, 1.5, 5.0, 0.5]
    nav = spark.createDataFrame(
        [("MF1", dt.date(2026, 1, i + 1), D(str(y))) for i, y in enumerate(ys)] + [("MF2", dt.date(2026, 1, 1), D("1"))],
        "fund_code string, nav_date date, change_percent decimal(6,2)",
    )
    mk = spark.createDataFrame([(dt.date(2026, 1, i + 1), "SP500", D(str(x))) for i, x in enumerate(xs)], "market_date date, index_name string, change_percent decimal(6,2)")
    out = {r.fund_code: r for r in A.fund_beta_correlation(nav, mk).collect()}
    n = len(xs)
    mx, my = sum(xs) / n, sum(ys) / n
    cov = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / (n - 1)
    vx = sum((x - mx) ** 2 for x in xs) / (n - 1)
    vy = sum((y - my) ** 2 for y in ys) / (n - 1)
    assert abs(out["MF1"].beta - cov / vx) < 1e-9
    assert abs(out["MF1"].correlation - cov / (vx * vy) ** 0.5) < 1e-9
    assert out["MF2"].n_pairs == 1 and out["MF2"].beta is None and out["MF2"].correlation is None


def test_star_ratings_percentiles(spark):
    scores = [10.0, 20.0, 20.0, 30.0, 40.0, 50.0, 60.0, 70.0, 80.0, 90.0, 100.0]
    r = spark.createDataFrame(
        [(dt.date(2026, 1, 1), "V", f"F{i}", s) for i, s in enumerate(scores)] + [(dt.date(2026, 1, 1), "V", "SOLO", 5.0)],
        "report_date date, vendor string, fund_code string, composite_score double",
    )
    m = spark.createDataFrame([(f"F{i}", "Equity") for i in range(len(scores))] + [("SOLO", "Debt")], "fund_code string, fund_category string")
    out = {x.fund_code: x for x in A.star_ratings(r, m).collect()}
    assert out["SOLO"].percentile == 0.0 and out["SOLO"].stars == 1
    assert [out[f"F{i}"].stars for i in range(len(scores))] == [1, 2, 2, 2, 3, 3, 3, 4, 4, 5, 5]
    assert out["F1"].percentile == out["F2"].percentile == 0.1


def test_holdings_from_transactions(spark):
    rows = [
        (1, 1, "BUY", D("10"), D("2"), "COMPLETED", dt.date(2026, 1, 1)),
        (1, 1, "BUY", D("30"), D("4"), "COMPLETED", dt.date(2026, 1, 2)),
        (1, 1, "SELL", D("5"), D("5"), "COMPLETED", dt.date(2026, 1, 3)),
        (1, 1, "TRANSFER_IN", D("1"), None, "COMPLETED", dt.date(2026, 1, 4)),
        (1, 1, "BUY", D("100"), D("1"), "FAILED", dt.date(2026, 1, 5)),
        (1, 1, "DIVIDEND", D("7"), D("1"), "COMPLETED", dt.date(2026, 1, 6)),
        (2, 1, "TRANSFER_OUT", D("3"), None, "COMPLETED", dt.date(2026, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "account_id bigint, fund_id bigint, transaction_type string, units decimal(15,4), price_per_unit decimal(15,4), transaction_status string, transaction_date date")
    out = {(r.account_id, r.fund_id): r for r in A.holdings_from_transactions(df).collect()}
    assert out[(1, 1)].units_held == D("36") and out[(1, 1)].average_cost_per_unit == 3.5
    assert out[(1, 1)].last_transaction_date == dt.date(2026, 1, 6)
    assert out[(2, 1)].units_held == D("-3") and out[(2, 1)].average_cost_per_unit is None


V = "id bigint, name string, updated_at timestamp_ntz, created_at timestamp_ntz, extract_date date"


def _ts(d):
    return dt.datetime(2026, 1, d)


def test_current_rows_collapses_and_is_idempotent(spark):
    rows = [(1, "a", _ts(1), _ts(1), dt.date(2026, 1, 1)), (1, "b", _ts(2), _ts(1), dt.date(2026, 1, 2)),
            (1, "b", _ts(2), _ts(1), dt.date(2026, 1, 2)), (2, "c", _ts(1), _ts(1), dt.date(2026, 1, 1))]
    df = spark.createDataFrame(rows, V)
    once = current_rows(df, "id")
    assert sorted((r.id, r.name) for r in once.collect()) == [(1, "b"), (2, "c")]
    assert sorted(once.collect()) == sorted(current_rows(once, "id").collect())


def test_protect_pii(spark, odd):
    out = jobs.protect_pii(spark, odd)
    rows = out.collect()
    assert rows and all(r.customer_segment.strip().upper() == "RETAIL" for r in rows)
    assert "investor_id" not in out.columns
    for r in rows:
        assert r.email.startswith("***@") and r.address_line1 is None
        assert r.first_name is None or r.first_name.endswith("***")
        assert r.date_of_birth is None or (r.date_of_birth.month, r.date_of_birth.day) == (1, 1)


def test_constraints_count_planted_orphans_and_conflicting_keys(spark, sf001):
    logs = {t: read_table(spark, sf001, t) for t in jobs.EXTRACT_TABLES}
    cur = jobs._current(spark, sf001)
    count = lambda c, g: {(r.table_name, r.rule_name): r.violations for r in Q.check_constraints(c, logs=g).collect()}
    base = count(cur, logs)
    # Made-up faults: an account of an unknown investor, and a second row for one version of an account.
    orphan = cur["accounts"].limit(1).withColumn("investor_id", F.lit(-5).cast("bigint"))
    twin = logs["accounts"].limit(1).withColumn("currency", F.lit("XXX"))
    got = count(dict(cur, accounts=cur["accounts"].unionByName(orphan)), dict(logs, accounts=logs["accounts"].unionByName(twin)))
    assert got["accounts", "investor_id_foreign_key"] == base["accounts", "investor_id_foreign_key"] + 1
    assert (base["accounts", "primary_key"], got["accounts", "primary_key"]) == (0, 1)
    assert len([k for k in base if k[1].endswith("_foreign_key")]) == 7


def test_quality_report_catches_planted_faults(spark, sf001):
    tables = jobs._landed(spark, sf001)
    clean = {r.test_name: r.failures for r in Q.quality_report(tables).collect()}
    assert len(clean) == 72
    f = tables["funds"]
    # Made-up bad rows for the test: a repeated fund code, a null name, an unknown manager.
    bad = f.limit(1).withColumn("fund_id", F.lit(-1).cast("bigint")).withColumn("fund_name", F.lit(None).cast("string")).withColumn(
        "manager_id", F.lit(-7).cast("bigint")
    )
    planted = dict(tables, funds=f.unionByName(bad))
    got = {r.test_name: (r.failures, r.status) for r in Q.quality_report(planted).collect()}
    assert got["not_null_funds_fund_name"][0] == clean["not_null_funds_fund_name"] + 1
    assert got["relationships_funds_manager_id__fund_managers_manager_id"][0] == clean["relationships_funds_manager_id__fund_managers_manager_id"] + 1
    assert got["unique_funds_fund_code"][1] == "fail"
    kinds = {}
    for t in Q.DECLARED_TESTS:
        kinds[t.kind] = kinds.get(t.kind, 0) + 1
    assert kinds == {"not_null": 41, "unique": 11, "accepted_values": 13, "relationships": 7}


def test_check_constraints_counts_planted_faults(spark, sf001):
    cur = jobs._current(spark, sf001)
    base = {(r.table_name, r.rule_name): r.violations for r in Q.check_constraints(cur).collect()}
    acc = cur["accounts"]
    # Made-up faults: an unknown status, an over-long currency code and a repeated account number.
    bad = acc.limit(1).withColumn("account_id", F.lit(-1).cast("bigint")).withColumn("account_status", F.lit("FROZEN")).withColumn("currency", F.lit("DOLLAR"))
    got = {(r.table_name, r.rule_name): r.violations for r in Q.check_constraints(dict(cur, accounts=acc.unionByName(bad))).collect()}
    assert got[("accounts", "account_status_check")] == base[("accounts", "account_status_check")] + 1
    assert got[("accounts", "currency_length")] == base[("accounts", "currency_length")] + 1
    assert got[("accounts", "unique_account_number")] >= base[("accounts", "unique_account_number")] + 2


def test_fund_bands_and_timing_shapes(spark, sf001):
    bands = jobs.fund_bands(spark, sf001)
    rows = bands.collect()
    assert rows and len({r.fund_code for r in rows}) == len(rows)
    assert {r.size_band for r in rows} <= {"Small", "Mid", "Large", "Mega", None}
    assert {r.default_benchmark for r in rows if r.fund_category in ("Debt", "Money_Market")} <= {None}
    timing = jobs.buy_sell_timing(spark, sf001)
    total = timing.agg(F.sum("transactions")).first()[0]
    fct = jobs.fct_transactions(spark, sf001)
    want = fct.where((F.col("transaction_status") == "COMPLETED") & F.col("transaction_type").isin("BUY", "SELL")).count()
    assert total == want
