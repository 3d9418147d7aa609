"""Keyed loading on a few rows with broken keys, made up for the test."""

from collections import Counter

from fundlake.operators.keyed_load import KeyedTables
from fundlake.operators.quality import Constraint
from fundlake.plans import jobs
from fundlake.session import work_dir

KEYS = {"investors": "investor_id", "accounts": "account_id", "fund_transactions": "transaction_id"}
RULES = [
    Constraint("accounts", "of_investor", "foreign_key", ("investor_id",), parent="investors"),
    Constraint("fund_transactions", "of_account", "foreign_key", ("account_id",), parent="accounts"),
    Constraint("investors", "one_email", "unique", ("email",)),
    Constraint("accounts", "one_number", "unique", ("account_number", "currency")),
]


def test_a_rejected_investor_rejects_accounts_and_their_trades(spark):
    current = {
        "investors": spark.createDataFrame([(1, "a@x"), (2, "b@x"), (3, "a@x"), (4, None), (5, None), (6, "A@x")], "investor_id long, email string"),
        "accounts": spark.createDataFrame(
            # 12: its investor is a duplicate; 13: none such; 14 and 15 clash, 16 does not for want of a currency
            [(11, 1, "n1", "USD"), (12, 3, "n2", "USD"), (13, 99, "n3", "USD"), (15, 2, "n4", "USD"), (14, 2, "n4", "USD"), (16, None, "n4", None), (17, 2, "n2", "USD")],
            "account_id long, investor_id long, account_number string, currency string",
        ),
        "fund_transactions": spark.createDataFrame([(21, 11), (22, 12), (23, 13), (24, 15), (25, None)], "transaction_id long, account_id long"),
    }
    root = work_dir(spark, "keyed-test")
    tables = KeyedTables(spark, root, KEYS, RULES)
    counts = {r.table_name: tuple(r)[1:] for r in tables.load(current).collect()}
    assert counts == {"investors": (6, 5, 0, 1), "accounts": (7, 4, 2, 1), "fund_transactions": (5, 2, 3, 0)}
    assert {tuple(r) for r in tables.quarantine().collect()} == {
        ("investors", 3, "email"),
        ("accounts", 12, "investor_id"),
        ("accounts", 13, "investor_id"),
        ("accounts", 15, "account_number, currency"),
        *{("fund_transactions", i, "account_id") for i in (22, 23, 24)},
    }
    accepted = tables.accepted("accounts")
    assert sorted(r.account_id for r in accepted.collect()) == [11, 14, 16, 17] and accepted.columns == current["accounts"].columns


def test_counts_of_all_tables_equal_a_plain_check(spark, odd):
    """Every table in plain Python: reject orphans first, then later claims to a unique value."""
    got = {r.table_name: tuple(r)[1:] for r in jobs.load_keyed_tables(spark, odd).collect()}
    parents = {"accounts": {"investor_id": "investors"}, "funds": {"manager_id": "fund_managers"}, "account_balances": {"account_id": "accounts"}}
    parents |= dict.fromkeys(("fund_holdings", "fund_transactions"), {"account_id": "accounts", "fund_id": "funds"})
    unique = {"investors": ["email"], "fund_managers": ["manager_code"], "funds": ["fund_code"], "accounts": ["account_number"]}
    unique |= {"fund_transactions": ["transaction_number"], "fund_holdings": ["account_id", "fund_id"], "account_balances": ["account_id", "balance_date"]}
    kept, want = {}, {}
    for table, rows in jobs._current(spark, odd).items():
        key, seen, n = rows.columns[0], set(), Counter()
        kept[table] = set()
        for r in sorted(rows.collect(), key=lambda r: r[key]):
            value = tuple(r[c] for c in unique[table])
            if any(r[c] is not None and r[c] not in kept[p] for c, p in parents.get(table, {}).items()):
                n["orphans"] += 1
            elif None not in value and value in seen:
                n["duplicates"] += 1
            else:
                seen.add(value)
                kept[table].add(r[key])
        want[table] = (rows.count(), len(kept[table]), n["orphans"], n["duplicates"])
    assert got == want
