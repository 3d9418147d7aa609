"""Data-quality checks on the landed tables and the staged models.

The four source tests (not null, unique, accepted values, relationships)
return the offending rows or values; a test passes when it returns none.
``quality_report`` runs all declared tests and keeps one outcome row per test.
Other checks audit the source database's constraints and the feed contents.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake import DEFAULT_AS_OF
from fundlake.functions import as_date, upper_trim


# Source tests ---------------------------------------------------------------------------------
def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is null, unchanged, repeats kept."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` on more than one row, with ``n_rows``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values: list) -> DataFrame:
    """Rows whose ``column`` holds a non-null value outside ``values`` (case-sensitive)."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))


def check_relationships(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-null ``column`` matches no ``key`` of the parent (an anti-join)."""
    keys = parent.select(F.col(key).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return child.where(F.col(column).isNotNull()).join(
        keys, child[column] == keys["_parent_key"], "left_anti"
    )


# Declared tests -------------------------------------------------------------------------------
@dataclass(frozen=True)
class SourceTest:
    table: str
    kind: str  # not_null, unique, accepted_values, relationships
    column: str
    values: tuple = ()
    parent: str = ""
    parent_key: str = ""

    @property
    def name(self) -> str:
        if self.kind == "relationships":
            return f"relationships_{self.table}_{self.column}__{self.parent}_{self.parent_key}"
        return f"{self.kind}_{self.table}_{self.column}"


def _declared_tests() -> list[SourceTest]:
    unique_and_not_null = {
        "investors": ["investor_id"],
        "accounts": ["account_id", "account_number"],
        "fund_transactions": ["transaction_id", "transaction_number"],
        "fund_holdings": ["holding_id"],
        "account_balances": ["balance_id"],
        "funds": ["fund_id", "fund_code"],
        "fund_managers": ["manager_id", "manager_code"],
    }
    not_null_only = {
        "investors": ["email", "is_active"],
        "accounts": ["investor_id"],
        "fund_transactions": ["account_id", "fund_id", "transaction_date", "amount"],
        "fund_holdings": ["account_id", "fund_id", "units_held", "current_value"],
        "account_balances": ["account_id", "balance_date", "closing_balance"],
        "funds": ["fund_name", "is_active"],
        "fund_managers": ["first_name", "last_name", "is_active"],
        "nav_data": ["date", "fund_code", "nav"],
        "fund_metadata": ["fund_code"],
        "market_data": ["date", "index_name", "value"],
        "ratings_data": ["report_date", "vendor", "fund_code", "overall_rating"],
    }
    relationships = [
        ("accounts", "investor_id", "investors", "investor_id"),
        ("fund_transactions", "account_id", "accounts", "account_id"),
        ("fund_transactions", "fund_id", "funds", "fund_id"),
        ("fund_holdings", "account_id", "accounts", "account_id"),
        ("fund_holdings", "fund_id", "funds", "fund_id"),
        ("account_balances", "account_id", "accounts", "account_id"),
        ("funds", "manager_id", "fund_managers", "manager_id"),
    ]
    # The value lists as the tests declare them; several disagree with what the source produces.
    accepted = [
        ("investors", "kyc_status", ("PENDING", "VERIFIED", "REJECTED", "EXPIRED")),
        ("investors", "risk_profile", ("Conservative", "Moderate", "Aggressive")),
        ("investors", "customer_segment", ("Retail", "HNI", "Corporate", "Institutional")),
        ("accounts", "account_type", ("SAVINGS", "RETIREMENT", "BROKERAGE", "TRUST")),
        ("accounts", "account_status", ("ACTIVE", "INACTIVE", "CLOSED", "SUSPENDED")),
        ("accounts", "currency", ("USD", "EUR", "GBP", "INR")),
        ("fund_transactions", "transaction_type", ("BUY", "SELL", "SWITCH", "DIVIDEND", "TRANSFER")),
        ("fund_transactions", "transaction_status", ("PENDING", "COMPLETED", "FAILED", "CANCELLED")),
        ("funds", "fund_category", ("Equity", "Debt", "Hybrid", "Liquid", "Gold")),
        ("funds", "fund_type", ("OPEN", "CLOSED")),
        ("fund_metadata", "risk_rating", ("Low", "Low-Medium", "Medium", "Medium-High", "High")),
        ("ratings_data", "overall_rating", (1, 2, 3, 4, 5)),
        ("ratings_data", "analyst_outlook", ("Positive", "Neutral", "Negative", "Under Review")),
    ]
    tests: list[SourceTest] = []
    for table, cols in unique_and_not_null.items():
        for c in cols:
            tests.append(SourceTest(table, "unique", c))
            tests.append(SourceTest(table, "not_null", c))
    for table, cols in not_null_only.items():
        tests += [SourceTest(table, "not_null", c) for c in cols]
    tests += [SourceTest(t, "relationships", c, parent=p, parent_key=k) for t, c, p, k in relationships]
    tests += [SourceTest(t, "accepted_values", c, values=v) for t, c, v in accepted]
    return tests


DECLARED_TESTS: list[SourceTest] = _declared_tests()


def _outcome(df: DataFrame, test: SourceTest) -> DataFrame:
    return df.select(
        F.lit(test.name).alias("test_name"),
        F.lit(test.table).alias("table_name"),
        F.lit(test.column).alias("column_name"),
        F.lit(test.kind).alias("test_type"),
        F.col("failures").cast("bigint").alias("failures"),
    )


def quality_report(tables: dict[str, DataFrame], tests: list[SourceTest] = DECLARED_TESTS) -> DataFrame:
    """One row per declared test: failures and 'pass' or 'fail'.

    Not-null and accepted-value rules of one table share a single aggregate
    (one scan); each unique test is one grouped count and each relationship an
    anti-join. ``tables`` maps table names to the landed tables.
    """
    parts: list[DataFrame] = []
    row_rules: dict[str, list[tuple[SourceTest, Column]]] = {}
    for t in tests:
        c = F.col(t.column)
        if t.kind == "not_null":
            row_rules.setdefault(t.table, []).append((t, c.isNull()))
        elif t.kind == "accepted_values":
            row_rules.setdefault(t.table, []).append((t, c.isNotNull() & ~c.isin(list(t.values))))
        elif t.kind == "unique":
            counted = check_unique(tables[t.table], t.column).agg(F.count(F.lit(1)).alias("failures"))
            parts.append(_outcome(counted, t))
        elif t.kind == "relationships":
            orphans = check_relationships(tables[t.table], t.column, tables[t.parent], t.parent_key)
            parts.append(_outcome(orphans.agg(F.count(F.lit(1)).alias("failures")), t))
    for table, rules in row_rules.items():
        agg = tables[table].agg(*[F.count_if(cond).alias(f"r{i}") for i, (_, cond) in enumerate(rules)])
        stacked = agg.select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(t.name).alias("test_name"),
                            F.lit(t.table).alias("table_name"),
                            F.lit(t.column).alias("column_name"),
                            F.lit(t.kind).alias("test_type"),
                            F.col(f"r{i}").cast("bigint").alias("failures"),
                        )
                        for i, (t, _) in enumerate(rules)
                    ]
                )
            ).alias("o")
        ).select("o.*")
        parts.append(stacked)
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


# Source database constraints ------------------------------------------------------------------
@dataclass(frozen=True)
class Constraint:
    table: str
    rule: str
    kind: str  # not_null, check, length, primary_key, unique
    columns: tuple = field(default_factory=tuple)
    values: tuple = ()
    max_length: int = 0
    parent: str | None = None


def _constraints() -> list[Constraint]:
    not_null = {
        "investors": ["investor_id", "first_name", "last_name", "email", "registration_date"],
        "fund_managers": ["manager_id", "manager_code", "first_name", "last_name"],
        "funds": ["fund_id", "fund_code", "fund_name", "inception_date"],
        "accounts": ["account_id", "account_number", "investor_id", "opening_date"],
        "fund_holdings": ["holding_id", "account_id", "fund_id", "units_held"],
        "fund_transactions": [
            "transaction_id",
            "transaction_number",
            "account_id",
            "transaction_type",
            "transaction_date",
            "amount",
        ],
        "account_balances": ["balance_id", "account_id", "balance_date"],
    }
    # CHECK domains of the source database, exact text.
    checks = [
        ("investors", "kyc_status", ("PENDING", "APPROVED", "REJECTED")),
        ("investors", "risk_profile", ("CONSERVATIVE", "MODERATE", "AGGRESSIVE")),
        ("investors", "customer_segment", ("RETAIL", "HNI", "INSTITUTIONAL")),
        ("funds", "fund_category", ("EQUITY", "DEBT", "HYBRID", "MONEY_MARKET", "INDEX")),
        ("funds", "fund_type", ("OPEN_ENDED", "CLOSED_ENDED", "ETF")),
        ("accounts", "account_type", ("REGULAR", "IRA", "ROTH_IRA", "JOINT", "CORPORATE")),
        ("accounts", "account_status", ("ACTIVE", "SUSPENDED", "CLOSED")),
        (
            "fund_transactions",
            "transaction_type",
            ("BUY", "SELL", "DEPOSIT", "WITHDRAWAL", "DIVIDEND", "TRANSFER_IN", "TRANSFER_OUT"),
        ),
        ("fund_transactions", "transaction_status", ("PENDING", "COMPLETED", "FAILED", "REVERSED")),
        ("fund_transactions", "channel", ("ONLINE", "MOBILE", "BRANCH", "ADVISOR", "AUTO")),
    ]
    # VARCHAR lengths of the source database.
    lengths = {
        "investors": {
            "first_name": 100,
            "last_name": 100,
            "email": 255,
            "phone": 20,
            "kyc_status": 20,
            "risk_profile": 20,
            "customer_segment": 20,
            "address_line1": 255,
            "address_line2": 255,
            "city": 100,
            "state": 100,
            "postal_code": 20,
            "country": 50,
        },
        "fund_managers": {
            "manager_code": 20,
            "first_name": 100,
            "last_name": 100,
            "email": 255,
            "education": 255,
            "specialization": 100,
        },
        "funds": {"fund_code": 20, "fund_name": 255, "fund_category": 50, "fund_type": 20, "benchmark_index": 100},
        "accounts": {"account_number": 20, "account_type": 20, "account_status": 20, "currency": 3},
        "fund_transactions": {"transaction_number": 30, "transaction_type": 20, "transaction_status": 20, "channel": 20},
    }
    keys = {
        "investors": ("investor_id",),
        "fund_managers": ("manager_id",),
        "funds": ("fund_id",),
        "accounts": ("account_id",),
        "fund_holdings": ("holding_id",),
        "fund_transactions": ("transaction_id",),
        "account_balances": ("balance_id",),
    }
    uniques = [
        ("investors", ("email",)),
        ("fund_managers", ("manager_code",)),
        ("funds", ("fund_code",)),
        ("accounts", ("account_number",)),
        ("fund_transactions", ("transaction_number",)),
        ("fund_holdings", ("account_id", "fund_id")),
        ("account_balances", ("account_id", "balance_date")),
    ]
    out: list[Constraint] = []
    for t, cols in not_null.items():
        out += [Constraint(t, f"{c}_not_null", "not_null", (c,)) for c in cols]
    out += [Constraint(t, f"{c}_check", "check", (c,), values=v) for t, c, v in checks]
    for t, cols in lengths.items():
        out += [Constraint(t, f"{c}_length", "length", (c,), max_length=n) for c, n in cols.items()]
    foreign = [
        ("funds", "manager_id", "fund_managers"),
        ("accounts", "investor_id", "investors"),
        ("fund_holdings", "account_id", "accounts"),
        ("fund_holdings", "fund_id", "funds"),
        ("fund_transactions", "account_id", "accounts"),
        ("fund_transactions", "fund_id", "funds"),
        ("account_balances", "account_id", "accounts"),
    ]
    out += [Constraint(t, "primary_key", "primary_key", cols) for t, cols in keys.items()]
    out += [Constraint(t, f"{c}_foreign_key", "foreign_key", (c,), parent=p) for t, c, p in foreign]
    out += [Constraint(t, "unique_" + "_".join(cols), "unique", cols) for t, cols in uniques]
    return out


#: Key column of the tables that foreign keys refer to.
PARENT_KEYS = {"fund_managers": "manager_id", "investors": "investor_id", "accounts": "account_id", "funds": "fund_id"}

CONSTRAINTS: list[Constraint] = _constraints()


def _two_rows_at_once(log: DataFrame, key: str) -> DataFrame:
    """Keys for which an extract log holds different rows of one version time."""
    row = F.xxhash64(*[c for c in log.columns if c != "extract_date"])
    versions = log.groupBy(key, "updated_at").agg(F.min(row).alias("low"), F.max(row).alias("high"))
    return versions.where("low <> high").agg(F.count_distinct(key).alias("violations"))


def check_constraints(
    current: dict[str, DataFrame],
    constraints: list[Constraint] = CONSTRAINTS,
    logs: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Violations of the source database's rules, counted per rule on the current rows.

    Row rules (NOT NULL, CHECK, length) of a table share one aggregate; a UNIQUE rule counts
    the rows whose non-null key is shared with another current row, and a foreign-key rule
    those whose non-null reference has no current parent row. Current rows have one row per
    key, so primary keys are checked on the extract ``logs``, if given: a key is broken if
    different rows claim it at one version time. A null in a CHECK column passes, as in SQL.
    """
    parts: list[DataFrame] = []
    by_table: dict[str, list[tuple[Constraint, Column]]] = {}
    for k in constraints:
        c = F.col(k.columns[0])
        if k.kind == "not_null":
            by_table.setdefault(k.table, []).append((k, c.isNull()))
        elif k.kind == "check":
            by_table.setdefault(k.table, []).append((k, c.isNotNull() & ~c.isin(list(k.values))))
        elif k.kind == "length":
            by_table.setdefault(k.table, []).append((k, F.char_length(c) > k.max_length))
        else:
            cols = [F.col(x) for x in k.columns]
            if k.kind == "foreign_key":
                parent = current[k.parent].select(F.col(PARENT_KEYS[k.parent]).alias("_parent"))
                orphans = current[k.table].where(c.isNotNull()).join(parent, c == F.col("_parent"), "left_anti")
                dup = orphans.agg(F.count(F.lit(1)).alias("violations"))
            elif k.kind == "primary_key" and logs:
                dup = _two_rows_at_once(logs[k.table], k.columns[0])
            else:
                dup = (
                    current[k.table]
                    .where(reduce(lambda a, b: a & b, [x.isNotNull() for x in cols]))
                    .groupBy(*cols)
                    .agg(F.count(F.lit(1)).alias("n"))
                    .where(F.col("n") > 1)
                    .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations"))
                )
            parts.append(
                dup.select(
                    F.lit(k.table).alias("table_name"),
                    F.lit(k.rule).alias("rule_name"),
                    F.lit(k.kind).alias("rule_type"),
                    "violations",
                )
            )
    for table, rules in by_table.items():
        agg = current[table].agg(*[F.count_if(cond).alias(f"r{i}") for i, (_, cond) in enumerate(rules)])
        parts.append(
            agg.select(
                F.explode(
                    F.array(
                        *[
                            F.struct(
                                F.lit(k.table).alias("table_name"),
                                F.lit(k.rule).alias("rule_name"),
                                F.lit(k.kind).alias("rule_type"),
                                F.col(f"r{i}").cast("bigint").alias("violations"),
                            )
                            for i, (k, _) in enumerate(rules)
                        ]
                    )
                ).alias("o")
            ).select("o.*")
        )
    return reduce(DataFrame.unionByName, parts)


# Counts ---------------------------------------------------------------------------------------
def integrity_report(current: dict[str, DataFrame]) -> DataFrame:
    """Four integrity counts on the current source rows (a null manager counts as an orphan fund)."""
    inv = current["investors"].select(F.col("investor_id").alias("k"))
    mgr = current["fund_managers"].select(F.col("manager_id").alias("k"))
    acc = current["accounts"].select(F.col("account_id").alias("k"))

    def count_of(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("bigint").alias("issue_count")).select(
            F.lit(name).alias("check_name"), "issue_count"
        )

    accounts = current["accounts"]
    funds = current["funds"]
    tx = current["fund_transactions"]
    orphan_accounts = accounts.join(inv, accounts["investor_id"] == inv["k"], "left_anti")
    orphan_funds = funds.join(mgr, funds["manager_id"] == mgr["k"], "left_anti")
    nonpositive = current["fund_holdings"].where(F.col("units_held") <= 0)
    orphan_tx = tx.join(acc, tx["account_id"] == acc["k"], "left_anti")
    return reduce(
        DataFrame.unionByName,
        [
            count_of(orphan_accounts, "orphan_accounts"),
            count_of(orphan_funds, "orphan_funds"),
            count_of(nonpositive, "nonpositive_holdings"),
            count_of(orphan_tx, "orphan_transactions"),
        ],
    )


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows stored per table, versions and repeats included (a document is one row)."""
    return reduce(
        DataFrame.unionByName,
        [
            df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
            for name, df in tables.items()
        ],
    )


def source_freshness(raw: dict[str, DataFrame], run_ts, warn_after_hours: float = 24.0) -> DataFrame:
    """Per raw table: newest load time, its age at ``run_ts`` in hours, and 'warn' or 'pass'."""
    run = F.lit(str(run_ts)).cast("timestamp_ntz")
    parts = []
    for name, df in raw.items():
        newest = df.agg(F.max(F.col("load_timestamp").cast("timestamp_ntz")).alias("max_loaded_at"))
        age = (F.unix_micros(run.cast("timestamp")) - F.unix_micros(F.col("max_loaded_at").cast("timestamp"))) / 3.6e9
        parts.append(
            newest.select(
                F.lit(name).alias("table_name"),
                "max_loaded_at",
                age.cast("double").alias("age_hours"),
            )
        )
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn(
        "status",
        F.when(F.col("age_hours").isNull() | (F.col("age_hours") > warn_after_hours), "warn").otherwise("pass"),
    )


# Feed checks ----------------------------------------------------------------------------------
def check_nav_completeness(
    active_funds: DataFrame, nav: DataFrame, start="2024-02-01", end="2026-02-01"
) -> DataFrame:
    """Fund-days without a NAV from the later of ``start`` and inception through ``end``.

    The expected days are generated per fund with ``sequence`` (no cross join)
    and removed by an anti-join against the NAV rows.
    """
    s, e = as_date(start), as_date(end)
    first = F.greatest(s, F.col("inception_date"))
    expected = active_funds.where(first <= e).select(
        "fund_id",
        upper_trim("fund_code").alias("fund_code"),
        F.explode(F.sequence(first, e, F.expr("interval 1 day"))).alias("missing_date"),
    )
    have = nav.where(F.col("nav").isNotNull()).select(
        F.col("date").alias("_d"), upper_trim("fund_code").alias("_c")
    )
    return expected.join(
        have, (expected["missing_date"] == have["_d"]) & (expected["fund_code"] == have["_c"]), "left_anti"
    )


def check_aum_jumps(stg_nav: DataFrame, threshold: float = 0.20) -> DataFrame:
    """Day-over-day moves of a fund's total assets larger than ``threshold``."""
    w = Window.partitionBy("fund_code").orderBy("nav_date")
    c = F.col
    prev = stg_nav.select(
        "fund_code",
        "nav_date",
        "total_assets",
        F.lag("nav_date").over(w).alias("previous_date"),
        F.lag("total_assets").over(w).alias("previous_total_assets"),
    )
    ratio = c("total_assets").cast("double") / c("previous_total_assets").cast("double") - 1.0
    return (
        prev.where(
            c("previous_date").isNotNull()
            & c("previous_total_assets").isNotNull()
            & (c("previous_total_assets") > 0)
            & c("total_assets").isNotNull()
        )
        .select(
            "fund_code", "nav_date", "previous_date", "total_assets", "previous_total_assets", ratio.alias("change_ratio")
        )
        .where(F.abs(c("change_ratio")) > threshold)
    )


def check_market_consistency(stg_market: DataFrame) -> DataFrame:
    """Market rows failing 'weekend', 'missing_without_note' or 'change_mismatch'."""
    c = F.col
    w = Window.partitionBy("index_name").orderBy("market_date").rowsBetween(Window.unboundedPreceding, -1)
    rows = stg_market.select(
        "market_date",
        "index_name",
        "index_value",
        "change_percent",
        "note",
        F.last("index_value", ignorenulls=True).over(w).alias("_prev"),
    )
    expected = F.round((c("index_value") - c("_prev")) / c("_prev") * 100, 2)
    weekend = rows.where(F.dayofweek("market_date").isin(1, 7)).select(
        "market_date", "index_name", F.lit("weekend").alias("rule")
    )
    missing = rows.where(
        c("index_value").isNull() & ~F.coalesce(F.trim(c("note")) == "Market closed", F.lit(False))
    ).select("market_date", "index_name", F.lit("missing_without_note").alias("rule"))
    mismatch = rows.where(
        c("index_value").isNotNull()
        & c("change_percent").isNotNull()
        & c("_prev").isNotNull()
        & (c("_prev") != 0)
        & (F.abs(c("change_percent") - expected) > F.lit(0.01))
    ).select("market_date", "index_name", F.lit("change_mismatch").alias("rule"))
    return weekend.unionByName(missing).unionByName(mismatch)


def check_rating_coverage(stg_ratings: DataFrame, active_funds: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per vendor report: funds rated, unknown funds, coverage of active funds, staleness, bad scores."""
    c = F.col
    d = as_date(as_of)
    codes = active_funds.select(upper_trim("fund_code").alias("_code")).distinct()
    n_active = active_funds.agg(F.countDistinct(upper_trim("fund_code"))).scalar()
    flagged = stg_ratings.join(codes, stg_ratings["fund_code"] == codes["_code"], "left").withColumn(
        "_known", c("_code").isNotNull()
    )

    def out_of_range(x):
        return (c(x) < 0) | (c(x) > 100)

    per_report = flagged.groupBy("vendor", "report_date").agg(
        F.countDistinct("fund_code").alias("rated_funds"),
        F.countDistinct(F.when(~c("_known"), c("fund_code"))).alias("unknown_funds"),
        F.countDistinct(F.when(c("_known"), c("fund_code"))).alias("_known_rated"),
        F.count_if(
            F.coalesce(out_of_range("risk_score") | out_of_range("return_score") | out_of_range("expense_score"), F.lit(False))
        ).alias("out_of_range_rows"),
    )
    j = per_report.withColumn("_n_active", n_active)
    coverage = F.when(c("_n_active") > 0, c("_known_rated").cast("double") / c("_n_active") * 100.0)
    return j.select(
        "vendor",
        "report_date",
        "rated_funds",
        "unknown_funds",
        coverage.alias("coverage_pct"),
        F.coalesce((coverage >= 60) & (coverage <= 80), F.lit(False)).alias("coverage_ok"),
        (c("report_date") < F.date_sub(d, 90)).alias("is_stale"),
        c("out_of_range_rows").cast("bigint").alias("out_of_range_rows"),
    )


def check_metadata(stg_metadata: DataFrame, current_funds: DataFrame, stg_nav: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Fund-attribute rows failing 'unknown_fund', 'nonpositive_minimum', 'future_inception'
    or 'inception_after_first_nav'."""
    c = F.col
    d = as_date(as_of)
    codes = current_funds.select(upper_trim("fund_code").alias("_code")).distinct()
    first_nav = stg_nav.groupBy(c("fund_code").alias("_nav_code")).agg(F.min("nav_date").alias("_first_nav"))
    m = stg_metadata.join(codes, stg_metadata["fund_code"] == codes["_code"], "left").join(
        first_nav, stg_metadata["fund_code"] == first_nav["_nav_code"], "left"
    )
    rules = [
        (c("_code").isNull(), "unknown_fund"),
        (c("minimum_investment") <= 0, "nonpositive_minimum"),
        (c("inception_date") > d, "future_inception"),
        (c("inception_date") > c("_first_nav"), "inception_after_first_nav"),
    ]
    return reduce(
        DataFrame.unionByName,
        [m.where(F.coalesce(cond, F.lit(False))).select("fund_code", F.lit(name).alias("rule")) for cond, name in rules],
    )


def check_trade_amounts(stg_transactions: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Buys and sells whose absolute amount differs from units x price by more than a cent."""
    c = F.col
    expected = c("units") * c("price_per_unit")
    diff = F.abs(c("amount")) - expected
    return stg_transactions.where(
        c("transaction_type").isin("BUY", "SELL")
        & c("units").isNotNull()
        & c("price_per_unit").isNotNull()
        & c("amount").isNotNull()
        & (F.abs(diff) > F.lit(tolerance))
    ).select("transaction_id", "transaction_type", "amount", expected.alias("expected_amount"), diff.alias("difference"))
