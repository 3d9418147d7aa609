"""Runnable jobs: each takes a session and the folder of landed tables.

A job reads the landed Parquet tables, builds what it needs through
``FundModels`` with the default ``as_of`` and ``run_ts``, and returns a lazy
DataFrame.
"""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake import DEFAULT_AS_OF, DEFAULT_RUN_TS
from fundlake.operators import analytics as A
from fundlake.operators import history as H
from fundlake.operators import performance as PF
from fundlake.operators import producers as P
from fundlake.operators import quality as Q
from fundlake.operators.keyed_load import KeyedTables
from fundlake.operators.versions import current_rows as collapse_versions
from fundlake.plans.models import MODEL_LAYERS, FundModels
from fundlake.plans.releases import Releases, publish_day
from fundlake.session import work_dir
from fundlake.sources import extract as X
from fundlake.sources import files
from fundlake.sources.tables import EXTRACT_KEYS, EXTRACT_TABLES, FEED_TABLES, read_table, with_feed_lineage
from fundlake.streaming import changes as CH
from fundlake.streaming import ingest as IN
from fundlake.streaming.accounts import PARTS, LiveAccounts
from fundlake.streaming.loads import FileLoads


def _model(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return getattr(FundModels(spark, source_dir), name)

    job.__name__ = name
    job.__doc__ = f"The {name} model built from the landed tables in ``source_dir``."
    return job


stg_investors = _model("stg_investors")
stg_accounts = _model("stg_accounts")
stg_transactions = _model("stg_transactions")
stg_fund_holdings = _model("stg_fund_holdings")
stg_account_balances = _model("stg_account_balances")
stg_funds = _model("stg_funds")
stg_fund_managers = _model("stg_fund_managers")
stg_nav_data = _model("stg_nav_data")
stg_fund_metadata = _model("stg_fund_metadata")
stg_market_data = _model("stg_market_data")
stg_ratings_data = _model("stg_ratings_data")
int_investor_accounts = _model("int_investor_accounts")
int_fund_manager_assignments = _model("int_fund_manager_assignments")
int_transaction_enriched = _model("int_transaction_enriched")
int_account_daily_balances = _model("int_account_daily_balances")
int_daily_fund_nav = _model("int_daily_fund_nav")
int_fund_performance_metrics = _model("int_fund_performance_metrics")
dim_investors = _model("dim_investors")
dim_funds = _model("dim_funds")
dim_fund_managers = _model("dim_fund_managers")
fct_transactions = _model("fct_transactions")
fct_daily_nav = _model("fct_daily_nav")
fct_account_balances = _model("fct_account_balances")
agg_daily_fund_performance = _model("agg_daily_fund_performance")
agg_weekly_investor_activity = _model("agg_weekly_investor_activity")
agg_customer_segmentation = _model("agg_customer_segmentation")
agg_fund_manager_performance = _model("agg_fund_manager_performance")
agg_portfolio_composition = _model("agg_portfolio_composition")


def _landed(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The eleven landed tables; the JSON feeds in their flattened form, as the source tests see them."""
    m = FundModels(spark, source_dir)
    out = {t: read_table(spark, source_dir, t) for t in EXTRACT_TABLES}
    out["nav_data"] = read_table(spark, source_dir, "nav_data")
    out["fund_metadata"] = read_table(spark, source_dir, "fund_metadata")
    out["market_data"] = m.market_flat
    out["ratings_data"] = m.ratings_flat
    return out


def _current(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {t: collapse_versions(read_table(spark, source_dir, t), k) for t, k in EXTRACT_KEYS.items()}


# Source tests and quality checks ----------------------------------------------------------------
def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Not-null test on fund_transactions.fund_id over every landed row."""
    return Q.check_not_null(read_table(spark, source_dir, "fund_transactions"), "fund_id")


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Uniqueness test on fund_transactions.transaction_id over every landed row."""
    return Q.check_unique(read_table(spark, source_dir, "fund_transactions"), "transaction_id")


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted-values test on funds.fund_category with its declared list."""
    test = next(t for t in Q.DECLARED_TESTS if t.kind == "accepted_values" and t.column == "fund_category")
    return Q.check_accepted_values(read_table(spark, source_dir, "funds"), test.column, list(test.values))


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Relationship test of fund_transactions.account_id to accounts.account_id."""
    return Q.check_relationships(
        read_table(spark, source_dir, "fund_transactions"), "account_id", read_table(spark, source_dir, "accounts"), "account_id"
    )


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """All 72 declared source tests with failure counts and status."""
    return Q.quality_report(_landed(spark, source_dir))


def check_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of the source database rules on the current landed rows."""
    logs = {t: read_table(spark, source_dir, t) for t in EXTRACT_TABLES}
    return Q.check_constraints(_current(spark, source_dir), logs=logs)


def integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.integrity_report(_current(spark, source_dir))


def row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.row_counts({t: read_table(spark, source_dir, t) for t in EXTRACT_TABLES + FEED_TABLES})


def _raw_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The raw tables after loading: extract rows stamped with their extract date, feed rows with arrival."""
    m = FundModels(spark, source_dir)
    out = {t: read_table(spark, source_dir, t).withColumn("load_timestamp", F.col("extract_date").cast("timestamp_ntz")) for t in EXTRACT_TABLES}
    out["nav_data"] = m.nav_landed
    out["fund_metadata"] = m.metadata_landed
    for t in ("market_feed", "ratings_feed"):
        out[t] = read_table(spark, source_dir, t).withColumn("load_timestamp", F.col("file_modified_at").cast("timestamp_ntz"))
    return out


def source_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.source_freshness(_raw_tables(spark, source_dir), DEFAULT_RUN_TS)


FEEDS = {"nav": "nav_data", "metadata": "fund_metadata", "market": "market_feed", "ratings": "ratings_feed"}


def _load_feed(spark: SparkSession, source_dir: str, table: str, root: str, before: str | None = None) -> tuple[DataFrame, FileLoads]:
    """Load a feed's file versions, or those that arrived before a time; returns all versions and the loads."""
    landed = read_table(spark, source_dir, table)
    present = landed.select("file_name", "file_modified_at").distinct()
    rows = with_feed_lineage(landed, "file_row" if "file_row" in landed.columns else None)

    def read(pending: DataFrame) -> DataFrame:
        version = (F.col("source_file_name") == F.col("file_name")) & (F.col("file_last_modified_timestamp") == F.col("file_modified_at"))
        return rows.join(pending, version, "left_semi")

    loads = FileLoads(spark, f"{root}/{table}/raw", f"{root}/{table}/ledger")
    loads.load(present.where(F.col("file_modified_at") < F.lit(before).cast("timestamp")) if before else present, read)
    return present, loads


def ingest_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed file versions present, loaded and pending, after a load of everything that has landed."""
    root = work_dir(spark, "ingest_status")
    parts = []
    for feed, table in FEEDS.items():
        present, loads = _load_feed(spark, source_dir, table, root)
        parts.append(IN.ingest_status(feed, present, IN.read_raw(spark, loads.raw_dir)))
    return reduce(DataFrame.unionByName, parts)


def file_ledger(spark: SparkSession, source_dir: str, before: str = "2026-01-01 00:00:00") -> DataFrame:
    """Every feed file version that has landed, after one load of those that arrived before a time."""
    root = work_dir(spark, "file_ledger")
    parts = []
    for feed, table in FEEDS.items():
        present, loads = _load_feed(spark, source_dir, table, root, before)
        parts.append(loads.versions(present).select(F.lit(feed).alias("feed"), "*"))
    return reduce(DataFrame.unionByName, parts)


def check_nav_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    funds = collapse_versions(read_table(spark, source_dir, "funds"), "fund_id").where(F.col("is_active") == F.lit(True))
    return Q.check_nav_completeness(funds, read_table(spark, source_dir, "nav_data"))


def check_aum_jumps(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_aum_jumps(FundModels(spark, source_dir).stg_nav_data)


def check_market_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_market_consistency(FundModels(spark, source_dir).stg_market_data)


def check_rating_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    funds = collapse_versions(read_table(spark, source_dir, "funds"), "fund_id").where(F.col("is_active") == F.lit(True))
    return Q.check_rating_coverage(FundModels(spark, source_dir).stg_ratings_data, funds, DEFAULT_AS_OF)


def check_metadata(spark: SparkSession, source_dir: str) -> DataFrame:
    m = FundModels(spark, source_dir)
    funds = collapse_versions(read_table(spark, source_dir, "funds"), "fund_id")
    return Q.check_metadata(m.stg_fund_metadata, funds, m.stg_nav_data, DEFAULT_AS_OF)


def check_trade_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_trade_amounts(FundModels(spark, source_dir).stg_transactions)


# Analytics -------------------------------------------------------------------------------------
def portfolio_valuation(spark: SparkSession, source_dir: str) -> DataFrame:
    m = FundModels(spark, source_dir)
    return A.portfolio_valuation(m.stg_fund_holdings, m.int_investor_accounts, m.stg_funds, m.stg_nav_data)


def fund_alpha(spark: SparkSession, source_dir: str) -> DataFrame:
    m = FundModels(spark, source_dir)
    return A.fund_alpha(m.stg_nav_data, m.stg_funds, m.stg_market_data)


def top_rated_funds(spark: SparkSession, source_dir: str) -> DataFrame:
    m = FundModels(spark, source_dir)
    return A.top_rated_funds(m.stg_ratings_data, m.stg_fund_metadata)


def risk_adjusted_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    m = FundModels(spark, source_dir)
    return A.risk_adjusted_returns(m.stg_nav_data, m.stg_funds, DEFAULT_AS_OF)


def trailing_return(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.trailing_return(FundModels(spark, source_dir).stg_nav_data, 30)


def aum_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.aum_trend(FundModels(spark, source_dir).stg_nav_data)


def fund_beta_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    m = FundModels(spark, source_dir)
    return A.fund_beta_correlation(m.stg_nav_data, m.stg_market_data, "SP500")


def fund_screen(spark: SparkSession, source_dir: str) -> DataFrame:
    m = FundModels(spark, source_dir)
    return A.fund_screen(m.stg_fund_metadata, m.stg_ratings_data)


def fund_suitability(spark: SparkSession, source_dir: str) -> DataFrame:
    m = FundModels(spark, source_dir)
    return A.fund_suitability(m.stg_accounts, m.stg_fund_metadata)


def product_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.product_mix(FundModels(spark, source_dir).stg_fund_metadata)


def fund_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    m = FundModels(spark, source_dir)
    return A.fund_bands(m.stg_nav_data, m.stg_fund_metadata, m.stg_ratings_data)


def star_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    m = FundModels(spark, source_dir)
    return A.star_ratings(m.stg_ratings_data, m.stg_fund_metadata)


def top_investors(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.top_investors(FundModels(spark, source_dir).agg_customer_segmentation)


def segment_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.segment_growth(FundModels(spark, source_dir).dim_investors)


def account_size_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.account_size_by_segment(FundModels(spark, source_dir).int_investor_accounts)


def new_money_by_fund(spark: SparkSession, source_dir: str) -> DataFrame:
    m = FundModels(spark, source_dir)
    return A.new_money_by_fund(m.fct_transactions, m.dim_funds)


def quarterly_fees(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.quarterly_fees(FundModels(spark, source_dir).fct_transactions)


def buy_sell_timing(spark: SparkSession, source_dir: str) -> DataFrame:
    m = FundModels(spark, source_dir)
    return A.buy_sell_timing(m.fct_transactions, m.stg_market_data)


def balance_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.balance_trend(FundModels(spark, source_dir).fct_account_balances)


def holdings_from_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.holdings_from_transactions(FundModels(spark, source_dir).stg_transactions)


# Versions and keyed changes --------------------------------------------------------------------
def current_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current row per transaction_id of the transaction extract log."""
    return collapse_versions(read_table(spark, source_dir, "fund_transactions"), "transaction_id")


def table_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changes of the transaction table between the snapshots of 2025-12-31 and 2026-02-01."""
    return H.table_changes(read_table(spark, source_dir, "fund_transactions"), "transaction_id", "2025-12-31", "2026-02-01")


def scd2_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return H.scd2_history(read_table(spark, source_dir, "fund_managers"), "manager_id")


def insert_if_absent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Investors extracted before 2025 as the target; later extracts insert only new ids."""
    inv = read_table(spark, source_dir, "investors")
    split = F.lit("2025-01-01").cast("date")
    target = collapse_versions(inv.where(F.col("extract_date") < split), "investor_id")
    return H.insert_if_absent(target, inv.where(F.col("extract_date") >= split), "investor_id")


def load_keyed_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all current source rows under the source's keys; returns the counts per table."""
    return KeyedTables(spark, work_dir(spark, "keyed_tables"), EXTRACT_KEYS).load(_current(spark, source_dir))


# Consumer entitlements of the default masked copy: a retail analytics consumer sees retail investors.
DEFAULT_ENTITLEMENTS = [("retail_analytics", "RETAIL")]


def protect_pii(spark: SparkSession, source_dir: str) -> DataFrame:
    """Masked investor copy for the retail analytics consumer.

    Tokens use the secret in the setting ``spark.fundlake.token.secret``. Without one, each
    run draws its own, and tokens of different runs cannot be joined.
    """
    secret = spark.conf.get("spark.fundlake.token.secret", None) or secrets.token_hex(32)
    ent = spark.createDataFrame(DEFAULT_ENTITLEMENTS, "consumer string, customer_segment string")
    inv = collapse_versions(read_table(spark, source_dir, "investors"), "investor_id")
    return H.protect_pii(inv, ent, "retail_analytics", secret)


def fill_balance_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return H.fill_balance_gaps(FundModels(spark, source_dir).stg_account_balances)


# Feed producers -------------------------------------------------------------------------------
def active_fund_roster(spark: SparkSession, source_dir: str) -> DataFrame:
    cur = _current(spark, source_dir)
    return P.active_fund_roster(cur["funds"], cur["fund_managers"])


def index_daily_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily index changes on the weekday calendar of the market documents' date span."""
    docs = read_table(spark, source_dir, "market_feed")
    first_day = docs.agg(F.min("date")).scalar()
    last_day = docs.agg(F.max("date")).scalar()
    return P.index_daily_change(P.latest_market_closes(docs), first_day, last_day)


def export_nav_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.export_nav_feed(spark, FundModels(spark, source_dir).stg_nav_data, work_dir(spark, "export_nav_feed"))


def export_metadata_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.export_metadata_feed(spark, FundModels(spark, source_dir).stg_fund_metadata, work_dir(spark, "export_metadata_feed"))


def export_market_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.export_market_feed(spark, FundModels(spark, source_dir).stg_market_data, work_dir(spark, "export_market_feed"))


def export_ratings_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.export_ratings_feed(spark, FundModels(spark, source_dir).stg_ratings_data, work_dir(spark, "export_ratings_feed"))


# Extract ---------------------------------------------------------------------------------------
EXTRACT_AS_OF = "2026-01-15"
EXTRACT_RUN_TS = "2026-01-15 06:00:00"


def incremental_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the extract of 2026-01-15 for all seven tables; returns the transaction rows it appended.

    Rows extracted before that day count as already extracted.
    """
    d = work_dir(spark, "incremental_extract")
    sources = {t: (read_table(spark, source_dir, t), k) for t, k in EXTRACT_KEYS.items()}
    earlier = {t: log.where(F.col("extract_date") < F.lit(EXTRACT_AS_OF).cast("date")) for t, (log, _) in sources.items()}
    X.run_extract(spark, sources, d, EXTRACT_AS_OF, EXTRACT_RUN_TS, earlier)
    return spark.read.schema(sources["fund_transactions"][0].schema).parquet(f"{d}/fund_transactions")


def extract_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """All six-hourly extract runs over the source's history, written into a new log; returns the audit."""
    sources = {t: (read_table(spark, source_dir, t), k) for t, k in EXTRACT_KEYS.items()}
    return X.replay_extracts(spark, sources, work_dir(spark, "extract_runs"))


def extract_watermarks(spark: SparkSession, source_dir: str) -> DataFrame:
    return X.extract_watermarks({t: read_table(spark, source_dir, t) for t in EXTRACT_TABLES})


# Streams ----------------------------------------------------------------------------------------
def _table_stream(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """A landed table as a stream, whether it is one file or a folder of part files."""
    reader = spark.readStream.schema(read_table(spark, source_dir, table).schema)
    path = f"{source_dir}/{table}.parquet"
    if files.is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(source_dir)


def change_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The change streams of transactions, holdings and balances as one consumer sees them.

    Each is collected to a Parquet sink; returns the transaction changes.
    """
    d = work_dir(spark, "change_stream")
    for table in CH.CHANGE_TABLES:
        stream = _table_stream(spark, source_dir, table)
        IN.run_available_now(CH.stream_changes_to(stream, f"{d}/{table}", f"{d}/checkpoint/{table}"))
    return spark.read.parquet(f"{d}/fund_transactions")


def live_account_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each account's activity, holdings and balance after reading the three change streams."""
    d = work_dir(spark, "live_accounts")
    live = LiveAccounts(spark, f"{d}/state", {t: read_table(spark, source_dir, t).schema for t in PARTS})
    for table in PARTS:
        changes = CH.change_stream(_table_stream(spark, source_dir, table))
        IN.run_available_now(live.stream(table, changes, f"{d}/checkpoint/{table}"))
    return live.read()


def pending_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changes waiting since 2026-01-25 in the transaction, holding and balance logs."""
    tables = {t: read_table(spark, source_dir, t) for t in ("fund_transactions", "fund_holdings", "account_balances")}
    return CH.pending_changes(tables, "2026-01-25")


def _flat_feed(spark: SparkSession, source_dir: str, table: str, kind: str) -> DataFrame:
    d = work_dir(spark, f"flatten_{kind}_feed")
    docs = _table_stream(spark, source_dir, table)
    IN.run_available_now(IN.stream_documents(docs, f"{d}/raw", f"{d}/raw_checkpoint"))
    raw_schema = spark.read.parquet(f"{d}/raw").schema
    IN.run_available_now(IN.stream_flat_feed(spark, kind, f"{d}/raw", raw_schema, f"{d}/flat", f"{d}/flat_checkpoint"))
    return spark.read.parquet(f"{d}/flat")


def flatten_market_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return _flat_feed(spark, source_dir, "market_feed", "market")


def flatten_ratings_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return _flat_feed(spark, source_dir, "ratings_feed", "ratings")


# Nightly build ----------------------------------------------------------------------------------
def nightly_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the source tests, then rebuild all models as tables; returns the build log."""
    from fundlake.plans.nightly import run_nightly_build

    return run_nightly_build(spark, source_dir, work_dir(spark, "nightly_build"))


RELEASE_DAYS = ("2025-12-31", "2026-02-02")


def publish_release(spark: SparkSession, source_dir: str, days: tuple[str, ...] = RELEASE_DAYS) -> DataFrame:
    """Publish the star schema and reports as of each day; returns the rows of each release's tables."""
    releases = Releases(spark, work_dir(spark, "releases"))
    for day in days:
        publish_day(spark, source_dir, releases, day)
    names, current = releases.names()
    counts = [
        releases.read(f"analytics/{t}", day).agg(
            F.lit(day).cast("date").alias("release_day"),
            F.lit(t).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.lit(day == current).alias("is_current"),
        )
        for day in names
        for t in MODEL_LAYERS["analytics"]
    ]
    return reduce(DataFrame.unionByName, counts)


def rebalance_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    m = FundModels(spark, source_dir)
    return A.rebalance_activity(m.fct_transactions, m.dim_investors)


def transaction_size_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.transaction_size_profile(FundModels(spark, source_dir).fct_transactions)


def fund_flows_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    m = FundModels(spark, source_dir)
    return A.fund_flows_by_channel(m.fct_transactions, m.dim_funds)


def holdings_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    holdings = collapse_versions(read_table(spark, source_dir, "fund_holdings"), "holding_id")
    return A.holdings_drift(holdings, holdings_from_transactions(spark, source_dir))


def fund_metadata_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return H.fund_metadata_history(read_table(spark, source_dir, "fund_metadata"))


# Gains and returns ------------------------------------------------------------------------------
def realized_gains(spark: SparkSession, source_dir: str) -> DataFrame:
    return PF.realized_gains(FundModels(spark, source_dir).stg_transactions)


def account_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    return PF.account_returns(FundModels(spark, source_dir).stg_account_balances)


def manager_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return PF.manager_attribution(FundModels(spark, source_dir).stg_nav_data, read_table(spark, source_dir, "funds"))


def nav_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    m = FundModels(spark, source_dir)
    return PF.nav_restatements(m.nav_landed, m.stg_nav_data, m.current("funds"), m.stg_transactions)
