"""The model graph over one folder of landed tables.

``FundModels`` exposes every model as a lazily built DataFrame. Models call one
another as plain functions, so a report is one logical plan from the Parquet
scans up and Catalyst prunes columns and pushes filters through all layers.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake import DEFAULT_AS_OF, DEFAULT_RUN_TS
from fundlake.functions import as_date
from fundlake.operators import intermediate as I
from fundlake.operators import reports as R
from fundlake.operators import staging as S
from fundlake.operators import star as M
from fundlake.operators.versions import current_rows
from fundlake.sources import feeds
from fundlake.sources.tables import (
    EXTRACT_KEYS,
    read_table,
    with_extract_load_time,
    with_feed_lineage,
)


class FundModels:
    """All models of one build, each computed on first use.

    ``as_of`` stands in for the current date and ``run_ts`` for the build time,
    so a build is reproducible.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        as_of=DEFAULT_AS_OF,
        run_ts=DEFAULT_RUN_TS,
        current_tables: dict[str, DataFrame] | None = None,
        arrived_by=None,
    ):
        self.spark = spark
        self.source_dir = source_dir
        self.as_of = as_of
        self.run_ts = run_ts
        # Current rows maintained elsewhere (for example by CurrentRowsStore), used instead of collapsing logs.
        self.current_tables = dict(current_tables or {})
        # Only extracts and files that had arrived by the end of this day count, if given.
        self.arrived_by = arrived_by

    # Landed inputs ---------------------------------------------------------
    def raw(self, name: str) -> DataFrame:
        rows = read_table(self.spark, self.source_dir, name)
        if self.arrived_by is None:
            return rows
        day = as_date(self.arrived_by)
        return rows.where(F.col("extract_date") <= day if name in EXTRACT_KEYS else F.to_date("file_modified_at") <= day)

    def current(self, name: str) -> DataFrame:
        """Current rows of an extract table (latest ``updated_at`` per key), with load time."""
        if name in self.current_tables:
            return with_extract_load_time(self.current_tables[name])
        return with_extract_load_time(current_rows(self.raw(name), EXTRACT_KEYS[name]))

    @cached_property
    def nav_landed(self) -> DataFrame:
        return with_feed_lineage(self.raw("nav_data"))

    @cached_property
    def metadata_landed(self) -> DataFrame:
        return with_feed_lineage(self.raw("fund_metadata"))

    @cached_property
    def market_flat(self) -> DataFrame:
        return feeds.flatten_market(self.raw("market_feed"))

    @cached_property
    def ratings_flat(self) -> DataFrame:
        return feeds.flatten_ratings(self.raw("ratings_feed"))

    # Staging ----------------------------------------------------------------
    @cached_property
    def stg_investors(self) -> DataFrame:
        return S.stg_investors(self.current("investors"), self.as_of)

    @cached_property
    def stg_accounts(self) -> DataFrame:
        return S.stg_accounts(self.current("accounts"), self.as_of)

    @cached_property
    def stg_transactions(self) -> DataFrame:
        return S.stg_transactions(self.current("fund_transactions"))

    @cached_property
    def stg_fund_holdings(self) -> DataFrame:
        return S.stg_fund_holdings(self.current("fund_holdings"))

    @cached_property
    def stg_account_balances(self) -> DataFrame:
        return S.stg_account_balances(self.current("account_balances"), self.as_of)

    @cached_property
    def stg_funds(self) -> DataFrame:
        return S.stg_funds(self.current("funds"), self.as_of)

    @cached_property
    def stg_fund_managers(self) -> DataFrame:
        return S.stg_fund_managers(self.current("fund_managers"), self.as_of)

    @cached_property
    def stg_nav_data(self) -> DataFrame:
        return S.stg_nav_data(self.nav_landed, self.as_of)

    @cached_property
    def stg_fund_metadata(self) -> DataFrame:
        return S.stg_fund_metadata(self.metadata_landed)

    @cached_property
    def stg_market_data(self) -> DataFrame:
        return S.stg_market_data(self.market_flat, self.as_of)

    @cached_property
    def stg_ratings_data(self) -> DataFrame:
        return S.stg_ratings_data(self.ratings_flat)

    # Intermediate -------------------------------------------------------------
    @cached_property
    def int_investor_accounts(self) -> DataFrame:
        return I.int_investor_accounts(self.stg_investors, self.stg_accounts, self.run_ts)

    @cached_property
    def int_fund_manager_assignments(self) -> DataFrame:
        return I.int_fund_manager_assignments(
            self.stg_funds, self.stg_fund_managers, self.stg_fund_metadata, self.stg_ratings_data, self.run_ts
        )

    @cached_property
    def int_transaction_enriched(self) -> DataFrame:
        return I.int_transaction_enriched(
            self.stg_transactions, self.int_investor_accounts, self.int_fund_manager_assignments, self.run_ts
        )

    @cached_property
    def int_account_daily_balances(self) -> DataFrame:
        return I.int_account_daily_balances(self.stg_account_balances, self.int_investor_accounts, self.run_ts)

    @cached_property
    def int_daily_fund_nav(self) -> DataFrame:
        return I.int_daily_fund_nav(
            self.stg_nav_data, self.int_fund_manager_assignments, self.stg_market_data, self.run_ts
        )

    @cached_property
    def int_fund_performance_metrics(self) -> DataFrame:
        return I.int_fund_performance_metrics(self.int_daily_fund_nav, self.as_of, self.run_ts)

    # Star schema --------------------------------------------------------------
    @cached_property
    def dim_dates(self) -> DataFrame:
        return M.dim_dates(self.spark, as_of=self.as_of, run_ts=self.run_ts)

    @cached_property
    def dim_investors(self) -> DataFrame:
        return M.dim_investors(self.stg_investors, self.run_ts)

    @cached_property
    def dim_funds(self) -> DataFrame:
        return M.dim_funds(self.int_fund_manager_assignments, self.run_ts)

    @cached_property
    def dim_fund_managers(self) -> DataFrame:
        return M.dim_fund_managers(self.stg_fund_managers, self.run_ts)

    @cached_property
    def fct_transactions(self) -> DataFrame:
        # Enriched transactions come from int_investor_accounts over stg_investors and from
        # int_fund_manager_assignments, the dimensions' own sources, and the calendar is a
        # contiguous range, so every lookup is computed in place.
        return M.fct_transactions(
            self.int_transaction_enriched,
            self.dim_investors,
            self.dim_funds,
            self.dim_dates,
            self.run_ts,
            conformed=True,
        )

    @cached_property
    def fct_daily_nav(self) -> DataFrame:
        return M.fct_daily_nav(self.int_daily_fund_nav, self.dim_funds, self.dim_dates, self.run_ts, conformed=True)

    @cached_property
    def fct_account_balances(self) -> DataFrame:
        return M.fct_account_balances(
            self.int_account_daily_balances, self.dim_investors, self.dim_dates, self.run_ts, conformed=True
        )

    # Reports ------------------------------------------------------------------
    @cached_property
    def agg_daily_fund_performance(self) -> DataFrame:
        return R.agg_daily_fund_performance(
            self.fct_daily_nav, self.fct_transactions, self.dim_funds, self.dim_dates, self.run_ts
        )

    @cached_property
    def agg_weekly_investor_activity(self) -> DataFrame:
        return R.agg_weekly_investor_activity(self.fct_transactions, self.dim_investors, self.dim_dates, self.run_ts)

    @cached_property
    def agg_customer_segmentation(self) -> DataFrame:
        return R.agg_customer_segmentation(
            self.dim_investors, self.fct_transactions, self.fct_account_balances, self.as_of, self.run_ts
        )

    @cached_property
    def agg_fund_manager_performance(self) -> DataFrame:
        return R.agg_fund_manager_performance(self.int_fund_performance_metrics, self.dim_fund_managers, self.run_ts)

    @cached_property
    def agg_portfolio_composition(self) -> DataFrame:
        return R.agg_portfolio_composition(
            self.stg_fund_holdings, self.int_investor_accounts, self.dim_funds, self.run_ts
        )


# Models in dependency order with the schema each is written to.
MODEL_LAYERS = {
    "staging": [
        "stg_investors",
        "stg_accounts",
        "stg_transactions",
        "stg_fund_holdings",
        "stg_account_balances",
        "stg_funds",
        "stg_fund_managers",
        "stg_nav_data",
        "stg_fund_metadata",
        "stg_market_data",
        "stg_ratings_data",
    ],
    "intermediate": [
        "int_investor_accounts",
        "int_fund_manager_assignments",
        "int_transaction_enriched",
        "int_account_daily_balances",
        "int_daily_fund_nav",
        "int_fund_performance_metrics",
    ],
    "analytics": [
        "dim_dates",
        "dim_investors",
        "dim_funds",
        "dim_fund_managers",
        "fct_transactions",
        "fct_daily_nav",
        "fct_account_balances",
        "agg_daily_fund_performance",
        "agg_weekly_investor_activity",
        "agg_customer_segmentation",
        "agg_fund_manager_performance",
        "agg_portfolio_composition",
    ],
}
