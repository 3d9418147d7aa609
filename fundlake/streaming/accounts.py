"""What each account is doing now, kept up to date from three change streams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundlake.streaming.current import CurrentRowsStore, KeyedLog


def _activity(transactions: DataFrame) -> DataFrame:
    done = F.col("transaction_status") == "COMPLETED"
    return transactions.groupBy("account_id").agg(
        F.count_if(done).alias("completed_transactions"), F.max(F.when(done, F.col("transaction_date"))).alias("last_transaction_date")
    )


def _holdings(holdings: DataFrame) -> DataFrame:
    held = F.col("units_held") > 0
    value = F.sum(F.when(held, F.col("current_value")))
    return holdings.groupBy("account_id").agg(
        F.count_if(held).alias("open_holdings"), F.coalesce(value, F.lit(0)).cast("decimal(25,2)").alias("holdings_value")
    )


def _balance(balances: DataFrame) -> DataFrame:
    latest = F.max(F.struct("balance_date", "balance_id", "closing_balance"))
    return balances.groupBy("account_id").agg(latest.alias("b")).select("account_id", "b.balance_date", "b.closing_balance")


#: Per change stream: the id, the columns that count, and what an account's current rows come to.
PARTS: dict[str, tuple[str, list[str], Callable[[DataFrame], DataFrame]]] = {
    "fund_transactions": ("transaction_id", ["transaction_status", "transaction_date"], _activity),
    "fund_holdings": ("holding_id", ["units_held", "current_value"], _holdings),
    "account_balances": ("balance_id", ["balance_date", "closing_balance"], _balance),
}


class LiveAccounts:
    """Activity, holdings value and balance of each account, from changes in any order.

    State under ``root``, for each of the three streams: the current version of every row, and
    what they come to per account. A batch that brings newer versions works out anew only the
    accounts that these rows belong to or belonged to. Older and repeated versions change nothing.
    The row versions are saved last, so a batch that broke off anywhere is done again in full.
    The streams share no state and may run side by side.
    """

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, StructType]):
        self.rows: dict[str, CurrentRowsStore] = {}
        self.totals: dict[str, KeyedLog] = {}
        for table, (key, columns, total) in PARTS.items():
            schema = StructType([schemas[table][c] for c in (key, "account_id", *columns, "updated_at")])
            self.rows[table] = CurrentRowsStore(spark, f"{root}/{table}/rows", key, schema)
            totals = total(spark.createDataFrame([], schema)).schema
            self.totals[table] = KeyedLog(spark, f"{root}/{table}/accounts", "account_id", totals)

    def apply(self, table: str, batch: DataFrame) -> None:
        """Take in one batch of rows appended to ``table``."""
        store = self.rows[table]
        changed, previous, save = store.prepare(batch)
        accounts = changed.select("account_id").union(previous.select("account_id")).distinct()
        if accounts.isEmpty():
            return
        others = store.read().join(accounts, "account_id", "left_semi").join(changed.select(store.key), store.key, "left_anti")
        self.totals[table].replace(PARTS[table][2](others.unionByName(changed)), accounts)
        save()

    def stream(self, table: str, changes: DataFrame, checkpoint: str):
        """A streaming writer that takes in each micro-batch of ``table``'s change stream."""

        def each(batch: DataFrame, batch_id: int):
            self.apply(table, batch)

        return changes.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)

    def read(self) -> DataFrame:
        """One row per account with any current row."""
        activity, holdings, balances = (self.totals[t].read() for t in PARTS)
        return activity.join(holdings, "account_id", "full").join(balances, "account_id", "full").select(
            "account_id",
            F.coalesce("completed_transactions", F.lit(0)).alias("completed_transactions"),
            "last_transaction_date",
            F.coalesce("open_holdings", F.lit(0)).alias("open_holdings"),
            F.coalesce("holdings_value", F.lit(0)).cast("decimal(25,2)").alias("holdings_value"),
            "balance_date",
            "closing_balance",
        )
