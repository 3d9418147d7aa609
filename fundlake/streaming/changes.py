"""Change streams over the raw tables and the incremental refresh built on them.

Only loads write the raw transaction, holding and balance tables, so their
change stream is the stream of appended rows, each an INSERT. A consumer owns
its checkpoint: a restart continues where it stopped, and two consumers each
see every row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundlake.functions import as_date
from fundlake.operators import intermediate as I
from fundlake.operators import reports as R
from fundlake.operators import staging as S
from fundlake.operators import star as M
from fundlake.operators.versions import current_rows
from fundlake.session import ensure_checkpoint_dir
from fundlake.streaming.current import CurrentRowsStore, KeyedLog


def change_stream(table_stream: DataFrame) -> DataFrame:
    """Rows appended to a raw table, columns unchanged, with change_type 'INSERT'."""
    return table_stream.withColumn("change_type", F.lit("INSERT"))


def stream_changes_to(table_stream: DataFrame, sink_dir: str, checkpoint: str):
    """A consumer writing the change stream to Parquet (the file sink commits each batch once)."""
    return (
        change_stream(table_stream)
        .writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )


def pending_changes(tables: dict[str, DataFrame], since) -> DataFrame:
    """Per table: rows extracted after ``since`` and their first and last extract date.

    A plain batch read, so it consumes nothing and does not move any consumer's
    checkpoint.
    """
    d = as_date(since)
    parts = []
    for name, df in tables.items():
        agg = df.where(F.col("extract_date") > d).agg(
            F.count(F.lit(1)).alias("pending_rows"),
            F.min("extract_date").alias("first_pending"),
            F.max("extract_date").alias("last_pending"),
        )
        parts.append(
            agg.select(
                F.lit(name).alias("table_name"),
                "pending_rows",
                (F.col("pending_rows") > 0).alias("has_pending"),
                "first_pending",
                "last_pending",
            )
        )
    return reduce(DataFrame.unionByName, parts)


class IncrementalRefresh:
    """Keep the transaction fact and the daily fund totals current from transaction changes.

    State, all Parquet under ``state_dir``:

    - ``current``: the current raw version of every transaction;
    - ``fact``: the transaction fact, by transaction id;
    - ``daily``: the daily fund totals, by date.

    Each adds folders of changed rows that readers see whole, so what a batch writes grows with
    the batch, and nothing is overwritten. A batch changes an id when it brings a newer version.
    The facts of the changed ids are replaced, and the totals of the dates of their old and new
    versions, so a late transaction for an old date updates that date. The current rows are
    saved last, so a batch that broke off anywhere is done again in full when it is
    replayed, and one that had finished changes nothing.

    ``models`` is a ``FundModels`` giving the other models as built. The
    lookups a batch needs (investor accounts, fund assignments, the fund and
    date dimensions and the NAV fact) are materialized once, on first use,
    instead of being recomputed from the sources for every batch.
    """

    def __init__(self, spark: SparkSession, models, state_dir: str, raw_schema: StructType):
        self.spark = spark
        ensure_checkpoint_dir(spark)
        self.m = models
        root = state_dir.rstrip("/")
        self.current = CurrentRowsStore(spark, f"{root}/current", "transaction_id", raw_schema)
        self.fact = KeyedLog(spark, f"{root}/fact", "transaction_id", models.fct_transactions.schema, "transaction_date")
        self.daily = KeyedLog(spark, f"{root}/daily", "date", models.agg_daily_fund_performance.schema)
        self._lookups: dict[str, DataFrame] = {}

    def _lookup(self, name: str) -> DataFrame:
        if name not in self._lookups:
            self._lookups[name] = getattr(self.m, name).checkpoint(eager=True)
        return self._lookups[name]

    def _write(self, table: KeyedLog, rows: DataFrame, keys: DataFrame | None = None) -> None:
        table.replace(rows, keys)

    def initialize(self) -> None:
        """Create the daily totals with no transactions; the other tables start empty."""
        none = self.m.fct_transactions.where(F.lit(False))
        self._write(self.daily, R.agg_daily_fund_performance(self.m.fct_daily_nav, none, self.m.dim_funds, self.m.dim_dates, self.m.run_ts))

    def read_fact(self) -> DataFrame:
        return self.fact.read()

    def read_daily(self) -> DataFrame:
        return self.daily.read()

    def apply(self, batch: DataFrame, batch_id: int | None = None) -> None:
        """Fold one batch of raw transaction rows into the state, fact and totals."""
        c = F.col
        raw = batch.select(*[x for x in batch.columns if x != "change_type"])
        changed, previous, save = self.current.prepare(raw)
        dates = [r[0] for r in changed.select("transaction_date").union(previous.select("transaction_date")).distinct().collect()]
        if not dates:
            return
        self._write(self.fact, self._fact_rows(changed), changed)
        fact_days = self.read_fact().where(c("transaction_date").isin(dates))
        nav_days = self._lookup("fct_daily_nav").where(c("nav_date").isin(dates))
        daily = R.agg_daily_fund_performance(nav_days, fact_days, self._lookup("dim_funds"), self._lookup("dim_dates"), self.m.run_ts)
        self._write(self.daily, daily)
        save()

    def _fact_rows(self, raw_current: DataFrame) -> DataFrame:
        m = self.m
        stg = S.stg_transactions(raw_current.withColumn("load_timestamp", F.col("extract_date").cast("timestamp_ntz")))
        enriched = I.int_transaction_enriched(
            stg, self._lookup("int_investor_accounts"), self._lookup("int_fund_manager_assignments"), m.run_ts
        )
        return M.fct_transactions(
            enriched, m.dim_investors, self._lookup("dim_funds"), self._lookup("dim_dates"), m.run_ts, conformed=True
        )

    def stream(self, changes: DataFrame, checkpoint: str):
        """The streaming writer that applies each micro-batch."""

        def each(batch: DataFrame, batch_id: int):
            self.apply(batch, batch_id)

        return changes.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)


CHANGE_TABLES = ("fund_transactions", "fund_holdings", "account_balances")


def change_stream_writers(
    spark: SparkSession, raw_root: str, sink_root: str, checkpoint_root: str, consumer: str, tables=CHANGE_TABLES
) -> dict:
    """One change-stream writer per raw table for one consumer, each with its own checkpoint.

    Raw tables are Parquet folders ``<raw_root>/<table>``; changes land in
    ``<sink_root>/<consumer>/<table>``. Start each with a trigger of choice.
    """
    from fundlake.schemas import LANDED_SCHEMAS, struct

    writers = {}
    for t in tables:
        stream = spark.readStream.schema(struct(LANDED_SCHEMAS[t])).option("recursiveFileLookup", "true").parquet(
            f"{raw_root.rstrip('/')}/{t}"
        )
        writers[t] = stream_changes_to(
            stream, f"{sink_root.rstrip('/')}/{consumer}/{t}", f"{checkpoint_root.rstrip('/')}/{consumer}/{t}"
        )
    return writers
