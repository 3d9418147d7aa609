"""File round trips and streams: loads are exactly once across restarts, stream
results equal batch results, and the incremental refresh equals a full rebuild."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from fundlake.plans import jobs
from fundlake.plans.models import FundModels
from fundlake.sources.tables import read_table
from fundlake.streaming import changes as CH

from tests.compare import rows_of_spark


def fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_pending_changes_consumes_nothing(spark, sf001):
    a = jobs.pending_changes(spark, sf001).collect()
    b = jobs.pending_changes(spark, sf001).collect()
    assert sorted(a) == sorted(b) and len(a) == 3


def test_ledger_shows_what_is_pending(spark, odd):
    rows = jobs.file_ledger(spark, odd).collect()
    cutoff = dt.datetime(2026, 1, 1)
    assert {r.status for r in rows} == {"LOADED", "PENDING"}
    assert all((r.status == "LOADED") == (r.file_modified_at < cutoff) == (r.loaded_at is not None) for r in rows)
    assert all(r.rows_loaded == 0 for r in rows if r.status == "PENDING")
    nav = read_table(spark, odd, "nav_data")
    assert sum(r.rows_loaded for r in rows if r.feed == "nav") == nav.where(F.col("file_modified_at") < F.lit(cutoff).cast("timestamp")).count()
    whole = jobs.file_ledger(spark, odd, "2100-01-01")
    assert whole.where("status = 'PENDING'").count() == 0
    assert {r.feed: r.n for r in whole.groupBy("feed").agg(F.sum("rows_loaded").alias("n")).collect()} == {
        feed: read_table(spark, odd, table).count() for feed, table in jobs.FEEDS.items()
    }
    names = {}
    for r in sorted(rows, key=lambda r: r.file_modified_at):
        names.setdefault((r.feed, r.file_name), []).append(r.version_no)
    assert all(v == list(range(1, len(v) + 1)) for v in names.values()) and any(len(v) > 1 for v in names.values())


def test_flatten_stream_equals_batch(spark, sf001):
    stream = jobs.flatten_market_feed(spark, sf001).drop("load_timestamp")
    batch = FundModels(spark, sf001).market_flat.drop("load_timestamp", "element_position")
    assert rows_of_spark(stream) == rows_of_spark(batch)
    rs = jobs.flatten_ratings_feed(spark, sf001).drop("load_timestamp")
    rb = FundModels(spark, sf001).ratings_flat.drop("load_timestamp", "element_position")
    assert rows_of_spark(rs) == rows_of_spark(rb)


def test_streams_read_tables_stored_as_folders(spark, sf001):
    d = fresh()
    for t in (*CH.CHANGE_TABLES, "market_feed", "ratings_feed"):
        read_table(spark, sf001, t).repartition(3).write.parquet(f"{d}/{t}.parquet")
    got = jobs.change_stream(spark, d).drop("change_type")
    assert rows_of_spark(got) == rows_of_spark(read_table(spark, sf001, "fund_transactions"))
    for job in (jobs.flatten_market_feed, jobs.flatten_ratings_feed):
        assert rows_of_spark(job(spark, d).drop("load_timestamp")) == rows_of_spark(job(spark, sf001).drop("load_timestamp"))


@pytest.mark.parametrize("broken_write", [1, 2, 3])
def test_refresh_batch_cut_off_after_any_write_is_done_again(spark, odd, broken_write, monkeypatch):
    d = fresh()
    tx = read_table(spark, odd, "fund_transactions")
    models = FundModels(spark, odd)
    refresh = CH.IncrementalRefresh(spark, models, f"{d}/state", tx.schema)
    refresh.initialize()
    batch, writes = tx.withColumn("change_type", F.lit("INSERT")), []
    plain, prepare = refresh._write, refresh.current.prepare

    def cut_off():
        writes.append(1)
        if len(writes) == broken_write:
            raise RuntimeError("cut off")

    def prepared(rows):
        changed, previous, save = prepare(rows)
        return changed, previous, lambda: (cut_off(), save())

    monkeypatch.setattr(refresh, "_write", lambda *a: (plain(*a), cut_off()))
    monkeypatch.setattr(refresh.current, "prepare", prepared)
    with pytest.raises(RuntimeError):
        refresh.apply(batch)
    refresh.apply(batch)
    assert rows_of_spark(refresh.read_daily()) == rows_of_spark(models.agg_daily_fund_performance)
    assert rows_of_spark(refresh.read_fact()) == rows_of_spark(models.fct_transactions)


def test_current_rows_store_feeds_the_models(spark, odd):
    from fundlake.operators.versions import current_rows
    from fundlake.sources.tables import EXTRACT_KEYS
    from fundlake.streaming.current import CurrentRowsStore

    d = fresh()
    stores = {}
    for t in ("investors", "accounts", "fund_holdings"):
        log = read_table(spark, odd, t)
        store = CurrentRowsStore(spark, f"{d}/{t}", EXTRACT_KEYS[t], log.schema)
        for lo, hi in (("2000-01-01", "2025-01-01"), ("2025-01-01", "2100-01-01"), ("2000-01-01", "2100-01-01")):
            store.apply(log.where((F.col("extract_date") >= lo) & (F.col("extract_date") < hi)))
        assert rows_of_spark(store.read()) == rows_of_spark(current_rows(log, EXTRACT_KEYS[t]))
        stores[t] = store.read()
    maintained = FundModels(spark, odd, current_tables=stores)
    assert rows_of_spark(maintained.agg_portfolio_composition) == rows_of_spark(FundModels(spark, odd).agg_portfolio_composition)
