"""Keyed state from batches of changes: any order, size, repeat or break gives the same result."""

import random

import pytest
from pyspark.sql import functions as F

from fundlake.operators.reference_sql import reference_sql
from fundlake.session import work_dir
from fundlake.sources import files
from fundlake.sources.pointer import Pointer
from fundlake.sources.tables import read_table
from fundlake.streaming.accounts import PARTS, LiveAccounts
from fundlake.streaming.changes import change_stream
from fundlake.streaming.current import KeyedLog

from tests.compare import assert_same, duck


def test_keyed_log_equals_a_dictionary(spark):
    rng, rows = random.Random(1), "k long, v long"
    d, want = work_dir(spark, "keyed-log"), {}
    log = KeyedLog(spark, d, "k", spark.createDataFrame([], rows).schema)
    assert log.read().count() == 0
    for step in range(12):
        keys = rng.sample(range(60), 30 if step in (0, 6) else 4)
        new = {k: [step * 10 + i for i in range(rng.randrange(3))] for k in keys}
        want |= new
        log.replace(spark.createDataFrame([(k, v) for k, vs in new.items() for v in vs], rows), spark.createDataFrame([(k,) for k in keys], "k long"))
        assert sorted(map(tuple, log.read().collect())) == sorted((k, v) for k, vs in want.items() for v in vs)
    assert len(log.pointer.read()[1]) <= 6


def test_a_small_change_writes_little_and_a_broken_one_nothing(spark, monkeypatch):
    d = work_dir(spark, "keyed-log")
    base = spark.range(200_000).select(F.col("id").alias("k"), F.xxhash64("id").alias("v"))
    log = KeyedLog(spark, d, "k", base.schema)
    log.replace(base)
    size = lambda: spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(d).agg(F.sum("length")).first()[0]
    before = size()
    log.replace(base.limit(5).withColumn("v", F.lit(0).cast("long")))
    assert size() - before < before / 20 and log.read().where("v = 0").count() == 5
    with monkeypatch.context() as m:
        m.setattr(Pointer, "publish", lambda *a: (_ for _ in ()).throw(OSError("stopped before the pointer")))
        with pytest.raises(OSError):
            log.replace(base.withColumn("v", F.lit(0).cast("long")))
    assert log.read().where("v = 0").count() == 5 and log.read().count() == 200_000


def test_only_one_writer_publishes_a_number(spark):
    p = Pointer(spark, work_dir(spark, "pointer"))
    assert p.read() == (0, None) and p.publish({"a": 1}, 0) == 1
    with pytest.raises(RuntimeError, match="has changed"):
        p.publish({"a": 2}, 0)
    assert p.publish([3], 1) == 2 and p.read() == (2, [3]) and p.read(1) == (1, {"a": 1})
    assert len(files.list_files(spark, p.folder)) == len(p.numbers()) == 2


def test_live_accounts_from_shuffled_repeated_and_broken_batches(spark, odd, monkeypatch):
    d, con = work_dir(spark, "live"), duck(odd)
    tables = {t: read_table(spark, odd, t) for t in PARTS}
    live = LiveAccounts(spark, f"{d}/state", {t: df.schema for t, df in tables.items()})
    for table, rows in tables.items():
        parts = [rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(4)) == i) for i in range(4)]
        for i in (2, 0, 2, 3):  # the order has nothing to do with time, and one batch comes twice
            live.apply(table, parts[i])
        with monkeypatch.context() as m:
            m.setattr(live.rows[table].log, "replace", lambda *_: (_ for _ in ()).throw(OSError("stopped before the rows were saved")))
            with pytest.raises(OSError):
                live.apply(table, parts[1])
        live.apply(table, parts[1])
    assert_same(live.read(), con, reference_sql("live_account_snapshot"))
