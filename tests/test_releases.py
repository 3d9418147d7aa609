"""Releases that readers see whole."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from fundlake.plans import jobs
from fundlake.plans.models import MODEL_LAYERS
from fundlake.plans.releases import Releases, publish_day
from fundlake.session import work_dir


def test_going_back_replacing_and_breaking_off(spark):
    releases = Releases(spark, work_dir(spark, "releases"))

    def build(name, n, stop=False):
        folder = releases.new_folder(name)
        spark.range(n).write.parquet(f"{folder}/a/one")
        if stop:
            raise OSError("stopped between two tables")
        spark.range(n).write.parquet(f"{folder}/a/two")
        releases.publish(name, folder)

    seen = lambda name=None: (releases.read("a/one", name).count(), releases.read("a/two", name).count())
    build("mon", 1)
    old = releases.read("a/one")
    build("tue", 2)
    assert seen() == (2, 2) and seen("mon") == (1, 1)
    with pytest.raises(OSError):
        build("wed", 3, stop=True)
    assert seen() == (2, 2) and releases.names() == (["mon", "tue"], "tue")
    build("mon", 5)
    assert seen("mon") == (5, 5) and old.count() == 1 and releases.to_clean() == [] and len(releases.to_clean(-1)) == 1
    releases.use("tue")
    assert seen() == (2, 2)
    with pytest.raises(ValueError):
        releases.use("wed")


def test_a_release_holds_what_had_arrived(spark, odd):
    rows = jobs.publish_release(spark, odd).collect()
    counts = {(str(r.release_day), r.table_name): r.row_count for r in rows}
    assert len(rows) == len(counts) == 24 and {str(r.release_day) for r in rows if r.is_current} == {"2026-02-02"}
    assert {t for _, t in counts} == set(MODEL_LAYERS["analytics"])
    assert counts["2025-12-31", "fct_transactions"] < counts["2026-02-02", "fct_transactions"]
    assert counts["2025-12-31", "dim_dates"] == counts["2026-02-02", "dim_dates"] == 4017
    # Everything had arrived by then but what came later: the newest release equals a build over tables without that.
    model = jobs.FundModels(spark, odd, "2026-02-02", "2026-02-02 02:00:00", arrived_by="2026-02-02")
    late = model.raw("nav_data").where(F.col("file_modified_at") >= F.lit("2026-02-03").cast("timestamp")).count()
    assert late == 0 and counts["2026-02-02", "fct_daily_nav"] == model.fct_daily_nav.count()


def test_tables_that_one_fact_reads_are_not_written_for_a_release(spark, odd):
    releases = Releases(spark, work_dir(spark, "releases"))
    publish_day(spark, odd, releases, "2026-02-02")
    assert releases.read("intermediate/int_daily_fund_nav").count() > 0
    assert releases.read("analytics/fct_transactions").count() > 0
    assert releases.read("analytics/fct_account_balances").count() > 0
    for name in ("int_transaction_enriched", "int_account_daily_balances"):
        with pytest.raises(AnalysisException):
            releases.read(f"intermediate/{name}")
