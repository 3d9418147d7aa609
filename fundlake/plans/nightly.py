"""The nightly full rebuild: source tests, then every model as a table, in dependency order.

Each model is written once and later models read the written table instead
of recomputing it, so a shared model such as the fund dimension is computed
once per build. A build becomes the current release when all its tables are written.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake import DEFAULT_AS_OF, DEFAULT_RUN_TS
from fundlake.operators import quality as Q
from fundlake.plans.models import MODEL_LAYERS, FundModels
from fundlake.plans.releases import Releases, write_models


def run_nightly_build(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    as_of=DEFAULT_AS_OF,
    run_ts=DEFAULT_RUN_TS,
    stop_on_test_failure: bool = False,
    register_tables: bool = True,
    current_tables: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Write the test outcomes and all models as a new release under ``warehouse_dir``.

    ``Releases(spark, warehouse_dir).read("<schema>/<model>")`` reads a table of the current
    release; a build that breaks off leaves the one before.

    Returns one log row per step: step number, schema, name, rows written,
    seconds and status. Failing source tests are recorded; they stop the build
    only with ``stop_on_test_failure``. With ``register_tables`` the catalog tables
    ``<schema>.<model>`` are then pointed at the new release, one after the other.
    ``current_tables`` gives current rows maintained by ``CurrentRowsStore``s,
    which spares the build the collapse of those extract logs.
    """
    from fundlake.plans.jobs import _landed

    log = []
    releases = Releases(spark, warehouse_dir)
    name = str(as_of)
    folder = releases.new_folder(name)
    t0 = time.time()
    tests_path = f"{folder}/audit/quality_report"
    Q.quality_report(_landed(spark, source_dir)).write.parquet(tests_path)
    tests = spark.read.parquet(tests_path)
    failed = tests.where(F.col("status") == "fail").count()
    log.append((0, "audit", "quality_report", tests.count(), time.time() - t0, "fail" if failed else "pass"))
    if failed and stop_on_test_failure:
        return spark.createDataFrame(log, _LOG_SCHEMA)
    models = FundModels(spark, source_dir, as_of, run_ts, current_tables)
    for step, done in enumerate(write_models(models, folder), start=1):
        log.append((step, *done, "built"))
    releases.publish(name, folder)
    if register_tables:
        for schema, names in MODEL_LAYERS.items():
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema}")
            for model in names:
                _register(spark, schema, model, releases.path(f"{schema}/{model}", name))
    return spark.createDataFrame(log, _LOG_SCHEMA)


def _register(spark: SparkSession, schema: str, name: str, path: str) -> None:
    """Point the catalog table ``schema.name`` at a release's files (an external table)."""
    spark.sql(f"DROP TABLE IF EXISTS {schema}.{name}")
    spark.catalog.createTable(f"{schema}.{name}", path=path, source="parquet")


_LOG_SCHEMA = "step int, schema_name string, model string, row_count bigint, seconds double, status string"
