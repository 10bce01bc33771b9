"""Physical-plan properties that matter at scale: the jobs that SQL can express run entirely
in the JVM (no Python evaluation), and scans of the feed read only the columns a job needs
(the long free-text note column only where the job returns or profiles it)."""

from __future__ import annotations

import re

import pytest

from shelfcast.operators.sequences import sequence_features
from shelfcast.plans import feed
from tests.conftest import data_dir
from tests.test_reference_sql import jobs_with_sql

NOTE_READERS = {"scan_parquet", "impute_unknown", "column_profile"}
WRITERS = {"inventory_recommendations", "load_replenishment_settings", "upsert_current_stock",
           "sink_csv", "ingest_demand_lines", "clean_sales_upload", "prepare_sales",
           "stream_demand_lines", "stream_daily_units", "stream_stock_counts",
           "stream_stock_alerts", "cleaning_report", "promote_numeric",
           "lag_features", "rolling_means", "fill_nulls_ordered"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job,sql", [p for p in jobs_with_sql() if p.id not in WRITERS])
def test_no_python_and_pruned_scans(spark, job, sql):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "InPandas" not in plan
    for line in plan.splitlines():
        if "FileScan parquet" in line and "demand_lines" in line and \
                job.__name__ not in NOTE_READERS:
            assert "note#" not in line, line


def test_blocks_number_rows_once(spark):
    rows = spark.range(100).selectExpr("'a' as sku", "timestamp_seconds(id * 900) as at", "id as units")
    plan = _plan(sequence_features(rows, ["sku"], ["at"], "units", block_rows=10))
    assert plan.split("Initial Plan")[-1].count("row_number()") == 1


def test_quality_report_uses_more_tasks_for_more_rows(spark, monkeypatch):
    tables = data_dir("sf0.001")
    before = feed.feed_quality_report(spark, tables)
    rows = feed.scan_parquet(spark, tables).count()
    monkeypatch.setattr(feed, "QUALITY_TASK_ROWS", 50)
    got = feed.feed_quality_report(spark, tables)
    dealt = re.findall(r"hashpartitioning\((.*), (\d+)\), REPARTITION_BY_NUM", _plan(got))
    assert [(re.sub(r"#\d+L?", "", by), int(n)) for by, n in dealt] == [("line_id", -(-rows // 50))]
    assert sorted(got.collect()) == sorted(before.collect())
