"""Streaming jobs survive a stop and restart and end in the same state as the batch jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfcast.plans.feed import CURATED_COLUMNS, curate
from shelfcast.operators.inventory import current_stock_table
from shelfcast.sources.tables import read_table
from shelfcast.streaming import demand as sd
from shelfcast.streaming import stock as ss
from shelfcast.streaming import tables
from tests.conftest import data_dir


def _stage(df, order_col, landing, parts=6):
    """Write the table as two delivery stages of several files each, in delivery order."""
    ranked = df.withColumn("_half", F.ntile(2).over(Window.orderBy(order_col)))
    first = ranked.where("_half = 1").drop("_half")
    second = ranked.where("_half = 2").drop("_half")
    first.repartitionByRange(parts, order_col).write.parquet(os.path.join(landing, "stage1"))
    return second.repartitionByRange(parts, order_col)


@pytest.mark.parametrize("files_per_batch", [2, 5])
def test_curated_stream_restarts_to_batch_result(spark, scratch, files_per_batch):
    feed = read_table(spark, data_dir("odd"), "demand_lines")
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    rest = _stage(feed, "ingested_at", landing)
    source = os.path.join(landing, "*")
    sd.curated_lines_stream(spark, source, work, files_per_batch)
    rest.write.parquet(os.path.join(landing, "stage2"))
    sd.curated_lines_stream(spark, source, work, files_per_batch)
    # the whole feed delivered again, invalid lines included: no change
    feed.write.parquet(os.path.join(landing, "again"))
    lines = sd.curated_lines_stream(spark, source, work, files_per_batch)
    got = sd.valid_lines(lines)
    want = curate(feed).where("quarantine_reason IS NULL").select(*CURATED_COLUMNS)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert sd.quarantined_lines(lines).count() == curate(feed).where(
        "quarantine_reason IS NOT NULL").count() > 0


@pytest.mark.parametrize("files_per_batch", [2, 5])
def test_daily_units_stream_matches_batch(spark, scratch, files_per_batch):
    feed = read_table(spark, data_dir("odd"), "demand_lines")
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    rest = _stage(feed, "ingested_at", landing)
    source = os.path.join(landing, "*")
    sd.daily_units_stream(spark, source, work, files_per_batch)
    rest.write.parquet(os.path.join(landing, "stage2"))
    got, late = sd.daily_units_stream(spark, source, work, files_per_batch)
    on_time = feed.where((F.unix_micros("ingested_at") - F.unix_micros("sold_at"))
                         <= sd.LATE_AFTER_SECONDS * 1_000_000)
    want = curate(on_time).where("quarantine_reason IS NULL").groupBy("sku", "sale_date").agg(
        F.sum("units_sold").cast("long").alias("units"), F.count(F.lit(1)).alias("lines"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    n_late = feed.count() - on_time.count()
    assert sd.late_record_counts(late).agg(F.sum("late_records")).first()[0] == n_late


def test_stock_stream_restarts_to_batch_result(spark, scratch):
    counts = read_table(spark, data_dir("odd"), "stock_counts")
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    rest = _stage(counts, "loaded_at", landing)
    source = os.path.join(landing, "*")
    ss.current_stock_stream(spark, source, work, files_per_batch=2)
    rest.write.parquet(os.path.join(landing, "stage2"))
    got, quarantine = ss.current_stock_stream(spark, source, work, files_per_batch=2)
    want = current_stock_table(counts)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert quarantine.count() == counts.where("on_hand IS NULL").count()


def test_stock_alerts_restart_with_the_policy_of_the_first_start(spark, scratch):
    folder = data_dir("odd")
    first = ss.stream_stock_alerts(spark, folder, scratch + "/work").collect()
    again = ss.stream_stock_alerts(spark, folder, scratch + "/work").collect()
    assert first and sorted(map(str, first)) == sorted(map(str, again))


def test_daily_units_replay_of_a_half_finished_batch(spark, scratch, monkeypatch):
    """The stream dies after its first batch has stored its lines and before the batch is
    finished; the replay stores them again, and each must count once."""
    source = data_dir("sf0.001") + "/demand_lines.parque*"
    append_rows = tables.append_rows

    def dies(rows, path):
        append_rows(rows, path)
        raise RuntimeError("stopped by the test")

    monkeypatch.setattr(tables, "append_rows", dies)
    with pytest.raises(Exception, match="stopped by the test"):
        sd.daily_units_stream(spark, source, scratch + "/work")
    monkeypatch.undo()
    got, late = sd.daily_units_stream(spark, source, scratch + "/work")
    want, late_once = sd.daily_units_stream(spark, source, scratch + "/fresh")
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert late.count() == late_once.count() > 0
    stored = spark.read.parquet(scratch + "/work/counted_lines")
    assert stored.count() == 2 * stored.select("line_id").distinct().count()


def test_a_stream_without_files_gives_empty_tables(spark, scratch):
    source = scratch + "/landing"
    read_table(spark, data_dir("odd"), "stock_counts").where("false").write.parquet(source)
    current, quarantine = ss.current_stock_stream(spark, source, scratch + "/work")
    assert current.count() == quarantine.count() == 0
