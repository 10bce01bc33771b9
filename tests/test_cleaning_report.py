"""Counts of the cleaning report that the shared tables do not exercise."""

from __future__ import annotations

from shelfcast.plans.upload import clean_sales


def test_a_number_beyond_double_range_counts_as_imputed(spark):
    rows = [(f"2024-01-{d:02d}", str(d)) for d in range(1, 29)] + [("2024-02-01", "1e999")]
    report = clean_sales(spark.createDataFrame(rows, "order_date string, units_sold string")).report
    assert [r.affected for r in report.where("step = 'imputed'").collect()] == [1]
