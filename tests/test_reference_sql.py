"""Every job that has reference SQL beside its code must return the same rows as that SQL run
by DuckDB over the same tables: on the smallest scale and on the table set with nulls,
repeated rows and repeated keys."""

from __future__ import annotations

import importlib
import inspect

import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_for

MODULES = ["shelfcast.plans.demand", "shelfcast.plans.explore", "shelfcast.plans.inventory",
           "shelfcast.plans.insights", "shelfcast.plans.features", "shelfcast.plans.forecast",
           "shelfcast.plans.feed", "shelfcast.plans.upload", "shelfcast.streaming.demand",
           "shelfcast.streaming.stock", "shelfcast.plans.planning",
           "shelfcast.plans.stock_moves", "shelfcast.plans.shelves", "shelfcast.plans.settings",
           "shelfcast.plans.pricing", "shelfcast.plans.stock_book"]


def jobs_with_sql():
    found = []
    for name in MODULES:
        mod = importlib.import_module(name)
        for attr, value in vars(mod).items():
            if attr.endswith("_SQL") and isinstance(value, str):
                fn = getattr(mod, attr[:-4].lower(), None)
                if fn is not None and inspect.isfunction(fn):
                    found.append(pytest.param(fn, value, id=f"{attr[:-4].lower()}"))
    return found


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", jobs_with_sql())
def test_job_matches_reference_sql(spark, job, sql, dataset):
    tables = data_dir(dataset)
    got = job(spark, tables)
    want = duck_for(tables).execute(sql)
    assert got.columns == [column[0] for column in want.description]
    assert_same_rows(got.collect(), want.fetchall())
