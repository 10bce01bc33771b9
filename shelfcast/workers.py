"""Make this package importable in Python workers.

Grouped-map model fits run library code inside Python workers. When the package is not
installed on the executors, the driver ships a zip of it with ``addPyFile`` once per
Spark context."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="shelfcast-pyfiles-")
    archive = shutil.make_archive(os.path.join(staging, "shelfcast"), "zip",
                                  root_dir=os.path.dirname(pkg_dir),
                                  base_dir=os.path.basename(pkg_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
