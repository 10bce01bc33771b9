"""File scans and sinks: headed CSV with missing-value tokens, JSON Lines, Parquet tables.

Writers never delete: every job writes into a fresh folder of its own run (see
``shelfcast.session.job_dir``); an existing target makes the write fail instead of
overwriting someone else's data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.functions.text import MISSING_TOKENS, null_missing_tokens
from shelfcast.session import job_dir


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                rebalance: bool = True) -> str:
    """Write ``df`` as a Parquet table (optionally partitioned) and return its path. Pass
    ``rebalance=False`` when ``df`` is already laid out (e.g. rebalanced and sorted)."""
    w = (_by_partition(df, partition_by) if rebalance else df).write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a fresh job folder and read back, so that several later steps
    neither recompute it nor depend on the executors that made it."""
    path = write_table(df, job_dir(df.sparkSession, job))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _by_partition(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Before a partitioned write, rebalance on the partition columns: each value's rows meet
    in few tasks (files per value stay few instead of one per task), small values are
    packed together and a large value is split by AQE into files of the advisory size."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = (),
              rebalance: bool = True) -> str:
    """UTF-8 CSV with a header line and no index column. Values holding commas, quotes, tabs
    or line breaks are quoted; null is an empty field; dates are ``yyyy-MM-dd`` and
    timestamps ISO-8601 with microseconds and offset. Pass ``rebalance=False`` when ``df`` is
    already laid out."""
    w = ((_by_partition(df, partition_by) if rebalance else df).write.mode("errorifexists")
         .option("header", True).option("encoding", "UTF-8")
         .option("quoteAll", False).option("escape", '"')
         .option("nullValue", "").option("emptyValue", '""')
         .option("dateFormat", "yyyy-MM-dd")
         .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if partition_by:
        # Each task moves its own files into place. By default the driver moves all of them, one by
        # one, after the last task, which takes longest with a folder per value.
        w = w.partitionBy(*partition_by).option("mapreduce.fileoutputcommitter.algorithm.version", 2)
    w.csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             missing_tokens: Sequence[str] | None = MISSING_TOKENS, multi_line: bool = True
             ) -> DataFrame:
    """Read a headed CSV folder or file. With no schema every column is text. Fields that
    are empty or exactly a missing-value token (case-sensitive, untrimmed) become null;
    padding and embedded line breaks are kept. Where no value holds a line break, pass
    ``multi_line=False``: a large file is then read by several tasks instead of one."""
    reader = (spark.read.option("header", True).option("encoding", "UTF-8")
              .option("multiLine", multi_line).option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("mode", "FAILFAST"))
    if schema is not None:
        reader = reader.schema(schema).option("dateFormat", "yyyy-MM-dd").option(
            "timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        df = reader.csv(path)
    else:
        df = reader.option("inferSchema", False).csv(path)
    if missing_tokens is None:
        return df
    string_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.select(*[
        null_missing_tokens(F.col(c), missing_tokens).alias(c) if c in string_cols else F.col(c)
        for c in df.columns
    ])


def write_json_lines(df: DataFrame, path: str) -> str:
    """JSON Lines, one object per row; timestamps ISO-8601 with microseconds and offset."""
    (df.write.mode("errorifexists")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .option("ignoreNullFields", True).json(path))
    return path


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON Lines (or a multi-line JSON document of records with ``multi_line``) with a
    declared schema; absent keys read as null."""
    return (spark.read.schema(schema)
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
            .option("mode", "FAILFAST").json(path))


def read_json_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read one JSON document holding an array of records (not splittable; for small
    exports), with a declared schema."""
    return (spark.read.schema(schema).option("multiLine", True)
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
            .option("mode", "FAILFAST").json(path))
