"""Keyed tables that a stream keeps current.

The latest row of each key lives in the streaming query's own checkpointed state. Each
micro-batch appends the current rows of the keys it touched to a plain Parquet folder, and a
reader takes the latest row of each key. A micro-batch that runs again after a failure finds the
same state and appends equal rows, which changes no result, so nothing is ever overwritten."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.operators.versions import latest_per_key


def current_rows(stream: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The greatest row by ``order`` of every key seen so far, as a streaming aggregate. Rows
    that tie must be equal."""
    latest = F.max_by(F.struct(*stream.columns), F.struct(*order)).alias("_latest")
    return stream.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(latest).select("_latest.*")


def append_rows(rows: DataFrame, path: str) -> None:
    rows.write.mode("append").parquet(path)


def drain(writer: DataStreamWriter, checkpoint: str) -> None:
    """Run a streaming query until its source has no more data. A restart resumes after the last
    micro-batch that ``checkpoint`` holds as finished."""
    writer.option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start().awaitTermination()


def keep_current(changes: DataFrame, path: str, checkpoint: str) -> None:
    """Store what each micro-batch changes in ``changes``, a result of :func:`current_rows`."""
    drain(changes.writeStream.outputMode("update").foreachBatch(
        lambda rows, _: append_rows(rows, path)), checkpoint)


def set_aside(rows: DataFrame, path: str, checkpoint: str) -> None:
    """Store stream rows that a job does not accept, each once, through Spark's file sink."""
    drain(rows.writeStream.format("parquet").option("path", path), checkpoint)


def stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows stored at ``path``; none if nothing was stored yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def current_table(spark: SparkSession, path: str, schema: str, keys: Sequence[str],
                  order: Sequence[str]) -> DataFrame:
    """One row per key of a table stored by :func:`keep_current`."""
    return latest_per_key(stored(spark, path, schema), keys, [F.col(c).desc() for c in order])
