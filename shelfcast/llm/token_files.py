"""Token-id files: flat unsigned integers with 64-bit document offsets, memory-mapped.

Documents are range-partitioned by key. Each partition becomes three flat files: ``.ids`` (all
token ids, unsigned 16 or 32-bit), ``.offsets`` (where each document starts and the last ends,
64-bit) and ``.keys`` (64-bit document keys). A manifest adds up the partitions' counts, which
gives every partition's first document and first token in the whole corpus."""

from __future__ import annotations

import os
import zlib
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.common import read, shares
from shelfcast.llm.tokens import word_tokenizer
from shelfcast.session import job_dir

MANIFEST = ("part int, width int, documents long, null_keys long, tokens long, "
            "first_document long, first_token long")


def mounted(folder: str) -> str:
    """The local path of a shared folder. Memory mapping needs one that every machine mounts."""
    parts = urlparse(folder)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"token files need a mounted folder, not {folder}")
    return unquote(parts.path)


def write_token_files(docs: DataFrame, folder: str, *, end: int = 2, vocabulary: int = 49_408,
                      tokenizer: str | None = None, text: str = "text", key: str = "doc_id"
                      ) -> DataFrame:
    """Write all documents in ascending key order and return the manifest, also kept as
    Parquet in ``folder``/manifest.

    A document is its text's ids and then ``end``. Null text is empty; null keys come first;
    rows with equal keys follow each other, ordered by text; an empty table writes no token
    file. A task writes under a name of its own attempt and renames at the end, so lost or
    repeated attempts leave no half file."""
    load = word_tokenizer(docs.sparkSession, tokenizer)
    to = mounted(folder)
    kind = "<u2" if vocabulary <= 1 << 16 else "<u4"

    def write(batches):
        words, task = load(), TaskContext.get()
        name = os.path.join(to, f"part-{task.partitionId():06d}")
        own = f"{name}.attempt-{task.taskAttemptId()}"
        keys, offsets, nulls, tokens = [], [0], 0, 0
        os.makedirs(to, exist_ok=True)
        with open(f"{own}.ids", "wb") as out:
            for batch in shares(batches):
                for k, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    ids = words.text_ids(text, end)
                    out.write(ids.astype(kind).tobytes())
                    tokens += len(ids)
                    nulls += k is None
                    keys.append(k or 0)
                    offsets.append(tokens)
        np.array(offsets, "<i8").tofile(f"{own}.offsets")
        np.array(keys, "<i8").tofile(f"{own}.keys")
        for part in ("ids", "offsets", "keys"):
            os.replace(f"{own}.{part}", f"{name}.{part}")
        if keys:
            row = [task.partitionId(), int(kind[2]), len(keys), nulls, tokens]
            yield pa.RecordBatch.from_arrays([
                *(pa.array([x], pa.int32()) for x in row[:2]),
                *(pa.array([x], pa.int64()) for x in row[2:])],
                names=["part", "width", "documents", "null_keys", "tokens"])

    ordered = (docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
               .repartitionByRange("key").sortWithinPartitions("key", "text"))
    before = Window.partitionBy().orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = ordered.mapInArrow(
        write, "part int, width int, documents long, null_keys long, tokens long")
    counts.withColumns({
        "first_document": F.coalesce(F.sum("documents").over(before), F.lit(0)),
        "first_token": F.coalesce(F.sum("tokens").over(before), F.lit(0)),
    }).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the files: key, start (tokens before it), n_tokens and ids_crc32 (over
    little-endian unsigned 32-bit ids), read through memory maps, one task for each part."""
    at = mounted(folder)

    def scan(batches):
        for part in (row for batch in batches for row in batch.to_pylist()):
            name = os.path.join(at, f"part-{part['part']:06d}")
            ids = np.memmap(f"{name}.ids", f"<u{part['width']}", "r")
            offsets = np.memmap(f"{name}.offsets", "<i8", "r")
            keys = np.memmap(f"{name}.keys", "<i8", "r")
            for lo in range(0, len(keys), 4096):
                hi = min(lo + 4096, len(keys))
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys[lo:hi], mask=np.arange(lo, hi) < part["null_keys"]),
                    pa.array(offsets[lo:hi] + part["first_token"]),
                    pa.array(offsets[lo + 1:hi + 1] - offsets[lo:hi]),
                    pa.array([zlib.crc32(ids[offsets[i]:offsets[i + 1]].astype("<u4").tobytes())
                              for i in range(lo, hi)], pa.int64())],
                    names=["key", "start", "n_tokens", "ids_crc32"])

    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        scan, "key long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, then list the documents from the files."""
    folder = job_dir(spark, "token-files")
    write_token_files(read(spark, tables_dir, "documents"), folder)
    return read_token_files(spark, folder).withColumnRenamed("key", "doc_id")
