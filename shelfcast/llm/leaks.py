"""Benchmark passages inside training documents, found by winnowing.

The fingerprint of a passage is the least hash of the short word groups (grams) within it.
Neighbouring passages mostly share it, so a text keeps only a few fingerprints, and two texts
that share a passage always share one. Documents test theirs against a filter of the benchmark's,
whose size is bounded. Around each fingerprint found there, passages are then compared in full,
by 128-bit digests of their words. Only these few reach a shuffle."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.bloom import holds, places, two_pass_filters
from shelfcast.llm.common import join_groups, read, saved, shares
from shelfcast.workers import ship_package

# Words are runs of a-z, 0-9 and all bytes of characters beyond ASCII, after lower-casing A-Z.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
IN_WORD = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])
STEP = 0x9E3779B97F4A7C15
BACK = pow(STEP, -1, 1 << 64)
BYTE = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)
SLICE = 1 << 17  # words hashed at a time, which bounds memory for very long texts

FOUND = "array<struct<start:int,length:int,print:bigint,words:binary>>"


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return x ^ (x >> np.uint64(29))


def word_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, from running sums of weighted bytes."""
    out = np.empty(len(starts), np.uint64)
    for at in range(0, len(starts), SLICE):
        first = starts[at]
        a, b = starts[at:at + SLICE] - first, ends[at:at + SLICE] - first
        sums = np.zeros(b[-1] + 1, np.uint64)
        np.cumsum(BYTE[codes[first:first + b[-1]]] * powers(STEP, b[-1]), out=sums[1:])
        out[at:at + SLICE] = (sums[b] - sums[a]) * powers(BACK, a[-1] + 1)[a]
    return mixed(out)


def fingerprints(words: np.ndarray, length: int, gram: int) -> np.ndarray:
    """For every run of ``length`` words the least hash of the grams within it."""
    n = len(words) - length + 1
    gram = min(gram, length)
    if n <= 0:
        return np.empty(0, np.uint64)
    weights = powers(STEP, gram + 1)[1:]
    grams = mixed(sum(words[i:len(words) - gram + 1 + i] * weights[i] for i in range(gram)))
    least = grams[:n].copy()
    for i in range(1, length - gram + 1):
        np.minimum(least, grams[i:i + n], out=least)
    return least


def passages(texts: list, lengths: list[int], gram: int, filled) -> tuple[np.ndarray, pa.Array]:
    """Word counts of texts, and their passages of the given lengths whose fingerprint may be in
    the filter (all passages without a filter)."""
    written = [(t or "").encode() for t in texts]
    data = b"\n".join([*written, b""]).translate(LOWER)
    bounds = np.cumsum([0, *(len(t) + 1 for t in written)])
    codes = np.frombuffer(data, np.uint8)
    inside = np.concatenate([[False], IN_WORD[codes]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    first = np.searchsorted(starts, bounds)  # of each text, its first word
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    hashes = word_hashes(codes, starts, ends)
    found = []
    for length in lengths:
        prints = fingerprints(hashes, length, gram)
        maybe = owner[:len(prints)] == owner[length - 1:]
        if filled is not None and len(prints):
            new = np.flatnonzero(np.concatenate([[True], prints[1:] != prints[:-1]]))
            known = holds(filled, places(prints[new].view(np.int64), len(filled) * 8))
            maybe &= np.repeat(known, np.diff([*new, len(prints)]))
        at = np.flatnonzero(maybe)
        found += zip(owner[at].tolist(), at.tolist(), [length] * len(at),
                     prints[at].view(np.int64).tolist())
    found.sort()
    out = [[] for _ in texts]
    for text, at, length, fingerprint in found:
        words = b" ".join([data[a:b] for a, b in zip(starts[at:at + length].tolist(),
                                                     ends[at:at + length].tolist())])
        out[text].append((at - int(first[text]), length, fingerprint,
                          hashlib.blake2b(words, digest_size=16).digest()))
    kind = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()),
                               ("print", pa.int64()), ("words", pa.binary())]))
    return np.diff(first), pa.array(out, kind)


def with_passages(texts: DataFrame, lengths: list[int], gram: int, filled=None) -> DataFrame:
    """``texts`` (id, text) as row, id, n_words and found passages."""
    ship_package(texts.sparkSession)
    shared = texts.sparkSession.sparkContext.broadcast(filled)

    def find(batches):
        for batch in shares(batches, 128):
            n_words, found = passages(batch.column(2).to_pylist(), lengths, gram, shared.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(n_words, pa.int64()), found],
                names=["row", "id", "n_words", "found"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select(F.monotonically_increasing_id().alias("row"), "id", "text").mapInArrow(
        find, f"row bigint, id {kind}, n_words bigint, found {FOUND}")


def benchmark_passages(docs: DataFrame, items: DataFrame, *, text: str = "text",
                       key: str = "doc_id", item_text: str = "text", item_key: str = "item_id",
                       window: int = 10, gram: int = 5) -> DataFrame:
    """One row per document: key, n_words, n_hit, spans and items.

    A passage is ``window`` consecutive words of a benchmark item, or a whole item of fewer words.
    ``n_hit`` counts the document's words inside any occurrence of a passage, ``spans`` are these
    words as intervals of word numbers, and ``items`` the keys (as strings, sorted) of the items
    that occur. Null and empty texts have no words, and an item without words never occurs; texts
    may be of any length that fits a task. Repeated rows are judged each on its own; repeated item
    keys count once and a null one is left out of ``items``. An empty table of documents gives an
    empty result, without items nothing is hit. Other input columns are not carried."""
    whole = F.least("n_words", F.lit(window)) == F.col("passage.length")
    tests = saved(with_passages(
        items.select(F.col(f"`{item_key}`").cast("string").alias("id"),
                     F.col(f"`{item_text}`").alias("text")), list(range(1, window + 1)), gram)
        .select("id", "n_words", F.explode("found").alias("passage")).where(whole)
        .select("id", "passage.*"), "benchmark-passages")
    lengths = sorted(r.length for r in tests.select("length").distinct().collect())
    filled, _ = two_pass_filters(tests.select("print"), tests.count())
    texts = saved(with_passages(
        docs.select(F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").alias("text")), lengths, gram,
        filled), "document-passages")

    holders = saved(tests.groupBy("print", "words").agg(
        F.first("length").alias("length"), F.collect_set("id").alias("items")), "passage-items")
    hits = join_groups(
        texts.select("row", F.explode("found").alias("at")).select(
            "row", "at.start", (F.col("at.start") + F.col("at.length")).alias("end"), "at.words"),
        holders.select("words", "items"), "words", "row")
    # Overlapping passages of a text join into one span.
    before = Window.partitionBy("row").orderBy("start", "end")
    spans = (hits.withColumn("reach", F.max("end").over(before.rowsBetween(
                Window.unboundedPreceding, -1)))
             .withColumn("span", F.count(F.when(F.col("start") <= F.col("reach"), None).otherwise(1))
                         .over(before.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy("row", "span").agg(F.min("start").alias("start"), F.max("end").alias("end"),
                                         F.array_distinct(F.flatten(F.collect_set("items")))
                                         .alias("items"))
             .groupBy("row").agg(
                 F.sum(F.col("end") - F.col("start")).alias("n_hit"),
                 F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
                 F.sort_array(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")))
    return texts.select("row", "id", "n_words").join(spans, "row", "left").select(
        F.col("id").alias(key), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"), F.coalesce("items", F.array()).alias("items"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    found = benchmark_passages(read(spark, tables_dir, "documents"),
                               read(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "spans")
