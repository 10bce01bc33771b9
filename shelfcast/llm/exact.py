"""Exact copies of texts, found by two-pass Bloom filtering.

The first pass fills a filter with all text digests and a second one with those it seemed to
hold already. The second pass tests each row against the second filter: a digest that it lacks
occurs once, so its row passes straight through. Only the few possibly repeated rows shuffle,
pre-aggregated, so a text that makes up a third of the corpus costs no task more than others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.bloom import might_hold, two_pass_filters
from shelfcast.llm.common import join_groups, numbered, read, renamed, saved
from shelfcast.workers import ship_package

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_digest(text):
    """SHA-256 of a text after lower-casing A-Z only; null counts as empty."""
    return F.unhex(F.sha2(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), 256))


def split_repeated(df: DataFrame, digests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``df`` (with ``_digest``) as rows whose text occurs once, and the possibly repeated."""
    ship_package(df.sparkSession)
    hashes = digests.select(F.xxhash64("_digest"))
    _, again = two_pass_filters(hashes, digests.count())
    marked = df.withColumn("_maybe", might_hold(df, again, F.xxhash64("_digest")))
    return marked.where("not _maybe").drop("_maybe"), marked.where("_maybe").drop("_maybe")


def exact_copies(docs: DataFrame, *, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: key, keep_id, group_size, kept and text_sha256.

    Texts are equal when identical after lower-casing A-Z. Of equal texts the row with the
    largest key stays; a null key is smaller than any other, and of rows that also share the
    key exactly one stays. Null text counts as empty. An empty table gives an empty result;
    other input columns are not carried."""
    rows = saved(docs.select(F.col(key).alias("_key"), text_digest(F.col(text)).alias("_digest"),
                             F.monotonically_increasing_id().alias("_row")), "text-digests")
    once, maybe = split_repeated(rows, rows)
    last = maybe.groupBy("_digest").agg(F.max(F.struct("_key", "_row")).alias("_last"),
                                        F.count("*").alias("group_size"))
    alone = once.withColumns({"keep_id": F.col("_key"), "group_size": F.lit(1).cast("long"),
                              "kept": F.lit(True)})
    groups = join_groups(maybe, last, "_digest", "_row").withColumns({
        "keep_id": F.col("_last._key"), "kept": F.col("_row") == F.col("_last._row")})
    return alone.unionByName(groups.drop("_last")).select(
        F.col("_key").alias(key), "keep_id", "group_size", "kept",
        F.lower(F.hex("_digest")).alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, *, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` without the rows that :func:`exact_copies` drops, columns unchanged.

    Each task first keeps only its own last row of every repeated text, so at most one text per
    group and task shuffles."""
    names = docs.columns
    docs, text, key = numbered(docs), f"c{names.index(text)}", f"c{names.index(key)}"
    rows = docs.withColumn("_digest", text_digest(F.col(text)))
    digests = saved(rows.select("_digest"), "text-digests")
    once, maybe = split_repeated(rows, digests)
    last = maybe.groupBy("_digest").agg(F.max_by(
        F.struct(*docs.columns), F.struct(F.col(key), F.col(text))).alias("_row"))
    return renamed(once.drop("_digest").unionByName(last.select("_row.*")), names)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among all documents."""
    return exact_copies(read(spark, tables_dir, "documents"))
