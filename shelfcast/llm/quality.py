"""Quality rules: base counts of a text and how much it reads like trusted documents.

Each document's words and word pairs are hashed into a fixed number of buckets. One
multinomial over the buckets is counted from all distinct texts, another from trusted ones. A
document's score is the mean log ratio of the two over its own n-grams, so long and short
texts compare; documents under a fixed score are rejected. A text never counts in the numbers
that judge it, else every text would speak against itself unless it is trusted: texts fall into
folds by their hash, and each fold is judged by the counts of the others. Everything runs as
column expressions inside the JVM."""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.common import numbered, read, renamed, saved, words_of

RESULTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
           "base_failed", "score", "kept"]
FOLDS = 4


def repeated_words(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_repeat_words``: how many of ``_words`` lie in a three-word window that
    occurs at least twice in the text.

    Windows are compared by 64-bit hash. Where all differ, as in most texts, that is all. Otherwise
    sorting (hash, position) puts equal windows side by side, and the covered words are counted over
    the sorted positions. Each step is a column of its own, because an expression used inside a
    lambda would run again for every element."""
    return (
        docs.withColumn("_windows", F.transform(
            F.slice("_words", 1, F.greatest(F.size("_words") - 2, F.lit(0))),
            lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2))))
        .withColumn("_ranked", F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("at")))))
            .otherwise(F.array().cast("array<struct<h:bigint,at:int>>")))
        .withColumn("_at", F.sort_array(F.transform(F.filter(
            "_ranked", lambda x, i: F.coalesce(F.get("_ranked", i + 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get("_ranked", i - 1)["h"] == x["h"], F.lit(False))),
            lambda x: x["at"])))
        .withColumn("n_repeat_words", F.aggregate(F.transform(
            "_at", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("_at", i + 1) - p, F.lit(3)))),
            F.lit(0).cast("long"), lambda total, n: total + n)))


def base_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the word array ``_words`` and the base counts of each text."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = (
        docs.withColumn("_words", words_of(F.col(text)))
        .withColumn("_lines", lines)
        .withColumns({
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long")}))
    return repeated_words(counted)


def ngram_buckets(words: Column, buckets: int) -> Column:
    """Hash buckets of all words and all pairs of adjacent words."""
    pairs = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))),
                        lambda w, i: F.pmod(F.xxhash64(w, F.get(words, i + 1)), F.lit(buckets)))
    return F.concat(F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(buckets))), pairs)


def hashed(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with two hashes of the text, which tell texts apart, and its fold."""
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumns({"_h1": F.xxhash64(body), "_h2": F.xxhash64(body, F.lit(1))}).withColumn(
        "_fold", F.pmod("_h2", F.lit(FOLDS)).cast("int"))


def trusted_texts(docs: DataFrame, trusted: DataFrame, most: int, text: str, key: str) -> DataFrame:
    """Hashes of the texts of trusted documents (``_id``). At most ``most`` ids are used, taken in hash
    order, so they can be broadcast; the texts are stored, which tells later joins their size."""
    ids = (trusted.where("_id is not null").distinct()
           .orderBy(F.xxhash64("_id"), "_id").limit(most))
    known = docs.join(F.broadcast(ids), F.col(key) == F.col("_id"))
    return saved(hashed(known, text).select("_h1", "_h2").distinct(), "trusted-texts")


def bucket_counts(docs: DataFrame, trusted: DataFrame, buckets: int, text: str) -> list[list[list]]:
    """For all distinct texts and for the trusted ones among them: how often each bucket occurs, by
    fold. Equal texts meet within tasks first, so a text with many copies is no burden."""
    texts = (hashed(docs.select(text), text).groupBy("_h1", "_h2").agg(
        F.first(text).alias("text"), F.first("_fold").alias("fold"))
        .join(trusted.withColumn("trusted", F.lit(True)), ["_h1", "_h2"], "left"))
    grams = texts.withColumn("words", words_of(F.col("text"))).select(
        "fold", "trusted", F.explode(ngram_buckets(F.col("words"), buckets)).alias("bucket"))
    counts = [[[0] * buckets for _ in range(FOLDS)] for _ in range(2)]
    here = [F.col("fold") == fold for fold in range(FOLDS)]
    for row in grams.groupBy("bucket").agg(
            *[F.count_if(x) for x in here], *[F.count_if(x & F.col("trusted")) for x in here]).collect():
        for i, n in enumerate(row[1:]):
            counts[i // FOLDS][i % FOLDS][row.bucket] = n
    return counts


def log_ratios(counts: list[list[list]], prior: float) -> list[float]:
    """Log ratio of the trusted to all texts' share of each bucket, fold by fold, counted from the
    other folds. ``prior`` pseudo-counts in the proportions of all texts pull buckets with little
    evidence towards a ratio of one."""
    out = []
    for fold in range(FOLDS):
        every, good = ([sum(x) for x in zip(*(c for f, c in enumerate(part) if f != fold))]
                       for part in counts)
        share = sum(good) / max(sum(every), 1)
        out += [log((g + prior * share) / ((n + prior) * share)) if share else 0.0
                for n, g in zip(every, good)]
    return out


def quality_rules(docs: DataFrame, trusted: DataFrame, *, text: str = "text",
                  key: str = "doc_id", buckets: int = 1 << 16, prior: float = 20.0,
                  threshold: float = -0.1, min_words: int = 50, max_repeat_pct: int = 50,
                  max_trusted: int = 100_000) -> DataFrame:
    """Every document with its base counts, score and verdict.

    ``trusted`` has the keys of documents known to be good. A document is rejected
    (``kept`` false) when it has fewer than ``min_words`` words, when more than
    ``max_repeat_pct`` percent of its words lie in repeated three-word windows, or when its
    score is below ``threshold``. Null text counts as empty and fails; texts of any length are
    judged whole; repeated rows are judged alike, each on its own; a null key is never trusted;
    without any trusted document every score is 0, so only the base rules decide. An empty table
    gives an empty result. Input columns named like a result column are replaced; others stay."""
    names, trusted = docs.columns, trusted.select(F.col(f"`{key}`").alias("_id"))
    docs, text, key = numbered(docs), f"c{names.index(text)}", f"c{names.index(key)}"
    known = trusted_texts(docs, trusted, max_trusted, text, key)
    ratios = log_ratios(bucket_counts(docs, known, buckets, text), prior)
    # The ratios go into the plan as constants, a fixed number.
    table = F.split(F.lit(",".join(f"{x:.6g}" for x in ratios)), ",").cast("array<double>")
    judged = base_counts(hashed(docs, text), text).withColumn(
        "_grams", ngram_buckets(F.col("_words"), buckets))
    judged = (judged.withColumn("_sum", F.aggregate(
                "_grams", F.lit(0.0), lambda total, b: total + F.get(
                    table, (F.col("_fold") * buckets + b).cast("int"))))
              .withColumn("score", F.when(F.size("_grams") > 0, F.col("_sum") / F.size("_grams"))
                          .otherwise(F.lit(0.0)))
              .withColumn("base_failed", (F.col("n_words") < min_words) | (
                  100 * F.col("n_repeat_words") > max_repeat_pct * F.col("n_words")))
              # The row number is always there. Being nondeterministic, it keeps a caller's filter
              # on these columns above them; pushed below, it would repeat each array step.
              .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold)
                          & (F.monotonically_increasing_id() >= 0)))
    return renamed(judged, names, RESULTS)


def trusted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of the documents that reviewers labelled as good."""
    return read(spark, tables_dir, "labels").where("quality = 1").select("doc_id")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base counts and verdict of every document."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return quality_rules(docs, trusted_documents(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "score")
