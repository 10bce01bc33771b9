"""Mixing a corpus to target weights with soft domain membership.

A classifier learned from labelled documents gives every document a probability for each
domain. Each document then gets a nonnegative rate, the number of times it should occur, such
that the expected tokens of each domain meet their targets. The rates solve a least-squares
problem over all documents by projected gradient steps: a step needs only the domains' totals,
one distributed sum, and a document's rate follows from its own probabilities."""

from __future__ import annotations

import warnings

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.common import numbered, read, renamed, saved
from shelfcast.llm.tokens import word_tokenizer

IDS = 1 << 16  # rows of the table of word pieces; ids of larger vocabularies share rows
RESULTS = ["_domain", "_tokens", "_posterior", "_rate", "_copies"]


def teaching_texts(labelled: DataFrame, most: int, text: str, domain: str
                   ) -> tuple[list[str], DataFrame]:
    """All labelled domains, and distinct texts (d, t) of each, about ``most`` in all.

    Each domain gives an even share, at least one text, chosen by hash."""
    rows = labelled.where(F.col(text).isNotNull() & F.col(domain).isNotNull()).select(
        F.col(text).alias("t"), F.col(domain).cast("string").alias("d")).withColumn(
        "h", F.xxhash64("t"))
    hashes = saved(rows.select("d", "h").distinct(), "labelled-texts")
    sizes = hashes.groupBy("d").agg(F.count("*").alias("n"), F.min("h").alias("first"))
    names = sorted(r.d for r in sizes.select("d").collect())
    share = max(1, most // max(1, len(names)))
    # Hashes are spread evenly, so this part of their range holds about ``share`` texts.
    chosen = hashes.join(F.broadcast(sizes), "d").where(
        (F.col("h") == F.col("first"))
        | (F.pmod("h", F.lit(1 << 30)) < share * (1 << 30) / F.col("n"))).select("d", "h")
    return names, rows.join(F.broadcast(chosen), ["d", "h"]).groupBy("d", "h").agg(
        F.min("t").alias("t")).select("d", "t")


def fit_domains(names: list[str], taught: DataFrame, tokenizer) -> np.ndarray:
    """A table of log token probabilities, one row per token id and one column per domain.

    Tokens are counted on the executors; the driver gets one number per domain and id."""
    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        words = tokenizer()
        return pd.Series([(words.text_ids(t, 0)[:-1] % IDS).astype(np.int32) for t in texts],
                         dtype=object)

    found = taught.select("d", F.explode(ids("t")).alias("id")).groupBy("d", "id").count().toArrow()
    counts = np.full((IDS, max(len(names), 1)), 0.1)
    place = {name: n for n, name in enumerate(names)}
    counts[found["id"].to_numpy(), [place[d] for d in found["d"].to_pylist()]] += found["count"].to_numpy()
    return np.log(counts / counts.sum(axis=0)).astype(np.float32)


def memberships(docs: DataFrame, table: np.ndarray, text: Column, evidence: int, tokenizer) -> Column:
    """Each text's number of tokens and its probability for each domain, with even priors. The mean
    log probability of its tokens counts as at most ``evidence`` tokens, which keeps long texts'
    membership soft."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("tokens long, posterior array<double>")
    def member(texts: pd.Series) -> pd.DataFrame:
        table, words, sizes, found = shared.value, tokenizer(), [], []
        for text in texts:
            at = words.text_ids(text, 0)[:-1] % IDS
            z = table[at].mean(axis=0) * min(len(at), evidence) if len(at) else table[0] * 0
            odds = np.exp((z - z.max()).astype(np.float64))
            sizes.append(len(at))
            found.append(odds / odds.sum())
        return pd.DataFrame({"tokens": pd.Series(sizes, dtype="int64"),
                             "posterior": pd.Series(found, dtype=object)})

    return member(text)


def softened_targets(tokens: list[float], power: float) -> list[float]:
    """Token targets with shares in proportion to tokens ** ``power``, as small as they can be
    without any domain shrinking."""
    shares = [t ** power for t in tokens]
    scale = max((t / s for t, s in zip(tokens, shares) if s), default=0)
    return [s * scale for s in shares]


def fitted_rates(members: DataFrame, targets: list[float], lowest: float, rounds: int,
                 close: float) -> Column:
    """The rate of each document as an expression over its ``posterior``.

    ``members`` has tokens and posterior. A step moves each rate against the domains' relative
    gaps, weighted by membership, and cuts it off at ``lowest``. Steps of length one never
    overshoot, as memberships add up to one. Ends when all gaps are under ``close``; a warning names
    the largest gap when ``rounds`` steps did not get there, as with targets below ``lowest``."""
    rate = F.lit(1.0)
    sizes = None
    for _ in range(rounds):
        got = members.agg(*[F.coalesce(F.sum(F.col("tokens") * rate * F.get("posterior", F.lit(d))),
                                       F.lit(0.0)) for d in range(len(targets))]).first()
        sizes = sizes or [max(x, 1e-9) for x in got]
        gaps = [(x - t) / s for x, t, s in zip(got, targets, sizes)]
        worst = max((abs(x - t) / max(t, 1e-9) for x, t in zip(got, targets)), default=0)
        if worst < close:
            break
        move = sum((F.get("posterior", F.lit(d)) * F.lit(g) for d, g in enumerate(gaps)), F.lit(0.0))
        rate = F.greatest(F.lit(lowest), rate - move)
    else:
        warnings.warn(f"a domain is still {worst:.1%} off its target after {rounds} steps")
    return rate


def rated(docs: DataFrame, labelled: DataFrame, *, weights: dict[str, float] | None = None,
          power: float = 0.7, lowest: float = 0.0, max_labelled: int = 4000, evidence: int = 20,
          rounds: int = 40, close: float = 0.001, text: str = "text", key: str = "doc_id",
          domain: str = "domain", tokenizer_path: str | None = None) -> DataFrame:
    """Numbered columns of ``docs`` and the result columns of :func:`mixing_rates`."""
    tokenizer = word_tokenizer(docs.sparkSession, tokenizer_path)
    names, taught = teaching_texts(labelled, max_labelled, text, domain)
    table = fit_domains(names, taught, tokenizer)
    unknown = sorted(d for d, w in (weights or {}).items() if w > 0 and d not in names)
    if unknown:
        raise ValueError(f"no labelled text for the weighted domains {unknown}")
    text, key = f"c{docs.columns.index(text)}", f"c{docs.columns.index(key)}"
    docs = numbered(docs)
    chance = F.pmod(F.xxhash64(F.col(key), F.length(F.coalesce(F.col(text), F.lit("")))),
                    F.lit(1 << 20)) / (1 << 20)
    # Each text is read by the tokenizer once; everything after starts from these rows.
    judged = saved(docs.withColumns({
        "_chance": chance, "_in": memberships(docs, table, F.col(text), evidence, tokenizer)})
        .select(*docs.columns, "_chance", F.col("_in.tokens").alias("_tokens"), "_in.posterior"),
        "memberships")
    rate = F.lit(1.0)
    if names:
        members = judged.select(F.col("_tokens").alias("tokens"), "posterior")
        now = members.agg(*[F.coalesce(F.sum(F.col("tokens") * F.get("posterior", F.lit(d))),
                                       F.lit(0.0)) for d in range(len(names))]).first()
        goal = softened_targets(list(now), power) if weights is None else [
            weights.get(n, 0.0) * sum(now) / (sum(weights.values()) or 1) for n in names]
        rate = fitted_rates(members, goal, lowest, rounds, close)
    likeliest = F.get(F.array(*map(F.lit, names or ["none"])),
                      F.array_position("posterior", F.array_max("posterior")).cast("int") - 1)
    return (judged.withColumn("_domain", likeliest).withColumn("_rate", rate)
            .withColumn("_copies", F.floor(F.col("_rate") + F.col("_chance")).cast("int"))
            .withColumnRenamed("posterior", "_posterior"))


def mixing_rates(docs: DataFrame, labelled: DataFrame, **options) -> DataFrame:
    """``docs`` with _domain (the likeliest), _tokens, _posterior, _rate and _copies.

    ``labelled`` has text and ``domain``; about ``max_labelled`` distinct texts, evenly from all
    domains, teach the classifier. ``weights`` are the target shares of the domains, each of which
    needs a labelled text; without them the shares of today's tokens are evened out by ``power``.
    ``_copies`` rounds the rate up or down by a hash of the row, so totals hold on average. Null and
    empty texts have no tokens and belong to all domains alike; texts of any length are judged
    whole; repeated rows get the same rate; null labels teach nothing. Without labels every rate is
    1. An empty table gives an empty result. Input columns named like a result column are
    replaced. See :func:`rated` for all options."""
    return renamed(rated(docs, labelled, **options), docs.columns, RESULTS)


def mix(docs: DataFrame, labelled: DataFrame, **options) -> DataFrame:
    """``docs`` with every document as often as its rate says, columns unchanged."""
    copies = rated(docs, labelled, **options).where("_copies > 0").withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), "_copies")))
    return renamed(copies, docs.columns)


def languages(docs: DataFrame) -> DataFrame:
    """Documents labelled with their language, the domains of this corpus."""
    return docs.select("text", F.col("lang").alias("domain"))


def document_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Domain, tokens, rate and copies of every document when languages are evened out and no
    document is dropped."""
    docs = read(spark, tables_dir, "documents")
    return mixing_rates(docs.select("doc_id", "text"), languages(docs), lowest=1.0).select(
        "doc_id", F.col("_domain").alias("domain"), F.col("_tokens").alias("n_tokens"),
        F.col("_posterior").alias("posterior"), F.col("_rate").alias("rate"),
        F.col("_copies").alias("copies"))
