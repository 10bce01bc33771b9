"""How far the sources of each language differ in their choice of words.

Every source is a column of term counts over the language's vocabulary. Blocks of the vocabulary
are put in an order that brings equal counts together, and each column is stored as runs. The
divergence of two sources is then summed over the intersections of their runs, each value times
the length of the run, not over single terms. All numbers are whole, so results are exact and do
not depend on the order of work."""

from __future__ import annotations

import heapq
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.common import read, saved, shares
from shelfcast.workers import ship_package

# Terms are runs of letters a-z and of characters beyond ASCII, after lower-casing A-Z.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
TERM = re.compile(rb"[a-z\x80-\xff]+")
HELD = 300_000  # counts that a task holds before it passes them on
CELLS = 1 << 22  # sources times terms of one block
PARTS = "lang string, source string, part string, item string, value bigint"


def term_counts(texts: DataFrame) -> DataFrame:
    """Occurrences and documents per lang, source and term, added up within tasks only."""
    ship_package(texts.sparkSession)

    def rows(held):
        for (lang, source), (uses, texts) in held.items():
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(uses), pa.string()), pa.array([source] * len(uses), pa.string()),
                pa.array(uses.keys(), pa.binary()).cast(pa.string()),
                pa.array(uses.values(), pa.int64()), pa.array([texts[t] for t in uses], pa.int64())],
                names=["lang", "source", "term", "uses", "texts"])

    def count(batches):
        held, size = {}, 0
        for batch in shares(batches, 64):
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                uses, texts = held.setdefault((lang, source), (Counter(), Counter()))
                size -= len(uses)
                terms = TERM.findall(text.encode().translate(LOWER))
                uses.update(terms)
                texts.update(set(terms))
                size += len(uses)
            if size > HELD:
                yield from rows(held)
                held, size = {}, 0
        yield from rows(held)

    return texts.mapInArrow(count, "lang string, source string, term string, uses bigint, texts bigint")


def billionths(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """Smoothed shares of terms in whole billionths, at least 1. Long division by three decimal
    digits at a time keeps every step within 64 bits."""
    whole = total + terms
    done, rest = np.divmod(counts + 1, whole)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        done = done * 1000 + digits
    return done + 1


def excess(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def runs(column: np.ndarray) -> np.ndarray:
    """Where the runs of equal values in a column start."""
    return np.flatnonzero(np.concatenate([[True], column[1:] != column[:-1]]))


def compared(terms: pa.Array, counts: pa.Array, about: dict, top: int):
    """One block of a language's vocabulary: for each pair of sources the divergence summed over
    the block, and for each source its ``top`` most telling terms."""
    names, totals, size = about["sources"], about["totals"], len(terms)
    table = np.zeros((len(names), size), np.int64)
    cells = counts.flatten()
    table[pc.index_in(cells.field("source"), pa.array(names, pa.string())).to_numpy(),
          np.repeat(np.arange(size), pc.list_value_length(counts).to_numpy())] = cells.field("uses")
    usual = billionths(table.sum(axis=0), sum(totals), about["terms"])
    for name, row, total in zip(names, table, totals):
        used = np.flatnonzero(row)
        share = billionths(row[used], total, about["terms"])
        more = share > usual[used]
        used, values = used[more], excess(share[more], usual[used[more]])
        if len(used) > top:  # ties at the limit are settled by the term
            limit = np.partition(values, -top)[-top]
            ties = dict(zip(terms.take(pa.array(used[values == limit])).to_pylist(),
                            used[values == limit]))
            best = heapq.nsmallest(top - int((values > limit).sum()), ties, key=str.encode)
            used = np.concatenate([used[values > limit], [ties[t] for t in best]]).astype(np.int64)
            values = np.concatenate([values[values > limit], np.full(len(best), limit)])
        yield name, "term", terms.take(pa.array(used)), values

    filled = np.argsort((table > 0).sum(axis=1), kind="stable")
    table = table[:, np.lexsort(table[filled])]  # the fullest column sorts first
    starts = [runs(row) for row in table]
    shares_of = [billionths(row[at], total, about["terms"])
                 for row, at, total in zip(table, starts, totals)]
    sums = {name: ([], []) for name in names}
    for a, b in combinations(range(len(names)), 2):
        cuts = np.union1d(starts[a], starts[b])
        lengths = np.diff(cuts, append=size)
        p = shares_of[a][np.searchsorted(starts[a], cuts, "right") - 1]
        q = shares_of[b][np.searchsorted(starts[b], cuts, "right") - 1]
        for one, other, x, y in ((a, b, p, q), (b, a, q, p)):
            sums[names[one]][0].append(names[other])
            sums[names[one]][1].append(int((excess(x, y) * lengths).sum()))
    for name, (others, values) in sums.items():
        yield name, "pair", pa.array(others, pa.string()), values


def source_divergence(docs: DataFrame, *, text: str = "text", lang: str = "lang",
                      source: str = "source", min_docs: int = 3, top: int = 200) -> DataFrame:
    """Per language and source: its divergence from every other source (part ``pair``) and the
    ``top`` terms that it uses more than the language does (part ``term``), both ranked.

    A language's vocabulary are the terms in at least ``min_docs`` of its documents. With p and q
    the smoothed shares of a term in billionths, its value is (p - q)² / q, rounded down. Null
    text, lang and source count as empty; repeated rows count each; texts may be of any length;
    ties rank by item. Without a vocabulary every pair has value 0; an empty table gives an empty
    result. Other input columns are not carried. The result has a row for every two sources of a
    language, so their list is small beside it and is given to every task."""
    texts = docs.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(name)
                          for c, name in ((lang, "lang"), (source, "source"), (text, "text"))])
    vocabulary = saved(
        term_counts(texts).repartition("lang", "term")
        .groupBy("lang", "term", "source").agg(F.sum("uses").alias("uses"), F.sum("texts").alias("texts"))
        .groupBy("lang", "term").agg(F.collect_list(F.struct("source", "uses")).alias("counts"),
                                     F.sum("texts").alias("texts"))
        .where(F.col("texts") >= min_docs).drop("texts"), "vocabulary")
    totals = vocabulary.select("lang", F.explode("counts").alias("c")).groupBy(
        "lang", "c.source").agg(F.sum("c.uses").alias("total"))
    groups = saved(texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
                   .join(vocabulary.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left")
                   .na.fill(0), "sources")
    about = {}
    for r in groups.orderBy("lang", "source").toLocalIterator():
        found = about.setdefault(r.lang, {"sources": [], "totals": [], "terms": r.terms})
        found["sources"].append(r.source)
        found["totals"].append(r.total)
    shared = docs.sparkSession.sparkContext.broadcast(about)

    def compare(batches):
        held = {}

        def flushed(lang):
            block = pa.Table.from_batches(held.pop(lang)).combine_chunks()
            for name, part, items, values in compared(
                    block["term"].combine_chunks(), block["counts"].combine_chunks(),
                    shared.value[lang], top):
                n = len(items)
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * n, pa.string()), pa.array([name] * n, pa.string()),
                    pa.array([part] * n, pa.string()), items, pa.array(values, pa.int64())],
                    names=["lang", "source", "part", "item", "value"])

        for batch in batches:
            for lang in pc.unique(batch.column(0)).to_pylist():
                held.setdefault(lang, []).append(batch.filter(pc.equal(batch.column(0), lang)))
                if sum(b.num_rows for b in held[lang]) * len(shared.value[lang]["sources"]) > CELLS:
                    yield from flushed(lang)
        for lang in list(held):
            yield from flushed(lang)

    parts = saved(vocabulary.mapInArrow(compare, PARTS), "divergence-parts")
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = (groups.select("lang", "source").join(others, "lang").where("source <> item")
             .join(parts.where("part = 'pair'").groupBy("lang", "source", "item").agg(
                 F.sum("value").alias("value")), ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item",
                     F.coalesce("value", F.lit(0)).alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = parts.where("part = 'term'").withColumn("rank", F.row_number().over(order))
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(
        terms.where(F.col("rank") <= top))


def document_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergence between the sources of all documents, by language."""
    return source_divergence(read(spark, tables_dir, "documents"))
