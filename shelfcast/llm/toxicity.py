"""Toxic documents and the sentences that make them so, learned from document labels only.

Multiple-instance learning: a sentence gets a probability from its words, and a document is
toxic when any of its sentences is, so its probability is the noisy-or of theirs. Training on
document labels through that formula teaches the sentence scores, which then locate the
offending sentences."""

from __future__ import annotations

import re
from collections import Counter
from math import exp, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.llm.common import read, shares
from shelfcast.workers import ship_package

SENTENCE = re.compile(r"[^.!?\n]+")
MARKS = " \t\r,;:\"'()[]{}|*#$%&<>-_"
STEMS = range(3, 8)


def word_features(word: str) -> list[str]:
    """A lower-case word and its stems (marked with a star), without surrounding marks."""
    word = word.strip(MARKS)
    return [word, *(word[:n] + "*" for n in STEMS if len(word) >= n)] if word else []


class WordWeights(dict):
    """The weight of each word as it occurs, summed over its known features."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights

    def __missing__(self, word: str) -> float:
        total = sum(self.weights.get(f, 0.0) for f in word_features(word))
        if len(self) >= 500_000:
            self.clear()
        self[word] = total
        return total


def softplus(z):
    return np.logaddexp(0, z)


def train(texts: list[str], labels: list[int], *, rounds: int = 400, features: int = 4000,
          least_docs: int = 4, odds: float = 4.0, decay: float = 1e-4
          ) -> tuple[float, dict[str, float]]:
    """Bias and feature weights that make the noisy-or of the sentences fit the labels.

    Only features in at least ``least_docs`` toxic texts and ``odds`` times likelier there are
    used, the most telling first. Without both labels the weights are empty."""
    texts, labels = zip(*dict(zip(texts, labels)).items()) if texts else ((), ())
    y = np.array(labels, bool)
    if not y.any() or y.all():
        return (5.0 if y.any() else -12.0), {}
    good, bad = Counter(), Counter()
    split = {}
    for text, toxic in zip(texts, y):
        found = set()
        for word in set(text.lower().split()):
            if word not in split:
                split[word] = word_features(word)
            found.update(split[word])
        (bad if toxic else good).update(found)
    n, m = (~y).sum() + 1, y.sum() + 1
    gain = {f: c * log((c + 0.5) / m * n / (good[f] + 0.5)) for f, c in bad.items()
            if c >= least_docs and (c + 0.5) / m >= odds * (good[f] + 0.5) / n}
    number = {f: i for i, f in enumerate(sorted(gain, key=lambda f: (-gain[f], f))[:features])}

    doc_of, where, what, silent = [], [], [], np.zeros(len(texts))
    for d, text in enumerate(texts):
        for sentence in SENTENCE.findall(text.lower()):
            known = {number[f] for w in sentence.split() for f in split.get(w, word_features(w))
                     if f in number}
            if known:
                where += [len(doc_of)] * len(known)
                what += known
                doc_of.append(d)
            else:
                silent[d] += 1
    doc_of, where, what = (np.array(x, np.int64) for x in (doc_of, where, what))
    w, size = np.zeros(len(number) + 1), len(texts)
    w[-1] = -6.0
    first, second = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, rounds + 1):
        z = np.bincount(where, w[what], len(doc_of)) + w[-1]
        total = np.bincount(doc_of, softplus(z), size) + silent * softplus(w[-1])
        slope = np.where(y, -1 / np.expm1(np.maximum(total, 1e-9)), 1.0) / size
        pull = slope[doc_of] / (1 + np.exp(-z))
        step = np.append(np.bincount(what, pull[where], len(number)),
                         pull.sum() + (slope * silent).sum() / (1 + exp(-w[-1])))
        step[:-1] += decay * w[:-1]
        first, second = 0.9 * first + 0.1 * step, 0.99 * second + 0.01 * step ** 2
        w -= 0.1 * (first / (1 - 0.9 ** t)) / (np.sqrt(second / (1 - 0.99 ** t)) + 1e-8)
    return float(w[-1]), {f: float(w[i]) for f, i in number.items() if abs(w[i]) > 0.01}


def toxicity(docs: DataFrame, labels: DataFrame, *, max_labelled: int = 10_000,
             text: str = "text", key: str = "doc_id", label: str = "toxic") -> DataFrame:
    """key, score (0 to 1) and ``spans`` of every document: start, end and score of each
    sentence that is likelier toxic than not, in characters.

    The model is fitted on at most ``max_labelled`` documents of ``labels``, chosen by a hash
    of the key; every whole text is scored. Rows with a null key, label or text teach nothing.
    Null, empty and wordless texts score as harmless. Repeated rows score alike. Without toxic
    labels all scores are near 0. An empty table gives an empty result; other input columns
    are not carried."""
    ship_package(docs.sparkSession)
    chosen = (labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
              .groupBy(F.col(key).alias("_key")).agg(F.max(label).alias("_label"))
              .orderBy(F.xxhash64("_key"), "_key").limit(max_labelled))
    known = (docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
             .where("_text is not null").join(F.broadcast(chosen), "_key")
             .select("_text", "_label").orderBy("_text").toArrow())
    bias, weights = train(known.column(0).to_pylist(), known.column(1).to_pylist())
    model = docs.sparkSession.sparkContext.broadcast(weights)
    span = T.StructType([T.StructField("start", T.IntegerType()),
                         T.StructField("end", T.IntegerType()),
                         T.StructField("score", T.DoubleType())])
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType),
                           T.StructField("score", T.DoubleType()),
                           T.StructField("spans", T.ArrayType(span))])

    def judge(text: str, weight) -> tuple[float, list]:
        total, spans = 0.0, []
        for found in SENTENCE.finditer(text):
            z = bias + sum(map(weight, found[0].lower().split()))
            total += log1p(exp(min(z, 30.0)))
            if z >= 0:
                spans.append({"start": found.start(), "end": found.end(),
                              "score": 1 / (1 + exp(-z))})
        return 1 - exp(-total), spans

    def score(batches):
        weight = WordWeights(model.value).__getitem__
        for batch in shares(batches):
            found = [judge(x or "", weight) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([x for x, _ in found], pa.float64()),
                pa.array([x for _, x in found], pa.list_(pa.struct(
                    [("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])))],
                names=schema.fieldNames())

    return docs.select(key, text).mapInArrow(score, schema)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document. A fifth of the documents is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = toxicity(read(spark, tables_dir, "documents"),
                      read(spark, tables_dir, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
