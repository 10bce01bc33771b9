"""Operators that keep their input's columns must not trip over the columns' names."""

from __future__ import annotations

import pytest

from shelfcast.llm import exact, mixing, near, quality

NAMES = ["doc_id", "text", "_words", "_digest", "posterior", "_copies", "a.b", "kept", "c0", "_fold"]
WORDS = " ".join(f"w{i}" for i in range(80))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [WORDS, WORDS, WORDS + " more", "Short.", None, "long " * 60_000]
    return spark.createDataFrame([(i, t, *[f"{n}{i}" for n in NAMES[2:]]) for i, t in enumerate(texts)],
                                 "struct<" + ",".join(f"`{n}`:{'bigint' if n == 'doc_id' else 'string'}"
                                                      for n in NAMES) + ">")


@pytest.mark.parametrize("keep,left", [
    (exact.drop_exact_copies, {1, 2, 3, 4, 5}), (near.drop_near_copies, {0, 3, 4, 5}),
    (lambda d: mixing.mix(d, d.selectExpr("text", "'x' as domain")), {0, 1, 2, 3, 4, 5})])
def test_columns_pass_unchanged(docs, keep, left):
    got = keep(docs)
    assert got.columns == NAMES
    rows = got.collect()
    assert {r.doc_id for r in rows} == left
    assert all(tuple(r)[2:] == tuple(f"{n}{r.doc_id}" for n in NAMES[2:]) for r in rows)


def test_results_replace_only_their_namesakes(docs):
    got = quality.quality_rules(docs, docs.select("doc_id").limit(1), max_repeat_pct=100)
    assert got.columns == [n for n in NAMES if n != "kept"] + quality.RESULTS
    assert {r.doc_id: (r["_words"], r.kept) for r in got.collect()} == {
        i: (f"_words{i}", i in (0, 1, 2, 5)) for i in range(6)}
