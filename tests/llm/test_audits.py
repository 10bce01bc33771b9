"""Benchmark passages, source divergence and conversation repair, against plain Python versions
over made-up rows and over the small tables."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from functools import cache

import pytest

from shelfcast.llm import divergence, leaks, repair
from shelfcast.llm.common import read
from tests.conftest import data_dir

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def plain_passages(docs, items, window=10):
    """(n_words, n_hit, item keys) of each document, by looking up every run of words."""
    holders = defaultdict(set)
    for key, text in items:
        found = words(text)
        size = min(window, len(found))
        for i in range(len(found) - size + 1 if size else 0):
            holders[tuple(found[i:i + size])].add(key)
    out = []
    for key, text in docs:
        found, hit, keys = words(text), set(), set()
        for size in {len(p) for p in holders}:
            for i in range(len(found) - size + 1):
                at = holders.get(tuple(found[i:i + size]))
                if at:
                    hit |= set(range(i, i + size))
                    keys |= at
        out.append((key, len(found), len(hit), sorted(str(k) for k in keys if k is not None)))
    return sorted(out, key=str)


def found_passages(docs, items):
    rows = leaks.benchmark_passages(docs, items).collect()
    assert all(sum(s.end - s.start for s in r.spans) == r.n_hit for r in rows)
    return sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in rows), key=str)


def test_passages_in_made_up_texts(spark):
    draw = random.Random(3)
    text = [f"W{draw.randrange(40)}é" for _ in range(400)]
    items = [(1, " ".join(text[:30])), (2, "Short one."), (3, "w1É"), (3, " ".join(text[20:31])),
             (4, None), (5, " - "), (None, " ".join(text[50:60])), (6, " ".join(text[100:109]))]
    docs = [(1, None), (2, ""), (3, "-- \n"), (4, "a SHORT, one"), (5, " ".join(text)),
            (5, " ".join(text)), (6, " ".join(text[1:10])), (7, ",".join(text[1:11])),
            (None, "x " * 70_000 + " ".join(text[5:40])), (8, "short"), (9, "ashort one")]
    docs += [(100 + i, " ".join(text[i:i + 10 + i % 7])) for i in range(0, 380, 9)]
    a = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as row", "2 as items")
    b = spark.createDataFrame(items, "item_id long, text string")
    assert found_passages(a, b) == plain_passages(docs, items)
    assert found_passages(a.limit(0), b) == []
    assert {r[2] for r in found_passages(a, b.limit(0))} == {0}


def test_passages_in_tables(spark):
    tables = data_dir("odd")
    docs, items = (read(spark, tables, t) for t in ("documents", "benchmark"))
    got = found_passages(docs, items)
    assert got == plain_passages(docs.select("doc_id", "text").collect(),
                                 items.select("item_id", "text").collect())
    assert any(r[2] for r in got)


def plain_divergence(docs, top=200):
    uses, texts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in docs:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        groups[lang].add(source)
        uses[lang, source].update(terms)
        texts[lang].update(set(terms))
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in texts[lang].items() if n >= 3]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // (total + len(kept)) for t in kept}

        p = {s: shares(uses[lang, s]) for s in sources}
        q = shares(sum((uses[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(o, sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept))
                     for o in sources if o != s]
            terms = [(t, (p[s][t] - q[t]) ** 2 // q[t]) for t in kept
                     if uses[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(found)
                        if part == "pair" or i < top]
    return sorted(out)


COLUMNS = ["lang", "source", "part", "item", "value", "rank"]


def test_divergence_of_made_up_texts(spark):
    draw = random.Random(4)
    rows = [("en", f"s{draw.randrange(4)}", " ".join(f"T{chr(97 + draw.randrange(26))}ß"
                                                     for _ in range(draw.randrange(30))))
            for _ in range(60)]
    rows += [(None, None, None), ("", "", "a B"), ("xx", "one", "a"), ("xx", "two", "1 2"),
             ("en", "none", None), ("en", "s1", "ta " * 50_000)] + [("en", "s0", "same same")] * 30
    docs = spark.createDataFrame(rows, "lang string, source string, text string").selectExpr(
        "*", "1 as term", "2 as value")
    got = divergence.source_divergence(docs, top=5).select(COLUMNS)
    assert sorted(map(tuple, got.collect())) == plain_divergence(rows, 5)
    assert divergence.source_divergence(docs.limit(0)).collect() == []


def test_divergence_of_tables(spark, monkeypatch):
    monkeypatch.setattr(divergence, "CELLS", 5000)  # many blocks
    monkeypatch.setattr(divergence, "HELD", 2000)
    docs = read(spark, data_dir("odd"), "documents")
    got = divergence.source_divergence(docs).select(COLUMNS)
    assert sorted(map(tuple, got.collect())) == plain_divergence(
        docs.select("lang", "source", "text").collect())


def plain_repair(kinds):
    """Least (cost, letters) by trying all edits, from the last turn back."""
    @cache
    def best(at, speaker, inserts):
        found = [(0, "")] if at == len(kinds) and speaker in (repair.START, repair.ASSISTANT) else []
        steps = [(x, c, at, s, inserts + 1) for x, c, s in repair.AHEAD[1][speaker] if inserts < 4]
        if at < len(kinds):
            steps += [(x, c, at + 1, s, 0) for x, c, s in repair.AHEAD[0][kinds[at]][speaker]]
        for letter, cost, *node in steps:
            rest = best(*node)
            found.append((cost + rest[0], letter + rest[1]))
        return min(found, default=(10**9, ""))

    return best(0, repair.START, 0)


def test_cheapest_edits_match_all_edits():
    draw = random.Random(5)
    kinds = list(repair.KINDS)
    for size in list(range(9)) * 60:
        case = [draw.choice(kinds) for _ in range(size)]
        assert repair.cheapest_edits(case) == plain_repair(tuple(case))


def test_repaired_conversations(spark):
    # Made-up turns with every fault.
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."), (1, 5, "assistant", "Yes."),
            (1, 6, "user", "And"), (2, None, None, None), (2, 3, "tool", "x!"),
            (None, 1, "system", "Be kind."), (3, 0, "assistant", "No."), (3, 0, "assistant", "No.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").selectExpr(
        "*", "1 as said", "2 as audit")
    more = spark.createDataFrame([(1,), (9,), (9,)], "conv_id long")
    got = {r.conv_id: r for r in repair.repair_conversations(turns, more).collect()}
    figures = {k: (*[r[c] for c in repair.FIGURES], r.audit) for k, r in got.items()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert figures == {1: (3, 0, 1, 1, 1, 8, "KKDD"), 2: (0, 1, 0, 0, 1, 8, "DD"),
                       None: (0, 0, 0, 0, 0, 4, "D"), 3: (0, 0, 1, 0, 1, 7, "IKD"),
                       9: (0, 0, 0, 0, 0, 0, "")}
    assert [tuple(t) for t in got[3].turns] == [("user", ""), ("assistant", "No.")]
    assert repair.repair_conversations(turns.limit(0)).collect() == []


def test_long_conversation_is_linear():
    cost, letters = repair.cheapest_edits([(repair.USER, 0)] * 50_000)
    assert cost == 75_000 and len(letters) == 50_000
