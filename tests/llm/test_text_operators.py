"""Corpus operators on small invented texts, against plain Python versions of what they do."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pytest

from shelfcast.llm import exact, mixing, near, packing, quality, sharding, token_files, toxicity

# Made-up texts: null, empty, blank, repeated, odd letters, control-like strings, a long one.
PROSE = " ".join(f"word{i % 97} and{i % 89} so{i % 83}" for i in range(60))
TEXTS = [None, "", " \n\t", "one two", "One TWO", "É one", "é one", PROSE, PROSE.upper(), PROSE,
         PROSE.replace("word5 ", "other "), "a b c a b c\nline\nline\n\n", "<|endoftext|> x|y # $",
         "long " * 9000, "straße Σας 漢字 don't stop."]
SCHEMA = "doc_id long, text string, lang string, kept string, score string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "x", "y") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, "no key", None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def word_list(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_base_counts_match_plain_count(spark, docs):
    trusted = spark.createDataFrame([(7,), (9,), (None,)], "doc_id long")
    got = {r.doc_id: r for r in quality.quality_rules(docs, trusted).collect()}
    assert len(got) == len(TEXTS) + 1
    for i, text in enumerate(TEXTS):
        words, lines = word_list(text), [x for x in (text or "").split("\n") if word_list(x)]
        windows = list(zip(words, words[1:], words[2:]))
        covered = {at + k for at, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)
                   } if len(words) < 5000 else set(range(len(words)))
        row = got[i]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(covered)
        failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
        assert row.base_failed == failed
        assert not (failed and row.kept)
    assert got[0].lang == "en"


def test_quality_separates_foreign_words(spark):
    draw = np.random.RandomState(5).randint
    good = [(i, " ".join(f"tree{draw(50)}" for _ in range(90))) for i in range(40)]
    bad = [(100 + i, " ".join(f"tree{draw(50)}###" for _ in range(90))) for i in range(20)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string")
    judged = quality.quality_rules(docs, docs.where("doc_id < 20"), max_repeat_pct=100)
    assert {r.doc_id for r in judged.where("kept").collect()} == {i for i, _ in good}


def test_quality_keeps_clean_copies_without_label(spark):
    """A text's own words, however often it is repeated, do not speak against it."""
    draw = np.random.RandomState(6).randint
    rows = [(i, " ".join(f"tree{draw(50)}" for _ in range(90))) for i in range(40)]
    rows += [(100 + i, " ".join(f"leaf{k}" for k in range(90))) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    judged = quality.quality_rules(docs, docs.where("doc_id < 20"), max_repeat_pct=100)
    assert judged.where("kept").count() == len(rows)


def test_shards_are_even_and_gapless(spark):
    docs = spark.createDataFrame([(i, "x" * (i * 37 % 400)) for i in range(4000)],
                                 "doc_id long, text string")
    rows = sharding.shard_records(docs, 5).collect()
    sizes, slots = {}, {}
    for r in rows:
        sizes[r.shard] = sizes.get(r.shard, 0) + r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert sum(map(len, slots.values())) == 4000
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert max(sizes.values()) - min(sizes.values()) < 0.01 * max(sizes.values())


def test_shard_sizes_and_checksums(docs):
    got = {r.doc_id: (r["size"], r.text_crc32) for r in sharding.shard_records(docs, 3).collect()}
    whole = [("" if t is None else t).encode() for t in ["no key", *TEXTS]]
    assert got == {k: (len(t) + 8, zlib.crc32(t)) for k, t in zip([None, *range(len(TEXTS))], whole)}


def test_equal_rows_spread_over_shards(spark):
    docs = spark.createDataFrame([(None, None)] * 3000 + [(i, "") for i in range(2000)],
                                 "doc_id long, text string")
    rows = sharding.shard_records(docs, 5).collect()
    held = [sorted(r.slot for r in rows if r.shard == s) for s in range(5)]
    assert sum(map(len, held)) == 5000 and max(map(len, held)) - min(map(len, held)) < 20
    assert all(x == list(range(len(x))) for x in held)


def test_new_shards_move_only_their_share(spark):
    sizes = spark.range(1000).selectExpr("cast(id as int) virtual_slot", "100 + id % 7 as bytes",
                                         "1L as rows")
    first = sharding.first_map(sizes, 4)
    second = sharding.next_map(first, sizes, 5)
    old = {r.virtual_slot: r.shard for r in first.collect()}
    new = second.collect()
    assert {r.version for r in new} == {2} and len(new) == 1000
    moved = [r for r in new if old[r.virtual_slot] != r.shard]
    assert 190 <= len(moved) <= 215 and sum(r.shard == 4 for r in moved) >= 0.95 * len(moved)


def test_stored_data_keeps_its_shards(spark):
    docs = spark.createDataFrame([(i, "x" * (i % 50)) for i in range(4000)], "doc_id long, text string")
    before = sharding.shard_records(docs, 4)
    after = sharding.shard_records(docs, 5, last_map=before.select(
        "virtual_slot", "shard", "version").distinct())
    assert {r.version for r in after.select("version").distinct().collect()} == {2}
    old = {r.doc_id: r.shard for r in before.collect()}
    rows = after.collect()
    moved = [(r.shard, r.size) for r in rows if r.shard != old[r.doc_id]]
    share = sum(size for _, size in moved) / sum(r.size for r in rows)
    assert len(rows) == len(old) and 0.18 < share < 0.23
    assert sum(shard == 4 for shard, _ in moved) > 0.9 * len(moved)


def test_exact_copies(docs):
    got = {r.doc_id: r for r in exact.exact_copies(docs).collect()}
    lower = str.maketrans(exact.UPPER, exact.LOWER)
    texts = {**dict(enumerate(TEXTS)), None: "no key"}
    texts = {k: (t or "").translate(lower) for k, t in texts.items()}
    for key, text in texts.items():
        same = [k for k, t in texts.items() if t == text]
        keep = max(same, key=lambda k: -1 if k is None else k)
        row = got[key]
        assert (row.keep_id, row.group_size, row.kept) == (keep, len(same), keep == key)
        assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    left = exact.drop_exact_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id or -1 for r in left.collect()) == sorted(
        k or -1 for k, r in got.items() if r.kept)


def test_rows_equal_throughout_leave_one(spark):
    docs = spark.createDataFrame([(1, "same")] * 500 + [(2, "other")], "doc_id long, text string")
    assert exact.exact_copies(docs).where("kept").count() == 2
    assert exact.drop_exact_copies(docs).count() == 2


def shingle_set(text):
    words = word_list((text or "").translate(str.maketrans(exact.UPPER, exact.LOWER)))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_near_copies_match_all_pairs(spark):
    """A family of copies, each with its own edits, some of them copies of copies."""
    rng = np.random.RandomState(3)
    words = [f"w{rng.randint(4000)}" for _ in range(150)]
    texts = [None, "", "a b", "A  b", "a b c"]
    for _ in range(150):
        source = words if rng.rand() < 0.7 or len(texts) < 9 else (texts[-1] or "x").split()
        copy = list(source)
        for _ in range(rng.randint(0, 7)):
            copy[rng.randint(len(copy))] = f"e{rng.randint(10 ** 6)}"
        texts.append(" ".join(copy))
    sets = list(map(shingle_set, texts))
    root = list(range(len(texts)))
    for _ in range(len(texts)):
        before = list(root)
        for i, a in enumerate(sets):
            for j in range(i):
                if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
        if root == before:
            break
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = near.near_copies(docs).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(root))
    assert {r.doc_id: r.n_shingles for r in rows} == dict(enumerate(map(len, sets)))
    left = near.drop_near_copies(docs)
    assert {r.doc_id for r in left.collect()} == {i for i, r in enumerate(root) if i == r}


def linked_groups(texts):
    """The smallest position reachable over links of similarity 0.75, by comparing all pairs."""
    sets, root = list(map(shingle_set, texts)), list(range(len(texts)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if 4 * len(a & sets[j]) >= 3 * len(a | sets[j]):
                x, y = top(i), top(j)
                root[max(x, y)] = min(x, y)
    return list(map(top, root))


def test_near_copies_of_common_paragraphs(spark):
    """Texts assembled from the same paragraphs share only passages that many others use."""
    rng = np.random.RandomState(11)
    parts = [[" ".join(f"p{k}v{v}w{rng.randint(10 ** 6)}" for _ in range(30)) for v in range(3)]
             for k in range(8)]
    picks = np.unique(rng.randint(0, 3, (700, 8)), axis=0)
    texts = [" ".join(parts[k][v] for k, v in enumerate(pick)) for pick in rng.permutation(picks)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near.near_copies(docs).collect()}
    assert got == dict(enumerate(linked_groups(texts)))


def test_near_copies_around_the_sketch_size(spark):
    """Short texts contained in longer ones, on both sides of 64 shingles."""
    texts = []
    for pair in range(240):
        short = (47, 49, 55, 62, 63, 64, 65, 70)[pair % 8]
        words = [f"q{pair}w{i}" for i in range(short * 4 // 3 + 4)]
        texts += [" ".join(words), " ".join(words[:short + 4])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near.near_copies(docs).collect()}
    assert got == {i: i - i % 2 for i in range(len(texts))}


def encoded(texts):
    from tokenizers import Tokenizer
    rules = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return [rules.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]


def test_near_copies_of_very_long_texts(spark):
    # Made-up words; the second text is the first without its last tenth, the third is unlike both.
    words = [f"w{i}" for i in range(200_000)]
    texts = [words, words[:180_000], words[::-1]]
    docs = spark.createDataFrame([(i + 1, " ".join(t)) for i, t in enumerate(texts)],
                                 "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near.near_copies(docs).collect()}
    assert got == {1: (199_996, 1), 2: (179_996, 1), 3: (199_996, 3)}


def test_packing_loses_no_token(docs):
    want = dict(zip([*range(len(TEXTS)), None], encoded([*TEXTS, "no key"])))
    got, filled = {}, {}
    for r in packing.pack_documents(docs, room=512).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids == want[r.doc_id][r.start:r.start + r.length]
        assert r.doc_tokens == len(want[r.doc_id])
        got[r.doc_id] = got.get(r.doc_id, 0) + r.length
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert got == {k: len(v) for k, v in want.items()}
    for pieces in filled.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 512


def test_first_fit_decreasing_takes_the_first_that_fits():
    lengths = [3, 7, 5, 5, 2, 8]
    assert packing.first_fit_decreasing(lengths, 10) == [(1, 7), (1, 0), (2, 0), (2, 5), (0, 8), (0, 0)]
    assert packing.first_fit_decreasing([], 10) == []


def test_token_files_round_trip(spark, docs, scratch):
    token_files.write_token_files(docs, scratch)
    rows = token_files.read_token_files(spark, scratch).orderBy("start").collect()
    want = encoded(["no key", *TEXTS])
    assert [r.key for r in rows] == [None, *range(len(TEXTS))]
    assert [r.n_tokens for r in rows] == list(map(len, want))
    assert [r.start for r in rows] == [sum(map(len, want[:i])) for i in range(len(want))]
    assert [r.ids_crc32 for r in rows] == [zlib.crc32(np.array(x, "<u4").tobytes()) for x in want]


def test_toxicity_finds_the_sentence(spark):
    # Made-up training texts; "blarg" stands for an insult.
    rows = [(i, f"Calm words {i % 7} here. " * 5 + ("Calm blarg here. " if i % 4 == 0 else "")
             + f"More calm {i % 5}.", int(i % 4 == 0)) for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "Calm blarg! Fine.", None),
                                  (902, "Fine and calm.", None)], "doc_id long, text string, toxic int")
    got = {r.doc_id: r for r in toxicity.toxicity(docs.drop("toxic"), docs).collect()}
    assert all((got[i].score >= 0.5) == bool(t) for i, _, t in rows)
    assert got[900].score < 0.5 and got[902].score < 0.5
    assert [(s.start, s.end) for s in got[901].spans] == [(0, 10)]


def test_mixing_meets_its_targets(spark):
    rows = [(i, " ".join(f"{'abc'[min(i % 6, 2)]}{(i * k) % 40}" for k in range(1, 40)),
             "abc"[min(i % 6, 2)]) for i in range(600)]
    docs = spark.createDataFrame([*rows, (None, None, None)], "doc_id long, text string, domain string")
    rated = mixing.mixing_rates(docs, docs, weights={"a": 1, "b": 1, "c": 2}).groupBy("_domain").agg(
        {"*": "count"}).count()
    assert rated == 3
    got = {d: 0.0 for d in "abc"}
    for r in mixing.mixing_rates(docs, docs, weights={"a": 1, "b": 1, "c": 2}).collect():
        assert r._rate >= 0
        for d, p in zip("abc", r._posterior):
            got[d] += r._tokens * r._rate * p
    total = sum(got.values())
    assert [round(got[d] / total, 2) for d in "abc"] == [0.25, 0.25, 0.5]
    assert mixing.mix(docs, docs, lowest=1.0).select("doc_id").distinct().count() == 601


def test_mixing_counts_tokens_and_tells_of_missed_targets(spark):
    docs = spark.createDataFrame([(0, "漢字" * 40, "a"), (1, "two words", "b"), (2, None, "a")],
                                 "doc_id long, text string, domain string")
    counts = {r.doc_id: r._tokens for r in mixing.mixing_rates(docs, docs).collect()}
    assert counts == dict(enumerate(len(x) - 1 for x in encoded(["漢字" * 40, "two words", ""])))
    with pytest.warns(UserWarning, match="off its target"):
        mixing.mixing_rates(docs, docs, weights={"a": 1, "b": 1}, lowest=1.0)


def test_mixing_knows_rare_domains(spark):
    rows = [(i, f"a{i} a{i % 40} common", "a") for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, "rare b1 b2 b3", "b")],
                                 "doc_id long, text string, domain string")
    rated = mixing.mixing_rates(docs, docs, max_labelled=4)
    assert [r._domain for r in rated.where("doc_id = 900").collect()] == ["b"]
    assert len(rated.first()._posterior) == 2
    with pytest.raises(ValueError, match="'c'"):
        mixing.mixing_rates(docs, docs, weights={"a": 1, "c": 1})


@pytest.mark.parametrize("run", [
    lambda d: quality.quality_rules(d, d), lambda d: sharding.shard_records(d, 3),
    exact.exact_copies, exact.drop_exact_copies, near.near_copies, packing.pack_documents,
    lambda d: toxicity.toxicity(d, d.selectExpr("doc_id", "1 as toxic")),
    lambda d: mixing.mix(d, d.withColumn("domain", d.lang))])
def test_empty_table_gives_empty_result(nothing, run):
    assert run(nothing).collect() == []
