"""Archive conversion and the chat prefix tree: round trips of small invented input."""

from __future__ import annotations

import hashlib

import pytest

from shelfcast.llm import arc, chat


def archive(version, pages, sized=True):
    """A made-up ARC archive of (number, payload) pages. Old servers sent no Content-Length."""
    tail = "{}" if version == 1 else "200 - - 0 x.arc {}"
    about = f"{version} 0 org\n" + " ".join(arc.FIELDS[version]) + "\n"
    out = f"filedesc://x.arc 0.0.0.0 20010203 text/plain {tail.format(len(about))}\n{about}\n".encode()
    for number, payload in pages:
        size = f"\r\nContent-Length: {len(payload)}" * sized
        block = f"HTTP/1.0 200 OK\r\nX-Crawl-Number: {number}{size}\r\n\r\n".encode() + payload
        out += f"http://a/{number} 1.2.3.4 20010203040506 text/html {tail.format(len(block))}\n".encode()
        out += block + b"\n"
    return out


@pytest.mark.parametrize("sized", [True, False])
def test_both_versions_convert(spark, scratch, sized):
    rows = [("one", archive(1, [(1, b"same"), (2, b"\r\n\r\nodd\n"), (3, b"")], sized)),
            ("two", archive(2, [(7, b"same"), (8, b"")], sized)), (None, None)]
    files = arc.convert_archives(spark.createDataFrame(rows, "name string, content binary"), scratch)
    got = {r.number: (r.payload_bytes, r.record_type, r.refers_to)
           for r in arc.read_warc(files, scratch).collect()}
    assert got == {1: (4, "revisit", 7), 2: (8, "response", None), 3: (0, "revisit", 8),
                   7: (4, "response", None), 8: (0, "response", None)}


def test_cut_record_is_an_error():
    with pytest.raises(ValueError, match="ends early"):
        list(arc.arc_records(archive(1, [(1, b"payload")])[:-5]))


# Made-up turns: shared openings, control-like strings, nulls, a repeated row.
TURNS = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Yes <|end|>"), (2, 0, "user", "Hi"),
         (2, 1, "assistant", "No <||"), (2, 1, "assistant", "No <||"), (3, 0, None, None),
         (4, 0, "user", "Hi"), (None, None, "assistant", "é <|turn|>user<|says|>")]


def test_tree_shares_openings_and_reads_back(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    nodes, ways = chat.prefix_tree(turns)
    rows = nodes.orderBy("at").collect()
    assert len(rows) == 6  # "Hi" once
    by_start = {r.at: r for r in rows}
    for r in rows:
        covered = sum(x.end - x.start for x in r.attends or [])
        assert covered == r.position and (r.depth == 0) == (r.position == 0)
        assert all(x.start in by_start and x.end <= r.at for x in r.attends or [])
    got = {r.conv_id: [(t.role, t.text, t.learned) for t in r.turns]
           for r in chat.read_conversations(nodes, ways).collect()}
    want = {}
    for conv, _, role, text in TURNS:
        want.setdefault(conv, []).append((role or "", text or "",
                                          text if role == "assistant" else ""))
    assert got == want


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.conversation_digests(none).collect() == []


def test_digests_and_intervals_of_many_branches(spark):
    """Made-up conversations that branch at every depth, over several partitions, one of them long."""
    rows, talks = [], {}
    for i in range(150):
        talk = [("user" if d % 2 == 0 else "assistant", f"turn {d} {(i >> d) % 2 if d < 5 else i % 3}")
                for d in range(2 + i % 7)]
        talks[i] = talk if i else [("user", "x"), ("assistant", "y " * 5_000)] * 40
        rows += [(i, d, *t) for d, t in enumerate(talks[i])]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    nodes, ways = chat.prefix_tree(turns)
    by_node = {r.node: r for r in nodes.selectExpr("*", "size(ids) as size").drop("ids").collect()}
    assert len(by_node) == len({tuple(t[:d + 1]) for t in talks.values() for d in range(len(t))})
    for way in ways.collect():
        seen, position = set(), 0
        for node in map(by_node.get, way.path):
            held = {(s.start, s.end) for s in node.attends}
            assert node.position == position == sum(b - a for a, b in held)
            assert all(any(a <= x < b for a, b in held) for x in seen)
            seen.add(node.at)
            position += node.size
    got = {r.conv_id: r for r in chat.conversation_digests(turns).collect()}
    for i, talk in talks.items():
        whole = "".join(f"{role}\n{text}\n" for role, text in talk)
        learned = "".join(text for role, text in talk if role == "assistant")
        chars = sum(len(chat.TURN + role + chat.SAYS + text + chat.END) for role, text in talk)
        assert tuple(got[i])[1:] == (len(talk), hashlib.sha256(whole.encode()).hexdigest(), len(learned),
                                     hashlib.sha256(learned.encode()).hexdigest(), chars)
