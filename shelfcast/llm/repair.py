"""Repair of conversations whose turns were lost, emptied, doubled, cut off or given to the wrong
speaker.

A well-formed conversation has an optional system turn and then pairs of a user's and an
assistant's turn. The edits that make one out of the turns at hand form a lattice: how many turns
are used up, and who spoke last. Two Dijkstra searches, from its start and from its ends, meet in
the middle and go on until no path as cheap as the best can be missing. Of the cheapest ways to
repair a conversation, the one whose edits spell the least string is taken."""

from __future__ import annotations

from heapq import heappop, heappush
from itertools import groupby
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.llm.common import WHITE, column
from shelfcast.workers import ship_package

START, SYSTEM, USER, ASSISTANT = range(4)  # who spoke last
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
INITIAL = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
CHANGE, DELETE = 3, 4  # costs; a change is another speaker, a new turn or a missing end

FIGURES = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def uses(speaker: int | None, extra: int | None) -> list:
    """Edits that use up a turn: (speaker before, letter, cost, speaker after). ``extra`` is the
    cost of mending a turn that stays, None for one that may not stay."""
    found = [(s, "D", DELETE, s) for s in NEXT]
    if extra is not None:
        found += [(s, "R", CHANGE + extra, NEXT[s]) for s in NEXT]
        found += [(s, "K", extra, speaker) for s in NEXT
                  if speaker == NEXT[s] or (s, speaker) == (START, SYSTEM)]
    return found


def by(edits: list, end: int) -> dict:
    """Edits by the speaker before them (``end`` 0) or after them (-1)."""
    return {s: [(e[1], e[2], e[-1 - end]) for e in edits if e[end] == s] for s in NEXT}


KINDS = {(speaker, extra): uses(speaker, extra)
         for speaker in (None, SYSTEM, USER, ASSISTANT) for extra in (None, 0, CHANGE)}
INSERTS = [(s, "I", CHANGE, NEXT[s]) for s in NEXT]
AHEAD = {kind: by(edits, 0) for kind, edits in KINDS.items()}, by(INSERTS, 0)
BEHIND = {kind: by(edits, -1) for kind, edits in KINDS.items()}, by(INSERTS, -1)


def cheapest_edits(kinds: list) -> tuple[int, str]:
    """Cost and letters of the cheapest repair of turns, each given as a key of ``KINDS``."""
    n = len(kinds)
    ends = {(n, START): 0, (n, ASSISTANT): 0}

    def ahead(node):
        at, speaker = node
        found = [(x, c, (at, s)) for x, c, s in AHEAD[1][speaker]]
        return found + [(x, c, (at + 1, s)) for x, c, s in AHEAD[0][kinds[at]][speaker]] if at < n \
            else found

    def behind(node):
        at, speaker = node
        found = [(x, c, (at, s)) for x, c, s in BEHIND[1][speaker]]
        return found + [(x, c, (at - 1, s)) for x, c, s in BEHIND[0][kinds[at - 1]][speaker]] if at \
            else found

    costs = {(0, START): 0}, dict(ends)
    heaps = [(0, (0, START))], [(0, end) for end in ends]
    done = set(), set()
    best = 0 if n == 0 else inf
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[1][0][0] < heaps[0][0][0])
        cost, node = heappop(heaps[side])
        if node in done[side]:
            continue
        done[side].add(node)
        for _, c, other in (behind if side else ahead)(node):
            if cost + c < costs[side].get(other, inf):
                costs[side][other] = cost + c
                heappush(heaps[side], (cost + c, other))
            best = min(best, cost + c + costs[1 - side].get(other, inf))

    # What is left to pay from each node on a cheapest path: known where the reverse search was,
    # and carried back from there over the nodes of the forward search.
    left = {**{node: costs[1][node] for node in done[1]}, **ends}
    for node in sorted(done[0], key=lambda x: (costs[0][x], x), reverse=True):
        rest = best - costs[0][node]
        if any(left.get(other) == rest - c for _, c, other in ahead(node)):
            left.setdefault(node, rest)
    node, letters = (0, START), []
    while node not in ends or left[node]:
        letter, _, node = min(e for e in ahead(node) if left.get(e[2]) == left[node] - e[1])
        letters.append(letter)
    return best, "".join(letters)


def repaired(turns: list, letters: str) -> list:
    """The turns (role, text) after the edits."""
    out, at, speaker = [], 0, START
    for letter in letters:
        role, text = turns[at] if letter != "I" else (None, "")
        at += letter != "I"
        if letter == "D":
            continue
        speaker = INITIAL[role[0]] if letter == "K" else NEXT[speaker]
        if letter != "K":
            role = "user" if speaker == USER else "assistant"
        out.append({"role": role, "text": text})
    return out


def examined(numbers: list, turns: list) -> dict:
    """Faults, cheapest repair and repaired turns of one conversation."""
    seen, kinds, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for role, text in turns:
        shown = text.rstrip(WHITE)
        fault = ("blank" if not shown else "duplicate" if (role, text) in seen
                 else "truncated" if shown[-1] not in ".!?" else None)
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        kinds.append((INITIAL.get(role[:1]), {None: 0, "truncated": CHANGE}.get(fault)))
    numbers = {x for x in numbers if x is not None}
    speakers = [role[:1] for role, _ in turns]
    cost, audit = cheapest_edits(kinds)
    return {**faults, "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(speakers, speakers[1:])),
            "cost": cost, "audit": audit, "turns": repaired(turns, audit)}


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: conv_id, its faults, the cost and letters of its repair (K keep,
    R other speaker, D delete, I insert) and the repaired turns.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may list more conv_ids, which
    get a row even without turns. Turns sort by number, nulls first, then role and text. Each has
    at most one fault: blank, a duplicate of an earlier turn, or truncated, without an end mark.
    Blank and duplicate turns must go. ``gaps`` counts missing turn numbers, ``illegal`` neighbours
    that may not follow each other. Null role and text count as one space; rows with a null
    conv_id make up one conversation; an empty table gives an empty result; other columns are
    ignored. Conversations may be long: rows come sorted from the shuffle and one conversation
    at a time is held, with work in proportion to its turns."""
    ship_package(turns.sparkSession)
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")],
                        F.lit(True).alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(False).alias("said")).distinct(),
                                allowMissingColumns=True)
    said = T.ArrayType(T.StructType([T.StructField("role", T.StringType()),
                                     T.StructField("text", T.StringType())]))
    schema = T.StructType([turns.schema["conv_id"], *[T.StructField(c, T.LongType()) for c in FIGURES],
                           T.StructField("audit", T.StringType()), T.StructField("turns", said)])

    def repair(batches):
        kind = None

        def records():
            nonlocal kind
            for batch in batches:
                kind = kind or batch.schema.field("conv_id").type
                yield from zip(*(column(batch, c) for c in ("conv_id", "turn", "role", "text", "said")))

        def packed(found):
            names = ["conv_id", *FIGURES, "audit", "turns"]
            both = pa.struct([("role", pa.string()), ("text", pa.string())])
            kinds = [kind, *[pa.int64()] * len(FIGURES), pa.string(), pa.list_(both)]
            return pa.RecordBatch.from_arrays(
                [pa.array([x[c] for x in found], k) for c, k in zip(names, kinds)], names=names)

        found, held = [], 0
        for conv, group in groupby(records(), lambda r: r[0]):
            group = [r for r in group if r[4]]
            found.append({"conv_id": conv, **examined([r[1] for r in group], [r[2:4] for r in group])})
            held += 1 + len(group)
            if held > 4096:
                yield packed(found)
                found, held = [], 0
        if found:
            yield packed(found)

    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(repair, schema))
