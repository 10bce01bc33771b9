"""Near-duplicate documents by bottom-k sketches of one hash function.

A text's set holds the hashes of its distinct five-word shingles, its sketch the smallest of
them. Documents with equal sets form one class. Inverted lists of the sketches' retained values
generate pairs of classes that overlap; the union of two sketches estimates their similarity and
filters the pairs; the full sets of what is left confirm each link exactly. Connected components
of the links are the groups.

Lists stay linear. Two similar sketches share so many values that they also share one of their
rarest, so a class enters only the lists of those, which leaves passages that many documents
quote without effect. In each list every class first meets the few most central ones, whose values
are the most common; a large family of copies hangs together through the text it was copied from.
Long lists whose classes are still in different groups then compare all pairs across the groups, in
blocks, so no link depends on a central text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.llm.bloom import holds, places, two_pass_filters
from shelfcast.llm.common import join_groups, numbered, read, renamed, saved, shares
from shelfcast.llm.components import components
from shelfcast.workers import ship_package

WORDS = 5
BLOCK = 512
BASE = 0x5851F42D4C957F2D
LETTERS = np.random.RandomState(7).randint(0, 1 << 62, 256, np.int64).astype("<u8")


class Shingles:
    """Hashes of all runs of ``WORDS`` words, from one running polynomial over the bytes."""

    def __init__(self):
        self.up = self.down = np.ones(1, "<u8")

    def powers(self, size: int) -> None:
        if len(self.up) < size:
            size = 2 * size
            for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
                steps = np.full(size, base, "<u8")
                steps[0] = 1
                setattr(self, name, np.cumprod(steps))

    def __call__(self, text: str | None) -> np.ndarray:
        """The sorted distinct shingle hashes (63 bits) of a text in lower-case A-Z; a text
        with fewer words is one shingle, one without words has none."""
        words = (text or "").encode().lower().split()
        if not words:
            return np.zeros(0, np.int64)
        data = np.frombuffer(b" ".join(words) + b" ", np.uint8)
        self.powers(len(data) + 1)
        total = np.zeros(len(data) + 1, "<u8")
        np.cumsum(LETTERS[data] * self.up[:len(data)], out=total[1:])
        ends = np.flatnonzero(data == 32) + 1
        starts = np.concatenate([[0], ends[:-1]])
        span = min(WORDS, len(ends))
        starts, ends = starts[:len(ends) - span + 1], ends[span - 1:]
        h = (total[ends] - total[starts]) * self.down[starts]
        h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
        return np.unique((h ^ (h >> np.uint64(32))) >> np.uint64(1)).astype(np.int64)


def long_lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                    pa.array(np.concatenate([np.zeros(0, np.int64), *arrays])))


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """key, number of shingles, digest of the full set and sketch of every document."""
    import hashlib
    schema = T.StructType([T.StructField("key", docs.schema["key"].dataType),
                           T.StructField("n_shingles", T.LongType()),
                           T.StructField("digest", T.BinaryType()),
                           T.StructField("sketch", T.ArrayType(T.LongType()))])

    def sketch(batches):
        shingles = Shingles()
        for batch in shares(batches):
            sets = [shingles(x) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(map(len, sets), pa.int64()),
                pa.array([hashlib.md5(s.tobytes()).digest() for s in sets], pa.binary()),
                long_lists([s[:size] for s in sets])], names=schema.fieldNames())

    return docs.mapInArrow(sketch, schema)


def inverted_lists(classes: DataFrame, size: int, least: float, similarity: float) -> DataFrame:
    """value, node, n_shingles and central: the lists in which similar classes meet.

    ``least`` is the share of a full sketch that similar classes have in common at the very
    least. By the same count, ordered by rarity, they share one of the first ``size`` -
    ``least`` * ``size`` + 1 values. Only texts too short for a partner above ``size`` shingles
    are sure to find their partner's full set in its sketch."""
    values = classes.select("node", F.explode("sketch").alias("value"))
    common = values.groupBy("value").agg(F.count("*").alias("users")).where("users > 1")
    held = F.size("sketch")
    needed = F.when(F.col("n_shingles") > similarity * size, F.ceil(held * least)).otherwise(
        F.ceil(held * similarity))
    ranked = (values.join(common, "value").groupBy("node")
              .agg(F.sort_array(F.collect_list(F.struct("users", "value"))).alias("shared"),
                   F.sum(F.log("users")).alias("weight"))
              .join(classes.select("node", "n_shingles", held.alias("held"),
                                   needed.alias("needed")), "node"))
    # Values that no other class retains come first in order of rarity and need no list.
    room = F.greatest(F.lit(0), F.size("shared") - F.col("needed") + 1).cast("int")
    return ranked.where(room > 0).select(
        "node", "n_shingles", (F.col("weight") / F.col("held")).alias("central"),
        F.explode(F.slice("shared", F.lit(1), room)).alias("x")).select(
        "node", "n_shingles", "central", F.col("x.value").alias("value"))


def leader_pairs(entries: DataFrame, leaders: int, similarity: float) -> DataFrame:
    """Pairs (a, b) of each class with the ``leaders`` most central ones of its lists."""
    order = Window.partitionBy("value").orderBy(F.desc("central"), "node")
    first = (entries.withColumn("place", F.row_number().over(order)).where(f"place <= {leaders}")
             .select("value", F.col("node").alias("leader"), F.col("n_shingles").alias("n_leader")))
    close = (F.least("n_shingles", "n_leader")
             >= F.lit(similarity) * F.greatest("n_shingles", "n_leader"))
    return (entries.join(first, (entries.value == first.value) & (F.col("node") != F.col("leader"))
                         & close)
            .select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b"))
            .distinct())


def shared_counts(sets: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many values each of the sets numbered ``a`` shares with each of those numbered ``b``."""
    owner = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    _, at, users = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    kept = users[at] > 1
    owner, at = owner[kept], (np.cumsum(users > 1) - 1)[at[kept]]
    order = np.argsort(at, kind="stable")
    owner, at = owner[order], at[order]
    total = np.zeros((len(a), len(b)), np.float32)
    for start in range(0, at[-1] + 1 if len(at) else 0, 4096):
        low, high = np.searchsorted(at, [start, start + 4096])
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[low:high], at[low:high] - start] = 1
        total += has[a] @ has[b].T
    return total


def open_links(entries: DataFrame, tied: DataFrame, docs: DataFrame, classes: DataFrame, size: int,
               least: float, similarity: float, leaders: int) -> DataFrame:
    """Links (a, b) between classes that share a list and no group in ``tied``, at least one for
    every two groups that have any.

    Lists that the leaders cover, that lie within one group or that repeat another list's classes
    have nothing to add. The rest are cut into blocks of ``BLOCK`` classes, ordered by group, and
    every two blocks that are not of one group are compared in a task of their own."""
    known = entries.join(tied, "node", "left").select(
        "value", "node", F.coalesce("root", "node").alias("root"))
    alike = ["users", "x", "y"]
    unsettled = (known.groupBy("value").agg(
        F.count("*").alias("users"), F.min("root").alias("low"), F.max("root").alias("high"),
        F.bit_xor(F.xxhash64("node")).alias("x"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("y"))
        .where((F.col("users") > leaders + 1) & (F.col("low") < F.col("high")))
        .groupBy(alike).agg(F.min("value").alias("value")).select("value"))
    order = Window.partitionBy("value").orderBy("root", "node")
    lists = saved(known.join(unsettled, "value").withColumn(
        "block", F.floor((F.row_number().over(order) - 1) / BLOCK)), "open-lists")
    blocks = lists.groupBy("value", "block").agg(F.min("root").alias("low"),
                                                 F.max("root").alias("high"))
    one, two = (blocks.select("value", F.col("block").alias(f"block_{s}"), F.col("low").alias(f"low_{s}"),
                              F.col("high").alias(f"high_{s}")) for s in "ab")
    meetings = (one.join(two, "value").where("block_a <= block_b")
                .where(F.least("low_a", "low_b") < F.greatest("high_a", "high_b"))
                .select("value", "block_a", "block_b",
                        F.explode(F.array_distinct(F.array("block_a", "block_b"))).alias("block")))

    def compare(table: pa.Table) -> pa.Table:
        node, root, block, first, second = (table[x].to_numpy() for x in (
            "node", "root", "block", "block_a", "block_b"))
        column = table["set"].combine_chunks()
        sets = np.split(column.flatten().to_numpy(), np.cumsum(column.value_lengths().to_numpy())[:-1])
        n = np.array(list(map(len, sets)))
        a, b = np.flatnonzero(block == first), np.flatnonzero(block == second)
        both = shared_counts([x[:size] for x in sets], a, b)
        held = np.minimum(n, size)
        likely = ((both >= least * np.minimum(size, held[a][:, None] + held[b] - both))
                  & (root[a][:, None] != root[b]))
        a, b = a[likely.any(axis=1)], b[likely.any(axis=0)]
        both = shared_counts(sets, a, b)
        x, y = np.nonzero((both >= similarity * (n[a][:, None] + n[b] - both))
                          & (root[a][:, None] != root[b]))
        x, y = a[x], b[y]
        _, one = np.unique(np.stack([root[x], root[y]]), axis=1, return_index=True)
        return pa.table({"a": node[x[one]], "b": node[y[one]]})

    if lists.isEmpty():
        return tied.select(F.col("node").alias("a"), F.col("root").alias("b")).limit(0)
    sets = full_sets(docs, classes, lists.select("node").distinct())
    return (meetings.join(lists, ["value", "block"]).join(sets, "node")
            .groupBy("value", "block_a", "block_b").applyInArrow(compare, "a long, b long"))


def pair_up(pairs: DataFrame, table: DataFrame, name: str) -> DataFrame:
    """``pairs`` with the array ``name`` of both partners, as a_``name`` and b_``name``."""
    for side in "ab":
        pairs = pairs.join(table.select(F.col("node").alias(side),
                                        F.col(name).alias(f"{side}_{name}")), side)
    return pairs


def full_sets(docs: DataFrame, classes: DataFrame, nodes: DataFrame) -> DataFrame:
    """node and full set of the classes in ``nodes``, from one text of each.

    A Bloom filter of the wanted keys lets tasks skip all other texts, which never shuffle."""
    wanted = saved(classes.join(nodes, "node", "left_semi").select("node", "key", "digest"),
                   "wanted-sets")
    hashes = wanted.select(F.xxhash64("key"))
    filled = docs.sparkSession.sparkContext.broadcast(two_pass_filters(hashes, wanted.count())[0])
    schema = T.StructType([T.StructField("digest", T.BinaryType()),
                           T.StructField("set", T.ArrayType(T.LongType()))])

    def compute(batches):
        import hashlib
        shingles, bits = Shingles(), filled.value
        for batch in shares(batches):
            at = places(batch.column(0).to_numpy(zero_copy_only=False), 8 * len(bits))
            sets = [shingles(x) for x in batch.filter(pa.array(holds(bits, at))).column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([
                pa.array([hashlib.md5(s.tobytes()).digest() for s in sets], pa.binary()),
                long_lists(sets)], names=schema.fieldNames())

    sets = docs.select(F.xxhash64("key"), "text").mapInArrow(compute, schema)
    return saved(sets.join(wanted, "digest").dropDuplicates(["node"]).select("node", "set"),
                 "full-sets")


def confirmed(pairs: DataFrame, docs: DataFrame, classes: DataFrame, size: int, least: float,
              similarity: float) -> DataFrame:
    """The links among ``pairs``: first by the union of two sketches, then by the full sets."""
    both = F.array_intersect("a_sketch", "b_sketch")
    union = F.slice(F.sort_array(F.array_union("a_sketch", "b_sketch")), 1, size)
    likely = saved(pair_up(pairs, classes, "sketch").where(
        F.size(F.array_intersect(union, both)) >= least * F.size(union)).select("a", "b"),
        "likely-pairs")
    nodes = likely.select(F.col("a").alias("node")).union(likely.select("b")).distinct()
    shared = F.size(F.array_intersect("a_set", "b_set"))
    return pair_up(likely, full_sets(docs, classes, nodes), "set").where(
        shared >= similarity * (F.size("a_set") + F.size("b_set") - shared)).select("a", "b")


def near_copies(docs: DataFrame, *, similarity: float = 0.75, size: int = 64, least: float = 0.53,
                leaders: int = 16, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: key, n_shingles, component_id and kept.

    Documents are linked when the Jaccard similarity of their sets is at least ``similarity``;
    ``component_id`` is the smallest key reachable over links, and the document with that key is
    kept. ``leaders`` only decides how much of a long list is settled before its blocks are compared.
    Texts without words (null, empty, blank) are linked with nothing. Repeated rows of one
    key count as one document. A null key is compared like any other, is never chosen as
    component_id while its group has another key, and is kept only when it is alone. An empty
    table gives an empty result; other input columns are not carried."""
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    rows = saved(sketches(docs, size), "sketches")
    classes = saved(rows.where("n_shingles > 0").groupBy("digest").agg(
        F.min("key").alias("key"), F.first("n_shingles").alias("n_shingles"),
        F.first("sketch").alias("sketch"), F.count("*").alias("members"))
        .withColumn("node", F.monotonically_increasing_id()), "sketch-classes")

    entries = saved(inverted_lists(classes, size, least, similarity), "sketch-lists")
    known = (docs, classes, size, least, similarity)
    tied = components(confirmed(leader_pairs(entries, leaders, similarity), *known))
    rest = saved(open_links(entries, tied, *known, leaders), "open-links")
    if not rest.isEmpty():
        tied = components(rest.union(tied.select("node", "root")))
    member = classes.select("node", "digest", "key", "members").join(tied, "node", "left")
    root = member.withColumn("root", F.coalesce("root", "node"))
    least_key = root.groupBy("root").agg(F.min("key").alias("component_id"),
                                         F.sum("members").alias("size")).where("size > 1")
    groups = join_groups(root, least_key, "root", "digest").select("digest", "component_id")
    return (join_groups(rows.select("key", "n_shingles", "digest"), groups, "digest", "key", "left")
            .withColumn("component_id", F.coalesce("component_id", "key"))
            .select(F.col("key").alias(key), "n_shingles", "component_id",
                    F.col("key").eqNullSafe(F.col("component_id")).alias("kept")))


def drop_near_copies(docs: DataFrame, *, text: str = "text", key: str = "doc_id", **options
                     ) -> DataFrame:
    """``docs`` without the documents that :func:`near_copies` drops, columns unchanged.

    Rows without a key cannot be told apart by it and always stay."""
    names = docs.columns
    docs, text, key = numbered(docs), f"c{names.index(text)}", f"c{names.index(key)}"
    verdict = saved(near_copies(docs, text=text, key=key, **options), "near-copies")
    dropped = verdict.where("not kept").select(key).distinct()
    return renamed(docs.join(dropped, key, "left_anti"), names)


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups among all documents."""
    return near_copies(read(spark, tables_dir, "documents"))
