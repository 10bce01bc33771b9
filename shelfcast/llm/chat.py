"""Chat conversations as a prefix tree of token sequences.

Conversations that begin with the same turns share those turns' nodes. Every node is emitted
once, in depth-first order, with its token ids, the position of its first token in any
conversation through it, and the intervals of the stream that its tokens may attend to: its
ancestors. So a shared opening is stored and trained on once.

The tree is never built as such. Sorted by their turns' hashes, conversations with a common
beginning are neighbours, and each adds only the turns that it does not share with the one before
it. All work and storage is in proportion to the number of turns.

A turn is written with control strings around role and text. Those strings begin with "<|" and a
letter; inside roles and texts every "<|" gets a second bar, which reading takes away again."""

from __future__ import annotations

import os
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.llm.common import join_groups, saved, shares
from shelfcast.workers import ship_package

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"


def escaped(text: Column) -> Column:
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("<||"))


def unescaped(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


@lru_cache(maxsize=1)
def tokenizer_of(rules: str):
    """The tokenizer of a worker process. Loading it anew for every task would take its memory
    many times over."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use all cores
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(rules)
    tokenizer.encode_special_tokens = True
    return tokenizer


def byte_tokenizer(spark: SparkSession, path: str | None = None):
    """For tasks: a byte-level tokenizer that treats special strings as text. ``path`` defaults
    to byte_bpe_50k.json in the folder TOKENIZER_DIR; its content is broadcast."""
    ship_package(spark)
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        rules = spark.sparkContext.broadcast(f.read())

    def load():
        from shelfcast.llm.chat import tokenizer_of
        return tokenizer_of(rules.value)

    return load


def paths(turns: DataFrame) -> DataFrame:
    """conv_id, turns in order and ``path``: for each turn the hash of all turns up to it."""
    ship_package(turns.sparkSession)
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))

    def chain(batches):
        for batch in shares(batches, 128):
            found = []
            for talk in batch.column(1).to_pylist():
                last, path = "", []
                for turn in talk:
                    role = turn["role"].encode()
                    last = blake2b(b"%s %d %s%s" % (last.encode(), len(role), role, turn["text"].encode()),
                                   digest_size=16).hexdigest()
                    path.append(last)
                found.append(path)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.string()))],
                                             names=["conv_id", "turns", "path"])

    return talks.mapInArrow(chain, T.StructType(
        [*talks.schema.fields, T.StructField("path", T.ArrayType(T.StringType()))]))


def new_turns(talks: DataFrame) -> DataFrame:
    """Each different conversation once, in the order of ``path`` (columns part and place): its path,
    how many of its turns are ``shared`` with the one before it, and the other turns."""
    different = talks.groupBy(F.element_at("path", -1).alias("leaf")).agg(
        F.first("path").alias("path"), F.first("turns").alias("turns"))
    ordered = saved(different.drop("leaf").repartitionByRange("path").sortWithinPartitions("path")
                    .withColumn("part", F.spark_partition_id()), "ordered-conversations")
    # The first conversation of a part follows the last one of the part before: one row per part.
    ends = ordered.groupBy("part").agg(F.max("path").alias("last")).select(
        "part", F.lag("last").over(Window.partitionBy().orderBy("part")).alias("last"))
    order = Window.partitionBy("part").orderBy("path")
    before = F.coalesce("before", "last", F.array().cast("array<string>"))
    return (ordered.withColumns({"place": F.row_number().over(order), "before": F.lag("path").over(order)})
            .join(F.broadcast(ends), "part")
            # A hash stands for all turns up to it, so equal hashes are equal beginnings.
            .withColumn("shared", F.size(F.array_intersect("path", before)))
            .select("part", "place", "path", "shared", F.slice(
                "turns", F.col("shared") + 1, F.size("path")).alias("turns")))


def merged(spans: Column) -> Column:
    """Intervals in order, joined where they touch."""
    return F.aggregate(
        spans, F.array().cast("array<struct<start:bigint,end:bigint>>"),
        lambda done, x: F.when(
            F.get(done, F.size(done) - 1)["end"] == x["start"],
            F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(F.struct(
                F.get(done, F.size(done) - 1)["start"].alias("start"), x["end"].alias("end")))))
        .otherwise(F.concat(done, F.array(x))))


def prefix_tree(turns: DataFrame, *, tokenizer: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree in depth-first order, and each conversation's path through them.

    ``turns`` has conv_id, turn, role and text. Nodes: node, depth, ids, loss_start and loss_end
    (the tokens of an assistant's text within ``ids``, else both 0), at (first token in the
    stream), position and attends (intervals of the stream, merged where they touch). Turns sort
    by number, then role and text; null numbers come first; null role and text are empty;
    repeated rows are turns of their own; rows with a null conv_id make up one conversation. Texts
    may be long, but a conversation must fit a row. An empty table gives empty results; other
    columns are ignored."""
    load = byte_tokenizer(turns.sparkSession, tokenizer)
    talks = saved(paths(turns), "conversation-paths")
    added = saved(new_turns(talks), "new-turns")
    written = added.select("part", "place", F.posexplode("turns").alias("i", "said"), "path", "shared").select(
        "part", "place", (F.col("shared") + F.col("i")).alias("depth"),
        F.get("path", F.col("shared") + F.col("i")).alias("node"),
        F.concat(F.lit(TURN), escaped(F.col("said.role")), F.lit(SAYS)).alias("before"),
        escaped(F.col("said.text")).alias("text"), (F.col("said.role") == "assistant").alias("learn"))

    def encode(batches):
        tokenizer = load()
        end = tokenizer.encode(END, add_special_tokens=False).ids
        for batch in shares(batches, 128):
            before, texts = ([x.ids for x in tokenizer.encode_batch_fast(
                batch.column(i).to_pylist(), add_special_tokens=False)] for i in (4, 5))
            learn = batch.column(6).to_pylist()
            yield pa.RecordBatch.from_arrays([
                *batch.columns[:4],
                pa.array([a + b + end for a, b in zip(before, texts)], pa.list_(pa.int32())),
                pa.array([len(a) * x for a, x in zip(before, learn)], pa.int32()),
                pa.array([(len(a) + len(b)) * x for a, b, x in zip(before, texts, learn)],
                         pa.int32())],
                names=["part", "place", "depth", "node", "ids", "loss_start", "loss_end"])

    tokens = saved(written.mapInArrow(encode, "part int, place int, depth int, node string, "
                                      "ids array<int>, loss_start int, loss_end int"), "tree-tokens")
    # Offsets add up within each part, then over the parts' totals.
    inside = Window.partitionBy("part").orderBy("place", "depth").rowsBetween(
        Window.unboundedPreceding, -1)
    earlier = Window.partitionBy().orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sized = tokens.select("part", "place", "depth", "node", F.size("ids").cast("long").alias("tokens"))
    bases = sized.groupBy("part").agg(F.sum("tokens").alias("tokens")).select(
        "part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("base"))
    spots = saved(sized.withColumn("inside", F.coalesce(F.sum("tokens").over(inside), F.lit(0)))
                  .join(F.broadcast(bases), "part")
                  .withColumn("at", F.col("inside") + F.col("base"))
                  .withColumn("begin", F.min("at").over(Window.partitionBy("part", "place")))
                  .drop("inside", "base"), "tree-offsets")
    # What a conversation shares lies elsewhere in the stream; what it adds is in one piece.
    shared = added.where(F.size("turns") > 0).select(
        "part", "place", F.explode(F.slice("path", F.lit(1), F.col("shared"))).alias("node"))
    above = (join_groups(shared, spots.select("node", "at", "tokens"), "node", "place")
             .groupBy("part", "place").agg(F.sum("tokens").alias("above"), F.sort_array(F.collect_list(
                 F.struct(F.col("at").alias("start"), (F.col("at") + F.col("tokens")).alias("end"))))
                 .alias("spans")).withColumn("spans", merged(F.col("spans"))))
    own = F.when(F.col("at") > F.col("begin"), F.array(F.struct(
        F.col("begin").alias("start"), F.col("at").alias("end")))).otherwise(F.array())
    # Stored before they meet the tokens, so that a short list is broadcast.
    known = saved(spots.join(above, ["part", "place"], "left").select(
        "part", "place", "depth", "at",
        (F.coalesce("above", F.lit(0)) + F.col("at") - F.col("begin")).alias("position"),
        F.concat(F.coalesce("spans", F.array()), own).alias("attends"))
        .withColumn("attends", merged(F.col("attends"))), "tree-places")
    stream = (tokens.join(known, ["part", "place", "depth"]).drop("part", "place")
              .repartitionByRange("at").sortWithinPartitions("at"))
    return saved(stream, "prefix-tree"), talks.select("conv_id", "path")


def read_different(nodes: DataFrame, ways: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Each different conversation read back once: its last node as ``leaf``, and ``turns``."""
    load = byte_tokenizer(nodes.sparkSession, tokenizer)

    def decode(batches):
        tokenizer = load()
        for batch in shares(batches, 128):
            ids = batch.column(1).to_pylist()
            marks = zip(ids, batch.column(2).to_pylist(), batch.column(3).to_pylist())
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.array(tokenizer.decode_batch(ids, skip_special_tokens=False), pa.string()),
                pa.array(tokenizer.decode_batch([x[a:b] for x, a, b in marks],
                                                skip_special_tokens=False), pa.string())],
                names=["node", "written", "masked"])

    said = F.substring_index(F.substring_index("written", SAYS, 1), TURN, -1)
    text = F.substr("written", F.instr("written", F.lit(SAYS)) + len(SAYS))
    text = F.substr(text, F.lit(1), F.length(text) - len(END))
    texts = nodes.select("node", "ids", "loss_start", "loss_end").mapInArrow(
        decode, "node string, written string, masked string").select(
        "node", unescaped(said).alias("role"), unescaped(text).alias("text"),
        unescaped(F.col("masked")).alias("learned"), F.length("written").alias("chars"))
    steps = ways.groupBy(F.element_at("path", -1).alias("leaf")).agg(F.first("path").alias("path")).select(
        "leaf", F.posexplode("path").alias("turn", "node"))
    return steps.join(texts, "node").groupBy("leaf").agg(F.sort_array(F.collect_list(
        F.struct("turn", "role", "text", "learned", "chars"))).alias("turns"))


def read_conversations(nodes: DataFrame, ways: DataFrame, *, tokenizer: str | None = None
                       ) -> DataFrame:
    """Every conversation read back from the tree: conv_id and its turns in order, each with
    role, text, learned (the text under the loss mask) and chars (with control strings)."""
    leaves = ways.select("conv_id", F.element_at("path", -1).alias("leaf"))
    return leaves.join(read_different(nodes, ways, tokenizer), "leaf").drop("leaf")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of every conversation after a round trip through the prefix tree."""
    nodes, ways = prefix_tree(turns)
    whole = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform("turns", lambda t: t["learned"]), "")
    digests = read_different(nodes, ways).select(
        "leaf", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"), F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.aggregate("turns", F.lit(0).cast("long"), lambda n, t: n + t["chars"]).alias("formatted_chars"))
    leaves = ways.select("conv_id", F.element_at("path", -1).alias("leaf"))
    return join_groups(leaves, digests, "leaf", "conv_id").drop("leaf")
