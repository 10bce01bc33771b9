"""Packing documents into fixed-length training sequences.

Documents become token ids and are cut into pieces no longer than a sequence. Pieces are dealt
into randomised groups; each group is packed on its own by first-fit decreasing, where a
tournament tree over the free room of the open sequences finds the first one that fits."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.llm.common import column, read, shares
from shelfcast.llm.tokens import word_tokenizer


def first_fit_decreasing(lengths: list[int], room: int) -> list[tuple[int, int]]:
    """(sequence, offset) of each length, longest first into the first sequence with room.

    The tree's leaves are the sequences' free room, each inner node holds the larger of its two
    children, so finding the first fit takes one walk from the root."""
    leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    tree = [room] * (2 * leaves)
    places: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        need, node = lengths[i], 1
        while node < leaves:
            node *= 2
            if tree[node] < need:
                node += 1
        places[i] = (node - leaves, room - tree[node])
        tree[node] -= need
        while node > 1:
            node //= 2
            tree[node] = max(tree[2 * node], tree[2 * node + 1])
    return places


def token_pieces(docs: DataFrame, room: int, *, end: int, tokenizer: str | None, text: str,
                 key: str) -> DataFrame:
    """Each document's ids in pieces of at most ``room``: key, start, length, doc_tokens, ids.

    ``ids`` is little-endian, two bytes an id, or four where an id needs them."""
    load = word_tokenizer(docs.sparkSession, tokenizer)
    schema = T.StructType([T.StructField("key", docs.schema[key].dataType),
                           T.StructField("start", T.LongType()),
                           T.StructField("length", T.LongType()),
                           T.StructField("doc_tokens", T.LongType()),
                           T.StructField("wide", T.BooleanType()),
                           T.StructField("ids", T.BinaryType())])

    def cut(batches):
        words = load()
        for batch in shares(batches):
            rows = []
            keys = batch.column(0)
            for n, text in enumerate(batch.column(1).to_pylist()):
                ids = words.text_ids(text, end)
                wide = bool(ids.max() >= 1 << 16)
                for start in range(0, len(ids), room):
                    piece = ids[start:start + room]
                    rows.append((n, start, len(piece), len(ids), wide,
                                 piece.astype("<u4" if wide else "<u2").tobytes()))
            at, *rest = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [keys.take(pa.array(at)), *(pa.array(x) for x in rest)],
                names=schema.fieldNames())

    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, *, room: int = 4096, end: int = 2, group: int = 8192,
                   tokenizer: str | None = None, text: str = "text", key: str = "doc_id"
                   ) -> DataFrame:
    """Every piece of every document with its place: key, start, length, doc_tokens,
    sequence_id, offset and ``ids`` (little-endian unsigned 32-bit).

    A document is its text's ids and then ``end``; null or empty text is that one id. Pieces
    fill a sequence without gaps from offset 0. Groups hold at most ``group`` pieces, whatever
    the keys are, so repeated rows and null keys never make a large one. An empty table gives
    an empty result. Other input columns are not carried."""
    pieces = token_pieces(docs, room, end=end, tokenizer=tokenizer, text=text, key=key)
    dealt = (pieces.withColumn("mix", F.xxhash64("key", "start", "doc_tokens"))
             .repartition("mix").sortWithinPartitions("mix", "key", "start", "ids").drop("mix"))
    schema = T.StructType([*pieces.schema.fields[:4], T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType()),
                           T.StructField("ids", T.BinaryType())])

    def packed(batches, base):
        lengths = [n for b in batches for n in column(b, "length")]
        places = first_fit_decreasing(lengths, room)
        done = 0
        for b in batches:
            here = places[done:done + b.num_rows]
            done += b.num_rows
            ids = [np.frombuffer(x, "<u4" if wide else "<u2").astype("<u4").tobytes()
                   for wide, x in zip(column(b, "wide"), column(b, "ids"))]
            yield pa.RecordBatch.from_arrays(
                [*b.columns[:4], pa.array([base + s for s, _ in here], pa.int64()),
                 pa.array([at for _, at in here], pa.int64()), pa.array(ids, pa.binary())],
                names=schema.fieldNames())

    def pack(batches):
        base = TaskContext.get().partitionId() << 40
        held, rows = [], 0
        for batch in shares(batches, min(512, group)):
            if rows + batch.num_rows > group:
                yield from packed(held, base)
                base, held, rows = base + rows, [], 0
            held.append(batch)
            rows += batch.num_rows
        if held:
            yield from packed(held, base)

    return dealt.mapInArrow(pack, schema).withColumnRenamed("key", key)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    packed = pack_documents(read(spark, tables_dir, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
