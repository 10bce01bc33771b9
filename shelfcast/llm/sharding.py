"""Sharding by fixed virtual slots.

Records hash into thousands of slots whose number never changes. Bytes are summed per slot,
and a small slot map says which shard owns each slot. Balancing edits only the map: a new
version moves whole slots, and every other record stays where it is. The record's place in its
shard comes from its rank in the slot and the row counts of the slots before it, so no task
ever handles a whole shard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.common import read, saved

SLOTS = 8192


def slot_sizes(records: DataFrame) -> DataFrame:
    """Bytes and rows of each virtual slot that has records (at most ``SLOTS`` rows)."""
    return records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"),
                                               F.count("*").alias("rows"))


def deal_slots(slots: DataFrame, shards: int) -> DataFrame:
    """Give each slot of ``slots`` (virtual_slot, bytes, rows, shard or null) a shard.

    Slots that already have a shard keep it. The others go, largest first, each to the shard
    with the fewest bytes so far. The fold runs over one row per slot, a fixed number."""
    held = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.aggregate(
        F.filter("_all", lambda x: x["shard"] == s), F.lit(0).cast("long"),
        lambda total, x: total + x["bytes"]))
    free = F.reverse(F.sort_array(F.filter("_all", lambda x: x["shard"].isNull())))

    def place(state, slot):
        to = F.array_position(state["load"], F.array_min(state["load"])).cast("int") - 1
        return F.struct(
            F.transform(state["load"],
                        lambda b, i: F.when(i == to, b + slot["bytes"]).otherwise(b)).alias("load"),
            F.concat(state["dealt"], F.array(to)).alias("dealt"))

    dealt = F.aggregate("_free", F.struct(F.col("_held").alias("load"),
                                          F.array().cast("array<int>").alias("dealt")),
                        place, lambda state: state["dealt"])
    new = (slots.agg(F.collect_list(F.struct("bytes", "virtual_slot", "rows", "shard")).alias("_all"))
           .select(held.alias("_held"), free.alias("_free"))
           .select(F.explode(F.arrays_zip("_free", dealt.alias("to"))).alias("x"))
           .select("x._free.virtual_slot", "x._free.bytes", "x._free.rows",
                   F.col("x.to").alias("shard")))
    return slots.where("shard is not null").select(*new.columns).unionByName(new)


def first_map(sizes: DataFrame, shards: int) -> DataFrame:
    """Version 1 of the slot map: every slot dealt to the shards by bytes."""
    free = sizes.withColumn("shard", F.lit(None).cast("int"))
    return deal_slots(free, shards).withColumn("version", F.lit(1))


def next_map(current: DataFrame, sizes: DataFrame, shards: int) -> DataFrame:
    """The next version of the map for today's slot ``sizes`` and shard count.

    A slot stays unless its shard is gone or holds more than an even share of the bytes; the
    slots beyond that share are dealt again. So adding shards moves about their share only."""
    fill = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot")
    even = Window.partitionBy()
    kept = (sizes.join(current.select("virtual_slot", "shard", "version"), "virtual_slot", "left")
            .withColumn("version", F.max("version").over(even))
            .withColumn("_even", F.sum("bytes").over(even) / shards)
            .withColumn("_filled", F.sum("bytes").over(fill))
            .withColumn("shard", F.when((F.col("shard") < shards)
                                        & (F.col("_filled") <= F.col("_even")), F.col("shard"))))
    version = kept.select(F.max("version")).scalar()
    return deal_slots(kept.select("virtual_slot", "bytes", "rows", "shard"), shards).withColumn(
        "version", version + 1)


def place_records(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Records with ``shard`` and ``slot``, their gapless place within the shard.

    The map has at most ``SLOTS`` rows and is broadcast."""
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(
        Window.unboundedPreceding, -1)
    bases = slot_map.select("virtual_slot", "shard", "version",
                            F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_base"))
    inside = Window.partitionBy("virtual_slot").orderBy("_order")
    return (records.withColumn("_place", F.row_number().over(inside) - 1)
            .join(F.broadcast(bases), "virtual_slot")
            .withColumn("slot", F.col("_base") + F.col("_place")).drop("_base", "_place", "_order"))


def shard_records(docs: DataFrame, shards: int, *, text: str = "text", key: str = "doc_id",
                  last_map: DataFrame | None = None) -> DataFrame:
    """Every document's shard, with shard sizes near equal in bytes.

    A record's size is its text's UTF-8 bytes plus 8. Its virtual slot comes from key and
    content, so repeated keys and null keys spread as long as their texts differ, and rows that
    are equal throughout spread by their number among equals. Null text counts as empty. An
    empty table gives an empty result. Texts are never split: one that is longer than an even
    share makes its shard that much larger.

    ``last_map`` is the slot map of data that is stored already: virtual_slot, shard and version,
    as in the distinct rows of an earlier result. Its next version is then used, so only slots of
    lost or overfull shards move. Without one, all slots are dealt as version 1. Returns key,
    size, text_crc32, virtual_slot, shard, slot and the map's version; other input columns are
    not carried."""
    body = F.coalesce(F.col(text), F.lit(""))
    records = docs.select(
        F.col(key), (F.octet_length(body) + 8).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"))
    # Equal rows are counted and written out again by the thousand, so that no task holds them all.
    last = F.least(F.col("_n"), (F.col("_part") + 1) * 1000) - 1
    records = (records.groupBy(*records.columns).agg(F.count("*").alias("_n"))
               .withColumn("_part", F.explode(F.expr("sequence(0L, (_n - 1) div 1000)")))
               .repartition(key, "text_crc32", "_part")
               .withColumn("_copy", F.explode(F.sequence(F.col("_part") * 1000, last)))
               .drop("_n", "_part"))
    place = F.when(F.col("_copy") == 0, F.xxhash64(key, "text_crc32")).otherwise(
        F.xxhash64(key, "text_crc32", "_copy"))
    records = (records.withColumn("_order", F.struct(key, "text_crc32", "size", "_copy"))
               .withColumn("virtual_slot", F.pmod(place, F.lit(SLOTS)).cast("int")).drop("_copy"))
    records = saved(records, "shard-records")
    sizes = slot_sizes(records)
    slot_map = saved(first_map(sizes, shards) if last_map is None else next_map(
        last_map, sizes, shards), "slot-map")
    return place_records(records, slot_map)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt to 24 shards of near equal bytes."""
    placed = shard_records(read(spark, tables_dir, "documents"), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
                         "version")
