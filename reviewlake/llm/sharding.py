"""Sharding by jump consistent hashing.

A key's shard follows from the key and the number of shards alone, without a
table of ring positions. Seen over growing shard counts, a key jumps now and
then to the newest shard and otherwise stays, so adding a shard moves only the
rows that land in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm.prefix_sums import add_sums_before, cell_offsets
from reviewlake.llm.text import read_documents
from reviewlake.session import reliable_checkpoint


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, 0 to ``shards`` - 1, of a key of any type; null is a key too.

    From shard b, a number drawn from (key, b) says at which shard count the
    key jumps next. The last jump below ``shards`` is its shard. About
    ln(shards) jumps are taken; the fold walks over a short sequence first and
    over the full one only for keys that are not done by then.
    """
    def draw(at: Column) -> Column:
        return (F.shiftrightunsigned(F.xxhash64(key, at), 33) + 1) / F.lit(float(1 << 31))

    def jump(state: Column, _: Column) -> Column:
        ahead = F.floor((state["next"] + 1) / draw(state["next"]))
        done = state["next"] >= shards
        return F.struct(F.when(done, state["shard"]).otherwise(state["next"]).alias("shard"),
                        F.when(done, state["next"]).otherwise(ahead).alias("next"))

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    walk = lambda steps, end: F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, jump, end)
    short = min(shards, 48)
    shard = walk(short, lambda s: F.when(s["next"] >= shards, s["shard"]))
    if short < shards:
        shard = F.coalesce(shard, walk(shards, lambda s: s["shard"]))
    return shard.cast("int")


def assign_shards(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, size (bytes of the text plus 1),
    text_crc32, law, shard, slot (its place in the shard, from 0 without gaps)
    and grown_shard (its shard if there were one more).

    A null text has no bytes. Rows with equal ids, also null ones, share a shard.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    slim = docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    slim = slim.select("*", jump_shard(F.col("doc_id"), shards).alias("shard"),
                       jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"),
                       F.xxhash64("doc_id", "text_crc32", F.lit("slot")).alias("slot_key"))
    slim = reliable_checkpoint(slim)
    one = F.lit(1)
    offsets = cell_offsets(slim, "shard", "slot_key", one)
    placed = add_sums_before(slim, offsets, "shard", "slot_key", one, ["doc_id", "text_crc32", "size"], "slot")
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def run_document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and place among 16 shards."""
    return assign_shards(read_documents(spark, data_dir))
