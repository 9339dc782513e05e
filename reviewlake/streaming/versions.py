"""A table with the current version of every review, to which the feed is applied.

The last submission of a review wins: messages in the order of arrival_ts,
topic_partition and msg_offset, and any message over what the table began with.

:func:`apply_feed` appends what a feed changes: the last version of each review in
it and, in the same write, the last offset of each topic partition. Messages up to
those offsets are skipped from then on, so a feed that is applied again, in whole or
in part, changes nothing. An update costs what the feed holds, whatever the table's
size. Readers let the latest version win, and :func:`merge` stores the result in key
order, so that lookups by review_id skip most of it. A new table is in key order within
each file, which spares it a shuffle.

A topic partition must be applied in the order of its offsets, by one writer at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from reviewlake.operators.messages import FEED_KEY, parse_messages
from reviewlake.schemas import FEED, FLAT_REVIEW_COLUMNS
from reviewlake.sources.batches import batch_id_of, committed_batches, read_attempts, write_batch
from reviewlake.streaming.store import DELIVERY_KEY, STREAM_ROWS

#: A version of a review with the place of its message in the feed, and how many versions it replaced, itself
#: included. A row without review_id holds the last applied offset of a topic partition.
ROWS = StructType([*STREAM_ROWS.fields, StructField("version_count", LongType())])


def _parts(spark: SparkSession, root: str) -> tuple[list[str], list[str]]:
    """The latest merged state, and the changes after it."""
    merged = committed_batches(spark, f"{root}/merged")[-1:]
    if not merged:
        raise FileNotFoundError(f"no review table at {root}")
    return merged, committed_batches(spark, f"{root}/changes", above=batch_id_of(merged[0]))


def _latest(versions: DataFrame) -> DataFrame:
    """One row per review. Versions without a place in the feed are older than all others."""
    last = versions.groupBy("review_id").agg(
        F.max_by(F.struct(*STREAM_ROWS.fieldNames()), F.struct(*DELIVERY_KEY)).alias("last"), F.sum("version_count").alias("version_count"))
    return last.select("last.*", "version_count")


def _offsets(rows: DataFrame) -> DataFrame:
    return rows.groupBy("topic_partition").agg(F.max("msg_offset").alias("msg_offset"))


def _with_offsets(versions: DataFrame, offsets: DataFrame) -> DataFrame:
    return versions.unionByName(offsets, allowMissingColumns=True).select(*ROWS.fieldNames())


def create_table(root: str, reviews: DataFrame) -> None:
    """Start a table at ``root`` with flat reviews, one row per review_id."""
    first = reviews.select(*FLAT_REVIEW_COLUMNS, *[F.lit(None).cast(ROWS[c].dataType).alias(c) for c in DELIVERY_KEY],
                           F.lit(1).cast("long").alias("version_count"))
    write_batch(first.sortWithinPartitions("review_id"), f"{root}/merged", 0)


def apply_feed(root: str, feed: DataFrame) -> None:
    """Apply the messages of ``feed`` that the table at ``root`` hasn't seen. Invalid ones are skipped."""
    spark = feed.sparkSession
    merged, changes = _parts(spark, root)
    seen = _offsets(read_attempts(spark, merged + changes, ROWS).where("review_id IS NULL")).withColumnRenamed("msg_offset", "_seen")
    # One row per topic partition.
    new = feed.select(*FEED.fieldNames()).join(F.broadcast(seen), "topic_partition", "left").where(
        "_seen IS NULL OR msg_offset > _seen").drop("_seen").persist()
    try:
        if not new.isEmpty():
            versions = parse_messages(new).dropDuplicates(FEED_KEY).withColumn("version_count", F.lit(1).cast("long"))
            write_batch(_with_offsets(_latest(versions), _offsets(new)), f"{root}/changes", batch_id_of((merged + changes)[-1]) + 1)
    finally:
        new.unpersist()


def start_updates(feed_stream: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Apply all that is available in a stream of feed messages to the table at ``root``, batch by batch."""
    return (feed_stream.writeStream.foreachBatch(lambda batch, _: apply_feed(root, batch))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def latest_in_order(versions: DataFrame) -> DataFrame:
    """:func:`_latest` in key order. The shuffle into ranges of keys also brings the versions of a review together."""
    return _latest(versions.repartitionByRange("review_id")).sortWithinPartitions("review_id")


def merge(spark: SparkSession, root: str) -> None:
    """Store the table's current state in key order. Readers go on with the old parts until it is complete."""
    merged, changes = _parts(spark, root)
    if changes:
        rows = read_attempts(spark, merged + changes, ROWS)
        state = _with_offsets(latest_in_order(rows.where("review_id IS NOT NULL")), _offsets(rows.where("review_id IS NULL")))
        write_batch(state, f"{root}/merged", batch_id_of(changes[-1]))


def read_table(spark: SparkSession, root: str) -> DataFrame:
    """The current version of each review: its flat columns and version_count, all versions seen, redeliveries included."""
    merged, changes = _parts(spark, root)
    versions = read_attempts(spark, merged + changes, ROWS).where("review_id IS NOT NULL")
    return (_latest(versions) if changes else versions).select(*FLAT_REVIEW_COLUMNS, "version_count")
