"""Message counts per business, carried from batch to batch in Spark's state store.

The stream keeps one number per business and, after each micro-batch, hands on only
those that the batch changed. They are appended as one attempt of its batch id (see
``reviewlake.sources.batches``). Counts never fall, so of a business's counts the
highest is the latest, and a batch that is tried again changes nothing.

The state lies beside the stream's offsets in its checkpoint folder and is read again
after a stop. It is spread over ``spark.sql.shuffle.partitions`` parts, a number that
stays as it was when the checkpoint was begun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from reviewlake.operators.messages import parse_messages
from reviewlake.sources.batches import merge_batches, read_batches, write_batch

RUNNING_COUNTS = StructType([
    StructField("business_id", StringType()), StructField("deliveries", LongType()), StructField("last_arrival", TimestampType())])


def count_deliveries(messages: DataFrame) -> DataFrame:
    """Per business: its valid messages, duplicates included, and when the last one arrived."""
    return messages.where(F.col("business_id").isNotNull()).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("deliveries"), F.max("arrival_ts").alias("last_arrival"))


def start_running_counts(feed_stream: DataFrame, root: str, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
    """Keep the counts at ``root`` current. Without ``processing_time`` the stream
    stops when it has counted all that is available."""
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return (count_deliveries(parse_messages(feed_stream)).writeStream.outputMode("update")
            .foreachBatch(lambda changed, batch_id: write_batch(changed, root, batch_id))
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def _latest(counts: DataFrame) -> DataFrame:
    return counts.groupBy("business_id").agg(
        F.max("deliveries").alias("deliveries"), F.max("last_arrival").alias("last_arrival"))


def merge_running_counts(spark: SparkSession, root: str) -> None:
    """Keep one count per business of the batches so far, so that reading doesn't slow down with their number."""
    merge_batches(spark, root, RUNNING_COUNTS, _latest)


def read_running_counts(spark: SparkSession, root: str) -> DataFrame:
    """The current count of each business."""
    return _latest(read_batches(spark, root, RUNNING_COUNTS))
