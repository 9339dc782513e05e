"""Late messages of the review feed by arrival day and period, counted as they arrive.

Each micro-batch appends its own counts as one attempt of its batch id (see
``reviewlake.sources.batches``), and readers add them up. There is no watermark,
so a message counts however late it is, and a restart or retry counts none twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType

from reviewlake.functions.text import utc_date
from reviewlake.operators.messages import _feed_sql, parse_messages
from reviewlake.operators.periods import period_of
from reviewlake.sources.batches import merge_batches, read_batches, write_batch

LATE_COUNTS = StructType([
    StructField("arrival_day", DateType()), StructField("period", StringType()),
    StructField("late_messages", LongType()), StructField("max_lateness_days", IntegerType())])


def count_late_messages(messages: DataFrame, before: str = "2010-01-01") -> DataFrame:
    """Valid messages dated before ``before``, per UTC arrival day and period of the review."""
    late = messages.where(F.col("review_date") < F.lit(before).cast("date")).select(
        utc_date("arrival_ts").alias("arrival_day"), period_of("review_date").alias("period"), "review_date")
    return late.groupBy("arrival_day", "period").agg(
        F.count(F.lit(1)).alias("late_messages"),
        F.max(F.datediff("arrival_day", "review_date")).alias("max_lateness_days"))


def start_late_counts(feed_stream: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Count all late messages that are available into ``root``, then stop."""
    return (feed_stream.writeStream
            .foreachBatch(lambda batch, batch_id: write_batch(count_late_messages(parse_messages(batch)), root, batch_id))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("arrival_day", "period").agg(
        F.sum("late_messages").alias("late_messages"), F.max("max_lateness_days").alias("max_lateness_days"))


def merge_late_counts(spark: SparkSession, root: str) -> None:
    """Add up the counts of the batches so far, so that reading doesn't slow down with their number."""
    merge_batches(spark, root, LATE_COUNTS, lambda counts: _sum_counts(counts).coalesce(1))


def read_late_counts(spark: SparkSession, root: str) -> DataFrame:
    """The counts of all batches so far."""
    return _sum_counts(read_batches(spark, root, LATE_COUNTS))


#: DuckDB SQL for the late counts of a whole feed.
LATE_ARRIVALS_SQL = _feed_sql("""
SELECT arrival_day, CASE WHEN year(review_date) >= 2000 THEN 'before_2010' END AS period, count(*) AS late_messages,
       CAST(max(date_diff('day', review_date, arrival_day)) AS INTEGER) AS max_lateness_days
FROM (SELECT *, CAST(timezone('UTC', arrival_ts) AS DATE) AS arrival_day FROM valid)
WHERE review_date < DATE '2010-01-01' GROUP BY 1, 2""")
