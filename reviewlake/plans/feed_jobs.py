"""Batch jobs over the review feed and the message rendering of reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.functions.sql import with_ctes
from reviewlake.operators import messages, periods
from reviewlake.operators.summary import SUMMARY_CTES
from reviewlake.plans.sources import ReviewSources
from reviewlake.plans.table_jobs import FLAT_REVIEW_LINE_SQL
from reviewlake.session import run_folder
from reviewlake.sources.keyed import sorted_by_key
from reviewlake.streaming import late_arrivals, running_counts, store


def run_parse_review_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid feed messages as typed review rows."""
    return messages.parse_messages(ReviewSources(spark, data_dir).review_feed)


def run_rejected_review_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed messages failing validation, with the reason."""
    return messages.rejected_messages(ReviewSources(spark, data_dir).review_feed)


def run_late_review_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid messages dated before the replayed years, with their lateness."""
    return messages.late_messages(messages.parse_messages(ReviewSources(spark, data_dir).review_feed))


def review_messages(src: ReviewSources, year: str = "2010") -> DataFrame:
    """review_id, seq and payload of the reviews of one yearly period, seq in
    (review_date, review_id) order."""
    one_year = periods.with_period(src.flat_reviews).where(F.col("period") == year)
    numbered = periods.number_in_date_order(one_year)
    return messages.review_payload(numbered).select("review_id", "seq", "payload")


def publish_messages(msgs: DataFrame, path: str, fmt: str = "text", options: dict | None = None) -> None:
    """Send messages in seq order: to a text folder (files and lines in seq
    order) or, with ``fmt='kafka'``, to the topic named in ``options``."""
    if fmt == "text":
        sorted_by_key(msgs, "seq").select("payload").write.mode("errorifexists").text(path)
    else:
        (sorted_by_key(msgs, "seq").select(F.col("review_id").alias("key"), F.col("payload").alias("value"))
         .write.format(fmt).options(**(options or {})).save())


def run_publish_review_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2010 reviews rendered as topic messages and written in seq order."""
    msgs = review_messages(ReviewSources(spark, data_dir))
    path = run_folder(spark, "review_messages")
    publish_messages(msgs, path)
    return msgs


# Expected results as DuckDB SQL over the source table review.
PUBLISH_REVIEW_MESSAGES_SQL = with_ctes(SUMMARY_CTES, periods.PERIOD_CTES, select=f"""
SELECT review_id, row_number() OVER (ORDER BY review_date, review_id) AS seq, {FLAT_REVIEW_LINE_SQL} AS payload
FROM sliced WHERE period = '2010'""")


def run_stream_late_arrivals_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late feed messages per arrival day and period, counted from the stream."""
    folder = run_folder(spark, "late_arrivals")
    feed = store.read_feed_stream(spark, ReviewSources(spark, data_dir).path("review_feed"))
    late_arrivals.start_late_counts(feed, f"{folder}/counts", f"{folder}/_checkpoint").awaitTermination()
    return late_arrivals.read_late_counts(spark, f"{folder}/counts")


def run_running_delivery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid messages per business and the last one's arrival, from the counts that the stream carries along."""
    folder = run_folder(spark, "running_counts")
    feed = store.read_feed_stream(spark, ReviewSources(spark, data_dir).path("review_feed"))
    running_counts.start_running_counts(feed, f"{folder}/counts", f"{folder}/_checkpoint").awaitTermination()
    return running_counts.read_running_counts(spark, f"{folder}/counts")


#: DuckDB SQL for the result of :func:`run_running_delivery_counts`.
RUNNING_DELIVERY_COUNTS_SQL = messages._feed_sql("""
SELECT business_id, count(*) AS deliveries, max(arrival_ts) AS last_arrival FROM valid WHERE business_id IS NOT NULL GROUP BY business_id""")
