"""Review table jobs: flat keyed tables, period slices, replay order and data
checks."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from reviewlake.functions import strict_date
from reviewlake.operators import periods, quality
from reviewlake.plans.sources import ReviewSources
from reviewlake.schemas import FLAT_REVIEW
from reviewlake.session import run_folder
from reviewlake.sources.keyed import publish_keyed, publish_partitioned, read_keyed

log = logging.getLogger(__name__)


def publish_business(src: ReviewSources, path: str) -> DataFrame:
    """Publish the flat business table keyed and sorted by business_id."""
    publish_keyed(src.flat_business, path, "business_id")
    return read_keyed(src.spark, path)


def publish_users(src: ReviewSources, path: str) -> DataFrame:
    """Publish the flat user table keyed and sorted by user_id."""
    publish_keyed(src.flat_users, path, "user_id")
    return read_keyed(src.spark, path)


def publish_reviews(src: ReviewSources, path: str) -> tuple[DataFrame, dict]:
    """Publish the flat review table keyed and sorted by review_id.

    Returns the published table and its load statistics: rows and the number
    of reviews whose date did not parse (null or malformed raw date).
    """
    publish_keyed(src.flat_reviews, path, "review_id")
    published = read_keyed(src.spark, path)
    row = published.agg(F.count(F.lit(1)).alias("rows"),
                        F.count_if(F.col("review_date").isNull()).alias("unparsed_dates")).first()
    stats = {"rows": row["rows"], "unparsed_dates": row["unparsed_dates"]}
    log.info("published reviews at %s: %s", path, stats)
    return published, stats


def run_ingest_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat business table, published keyed by business_id."""
    return publish_business(ReviewSources(spark, data_dir), run_folder(spark, "business"))


def run_ingest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat user table, published keyed by user_id."""
    return publish_users(ReviewSources(spark, data_dir), run_folder(spark, "users"))


def run_ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat review table, published keyed by review_id."""
    return publish_reviews(ReviewSources(spark, data_dir), run_folder(spark, "reviews"))[0]


def write_period_slices(src: ReviewSources, path: str) -> str:
    """Write one folder per period with the full flat review rows, in one
    pass; files are ordered by review_date, then review_id. Returns the
    written version folder."""
    return publish_partitioned(periods.with_period(src.flat_reviews), path, "period",
                               ["review_date", "review_id"])


def read_period_slices(spark: SparkSession, version: str) -> DataFrame:
    """The slices written to ``version``, of which any may be missing."""
    return spark.read.schema(StructType([*FLAT_REVIEW.fields, StructField("period", StringType())])).parquet(version)


def run_split_reviews_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews split into the history slice and one slice per year."""
    version = write_period_slices(ReviewSources(spark, data_dir), run_folder(spark, "review_periods"))
    return read_period_slices(spark, version).select("review_id", "business_id", "review_date", "period")


def run_period_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews and reviewed businesses per period."""
    src = ReviewSources(spark, data_dir)
    return periods.period_counts(src.review_keys("business_id", "date").select(
        "business_id", strict_date("date").alias("review_date")))


def run_reviews_per_business_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per business and period."""
    src = ReviewSources(spark, data_dir)
    return periods.business_period_counts(src.review_keys("business_id", "date").select(
        "business_id", strict_date("date").alias("review_date")))


def run_reviews_in_date_pattern(spark: SparkSession, data_dir: str, pattern: str = "2010.*") -> DataFrame:
    """Reviews whose raw date text matches ``pattern`` as a whole."""
    return periods.in_date_pattern(ReviewSources(spark, data_dir).review, pattern)


def run_chronological_review_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews of each year 2010-2013 numbered in replay order."""
    src = ReviewSources(spark, data_dir)
    reviews = src.review_keys("date").select("review_id", strict_date("date").alias("review_date"))
    return periods.chronological_order(reviews)


def seed_store(src: ReviewSources) -> DataFrame:
    """The history slice: flat reviews with a year from 2000 to 2009."""
    history = periods.history_label()
    return periods.with_period(src.flat_reviews).where(F.col("period") == history).drop("period")


def run_seed_review_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history slice published as the review store's first version."""
    src = ReviewSources(spark, data_dir)
    path = run_folder(spark, "review_store_seed")
    publish_keyed(seed_store(src), path, "review_id")
    return read_keyed(spark, path)


def run_invalid_review_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews whose date is missing or not a valid calendar date."""
    return quality.invalid_dates(ReviewSources(spark, data_dir).review)


def run_review_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews pointing to an unknown business or a null or unknown user."""
    src = ReviewSources(spark, data_dir)
    return quality.reference_problems(src.review, src.business, src.reviewer)
