"""Jobs over the business summary: each takes a session and a data folder and
returns its result as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.operators import summary as ops
from reviewlake.plans.sources import ReviewSources
from reviewlake.session import run_folder
from reviewlake.sources.keyed import publish_keyed, read_keyed


def summary_frame(src: ReviewSources, how: str = "inner") -> DataFrame:
    """The business summary as a lazy DataFrame (nothing written)."""
    reviews = src.review_keys("business_id", "user_id")
    return ops.business_summary(src.flat_business, reviews, src.reviewer, how=how)


def publish_summary(src: ReviewSources, path: str) -> DataFrame:
    """Publish the summary as a keyed table sorted by business_id at ``path``
    and return the published content."""
    publish_keyed(summary_frame(src), path, "business_id")
    return read_keyed(src.spark, path)


def run_business_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reviewed business with its recorded count beside its counts from
    active users and from all users, published as a keyed table."""
    return publish_summary(ReviewSources(spark, data_dir), run_folder(spark, "business_summary"))


def run_business_summary_all_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary keeping every listed business, zero counts where absent."""
    return summary_frame(ReviewSources(spark, data_dir), how="left")


def run_active_user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded stars beside the average stars by active users and by everyone."""
    src = ReviewSources(spark, data_dir)
    return ops.active_user_ratings(src.flat_business, src.review_keys("business_id", "user_id", "stars"), src.reviewer)


def run_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose own profile count marks them active."""
    return ops.active_users(ReviewSources(spark, data_dir).reviewer)


def run_review_counts_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business: reviews, and reviews naming a user."""
    src = ReviewSources(spark, data_dir)
    return ops.review_counts_all_users(src.review_keys("business_id", "user_id"))


def run_review_counts_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business: reviews written by active users."""
    src = ReviewSources(spark, data_dir)
    return ops.review_counts_active_users(src.review_keys("business_id", "user_id"), src.reviewer)


def run_count_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computed all-user count against the recorded count, per summary row."""
    return ops.count_differences(summary_frame(ReviewSources(spark, data_dir)))


def run_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often computed counts exceed, match or fall short of recorded ones."""
    return ops.count_reconciliation(ops.count_differences(summary_frame(ReviewSources(spark, data_dir))))


def run_distinct_reviewers_per_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users and reviews per business."""
    src = ReviewSources(spark, data_dir)
    return ops.distinct_reviewers(src.review_keys("business_id", "user_id"))


def run_approx_distinct_reviewers_per_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per business from one sketch pass."""
    return ops.approx_distinct_reviewers(ReviewSources(spark, data_dir).review.select("business_id", "user_id"))


def business_prefix_scan(summary: DataFrame, prefix: str) -> DataFrame:
    """Summary rows whose business_id begins with ``prefix`` (exact code
    points); the predicate reaches the Parquet scan of a published summary,
    where the key order makes row-group statistics skip most of the file."""
    return (summary.where(F.col("business_id").startswith(prefix))
            .select("business_id", "name", "review_count_recorded"))


def run_business_prefix_scan(spark: SparkSession, data_dir: str, prefix: str = "A") -> DataFrame:
    """Published summary rows whose key begins with ``prefix``."""
    summary = publish_summary(ReviewSources(spark, data_dir), run_folder(spark, "business_summary"))
    return business_prefix_scan(summary, prefix)
