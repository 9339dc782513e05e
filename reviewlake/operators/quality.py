"""Data checks on the review table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions import strict_date


def invalid_dates(review: DataFrame) -> DataFrame:
    """review_id and raw date of reviews whose date is null or not a strict
    yyyy-MM-dd calendar date, one row per review_id."""
    bad = F.col("date").isNull() | strict_date("date").isNull()
    return review.select("review_id", "date").where(bad).distinct()


def reference_problems(review: DataFrame, business: DataFrame, reviewer: DataFrame) -> DataFrame:
    """Reviews pointing to no known business, or else to a null or unknown user.

    One pass: reviews (deduplicated on review_id) left-join the distinct
    business ids, then only reviews that name a user left-join the distinct
    user ids, so null user ids never gather in one join partition.
    """
    reviews = review.select("review_id", "business_id", "user_id").distinct()
    known_b = business.select("business_id").distinct().withColumn("_kb", F.lit(True))
    known_u = reviewer.select("user_id").distinct().withColumn("_ku", F.lit(True))
    with_b = reviews.join(known_b, "business_id", "left")
    checked = (with_b.where(F.col("user_id").isNotNull()).join(known_u, "user_id", "left")
               .unionByName(with_b.where(F.col("user_id").isNull()).withColumn("_ku", F.lit(None).cast("boolean"))))
    problem = (F.when(F.col("_kb").isNull(), "unknown_business")
               .when(F.col("user_id").isNull(), "null_user")
               .when(F.col("_ku").isNull(), "unknown_user"))
    return (checked.select("review_id", "business_id", "user_id", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


# Expected results as DuckDB SQL over the source tables review, business and reviewer.
INVALID_REVIEW_DATES_SQL = """
SELECT DISTINCT review_id, date FROM review
WHERE date IS NULL OR NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
   OR try_strptime(date, '%Y-%m-%d') IS NULL
"""

REVIEW_REFERENCE_CHECK_SQL = """
WITH r AS (SELECT DISTINCT review_id, business_id, user_id FROM review)
SELECT * FROM (
  SELECT review_id, business_id, user_id,
         CASE WHEN business_id NOT IN (SELECT business_id FROM business) THEN 'unknown_business'
              WHEN user_id IS NULL THEN 'null_user'
              WHEN user_id NOT IN (SELECT user_id FROM reviewer) THEN 'unknown_user' END AS problem
  FROM r) WHERE problem IS NOT NULL
"""
