"""Decoded source records to the three flat keyed tables.

* business: categories list flattened to text, line breaks in the address
  scrubbed; ``neighborhoods`` and ``type`` dropped.
* users: one row per user_id (a profile exported twice is identical), votes
  struct flattened.
* reviews: one row per review_id (repeated rows are identical), strict
  yyyy-MM-dd dates, line breaks in the text scrubbed, votes flattened.

Rows that share a review_id (or user_id) are exact copies of one record, so
deduplication is ``distinct()`` over the projected columns: a hash aggregate
with map-side partial aggregation, so even a record copied across a large
share of the rows collapses before the shuffle. (A key-only
``dropDuplicates`` would have to carry the text columns through a sort-based
aggregate.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions import categories_text, scrub_line_breaks, strict_date


def flatten_business(business: DataFrame) -> DataFrame:
    """The flat business table. Rows with a null business_id are rejected."""
    return business.where(F.col("business_id").isNotNull()).select(
        "business_id",
        "name",
        categories_text("categories").alias("categories"),
        "review_count",
        "stars",
        "open",
        scrub_line_breaks("full_address").alias("full_address"),
        "city",
        "state",
        "longitude",
        "latitude",
    )


def _votes(prefix: str = "votes") -> list:
    return [F.col(f"{prefix}.{field}").alias(f"votes_{field}") for field in ("funny", "useful", "cool")]


def flatten_users(reviewer: DataFrame) -> DataFrame:
    """The flat user table, one row per user_id."""
    return reviewer.select(
        "user_id", "name", "average_stars", "review_count", "type", *_votes()
    ).distinct()


def review_columns(review: DataFrame) -> DataFrame:
    """Flat review columns of each raw review row, before deduplication."""
    return review.select(
        "review_id",
        "business_id",
        "user_id",
        F.col("stars").alias("review_stars"),
        strict_date("date").alias("review_date"),
        scrub_line_breaks("text").alias("review_text"),
        "type",
        *_votes(),
    )


def flatten_reviews(review: DataFrame) -> DataFrame:
    """The flat review table, one row per review_id. A date that is not a
    strict yyyy-MM-dd calendar date becomes null and the review is kept."""
    return review_columns(review).distinct()


def unique_reviews(review: DataFrame, *columns: str) -> DataFrame:
    """Selected raw columns, one row per review_id.

    Only the named columns travel through the deduplication shuffle, which
    keeps it narrow when the long review text is not needed.
    """
    cols = ["review_id"] + [c for c in columns if c != "review_id"]
    return review.select(*cols).distinct()


# Expected results as DuckDB SQL for the flat tables over the source tables business,
# reviewer and review; used by tests and composed into the other expected-result queries.
FLAT_BUSINESS_SQL = """
SELECT business_id, name,
       replace(replace(array_to_string(categories, ', '), '"', ''), ',', '#') AS categories,
       review_count, stars, "open",
       replace(replace(full_address, chr(10), '*'), chr(13), '*') AS full_address,
       city, state, longitude, latitude
FROM business
WHERE business_id IS NOT NULL
"""

FLAT_USERS_SQL = """
SELECT DISTINCT ON (user_id) user_id, name, average_stars, review_count, type,
       votes.funny AS votes_funny, votes.useful AS votes_useful, votes.cool AS votes_cool
FROM reviewer
"""

FLAT_REVIEWS_SQL = """
SELECT DISTINCT ON (review_id) review_id, business_id, user_id, stars AS review_stars,
       CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS review_date,
       replace(replace(text, chr(10), '*'), chr(13), '*') AS review_text, type,
       votes.funny AS votes_funny, votes.useful AS votes_useful, votes.cool AS votes_cool
FROM review
"""
