"""Per-business review counts and the business summary.

The summary puts three counts side by side: the review count the source
recorded, the reviews written by active users (profiles with at least
``min_reviews`` reviews of their own) and the reviews by everyone.

Plan shape (the reviews side dominates):

1. one hash shuffle on review_id deduplicates repeated review rows; only
   review_id, business_id and user_id travel;
2. reviews with a user are joined to the distinct active user ids on user_id.
   Reviews without a user skip the join, so null ids never pile into one
   partition; adaptive execution turns the join into a broadcast when the
   active-user side proves small at run time and splits skewed partitions of
   hot users otherwise;
3. one aggregate on business_id computes every count in a single pass, with
   map-side partial aggregation, so a business holding a large share of the
   reviews is combined before the shuffle.

The business table then joins the per-business counts on business_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.sql import with_ctes
from reviewlake.operators.ingest import FLAT_BUSINESS_SQL, FLAT_REVIEWS_SQL

#: A user is active when the profile's own review count is at least this.
ACTIVE_MIN_REVIEWS = 10


def active_users(users: DataFrame, min_reviews: int = ACTIVE_MIN_REVIEWS) -> DataFrame:
    """Distinct active users: review_count >= ``min_reviews``; a null count is
    not active. Returns user_id and review_count."""
    return (users.where(F.col("review_count") >= min_reviews)
            .select("user_id", "review_count")
            .distinct())


def _count_columns(active_flag: str | None = None) -> list:
    cols = [F.count(F.lit(1)).alias("cal_review_count"), F.count("user_id").alias("cal_user_count")]
    if active_flag:
        cols.append(F.count_if(F.col(active_flag)).alias("active_review_count"))
    return cols


def review_counts_all_users(reviews: DataFrame) -> DataFrame:
    """Per business: its reviews, and its reviews that name a user (not
    distinct users). ``reviews`` must hold one row per review_id."""
    return reviews.groupBy("business_id").agg(*_count_columns())


def review_counts_active_users(reviews: DataFrame, users: DataFrame,
                               min_reviews: int = ACTIVE_MIN_REVIEWS) -> DataFrame:
    """Per business: its reviews written by active users. Reviews by null,
    unknown or inactive users drop out."""
    active_ids = active_users(users, min_reviews).select("user_id")
    kept = reviews.join(active_ids, "user_id", "left_semi")
    return kept.groupBy("business_id").agg(*_count_columns())


def review_counts(reviews: DataFrame, users: DataFrame,
                  min_reviews: int = ACTIVE_MIN_REVIEWS) -> DataFrame:
    """All counts in one pass over the reviews.

    Returns business_id, cal_review_count (all reviews), cal_user_count (all
    reviews naming a user) and active_review_count (reviews by active users).
    """
    flags = active_users(users, min_reviews).select(F.col("user_id").alias("_user"), F.lit(True).alias("_flag"))
    # Reviews without a user are spread over the join by their own id, and a match there doesn't count.
    flagged = (reviews.select("business_id", "user_id", F.coalesce("user_id", "review_id").alias("_user"))
               .join(flags, "_user", "left")
               .withColumn("_active", F.col("_flag").isNotNull() & F.col("user_id").isNotNull()))
    return flagged.groupBy("business_id").agg(*_count_columns("_active"))


def business_summary(business: DataFrame, reviews: DataFrame, users: DataFrame,
                     min_reviews: int = ACTIVE_MIN_REVIEWS, how: str = "inner") -> DataFrame:
    """The business summary.

    ``business`` is the flat business table, ``reviews`` one row per
    review_id, ``users`` the user profiles. With ``how='inner'`` only
    businesses with at least one active-user review are kept; ``how='left'``
    keeps every business with zero counts. Ids unknown to ``business`` never
    give a row.
    """
    counts = review_counts(reviews, users, min_reviews)
    joined = business.join(counts, "business_id", "left")
    if how == "inner":
        joined = joined.where(F.col("active_review_count") > 0)
    elif how != "left":
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    return joined.select(
        "business_id", "name", "categories",
        F.col("review_count").cast("long").alias("review_count_recorded"),
        "stars", "open", "full_address", "city", "state", "longitude", "latitude",
        F.coalesce(F.col("active_review_count"), F.lit(0)).cast("long").alias("review_count_active_user"),
        F.coalesce(F.col("cal_review_count"), F.lit(0)).cast("long").alias("review_count_all_user"),
    )


def active_user_ratings(business: DataFrame, reviews: DataFrame, users: DataFrame,
                        min_reviews: int = ACTIVE_MIN_REVIEWS) -> DataFrame:
    """Per business with an active-user review: its recorded stars beside the
    average stars given by active users and by everyone. ``reviews`` holds one
    row per review_id; null stars are left out of the averages."""
    flags = active_users(users, min_reviews).select(F.col("user_id").alias("_user"), F.lit(True).alias("_flag"))
    active = F.col("_flag").isNotNull() & F.col("user_id").isNotNull()
    ratings = (reviews.select("business_id", "user_id", "stars", F.coalesce("user_id", "review_id").alias("_user"))
               .join(flags, "_user", "left").groupBy("business_id")
               .agg(F.avg(F.when(active, F.col("stars"))).alias("average_stars_active_user"),
                    F.avg("stars").alias("average_stars_all_user"), F.count_if(active).alias("_active"))
               .where("_active > 0").drop("_active"))
    return business.select("business_id", "stars").join(ratings, "business_id")


def count_differences(summary: DataFrame) -> DataFrame:
    """Computed all-user count minus the recorded count, per summary row."""
    return summary.select(
        "business_id", "review_count_recorded", "review_count_all_user",
        (F.col("review_count_all_user") - F.col("review_count_recorded")).alias("difference"),
    )


def count_reconciliation(differences: DataFrame) -> DataFrame:
    """How often the computed count exceeds, matches or falls short of the
    recorded one: outcome, businesses and total_difference."""
    d = F.col("difference")
    outcome = (F.when(d.isNull(), "unknown").when(d > 0, "more").when(d == 0, "equal").otherwise("fewer"))
    return (differences.groupBy(outcome.alias("outcome"))
            .agg(F.count(F.lit(1)).alias("businesses"), F.sum(d).alias("total_difference")))


def distinct_reviewers(reviews: DataFrame) -> DataFrame:
    """Per business: distinct non-null users and reviews (one row per
    review_id in ``reviews``)."""
    return reviews.groupBy("business_id").agg(
        F.count_distinct("user_id").alias("reviewers"), F.count(F.lit(1)).alias("reviews"))


def approx_distinct_reviewers(review: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Per business: an estimate of its distinct users.

    A HyperLogLog sketch is insensitive to repeated rows, so the raw review
    table is read without the deduplication shuffle: one partially aggregated
    shuffle on business_id. The sketch of a business with few users is a short
    list and exact; with 2 ** 14 buckets the standard error is below 1%.
    """
    sketch = F.hll_sketch_agg("user_id", log_buckets)
    return review.groupBy("business_id").agg(
        F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias("approx_reviewers"))


# Expected results as DuckDB SQL over the source tables business, reviewer and review.
ACTIVE_USERS_SQL = "SELECT DISTINCT user_id, review_count FROM reviewer WHERE review_count >= 10"

#: Named steps of the summary: flat business and reviews, active users, both
#: counts and the summary over every business (``s``).
SUMMARY_CTES = [
    ("fb", FLAT_BUSINESS_SQL),
    ("fr", FLAT_REVIEWS_SQL),
    ("au", "SELECT DISTINCT user_id FROM reviewer WHERE review_count >= 10"),
    ("all_c", "SELECT business_id, count(*) AS n, count(user_id) AS nu FROM fr GROUP BY business_id"),
    ("act_c", "SELECT business_id, count(*) AS n FROM fr JOIN au ON fr.user_id = au.user_id GROUP BY business_id"),
    ("s", """
       SELECT fb.business_id, fb.name, fb.categories, CAST(fb.review_count AS BIGINT) AS review_count_recorded,
              fb.stars, fb."open", fb.full_address, fb.city, fb.state, fb.longitude, fb.latitude,
              CAST(coalesce(act_c.n, 0) AS BIGINT) AS review_count_active_user,
              CAST(coalesce(all_c.n, 0) AS BIGINT) AS review_count_all_user
       FROM fb LEFT JOIN act_c ON fb.business_id = act_c.business_id
               LEFT JOIN all_c ON fb.business_id = all_c.business_id"""),
    ("bs", "SELECT * FROM s WHERE review_count_active_user > 0"),
]

REVIEW_COUNTS_ALL_USERS_SQL = with_ctes(SUMMARY_CTES, select=
    "SELECT business_id, n AS cal_review_count, nu AS cal_user_count FROM all_c")

REVIEW_COUNTS_ACTIVE_USERS_SQL = with_ctes(SUMMARY_CTES, select=
    "SELECT business_id, n AS cal_review_count, n AS cal_user_count FROM act_c")

BUSINESS_SUMMARY_SQL = with_ctes(SUMMARY_CTES, select="SELECT * FROM bs")

BUSINESS_SUMMARY_ALL_BUSINESSES_SQL = with_ctes(SUMMARY_CTES, select="SELECT * FROM s")

ACTIVE_USER_RATINGS_SQL = with_ctes(SUMMARY_CTES, select="""
SELECT fb.business_id, fb.stars, avg(fr.review_stars) FILTER (au.user_id IS NOT NULL) AS average_stars_active_user,
       avg(fr.review_stars) AS average_stars_all_user
FROM fb JOIN fr ON fb.business_id = fr.business_id LEFT JOIN au ON fr.user_id = au.user_id
GROUP BY fb.business_id, fb.stars HAVING count(au.user_id) > 0""")

COUNT_DIFFERENCES_SQL = with_ctes(SUMMARY_CTES, select="""
SELECT business_id, review_count_recorded, review_count_all_user,
       review_count_all_user - review_count_recorded AS difference
FROM bs""")

COUNT_RECONCILIATION_SQL = with_ctes(SUMMARY_CTES, select="""
SELECT CASE WHEN d IS NULL THEN 'unknown' WHEN d > 0 THEN 'more' WHEN d = 0 THEN 'equal' ELSE 'fewer' END AS outcome,
       count(*) AS businesses, sum(d) AS total_difference
FROM (SELECT review_count_all_user - review_count_recorded AS d FROM bs) GROUP BY 1""")

DISTINCT_REVIEWERS_PER_BUSINESS_SQL = with_ctes(SUMMARY_CTES, select="""
SELECT business_id, count(DISTINCT user_id) AS reviewers, count(*) AS reviews FROM fr GROUP BY business_id""")

BUSINESS_PREFIX_SCAN_SQL = with_ctes(SUMMARY_CTES, select="""
SELECT business_id, name, review_count_recorded FROM bs WHERE starts_with(business_id, 'A')""")
