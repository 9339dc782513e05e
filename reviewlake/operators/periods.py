"""Period slices of the reviews and their replay order.

A review's period is ``before_2010`` when its date's year is 2000-2009 and the
year itself for 2010-2013; other dates (and null dates) have no period.

Numbering reviews 1, 2, ... within a period in (review_date, review_id) order
must not funnel a whole period (a quarter of the data) into one task, so it is
done in two levels: rows are grouped into (period, date, first two characters
of review_id) cells, whose order agrees with the (date, id) order; a small
table of per-cell counts gives each cell its starting offset by a running sum;
then rows are numbered within their cell only. The cell table is bounded by
the calendar times the id alphabet, independent of the number of reviews, and
a hot day is spread over many cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.ordering import number_by_cells
from reviewlake.functions.sql import with_ctes
from reviewlake.operators.summary import SUMMARY_CTES

#: Default bounds of the split: history years start at FIRST_YEAR, the years
#: from CUTOFF_YEAR to LAST_YEAR get their own slice.
FIRST_YEAR = 2000
CUTOFF_YEAR = 2010
LAST_YEAR = 2013

#: Characters of review_id that subdivide one day when numbering.
ORDER_BUCKET_CHARS = 2


def history_label(cutoff: int = CUTOFF_YEAR) -> str:
    return f"before_{cutoff}"


def period_of(date: Column | str, first: int = FIRST_YEAR, cutoff: int = CUTOFF_YEAR,
              last: int = LAST_YEAR) -> Column:
    """The period label of a date, null when it falls in no period."""
    d = F.col(date) if isinstance(date, str) else date
    y = F.year(d)
    return (F.when(y.between(first, cutoff - 1), F.lit(history_label(cutoff)))
            .when(y.between(cutoff, last), y.cast("string")))


def with_period(reviews: DataFrame, **bounds) -> DataFrame:
    """Reviews that fall in a period, with a ``period`` column."""
    return reviews.withColumn("period", period_of("review_date", **bounds)).where(F.col("period").isNotNull())


def yearly_periods(cutoff: int = CUTOFF_YEAR, last: int = LAST_YEAR) -> list[str]:
    return [str(y) for y in range(cutoff, last + 1)]


def number_in_date_order(reviews: DataFrame, group: str = "period",
                         bucket_chars: int = ORDER_BUCKET_CHARS) -> DataFrame:
    """Add ``seq``: 1, 2, ... within ``group`` by review_date, then review_id
    (rows need a non-null review_date)."""
    cells = {"_day": F.col("review_date"), "_cell": F.substring("review_id", 1, bucket_chars)}
    return number_by_cells(reviews, [group], cells, [F.asc("_day"), F.asc("_cell")], [F.asc("review_id")])


def chronological_order(reviews: DataFrame, **bounds) -> DataFrame:
    """review_id, period, review_date and seq for the yearly periods."""
    yearly = with_period(reviews, **bounds).where(F.col("period").isin(yearly_periods(
        bounds.get("cutoff", CUTOFF_YEAR), bounds.get("last", LAST_YEAR))))
    return number_in_date_order(yearly.select("review_id", "period", "review_date")).select(
        "review_id", "period", "review_date", "seq")


def period_counts(reviews: DataFrame) -> DataFrame:
    """Per period: reviews and distinct businesses."""
    return with_period(reviews).groupBy("period").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_distinct("business_id").alias("businesses"))


def business_period_counts(reviews: DataFrame) -> DataFrame:
    """Per (business_id, period): reviews."""
    return with_period(reviews).groupBy("business_id", "period").agg(F.count(F.lit(1)).alias("reviews"))


def in_date_pattern(review: DataFrame, pattern: str = "2010.*") -> DataFrame:
    """Raw reviews whose date text matches ``pattern`` as a whole, one row per
    review_id. The filter runs before the deduplication shuffle."""
    whole = F.col("date").rlike(rf"\A(?:{pattern})\z")
    return review.select("review_id", "date").where(whole).distinct()


# Expected results as DuckDB SQL over the source table review.
PERIOD_CTES = [
    ("per", """
       SELECT *, CASE WHEN year(review_date) BETWEEN 2000 AND 2009 THEN 'before_2010'
                      WHEN year(review_date) BETWEEN 2010 AND 2013 THEN CAST(year(review_date) AS VARCHAR) END AS period
       FROM fr"""),
    ("sliced", "SELECT * FROM per WHERE period IS NOT NULL"),
]

SPLIT_REVIEWS_BY_PERIOD_SQL = with_ctes(SUMMARY_CTES, PERIOD_CTES, select=
    "SELECT review_id, business_id, review_date, period FROM sliced")

PERIOD_REVIEW_COUNTS_SQL = with_ctes(SUMMARY_CTES, PERIOD_CTES, select="""
SELECT period, count(*) AS reviews, count(DISTINCT business_id) AS businesses FROM sliced GROUP BY period""")

REVIEWS_PER_BUSINESS_PER_PERIOD_SQL = with_ctes(SUMMARY_CTES, PERIOD_CTES, select="""
SELECT business_id, period, count(*) AS reviews FROM sliced GROUP BY business_id, period""")

CHRONOLOGICAL_REVIEW_ORDER_SQL = with_ctes(SUMMARY_CTES, PERIOD_CTES, select="""
SELECT review_id, period, review_date,
       row_number() OVER (PARTITION BY period ORDER BY review_date, review_id) AS seq
FROM sliced WHERE period <> 'before_2010'""")

SEED_REVIEW_STORE_SQL = with_ctes(SUMMARY_CTES, PERIOD_CTES, select="""
SELECT review_id, business_id, user_id, review_stars, review_date, review_text, type,
       votes_funny, votes_useful, votes_cool
FROM sliced WHERE period = 'before_2010'""")

REVIEWS_IN_DATE_PATTERN_SQL = """
SELECT DISTINCT review_id, date FROM review WHERE regexp_full_match(date, '2010.*')
"""
