"""Search jobs over a whole table of searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.operators import index as index_ops
from reviewlake.operators import search as ops
from reviewlake.operators import summary as summary_ops
from reviewlake.operators.review_search import search_review_texts
from reviewlake.plans.sources import ReviewSources
from reviewlake.plans.summary_jobs import summary_frame


def _postings(src: ReviewSources) -> DataFrame:
    return index_ops.keyword_postings(src.flat_business)


def run_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered lower-case terms of each search."""
    return ops.search_terms(ReviewSources(spark, data_dir).searches)


def run_term_keyword_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every index keyword beginning with each search term."""
    src = ReviewSources(spark, data_dir)
    return ops.term_keyword_matches(ops.search_terms(src.searches), _postings(src))


def run_first_keyword_per_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest index keyword beginning with each search term."""
    src = ReviewSources(spark, data_dir)
    return ops.first_keyword_per_term(ops.search_terms(src.searches), _postings(src))


def run_search_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses posted under each search's chosen keywords, with hits."""
    src = ReviewSources(spark, data_dir)
    postings = _postings(src)
    chosen = ops.first_keyword_per_term(ops.search_terms(src.searches), postings)
    return ops.search_candidates(chosen, postings)


def indexed_search(src: ReviewSources, **options) -> DataFrame:
    """Indexed search of ``src.searches``; options as in
    :func:`reviewlake.operators.search.indexed_search`."""
    return ops.indexed_search(src.searches, _postings(src), summary_frame(src), **options)


def full_scan_search(src: ReviewSources) -> DataFrame:
    return ops.full_scan_search(src.searches, summary_frame(src))


def run_indexed_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches answered through the index, first matching keyword per term."""
    return indexed_search(ReviewSources(spark, data_dir))


def run_indexed_search_all_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches answered through the index with every matching keyword."""
    return indexed_search(ReviewSources(spark, data_dir), match="all")


def run_indexed_search_with_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indexed search listing a business once per posting that reached it."""
    return indexed_search(ReviewSources(spark, data_dir), repeats=True)


def run_regex_term_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indexed search whose filter treats each term as a regular expression."""
    return indexed_search(ReviewSources(spark, data_dir), regex=True)


def run_full_scan_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches answered against every summarized business, without the index."""
    return full_scan_search(ReviewSources(spark, data_dir))


def top_results(src: ReviewSources, k: int = 11) -> DataFrame:
    """The ``k`` best indexed results per search; the rank filter plans as a
    per-partition group limit before the final window."""
    return indexed_search(src, top=k)


def run_top_results_per_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven best indexed results of each search."""
    return top_results(ReviewSources(spark, data_dir))


def hit_comparison(src: ReviewSources) -> DataFrame:
    """Per search with terms: result counts of the first-keyword search, the
    all-prefix search and the full scan."""
    def counts(hits: DataFrame, name: str) -> DataFrame:
        return hits.withColumnRenamed("hits", name)
    queries = ops.search_term_lists(src.searches).select("query_id")
    indexed = lambda match: ops.indexed_hits(src.searches, _postings(src), summary_frame(src), match)
    joined = (queries
              .join(counts(indexed("first"), "indexed_hits"), "query_id", "left")
              .join(counts(indexed("all"), "all_prefix_hits"), "query_id", "left")
              .join(counts(ops.full_scan_hits(src.searches, summary_frame(src)), "scan_hits"), "query_id", "left"))
    return joined.select("query_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                       for c in ("indexed_hits", "all_prefix_hits", "scan_hits")])


def run_search_hit_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result counts of the three search methods side by side."""
    return hit_comparison(ReviewSources(spark, data_dir))


def run_searches_without_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """What users searched for in vain, how often, and what a full scan would have found."""
    src = ReviewSources(spark, data_dir)
    return ops.searches_without_results(src.searches, _postings(src), summary_frame(src))


def run_unsearchable_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indexed businesses missing from the summary, with their review counts."""
    src = ReviewSources(spark, data_dir)
    counts = summary_ops.review_counts_all_users(src.review_keys("business_id", "user_id"))
    return ops.unsearchable_businesses(src.flat_business, _postings(src), summary_frame(src), counts)


def run_search_review_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The businesses whose reviews mention every word of a search, most mentions first."""
    src = ReviewSources(spark, data_dir)
    return search_review_texts(src.searches, src.business, src.review)
