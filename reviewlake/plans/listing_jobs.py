"""Listing update jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.functions.sql import with_ctes
from reviewlake.operators import index, listings
from reviewlake.plans.sources import ReviewSources
from reviewlake.session import reliable_checkpoint, run_folder
from reviewlake.sources.keyed import publish_keyed, read_keyed


def run_ingest_listing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw listing lines decoded into flat business rows."""
    return listings.decode_listings(ReviewSources(spark, data_dir).listing_updates)


def run_listing_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw listing lines that are not listings, with the reason."""
    return listings.quarantine_listings(ReviewSources(spark, data_dir).listing_updates)


def run_ingest_listing_lines_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat business rows cut out of raw listing lines by text patterns."""
    return listings.extract_listing_fields(ReviewSources(spark, data_dir).listing_updates)


def merge_listings(src: ReviewSources, business_path: str, quarantine_path: str) -> DataFrame:
    """Merge the decoded listing updates into the flat business table and
    publish the result as the new business table; undecodable lines are
    written to ``quarantine_path``."""
    lines = src.listing_updates
    listings.quarantine_listings(lines).write.mode("errorifexists").parquet(quarantine_path)
    merged = listings.upsert_listings(src.flat_business, listings.decode_listings(lines, keep_line=True))
    publish_keyed(merged, business_path, "business_id")
    return read_keyed(src.spark, business_path)


def run_upsert_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The business table with the latest listing update of each business."""
    folder = run_folder(spark, "listing_upsert")
    return merge_listings(ReviewSources(spark, data_dir), f"{folder}/business", f"{folder}/quarantine")


def start_listing_history(business: DataFrame, root: str) -> None:
    """Begin a history of listings at ``root`` with a flat business table."""
    first = business.withColumns({"received_at": F.lit(None).cast("timestamp"), "line": F.lit(None).cast("string")})
    _publish_history(first, root)


def _publish_history(states: DataFrame, root: str) -> None:
    publish_keyed(states, f"{root}/states", "business_id")
    publish_keyed(listings.listing_versions(read_keyed(states.sparkSession, f"{root}/states")), f"{root}/versions", ["business_id", "version"])


def extend_listing_history(lines: DataFrame, root: str, quarantine_path: str) -> DataFrame:
    """Take raw listing lines into the history at ``root`` and return all versions.

    Beside the versions, the table of states keeps every time at which a business was
    listed, changed or not. So lines may come late, twice or split over several runs, and the history
    is that of all lines taken in at once. Undecodable lines are written to ``quarantine_path``.
    """
    spark = lines.sparkSession
    listings.quarantine_listings(lines).write.mode("errorifexists").parquet(quarantine_path)
    known = read_keyed(spark, f"{root}/states")
    _publish_history(listings.listing_states(known.unionByName(listings.decode_listings(lines, keep_line=True))), root)
    return read_keyed(spark, f"{root}/versions")


def run_listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each business listing and when it was valid."""
    src, folder = ReviewSources(spark, data_dir), run_folder(spark, "listing_history")
    start_listing_history(src.flat_business, f"{folder}/history")
    return extend_listing_history(src.listing_updates, f"{folder}/history", f"{folder}/quarantine")


def update_keyword_index(src: ReviewSources, folder: str, index_path: str) -> DataFrame:
    """Merge the listing updates, bring the keyword index published at
    ``index_path`` up to date with them and return the changed postings."""
    merged = merge_listings(src, f"{folder}/business", f"{folder}/quarantine")
    changes = reliable_checkpoint(index.posting_changes(src.flat_business, merged))
    publish_keyed(index.apply_posting_changes(read_keyed(src.spark, index_path), changes), index_path, "keyword")
    return changes


def run_keyword_index_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyword postings that listing updates add, remove or recount."""
    src, folder = ReviewSources(spark, data_dir), run_folder(spark, "index_changes")
    publish_keyed(index.keyword_index(index.keyword_postings(src.flat_business)), f"{folder}/index", "keyword")
    return update_keyword_index(src, folder, f"{folder}/index")


#: DuckDB SQL for the result of :func:`run_keyword_index_changes`.
KEYWORD_INDEX_CHANGES_SQL = with_ctes(index.POSTING_CTES, [
    ("merged", listings.UPSERT_LISTINGS_SQL),
    ("merged_pieces", """
       SELECT business_id, unnest(string_split_regex(categories, '[ #&()]')) AS piece FROM merged
       UNION ALL
       SELECT business_id, unnest(string_split(name, ' ')) AS piece FROM merged"""),
    ("counted", """
       SELECT keyword, business_id, 1 AS b, 0 AS a FROM p
       UNION ALL
       SELECT lower(piece), business_id, 0, 1 FROM merged_pieces WHERE length(piece) >= 4"""),
], select="""
SELECT keyword, business_id, CAST(sum(b) AS BIGINT) AS occurrences_before, CAST(sum(a) AS BIGINT) AS occurrences_after
FROM counted GROUP BY keyword, business_id HAVING sum(b) <> sum(a)""")
