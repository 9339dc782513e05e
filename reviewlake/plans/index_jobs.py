"""Keyword index jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.operators import index as ops
from reviewlake.plans.sources import ReviewSources
from reviewlake.session import reliable_checkpoint, run_folder
from reviewlake.sources.delimited import scrub_delimiters, write_delimited
from reviewlake.sources.keyed import publish_keyed, read_keyed


def postings(src: ReviewSources) -> DataFrame:
    return ops.keyword_postings(src.flat_business)


def run_keyword_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """(keyword, business_id) pairs with their number of postings."""
    return postings(ReviewSources(spark, data_dir))


def publish_index(src: ReviewSources, path: str) -> DataFrame:
    """Publish the keyword index as a keyed table sorted by keyword."""
    publish_keyed(ops.keyword_index(postings(src)), path, "keyword")
    return read_keyed(src.spark, path)


def run_keyword_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per keyword with its business ids, published as a keyed table."""
    return publish_index(ReviewSources(spark, data_dir), run_folder(spark, "keyword_index"))


def write_packed_index(src: ReviewSources, path: str) -> DataFrame:
    """Write the packed index as U+0001-delimited text, keyword, then list, and
    return it as it is. In the text, a line break within a keyword is a '*'."""
    packed = reliable_checkpoint(ops.pack_index(ops.keyword_index(postings(src))))
    write_delimited(scrub_delimiters(packed), path)
    return packed


def run_packed_keyword_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The index in its text interchange form, which is also written as files."""
    return write_packed_index(ReviewSources(spark, data_dir), run_folder(spark, "packed_keyword_index"))


def run_unpack_keyword_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed index turned back into one row per listed id."""
    return ops.unpack_index(write_packed_index(ReviewSources(spark, data_dir), run_folder(spark, "packed_keyword_index")))


def run_keyword_posting_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings and distinct businesses per keyword."""
    return ops.posting_sizes(postings(ReviewSources(spark, data_dir)))


def run_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 keywords pointing to the most distinct businesses."""
    return ops.top_keywords(ops.posting_sizes(postings(ReviewSources(spark, data_dir))))


def run_approx_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 keywords with the most postings, from one cheap pass."""
    return ops.approx_top_keywords(ReviewSources(spark, data_dir).flat_business)
