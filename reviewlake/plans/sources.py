"""The source tables of one data folder and the flat tables derived from them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reviewlake.operators import ingest
from reviewlake.schemas import RAW_BUSINESS, RAW_REVIEW, RAW_USER
from reviewlake.sources.inputs import read_source, source_path
from reviewlake.sources.json_lines import CORRUPT, read_json_records


class ReviewSources:
    """Lazily read source tables of ``data_dir`` and their flat forms.

    Nothing is computed until an action runs; the same DataFrame object is
    handed out on every access so Spark can reuse shared exchanges.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def path(self, name: str) -> str:
        return source_path(self.data_dir, name)

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.data_dir, name)

    @cached_property
    def business(self) -> DataFrame:
        return self.table("business")

    @cached_property
    def reviewer(self) -> DataFrame:
        return self.table("reviewer")

    @cached_property
    def review(self) -> DataFrame:
        return self.table("review")

    @cached_property
    def review_feed(self) -> DataFrame:
        return self.table("review_feed")

    @cached_property
    def listing_updates(self) -> DataFrame:
        return self.table("listing_updates")

    @cached_property
    def searches(self) -> DataFrame:
        return self.table("searches")

    @cached_property
    def flat_business(self) -> DataFrame:
        return ingest.flatten_business(self.business)

    @cached_property
    def flat_users(self) -> DataFrame:
        return ingest.flatten_users(self.reviewer)

    @cached_property
    def flat_reviews(self) -> DataFrame:
        return ingest.flatten_reviews(self.review)

    def review_keys(self, *columns: str) -> DataFrame:
        """One row per review_id with only the named raw columns."""
        return ingest.unique_reviews(self.review, *columns)


class JsonFileSources(ReviewSources):
    """The same tables, read from JSON-lines files: ``<name>.json`` in ``data_dir`` is a
    file, or a folder of files, with one business, reviewer or review per line. Keys bind by name. Lines that don't
    parse are left out; :func:`reviewlake.sources.json_lines.read_json_records` shows them."""

    SCHEMAS = {"business": RAW_BUSINESS, "reviewer": RAW_USER, "review": RAW_REVIEW}

    def path(self, name: str) -> str:
        return f"{self.data_dir.rstrip('/')}/{name}.json"

    def table(self, name: str) -> DataFrame:
        records = read_json_records(self.spark, self.path(name), self.SCHEMAS[name])
        return records.where(records[CORRUPT].isNull()).drop(CORRUPT)
