"""Source tables.

The decoded sources (business, reviewer, review), the review topic
(review_feed), raw listing lines (listing_updates) and search requests
(searches) are Parquet tables named ``<name>.parquet`` under one data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def source_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One source table. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(source_path(data_dir, name))


def stream_path(path: str) -> str:
    """A path the file stream source accepts.

    The file source lists a folder or a glob; a single file is turned into a
    one-file glob by bracketing its last character.
    """
    if any(ch in path for ch in "*?[{") or not path.endswith(".parquet"):
        return path
    return f"{path[:-1]}[{path[-1]}]"
