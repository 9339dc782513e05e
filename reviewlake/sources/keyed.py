"""Keyed snapshots: one row per key, stored in key order.

A keyed table is a folder of versions. Each publish writes a complete new
version ``v=<time>-<id>``; Spark writes ``_SUCCESS`` only when the job has
committed, and readers take the newest version that has it. So a reader never
sees a half-written table, and a rerun replaces the content fully (no stale
keys survive from the previous version). Old versions are left for the
operator's retention policy.

Rows are range-partitioned and sorted on the key, so Parquet row-group
statistics make key and key-prefix lookups skip most of the data.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, VariantType

from reviewlake.sources.paths import list_children, path_exists


def _version_name() -> str:
    return f"v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def sorted_by_key(df: DataFrame, key: list[str] | str, order_by: list[str] | None = None) -> DataFrame:
    """Range-partition and sort on the key so output files are in key order."""
    keys = [key] if isinstance(key, str) else list(key)
    order = keys + list(order_by or [])
    return df.repartitionByRange(*[F.col(k) for k in order]).sortWithinPartitions(*order)


def last_per_key(df: DataFrame, key: list[str] | str, order_by: list[str]) -> DataFrame:
    """One row per key, the last one by ``order_by`` (nulls first). Rows that are equal
    there are told apart by their other columns, so reruns agree.

    Each task first keeps one row per key of its own, so a key that many rows share doesn't
    gather in one place.
    """
    keys = [key] if isinstance(key, str) else list(key)
    ties = [c for c in df.columns if c not in (*keys, *order_by) and not isinstance(df.schema[c].dataType, (MapType, VariantType))]
    last = Window.partitionBy(*keys).orderBy(*[F.desc_nulls_last(c) for c in [*order_by, *ties]])
    return df.withColumn("_place", F.row_number().over(last)).where("_place = 1").drop("_place")


def publish_keyed(df: DataFrame, path: str, key: list[str] | str,
                  order_by: list[str] | None = None) -> str:
    """Publish ``df`` as the new version of the keyed table at ``path``.

    Rows with a null key are rejected (left out). Of rows with the same key, the
    last one by ``order_by`` is kept, as if they had been put into the table one after the
    other; without ``order_by``, the caller guarantees one row per key. Returns
    the folder of the written version.
    """
    keys = [key] if isinstance(key, str) else list(key)
    valid = df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    if order_by:
        valid = last_per_key(valid, keys, order_by)
    target = f"{path.rstrip('/')}/{_version_name()}"
    sorted_by_key(valid, keys).write.mode("errorifexists").parquet(target)
    return target


def publish_partitioned(df: DataFrame, path: str, partition_by: str, order_by: list[str]) -> str:
    """Publish ``df`` as a new version at ``path`` with one sub-folder per value
    of ``partition_by``; files are range-partitioned and sorted on
    ``[partition_by] + order_by`` so each folder's files are in that order.
    Returns the folder of the written version."""
    target = f"{path.rstrip('/')}/{_version_name()}"
    (sorted_by_key(df, partition_by, order_by)
     .write.mode("errorifexists").partitionBy(partition_by).parquet(target))
    return target


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest committed version, or None."""
    versions = sorted(p for p in list_children(spark, path) if p.rsplit("/", 1)[-1].startswith("v="))
    for version in reversed(versions):
        if path_exists(spark, f"{version}/_SUCCESS"):
            return version
    return None


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    """The current content of the keyed table at ``path``."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no committed version under {path}")
    return spark.read.parquet(version)
