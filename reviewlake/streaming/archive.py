"""Archive of every valid feed message as rolling pipe-delimited text files.

Each micro-batch writes its lines as an attempt folder of its batch id (see
``reviewlake.sources.batches``), split into as many files as keep each file
near ``file_bytes``; the stream checkpoint and the one-attempt-per-batch rule
archive every message exactly once across restarts and retries. A line begins with the
message's place in the feed (topic partition, offset, arrival in microseconds) and goes on with the
review's fields.

A stream of small batches leaves many small files. :func:`compact_archive` merges them
into full ones in the order of arrival, so the messages of a day lie together.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from reviewlake.functions.ordering import number_by_cells
from reviewlake.functions.text import delimited_line, utc_date
from reviewlake.operators.messages import parse_messages
from reviewlake.schemas import FEED, FLAT_REVIEW_COLUMNS
from reviewlake.sources.batches import merge_batches, read_batches, write_batch

#: Target size of one archive file.
ARCHIVE_FILE_BYTES = 5 * 1024 * 1024

PLACE = ["topic_partition", "msg_offset", "arrival_ts"]
ARCHIVED = StructType([*(FEED[c] for c in PLACE), StructField("line", StringType())])


def _files(rows: DataFrame, text: str, file_bytes: int) -> int:
    size = rows.agg(F.sum(F.octet_length(text) + 1)).first()[0] or 0
    return max(1, math.ceil(size / file_bytes))


def archive_batch(root: str, feed_batch: DataFrame, batch_id: int, sep: str = "|",
                  file_bytes: int = ARCHIVE_FILE_BYTES) -> None:
    """Archive the valid messages of one micro-batch."""
    lines = parse_messages(feed_batch).select(F.concat_ws(
        sep, "topic_partition", "msg_offset", F.unix_micros("arrival_ts"), delimited_line(FLAT_REVIEW_COLUMNS, sep)).alias("value")).persist()
    try:
        write_batch(lines.repartition(_files(lines, "value", file_bytes)), root, batch_id, fmt="text")
    finally:
        lines.unpersist()


def _read_text(spark: SparkSession, paths: list[str], sep: str) -> DataFrame:
    fields = F.split("value", rf"\Q{sep}\E", 4)
    return spark.read.option("lineSep", "\n").text(paths).select(
        fields[0].cast("int").alias("topic_partition"), fields[1].cast("long").alias("msg_offset"),
        F.timestamp_micros(fields[2].cast("long")).alias("arrival_ts"), fields[3].alias("line"))


def compact_archive(spark: SparkSession, root: str, sep: str = "|", file_bytes: int = ARCHIVE_FILE_BYTES) -> None:
    """Merge what was archived since the last time into files of about ``file_bytes`` of text, ordered by arrival.

    The stream may go on archiving, and readers see every message once at any time. Only
    one compaction may run at a time; one that stops halfway leaves everything as it was."""
    def in_order(rows: DataFrame) -> DataFrame:
        order = ["arrival_ts", "topic_partition", "msg_offset"]
        return rows.repartitionByRange(_files(rows, "line", file_bytes), *order).sortWithinPartitions(*order)

    merge_batches(spark, root, ARCHIVED, in_order, lambda paths: _read_text(spark, paths, sep))


def start_archive(feed_stream: DataFrame, root: str, checkpoint: str, available_now: bool = True, sep: str = "|",
                  file_bytes: int = ARCHIVE_FILE_BYTES, compact_every: int | None = None) -> StreamingQuery:
    """Start the archive stream of ``feed_stream`` into ``root``. With ``compact_every``, it
    compacts the archive after so many batches each."""
    def archive(batch: DataFrame, batch_id: int) -> None:
        archive_batch(root, batch, batch_id, sep, file_bytes)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_archive(batch.sparkSession, root, sep, file_bytes)

    writer = feed_stream.writeStream.foreachBatch(archive).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_archive(spark: SparkSession, root: str, sep: str = "|") -> DataFrame:
    """One row per archived message: topic_partition, msg_offset, arrival_ts and line, its review's fields."""
    return read_batches(spark, root, ARCHIVED, lambda paths: _read_text(spark, paths, sep))


def replay_order(archived: DataFrame) -> DataFrame:
    """arrival_day (UTC) and position, from 1 in the order of arrival within the
    day, of each archived message. A day is numbered minute by minute."""
    cells = {"_hour": F.date_trunc("hour", "arrival_ts"), "_minute": F.date_trunc("minute", "arrival_ts")}
    rows = archived.withColumn("arrival_day", utc_date("arrival_ts"))
    numbered = number_by_cells(rows, ["arrival_day"], cells, [F.asc("_hour"), F.asc("_minute")],
                               [F.asc(c) for c in ("arrival_ts", "topic_partition", "msg_offset")], name="position")
    return numbered.select("arrival_day", "position", "topic_partition", "msg_offset", "line")
