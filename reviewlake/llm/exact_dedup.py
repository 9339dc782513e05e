"""Exact deduplication of documents.

Documents are grouped by a 128-bit digest of their text together with the text
itself, so the aggregate compares bytes wherever digests agree: two texts that
share a digest stay apart. Copies are combined before the shuffle, so a text
that fills a third of the corpus reaches the reducer as one row per input
split. Members then find their group by digest and SHA-256, without their text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm.joins import sized
from reviewlake.llm.text import lower_ascii, read_documents

#: DuckDB SQL for the result of :func:`run_exact_copies`.
EXACT_COPIES_SQL = """
WITH d AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
    FROM documents
)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER w AS kept, sha256(body) AS text_sha256
FROM d WINDOW w AS (PARTITION BY body)
"""


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                digest: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept,
    text_sha256 and the digest.

    Texts are equal when they are identical after lower-casing A-Z; null counts
    as empty. The row with the largest id stays; ids that are null lose to any
    other and stay only in a group without ids. Rows with the same id and the
    same text are one document delivered twice and are marked alike.
    """
    body = lower_ascii(F.coalesce(F.col(text_col), F.lit("")))
    texts = docs.select(F.col(id_col).alias("doc_id"), body.alias("body")).withColumn("digest", digest(F.col("body")))
    groups = (texts.groupBy("digest", "body").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .select("digest", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size"))
    members = texts.select("doc_id", "digest", F.sha2("body", 256).alias("text_sha256"))
    return (members.join(groups, ["digest", "text_sha256"])
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256", "digest"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each text, the one that stays, with all columns."""
    rows = find_copies(docs, id_col, text_col).groupBy("doc_id", "digest").agg(
        F.first("kept").alias("kept"), F.count(F.lit(1)).alias("deliveries"))
    # Rows that go, and those that stay but were delivered more than once.
    touched = sized(rows.where("NOT kept OR deliveries > 1").select(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"), "kept"))
    digest = F.md5(lower_ascii(F.coalesce(F.col(text_col), F.lit(""))))
    same = F.col(id_col).eqNullSafe(F.col("_id")) & (digest == F.col("_digest"))
    repeated = docs.withColumn("_key", digest).join(touched.where("kept"), same, "left_semi").dropDuplicates([id_col, "_key"])
    return docs.join(touched, same, "left_anti").unionByName(repeated.drop("_key"))


def run_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays for it."""
    return find_copies(read_documents(spark, data_dir)).drop("digest")
