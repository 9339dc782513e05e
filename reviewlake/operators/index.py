"""The inverted keyword index over business names and categories.

Tokens come from the flat business table, closed businesses included: the
categories text split at space, '#', '&', '(' and ')', the name split at
spaces; pieces shorter than four characters are dropped, the rest
lower-cased. Every occurrence is a posting.

The long postings table ``(keyword, business_id, occurrences)`` is the
working form: it is produced by one aggregate whose map-side combine shrinks
hot keywords before the shuffle, and search joins against it. The array form
(one row per keyword) is built only for publishing, because a hot keyword's
array necessarily lands in one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions import keyword_tokens
from reviewlake.functions.sql import with_ctes
from reviewlake.operators.ingest import FLAT_BUSINESS_SQL


def posting_rows(business: DataFrame) -> DataFrame:
    """One row per posting: keyword, business_id (repeats kept)."""
    return business.select(
        "business_id", F.explode(keyword_tokens("categories", "name")).alias("keyword"))


def keyword_postings(business: DataFrame) -> DataFrame:
    """One row per (keyword, business_id) with its number of postings."""
    return (posting_rows(business).groupBy("keyword", "business_id")
            .agg(F.count(F.lit(1)).alias("occurrences")))


def keyword_index(postings: DataFrame) -> DataFrame:
    """One row per keyword; business_ids holds one entry per posting
    (duplicates kept) in ascending code-point order."""
    entries = F.sort_array(F.collect_list(F.struct("business_id", "occurrences")))
    ids = F.flatten(F.transform(entries, lambda e: F.array_repeat(e["business_id"], e["occurrences"].cast("int"))))
    return postings.groupBy("keyword").agg(ids.alias("business_ids"))


def posting_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The postings that differ between two states of the flat business table:
    keyword, business_id, occurrences_before and occurrences_after, 0 where absent.
    Only businesses whose name or categories changed are split into keywords."""
    old, new = (rows.select("business_id", F.struct("name", "categories").alias(state))
                for rows, state in ((before, "old"), (after, "new")))
    changed = old.join(new, "business_id", "full").where(~F.col("old").eqNullSafe(F.col("new")))

    def counted(state: str, n_before: int, n_after: int) -> DataFrame:
        tokens = keyword_tokens(f"{state}.categories", f"{state}.name")
        return changed.select("business_id", F.explode(tokens).alias("keyword"), F.lit(n_before).alias("b"), F.lit(n_after).alias("a"))

    return (counted("old", 1, 0).unionByName(counted("new", 0, 1)).groupBy("keyword", "business_id")
            .agg(F.sum("b").alias("occurrences_before"), F.sum("a").alias("occurrences_after"))
            .where("occurrences_before <> occurrences_after"))


def apply_posting_changes(index: DataFrame, changes: DataFrame) -> DataFrame:
    """The keyword index after ``changes``. Keywords without a change stay as they
    are, and those left without a posting disappear."""
    touched = changes.select("keyword").distinct()
    listed = (index.join(touched, "keyword", "left_semi").select("keyword", F.explode("business_ids").alias("business_id"))
              .withColumn("occurrences", F.lit(1).cast("long")))
    moved = changes.select("keyword", "business_id", (F.col("occurrences_after") - F.col("occurrences_before")).alias("occurrences"))
    postings = (listed.unionByName(moved).groupBy("keyword", "business_id")
                .agg(F.sum("occurrences").alias("occurrences")).where("occurrences > 0"))
    return index.join(touched, "keyword", "left_anti").unionByName(keyword_index(postings))


def pack_index(index: DataFrame) -> DataFrame:
    """Text interchange form: business_id_list is '(id1,id2,...)'."""
    return index.select(
        "keyword",
        F.concat(F.lit("("), F.array_join("business_ids", ","), F.lit(")")).alias("business_id_list"))


def unpack_index(packed: DataFrame) -> DataFrame:
    """One (keyword, business_id) row per listed id of a packed index."""
    inner = F.regexp_replace("business_id_list", r"\A\(|\)\z", "")
    return packed.select("keyword", F.explode(F.split(inner, ",", -1)).alias("business_id"))


def posting_sizes(postings: DataFrame) -> DataFrame:
    """Per keyword: its postings and its distinct businesses."""
    return postings.groupBy("keyword").agg(
        F.sum("occurrences").cast("long").alias("postings"),
        F.count(F.lit(1)).alias("businesses"))


def top_keywords(sizes: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` keywords with the most distinct businesses, ties by keyword.

    ``orderBy().limit()`` plans as a top-k per partition and a merge of k rows
    each; the rank is numbered on those k rows only.
    """
    top = sizes.orderBy(F.desc("businesses"), F.asc("keyword")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("businesses"), F.asc("keyword")))
    return top.select(rank.cast("int").alias("rank"), "keyword", "businesses")


def approx_top_keywords(business: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` keywords with the most postings, in one cheap pass.

    Postings are counted per keyword straight from the token stream: one
    aggregate whose map-side combine reduces each partition to at most one row
    per keyword, so the shuffle is bounded by the vocabulary, not by the
    postings, and no (keyword, business) pairs are ever materialized. The
    counts are exact, which is within any stated error bound.
    """
    counts = posting_rows(business).groupBy("keyword").agg(F.count(F.lit(1)).cast("double").alias("approx_postings"))
    return counts.orderBy(F.desc("approx_postings"), F.asc("keyword")).limit(k)


# Expected results as DuckDB SQL over the source table business.
#: Named steps: flat business rows and one row per posting (``p``).
POSTING_CTES = [
    ("fb", FLAT_BUSINESS_SQL),
    ("pieces", """
       SELECT business_id, unnest(string_split_regex(categories, '[ #&()]')) AS piece FROM fb
       UNION ALL
       SELECT business_id, unnest(string_split(name, ' ')) AS piece FROM fb"""),
    ("p", "SELECT lower(piece) AS keyword, business_id FROM pieces WHERE length(piece) >= 4"),
]

KEYWORD_POSTINGS_SQL = with_ctes(POSTING_CTES, select=
    "SELECT keyword, business_id, count(*) AS occurrences FROM p GROUP BY keyword, business_id")

KEYWORD_INDEX_SQL = with_ctes(POSTING_CTES, select=
    "SELECT keyword, list(business_id ORDER BY business_id) AS business_ids FROM p GROUP BY keyword")

PACKED_KEYWORD_INDEX_SQL = with_ctes(POSTING_CTES, select="""
SELECT keyword, '(' || string_agg(business_id, ',' ORDER BY business_id) || ')' AS business_id_list
FROM p GROUP BY keyword""")

UNPACK_KEYWORD_INDEX_SQL = with_ctes(POSTING_CTES, select="SELECT keyword, business_id FROM p")

KEYWORD_POSTING_SIZES_SQL = with_ctes(POSTING_CTES, select="""
SELECT keyword, count(*) AS postings, count(DISTINCT business_id) AS businesses FROM p GROUP BY keyword""")

TOP_KEYWORDS_SQL = with_ctes(POSTING_CTES, select="""
SELECT CAST(row_number() OVER (ORDER BY businesses DESC, keyword) AS INTEGER) AS rank, keyword, businesses
FROM (SELECT keyword, count(DISTINCT business_id) AS businesses FROM p GROUP BY keyword)
ORDER BY businesses DESC, keyword LIMIT 20""")
