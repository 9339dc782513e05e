"""Review messages of the feed: rendering, validation and typing.

A message is the ten flat review fields joined by U+0001. Validation (the
same expressions serve a batch read and a stream):

1. ``empty``: the payload is null or empty;
2. ``field_count``: after removing all trailing U+0001, splitting does not
   give exactly ten fields;
3. ``bad_integer``: stars or a vote count (fields 3, 7, 8, 9) is not an
   optional sign and ASCII digits inside the signed 32-bit range;
4. ``missing_id``: the review id (field 0) is empty.

The first failing check is the reason. Valid messages become typed rows:
empty text fields are null and the date is read strictly as yyyy-MM-dd (an
unreadable date is null, the message stays valid).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.text import CTRL_A, delimited_line, int32_field, is_int32_text, null_if_empty, strict_date, utc_date
from reviewlake.schemas import FLAT_REVIEW_COLUMNS

#: Positions (from 0) of the integer fields of a message.
INTEGER_FIELDS = (3, 7, 8, 9)

FEED_KEY = ["topic_partition", "msg_offset"]


def review_payload(reviews: DataFrame, sep: str = CTRL_A) -> DataFrame:
    """The message text of each flat review row, as column ``payload``."""
    return reviews.withColumn("payload", delimited_line(FLAT_REVIEW_COLUMNS, sep))


def _fields():
    # rtrim looks only at the tail; a regex would scan the whole (often long)
    # message each time the split is evaluated.
    stripped = F.rtrim("payload", F.lit(CTRL_A))
    return F.split(stripped, CTRL_A, -1)


def with_validation(feed: DataFrame) -> DataFrame:
    """Feed rows with ``_fields`` (the split payload) and ``reason`` (null
    when the message is valid)."""
    fields = F.col("_fields")
    ints_ok = F.lit(True)
    for i in INTEGER_FIELDS:
        ints_ok = ints_ok & is_int32_text(F.get(fields, i))
    reason = (F.when(F.col("payload").isNull() | (F.col("payload") == ""), "empty")
              .when(F.size(fields) != len(FLAT_REVIEW_COLUMNS), "field_count")
              .when(~ints_ok, "bad_integer")
              .when(F.get(fields, 0) == "", "missing_id"))
    return feed.withColumn("_fields", _fields()).withColumn("reason", reason)


def typed_messages(checked: DataFrame) -> DataFrame:
    """Typed review columns of validated rows (keeps the feed columns)."""
    f = F.col("_fields")
    typed = {
        "review_id": F.get(f, 0),
        "business_id": null_if_empty(F.get(f, 1)),
        "user_id": null_if_empty(F.get(f, 2)),
        "review_stars": int32_field(F.get(f, 3)),
        "review_date": strict_date(F.get(f, 4)),
        "review_text": null_if_empty(F.get(f, 5)),
        "type": null_if_empty(F.get(f, 6)),
        "votes_funny": int32_field(F.get(f, 7)),
        "votes_useful": int32_field(F.get(f, 8)),
        "votes_cool": int32_field(F.get(f, 9)),
    }
    keep = [c for c in checked.columns if c not in ("_fields", "reason", "payload")]
    return checked.select(*keep, *[expr.alias(name) for name, expr in typed.items()])


def parse_messages(feed: DataFrame) -> DataFrame:
    """Valid messages as typed rows: the feed's own columns (topic_partition,
    msg_offset, arrival_ts) followed by the ten flat review columns."""
    return typed_messages(with_validation(feed).where(F.col("reason").isNull()))


def rejected_messages(feed: DataFrame) -> DataFrame:
    """Invalid messages, unchanged, with the reason of the first failed check."""
    checked = with_validation(feed).where(F.col("reason").isNotNull())
    return checked.drop("_fields")


def late_messages(messages: DataFrame, before: str = "2010-01-01") -> DataFrame:
    """Valid messages dated before ``before``, with the days from the review
    date to the UTC arrival date."""
    return messages.where(F.col("review_date") < F.lit(before).cast("date")).select(
        "topic_partition", "msg_offset", "review_id", "business_id", "review_date",
        F.datediff(utc_date("arrival_ts"), F.col("review_date")).cast("int").alias("lateness_days"))


def archive_lines(messages: DataFrame, sep: str = "|") -> DataFrame:
    """topic_partition, msg_offset and the ten typed fields joined by ``sep``
    (null empty, text unchanged)."""
    return messages.select("topic_partition", "msg_offset", delimited_line(FLAT_REVIEW_COLUMNS, sep).alias("line"))


# Expected results as DuckDB SQL over the source table review_feed.
_FEED_CTES = [
    ("fs", """
       SELECT *, string_split(regexp_replace(payload, '\\x01+$', ''), chr(1)) AS f FROM review_feed"""),
    ("chk", r"""
       SELECT *, CASE
         WHEN payload IS NULL OR payload = '' THEN 'empty'
         WHEN len(f) <> 10 THEN 'field_count'
         WHEN NOT (coalesce(regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL, false)
               AND coalesce(regexp_full_match(f[8], '[+-]?[0-9]+') AND TRY_CAST(f[8] AS INTEGER) IS NOT NULL, false)
               AND coalesce(regexp_full_match(f[9], '[+-]?[0-9]+') AND TRY_CAST(f[9] AS INTEGER) IS NOT NULL, false)
               AND coalesce(regexp_full_match(f[10], '[+-]?[0-9]+') AND TRY_CAST(f[10] AS INTEGER) IS NOT NULL, false))
           THEN 'bad_integer'
         WHEN f[1] = '' THEN 'missing_id' END AS reason
       FROM fs"""),
    ("valid", """
       SELECT topic_partition, msg_offset, arrival_ts, f[1] AS review_id, nullif(f[2], '') AS business_id,
              nullif(f[3], '') AS user_id, CAST(f[4] AS INTEGER) AS review_stars,
              CASE WHEN regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN CAST(try_strptime(f[5], '%Y-%m-%d') AS DATE) END AS review_date,
              nullif(f[6], '') AS review_text, nullif(f[7], '') AS type,
              CAST(f[8] AS INTEGER) AS votes_funny, CAST(f[9] AS INTEGER) AS votes_useful,
              CAST(f[10] AS INTEGER) AS votes_cool
       FROM chk WHERE reason IS NULL"""),
]


def _feed_sql(select: str) -> str:
    return "WITH " + ",\n".join(f"{n} AS ({s})" for n, s in _FEED_CTES) + "\n" + select


PARSE_REVIEW_MESSAGES_SQL = _feed_sql("SELECT * FROM valid")

REJECTED_REVIEW_MESSAGES_SQL = _feed_sql(
    "SELECT topic_partition, msg_offset, arrival_ts, payload, reason FROM chk WHERE reason IS NOT NULL")

LATE_REVIEW_MESSAGES_SQL = _feed_sql("""
SELECT topic_partition, msg_offset, review_id, business_id, review_date,
       CAST(date_diff('day', review_date, CAST(timezone('UTC', arrival_ts) AS DATE)) AS INTEGER) AS lateness_days
FROM valid WHERE review_date < DATE '2010-01-01'""")

ARCHIVE_REVIEW_STREAM_SQL = _feed_sql("""
SELECT topic_partition, msg_offset,
       concat_ws('|', coalesce(review_id, ''), coalesce(business_id, ''), coalesce(user_id, ''),
                 coalesce(CAST(review_stars AS VARCHAR), ''), coalesce(CAST(review_date AS VARCHAR), ''),
                 coalesce(review_text, ''), coalesce(type, ''), coalesce(CAST(votes_funny AS VARCHAR), ''),
                 coalesce(CAST(votes_useful AS VARCHAR), ''), coalesce(CAST(votes_cool AS VARCHAR), '')) AS line
FROM valid""")


def latest_versions(reviews: DataFrame, messages: DataFrame) -> DataFrame:
    """One current version per review_id over the flat reviews (older than
    any message) and valid messages; the last delivered message wins
    (arrival_ts, topic_partition, msg_offset). version_count counts every
    version seen, redeliveries included; a feed row repeated as an exact copy
    is one delivery.

    One aggregate on review_id with a partial ``max_by``.
    """
    order_cols = ["arrival_ts", "topic_partition", "msg_offset"]
    base = reviews.select(*FLAT_REVIEW_COLUMNS, F.lit(0).alias("_rank"),
                          *[F.lit(None).cast(t).alias(c) for c, t in
                            zip(order_cols, ("timestamp", "int", "long"))])
    msgs = (messages.dropDuplicates(FEED_KEY)
            .select(*FLAT_REVIEW_COLUMNS, F.lit(1).alias("_rank"), *order_cols))
    row = F.struct(*FLAT_REVIEW_COLUMNS)
    order = F.struct("_rank", *order_cols)
    merged = base.unionByName(msgs).groupBy("review_id").agg(
        F.max_by(row, order).alias("w"), F.count(F.lit(1)).alias("version_count"))
    return merged.select(*[F.col(f"w.{c}").alias(c) for c in FLAT_REVIEW_COLUMNS], "version_count")


REVIEW_LATEST_VERSIONS_SQL = "WITH " + ",\n".join(f"{n} AS ({s})" for n, s in _FEED_CTES) + """,
fr AS (
  SELECT DISTINCT ON (review_id) review_id, business_id, user_id, stars AS review_stars,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS review_date,
         replace(replace(text, chr(10), '*'), chr(13), '*') AS review_text, type,
         votes.funny AS votes_funny, votes.useful AS votes_useful, votes.cool AS votes_cool
  FROM review),
allv AS (
  SELECT *, 0 AS rk, CAST(NULL AS TIMESTAMPTZ) AS a, CAST(NULL AS INTEGER) AS tp, CAST(NULL AS BIGINT) AS o FROM fr
  UNION ALL
  SELECT review_id, business_id, user_id, review_stars, review_date, review_text, type, votes_funny,
         votes_useful, votes_cool, 1, arrival_ts, topic_partition, msg_offset
  FROM (SELECT DISTINCT * FROM valid))
SELECT review_id, business_id, user_id, review_stars, review_date, review_text, type, votes_funny,
       votes_useful, votes_cool, version_count
FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY rk DESC, a DESC, tp DESC, o DESC) AS rn,
             count(*) OVER (PARTITION BY review_id) AS version_count FROM allv)
WHERE rn = 1"""
