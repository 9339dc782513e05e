"""Raw listing JSON lines: decoding, quarantine, text-pattern extraction and
merging updates into the business table.

Decoding parses each line into a VARIANT and checks JSON types explicitly, so
a value of the wrong type (a count written as a quoted string, a fractional
count, an ``open`` given as text) nulls that column only, and keys bind by
name in any order with escapes decoded. A line that is not one complete JSON
object, or whose object lacks a non-empty string business_id, is quarantined
with a reason instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions import categories_text, is_int32_text, scrub_escaped_line_breaks, scrub_line_breaks
from reviewlake.schemas import FLAT_BUSINESS_COLUMNS

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _member(v: Column, key: str) -> Column:
    return F.call_function("variant_get", v, F.lit(f"$.{key}"))


def _json_type(v: Column, key: str) -> Column:
    return F.call_function("schema_of_variant", _member(v, key))


def _get(v: Column, key: str, sql_type: str) -> Column:
    return F.call_function("try_variant_get", v, F.lit(f"$.{key}"), F.lit(sql_type))


def _typed(v: Column, key: str, kind: str) -> Column:
    t = _json_type(v, key)
    if kind == "string":
        return F.when(t == "STRING", _get(v, key, "string"))
    if kind == "int":
        return F.when(t.isin(*_INTEGER_TYPES), _get(v, key, "int"))
    if kind == "double":
        numeric = t.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
        return F.when(numeric, _get(v, key, "double"))
    if kind == "boolean":
        return F.when(t == "BOOLEAN", _get(v, key, "boolean"))
    if kind == "strings":
        return F.when(t.startswith("ARRAY"), _get(v, key, "array<string>"))
    raise ValueError(kind)


def with_decoding(lines: DataFrame) -> DataFrame:
    """Listing lines with ``_v`` (the parsed JSON) and ``reason``: null for a
    listing, ``not_json`` or ``no_business_id`` otherwise.

    The line is parsed wrapped in brackets: one complete object gives a
    one-element array, while concatenated objects or trailing text make the
    wrapped text invalid JSON (a parser would otherwise stop after the first
    value and ignore the rest).
    """
    # Of a key that an object repeats, the last value counts.
    conf, name = lines.sparkSession.conf, "spark.sql.variant.allowDuplicateKeys"
    before = conf.get(name)
    conf.set(name, "true")
    try:
        return _decode(lines)
    finally:
        conf.set(name, before)


def _decode(lines: DataFrame) -> DataFrame:
    wrapped = F.call_function("try_parse_json", F.concat(F.lit("["), F.col("line"), F.lit("]")))
    shape = F.col("line").rlike(r"\A\s*\{[\s\S]*\}\s*\z")
    is_object = (shape
                 & F.coalesce(F.call_function("schema_of_variant", F.col("_v")).startswith("OBJECT"), F.lit(False))
                 & F.call_function("variant_get", F.col("_wrapped"), F.lit("$[1]")).isNull())
    bid = _typed(F.col("_v"), "business_id", "string")
    reason = (F.when(~is_object, "not_json")
              .when(bid.isNull() | (bid == ""), "no_business_id"))
    return (lines.withColumn("_wrapped", wrapped)
            .withColumn("_v", F.call_function("variant_get", F.col("_wrapped"), F.lit("$[0]")))
            .withColumn("reason", reason)
            .drop("_wrapped"))


def decoded_listing_columns(v: Column) -> list[Column]:
    """The flat business columns of a decoded listing."""
    return [
        _typed(v, "business_id", "string").alias("business_id"),
        _typed(v, "name", "string").alias("name"),
        categories_text(_typed(v, "categories", "strings")).alias("categories"),
        _typed(v, "review_count", "int").alias("review_count"),
        _typed(v, "stars", "double").alias("stars"),
        _typed(v, "open", "boolean").alias("open"),
        scrub_line_breaks(_typed(v, "full_address", "string")).alias("full_address"),
        _typed(v, "city", "string").alias("city"),
        _typed(v, "state", "string").alias("state"),
        _typed(v, "longitude", "double").alias("longitude"),
        _typed(v, "latitude", "double").alias("latitude"),
    ]


def decode_listings(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """Flat business rows of the lines that are listings, with received_at
    (and the raw line when ``keep_line``)."""
    decoded = with_decoding(lines).where(F.col("reason").isNull())
    extra = ["line"] if keep_line else []
    return decoded.select("received_at", *decoded_listing_columns(F.col("_v")), *extra)


def quarantine_listings(lines: DataFrame) -> DataFrame:
    """Lines that are not listings: received_at, line and reason."""
    return with_decoding(lines).where(F.col("reason").isNotNull()).select("received_at", "line", "reason")


# Text patterns of the line extraction; each \s stands for exactly one
# white-space character.
_NEIGHBORHOODS_EMPTY = r'"neighborhoods":\s\[\],\s'
_CATEGORIES_VALUE = r'(?s)"categories":\s\[(.*?)\]'
_CATEGORIES_MEMBER = r'(?s)"categories":\s\[.*?\],'


def _first_group(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, 1))


def _quoted(text: Column, key: str) -> Column:
    return _first_group(text, rf'(?s)"{key}":\s"(.*?)"')


def _bare(text: Column, key: str) -> Column:
    return _first_group(text, rf'(?s)"{key}":\s(.*?),')


def extract_listing_fields(lines: DataFrame) -> DataFrame:
    """Flat business rows cut out of each line by text patterns, without
    decoding JSON; one row per line. Escapes stay undecoded (an escaped quote
    ends a string), and a bare value runs to the next comma, so the last key
    of an object yields null."""
    line = F.regexp_replace("line", _NEIGHBORHOODS_EMPTY, "")
    categories = F.translate(_first_group(line, _CATEGORIES_VALUE), ',"', "#")
    rest = F.regexp_replace(line, _CATEGORIES_MEMBER, "")
    count_text = _bare(rest, "review_count")
    open_text = F.lower(_bare(rest, "open"))
    return lines.select(
        "received_at",
        _quoted(rest, "business_id").alias("business_id"),
        _quoted(rest, "name").alias("name"),
        categories.alias("categories"),
        F.when(is_int32_text(count_text), count_text.try_cast("int")).alias("review_count"),
        _bare(rest, "stars").try_cast("double").alias("stars"),
        F.when(open_text.isin("true", "false"), open_text == "true").alias("open"),
        scrub_escaped_line_breaks(_quoted(rest, "full_address")).alias("full_address"),
        _quoted(rest, "city").alias("city"),
        _quoted(rest, "state").alias("state"),
        _bare(rest, "longitude").try_cast("double").alias("longitude"),
        _bare(rest, "latitude").try_cast("double").alias("latitude"),
    )


def upsert_listings(business: DataFrame, listings: DataFrame) -> DataFrame:
    """Merge decoded listings (with received_at and line) into the flat
    business table: per business_id the latest update wins (ties: greatest
    line text), ids new to the table are added, others stay unchanged.
    Adds ``updated_at``, null for rows without updates.

    One aggregate on business_id with a partial ``max_by``; a base row has no
    update time, so any update of its business beats it. Re-applying the same
    updates to the merged table selects the same winners.
    """
    base_cols = business.columns
    has_updated = "updated_at" in base_cols
    base = business.select(
        *FLAT_BUSINESS_COLUMNS,
        (F.col("updated_at") if has_updated else F.lit(None).cast("timestamp")).alias("updated_at"),
        F.lit(None).cast("string").alias("line"))
    updates = listings.select(*FLAT_BUSINESS_COLUMNS, F.col("received_at").alias("updated_at"), "line")
    row = F.struct(*FLAT_BUSINESS_COLUMNS, "updated_at")
    order = F.struct("updated_at", "line")
    merged = base.unionByName(updates).groupBy("business_id").agg(F.max_by(row, order).alias("w"))
    return merged.select(*[F.col(f"w.{c}").alias(c) for c in FLAT_BUSINESS_COLUMNS], F.col("w.updated_at").alias("updated_at"))


def listing_states(rows: DataFrame) -> DataFrame:
    """One row per business and time: of lines received at the same time, the greatest text counts.

    ``rows`` holds decoded listings with received_at and line; both are null for what a
    business table began with.
    """
    columns = [*FLAT_BUSINESS_COLUMNS, "received_at", "line"]
    last = rows.groupBy("business_id", "received_at").agg(F.max_by(F.struct(*columns), F.coalesce("line", F.lit(""))).alias("s"))
    return last.select("s.*")


def listing_versions(states: DataFrame) -> DataFrame:
    """The versions of each business, numbered from 1, with the time span in which
    each was valid. A state that equals the one before it is no new version."""
    in_time = Window.partitionBy("business_id").orderBy(F.asc_nulls_first("received_at"))
    content = F.struct(*FLAT_BUSINESS_COLUMNS)
    changed = states.withColumn("_same", content.eqNullSafe(F.lag(content).over(in_time))).where("NOT _same")
    others = [c for c in FLAT_BUSINESS_COLUMNS if c != "business_id"]
    return changed.select(
        "business_id", F.row_number().over(in_time).alias("version"), F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(in_time).alias("valid_to"), *others)


# Expected results as DuckDB SQL over the source tables listing_updates and business.
_DECODE_CTES = """
WITH l AS (
  SELECT received_at, line,
         CASE WHEN json_valid(line) AND json_type(CAST(line AS JSON)) = 'OBJECT' THEN CAST(line AS JSON) END AS j
  FROM listing_updates),
c AS (
  SELECT *, CASE WHEN j IS NULL THEN 'not_json'
                 WHEN coalesce(json_type(j, '$.business_id'), '') <> 'VARCHAR'
                      OR j ->> '$.business_id' = '' THEN 'no_business_id' END AS reason
  FROM l),
d AS (
  SELECT received_at, line,
         j ->> '$.business_id' AS business_id,
         CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN j ->> '$.name' END AS name,
         CASE WHEN json_type(j, '$.categories') = 'ARRAY'
              THEN replace(replace(array_to_string(CAST(j -> '$.categories' AS VARCHAR[]), ', '), '"', ''), ',', '#')
         END AS categories,
         CASE WHEN json_type(j, '$.review_count') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(j ->> '$.review_count' AS INTEGER) END AS review_count,
         CASE WHEN json_type(j, '$.stars') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(j ->> '$.stars' AS DOUBLE) END AS stars,
         CASE WHEN json_type(j, '$.open') = 'BOOLEAN' THEN CAST(j ->> '$.open' AS BOOLEAN) END AS "open",
         CASE WHEN json_type(j, '$.full_address') = 'VARCHAR'
              THEN replace(replace(j ->> '$.full_address', chr(10), '*'), chr(13), '*') END AS full_address,
         CASE WHEN json_type(j, '$.city') = 'VARCHAR' THEN j ->> '$.city' END AS city,
         CASE WHEN json_type(j, '$.state') = 'VARCHAR' THEN j ->> '$.state' END AS state,
         CASE WHEN json_type(j, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(j ->> '$.longitude' AS DOUBLE) END AS longitude,
         CASE WHEN json_type(j, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(j ->> '$.latitude' AS DOUBLE) END AS latitude
  FROM c WHERE reason IS NULL)
"""

INGEST_LISTING_LINES_SQL = _DECODE_CTES + """
SELECT received_at, business_id, name, categories, review_count, stars, "open", full_address, city, state,
       longitude, latitude FROM d"""

LISTING_LINE_QUARANTINE_SQL = _DECODE_CTES + "SELECT received_at, line, reason FROM c WHERE reason IS NOT NULL"

#: The business rows and all decoded updates.
_ROW_CTES = _DECODE_CTES + """
, fb AS (
  SELECT business_id, name, replace(replace(array_to_string(categories, ', '), '"', ''), ',', '#') AS categories,
         review_count, stars, "open", replace(replace(full_address, chr(10), '*'), chr(13), '*') AS full_address,
         city, state, longitude, latitude, CAST(NULL AS TIMESTAMPTZ) AS updated_at, CAST(NULL AS VARCHAR) AS line
  FROM business WHERE business_id IS NOT NULL),
u AS (
  SELECT business_id, name, categories, review_count, stars, "open", full_address, city, state, longitude,
         latitude, received_at AS updated_at, line FROM d),
allr AS (SELECT * FROM fb UNION ALL SELECT * FROM u)
"""

UPSERT_LISTINGS_SQL = _ROW_CTES + """
SELECT business_id, name, categories, review_count, stars, "open", full_address, city, state, longitude,
       latitude, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY business_id
                                   ORDER BY updated_at DESC NULLS LAST, line DESC NULLS LAST) AS rn FROM allr)
WHERE rn = 1"""

LISTING_HISTORY_SQL = _ROW_CTES + """
, states AS (
  SELECT *, row(name, categories, review_count, stars, "open", full_address, city, state, longitude, latitude) AS content
  FROM (SELECT *, row_number() OVER (PARTITION BY business_id, updated_at ORDER BY line DESC) AS rn FROM allr) WHERE rn = 1),
compared AS (
  SELECT *, row_number() OVER w = 1 OR content IS DISTINCT FROM lag(content) OVER w AS changed
  FROM states WINDOW w AS (PARTITION BY business_id ORDER BY updated_at NULLS FIRST))
SELECT business_id, CAST(row_number() OVER w AS INTEGER) AS version, updated_at AS valid_from, lead(updated_at) OVER w AS valid_to,
       name, categories, review_count, stars, "open", full_address, city, state, longitude, latitude
FROM compared WHERE changed WINDOW w AS (PARTITION BY business_id ORDER BY updated_at NULLS FIRST)"""

INGEST_LISTING_LINES_REGEX_SQL = r"""
WITH a AS (SELECT received_at, regexp_replace(line, '"neighborhoods":\s\[\],\s', '', 'g') AS l1 FROM listing_updates),
b AS (
  SELECT received_at,
         CASE WHEN regexp_matches(l1, '(?s)"categories":\s\[(.*?)\]')
              THEN replace(replace(regexp_extract(l1, '(?s)"categories":\s\[(.*?)\]', 1), '"', ''), ',', '#') END
           AS categories,
         regexp_replace(l1, '(?s)"categories":\s\[.*?\],', '', 'g') AS r FROM a),
v AS (
  SELECT received_at, categories,
    CASE WHEN regexp_matches(r, '(?s)"business_id":\s"(.*?)"') THEN regexp_extract(r, '(?s)"business_id":\s"(.*?)"', 1) END AS business_id,
    CASE WHEN regexp_matches(r, '(?s)"name":\s"(.*?)"') THEN regexp_extract(r, '(?s)"name":\s"(.*?)"', 1) END AS name,
    CASE WHEN regexp_matches(r, '(?s)"full_address":\s"(.*?)"') THEN regexp_extract(r, '(?s)"full_address":\s"(.*?)"', 1) END AS fa,
    CASE WHEN regexp_matches(r, '(?s)"city":\s"(.*?)"') THEN regexp_extract(r, '(?s)"city":\s"(.*?)"', 1) END AS city,
    CASE WHEN regexp_matches(r, '(?s)"state":\s"(.*?)"') THEN regexp_extract(r, '(?s)"state":\s"(.*?)"', 1) END AS state,
    CASE WHEN regexp_matches(r, '(?s)"review_count":\s(.*?),') THEN regexp_extract(r, '(?s)"review_count":\s(.*?),', 1) END AS rc,
    CASE WHEN regexp_matches(r, '(?s)"stars":\s(.*?),') THEN regexp_extract(r, '(?s)"stars":\s(.*?),', 1) END AS st,
    CASE WHEN regexp_matches(r, '(?s)"open":\s(.*?),') THEN lower(regexp_extract(r, '(?s)"open":\s(.*?),', 1)) END AS op,
    CASE WHEN regexp_matches(r, '(?s)"longitude":\s(.*?),') THEN regexp_extract(r, '(?s)"longitude":\s(.*?),', 1) END AS lo,
    CASE WHEN regexp_matches(r, '(?s)"latitude":\s(.*?),') THEN regexp_extract(r, '(?s)"latitude":\s(.*?),', 1) END AS la
  FROM b)
SELECT received_at, business_id, name, categories,
       CASE WHEN regexp_full_match(rc, '[+-]?[0-9]+') THEN TRY_CAST(rc AS INTEGER) END AS review_count,
       TRY_CAST(st AS DOUBLE) AS stars,
       CASE WHEN op IN ('true', 'false') THEN op = 'true' END AS "open",
       regexp_replace(fa, '\\[nr]', '*', 'g') AS full_address, city, state,
       TRY_CAST(lo AS DOUBLE) AS longitude, TRY_CAST(la AS DOUBLE) AS latitude
FROM v"""
