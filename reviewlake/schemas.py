"""Declared schemas. Nothing is inferred; every table has one StructType."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


VOTES = _schema(("funny", IntegerType()), ("useful", IntegerType()), ("cool", IntegerType()))

#: Decoded listing records as received.
RAW_BUSINESS = _schema(
    ("business_id", StringType()), ("full_address", StringType()), ("open", BooleanType()),
    ("categories", ArrayType(StringType())), ("city", StringType()), ("review_count", IntegerType()),
    ("name", StringType()), ("neighborhoods", ArrayType(StringType())), ("longitude", DoubleType()),
    ("state", StringType()), ("stars", DoubleType()), ("latitude", DoubleType()), ("type", StringType()),
)

#: Decoded reviewer profiles as received.
RAW_USER = _schema(
    ("user_id", StringType()), ("name", StringType()), ("average_stars", DoubleType()),
    ("review_count", IntegerType()), ("votes", VOTES), ("type", StringType()),
)

#: Decoded review records as received.
RAW_REVIEW = _schema(
    ("votes", VOTES), ("user_id", StringType()), ("review_id", StringType()), ("stars", IntegerType()),
    ("date", StringType()), ("text", StringType()), ("type", StringType()), ("business_id", StringType()),
)

#: The flat business table, keyed by business_id.
FLAT_BUSINESS = _schema(
    ("business_id", StringType()), ("name", StringType()), ("categories", StringType()),
    ("review_count", IntegerType()), ("stars", DoubleType()), ("open", BooleanType()),
    ("full_address", StringType()), ("city", StringType()), ("state", StringType()),
    ("longitude", DoubleType()), ("latitude", DoubleType()),
)

#: The flat user table, keyed by user_id.
FLAT_USER = _schema(
    ("user_id", StringType()), ("name", StringType()), ("average_stars", DoubleType()),
    ("review_count", IntegerType()), ("type", StringType()), ("votes_funny", IntegerType()),
    ("votes_useful", IntegerType()), ("votes_cool", IntegerType()),
)

#: The flat review table, keyed by review_id; also the layout of one feed message.
FLAT_REVIEW = _schema(
    ("review_id", StringType()), ("business_id", StringType()), ("user_id", StringType()),
    ("review_stars", IntegerType()), ("review_date", DateType()), ("review_text", StringType()),
    ("type", StringType()), ("votes_funny", IntegerType()), ("votes_useful", IntegerType()),
    ("votes_cool", IntegerType()),
)

#: The business summary published for search.
BUSINESS_SUMMARY = _schema(
    ("business_id", StringType()), ("name", StringType()), ("categories", StringType()),
    ("review_count_recorded", LongType()), ("stars", DoubleType()), ("open", BooleanType()),
    ("full_address", StringType()), ("city", StringType()), ("state", StringType()),
    ("longitude", DoubleType()), ("latitude", DoubleType()),
    ("review_count_active_user", LongType()), ("review_count_all_user", LongType()),
)

#: One message of the review topic.
FEED = _schema(
    ("topic_partition", IntegerType()), ("msg_offset", LongType()),
    ("arrival_ts", TimestampType()), ("payload", StringType()),
)

#: The packed keyword index in delimited text: keyword, then '(id1,id2,...)'.
PACKED_INDEX = _schema(("keyword", StringType()), ("business_id_list", StringType()))

#: Search requests.
SEARCHES = _schema(("query_id", LongType()), ("submitted_at", TimestampType()), ("text", StringType()))

FLAT_REVIEW_COLUMNS = FLAT_REVIEW.fieldNames()
FLAT_BUSINESS_COLUMNS = FLAT_BUSINESS.fieldNames()
