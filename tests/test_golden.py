"""Golden results on a small hand-built set of businesses, users, reviews,
searches and feed messages (all rows made up for the test)."""

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reviewlake.operators import index, ingest, summary
from reviewlake.operators.messages import review_payload
from reviewlake.schemas import RAW_BUSINESS, RAW_REVIEW, RAW_USER

BUSINESSES = [
    ("b1", "Sakura Sushi Bar", ["Sushi Bars", "Japanese", "Restaurants"], 40),
    ("b2", "Tokyo Grill", ["Japanese", "Restaurants"], 40),
    ("b3", "Joe's BBQ", ["Barbeque", "American (New)", "Restaurants"], 9),
    ("b4", "Zen Spa", ["Beauty & Spas"], 100),
    ("b5", "Japan Tours", [], 3),
]
USERS = [("u1", 10), ("u2", 9), ("u3", 250), ("u4", None)]
REVIEWS = [
    ("r1", "b1", "u1", "2009-12-31"), ("r2", "b1", "u1", "2010-01-01"), ("r3", "b1", "u2", "2010-06-15"),
    ("r4", "b2", "u3", "2011-03-01"), ("r5", "b2", "u9", "2012-02-29"), ("r6", "b3", "u3", "2013-01-05"),
    ("r7", "b3", None, "2005-03-07"), ("r8", "b4", "u2", "2014-01-01"), ("r9", "b4", "u4", "1999-12-31"),
]


@pytest.fixture(scope="module")
def raw(spark):
    business = spark.createDataFrame(
        [(b, "1 Main St", True, cats, "Phoenix", n, name, [], -112.0, "AZ", 4.0, 33.4, "business")
         for b, name, cats, n in BUSINESSES], RAW_BUSINESS)
    users = spark.createDataFrame([(u, "Ann", 3.5, n, (1, 2, 3), "user") for u, n in USERS], RAW_USER)
    reviews = spark.createDataFrame(
        [((0, 1, 0), u, r, 4, d, f"text of {r}", "review", b) for r, b, u, d in REVIEWS], RAW_REVIEW)
    return business, users, reviews


def _pairs(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_counts_and_summary(raw):
    business, users, reviews = raw
    flat_reviews = ingest.flatten_reviews(reviews)
    assert _pairs(summary.review_counts_all_users(flat_reviews), "business_id", "cal_review_count",
                  "cal_user_count") == [("b1", 3, 3), ("b2", 2, 2), ("b3", 2, 1), ("b4", 2, 2)]
    assert _pairs(summary.review_counts_active_users(flat_reviews, users), "business_id", "cal_review_count",
                  "cal_user_count") == [("b1", 2, 2), ("b2", 1, 1), ("b3", 1, 1)]
    flat_business = ingest.flatten_business(business)
    cols = ("business_id", "review_count_recorded", "review_count_active_user", "review_count_all_user")
    assert _pairs(summary.business_summary(flat_business, flat_reviews, users), *cols) == [
        ("b1", 40, 2, 3), ("b2", 40, 1, 2), ("b3", 9, 1, 2)]
    assert _pairs(summary.business_summary(flat_business, flat_reviews, users, how="left"), *cols) == [
        ("b1", 40, 2, 3), ("b2", 40, 1, 2), ("b3", 9, 1, 2), ("b4", 100, 0, 2), ("b5", 3, 0, 0)]


def test_keyword_index(raw):
    business, _, _ = raw
    got = {r["keyword"]: r["business_ids"] for r in
           index.keyword_index(index.keyword_postings(ingest.flatten_business(business))).collect()}
    assert got == {
        "american": ["b3"], "barbeque": ["b3"], "bars": ["b1"], "beauty": ["b4"], "grill": ["b2"],
        "japan": ["b5"], "japanese": ["b1", "b2"], "joe's": ["b3"], "restaurants": ["b1", "b2", "b3"],
        "sakura": ["b1"], "spas": ["b4"], "sushi": ["b1", "b1"], "tokyo": ["b2"], "tours": ["b5"],
    }


SEARCHES = {
    "Japanese Restaurant": (["b1", "b2"], ["b1", "b1", "b2", "b2"], ["b1", "b2"], ["b1", "b2"]),
    "sushi": (["b1"], ["b1", "b1"], ["b1"], ["b1"]),
    "bar": (["b3"], ["b3"], ["b1", "b3"], ["b1", "b3"]),
    "japan": ([], [], ["b1", "b2"], ["b1", "b2"]),
    "restaurants": (["b1", "b2", "b3"],) * 4,
    "bbq": ([], [], [], ["b3"]),
    "joe's bbq": (["b3"],) * 4,
    "kyo": ([], [], [], ["b2"]),
    "beauty": ([], [], [], []),
    "american (new": (["b3"],) * 4,
    "  ": ([], [], [], []),
    None: ([], [], [], []),
}


def _feed_file(path, rows):
    table = pa.Table.from_pylist(rows, schema=pa.schema([
        ("topic_partition", pa.int32()), ("msg_offset", pa.int64()),
        ("arrival_ts", pa.timestamp("us", tz="UTC")), ("payload", pa.string())]))
    pq.write_table(table, path)


def test_ingest_edge_cases(spark):
    # Made-up listing and review values exercising line breaks and separators.
    business = spark.createDataFrame([
        ("x1", "A\r\nB", True, ["Tax Services", "Accountants"], "c", 1, "n", [], 0.0, "AZ", 1.0, 0.0, "business"),
        ("x2", "A\nB", True, ["Beer, Wine & Spirits"], "c", 1, "n", [], 0.0, "AZ", 1.0, 0.0, "business"),
        ("x3", None, True, [], "c", 1, "n", [], 0.0, "AZ", 1.0, 0.0, "business"),
        ("x4", "x", True, None, "c", 1, "n", [], 0.0, "AZ", 1.0, 0.0, "business"),
        (None, "x", True, None, "c", 1, "n", [], 0.0, "AZ", 1.0, 0.0, "business"),
    ], RAW_BUSINESS)
    got = {r["business_id"]: (r["categories"], r["full_address"]) for r in ingest.flatten_business(business).collect()}
    assert got == {"x1": ("Tax Services# Accountants", "A**B"), "x2": ("Beer# Wine & Spirits", "A*B"),
                   "x3": ("", None), "x4": (None, "x")}
    reviews = spark.createDataFrame([
        (None, "u", "r1", 5, "2012-03-04", "a\r\nb", "review", "b"),
        (None, "u", "r2", 5, "2011-02-30", "a|\"q\" ", "review", "b"),
        (None, "u", "r2", 5, "2011-02-30", "a|\"q\" ", "review", "b"),
        (None, "u", "r3", 5, "2012-03-04 10:00", "", "review", "b"),
    ], RAW_REVIEW)
    got = {r["review_id"]: (r["review_date"], r["review_text"], r["votes_funny"])
           for r in ingest.flatten_reviews(reviews).collect()}
    assert got["r1"][1] == "a**b" and str(got["r1"][0]) == "2012-03-04"
    assert got["r2"] == (None, "a|\"q\" ", None)
    assert got["r3"] == (None, "", None)
    assert len(got) == 3
