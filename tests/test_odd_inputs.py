"""Jobs over small tables that hold what the usual ones lack. All rows are made up for the tests."""

import json
from datetime import date, datetime

import pytest

from reviewlake.functions import strict_date
from reviewlake.operators.listings import decode_listings, quarantine_listings
from reviewlake.plans import index_jobs, live_jobs, review_jobs, table_jobs

REVIEW = ("votes struct<funny int, useful int, cool int>, user_id string, review_id string, stars int, date string, "
          "text string, type string, business_id string")
BUSINESS = ("business_id string, full_address string, open boolean, categories array<string>, city string, review_count int, "
            "name string, neighborhoods array<string>, longitude double, latitude double, state string, stars double, type string")


def reviews(spark, folder, dates):
    rows = [((0, 0, 0), "u", f"r{i}", 4, day, "fine", "review", "b1") for i, day in enumerate(dates)]
    spark.createDataFrame(rows, REVIEW).write.parquet(f"{folder}/review.parquet")
    return folder


def test_years_have_four_digits(spark, scratch):
    dates = ["2012-03-04", "-2012-03-04", "+12012-03-04", "+2012-03-04", "2012-3-4", "2012-03-04\n", "2011-02-30", "", None]
    got = spark.createDataFrame([(d,) for d in dates], "d string").select(strict_date("d")).collect()
    assert [r[0] for r in got] == [date(2012, 3, 4)] + [None] * 8
    reviews(spark, scratch, dates)
    assert {r.review_id for r in review_jobs.run_invalid_review_dates(spark, scratch).collect()} == {f"r{i}" for i in range(1, 9)}
    assert [tuple(r) for r in review_jobs.run_period_review_counts(spark, scratch).collect()] == [("2012", 1, 1)]


@pytest.mark.parametrize("dates, periods", [
    (["2012-03-04"], ["2012"]), (["2005-03-04"], ["before_2010"]), ([None, "1999-01-01"], [])])
def test_missing_periods(spark, scratch, dates, periods):
    reviews(spark, scratch, dates)
    split = review_jobs.run_split_reviews_by_period(spark, scratch)
    assert dict(split.dtypes)["period"] == "string" and [r.period for r in split.collect()] == periods
    assert review_jobs.run_seed_review_store(spark, scratch).count() == periods.count("before_2010")


def test_live_search_without_history(spark, scratch, data_root):
    for table in ("business", "reviewer", "review_feed", "searches"):
        spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").write.parquet(f"{scratch}/{table}.parquet")
    spark.read.parquet(f"{data_root}/sf0.001/review.parquet").where("date >= '2010'").write.parquet(f"{scratch}/review.parquet")
    assert live_jobs.run_live_search(spark, scratch).count() > 0


def test_line_breaks_in_names_stay_in_their_row(spark, scratch):
    row = ("b1", "1 Main\nCity", True, ["Food"], "City", 3, "Tokyo\nGrill\rHouse\x01Bar", [], 1.0, 2.0, "AZ", 4.0, "business")
    spark.createDataFrame([row], BUSINESS).write.parquet(f"{scratch}/business.parquet")
    assert [(r.business_id, r.name, r.stars) for r in table_jobs.run_full_refresh_load(spark, scratch).collect()] == [
        ("b1", "Tokyo*Grill*House*Bar", 4.0)]
    postings = {tuple(r)[:2] for r in index_jobs.run_keyword_postings(spark, scratch).select("keyword", "business_id").collect()}
    assert {tuple(r) for r in index_jobs.run_unpack_keyword_index(spark, scratch).select("keyword", "business_id").collect()} == postings
    assert {r.keyword for r in index_jobs.run_packed_keyword_index(spark, scratch).collect()} == {k for k, _ in postings}


def test_of_repeated_json_keys_the_last_counts(spark):
    lines = spark.createDataFrame([(datetime(2014, 1, 20), line) for line in (
        '{"business_id": "old", "business_id": "b1", "stars": 2.0, "stars": 3.5}', json.dumps({"business_id": "b2"}), '{"a": 1} {"b": 2}')],
        "received_at timestamp, line string")
    assert sorted((r.business_id, r.stars) for r in decode_listings(lines).select("business_id", "stars").collect()) == [("b1", 3.5), ("b2", None)]
    assert [r.reason for r in quarantine_listings(lines).collect()] == ["not_json"]


def message(partition, offset, review_id, business_id):
    payload = "\x01".join([review_id, business_id, "u", "5", "2010-05-05", "good", "review", "0", "0", "0"])
    return (partition, offset, datetime(2014, 2, 1, 0, 0, offset), payload)
