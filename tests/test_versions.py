"""The table of latest review versions: feeds applied twice, in parts and as a stream."""

import os

import pytest
from pyspark.sql import functions as F

import oracle
from reviewlake.operators.messages import REVIEW_LATEST_VERSIONS_SQL
from reviewlake.plans.sources import ReviewSources
from reviewlake.streaming import versions


@pytest.fixture(params=["sf0.01", "odd"])
def case(request, spark, data_root, scratch):
    folder = f"{data_root}/{request.param}"
    src = ReviewSources(spark, folder)
    root = os.path.join(scratch, "reviews")
    versions.create_table(root, src.flat_reviews)
    return src, root, oracle.duck(folder)


def changes(root):
    return len(os.listdir(os.path.join(root, "changes")))


def test_a_feed_applied_twice_changes_nothing(spark, case):
    src, root, con = case
    for merged in (False, True):
        versions.apply_feed(root, src.review_feed)
        assert changes(root) == 1
        oracle.assert_same(versions.read_table(spark, root), con, REVIEW_LATEST_VERSIONS_SQL)
        if not merged:
            versions.merge(spark, root)


def test_parts_of_a_feed_equal_the_whole(spark, case):
    src, root, con = case
    middle = src.review_feed.agg(F.percentile_approx("arrival_ts", 0.5)).first()[0]
    versions.apply_feed(root, src.review_feed.where(F.col("arrival_ts") <= F.lit(middle)))
    versions.merge(spark, root)
    # The second part overlaps the first.
    versions.apply_feed(root, src.review_feed)
    assert changes(root) == 2
    oracle.assert_same(versions.read_table(spark, root), con, REVIEW_LATEST_VERSIONS_SQL)


def test_a_merge_shuffles_the_reviews_once(spark):
    rows = [(f"r{i % 50:02}", i, 1) for i in range(120)]
    columns = [f"{f.name} {f.dataType.simpleString()}" for f in versions.ROWS if f.name not in ("review_id", "msg_offset", "version_count")]
    found = spark.createDataFrame(rows, "review_id string, msg_offset long, version_count long").select(
        "*", *[F.lit(None).cast(c.split(" ", 1)[1]).alias(c.split(" ", 1)[0]) for c in columns])
    latest = versions.latest_in_order(found)
    assert latest._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    got = [(r.review_id, r.msg_offset, r.version_count) for r in latest.collect()]
    assert got == [(f"r{i:02}", i + 100 if i < 20 else i + 50, 3 if i < 20 else 2) for i in range(50)]


def test_a_table_must_exist(spark, scratch):
    with pytest.raises(FileNotFoundError):
        versions.read_table(spark, os.path.join(scratch, "none"))
