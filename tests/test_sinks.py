"""Sinks: keyed snapshots, delimited text and catalog tables."""

import os

from pyspark.sql import functions as F

from reviewlake.schemas import FLAT_REVIEW
from reviewlake.sources.delimited import read_delimited, register_external_table, write_delimited
from reviewlake.sources.keyed import current_version, last_per_key, publish_keyed, read_keyed


def test_keyed_publish_replaces_and_sorts(spark, scratch):
    path = os.path.join(scratch, "table")
    first = spark.createDataFrame([(k, f"v{k}") for k in ["c", "a", "b", None]], "k string, v string")
    publish_keyed(first, path, "k")
    assert [r["k"] for r in read_keyed(spark, path).collect()] == ["a", "b", "c"]
    second = spark.createDataFrame([("z", "new")], "k string, v string")
    publish_keyed(second, path, "k")
    assert [tuple(r) for r in read_keyed(spark, path).collect()] == [("z", "new")]
    # A version without a commit marker is never read.
    os.makedirs(os.path.join(path, "v=99999999999999999999-unfinished"))
    assert current_version(spark, path).rsplit("/", 1)[-1] != "v=99999999999999999999-unfinished"
    assert read_keyed(spark, path).count() == 1


def test_last_row_of_a_key_is_published(spark, scratch):
    # The key c has equal rows but for v, and d is the last of many.
    rows = [("a", 1, "old"), ("a", 2, "new"), ("b", None, "undated"), ("b", 0, "dated"), ("c", 5, "x"), ("c", 5, "y"), (None, 9, "lost")]
    rows += [("d", i, str(i)) for i in range(3000)]
    table = spark.createDataFrame(rows, "k string, n int, v string").repartition(7)
    path = os.path.join(scratch, "table")
    publish_keyed(table, path, "k", order_by=["n"])
    assert [tuple(r) for r in read_keyed(spark, path).collect()] == [("a", 2, "new"), ("b", 0, "dated"), ("c", 5, "y"), ("d", 2999, "2999")]
    # The rows of d are thinned out before they are sent on.
    assert last_per_key(table, "k", ["n"])._jdf.queryExecution().executedPlan().toString().count("WindowGroupLimit") == 2


def test_delimited_round_trip_keeps_text(spark, scratch):
    # Made-up review rows with pipes, quotes, blanks, empty strings and nulls.
    rows = [
        ("r1", "b1", None, 5, None, 'a | "quoted" |  ', "review", 1, None, 3),
        ("r2", "b2", "u2", None, None, "", "review", None, 0, -2),
        ("r3", "b3", "u3", 1, None, "  outer blanks  ", None, 7, 8, 9),
    ]
    df = spark.createDataFrame(rows, FLAT_REVIEW).withColumn("review_date", F.to_date(F.lit("2011-05-06")))
    path = os.path.join(scratch, "text")
    write_delimited(df, path)
    back = {r["review_id"]: tuple(r) for r in read_delimited(spark, path, FLAT_REVIEW).collect()}
    for row in df.collect():
        want = tuple(None if v == "" else v for v in row)
        assert back[row["review_id"]] == want


def test_external_table_reads_by_position(spark, scratch):
    df = spark.createDataFrame([("r1", "b1", None, 5, None, "t|x", "review", 1, 2, 3)], FLAT_REVIEW)
    path = os.path.join(scratch, "ext")
    write_delimited(df, path)
    register_external_table(spark, "test_reviews_ext", path, FLAT_REVIEW)
    row = spark.sql("SELECT review_id, user_id, review_stars, review_text, votes_cool FROM test_reviews_ext").first()
    assert tuple(row) == ("r1", None, 5, "t|x", 3)


def test_columnar_copy_orc(spark, scratch):
    from reviewlake.plans.table_jobs import columnar_copy

    df = spark.createDataFrame([("r1", "b1", None, 5, None, "t", "review", 1, 2, 3)], FLAT_REVIEW)
    back = columnar_copy(df, os.path.join(scratch, "orc"), fmt="orc")
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
