"""Laws that tie queries together, and error bounds of the estimates."""

import pytest
from pyspark.sql import functions as F

from reviewlake.operators import index, messages, periods, summary
from reviewlake.plans import feed_jobs, index_jobs, listing_jobs, search_jobs, summary_jobs
from reviewlake.plans.sources import ReviewSources
from reviewlake.plans.summary_jobs import summary_frame


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def src(request, spark, data_root):
    return ReviewSources(spark, f"{data_root}/{request.param}")


def test_active_at_most_all(src):
    bad = summary_frame(src).where(~((F.col("review_count_active_user") >= 1)
                                     & (F.col("review_count_active_user") <= F.col("review_count_all_user"))))
    assert bad.count() == 0


def test_search_modes_nest(src):
    def pairs(df):
        return {(r["query_id"], r["business_id"]) for r in df.select("query_id", "business_id").collect()}
    first = pairs(search_jobs.indexed_search(src))
    every = pairs(search_jobs.indexed_search(src, match="all"))
    scan = pairs(search_jobs.full_scan_search(src))
    assert first <= every <= scan
    comparison = search_jobs.hit_comparison(src).where(
        ~((F.col("indexed_hits") <= F.col("all_prefix_hits")) & (F.col("all_prefix_hits") <= F.col("scan_hits"))))
    assert comparison.count() == 0


def test_top_results_keep_eleven(src):
    full = search_jobs.indexed_search(src).groupBy("query_id").count()
    top = search_jobs.top_results(src).groupBy("query_id").count()
    got = {r["query_id"]: r["count"] for r in top.collect()}
    assert got == {r["query_id"]: min(11, r["count"]) for r in full.collect()}


def test_feed_rows_split_exactly(src):
    feed = src.review_feed
    valid = messages.parse_messages(feed).select("topic_partition", "msg_offset")
    rejected = messages.rejected_messages(feed).select("topic_partition", "msg_offset")
    assert valid.count() + rejected.count() == feed.count()
    assert valid.join(rejected, ["topic_partition", "msg_offset"]).count() == 0


def test_listing_lines_split_exactly(src):
    spark, folder = src.spark, src.data_dir
    decoded = listing_jobs.run_ingest_listing_lines(spark, folder).count()
    quarantined = listing_jobs.run_listing_line_quarantine(spark, folder).count()
    assert decoded + quarantined == src.listing_updates.count()


def test_unpacked_index_equals_postings(src):
    unpacked = index_jobs.run_unpack_keyword_index(src.spark, src.data_dir).groupBy("keyword", "business_id").count()
    postings = index_jobs.run_keyword_postings(src.spark, src.data_dir)
    diff = unpacked.join(postings, ["keyword", "business_id"], "full").where(
        F.col("count").isNull() | F.col("occurrences").isNull() | (F.col("count") != F.col("occurrences")))
    assert diff.count() == 0


def test_year_slices_disjoint_and_numbered(src):
    order = periods.chronological_order(src.flat_reviews)
    assert order.count() == order.select("review_id").distinct().count()
    per_period = order.groupBy("period").agg(F.count(F.lit(1)).alias("n"), F.min("seq").alias("lo"),
                                             F.max("seq").alias("hi"), F.count_distinct("seq").alias("d"))
    for r in per_period.collect():
        assert (r["lo"], r["hi"], r["d"]) == (1, r["n"], r["n"])


def test_published_messages_parse_back(src):
    msgs = feed_jobs.review_messages(src)
    feed = msgs.select(F.lit(0).alias("topic_partition"), F.col("seq").alias("msg_offset"),
                       F.current_timestamp().alias("arrival_ts"), "payload")
    parsed = messages.parse_messages(feed).drop("topic_partition", "msg_offset", "arrival_ts")
    cols = parsed.columns
    flat = (periods.with_period(src.flat_reviews).where(F.col("period") == "2010").drop("period")
            .where(F.col("review_stars").isNotNull() & F.col("votes_funny").isNotNull()
                   & F.col("votes_useful").isNotNull() & F.col("votes_cool").isNotNull()
                   & ~F.coalesce(F.col("review_text").contains("\u0001"), F.lit(False))))
    expected = flat.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if dict(flat.dtypes)[c] == "string"
                             else F.col(c) for c in cols])
    assert parsed.join(expected.select(F.col("review_id")), "review_id", "left_semi").exceptAll(expected).count() == 0
    assert expected.exceptAll(parsed).count() == 0


def test_approx_distinct_within_bounds(src):
    exact = summary.distinct_reviewers(src.review_keys("business_id", "user_id"))
    approx = summary.approx_distinct_reviewers(src.review)
    rows = exact.join(approx, "business_id", "full").collect()
    for r in rows:
        assert r["approx_reviewers"] is not None and r["reviewers"] is not None
        allowed = 2 if r["reviewers"] < 40 else 0.05 * r["reviewers"]
        assert abs(r["approx_reviewers"] - r["reviewers"]) <= allowed


def test_approx_top_keywords_within_bounds(src):
    sizes = {r["keyword"]: r["postings"] for r in index.posting_sizes(index.keyword_postings(src.flat_business)).collect()}
    got = {r["keyword"]: r["approx_postings"] for r in index.approx_top_keywords(src.flat_business).collect()}
    ranked = sorted(sizes.values(), reverse=True)
    if len(ranked) < 20:
        assert set(got) == set(sizes)
        return
    twentieth = ranked[19]
    assert len(got) == 20
    for k, v in got.items():
        assert abs(v - sizes[k]) <= 0.05 * sizes[k]
        assert sizes[k] >= 0.9 * twentieth
    assert {k for k, n in sizes.items() if n > 1.1 * twentieth} <= set(got)


def test_summary_prefix_scan_is_exact(src):
    published = summary_jobs.run_business_prefix_scan(src.spark, src.data_dir, prefix="")
    assert published.count() == summary_frame(src).count()
