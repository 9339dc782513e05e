"""The live layer: split, seed, stream the feed into the store and counters,
then serve the summary and searches with fresh counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.operators import index as index_ops
from reviewlake.operators import listings as listing_ops
from reviewlake.operators import messages as message_ops
from reviewlake.operators import periods
from reviewlake.operators import summary as summary_ops
from reviewlake.plans.listing_jobs import merge_listings
from reviewlake.plans.review_jobs import read_period_slices, seed_store, write_period_slices
from reviewlake.plans.search_jobs import indexed_search
from reviewlake.plans.sources import ReviewSources
from reviewlake.plans.summary_jobs import publish_summary
from reviewlake.session import run_folder
from reviewlake.sources.keyed import publish_keyed, read_keyed
from reviewlake.streaming import archive, new_counts, store, versions


def build_live_store(src: ReviewSources, root: str, history: DataFrame | None = None,
                     max_files_per_trigger: int | None = None) -> store.StoreLayout:
    """Seed a store under ``root`` with the history slice and stream the
    whole feed into it (available-now trigger). Returns its layout."""
    layout = store.StoreLayout(root)
    store.seed_history(layout, seed_store(src) if history is None else history)
    feed = store.read_feed_stream(src.spark, src.path("review_feed"), max_files_per_trigger=max_files_per_trigger)
    query = store.start_live_store(feed, layout)
    query.awaitTermination()
    return layout


def _live(spark: SparkSession, data_dir: str) -> tuple[ReviewSources, store.StoreLayout]:
    src = ReviewSources(spark, data_dir)
    return src, build_live_store(src, run_folder(spark, "live_store"))


def run_stream_review_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review store after streaming the whole feed: history plus the
    first-delivered version of every new review, with its origin."""
    src, layout = _live(spark, data_dir)
    return store.read_store(spark, layout)


def run_review_store_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review store after streaming the whole feed, published as one
    keyed table sorted by review_id."""
    src, layout = _live(spark, data_dir)
    return store.snapshot_store(spark, layout, run_folder(spark, "review_store_snapshot"))


def run_advance_history_cutoff(spark: SparkSession, data_dir: str, last_year: int = 2010) -> DataFrame:
    """The running review store after the years up to ``last_year`` moved into
    its history. New-review counts follow, since they leave out what is in history."""
    src, layout = _live(spark, data_dir)
    store.seed_history(layout, src.flat_reviews.where(F.year("review_date").between(2000, last_year)))
    return store.read_store(spark, layout)


def run_stream_delivery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid messages delivered per business, duplicates included."""
    src, layout = _live(spark, data_dir)
    return store.read_delivery_counts(spark, layout)


def run_stream_new_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews the stream newly added to the store, per business."""
    src, layout = _live(spark, data_dir)
    return store.read_new_counts(spark, layout)


def run_live_business_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published summary with the live count of new reviews beside it."""
    src, layout = _live(spark, data_dir)
    summary = publish_summary(src, run_folder(spark, "business_summary"))
    return store.live_summary(summary, store.read_new_counts(spark, layout))


def counted_live_summary(src: ReviewSources, feed_stream: DataFrame, root: str) -> DataFrame:
    """The published summary with counts of new reviews that each batch of ``feed_stream`` brought up to
    date, so reading them doesn't go through the streamed reviews again. All is written under ``root``."""
    layout = store.StoreLayout(f"{root}/store")
    store.seed_history(layout, seed_store(src))
    new_counts.start_counted_store(feed_stream, layout).awaitTermination()
    return store.live_summary(publish_summary(src, f"{root}/business_summary"), new_counts.read_kept_counts(src.spark, layout))


def live_search(src: ReviewSources, layout: store.StoreLayout) -> DataFrame:
    """Indexed search results with review_count_new of each business."""
    return indexed_search(src, shown=store.read_new_counts(src.spark, layout)).select(
        "query_id", "rank", "business_id", "review_count_recorded", "review_count_new")


def run_live_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole live flow: split the reviews by period, seed the store with
    the history slice, stream the feed into store and counters, then answer
    the searches with fresh counts."""
    src = ReviewSources(spark, data_dir)
    split = write_period_slices(src, run_folder(spark, "review_periods"))
    history = read_period_slices(spark, split).where(F.col("period") == periods.history_label())
    layout = build_live_store(src, run_folder(spark, "live_store"), history=history)
    return live_search(src, layout)


def render(value) -> F.Column:
    """A value as display text; null becomes 'missing'."""
    return F.coalesce(value.cast("string"), F.lit("missing"))


def displayed_fields(summary: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Per business the nine displayed fields of a search result as text, in the column ``page``."""
    shown = ["name", "categories", "review_count_recorded", "stars", "city", "state",
             "review_count_active_user", "review_count_all_user"]
    joined = summary.select("business_id", *shown).join(new_counts, "business_id", "left")
    return joined.select("business_id", F.struct(*[render(F.col(c)).alias(c) for c in shown + ["review_count_new"]]).alias("page"))


def run_search_result_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indexed search results rendered for display, with fresh stream counts."""
    src, layout = _live(spark, data_dir)
    summary = publish_summary(src, run_folder(spark, "business_summary"))
    fields = displayed_fields(summary, store.read_new_counts(spark, layout))
    return indexed_search(src, shown=fields).select("query_id", "rank", "page.*")


def run_archive_review_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every valid feed message to rolling pipe-delimited files and
    return what they hold."""
    src = ReviewSources(spark, data_dir)
    folder = run_folder(spark, "review_archive")
    query = archive.start_archive(store.read_feed_stream(spark, src.path("review_feed")),
                                  f"{folder}/files", f"{folder}/_checkpoint")
    query.awaitTermination()
    return archive.read_archive(spark, f"{folder}/files").select("topic_partition", "msg_offset", "line")


def compacted_archive(feed_stream: DataFrame, folder: str, compact_every: int = 3) -> DataFrame:
    """Archive what is available in a stream of feed messages under ``folder``, compacting meanwhile and
    at the end; returns the archived messages in replay order."""
    archive.start_archive(feed_stream, f"{folder}/files", f"{folder}/_checkpoint", compact_every=compact_every).awaitTermination()
    archive.compact_archive(feed_stream.sparkSession, f"{folder}/files")
    return archive.replay_order(archive.read_archive(feed_stream.sparkSession, f"{folder}/files"))


def run_review_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current version per review: a keyed table of the batch reviews, to
    which the feed is applied, the latest submission winning."""
    src = ReviewSources(spark, data_dir)
    table = run_folder(spark, "review_versions")
    versions.create_table(table, src.flat_reviews)
    versions.apply_feed(table, src.review_feed)
    versions.merge(spark, table)
    return versions.read_table(spark, table)


#: DuckDB SQL for the result of :func:`run_refresh_with_updates`.
REFRESH_WITH_UPDATES_SQL = f"""
WITH b AS ({listing_ops.UPSERT_LISTINGS_SQL}),
v AS ({message_ops.REVIEW_LATEST_VERSIONS_SQL}),
a AS (SELECT DISTINCT user_id FROM reviewer WHERE review_count >= 10),
n AS (SELECT business_id, count(a.user_id) AS active, count(*) AS everyone
      FROM v LEFT JOIN a ON v.user_id = a.user_id GROUP BY business_id)
SELECT b.business_id, name, categories, CAST(review_count AS BIGINT) AS review_count_recorded, stars, "open", full_address,
       city, state, longitude, latitude, active AS review_count_active_user, everyone AS review_count_all_user
FROM b JOIN n ON b.business_id = n.business_id WHERE active > 0
"""


def refresh_with_updates(src: ReviewSources, tables: str) -> DataFrame:
    """Take in listing updates and streamed reviews, then replace the summary
    and the keyword index published under the folder ``tables``; returns the summary."""
    work = run_folder(src.spark, "refresh")
    business = merge_listings(src, f"{work}/business", f"{work}/quarantine")
    reviews = message_ops.latest_versions(src.flat_reviews, message_ops.parse_messages(src.review_feed))
    publish_keyed(summary_ops.business_summary(business, reviews, src.reviewer), f"{tables}/business_summary", "business_id")
    publish_keyed(index_ops.keyword_index(index_ops.keyword_postings(business)), f"{tables}/keyword_index", "keyword")
    return read_keyed(src.spark, f"{tables}/business_summary")


def run_refresh_with_updates(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """The next nightly batch. Without ``tables``, it publishes to a new folder."""
    return refresh_with_updates(ReviewSources(spark, data_dir), tables or run_folder(spark, "published"))
