"""Table jobs without fixed expected results, checked by exact round trips
against the flat tables they copy."""

import pytest
from pyspark.sql import functions as F

from reviewlake.plans import live_jobs, table_jobs
from reviewlake.plans.sources import ReviewSources
from reviewlake.sources.keyed import read_keyed


def _empty_to_null(df):
    return df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c)
                       for c, t in df.dtypes])


def _same(a, b):
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def src(spark, data_root):
    return ReviewSources(spark, f"{data_root}/odd")


def test_catalog_tables_match_flat_tables(spark, src):
    counts = {r["table_name"]: r["row_count"] for r in
              table_jobs.run_register_external_tables(spark, src.data_dir, prefix="t_").collect()}
    assert counts["t_business"] == src.flat_business.count()
    assert counts["t_users"] == src.flat_users.count()
    assert counts["t_reviews"] == src.flat_reviews.count()
    clean = src.flat_business.where(~F.coalesce(F.col("name").contains("\u0001"), F.lit(False)))
    _same(spark.table("t_business").join(clean.select("business_id"), "business_id", "left_semi"),
          _empty_to_null(clean))
    _same(spark.table("t_users"), _empty_to_null(src.flat_users))


def test_full_refresh_replaces_with_file_content(spark, src):
    _same(table_jobs.run_full_refresh_load(spark, src.data_dir), _empty_to_null(src.flat_business))


def test_copy_by_position_widens_counts(spark, src):
    copy = table_jobs.run_overwrite_table_by_position(spark, src.data_dir)
    assert dict(copy.dtypes)["review_count"] == "bigint" and dict(copy.dtypes)["votes_cool"] == "bigint"
    want = src.flat_users.select(*[F.col(c).cast("long").alias(c) if t == "int" else F.col(c)
                                   for c, t in src.flat_users.dtypes])
    _same(copy, want)


def test_a_refresh_replaces_what_was_published_under_the_same_names(spark, data_root, scratch):
    live_jobs.run_refresh_with_updates(spark, f"{data_root}/sf0.01", scratch)
    again = live_jobs.run_refresh_with_updates(spark, f"{data_root}/sf0.001", scratch)
    alone = live_jobs.run_refresh_with_updates(spark, f"{data_root}/sf0.001", f"{scratch}/other")
    assert again.exceptAll(alone).isEmpty() and again.count() == alone.count() > 0
    keywords = [read_keyed(spark, f"{folder}/keyword_index") for folder in (scratch, f"{scratch}/other")]
    assert keywords[0].exceptAll(keywords[1]).isEmpty() and keywords[0].count() == keywords[1].count() > 0
