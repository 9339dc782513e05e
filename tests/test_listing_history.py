"""The history of listings, taken in at once or in parts."""

from pyspark.sql import functions as F

from reviewlake.plans import listing_jobs
from reviewlake.plans.sources import ReviewSources


def test_parts_repeats_and_late_lines_give_the_same_history(spark, data_root, scratch):
    src = ReviewSources(spark, f"{data_root}/odd")
    lines = src.listing_updates
    middle = lines.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    early, late = lines.where(F.col("received_at") < middle), lines.where(F.col("received_at") >= middle)

    def history(name, *parts):
        listing_jobs.start_listing_history(src.flat_business, f"{scratch}/{name}")
        for i, part in enumerate(parts):
            versions = listing_jobs.extend_listing_history(part, f"{scratch}/{name}", f"{scratch}/{name}-rejected-{i}")
        return sorted(versions.collect(), key=lambda r: (r.business_id, r.version))

    whole = history("whole", lines)
    assert max(r.version for r in whole) > 1
    assert history("parts", early, late, lines) == whole
    assert history("late", late, early) == whole


def test_versions_of_a_business(spark, scratch):
    line = lambda stars, name="Cafe": f'{{"business_id": "b", "name": "{name}", "stars": {stars}}}'
    business = spark.createDataFrame([("b", "Cafe", 3.0)], "business_id string, name string, stars double")
    columns = {c: F.lit(None).cast(t) for c, t in (
        ("categories", "string"), ("review_count", "int"), ("open", "boolean"), ("full_address", "string"), ("city", "string"),
        ("state", "string"), ("longitude", "double"), ("latitude", "double"))}
    rows = [("2014-01-01", line(3.0)), ("2014-01-02", line(4.0)), ("2014-01-03", line(4.0)), ("2014-01-04", line(3.0)),
            ("2014-01-04", line(3.0, "Bar")), ("2014-01-05", "no listing")]
    lines = spark.createDataFrame(rows, "received_at string, line string").withColumn("received_at", F.to_timestamp("received_at"))
    listing_jobs.start_listing_history(business.withColumns(columns), f"{scratch}/history")
    versions = listing_jobs.extend_listing_history(lines, f"{scratch}/history", f"{scratch}/rejected")
    found = versions.select("version", F.to_date("valid_from").cast("string"), F.to_date("valid_to").cast("string"), "name", "stars")
    assert sorted(map(tuple, found.collect())) == [
        (1, None, "2014-01-02", "Cafe", 3.0), (2, "2014-01-02", "2014-01-04", "Cafe", 4.0), (3, "2014-01-04", None, "Cafe", 3.0)]
    assert spark.read.parquet(f"{scratch}/rejected").count() == 1
