"""Table interchange jobs: delimited export and read-back, catalog tables over
delimited files, full refresh, positional copy, columnar copy, and the nightly
batch refresh that publishes every serving table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from reviewlake.functions.sql import with_ctes
from reviewlake.functions.text import CTRL_A
from reviewlake.operators import index as index_ops
from reviewlake.operators import summary as summary_ops
from reviewlake.plans.sources import JsonFileSources, ReviewSources
from reviewlake.schemas import FLAT_BUSINESS, FLAT_REVIEW, FLAT_USER, PACKED_INDEX
from reviewlake.session import run_folder
from reviewlake.sources.delimited import read_delimited, register_external_table, scrub_delimiters, write_delimited
from reviewlake.sources.keyed import publish_keyed, read_keyed


def export_reviews(src: ReviewSources, path: str) -> None:
    """Write the flat review table as U+0001-delimited text, one line per review."""
    write_delimited(src.flat_reviews, path)


def exported_lines(spark: SparkSession, path: str) -> DataFrame:
    """review_id and the line of each exported review (the id is field 0)."""
    lines = spark.read.text(path)
    return lines.select(F.split("value", CTRL_A, 2).getItem(0).alias("review_id"), F.col("value").alias("line"))


def run_export_delimited_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat review table exported as delimited text, read back as lines."""
    path = run_folder(spark, "reviews_text")
    export_reviews(ReviewSources(spark, data_dir), path)
    return exported_lines(spark, path)


def run_delimited_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported review text read back with the typed flat schema."""
    path = run_folder(spark, "reviews_text")
    export_reviews(ReviewSources(spark, data_dir), path)
    return read_delimited(spark, path, FLAT_REVIEW)


def columnar_copy(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write a columnar copy of ``df`` (Parquet or ORC) and return it read back."""
    df.write.mode("errorifexists").format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path)


def run_columnar_review_copy(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """A columnar copy of the flat review table, written next to its text
    form and read back. The copy is taken from the typed flat table so no
    value changes (the text form turns empty strings into nulls)."""
    folder = run_folder(spark, "reviews")
    src = ReviewSources(spark, data_dir)
    export_reviews(src, f"{folder}/text")
    return columnar_copy(src.flat_reviews, f"{folder}/columnar", fmt)


def write_interchange_tables(src: ReviewSources, folder: str) -> dict[str, tuple[str, StructType]]:
    """Write the flat business, user and review tables and the packed index as
    delimited text under ``folder``; returns name -> (path, schema)."""
    postings = index_ops.keyword_postings(src.flat_business)
    tables = {
        "business": (src.flat_business, FLAT_BUSINESS),
        "users": (src.flat_users, FLAT_USER),
        "reviews": (src.flat_reviews, FLAT_REVIEW),
        "keyword_index": (index_ops.pack_index(index_ops.keyword_index(postings)), PACKED_INDEX),
    }
    written = {}
    for name, (df, schema) in tables.items():
        path = f"{folder}/{name}"
        write_delimited(scrub_delimiters(df), path)
        written[name] = (path, schema)
    return written


def run_register_external_tables(spark: SparkSession, data_dir: str, prefix: str = "reviewlake_") -> DataFrame:
    """Expose the delimited business, user, review and index files as catalog
    tables; returns each table's name, location and row count as SQL sees it."""
    written = write_interchange_tables(ReviewSources(spark, data_dir), run_folder(spark, "interchange"))
    counts = []
    for name, (path, schema) in written.items():
        table = f"{prefix}{name}"
        register_external_table(spark, table, path, schema)
        counts.append(spark.sql(f"SELECT '{table}' AS table_name, '{path}' AS location, count(*) AS row_count "
                                f"FROM {table}"))
    result = counts[0]
    for df in counts[1:]:
        result = result.unionByName(df)
    return result


def full_refresh(spark: SparkSession, table_path: str, files_path: str, schema: StructType, key: str) -> DataFrame:
    """Replace the keyed table at ``table_path`` with the content of the
    delimited files at ``files_path``. The files stay in place."""
    publish_keyed(read_delimited(spark, files_path, schema), table_path, key)
    return read_keyed(spark, table_path)


def run_full_refresh_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The business table published once, then fully replaced from a new set
    of delimited business files."""
    folder = run_folder(spark, "full_refresh")
    src = ReviewSources(spark, data_dir)
    publish_keyed(src.flat_business, f"{folder}/table", "business_id")
    write_delimited(scrub_delimiters(src.flat_business), f"{folder}/files")
    return full_refresh(spark, f"{folder}/table", f"{folder}/files", FLAT_BUSINESS, "business_id")


def insert_by_position(df: DataFrame, target: StructType) -> DataFrame:
    """Columns of ``df`` taken by position into ``target``'s names and types
    (integer counts widen to long)."""
    if len(df.columns) != len(target.fields):
        raise ValueError(f"{len(df.columns)} columns cannot fill {len(target.fields)}")
    return df.select(*[F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(df.columns, target.fields)])


def widened(schema: StructType) -> StructType:
    """``schema`` with every int column widened to long."""
    return StructType([StructField(f.name, LongType() if isinstance(f.dataType, IntegerType) else f.dataType, True)
                       for f in schema.fields])


def run_overwrite_table_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat user table copied by position into a table whose counts are
    long, published as that table's new content."""
    path = run_folder(spark, "users_wide")
    copy = insert_by_position(ReviewSources(spark, data_dir).flat_users, widened(FLAT_USER))
    publish_keyed(copy, path, "user_id")
    return read_keyed(spark, path)


def nightly_refresh(src: ReviewSources, folder: str) -> DataFrame:
    """Ingest the three sources, then publish the summary and the keyword
    index; five keyed tables, each sorted by its key.

    The summary and the index are built from the published flat tables, so
    reviews are deduplicated once and later stages read compact sorted
    Parquet instead of recomputing from the raw sources. Each table is a new
    committed version (readers never see a half-written table and no stale
    keys survive). Returns table_name and row_count per published table.
    """
    spark = src.spark
    paths = {name: f"{folder}/{name}" for name in
             ("business", "users", "reviews", "business_summary", "keyword_index")}
    publish_keyed(src.flat_business, paths["business"], "business_id")
    publish_keyed(src.flat_users, paths["users"], "user_id")
    publish_keyed(src.flat_reviews, paths["reviews"], "review_id")
    business = read_keyed(spark, paths["business"])
    reviews = read_keyed(spark, paths["reviews"])
    users = read_keyed(spark, paths["users"])
    publish_keyed(summary_ops.business_summary(business, reviews, users), paths["business_summary"], "business_id")
    publish_keyed(index_ops.keyword_index(index_ops.keyword_postings(business)), paths["keyword_index"], "keyword")
    counts = [read_keyed(spark, path).select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
              for name, path in paths.items()]
    result = counts[0]
    for df in counts[1:]:
        result = result.unionByName(df)
    return result


def run_nightly_batch_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch layer, published as five keyed tables."""
    return nightly_refresh(ReviewSources(spark, data_dir), run_folder(spark, "nightly"))


def summary_from_json_files(spark: SparkSession, files: str, tables: str) -> DataFrame:
    """The whole batch layer from the JSON-lines files in the folder ``files``, published as keyed tables
    under ``tables``; returns the business summary."""
    nightly_refresh(JsonFileSources(spark, files), tables)
    return read_keyed(spark, f"{tables}/business_summary")


# Expected results as DuckDB SQL over the source tables business, reviewer and review.
#: One flat review row as its U+0001-delimited line.
FLAT_REVIEW_LINE_SQL = ("concat_ws(chr(1), coalesce(review_id, ''), coalesce(business_id, ''), coalesce(user_id, ''), "
         "coalesce(CAST(review_stars AS VARCHAR), ''), coalesce(CAST(review_date AS VARCHAR), ''), "
         "coalesce(review_text, ''), coalesce(type, ''), coalesce(CAST(votes_funny AS VARCHAR), ''), "
         "coalesce(CAST(votes_useful AS VARCHAR), ''), coalesce(CAST(votes_cool AS VARCHAR), ''))")

EXPORT_DELIMITED_REVIEWS_SQL = with_ctes(summary_ops.SUMMARY_CTES, select=f"SELECT review_id, {FLAT_REVIEW_LINE_SQL} AS line FROM fr")

DELIMITED_ROUND_TRIP_SQL = with_ctes(summary_ops.SUMMARY_CTES, [
    ("lines", f"SELECT string_split({FLAT_REVIEW_LINE_SQL}, chr(1)) AS f FROM fr"),
], select="""
SELECT nullif(f[1], '') AS review_id, nullif(f[2], '') AS business_id, nullif(f[3], '') AS user_id,
       TRY_CAST(nullif(f[4], '') AS INTEGER) AS review_stars,
       CASE WHEN regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(f[5], '%Y-%m-%d') AS DATE) END AS review_date,
       nullif(f[6], '') AS review_text, nullif(f[7], '') AS type,
       TRY_CAST(nullif(f[8], '') AS INTEGER) AS votes_funny, TRY_CAST(nullif(f[9], '') AS INTEGER) AS votes_useful,
       TRY_CAST(nullif(f[10], '') AS INTEGER) AS votes_cool
FROM lines""")

COLUMNAR_REVIEW_COPY_SQL = with_ctes(summary_ops.SUMMARY_CTES, select="SELECT * FROM fr")

NIGHTLY_BATCH_REFRESH_SQL = with_ctes(summary_ops.SUMMARY_CTES, index_ops.POSTING_CTES, select="""
SELECT 'business' AS table_name, count(*) AS row_count FROM fb
UNION ALL SELECT 'users', count(DISTINCT user_id) FROM reviewer
UNION ALL SELECT 'reviews', count(*) FROM fr
UNION ALL SELECT 'business_summary', count(*) FROM bs
UNION ALL SELECT 'keyword_index', count(DISTINCT keyword) FROM p""")
