"""JSON-lines source files: typed records and raw lines.

Records bind fields by name with a declared schema (nothing is inferred); a
line that does not parse keeps its text in ``_corrupt_record`` instead of
failing the job. Raw lines are read one string per record for decoders that
work on the text itself (see ``reviewlake.operators.listings``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

CORRUPT = "_corrupt_record"


def read_json_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Typed records of JSON-lines files, plus ``_corrupt_record`` for lines
    that do not parse."""
    with_corrupt = StructType(schema.fields + [StructField(CORRUPT, StringType(), True)])
    return (spark.read.schema(with_corrupt)
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT)
            .json(path))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of text files, column ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")
