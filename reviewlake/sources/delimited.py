"""Delimited text interchange (U+0001 by default) and catalog tables over it.

Lines are written exactly: fields joined by the separator, null as an empty
field, no header, quoting, escaping or trimming. They are read back by
position with a declared schema: a field that is empty or does not convert is
null. Reading splits the text line in the JVM (``split`` plus typed
conversions), so there is no quoting logic to second-guess the data, and a
separator inside a text field shifts only that line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructType

from reviewlake.functions.text import CTRL_A, delimited_line, strict_date


def to_lines(df: DataFrame, sep: str = CTRL_A) -> DataFrame:
    """One text column ``value`` per row, fields joined by ``sep``."""
    return df.select(delimited_line(df.columns, sep).alias("value"))


def write_delimited(df: DataFrame, path: str, sep: str = CTRL_A, mode: str = "errorifexists") -> None:
    """Write ``df`` as delimited text files under the folder ``path``."""
    to_lines(df, sep).write.mode(mode).text(path)


def scrub_delimiters(df: DataFrame) -> DataFrame:
    """``df`` with each line break and U+0001 inside a text as '*', so that every
    row is one line of delimited text with all its fields in place."""
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({name: F.regexp_replace(name, r"[\r\n\x01]", "*") for name in texts})


def _typed(field: Column, dtype) -> Column:
    if isinstance(dtype, StringType):
        return F.when(field != "", field)
    if isinstance(dtype, DateType):
        return strict_date(field)
    return F.when(field != "", field.try_cast(dtype))


def parse_lines(lines: DataFrame, schema: StructType, sep: str = CTRL_A, column: str = "value") -> DataFrame:
    """Typed columns from delimited text lines, by position."""
    parts = F.split(F.col(column), sep, -1)
    return lines.select(*[
        _typed(F.get(parts, i), f.dataType).alias(f.name) for i, f in enumerate(schema.fields)
    ])


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = CTRL_A) -> DataFrame:
    """Read delimited text files with a declared schema."""
    return parse_lines(spark.read.text(path), schema, sep)


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_external_table(spark: SparkSession, name: str, path: str, schema: StructType,
                            sep: str = CTRL_A) -> None:
    """Expose delimited files as a catalog table SQL can query.

    The table is a CSV table with quoting and escaping switched off and the
    separator given, so SQL sees each line's fields by position; empty fields
    read as null.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({_ddl(schema)}) USING csv "
        f"OPTIONS (path '{path}', sep '{sep}', quote '\\u0000', escape '\\u0000', header 'false', "
        f"mode 'PERMISSIVE', dateFormat 'yyyy-MM-dd', ignoreLeadingWhiteSpace 'false', "
        f"ignoreTrailingWhiteSpace 'false', multiLine 'false')")
