"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from reviewlake.functions.text import (
    categories_text,
    delimited_line,
    int32_field,
    is_int32_text,
    keyword_tokens,
    null_if_empty,
    scrub_escaped_line_breaks,
    scrub_line_breaks,
    search_term_array,
    strict_date,
    utc_date,
)

__all__ = [
    "categories_text",
    "delimited_line",
    "int32_field",
    "is_int32_text",
    "keyword_tokens",
    "null_if_empty",
    "scrub_escaped_line_breaks",
    "scrub_line_breaks",
    "search_term_array",
    "strict_date",
    "utc_date",
]
