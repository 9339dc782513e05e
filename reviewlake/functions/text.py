"""Text, date and token expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field separator of the flat text interchange format and of feed messages (Ctrl-A).
CTRL_A = "\u0001"

# Characters that separate category tokens: space, '#', '&', '(' and ')'.
CATEGORY_SEPARATORS = "[ #&()]"

# Keywords shorter than this many characters are not indexed.
MIN_KEYWORD_LENGTH = 4


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def categories_text(categories: Column | str) -> Column:
    """Category list as one text: elements joined by ', ', then every double
    quote removed and every comma turned into '#'.

    ``['Beer, Wine & Spirits', 'Bars']`` gives ``'Beer# Wine & Spirits# Bars'``;
    an empty list gives '' and a null list null.
    """
    return F.translate(F.array_join(_col(categories), ", "), ',"', "#")


def scrub_line_breaks(text: Column | str) -> Column:
    """Each LF and each CR becomes '*', so CRLF gives '**'."""
    return F.translate(_col(text), "\n\r", "**")


def scrub_escaped_line_breaks(text: Column | str) -> Column:
    """Each two-character escape backslash-n or backslash-r becomes '*' (for
    undecoded JSON text)."""
    return F.regexp_replace(_col(text), r"\\[nr]", "*")


def strict_date(text: Column | str) -> Column:
    """Date text read strictly as yyyy-MM-dd: a real calendar date with nothing
    before or after; anything else, such as a signed or five-digit year, is null."""
    c = _col(text)
    return F.when(c.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(c, "yyyy-MM-dd"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def null_if_empty(text: Column | str) -> Column:
    c = _col(text)
    return F.when(c != "", c)


def is_int32_text(text: Column | str) -> Column:
    """True when the text is an optional sign and ASCII digits whose value fits
    a signed 32-bit integer."""
    c = _col(text)
    return F.coalesce(c.rlike(r"\A[+-]?[0-9]+\z") & c.try_cast("int").isNotNull(), F.lit(False))


def int32_field(text: Column | str) -> Column:
    """The integer value of a text accepted by :func:`is_int32_text`, else null."""
    c = _col(text)
    return F.when(is_int32_text(c), c.try_cast("int"))


def delimited_line(columns: list[Column | str], sep: str = CTRL_A) -> Column:
    """Join columns with ``sep``: null is an empty field, integers in plain
    decimal, dates as yyyy-MM-dd, strings exactly as stored (no quoting,
    escaping or trimming)."""
    return F.concat_ws(sep, *[F.coalesce(_col(c).cast("string"), F.lit("")) for c in columns])


def _long_enough(pieces: Column, min_len: int) -> Column:
    return F.filter(pieces, lambda t: F.length(t) >= min_len)


def keyword_tokens(categories: Column | str, name: Column | str,
                   min_len: int = MIN_KEYWORD_LENGTH) -> Column:
    """Index keywords of one business, one array entry per occurrence.

    Categories text is split at space, '#', '&', '(' and ')'; the name at
    spaces only, so punctuation inside a piece stays. Pieces shorter than
    ``min_len`` characters are dropped before lower-casing. A null field gives
    no tokens.
    """
    cat_pieces = F.split(_col(categories), CATEGORY_SEPARATORS, -1)
    name_pieces = F.split(_col(name), " ", -1)
    empty = F.array().cast("array<string>")
    kept = F.concat(F.coalesce(_long_enough(cat_pieces, min_len), empty),
                    F.coalesce(_long_enough(name_pieces, min_len), empty))
    return F.transform(kept, lambda t: F.lower(t))


def search_term_array(text: Column | str) -> Column:
    """Terms of a search text: lower-cased, split at every single space (tabs
    stay inside a term), empty pieces dropped. Null text gives null."""
    return F.filter(F.split(F.lower(_col(text)), " ", -1), lambda t: t != "")
