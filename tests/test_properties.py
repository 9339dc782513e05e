"""Column expressions against plain-Python statements of the same rules, on
generated inputs (hypothesis), including odd ones."""

import re
import string
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st
from reviewlake.functions import categories_text, is_int32_text, keyword_tokens, search_term_array, strict_date
from reviewlake.operators import periods

TEXT = st.text(alphabet=string.ascii_letters + " #&()'.,-\t\"éÀ", max_size=30)


def _collect(spark, rows, schema, *exprs):
    df = spark.createDataFrame(rows, schema)
    return [tuple(r) for r in df.select(*exprs).collect()]


def py_tokens(categories, name):
    out = []
    for text, seps in ((categories, r"[ #&()]"), (name, r" ")):
        if text is None:
            continue
        out += [p.lower() for p in re.split(seps, text) if len(p) >= 4]
    return out


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), TEXT), st.one_of(st.none(), TEXT)), min_size=1, max_size=20))
def test_keyword_tokens(spark, rows):
    got = _collect(spark, rows, "c string, n string", keyword_tokens("c", "n"))
    assert [g[0] for g in got] == [py_tokens(c, n) for c, n in rows]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=20))
def test_search_terms(spark, texts):
    got = _collect(spark, [(t,) for t in texts], "t string", search_term_array("t"))
    assert [g[0] for g in got] == [None if t is None else [p for p in t.lower().split(" ") if p] for t in texts]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.lists(st.one_of(TEXT), max_size=4)), min_size=1, max_size=10))
def test_categories_text(spark, lists):
    got = _collect(spark, [(c,) for c in lists], "c array<string>", categories_text("c"))
    want = [None if c is None else ", ".join(c).replace('"', "").replace(",", "#") for c in lists]
    assert [g[0] for g in got] == want


INT_TEXT = st.one_of(st.integers(-2**33, 2**33).map(str), st.sampled_from(
    ["", " 4", "4.5", "NaN", "+7", "-0", "x", "2147483647", "2147483648", "-2147483648", "-2147483649", "0007"]))


@settings(max_examples=25, deadline=None)
@given(st.lists(INT_TEXT, min_size=1, max_size=20))
def test_int32_text(spark, values):
    got = _collect(spark, [(v,) for v in values], "v string", is_int32_text("v"))
    want = [bool(re.fullmatch(r"[+-]?[0-9]+", v)) and -2**31 <= int(v) < 2**31 for v in values]
    assert [g[0] for g in got] == want


DATE_TEXT = st.one_of(
    st.dates(date(1990, 1, 1), date(2016, 12, 31)).map(lambda d: d.isoformat()),
    st.sampled_from(["2011-02-30", "2012/03/04", "03/04/2012", "", "2012-03-04 10:00", "2012-3-4", " 2012-03-04"]))


@settings(max_examples=25, deadline=None)
@given(st.lists(DATE_TEXT, min_size=1, max_size=20))
def test_strict_date(spark, values):
    got = _collect(spark, [(v,) for v in values], "v string", strict_date("v"))

    def parse(v):
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
            return None
        try:
            return date.fromisoformat(v)
        except ValueError:
            return None
    assert [g[0] for g in got] == [parse(v) for v in values]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.dates(date(2009, 12, 25), date(2010, 1, 10)),
                          st.text(alphabet="ab-_", min_size=1, max_size=4)), min_size=1, max_size=60, unique_by=lambda r: r[1]))
def test_date_order_numbering(spark, rows):
    # Few days and short ids force many reviews into one day and one cell.
    df = spark.createDataFrame([(d, rid) for d, rid in rows], "review_date date, review_id string")
    got = {r["review_id"]: (r["period"], r["seq"])
           for r in periods.number_in_date_order(periods.with_period(df)).collect()}
    want = {}
    by_period = {}
    for d, rid in rows:
        label = "before_2010" if 2000 <= d.year <= 2009 else str(d.year)
        by_period.setdefault(label, []).append((d, rid))
    for label, items in by_period.items():
        for seq, (_, rid) in enumerate(sorted(items), start=1):
            want[rid] = (label, seq)
    assert got == want
