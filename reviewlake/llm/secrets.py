"""Finding secrets in documents.

Three patterns find what is written like a secret: assignments to a telling
name, cloud access keys and long hexadecimal strings. Beside them, the Shannon
entropy of a window that slides over other long strings finds random ones
without a telling context. Everything is a column expression.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm.text import read_documents


@dataclass(frozen=True)
class Pattern:
    """A match counts if its ``group`` (0: all of it) has ``least`` characters.
    ``hint`` is a plainer pattern that every text with a match contains."""

    kind: str
    regex: str
    group: int = 0
    least: int = 0
    hint: str | None = None


#: In the order in which spans with the same start are listed. The minimum
#: lengths of access and hex are in the patterns: a run is as long as it can be
#: either way. An assignment that is too short still uses up its text.
PATTERNS = (
    Pattern("assign", r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            group=2, least=6, hint=r"(?i)passw|secret|token|api_?key"),
    Pattern("access", r"AKIA[A-Z0-9]{16,}"),
    Pattern("hex", r"[0-9a-f]{24,}"),
)
#: Strings whose entropy is measured: long ones that hold a digit or letters of both cases.
CANDIDATE = (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9]|[a-z+/_=-]*[A-Z][A-Z+/_=-]*[a-z]|[A-Z+/_=-]*[a-z][a-z+/_=-]*[A-Z])"
             r"[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20
#: Bits a character from which a window looks random, by the characters of the string.
#: Of random strings of one case with digits, or of letters, 1 in 100 at most stays below.
ENTROPY_LIMITS = ((r"\A[0-9A-Fa-f]+\z", 3.0), (r"\A[0-9a-z]+\z", 3.35), (r"\A[0-9A-Z]+\z", 3.3), (r"\A[A-Za-z]+\z", 3.5),
                  (r"\A[0-9A-Za-z]+\z", 3.8), (r"", 3.9))
#: A part between slashes that is shorter than a window looks random if it mixes
#: digits and both cases and is not made of words and numbers.
SHORT_RANDOM = (r"\A(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])(?!(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+|[0-9]++|[_=+-])*+\z).{8,}\z")
#: Strings with two slashes or one in front may be paths; only their parts are measured.
PATH = r"/.*/|\A/"
#: Strings that are no secrets though they may look random.
ALLOWED = (
    r"\A[0-9_=/+-]+\z",  # numbers, dates, rulers
    r"(?i)\A[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z",  # UUIDs
    r"(?i)example|sample|placeholder|xxxx|0123456789|abcdefgh",
    r"\A(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+|[/_=+-])*+\z",  # words and names
)

_SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"
#: Rank of strings that look random.
RANDOM = len(PATTERNS)


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed only once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """What ``combine`` makes of each value and all before it. Every pass doubles
    how far back a value reaches, so an array of n takes about log n passes."""
    def reach(state: Column, power: Column) -> Column:
        back = F.pow(F.lit(2), power).cast("int")
        return F.transform(state, lambda v, i: F.coalesce(combine(v, F.get(state, i - back)), v))

    return F.aggregate(F.sequence(F.lit(0), F.length(F.bin(F.size(values))) - 1), values, reach)


def _locate(text: Column, pattern: Pattern, rank: int, counts: Callable[[Column], Column]) -> Column:
    """The spans of a pattern's matches whose value ``counts``. The lengths of the
    matches and of the text between them add up to the positions."""
    matches = F.arrays_zip(
        F.split(text, pattern.regex, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern.regex), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern.regex), F.lit(pattern.group)).alias("value"))
    # The text after the last match has no match behind it.
    items = F.transform(F.filter(matches, lambda m: m["match"].isNotNull()), lambda m: F.struct(
        F.char_length(m["gap"]).alias("gap"), F.char_length(m["match"]).alias("length"), counts(m["value"]).alias("counts")))

    def place(found: Column) -> Column:
        ends = running(F.transform(found, lambda m: m["gap"] + m["length"]), lambda a, b: a + b)
        placed = F.zip_with(found, ends, lambda m, end: F.struct(
            m["counts"].alias("counts"), F.struct((end - m["length"]).alias("start"), F.lit(rank).alias("rank"),
                                                  end.alias("end"), F.lit(pattern.kind).alias("kind")).alias("span")))
        return F.transform(F.filter(placed, lambda p: p["counts"]), lambda p: p["span"]).cast(_SPANS)

    return F.when(text.rlike(pattern.hint or pattern.regex), _bind(items, place)).otherwise(F.array().cast(_SPANS))


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits a character, of any ``window``
    neighbouring characters of ``value``; of all of it if it is shorter.

    The window's sum of n log n over its characters' counts n is carried along:
    a character that enters or leaves changes only its own term.
    """
    def term(n: Column) -> Column:
        return n * F.log2(F.greatest(n, F.lit(1)))

    def slide(chars: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            count = lambda char, first: F.size(F.filter(
                F.slice(chars, first, i - first), lambda c: c == F.element_at(chars, char)))
            gone = F.greatest(i - window, F.lit(1))
            left = F.when(i > window, count(gone, gone)).otherwise(F.lit(0))
            rest = F.greatest(i - window + 1, F.lit(1))
            came = count(i, rest)
            total = (state["total"] - term(left) + term(F.greatest(left - 1, F.lit(0))) + term(came + 1) - term(came))
            length = F.least(i, F.lit(window))
            bits = F.log2(length) - total / length
            full = i >= F.least(F.size(chars), F.lit(window))
            return F.struct(total.alias("total"), F.when(full, F.greatest(state["best"], bits)).otherwise(state["best"]).alias("best"))

        start = F.struct(F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))
        return F.aggregate(F.sequence(F.lit(1), F.size(chars)), start, step, lambda state: state["best"])

    return F.when(F.char_length(value) > 0, _bind(F.split(value, ""), slide)).otherwise(0.0)


def _random_strings(text: Column) -> Column:
    """Spans of strings that look random, or have a part between slashes that does, and are not allowed."""
    def part_looks_random(value: Column) -> Column:
        limit = F.coalesce(*[F.when(value.rlike(chars), F.lit(bits)) for chars, bits in ENTROPY_LIMITS])
        allowed = F.lit(False)
        for regex in ALLOWED:
            allowed = allowed | value.rlike(regex)
        return ~allowed & F.when(F.char_length(value) < WINDOW, value.rlike(SHORT_RANDOM)).otherwise(window_entropy(value) >= limit)

    def looks_random(value: Column) -> Column:
        parts = F.split(value, "/")
        return F.exists(F.when(value.rlike(PATH), parts).when(value.contains("/"), F.concat(F.array(value), parts))
                        .otherwise(F.array(value)), part_looks_random)

    return _locate(text, Pattern("random", CANDIDATE), RANDOM, looks_random)


def _apart(spans: Column) -> Column:
    """Of spans sorted by start and rank, the random strings that touch no span of a pattern."""
    known = lambda s: s["rank"] < RANDOM
    ends = running(F.transform(spans, lambda s: F.when(known(s), s["end"]).otherwise(0)), F.greatest)
    starts = F.transform(F.reverse(spans), lambda s: F.when(known(s), s["start"]).otherwise(2**31 - 1))
    sides = F.arrays_zip(spans.alias("span"), ends.alias("before"), F.reverse(running(starts, F.least)).alias("after"))
    free = lambda s: ~known(s["span"]) & (s["before"] <= s["span"]["start"]) & (s["after"] >= s["span"]["end"])
    return F.transform(F.filter(sides, free), lambda s: s["span"])


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id and the spans ``base`` (of the patterns) and
    ``added`` (random strings that touch no other span), each with start, end
    (code points, end exclusive) and kind. Null texts are empty and have none.
    The time a text takes grows with its length and, by a logarithm more, with
    its matches; other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    slim = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    long_enough = lambda p: lambda value: F.char_length(value) >= p.least
    base = F.array_sort(F.concat(*[_locate(text, p, rank, long_enough(p)) for rank, p in enumerate(PATTERNS)]))
    found = slim.select("doc_id", base.alias("base"), _random_strings(text).alias("added"))
    apart = F.when(F.size("base") * F.size("added") == 0, F.col("added")).otherwise(
        _bind(F.array_sort(F.concat("base", "added")), _apart))
    return found.select("doc_id", "base", apart.alias("added"))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets: how many of each kind and where."""
    found = find_secrets(read_documents(spark, data_dir))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(p.kind).alias(f"n_{p.kind}") for p in PATTERNS],
                        F.sha2(_written(F.col("base")), 256).alias("base_sha256"),
                        _written(F.array_sort(F.concat("base", "added"))).alias("spans"))
