"""Secrets in texts: known patterns, and strings too random to be words.

All of it is built-in column functions.  A pattern's matches and the text
between them give every match's place, so no position has to be searched for.
Candidate strings are then judged by the Shannon entropy of a window that
slides over them one character at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Assignments of a value to a name that suggests a secret; group 2 is the value.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_LENGTH = 12
#: Access key ids of at least 18 characters, and runs of at least 16 hexadecimal digits.
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
#: Strings worth measuring: long enough, with a digit and a letter.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20

#: Least bits per character over a full window for each class of characters.
ENTROPY_LEVELS = [(r"^[0-9a-fA-F-]+$", 3.0), (r"^[A-Z0-9_=-]+$|^[a-z0-9_=-]+$", 3.4), (r"", 3.7)]

#: Strings that look random but are not secret: UUIDs, dates and times, sample and filler values.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$|^\d{4}-\d\d-\d\d"
    r"|(?i:example|sample|placeholder|changeme|dummy|0123456789|abcdefghij)|(.)\1{5}"
)
#: A part of a path: a word in one case or in camel case, digits only at its end, or a short number.
PATH_WORD = r"(?:(?:[a-z]++|[A-Z]++|(?:[A-Z]?+[a-z]{2,}+|[A-Z][a-z](?=[A-Z][a-z]{2}))++)[0-9]{0,8}+|[0-9]{1,4}+)"
#: Paths are not secret.  Possessive repeats keep the time in proportion to the length of a string that is none.
PATH = rf"^(?=/?[^/]++/[^/])[/_-]*+(?:{PATH_WORD}(?:[/_-]++|$))++$"

KINDS = ["assign", "access", "hex", "entropy"]


def _matches(text: Column, pattern: str, kind: str) -> Column:
    """Every match of ``pattern``: its kind, text, and start and end in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    lengths = F.zip_with(gaps, found, lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")))
    empty = F.array().cast("array<struct<rank:int,start:int,end:int,match:string>>")

    def place(done: Column, next_: Column) -> Column:
        start = done["at"] + next_["gap"]
        end = start + F.length(next_["match"])
        span = F.struct(
            F.lit(KINDS.index(kind)).alias("rank"), start.alias("start"), end.alias("end"), next_["match"].alias("match")
        )
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
    placed = F.aggregate(F.slice(lengths, 1, F.size(found)), start, place, lambda done: done["spans"])
    return F.when(text.rlike(pattern), placed).otherwise(empty)


def _times_log(n: Column) -> Column:
    return F.when(n > 1, n * F.log2(n)).otherwise(F.lit(0.0))


def highest_entropy(string: Column, window: int = WINDOW) -> Column:
    """The largest Shannon entropy, in bits per character, of any ``window`` characters of ``string``.

    The window's sum of ``c * log2(c)`` over its character counts is kept
    up to date: moving on by one character changes two counts, that of the
    character that leaves and that of the one that enters.
    """

    def count(part: Column, char: Column) -> Column:
        return F.length(part) - F.length(F.replace(part, char, F.lit("")))

    first = F.substring(string, 1, window)
    letters = F.array_distinct(F.split(first, ""))
    total = F.aggregate(letters, F.lit(0.0), lambda done, char: done + _times_log(count(first, char).cast("double")))

    def slide(done: Column, enters: Column) -> Column:
        leaves, kept = F.substring(done["window"], 1, 1), F.substring(done["window"], 2, window)
        less, more = count(kept, leaves).cast("double"), count(kept, enters).cast("double")
        moved = done["total"] - _times_log(less + 1) + _times_log(less) + _times_log(more + 1) - _times_log(more)
        return F.struct(F.concat(kept, enters).alias("window"), moved.alias("total"), F.least(done["least"], moved).alias("least"))

    # The window travels with the sums, so each step costs the same wherever it stands in the string.
    entering = F.slice(F.split(string, ""), window + 1, F.greatest(F.length(string) - window, F.lit(0)))
    state = F.struct(first.alias("window"), total.alias("total"), total.alias("least"))
    least = F.aggregate(entering, state, slide, lambda done: done["least"])
    return F.log2(F.lit(float(window))) - least / window


def _too_random(span: Column) -> Column:
    limit = F.lit(ENTROPY_LEVELS[-1][1])
    for pattern, bits in reversed(ENTROPY_LEVELS[:-1]):
        limit = F.when(span["match"].rlike(pattern), F.lit(bits)).otherwise(limit)
    return ~span["match"].rlike(ALLOWED) & ~span["match"].rlike(PATH) & (highest_entropy(span["match"]) >= limit)


def scan(documents: DataFrame) -> DataFrame:
    """``documents`` with ``base`` and ``added``: spans found by pattern and spans added for their entropy.

    A span is a struct of ``rank`` (place of its kind in ``KINDS``),
    ``start``, ``end`` (code points, end exclusive) and ``match``; each list
    is in text order.  Spans of one kind do not overlap.  An added span
    overlaps no base span.  A null text has none.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    value = lambda span: F.length(F.regexp_extract(span["match"], f"^(?:{ASSIGN})", 2)) >= ASSIGNED_LENGTH
    base = F.concat(F.filter(_matches(text, ASSIGN, "assign"), value), _matches(text, ACCESS, "access"), _matches(text, HEX, "hex"))
    in_order = lambda spans: F.array_sort(spans, by_start)
    found = documents.withColumn("base", in_order(base)).withColumn("added", _matches(text, CANDIDATE, "entropy"))
    apart = lambda span: ~F.exists("base", lambda known: (known["start"] < span["end"]) & (span["start"] < known["end"]))
    return found.withColumn("added", F.filter("added", lambda span: apart(span) & _too_random(span)))


def by_start(a: Column, b: Column) -> Column:
    return F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["rank"] - b["rank"])


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")


def redact(documents: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``documents`` with every span that ``scan`` finds replaced by ``mask`` in ``text``; other columns stay.

    Overlapping spans are replaced together.  A null text stays null.
    """
    found = documents.select(F.struct("*").alias("row"), "text").transform(scan)
    spans = F.array_sort(F.concat("base", "added"), by_start)
    text = F.col("text")

    def cut(done: Column, span: Column) -> Column:
        between = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        parts = F.when(span["start"] >= done["at"], F.concat(done["out"], F.array(between, F.lit(mask)))).otherwise(done["out"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), parts.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    rest = lambda done: F.concat(F.array_join(done["out"], ""), F.substring(text, done["at"] + 1, F.length(text)))
    clean = F.when(F.size(spans) > 0, F.aggregate(spans, start, cut, rest)).otherwise(text)
    return found.select([clean.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in documents.columns])
