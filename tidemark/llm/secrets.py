"""Finds secrets in texts with SQL functions only: fixed patterns, then high-entropy strings.

A long unbroken string is a secret when some 20-character window of it is random enough for its
class of characters. The Shannon entropy of a window follows from the counts of its characters:
``log2(20) - sum(n * log2(n)) / 20``. Moving the window by one character changes only the counts
of the character that leaves and the one that enters; counts and sum are carried along.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind -> (pattern, group whose length counts, fewest characters). The order breaks ties of position.
PATTERNS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
CANDIDATE = r"[A-Za-z0-9+/_=-]{24,}"
WINDOW = 20
#: Characters by which one piece of a long string starts after the other.
PIECE = 236
#: Class of characters -> (pattern of the whole string, least entropy in bits of a random window).
CLASSES = {
    "hex": (r"^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]+$", 3.0),
    "mixed": (r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])", 3.7),
    # Letters of one case: 20 characters without a sign between them, and digits not just before or after a word.
    "lower": (r"^(?!.*[A-Z]).*(?<![a-z0-9])(?=[a-z0-9]{20})[a-z0-9]*([a-z][0-9]+[a-z]|[0-9][a-z]+[0-9])", 3.5),
    "upper": (r"^(?!.*[a-z]).*(?<![A-Z0-9])(?=[A-Z0-9]{20})[A-Z0-9]*([A-Z][0-9]+[A-Z]|[0-9][A-Z]+[0-9])", 3.4),
}
#: Strings that look random but are public: UUIDs and placeholders.
ALLOWED = (r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$", r"(?i)example|placeholder|changeme|x{6}|0123456789")
PATH = r"(/[A-Za-z0-9_=-]*){3}"
#: What names in paths are made of: words, capitals, longer numbers, very short names, and the signs between them.
PATH_WORDS = r"[A-Z]?[a-z]{3,}|[A-Z]{3,}|[0-9]{4,}|(?<![A-Za-z0-9])[A-Za-z0-9]{1,3}(?![A-Za-z0-9])|[_=-]"

_SPANS = "array<struct<start: int, kind: int, end: int, found: string>>"


def matches(text: Column, pattern: str, group: int = 0, least: int = 0, kind: int = 0) -> Column:
    """Leftmost matches of a pattern as (start, kind, end, found), in code points, end exclusive.

    The pieces between matches and the matches alternate, so their lengths add up to positions.
    Matches whose ``group`` is shorter than ``least`` are dropped after matching.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("before"), found.alias("found"), value.alias("value"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["before"])
        end = start + F.length(part["found"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), part["found"].alias("found"))
        return F.struct(end.alias("at"), F.when(F.length(part["value"]) >= least, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
    spans = F.aggregate(parts, start, step, lambda state: state["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(_SPANS))


def peak_entropy(text: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits, of any ``window`` consecutive characters of an ASCII text; null if it has fewer.

    The text is read in short pieces that overlap by all but one character of a window, so the time
    it takes grows with its length alone.
    """
    pieces = F.regexp_extract_all(text, F.lit(rf"(?s)(?=(.{{1,{PIECE + window - 1}}})).{{1,{PIECE}}}"), F.lit(1))
    weights = F.array(*[F.lit(n * log2(n) if n else 0.0) for n in range(window + 1)])
    # How often each character occurs in the window: one letter per character, A for never.
    start = F.struct(F.lit("A" * 128).alias("counts"), F.lit(0.0).alias("sum"), F.lit(None).cast("double").alias("least"))

    def change(state: Column, event: Column) -> Column:
        place = event["code"] + 1
        count = F.ascii(F.substr(state["counts"], place, F.lit(1))) - ord("A")
        total = state["sum"] - F.get(weights, count) + F.get(weights, count + event["by"])
        counts = F.overlay(state["counts"], F.char(count + event["by"] + ord("A")), place, F.lit(1))
        return F.struct(counts.alias("counts"), total.alias("sum"),
                        F.when(event["full"], F.least(state["least"], total)).otherwise(state["least"]).alias("least"))

    def events(codes: Column) -> Column:
        leaving = F.concat(F.array_repeat(F.lit(None).cast("int"), window), codes)
        moves = F.zip_with(codes, F.slice(leaving, F.lit(1), F.size(codes)), lambda enters, leaves: F.array(
            F.struct(leaves.alias("code"), F.lit(-1).alias("by"), F.lit(False).alias("full")),
            F.struct(enters.alias("code"), F.lit(1).alias("by"), F.lit(True).alias("full"))))
        # The first window is full with its last character.
        numbered = F.transform(moves, lambda move, i: F.transform(move, lambda e: F.struct(
            e["code"].alias("code"), e["by"].alias("by"), (e["full"] & (i >= window - 1)).alias("full"))))
        return F.filter(F.flatten(numbered), lambda e: e["code"].isNotNull())

    codes = F.transform(pieces, lambda piece: F.transform(F.split(piece, ""), lambda c: F.ascii(c)))
    least = F.array_min(F.transform(codes, lambda c: F.aggregate(events(c), start, change, lambda state: state["least"])))
    return F.log2(F.lit(float(window))) - least / window


def is_path(text: Column) -> Column:
    """Whether a string with three slashes or more consists of names.

    Base64 holds slashes by chance. Of a path, at most a quarter is left without its words, and never
    eight characters of one name, as of a key within a path.
    """
    rest = F.regexp_replace(text, PATH_WORDS, "")
    return (text.rlike(PATH) & (4 * F.length(F.replace(rest, F.lit("/"), F.lit(""))) <= F.length(text))
            & ~rest.rlike("[^/]{8}"))


def looks_random(text: Column) -> Column:
    """Whether a string's entropy reaches the limit of its class and it is neither allowed nor a path."""
    allowed = is_path(text)
    for pattern in ALLOWED:
        allowed = allowed | text.rlike(pattern)
    limit = F.lit(None).cast("double")
    for pattern, least in reversed(CLASSES.values()):
        limit = F.when(text.rlike(pattern), F.lit(least)).otherwise(limit)
    return F.coalesce(~allowed & limit.isNotNull() & (peak_entropy(text) >= limit), F.lit(False))


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``pattern_spans`` and ``entropy_spans``: (start, kind, end, found) in order of position.

    ``kind`` is the pattern's place in ``PATTERNS``; entropy spans have the next number and never
    overlap a pattern's. Null and empty texts have none. Columns of these names are replaced.
    """
    names = [c for c in docs.columns if c not in ("pattern_spans", "entropy_spans")]
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    fixed = [matches(whole, pattern, group, least, kind) for kind, (pattern, group, least) in enumerate(PATTERNS.values())]
    found = docs.select(*names, F.array_sort(F.concat(*fixed)).alias("pattern_spans"),
                        matches(whole, CANDIDATE, kind=len(PATTERNS)).alias("_candidates"))
    new = F.filter("_candidates", lambda c: ~F.exists("pattern_spans", lambda p: (p["start"] < c["end"])
                                                      & (c["start"] < p["end"])) & looks_random(c["found"]))
    return found.select(*names, "pattern_spans", new.alias("entropy_spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined in order of start, then kind."""
    kinds = F.array(*[F.lit(kind) for kind in (*PATTERNS, "entropy")])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
