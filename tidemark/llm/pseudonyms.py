"""Replaces personal numbers, dates and addresses by keyed pseudonyms of the same format.

Values are validated first (card check digits, calendar dates, address ranges). A valid value is
a number within its format's range, and a Feistel network keyed with a secret permutes that range:
equal values get equal pseudonyms in every document, different values different ones, and the
result is again a valid value of the format. Blanks, dots and dashes stay where they were.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import date, timedelta
from hashlib import blake2b
from ipaddress import IPv4Address

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import bounded_batches

ROUNDS = 8
_FIRST_DAY, _LAST_DAY = date(1900, 1, 1), date(2099, 12, 31)

_NUMBERS = re.compile(
    r"(?<![\w.])(?:"
    r"(?P<date>\d{4}-\d\d-\d\d|\d\d[./]\d\d[./]\d{4})(?!\d)"
    r"|(?P<ip>\d{1,3}(?:\.\d{1,3}){3})(?![\w]|\.\d)"
    r"|(?P<ssn>\d{3}-\d\d-\d{4})(?![\w-])"
    r"|(?P<card>\d(?:[ -]?\d){12,18})(?![\w-])"
    r"|(?P<phone>(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d{1,3}(?:[ .-]?\d{2,4}){2,5})(?![\w-])"
    r")", re.ASCII)
#: What else a number can be when its first reading isn't valid: cards from 19 to 13 digits, then a phone number.
#: These cards are only split after four digits or more, or most lists of small numbers would hold one by chance.
_SHORTER = [("card", re.compile(rf"\d(?:(?:(?<=\d{{4}})[ -])?\d){{{more}}}(?![\w-])", re.ASCII)) for more in range(18, 11, -1)]
_SHORTER.append(("phone", re.compile(r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-])", re.ASCII)))
_EMAILS = re.compile(r"(?<![\w.+-])([\w.+-]{1,64})(@[\w-]+(?:\.[\w-]+)+)")


def permute(value: int, size: int, key: bytes, tweak: bytes) -> int:
    """A keyed one-to-one map of 0..size-1 onto itself.

    The Feistel network works on an even number of bits; results outside the range go through it again.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask, length = (1 << half) - 1, (half + 7) // 8
    while True:
        left, right = value >> half, value & mask
        for number in range(ROUNDS):
            text = bytes([number]) + right.to_bytes(length, "big")
            pad = b"".join(blake2b(text + bytes([part]), key=key, person=tweak).digest() for part in range(length // 64 + 1))
            left, right = right, left ^ (int.from_bytes(pad[:length], "big") & mask)
        value = (left << half) | right
        if value < size:
            return value


def luhn_digit(digits: str) -> str:
    """The check digit that follows these digits of a card number."""
    doubled = sum(sum(divmod(int(d) * 2, 10)) for d in digits[::-2])
    return str(-(doubled + sum(map(int, digits[-2::-2]))) % 10)


def permute_characters(text: str, key: bytes, tweak: bytes) -> str:
    """Permute ASCII letters and digits within their kind and place; other characters stay."""
    kinds = [("0", 10) if "0" <= c <= "9" else ("a", 26) if "a" <= c <= "z" else ("A", 26) if "A" <= c <= "Z" else None
             for c in text]
    value, size = 0, 1
    for c, kind in zip(text, kinds):
        if kind:
            value, size = value * kind[1] + ord(c) - ord(kind[0]), size * kind[1]
    value = permute(value, size, key, tweak) if size > 1 else value
    out = list(text)
    for at in range(len(text) - 1, -1, -1):
        if kinds[at]:
            value, rest = divmod(value, kinds[at][1])
            out[at] = chr(ord(kinds[at][0]) + rest)
    return "".join(out)


def _refill(shape: str, digits: str) -> str:
    left = iter(digits)
    return "".join(next(left) if c.isdigit() else c for c in shape)


def _new_date(text: str, key: bytes) -> str | None:
    parts = [int(part) for part in re.split(r"[-./]", text)]
    year, month, day = parts if text[4] == "-" else parts[::-1]
    american = text[4] != "-" and month > 12 >= day
    if american:
        month, day = day, month
    try:
        number = (date(year, month, day) - _FIRST_DAY).days
    except ValueError:
        return None
    size = (_LAST_DAY - _FIRST_DAY).days + 1
    if not 0 <= number < size:
        return None
    new = _FIRST_DAY + timedelta(permute(number, size, key, b"date"))
    if text[4] == "-":
        return new.isoformat()
    first, second = (new.month, new.day) if american else (new.day, new.month)
    return f"{first:02}{text[2]}{second:02}{text[5]}{new.year:04}"


def valid_ssn(text: str) -> bool:
    """Whether a social security number of the form 123-45-6789 can have been issued."""
    area, group, serial = text.split("-")
    return area not in ("000", "666") and area[0] != "9" and group != "00" and serial != "0000"


def pseudonym(kind: str, text: str, key: bytes) -> str | None:
    """The replacement of a value, or null when the value is not valid for its kind."""
    digits = "".join(c for c in text if c.isdigit())
    if kind == "date":
        return _new_date(text, key)
    if kind == "ip":
        parts = text.split(".")
        if any(int(part) > 255 or part != str(int(part)) for part in parts):
            return None
        return str(IPv4Address(permute(int(IPv4Address(text)), 1 << 32, key, b"ip")))
    if kind == "card":
        if luhn_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
            return None
        size = 10 ** (len(digits) - 1)
        new = str(permute(int(digits[:-1]), size, key, b"card")).zfill(len(digits) - 1)
        return _refill(text, new + luhn_digit(new))
    if kind != "ssn":
        return permute_characters(text, key, kind.encode())
    if not valid_ssn(text):
        return None
    # Permuting on until the number is valid again keeps different numbers different.
    new = permute_characters(text, key, b"ssn")
    while not valid_ssn(new):
        new = permute_characters(new, key, b"ssn")
    return new


def private_numbers(text: str, key: bytes) -> Iterator[tuple[int, int, str, str]]:
    """(start, end, kind, replacement) of the valid numbers, from left to right.

    Other digits may stand beside a number, as an expiry date follows a card. So where the first reading
    isn't valid, shorter ones and other kinds are tried from the same start, then from later ones within it.
    """
    at = judged = 0
    while match := _NUMBERS.search(text, at):
        start, readings = match.start(), [(kind, pattern.match(text, match.start())) for kind, pattern in _SHORTER]
        if match.lastgroup != "card" or start >= judged:
            readings.insert(0, (match.lastgroup, match))
            judged = max(judged, match.end())
        at = start + 1
        for kind, value in readings:
            new = pseudonym(kind, value.group(), key) if value else None
            if new is not None:
                at = value.end()
                yield start, at, kind, new
                break


def replace_private(text: str | None, key: bytes) -> tuple[str | None, list[tuple[int, int, str]]]:
    """The text with pseudonyms, and (start, end, kind) of every replaced value in the original."""
    if not text:
        return text, []
    found = list(private_numbers(text, key))
    if "@" in text:
        found += [(m.start(1), m.end(1), "email", pseudonym("email", m.group(1), key)) for m in _EMAILS.finditer(text)]
    out, spans, past = [], [], 0
    for start, end, kind, new in sorted(found):
        if start >= past:
            out += [text[past:start], new]
            spans.append((start, end, kind))
            past = end
    return "".join(out) + text[past:], spans


def pseudonymise(docs: DataFrame, key: bytes, text: str = "text") -> DataFrame:
    """Replace private values in a text column and add ``private``: (start, end, kind) in the original text.

    Kinds: card, date, email (its part before the @), ip, phone, ssn. ``key`` is the secret that links
    runs: the same key gives the same pseudonyms. Null and empty texts stay as they are.
    """
    bounded_batches(docs.sparkSession)

    @F.pandas_udf("struct<text: string, private: array<struct<start: int, end: int, kind: string>>>")
    def replace(texts: pd.Series) -> pd.DataFrame:
        rows = [replace_private(value, key) for value in texts]
        return pd.DataFrame({"text": [new for new, _ in rows],
                             "private": [[{"start": a, "end": b, "kind": k} for a, b, k in spans] for _, spans in rows]})

    names = [c for c in docs.columns if c != "private"]
    done = docs.select(*names, replace(F.col(text).cast("string")).alias("_done"))
    return done.select(*[F.col("_done.text").alias(text) if c == text else F.col(c) for c in names], "_done.private")
