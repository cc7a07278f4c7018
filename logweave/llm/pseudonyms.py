"""Replaces personal data by pseudonyms of the same format.

A value is read as a number below the count of values of its format, and a
keyed Feistel network permutes that range. So a card number becomes another
valid card number, a date another date, and equal values get equal pseudonyms
in every document, without a table of values and without a shuffle.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Callable, Iterator
from datetime import date
from functools import lru_cache
from hashlib import blake2b
from math import isqrt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
# Characters permuted together; a number of that length fits the digests that mix it.
PIECE = 64
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()

# Personal values by kind; the kinds' names are the group names. The first that fits a place wins.
VALUES = re.compile(
    r"(?P<email>[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9](?:[A-Za-z0-9-]*[A-Za-z0-9])?(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})"
    r"|(?<![\w.-])(?:"
    r"(?P<date>\d{4}-\d\d-\d\d|\d\d[/.]\d\d[/.]\d{4})"
    r"|(?P<ip>\d{1,3}(?:\.\d{1,3}){3})"
    r"|(?P<card>\d{13,19}|(?:\d{4} ){3}\d{1,7}|(?:\d{4}-){3}\d{1,7}|\d{4}[ -]\d{6}[ -]\d{5})"
    r"|(?P<ssn>\d{3}-\d\d-\d{4})"
    r"|(?P<phone>(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4})"
    r")(?![\w-]|\.\d)",
    re.ASCII,
)

# The same values, but what can't be part of one is passed over word by word. In
# very long words, the other pattern would look for a mail address from each letter on.
VALUES_IN_LONG_WORDS = re.compile(VALUES.pattern + r"|[A-Za-z0-9][\w.-]*", re.ASCII)
LONG_WORD = 1000


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """Where a keyed permutation of the numbers below ``size`` takes ``value``.

    The network works on pairs of numbers below the root of ``size``, rounded
    up; results outside the range are permuted again until one falls inside.
    """
    if size < 2:
        return value
    root = isqrt(size - 1) + 1
    salt = kind.encode()[:16]
    while True:
        left, right = divmod(value, root)
        for i in range(ROUNDS):
            mixed = blake2b(b"%d:%d:%d" % (i, size, right), key=key, person=salt, digest_size=16 + size.bit_length() // 8)
            left, right = right, (left + int.from_bytes(mixed.digest(), "big")) % root
        value = left * root + right
        if value < size:
            return value


def permute_long(text: str, key: bytes, kind: str) -> str:
    """``permute_characters`` piece by piece; what stands before a piece is part of its key."""
    pieces = []
    for start in range(0, len(text), PIECE):
        piece = text[start : start + PIECE]
        pieces.append(permute_characters(piece, key, kind))
        key = blake2b(piece.encode(), key=key).digest()
    return "".join(pieces)


def permute_characters(text: str, key: bytes, kind: str, lowest: int = 0) -> str:
    """``text`` with its ASCII letters and digits permuted together.

    Digits stay digits and letters keep their case; all else stays where it is.
    With ``lowest`` 2, digits from 2 to 9 stay in that range (telephone rules).
    """
    spans = []
    for c in text:
        first, last = next(((a, b) for a, b in ("09", "az", "AZ") if a <= c <= b), (c, c))
        if first == "0" and lowest:
            first, last = (str(lowest), "9") if c >= str(lowest) else ("0", str(lowest - 1))
        spans.append((ord(first), ord(last) - ord(first) + 1))
    value, size = 0, 1
    for c, (first, n) in zip(text, spans, strict=True):
        value, size = value * n + ord(c) - first, size * n
    value = permute(value, size, key, kind)
    out = []
    for first, n in reversed(spans):
        value, digit = divmod(value, n)
        out.append(chr(first + digit))
    return "".join(reversed(out))


def check_digit(payload: str) -> int:
    """The last digit that makes a card number valid (Luhn)."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in payload[::-2])
    return -(doubled + sum(map(int, payload[-2::-2]))) % 10


def _email(value: str, key: bytes) -> str:
    name, dot, top = value.rpartition(".")
    # Mail addresses are equal in either case.
    return permute_long(name.lower(), key, "email") + dot + top


def _card(value: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", value)
    if check_digit(digits[:-1]) != int(digits[-1]):
        return None
    # The number's length and first digit (the kind of issuer) stay.
    payload = digits[0] + permute_characters(digits[1:-1], key, "card")
    new = iter(payload + str(check_digit(payload)))
    return re.sub(r"\d", lambda _: next(new), value)


def _ip(value: str, key: bytes) -> str | None:
    parts = [int(p) for p in value.split(".")]
    if max(parts) > 255:
        return None
    number = permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "ip")
    return ".".join(map(str, number.to_bytes(4, "big")))


def _date(value: str, key: bytes) -> str | None:
    fields = re.split(r"\D", value)
    year, month, day = (fields if len(fields[0]) == 4 else reversed(fields))
    try:
        at = date(int(year), int(month), int(day)).toordinal()
    except ValueError:
        return None
    if not FIRST_DAY <= at <= LAST_DAY:
        return None
    new = date.fromordinal(FIRST_DAY + permute(at - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date"))
    if len(fields[0]) == 4:
        return new.isoformat()
    return f"{new.day:02}{value[2]}{new.month:02}{value[5]}{new.year:04}"


def _phone(value: str, key: bytes) -> str:
    code = re.match(r"\+\d{1,3}[ .-]?|", value)[0]  # the country stays
    digits = re.sub(r"\D", "", value[len(code) :])
    new = iter(permute_characters(digits, key, "phone", lowest=2))
    return code + re.sub(r"\d", lambda _: next(new), value[len(code) :])


def _ssn(value: str, key: bytes) -> str:
    return permute_characters(value, key, "ssn")


KINDS: dict[str, Callable[[str, bytes], str | None]] = {
    "email": _email, "date": _date, "ip": _ip, "card": _card, "ssn": _ssn, "phone": _phone,
}


@lru_cache(maxsize=100_000)
def pseudonym(kind: str, value: str, key: bytes) -> str | None:
    """The pseudonym of a value; None if it isn't a valid value of its kind."""
    return KINDS[kind](value, key)


def pseudonymise(text: str, key: bytes) -> tuple[str, list[dict]]:
    """``text`` with its personal values replaced, and the kind and place of each in the new text."""
    out, found, end, size = [], [], 0, 0
    long = max(map(len, text.split()), default=0) > LONG_WORD
    for m in (VALUES_IN_LONG_WORDS if long else VALUES).finditer(text):
        new = pseudonym(m.lastgroup, m[0], key) if m.lastgroup else None
        if new is None:
            continue
        out += [text[end : m.start()], new]
        size += m.start() - end
        found.append({"kind": m.lastgroup, "start": size, "end": size + len(new)})
        size += len(new)
        end = m.end()
    return "".join(out) + text[end:], found


def pseudonymise_documents(docs: DataFrame, key: bytes | None = None, text: str = "text", found: str = "personal") -> DataFrame:
    """``docs`` with pseudonyms in ``text`` and their spans in column ``found``.

    Mail and IP addresses, card and telephone numbers, social security numbers
    and dates are replaced if valid (check digit, ranges, calendar). The same
    ``key`` (1 to 64 bytes) gives the same pseudonyms in later runs; without
    one, a random key holds for this DataFrame. NULL text stays NULL, without spans.
    """
    key = key or secrets.token_bytes(32)

    @F.pandas_udf("text string, found array<struct<kind: string, start: long, end: long>>")
    def replace(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(None, []) if t is None else pseudonymise(t, key) for t in batch]
            yield pd.DataFrame(rows, columns=["text", "found"])

    new = "_pseudonymised"
    return docs.withColumn(new, replace(F.col(text))).withColumns({text: F.col(new)["text"], found: F.col(new)["found"]}).drop(new)
