"""Personal numbers and dates replaced by pseudonyms of the same format.

Values are found by their pattern and kept only if they are valid: check digits of payment
cards and bank accounts, parts of IP addresses, dates of the calendar. What is left is a
number within the format, and a keyed Feistel permutation maps it to another one. Equal
values get equal pseudonyms in every document, whatever stands beside them and however they
are spaced, and different values get different ones. Who holds the key and the places of the
pseudonyms can turn them back.

The permutation works on a power of two; results outside the format are permuted again
until they are valid, which keeps the mapping one to one.

Defined results: a null text stays null and an empty one empty; text around the values is
left as it is; every row is read alone, so repeated rows get equal results.
"""

from __future__ import annotations

import os
import re
import secrets
from calendar import monthrange
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date, timedelta
from hashlib import shake_256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROUNDS = 8
#: Environment variable with the key; without it each run draws its own.
KEY_VARIABLE = "PSEUDONYM_KEY"

_RADIX = {"0": 10, "A": 26, "a": 26}


def _character_class(character: str) -> str:
    if "0" <= character <= "9":
        return "0"
    if "A" <= character <= "Z":
        return "A"
    return "a" if "a" <= character <= "z" else ""


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _luhn_sum(digits: str) -> int:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return doubled + sum(map(int, digits[::-2]))


def _is_card(text: str) -> bool:
    digits = _digits(text)
    return 13 <= len(digits) <= 19 and len(set(digits)) > 1 and _luhn_sum(digits) % 10 == 0


def _with_luhn_digit(text: str) -> str:
    return text[:-1] + str(-_luhn_sum(_digits(text[:-1]) + "0") % 10)


def _account_remainder(text: str) -> int:
    compact = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97


def _is_account(text: str) -> bool:
    return 15 <= len(text.replace(" ", "")) <= 34 and _account_remainder(text) == 1


def _with_account_check(text: str) -> str:
    return f"{text[:2]}{98 - _account_remainder(text[:2] + '00' + text[4:]):02d}{text[4:]}"


def _is_social_number(text: str) -> bool:
    area, group, serial = text.split("-")
    return area not in ("000", "666") and area < "900" and group != "00" and serial != "0000"


def _is_phone(text: str) -> bool:
    return 8 <= len(_digits(text)) <= 15


@dataclass(frozen=True)
class Kind:
    """A kind of value: its pattern, its check, and what of it the pseudonym keeps.

    ``kept`` matches the head that stays, such as a country code, and ``tail`` says how many
    last characters stay or are computed anew by ``repaired``.
    """

    name: str
    pattern: re.Pattern
    valid: Callable[[str], bool]
    kept: re.Pattern = re.compile("")
    tail: Callable[[str], int] = lambda text: 0
    repaired: Callable[[str], str] = lambda text: text

    def number(self, text: str) -> tuple[int, int]:
        """The value as a number, and how many numbers the format has."""
        value, size = 0, 1
        for character in text[self.kept.match(text).end() : len(text) - self.tail(text)]:
            if kind := _character_class(character):
                value = value * _RADIX[kind] + ord(character) - ord(kind)
                size *= _RADIX[kind]
        return value, size

    def written(self, value: int, like: str) -> str:
        """The inverse of ``number``, in the format of ``like``."""
        start, characters = self.kept.match(like).end(), list(like)
        for i in range(len(like) - self.tail(like) - 1, start - 1, -1):
            if kind := _character_class(like[i]):
                value, rest = divmod(value, _RADIX[kind])
                characters[i] = chr(ord(kind) + rest)
        return self.repaired("".join(characters))


class AddressKind(Kind):
    """IPv4 addresses, numbered as 32 bits."""

    def number(self, text: str) -> tuple[int, int]:
        return int.from_bytes(map(int, text.split("."))), 1 << 32

    def written(self, value: int, like: str) -> str:
        return ".".join(map(str, value.to_bytes(4)))


def _date_parts(text: str, month_first: bool = False) -> tuple[int, int, int]:
    """Year, month and day; ``month_first`` reads ``01/02/2000`` as the second of January."""
    first, second, third = map(int, re.split("[-/.]", text))
    if text[4] in "-/.":
        return first, second, third
    return (third, first, second) if month_first else (third, second, first)


def _is_date(text: str, month_first: bool = False) -> bool:
    year, month, day = _date_parts(text, month_first)
    return year > 0 and 1 <= month <= 12 and 1 <= day <= monthrange(year, month)[1]


def _is_any_date(text: str) -> bool:
    return _is_date(text) or _is_date(text, month_first=True)


@dataclass(frozen=True)
class DateKind(Kind):
    """Dates, numbered by the days of their century."""

    month_first: bool = False

    def number(self, text: str) -> tuple[int, int]:
        year, month, day = _date_parts(text, self.month_first)
        start = date(max(year // 100 * 100, 1), 1, 1)
        end = date(min(year // 100 * 100 + 99, 9999), 12, 31)
        return (date(year, month, day) - start).days, (end - start).days + 1

    def written(self, value: int, like: str) -> str:
        year = _date_parts(like, self.month_first)[0]
        day = date(max(year // 100 * 100, 1), 1, 1) + timedelta(value)
        separator = re.search("[-/.]", like).group()
        parts = [f"{day.year:04d}", f"{day.month:02d}", f"{day.day:02d}"]
        if like[4] not in "-/.":
            parts = [parts[1], parts[2], parts[0]] if self.month_first else parts[::-1]
        return separator.join(parts)


_START, _END = r"(?<![0-9A-Za-z])", r"(?![0-9A-Za-z])"
_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
EMAIL = Kind(
    "email",
    re.compile(r"(?<![\w.%+-])[\w.%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"),
    lambda text: True,
    tail=lambda text: len(text) - text.rindex("."),
)
ACCOUNT = Kind(
    "account",
    re.compile(_START + "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?" + _END),
    _is_account,
    kept=re.compile("...."),
    repaired=_with_account_check,
)
#: Country calling codes: those of one and two digits, and all others of three.
_COUNTRY = re.compile(
    r"\+(?:1|7|20|27|3[0-4]|36|39|4[01]|4[3-9]|5[1-8]|6[0-6]|8[1246]|9[0-5]|98|[0-9]{3}|)"
)
#: Kinds made of digits; an earlier one goes first where they overlap.
NUMBERS = (
    Kind(
        "card",
        re.compile(
            _START
            + r"(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{1,7}|[0-9]{4}([ -])[0-9]{6}\2[0-9]{5})"
            + _END
        ),
        _is_card,
        tail=lambda text: 1,
        repaired=_with_luhn_digit,
    ),
    AddressKind(
        "address",
        re.compile(rf"(?<![0-9A-Za-z.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?[0-9A-Za-z])"),
        lambda text: True,
    ),
    DateKind(
        "date",
        re.compile(
            _START + r"(?:[0-9]{4}([-/.])[0-9]{2}\1[0-9]{2}|[0-9]{2}([-/.])[0-9]{2}\2[0-9]{4})(?![0-9])"
        ),
        _is_any_date,
    ),
    Kind("social", re.compile(_START + "[0-9]{3}-[0-9]{2}-[0-9]{4}" + _END), _is_social_number),
    Kind(
        "phone",
        re.compile(
            r"(?<![0-9A-Za-z+])\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?"
            r"(?:[0-9]{6,14}|[0-9]{2,5}(?:[ .-][0-9]{2,8}){1,4})" + _END
        ),
        _is_phone,
        kept=_COUNTRY,
    ),
    Kind(
        "phone",
        re.compile(_START + r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[.-][0-9]{4}" + _END),
        _is_phone,
    ),
)
DATE = next(kind for kind in NUMBERS if kind.name == "date")
MONTH_FIRST = DateKind("date", DATE.pattern, _is_any_date, month_first=True)
KINDS = (EMAIL, ACCOUNT, *NUMBERS, MONTH_FIRST)
KIND_NAMES = tuple(dict.fromkeys(kind.name for kind in KINDS))

#: Stretches that can hold a value made of digits, so that most text is passed over quickly.
_NUMERIC = re.compile(r"[+(]?[0-9][0-9 ()/.\-]{5,}[0-9]")


_GAP = re.compile("[^0-9A-Za-z]+")
#: Longer values are permuted in slices of this length, so that the work grows with them.
SLICE = 256
_SLICE_KIND = Kind("slice", re.compile(""), lambda text: True)


def permuted(value: int, size: int, key: bytes, tweak: str, back: bool = False) -> int:
    """One step of the keyed permutation of the smallest even number of bits that holds ``size``."""
    half = max((size - 1).bit_length() + 1, 2) // 2
    mask = (1 << half) - 1
    width = (half + 7) // 8
    left, right = value >> half, value & mask
    for number in range(ROUNDS):
        if back:
            number, left, right = ROUNDS - 1 - number, right, left
        head = b"%d:%b:%d:%b:%x:" % (len(key), key, number, tweak.encode(), size)
        mixed = left ^ int.from_bytes(shake_256(head + right.to_bytes(width)).digest(width)) & mask
        left, right = (mixed, right) if back else (right, mixed)
    return left << half | right


def pseudonym(kind: Kind, text: str, key: bytes, back: bool = False, tweak: str = "") -> str:
    """The valid value of the same format that stands for ``text``, or the one behind it."""
    if len(text) > SLICE:  # only e-mail addresses can be so long
        end = len(text) - kind.tail(text)
        starts = range(0, end, SLICE)
        parts = (text[start : min(start + SLICE, end)] for start in starts)
        slices = zip(parts, starts)
        return "".join(pseudonym(_SLICE_KIND, p, key, back, str(at)) for p, at in slices) + text[end:]
    value, size = kind.number(text)
    while True:
        value = permuted(value, size, key, kind.name + tweak, back)
        if value < size:
            result = kind.written(value, text)
            if kind.valid(result):
                return result


def _valid_matches(kind: Kind, text: str, start: int, end: int) -> Iterator[tuple[int, int, bool]]:
    """Start and end of valid matches, and whether groups after them were left out.

    A match may have taken in a group beside the value. If it is not valid, its shorter
    endings are tried, and then the search goes on at its next group.
    """
    while match := kind.pattern.search(text, start, end):
        first, last = match.span()
        borders = [first + gap.start() for gap in _GAP.finditer(match.group()) if gap.start()]
        for stop in (last, *reversed(borders)):
            whole = stop == last
            if (whole or kind.pattern.fullmatch(text, first, stop)) and kind.valid(text[first:stop]):
                yield first, stop, not whole
                start = stop
                break
        else:
            start = borders[0] if borders else last


def find_values(text: str) -> list[tuple[int, int, Kind]]:
    """Start, end and kind of each valid value, without overlaps."""
    found: list[tuple[int, int, Kind]] = []
    if "@" in text:
        found += [(*m.span(), EMAIL) for m in EMAIL.pattern.finditer(text)]
    found += [(start, end, ACCOUNT) for start, end, _ in _valid_matches(ACCOUNT, text, 0, len(text))]
    shortened = []
    for stretch in _NUMERIC.finditer(text):
        start, end = stretch.span()
        for kind in NUMBERS:
            for first, last, cut in _valid_matches(kind, text, start, end + 1):
                # Phone numbers have no check digit, so any other value goes before a part.
                (shortened if cut and kind.name == "phone" else found).append((first, last, kind))
    found += [
        part for part in shortened if not any(part[0] < end and start < part[1] for start, end, _ in found)
    ]
    chosen, done = [], 0
    for start, end, kind in sorted(found, key=lambda each: (each[0], KINDS.index(each[2]))):
        if start >= done:
            chosen.append((start, end, kind))
            done = end
    return chosen


def _replaced(text: str, key: bytes) -> tuple[str, list[tuple[int, int, int]]]:
    """The text with pseudonyms, and start, end and kind (its place in KINDS) of each."""
    pieces, places, done, size = [], [], 0, 0
    for start, end, kind in find_values(text):
        if kind is DATE and not _is_date(text[start:end]):
            kind = MONTH_FIRST
        result = pseudonym(kind, text[start:end], key)
        pieces += [text[done:start], result]
        size += start - done + len(result)
        places.append((size - len(result), size, KINDS.index(kind)))
        done = end
    return "".join([*pieces, text[done:]]), places


def _restored(text: str, places: list[tuple[int, int, int]], key: bytes) -> str:
    pieces, done = [], 0
    for start, end, kind in places:
        pieces += [text[done:start], pseudonym(KINDS[kind], text[start:end], key, back=True)]
        done = end
    return "".join([*pieces, text[done:]])


_PLACES = T.ArrayType(
    T.StructType([T.StructField(name, T.IntegerType()) for name in ("start", "end", "kind")])
)
_REPLACED = T.StructType(
    [
        T.StructField("text", T.StringType()),
        T.StructField("kinds", T.ArrayType(T.StringType())),
        T.StructField("places", _PLACES),
    ]
)


def pseudonymised(text: Column, key: bytes) -> Column:
    """``text`` with pseudonyms, the kinds of the replaced values, and their places.

    The places are needed to restore the text. Keep them apart from it, like the key.
    """

    @F.arrow_udf(_REPLACED)
    def replaced(texts: pa.Array) -> pa.Array:
        rows = [(None, []) if t.as_py() is None else _replaced(t.as_py(), key) for t in texts]
        kinds = [[KINDS[kind].name for *_, kind in places] for _, places in rows]
        named = [[dict(zip(("start", "end", "kind"), p)) for p in places] for _, places in rows]
        places = pa.list_(pa.struct([(name, pa.int32()) for name in ("start", "end", "kind")]))
        return pa.StructArray.from_arrays(
            [
                pa.array([text for text, _ in rows], pa.string()),
                pa.array(kinds, pa.list_(pa.string())),
                pa.array(named, places),
            ],
            names=["text", "kinds", "places"],
        )

    return replaced(text)


def restored(text: Column, places: Column, key: bytes) -> Column:
    """The texts behind :func:`pseudonymised`."""

    @F.arrow_udf(T.StringType())
    def turned_back(texts: pa.Array, places: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), places.to_pylist())
        rows = [t and _restored(t, [tuple(p.values()) for p in values], key) for t, values in pairs]
        return pa.array(rows, pa.string())

    return turned_back(text, places)


def document_pseudonyms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with pseudonyms in its text, and how many values of each kind it had."""
    key = os.environ.get(KEY_VARIABLE, "").encode() or secrets.token_bytes(32)
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    done = documents.select("doc_id", pseudonymised(documents["text"], key).alias("done"))
    count = lambda name: F.size(F.filter("done.kinds", lambda kind: kind == name)).cast("long")
    return done.select("doc_id", "done.text", *(count(name).alias(f"n_{name}") for name in KIND_NAMES))
