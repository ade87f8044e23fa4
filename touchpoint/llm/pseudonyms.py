"""Pseudonyms of personal numbers and dates that keep their format.

Card numbers and IBANs with right check digits, IPv4 addresses, phone and social security numbers, mail
addresses and calendar dates are permuted among all values of the same format by a Feistel network under a secret key. Equal
values get equal pseudonyms in every document, different ones different pseudonyms, and a pseudonym is
as valid as what it replaces. Separators stay where they are.
"""

from __future__ import annotations

import hashlib
import hmac
import math
import re
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("mail", "card", "ip", "phone", "date", "iban", "ssn")
ROUNDS = 8
FIRST_DAY, DAYS = date(1900, 1, 1), 73_049

#: Countries by the length of their IBANs.
_IBANS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN = "|".join(rf"(?:{'|'.join(names.split())})\d\d(?: ?[A-Z0-9]){{{size - 4}}}" for size, names in _IBANS.items())
#: Calling codes, which no other code begins with.
_CALLING = r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}"
#: One more digit; a date behind the number is none of it.
_NEXT = r"(?:(?! (?:\d{4}[-/.]\d\d[-/.]|\d{1,2}[-/.]\d{1,2}[-/.]\d{4}))[ ./-]?\(?\d\)?)"
#: With a calling code: the countries whose numbers all have ten or nine digits, a 0 in parentheses aside, then all others.
_ABROAD = (
    rf"\+(?:(?:1|7|44|9[012])(?: ?\(0\))?{_NEXT}{{10}}|(?:27|3[34]|4[18]|61|351|380|420)(?: ?\(0\))?{_NEXT}{{9}}"
    rf"|\d{_NEXT}{{7,14}})"
)
_DATE = r"(?:19|20)\d\d(?:(?P<mark>[-/.])\d\d(?P=mark)\d\d|(?P<slash>[-/])\d{1,2}(?P=slash)\d{1,2})|\d{1,2}(?P<sign>[-/.])\d{1,2}(?P=sign)(?:19|20)\d\d"
#: Without one: nine to eleven digits in groups, the first of which is a 0.
_NATIONAL = r"0(?=(?:[ /-]?\d){8,10}(?![ /-]?\d))\d{1,4}(?:[ /-]\d{2,8}){1,4}"
_FOUND = re.compile(
    r"(?<![\w.+%-])(?P<mail>[A-Za-z0-9._%+-]++@(?:[A-Za-z0-9-]++\.)+[A-Za-z]{2,})"
    r"|(?<![\w.-])(?:(?P<ip>\d{1,3}(?:\.\d{1,3}){3})(?!\.?\d)"
    rf"|(?P<date>{_DATE})(?!\d)"
    rf"|(?=[A-Z]{{2}}\d\d)(?P<iban>{_IBAN})(?![A-Za-z0-9])"
    r"|(?P<card>\d{4}(?:[ -]?\d{4}){3}|\d{4}[ -]?\d{6}[ -]?\d{5}|\d{13,19})(?!\d)"
    r"|(?P<ssn>\d{3}(?P<dash>[ -])\d\d(?P=dash)\d{4})(?![ -]?\d)"
    r"|(?P<phone>(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    rf"|{_ABROAD}|{_NATIONAL}|[2-9]\d\d[2-9]\d{{6}}))(?!\d))",
    re.ASCII,
)
_AMERICAN = re.compile(r"[2-9]\d\d[2-9]\d{6}", re.ASCII)
_SOCIAL = re.compile(r"(?!000|666|9)\d{3}(?!00)\d\d(?!0000)\d{4}", re.ASCII)


def permuted(value: int, left: int, right: int, key: bytes, kind: str) -> int:
    """The place of `value` in a keyed permutation of the numbers below left * right."""
    a, b = divmod(value, right)
    for turn in range(ROUNDS):
        if turn % 2:
            a = (a + _noise(key, kind, turn, b, left, right)) % left
        else:
            b = (b + _noise(key, kind, turn, a, left, right)) % right
    return a * right + b


def _noise(key: bytes, kind: str, turn: int, half: int, left: int, right: int) -> int:
    size = 16 + (max(left, right).bit_length() + 7) // 8
    found = hmac.digest(key, f"{kind}:{turn}:{left}:{right}:{half}".encode(), hashlib.sha512)
    while len(found) < size:
        found += hmac.digest(key, found, hashlib.sha512)
    return int.from_bytes(found[:size], "big")


def _permuted_symbols(symbols: str, key: bytes, kind: str) -> str:
    """Digits become digits and letters letters of the same case; all else stays."""
    sets = [next((s for s in ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ") if c in s), c) for c in symbols]
    value = 0
    for symbol, alphabet in zip(symbols, sets, strict=True):
        value = value * len(alphabet) + alphabet.index(symbol)
    middle = len(sets) // 2
    value = permuted(value, math.prod(map(len, sets[:middle])), math.prod(map(len, sets[middle:])), key, kind)
    found = []
    for alphabet in reversed(sets):
        value, place = divmod(value, len(alphabet))
        found.append(alphabet[place])
    return "".join(reversed(found))


def _permuted_among(valid: re.Pattern[str], digits: str, key: bytes, kind: str) -> str:
    """`digits` permuted among the numbers that are `valid`, or among the others if they are not."""
    wanted, digits = bool(valid.fullmatch(digits)), _permuted_symbols(digits, key, kind)
    while bool(valid.fullmatch(digits)) != wanted:
        digits = _permuted_symbols(digits, key, kind)
    return digits


def check_digit(digits: str) -> str:
    """What makes a card number right if it follows `digits`."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _mail(text: str, key: bytes) -> str:
    name, _, domain = text.partition("@")
    return f"{_permuted_symbols(name, key, 'mail')}@{domain}"


def _card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if check_digit(digits[:-1]) != digits[-1]:
        return None
    new = _permuted_symbols(digits[:-1], key, "card")
    return _refilled(text, new + check_digit(new))


def _ip(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, permuted(int.from_bytes(parts), 1 << 16, 1 << 16, key, "ip").to_bytes(4)))


def _phone(text: str, key: bytes) -> str:
    """The country code stays, and so does a 0 in parentheses behind it or at the start."""
    digits = re.sub(r"\D", "", text)
    code = re.match(_CALLING, digits)[0] if text[0] == "+" else "0" if text[0] == "0" else ""
    if text[0] == "+" and re.match(rf"\+(?:{_CALLING}) ?\(0\)", text):
        code += "0"
    return _refilled(text, code + _permuted_among(_AMERICAN, digits[len(code) :], key, "phone"))


def _ssn(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    return _refilled(text, _permuted_among(_SOCIAL, digits, key, "ssn")) if _SOCIAL.fullmatch(digits) else None


def iban_check(country: str, account: str) -> str:
    """The two digits between `country` and `account` that make an IBAN right."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country) + '00') % 97:02}"


def _iban(text: str, key: bytes) -> str | None:
    country, check, account = text[:2], text[2:4], text[4:].replace(" ", "")
    if iban_check(country, account) != check:
        return None
    account = _permuted_symbols(account, key, f"iban{country}")
    left = iter(country + iban_check(country, account) + account)
    return "".join(c if c == " " else next(left) for c in text)


def _permuted_day(day: date, key: bytes) -> date:
    """Another calendar day, up to the 12th of a month if `day` is, so that it can be read in as many ways."""
    side = math.isqrt(DAYS) + 1
    number = (day - FIRST_DAY).days
    while True:
        number = permuted(number, side, side, key, "date")
        if number < DAYS and ((new := FIRST_DAY + timedelta(number)).day <= 12) == (day.day <= 12):
            return new


def _date(text: str, key: bytes) -> str | None:
    """The same calendar day becomes the same other day in every notation. What can be read both ways is read day first."""
    parts = re.split(r"[-/.]", text)
    year_first = len(parts[0]) == 4
    month_first = not year_first and int(parts[1]) > 12
    year, month, day = parts if year_first else (parts[2], *parts[:2]) if month_first else parts[::-1]
    try:
        new = _permuted_day(date(int(year), int(month), int(day)), key)
    except ValueError:
        return None
    # without leading zeros if there were none
    day, month, year = f"{new.day:0{len(day)}}", f"{new.month:0{len(month)}}", str(new.year)
    return text[len(parts[0])].join([year, month, day] if year_first else [month, day, year] if month_first else [day, month, year])


def _refilled(text: str, digits: str) -> str:
    """`text` with other digits in the places of its own."""
    left = iter(digits)
    return re.sub(r"\d", lambda _: next(left), text)


_MAKERS: dict[str, Callable[[str, bytes], str | None]] = {
    "mail": _mail, "card": _card, "ip": _ip, "phone": _phone, "date": _date, "iban": _iban, "ssn": _ssn,
}


def pseudonymized(text: str, key: bytes) -> tuple[str, dict[str, int]]:
    """`text` with pseudonyms, and how many of each kind were put in."""
    counts = dict.fromkeys(KINDS, 0)
    known = lru_cache(maxsize=1024)(lambda kind, value: _MAKERS[kind](value, key))

    def replace(found: re.Match[str]) -> str:
        kind = next(k for k in KINDS if found[k])
        new = known(kind, found[0])
        counts[kind] += new is not None
        return found[0] if new is None else new

    return _FOUND.sub(replace, text), counts


def with_pseudonyms(docs: DataFrame, key: bytes) -> DataFrame:
    """`docs` with pseudonyms in `text`, and with `replaced`, their number by kind; a column of that name is replaced.

    Numbers that fail their check, and dates that no calendar has, are no personal values and stay. A null text stays null and an empty one
    empty; long texts are taken whole, and repeated rows come back as often as they come.
    """
    kept = [c for c in docs.columns if c != "replaced"]
    out = docs.select(*kept, F.lit(None).cast("struct<" + ",".join(f"{k}:int" for k in KINDS) + ">").alias("replaced"))
    place = kept.index("text")

    def replaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [(None, dict.fromkeys(KINDS, 0)) if t is None else pseudonymized(t, key) for t in batch.column("text").to_pylist()]
            columns = list(batch.columns)
            columns[place] = pa.array([text for text, _ in pairs], batch.schema.field("text").type)
            columns[-1] = pa.array([counts for _, counts in pairs], batch.schema.field("replaced").type)
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return out.mapInArrow(replaced, out.schema)
