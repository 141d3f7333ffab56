"""Pseudonyms for personal numbers, dates, addresses and credentials in texts.

A value is recognised by its form and validated (check digits, calendar,
octets).  A keyed Feistel network then permutes all values of that form, so
the pseudonym has the same form and is valid too, equal values stay equal
across documents, and whoever holds the key can find the original again.
"""

from __future__ import annotations

import hashlib
import re
from calendar import monthrange
from collections.abc import Callable, Iterator
from datetime import date
from ipaddress import IPv6Address

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodweave.llm.common import values

ROUNDS = 8
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()


class Cipher:
    """A keyed permutation of the numbers below any size."""

    def __init__(self, key: bytes):
        self.key = hashlib.blake2b(key, digest_size=32).digest()

    def _round(self, i: int, label: str, size: int, value: int) -> int:
        h = hashlib.blake2b(f"{i}|{label}|{size}|{value}".encode(), key=self.key, digest_size=24)
        return int.from_bytes(h.digest(), "big")

    def permute(self, value: int, size: int, label: str, back: bool = False) -> int:
        """``value`` below ``size`` to another such number; ``back`` undoes it.

        The network works on pairs (a, b) below a x b >= size, and is applied
        again while the result is not below ``size``.
        """
        bits = max(2, (size - 1).bit_length())
        left, right = 1 << (bits + 1) // 2, 1 << bits // 2
        while True:
            a, b = divmod(value, right)
            for i in reversed(range(ROUNDS)) if back else range(ROUNDS):
                sign = -1 if back else 1
                if i % 2:
                    b = (b + sign * self._round(i, label, size, a)) % right
                else:
                    a = (a + sign * self._round(i, label, size, b)) % left
            value = a * right + b
            if value < size:
                return value


def _in_place(text: str, cipher: Cipher, label: str, back: bool, kinds: tuple[str, ...] = (DIGITS, LOWER, UPPER)) -> str:
    """Permutes the characters of ``text`` that are in one of ``kinds``, each within its own."""
    alphabets = [next((k for k in kinds if c in k), "") for c in text]
    value, size = 0, 1
    for c, a in zip(text, alphabets, strict=True):
        if a:
            value, size = value * len(a) + a.index(c), size * len(a)
    if size == 1:
        return text
    value = cipher.permute(value, size, label, back)
    out = []
    for c, a in zip(reversed(text), reversed(alphabets), strict=True):
        if a:
            value, i = divmod(value, len(a))
            c = a[i]
        out.append(c)
    return "".join(reversed(out))


def _with_digits(form: str, digits: str) -> str:
    """``form`` with its digits replaced one by one."""
    left = iter(digits)
    return "".join(next(left) if c in DIGITS else c for c in form)


def check_digit(digits: str) -> str:
    """The digit that makes ``digits`` and itself pass the Luhn test."""
    doubled = [int(c) * (2 if i % 2 == 0 else 1) for i, c in enumerate(reversed(digits))]
    return str(-sum(d - 9 if d > 9 else d for d in doubled) % 10)


def _email(m: re.Match, c: Cipher, back: bool) -> str:
    name, domain = m[0].split("@")
    host, dot, top = domain.rpartition(".")
    return _in_place(name, c, "email", back) + "@" + _in_place(host, c, "host", back) + dot + top


def _credential(m: re.Match, c: Cipher, back: bool) -> str:
    value = m["secret"]
    is_hex = not value.strip(DIGITS + "abcdef")
    if is_hex:
        return m["name"] + _in_place(value, c, "hex", back, (DIGITS + "abcdef",))
    return m["name"] + _in_place(value, c, "credential", back)


def _access_key(m: re.Match, c: Cipher, back: bool) -> str:
    alphabet = UPPER + DIGITS
    value = 0
    for s in m[0][4:]:
        value = value * 36 + alphabet.index(s)
    value = c.permute(value, 36 ** 16, "access key", back)
    out = ""
    for _ in range(16):
        value, i = divmod(value, 36)
        out = alphabet[i] + out
    return m[0][:4] + out


def _address(m: re.Match, c: Cipher, back: bool) -> str | None:
    octets = m[0].split(".")
    if any(int(o) > 255 or len(o) > 1 and o[0] == "0" for o in octets):
        return None
    value = c.permute(int.from_bytes(map(int, octets), "big"), 1 << 32, "address", back)
    return ".".join(map(str, value.to_bytes(4, "big")))


def _date(m: re.Match, c: Cipher, back: bool) -> str | None:
    parts = re.split(r"\D", m[0])
    year_first = len(parts[0]) == 4
    try:
        day = date(*map(int, parts if year_first else reversed(parts))).toordinal()
    except ValueError:
        return None
    if not FIRST_DAY <= day <= LAST_DAY:
        return None
    new = date.fromordinal(FIRST_DAY + c.permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, "date", back))
    digits = f"{new:%Y%m%d}" if year_first else f"{new:%d%m%Y}"
    return _with_digits(m[0], digits)


def _short_date(m: re.Match, c: Cipher, back: bool) -> str | None:
    """Dates with one digit for the day or the month, which may come in either order.

    The new date has as many digits in each place and can be read in the same order.
    """
    parts, marks = re.split(r"\D", m[0]), re.sub(r"[0-9]", "", m[0])
    spans = [9 if len(x) == 1 else 31 for x in parts[:2]]

    def order(first: int, second: int, year: int) -> int | None:
        for i, (day, month) in enumerate(((first, second), (second, first))):
            if 1 <= month <= 12 and 1 <= day <= monthrange(year, month)[1]:
                return i
        return None

    a, b, year = map(int, parts)
    if not 1900 <= year <= 2099 or (known := order(a, b, year)) is None:
        return None
    while True:
        value = c.permute(((year - 1900) * spans[0] + a - 1) * spans[1] + b - 1, 200 * spans[0] * spans[1], "short date", back)
        rest, b = divmod(value, spans[1])
        year, a = divmod(rest, spans[0])
        a, b, year = a + 1, b + 1, year + 1900
        if order(a, b, year) == known:
            return f"{a:0{len(parts[0])}}{marks[0]}{b:0{len(parts[1])}}{marks[1]}{year}"


def _long_address(m: re.Match, c: Cipher, back: bool) -> str | None:
    """Version 6 addresses; clock times and names with colons are none."""
    if len(re.findall("[0-9A-Fa-f]+", m[0])) < 3:
        return None
    try:
        IPv6Address(m[0])
    except ValueError:
        return None
    return _in_place(m[0], c, "long address", back, (DIGITS, "abcdef", "ABCDEF"))


def _account(m: re.Match, c: Cipher, back: bool) -> str | None:
    """International bank account numbers; country and length stay, the check digits fit the new number."""

    def check(country: str, number: str) -> str:
        return f"{98 - int(''.join(str(int(x, 36)) for x in number + country + '00')) % 97:02}"

    plain = m[0].replace(" ", "")
    if check(plain[:2], plain[4:]) != plain[2:4]:
        return None
    number = _in_place(plain[4:], c, "account", back)
    new = iter(plain[:2] + check(plain[:2], number) + number)
    return "".join(x if x == " " else next(new) for x in m[0])


def _card(m: re.Match, c: Cipher, back: bool) -> str | None:
    digits = re.sub(r"\D", "", m[0])
    if check_digit(digits[:-1]) != digits[-1]:
        return None
    body = _in_place(digits[:-1], c, "card", back)
    return _with_digits(m[0], body + check_digit(body))


def _phone(m: re.Match, c: Cipher, back: bool) -> str:
    """The country code stays; the national number keeps its length."""
    code = m["code"] or ""
    digits = re.sub(r"\D", "", m[0][len(code):])
    return code + _with_digits(m[0][len(code):], _in_place(digits, c, "phone", back))


def _abroad(m: re.Match, c: Cipher, back: bool) -> str | None:
    """Numbers with a country code in other groupings."""
    return _phone(m, c, back) if 8 <= len(re.findall("[0-9]", m[0])) <= 15 else None


def _social(m: re.Match, c: Cipher, back: bool) -> str:
    return _in_place(m[0], c, "social security", back)


#: Form of each kind of value, and how it is replaced (None: not valid, it stays).  The first form that fits wins.
KINDS: dict[str, tuple[str, Callable]] = {
    "email": (r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}", _email),
    "credential": (r"(?P<name>\b(?:password|passwd|token|secret|api_?key)\b\s*[=:]\s*[\"']?)(?P<secret>[^\s\"'<>,;()]{8,})", _credential),
    "access_key": (r"\bAKIA[A-Z0-9]{16}\b", _access_key),
    "account": (r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", _account),
    "address": (r"(?<![\w.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?\w)", _address),
    "long_address": (r"(?<![\w:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])", _long_address),
    "date": (r"(?<!\w)(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4}|[0-9]{2}\.[0-9]{2}\.[0-9]{4})(?!\w)", _date),
    "short_date": (r"(?<![\w/.])(?:[0-9]/[0-9]{1,2}|[0-9]{2}/[0-9]|[0-9]\.[0-9]{1,2}|[0-9]{2}\.[0-9])[/.][0-9]{4}(?!\w)", _short_date),
    "social": (r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])", _social),
    "card": (r"(?<!\w)(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?!\w)", _card),
    "phone": (r"(?P<code>\+[0-9]{1,3}[ .-]?)?(?<!\w)\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?!\w)", _phone),
    "abroad": (r"(?P<code>(?<!\w)\+[0-9]{1,3}[ .-]?)\(?[0-9]{1,4}\)?(?:[ .-]?[0-9]{2,4}){1,4}(?!\w)", _abroad),
}
_FORMS = [(kind, re.compile(form), replace) for kind, (form, replace) in KINDS.items()]
# No value starts inside a word, which rules most places out at once.
_ANY = re.compile(r"(?<!\w)(?=[\w%+.:(-])(?:" + "|".join(re.sub(r"\(\?P<\w+>", "(?:", form) for form, _ in KINDS.values()) + ")")


class Pseudonymiser:
    """Replaces the personal values of texts, or puts the originals back."""

    def __init__(self, key: bytes):
        self.cipher = Cipher(key)

    def replace(self, text: str, back: bool = False) -> tuple[str, int]:
        """The text with pseudonyms, and how many values were replaced."""
        count = 0

        def one(found: re.Match) -> str:
            nonlocal count
            for _, form, replace in _FORMS:
                m = form.match(found.string, found.start())
                if m and m.end() == found.end() and (new := replace(m, self.cipher, back)) is not None:
                    count += 1
                    return new
            return found[0]

        return _ANY.sub(one, text), count


def pseudonymise(docs: DataFrame, key: bytes, count: str | None = None) -> DataFrame:
    """``docs`` with pseudonyms in ``text``; ``count`` names a column for their number.

    Null texts stay null, and every other row and column stays as it is.
    """
    kind = "text string, n long"

    @F.arrow_udf(kind)
    def replaced(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        p = Pseudonymiser(key)
        clue = re.compile("[0-9@=:]|AKIA")  # no value is without one of these
        for texts in parts:
            new, counts = [], []
            for t in values(texts):
                t, n = p.replace(t) if t and clue.search(t) else (t, 0)
                new.append(t)
                counts.append(n)
            yield pa.StructArray.from_arrays([pa.array(new, pa.string()), pa.array(counts, pa.int64())], ["text", "n"])

    found = docs.withColumn("text", replaced("text"))
    changed = {"text": F.col("text")["text"]} | ({count: F.col("text")["n"]} if count else {})
    return found.withColumns(changed)
