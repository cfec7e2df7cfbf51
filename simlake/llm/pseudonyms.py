"""Format-preserving pseudonyms for personal data.

Card, account, phone and social-security numbers, network addresses, dates, e-mail names,
passwords and access keys are recognised by their form, validated, and replaced by another valid value of
the same form.  The replacement is a keyed permutation (a Feistel network over the values of
the form), so equal values stay equal in all documents, and different ones stay different.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import ipaddress
import math
import re
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 8
# Values of more letters and digits are permuted character by character, in time linear in their length.
LONG = 64
FIRST_DAY, DAYS = dt.date(1900, 1, 1).toordinal(), 73049  # 1900 to 2099

FORMS = re.compile(r"""
    (?P<email>(?<![\w.%+-])[A-Za-z0-9][A-Za-z0-9._%+-]*(?=@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+))
  | (?:[Pp]ass(?:word|wd|phrase)|PASSWORD|pwd)["']?(?:[ ]?[:=][ ]?)["']?(?P<password>[^\s"']+)
  | (?:[Ss]ecret|SECRET|[Aa]pi[ _-]?[Kk]ey|API[ _-]?KEY|[Tt]oken|TOKEN)["']?(?:[ ]?[:=][ ]?)["']?(?P<key>(?=[^\s"']*[0-9])[^\s"']{8,})
  | (?P<secret>(?<=token\ =\ ")[^\s"]+ | (?<=token=)[^\s"']+ | (?<=AKIA)[0-9A-Z]{16}(?![0-9A-Za-z]))
  | (?P<long_address>(?<![\w:.])(?=[0-9A-Fa-f]*:)(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:]))
  | (?P<iban>(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?:\ ?[0-9A-Z]{4}){2,7}(?:\ ?[0-9A-Z]{1,3})?(?![0-9A-Za-z]))
  | (?P<address>(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9]))
  | (?P<date>(?<![0-9./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}
             |[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4})(?![0-9]|[./-][0-9]))
  | (?P<social>(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-]))
  | (?P<phone>(?:(?<![0-9+])\+[0-9]{1,3}[ .-]?)?(?:(?<![0-9(])\([0-9]{3}\)[ .-]?|(?<![0-9])[0-9]{3}[.-])
              [0-9]{3}[ .-][0-9]{4}(?![0-9]) | (?<![0-9+])\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){2,5}(?![0-9]))
  | (?P<national>(?<![0-9.,/:+-])(?:\(0[1-9][0-9]{0,3}\)[ ]?|0[1-9][0-9]{0,3}[ /-])[0-9]{3,8}(?:[ -][0-9]{2,4}){0,2}(?![0-9]|[.,:/-][0-9])
                 | (?<![0-9.,/:+-])0[1-9](?P<gap>[ .-])[0-9]{2}(?:(?P=gap)[0-9]{2}){3}(?![0-9]|[.,:/-][0-9]))
  | (?P<card>(?<![0-9])[0-9](?:[ -]?[0-9]){12,18}(?![0-9]))
""", re.VERBOSE)
_MAYBE = re.compile(r"[0-9@]|[Pp]ass|PASS|pwd|token|::")
# Forms that share the permutation of another one.
SAME = {"password": "secret", "key": "secret"}
# Characters in an account number by country, and digits in a card number by its first ones.
ACCOUNTS = {x[:2]: int(x[2:]) for x in (
    "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18 DO28 EE20 EG29 "
    "ES24 FI18 FK18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HN28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 "
    "LB28 LC32 LI21 LT20 LU20 LV21 LY25 MC27 MD24 ME22 MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23 PK24 PL28 PS29 "
    "PT25 QA29 RO24 RS22 RU33 SA24 SC31 SD18 SE24 SI19 SK24 SM27 SO23 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 "
    "XK20").split()}
CARDS = [(re.compile("4|5[1-5]|2[2-7]|6011|65|35"), 16), (re.compile("3[47]"), 15), (re.compile("3[068]"), 14)]
_SOCIAL = re.compile("(?!000|666|9)[0-9]{3}(?!00)[0-9]{2}(?!0000)[0-9]{4}")


def permuted(value: int, size: int, key: bytes, form: str) -> int:
    """The image of ``value`` under the keyed permutation of 0 ... size - 1.

    The network works on pairs of digits to a base whose square is no less than ``size``; a
    result outside the range is permuted again until it falls inside.
    """
    if size < 2:
        return value
    base = math.isqrt(size - 1) + 1
    while True:
        left, right = divmod(value, base)
        for turn in range(ROUNDS):
            mixed = hashlib.blake2b(f"{form}|{size}|{turn}|{right}".encode(), key=key, digest_size=24).digest()
            left, right = right, (left + int.from_bytes(mixed)) % base
        value = left * base + right
        if value < size:
            return value


def _shifted(places: list[int], sizes: list[int], key: bytes, form: str) -> list[int]:
    """The image of a long value, given as a place within each character's kind.

    Each half in turn is shifted by a stream of numbers that the other half and the key give.
    """
    middle = len(places) // 2
    halves = [np.array(x, np.int64) for x in (places[:middle], places[middle:])]
    limits = [np.array(x, np.int64) for x in (sizes[:middle], sizes[middle:])]
    for turn in range(ROUNDS):
        one = turn % 2
        seed = hashlib.blake2b(f"{form}|{turn}|".encode() + halves[1 - one].astype(np.uint8).tobytes(), key=key).digest()
        stream = np.frombuffer(hashlib.shake_256(seed).digest(4 * len(halves[one])), "<u4")
        halves[one] = (halves[one] + stream) % limits[one]
    return np.concatenate(halves).tolist()


def luhn_digit(digits: str) -> str:
    """The check digit that follows these digits."""
    total = sum(sum(divmod(int(x) * (2 - i % 2), 10)) for i, x in enumerate(reversed(digits)))
    return str(-total % 10)


def _characters(text: str, key: bytes, form: str, hexadecimal: bool = False) -> str:
    """Letters and digits replaced within their kind, everything else in place."""
    kinds = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
    if hexadecimal:
        kinds = ["0123456789abcdef"]
    places = [next((k for k in kinds if c in k), "") for c in text]
    # The form holds the pattern, so that each pattern has a permutation of its own.
    form += "".join(k[:1] or c for k, c in zip(places, text))
    found = [(kind.index(char), len(kind)) for char, kind in zip(text, places) if kind]
    if len(found) > LONG:
        rest = iter(_shifted(*map(list, zip(*found)), key, form))
        return "".join(kind[next(rest)] if kind else char for char, kind in zip(text, places))
    value, size = 0, 1
    for at, count in found:
        value, size = value * count + at, size * count
    value = permuted(value, size, key, form)
    out = []
    for char, kind in zip(reversed(text), reversed(places)):
        if kind:
            value, at = divmod(value, len(kind))
            char = kind[at]
        out.append(char)
    return "".join(reversed(out))


def _filled(pattern: str, digits: str) -> str:
    """``pattern`` with its digits replaced in order."""
    rest = iter(digits)
    return "".join(next(rest) if c.isdigit() else c for c in pattern)


def _remainder(account: str) -> int:
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97


def pseudonym(form: str, found: str, key: bytes) -> str | None:
    """The replacement of a value of this form, or None if the value is not valid."""
    digits = re.sub("[^0-9]", "", found)
    if form == "email":
        return _characters(found, key, form)
    if form == "secret":
        return _characters(found, key, form, bool(re.fullmatch("[0-9a-f]+", found)))
    if form == "iban":
        account = found.replace(" ", "")
        if not 15 <= len(account) <= 34 or _remainder(account) != 1:
            return None
        body = _characters(account[4:], key, account[:2])
        rest = iter(f"{account[:2]}{98 - _remainder(account[:2] + '00' + body):02d}{body}")
        return "".join(c if c == " " else next(rest) for c in found)
    if form == "address":
        parts = [int(x) for x in found.split(".")]
        if max(parts) > 255:
            return None
        return ".".join(map(str, permuted(int.from_bytes(bytes(parts)), 1 << 32, key, form).to_bytes(4)))
    if form == "long_address":
        try:
            address = int(ipaddress.IPv6Address(found))
        except ValueError:  # such as a time of day
            return None
        if len(re.findall("[0-9A-Fa-f]+", found)) < 2 or not digits:
            return None
        return str(ipaddress.IPv6Address(permuted(address, 1 << 128, key, form)))
    if form == "national":
        if not 9 <= len(digits) <= 12:
            return None
        # The leading zeros and the kind of the next digit stay, as in dialling plans.
        low, size = (2, 8) if digits[1] >= "2" else (1, 1)
        unit = 10 ** (len(digits) - 2)
        value = permuted(int(digits[1:]) - low * unit, size * unit, key, form) + low * unit
        return _filled(found, f"0{value}")
    if form == "date":
        for order in (("%Y-%m-%d",) if found[4:5] == "-" else ("%d/%m/%Y", "%m/%d/%Y", "%d.%m.%Y")):
            try:
                day = dt.datetime.strptime(found, order).date().toordinal() - FIRST_DAY
            except ValueError:
                continue
            if 0 <= day < DAYS:
                return dt.date.fromordinal(permuted(day, DAYS, key, form) + FIRST_DAY).strftime(order)
        return None
    if form == "social":
        if not _SOCIAL.fullmatch(digits):
            return None
        while True:  # walks on along the permutation until the result is valid too
            digits = f"{permuted(int(digits), 10 ** 9, key, form):09d}"
            if _SOCIAL.fullmatch(digits):
                return _filled(found, digits)
    if form == "phone":
        if not 7 <= len(digits) <= 15:
            return None
        start = re.match(r"\+[0-9]{1,3}(?=[ .(-])", found)
        code = re.sub("[^0-9]", "", start[0]) if start else ""
        rest = digits[len(code):]
        # The first digit stays in 2 ... 9 or in 0 and 1, as in dialling plans.
        low, size = (2, 8) if rest[0] >= "2" else (0, 2)
        unit = 10 ** (len(rest) - 1)
        value = permuted(int(rest) - low * unit, size * unit, key, f"{form}{code}") + low * unit
        return _filled(found, f"{code}{value:0{len(rest)}d}")
    if len(digits) < 13 or luhn_digit(digits[:-1]) != digits[-1]:
        return None
    body = digits[0] + f"{permuted(int(digits[1:-1]), 10 ** (len(digits) - 2), key, form):0{len(digits) - 2}d}"
    return _filled(found, body + luhn_digit(body))


def _ends(form: str, found: str, inside: bool) -> list[int]:
    """Where a value at the start of ``found`` may end, the likeliest end first.

    Card and account numbers may be followed by other groups that look like a part of them.  The
    usual length comes first, then the longest; ``inside`` a rejected number only the usual one counts.
    """
    if form not in ("card", "iban"):
        return [len(found)]
    plain = re.sub("[ -]", "", found)
    usual = ACCOUNTS.get(plain[:2]) if form == "iban" else next((n for start, n in CARDS if start.match(plain)), None)
    if inside and (usual is None or usual > len(plain)):
        return []
    groups = list(re.finditer("[0-9A-Z]+", found))
    ends = dict(zip(accumulate(len(x[0]) for x in groups), (x.end() for x in groups)))
    lengths = sorted(ends, key=lambda n: (n != usual, -n))
    return [ends[n] for n in lengths if n == usual or not inside]


_NAMES = [name for name in FORMS.groupindex if name != "gap"]


def replace_all(text: str, key: bytes) -> tuple[str, int]:
    """The text with pseudonyms, and how many values were replaced."""
    out, count, done, at, rejected = [], 0, 0, 0, 0
    while match := FORMS.search(text, at):
        form = next(name for name in _NAMES if match[name] is not None)
        found, start = match[form], match.start(form)
        form = SAME.get(form, form)
        for end in _ends(form, found, start < rejected):
            new = pseudonym(form, found[:end], key)
            if new is not None:
                out += text[done:start], new
                count, done = count + 1, start + end
                at = done
                break
        else:
            at = match.end()
            if form in ("card", "iban"):  # another value may begin at a later group
                rejected, at = max(rejected, at), start + re.match("[0-9A-Z]+", found).end()
    return "".join(out) + text[done:], count


def pseudonymised(text: Column, key: bytes) -> Column:
    """A struct of ``text`` with pseudonyms and ``replaced``, their number; a null text stays null."""
    @F.pandas_udf("text string, replaced int")
    def run(column: pd.Series) -> pd.DataFrame:
        out = [replace_all(x, key) if x and _MAYBE.search(x) else (x, 0) for x in column]
        return pd.DataFrame(out, columns=["text", "replaced"])
    return run(text)
