"""Personal data in texts: proposed by patterns, confirmed by checksums and context.

A pattern proposes a span, a validator confirms it (number ranges, Luhn for cards,
mod 97 for bank accounts), and words close by raise or lower its score. The kinds
email, ip, card and phone with a sound form score high enough alone; looser forms
need a word that speaks for them.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "iban")
#: A span is reported from this score on.
LEAST_SCORE = 0.5
#: Characters before and after a span in which context words count.
CONTEXT = 40
_CONTEXT_WORDS = {
    "card": re.compile(r"\b(card|credit|visa|mastercard|amex|karte|carte|tarjeta)\b", re.I),
    "phone": re.compile(r"\b(phone|call|tel|mobile|fax|telefon|téléphone|teléfono)\b", re.I),
    "iban": re.compile(r"\b(iban|account|bank|konto|compte|cuenta)\b", re.I),
}
_AGAINST = re.compile(r"\b(order|invoice|serial|version|isbn|sku)\b", re.I)

# The start of a run is the only place where a match can begin, and a run never
# gives characters back, so long runs of digits take no longer than others.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Only looks ahead: what follows an account number may be in the run, and may be the next one.
_IBAN = re.compile(r"\b(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}+))")
#: Characters of an account number by country: the registered ones, then those in use without registration.
_IBAN_LENGTHS = {country: length for length, countries in (
    (15, "NO"), (16, "BE"), (18, "DK FI FK FO GL NL SD"), (19, "MK SI"), (20, "AT BA EE KZ LT LU MN XK"),
    (21, "CH HR LI LV"), (22, "BG BH CR DE GB GE IE ME RS VA"), (23, "AE GI IL IQ OM SO TL"),
    (24, "AD CZ ES MD PK RO SA SE SK TN VG"), (25, "LY PT ST"), (26, "IS TR"), (27, "BI DJ FR GR IT MC MR SM"),
    (28, "AL AZ BY CY DO GT HN HU LB NI PL SV"), (29, "BR EG PS QA UA"), (30, "JO KW MU YE"), (31, "MT SC"),
    (32, "LC"), (33, "RU"),
    (25, "AO CV GW MZ"), (26, "DZ IR"), (27, "CF CG CM GA GQ KM MG TD"), (28, "BF BJ CI MA ML NE SN TG"),
) for country in countries.split()}
_LOCAL_PHONE = re.compile(r"(?<![\w+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![\w-])")
_DIGITS = str.maketrans("", "", " -().+")


class Span(NamedTuple):
    """Personal data in a text: positions in code points, the end excluded."""

    kind: str
    start: int
    end: int
    score: float
    #: Whether its form alone is enough, without context.
    plain: bool


def luhn(digits: str) -> bool:
    """Whether a card number's last digit fits the others."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an account number's two check digits fit the others."""
    return int("".join(str(int(letter, 36)) for letter in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses; found from the at sign, as texts have far fewer of them than words."""
    free, at = 0, text.find("@")
    while at >= 0:
        begin, domain = at, _DOMAIN.match(text, at)
        if domain:
            while begin > free and text[begin - 1] in _LOCAL:
                begin -= 1
            if begin < at:
                free = domain.end()
                yield begin, free
        at = text.find("@", max(at + 1, free))


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers as long as their country's are, with sound check digits."""
    free = 0
    for match in _IBAN.finditer(text):
        start, run = match.start(), match[1]
        places = [place for place, letter in enumerate(run) if letter != " "]
        length = _IBAN_LENGTHS.get(run[:2])
        if start < free or not length or length > len(places):
            continue
        end = start + places[length - 1] + 1
        behind = text[end:end + 1]
        if not (behind.isalnum() or behind == "_") and mod_97(text[start:end].replace(" ", "")):
            free = end
            yield start, end


def _near(pattern: re.Pattern, text: str, start: int, end: int) -> bool:
    return bool(pattern.search(text, max(0, start - CONTEXT), end + CONTEXT))


def find_spans(text: str | None) -> list[Span]:
    """All personal data in a text, by kind as in KINDS, then by place.

    Null and empty texts have none.
    """
    if not text:
        return []
    spans = [Span("email", start, end, 1.0, True) for start, end in _emails(text)]
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            spans.append(Span("ip", *match.span(), 0.8, True))

    def judge(kind: str, start: int, end: int, plain: bool) -> None:
        score = 0.8 if plain else 0.3
        if _near(_CONTEXT_WORDS[kind], text, start, end):
            score += 0.3
        if _near(_AGAINST, text, start, end):
            score -= 0.2
        if score >= LEAST_SCORE:
            spans.append(Span(kind, start, end, min(score, 1.0), plain))

    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 13:
            digits = match[0].translate(_DIGITS)
            if 13 <= len(digits) <= 19 and luhn(digits):
                judge("card", *match.span(), len(digits) >= 16)
    starts, ends = [], []
    if "+" in text:
        for match in _PHONE.finditer(text):
            starts.append(match.start())
            ends.append(match.end())
            if 8 <= len(match[0].translate(_DIGITS)) <= 15:
                judge("phone", *match.span(), True)
    for match in _LOCAL_PHONE.finditer(text):
        before = bisect_left(starts, match.end())
        if not before or ends[before - 1] <= match.start():
            judge("phone", *match.span(), False)
    for start, end in _accounts(text):
        judge("iban", start, end, True)
    return sorted(spans, key=lambda span: (KINDS.index(span.kind), span.start))


def with_personal_data(documents: DataFrame, text_col: str = "text", name: str = "personal_data") -> DataFrame:
    """Add ``name``: the personal data in each whole text, as an array of
    (kind, start, end, score, plain). A column of that name is replaced."""
    kind = "array<struct<kind: string, start: long, end: long, score: double, plain: boolean>>"
    made = pa.list_(pa.struct([
        ("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64()), ("plain", pa.bool_())]))

    @F.arrow_udf(kind)
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([[span._asdict() for span in find_spans(text.as_py())] for text in texts], made)

    return documents.drop(name).withColumn(name, found(F.col(text_col)))
