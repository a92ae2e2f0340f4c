"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score.

Email addresses, IP addresses, payment cards (Luhn) and international phone numbers
are kept whenever they pass their checks.  Bank accounts (IBAN, mod-97) and phone
numbers without a country code are kept if their score, raised by words such as
"phone" close by, reaches :data:`LEAST_SCORE`.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import text_slices

#: In the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "local_phone")
LEAST_SCORE = 0.6
NEARBY = 40

#: Score of a confirmed span without further evidence, and words nearby that raise it.
EVIDENCE = {
    "email": (0.9, re.compile(r"e-?mail|contact|correo|courriel", re.I)),
    "ip": (0.6, re.compile(r"\bip\b|address|server|host", re.I)),
    "card": (0.8, re.compile(r"card|visa|credit|debit|karte|carte|tarjeta", re.I)),
    "phone": (0.7, re.compile(r"phone|\btel\b|call|mobile|\bfax\b|telefon|tel[eé]fono", re.I)),
    "iban": (0.8, re.compile(r"iban|account|bank|konto|compte|cuenta", re.I)),
    "local_phone": (0.4, re.compile(r"phone|\btel\b|call|mobile|\bfax\b|telefon|tel[eé]fono", re.I)),
}
MORE = 0.2

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: Everything an IP address or a card number can consist of, from its first digit on.
_NUMERIC = re.compile(r"[0-9][0-9. -]+")
# An attempt inside a run of digits fails where the one at its start has failed.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
_IBAN_START = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?= ?[A-Z0-9])")
_LOCAL_PHONE = re.compile(r"[0-9]{2,4}(?:[ .-][0-9]{2,4}){2,4}")

Span = tuple[str, int, int, float]


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(number: str) -> bool:
    """Whether the check digit of a card number is right."""
    digits = [int(c) for c in reversed(number)]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether the check digits of an international bank account number are right."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    floor, at = 0, text.find("@")
    while at >= 0:
        start = floor + len(text[floor:at].rstrip(_LOCAL_PART))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        floor = domain.end() if domain else at + 1
        at = text.find("@", floor)


def _iban(text: str, start: int) -> tuple[int, int] | None:
    """A confirmed account number at ``start``; following words are left off one by one."""
    found = _IBAN.match(text, start)
    part = found.group() if found else ""
    while len(part.replace(" ", "")) >= 15:
        if mod_97(part.replace(" ", "")):
            return start, start + len(part)
        part = part.rpartition(" ")[0]
    return None


def _numbers(text: str) -> Iterator[tuple[str, int, int]]:
    """Confirmed numbers: phones with a country code, IP addresses, cards and bank accounts."""
    for found in _PHONE.finditer(text):
        if 8 <= len(_digits(found.group())) <= 15:
            yield "phone", *found.span()
    for zone in _long_zones(text):
        for found in _IP.finditer(text, *zone):
            if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in found.group().split(".")):
                yield "ip", *found.span()
        for found in _CARD.finditer(text, *zone):
            if found.end() - found.start() >= 16 and 16 <= len(number := _digits(found.group())) <= 19 and luhn(number):
                yield "card", *found.span()
    for found in _IBAN_START.finditer(text):
        if account := _iban(text, found.start()):
            yield "iban", *account


def _long_zones(text: str) -> Iterator[tuple[int, int]]:
    """Where digits and their separators stand in runs that are long enough for any number looked for."""
    return (zone.span() for zone in _NUMERIC.finditer(text) if zone.end() - zone.start() >= 7)


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    for start, end in _emails(text):
        yield "email", start, end
    numbers = list(_numbers(text))
    yield from numbers
    # A phone number without a country code must not overlap what is confirmed.
    taken = sorted((start, end) for _, start, end in numbers)
    starts, reach = [start for start, _ in taken], [0, *accumulate((end for _, end in taken), max)]
    for zone in _long_zones(text):
        for found in _LOCAL_PHONE.finditer(text, *zone):
            if 8 <= len(_digits(found.group())) <= 15 and reach[bisect_left(starts, found.end())] <= found.start():
                yield "local_phone", *found.span()


def find_spans(text: str) -> list[Span]:
    """All personal data in a text as (kind, start, end, score), by kind and start, in code points."""
    spans = []
    for kind, start, end in _proposed(text):
        score, words = EVIDENCE[kind]
        if words.search(text, max(0, start - NEARBY), start) or words.search(text, end, end + NEARBY):
            score = min(1.0, score + MORE)
        if score >= LEAST_SCORE - 1e-9:
            spans.append((kind, start, end, score))
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def redact(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one."""
    parts, upto = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= upto:
            parts += [text[upto:start], f"<{kind}>"]
        upto = max(upto, end)
    return "".join([*parts, text[upto:]])


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])


def _search(redacted: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, column = batch.columns
            for first, last in text_slices(column):
                texts = column.slice(first, last - first).to_pylist()
                spans = [find_spans(t or "") for t in texts]
                made = [pa.array([t and redact(t, s) for t, s in zip(texts, spans)], pa.string())] if redacted else []
                lists = [[dict(zip(("kind", "start", "end", "score"), s)) for s in own] for own in spans]
                yield pa.RecordBatch.from_arrays(
                    [rows.slice(first, last - first), pa.array(lists, pa.list_(_SPAN)), *made],
                    ["row", "spans", "redacted"][:2 + redacted])
    return run


def personal_data(docs: DataFrame, text_column: str = "text", redacted: bool = False) -> DataFrame:
    """Find personal data in every whole text; optionally replace it.

    Returns the rows and columns of ``docs`` except the text, plus ``spans``: an array of
    ``kind, start, end, score`` in code points, end exclusive, ordered by kind
    (:data:`KINDS`) and start.  It replaces a column of that name.  With ``redacted``, a column ``redacted`` has the
    text with a placeholder for each span.  A null or empty text has no spans.
    """
    others = [c for c in docs.columns if c not in (text_column, "spans", "redacted")]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in others)).alias("row"), F.col(text_column).alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    found = rows.mapInArrow(_search(redacted),
                            f"row {kind}, spans array<struct<kind:string, start:long, end:long, score:double>>"
                            + ", redacted string" * redacted)
    return found.select("row.*", "spans", *["redacted"] * redacted)
