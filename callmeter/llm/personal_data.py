"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words settle doubtful ones.

A full e-mail address, an IP address, a card number with a right check digit and
a phone number with a country code speak for themselves.  Shorter card numbers,
phone numbers without a country code, bank accounts and social security numbers
get a score: what the form and the checksum are worth, more if a word such as
"card" or "call" stands nearby.  Those below the threshold are dropped.

Every pattern moves forward over a text, so that a text of one endless number or
word takes no longer than another of its length.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from callmeter.llm.words import text_slices

KINDS = ("email", "ip", "card", "phone", "iban", "ssn")
THRESHOLD = 0.6
NEARBY_WORD = 0.4
BEFORE, AFTER = 60, 30  # letters around a span in which a word counts as nearby

SPANS = "array<struct<kind:string,start:int,end:int,score:double,certain:boolean>>"
SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                ("score", pa.float64()), ("certain", pa.bool_())]))


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float = 1.0
    certain: bool = True


def digits_of(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def passes_mod97(account: str) -> bool:
    """Whether an international bank account number, letters read as 10 to 35, leaves 1 when divided by 97."""
    plain = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def is_issued_ssn(number: str) -> bool:
    """Social security numbers never have a part of zeros only, nor begin with 666 or 9."""
    area, group, serial = number.split("-")
    return area not in ("000", "666") and area < "900" and group != "00" and serial != "0000"


# -- spans that need no context --------------------------------------------------

_LOCAL = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield Span("email", start, domain.end())
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def certain_spans(text: str) -> list[Span]:
    """Addresses and numbers whose form and checks leave no doubt; matches of a kind never overlap."""
    found = list(find_emails(text))
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match.group().split(".")):
            found.append(Span("ip", *match.span()))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 16:
            digits = digits_of(match.group())
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(Span("card", *match.span()))
    for match in _PHONE.finditer(text):
        if 8 <= len(digits_of(match.group())) <= 15:
            found.append(Span("phone", *match.span()))
    return found


# -- spans that nearby words confirm ---------------------------------------------


class Rule(NamedTuple):
    """A doubtful kind: its form, its check, what both are worth, and the words that confirm it."""

    kind: str
    form: re.Pattern
    check: Callable[[str], bool]
    score: float
    words: frozenset[str]


RULES = (
    Rule("iban", re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}\b"), passes_mod97, 0.7,
         frozenset({"iban", "account", "bank", "konto", "compte", "cuenta"})),
    Rule("ssn", re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"), is_issued_ssn, 0.4,
         frozenset({"ssn", "social", "security"})),
    Rule("card", re.compile(r"(?<![0-9])[0-9](?:[ .-]?[0-9]){12,18}(?![0-9])"), lambda text: passes_luhn(digits_of(text)), 0.3,
         frozenset({"card", "credit", "debit", "visa", "mastercard", "amex", "karte", "kreditkarte", "carte", "tarjeta"})),
    Rule("phone", re.compile(r"(?<![0-9])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,14}(?![0-9])"), lambda text: True, 0.25,
         frozenset({"phone", "telephone", "tel", "call", "mobile", "cell", "fax", "telefon", "handy", "téléphone", "teléfono",
                    "móvil"})),
)
_WORD = re.compile(r"[^\W\d_]+")


def doubtful_spans(text: str, threshold: float = THRESHOLD) -> Iterator[Span]:
    """Spans whose check passes and whose score, with the words nearby, reaches ``threshold``."""
    for rule in RULES:
        for match in rule.form.finditer(text):
            start, end = match.span()
            nearby = text[max(0, start - BEFORE):start] + " " + text[end:end + AFTER]
            score = rule.score + NEARBY_WORD * (not rule.words.isdisjoint(_WORD.findall(nearby.lower())))
            if score >= threshold and rule.check(match.group()):
                yield Span(rule.kind, start, end, score, False)


def find_spans(text: str, threshold: float = THRESHOLD) -> list[Span]:
    """All spans of a text, by kind and start.  Where a doubtful one overlaps a better one, the better one stays."""
    spans = certain_spans(text)
    doubtful = sorted(doubtful_spans(text, threshold), key=lambda s: (-s.score, s.start))
    taken = bytearray(len(text) if doubtful else 0)
    for span in [*spans, *doubtful] if doubtful else []:
        if not span.certain:
            if any(taken[span.start:span.end]):
                continue
            spans.append(span)
        taken[span.start:span.end] = b"\1" * (span.end - span.start)
    return sorted(spans, key=lambda s: (KINDS.index(s.kind), s.start))


def _find_rows(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        spans = [[span._asdict() for span in find_spans(text or "", threshold)] for text in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, SPAN_TYPE)], ["doc_id", "spans"])


def find_personal_data(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Personal data in every whole text: ``doc_id, spans``, one row per input row.

    A span has its kind (one of ``KINDS``), start and end in code points, end
    excluded, its score, and whether it is ``certain`` without any context.  Null
    and empty texts have no spans, repeated rows are searched each, other columns
    are ignored, and an empty table gives an empty result.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        partial(_find_rows, threshold=threshold), f"doc_id long, spans {SPANS}")
