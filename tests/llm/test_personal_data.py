"""Personal data against the plain patterns; every number and address here is made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from callmeter.llm import personal_data


def _plain(text: str) -> list[tuple[str, int, int]]:
    """Leftmost matches of the plain patterns, without any short cut."""
    def luhn(digits: str) -> bool:
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    def digits(match: re.Match) -> str:
        return re.sub("[^0-9]", "", match.group())

    spans = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    spans += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(part) <= 255 for part in m.group().split("."))]
    spans += [("card", *m.span()) for m in re.finditer(r"[0-9]([ -]?[0-9])+", text)
              if 16 <= len(digits(m)) <= 19 and luhn(digits(m))]
    return spans + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 8 <= len(digits(m)) <= 15]


def test_certain_spans_equal_plain_patterns():
    rng = random.Random(5)
    for alphabet in ("a1.@+-( )é9_4", "0123456789 -", "12. 0@a"):
        for _ in range(8000):
            text = "".join(rng.choice(alphabet) for _ in range(rng.randrange(40)))
            assert [span[:3] for span in personal_data.certain_spans(text)] == _plain(text), text


@pytest.mark.parametrize("text,expected", [
    ("my card 3782 822463 10005 please", [("card", "3782 822463 10005")]),
    ("item 3782 822463 10005 please", []),
    ("my card 3782 822463 10006 please", []),
    ("Call me: 555-123-4567 today", [("phone", "555-123-4567")]),
    ("part 555-123-4567 sold", []),
    ("GB82 WEST 1234 5698 7654 32", [("iban", "GB82 WEST 1234 5698 7654 32")]),
    ("GB82 WEST 1234 5698 7654 33", []),
    ("his social security number 078-05-1120", [("ssn", "078-05-1120")]),
    ("his social security number 666-05-1120", []),
    ("call +1 (555) 123-4567 or x.y@example.org", [("email", "x.y@example.org"), ("phone", "+1 (555) 123-4567")]),
])
def test_checks_and_context(text, expected):
    assert [(s.kind, text[s.start:s.end]) for s in personal_data.find_spans(text)] == expected


def test_rows_of_any_kind(spark):
    long = "9" * 200_000 + "a" * 200_000 + " é a@b.cd"
    rows = [(1, "é a@b.cd 1.2.3.4", "x"), (1, "é a@b.cd 1.2.3.4", "x"), (2, None, None), (None, "", "x"), (3, long, "x"),
            (4, "@" * 100_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = sorted(((r.doc_id or 0, [(s.kind, s.start, s.end) for s in r.spans])
                    for r in personal_data.find_personal_data(docs).collect()))
    twice = (1, [("email", 2, 8), ("ip", 9, 16)])
    assert found == [(0, []), twice, twice, (2, []), (3, [("email", 400_003, 400_009)]), (4, [])]
    assert personal_data.find_personal_data(docs.limit(0)).collect() == []
