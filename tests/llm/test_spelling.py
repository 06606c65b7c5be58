"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from callmeter.llm import spelling

DOCS = "doc_id long, text string, word string, n long"


def _one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _expected(texts: list[str | None]) -> set[tuple]:
    lower = {c: c + 32 for c in range(65, 91)}
    counts = Counter(w.translate(lower) for text in texts for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {w: n for w, n in counts.items() if n >= 2 and len(w) >= 7}
    near = {w: [v for v in counts if _one_apart(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 10 * counts[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_matches_all_pairs(spark):
    """Made-up words over few letters, so that runs of one letter, shared beginnings and chains of forms occur."""
    rng = random.Random(3)
    words = {"".join(rng.choice("abÉé") for _ in range(rng.randint(6, 9))) for _ in range(250)}
    pool = [w for w in sorted(words) for _ in range(rng.choice([1, 2, 3, 30, 400]))]
    pool += ["chainaa"] * 3 + ["chainab"] * 40 + ["chainbb"] * 500
    rng.shuffle(pool)
    texts = [" ".join(pool[i:i + 50]) + "." for i in range(0, len(pool), 50)]
    texts += [None, "", " 12 ", "aaaaaaa" * 2000 + " x", "aaaaaaa" * 2000 + "b", texts[0], texts[0].upper()]
    docs = spark.createDataFrame([(i % 9, text, "clash", 1) for i, text in enumerate(texts)], DOCS).repartition(4)
    got = [tuple(row) for row in spelling.group_spellings(docs).collect()]
    expected = _expected(texts)
    assert len(got) == len(set(got)) and set(got) == expected
    assert any(form and form != root for _, form, root, *_ in expected)


def test_word_without_neighbours_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "Lonelyword lonelyword", None, None)], DOCS)
    assert [tuple(r) for r in spelling.group_spellings(docs).collect()] == [("lonelyword", None, "lonelyword", 2, 0, None)]
    assert spelling.group_spellings(docs.limit(0)).collect() == []
