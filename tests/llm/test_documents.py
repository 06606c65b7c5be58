"""Operators on documents, against plain Python readings of their rules on small made-up texts."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from callmeter.llm import best_fit, minhash_join, mixing, quality_rules

DOCS = "doc_id long, text string, source string, kept string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "ta") for b in ("pe", "so", "ti", "vu", "xa", "zo")]


def _text(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: near copies in a chain, exact copies, short, blank and null ones, a repeated row."""
    rng = random.Random(7)
    rows, n = [], 0
    for _ in range(12):
        words = _text(rng, 60).split()
        for edits in range(rng.randint(1, 6)):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "edit" + str(rng.randrange(1000))
            rows.append((n, " ".join(copy), f"s{n % 3}", "x"))
            n += 1
            words = copy if rng.random() < 0.5 else words
    odd = ["", None, " \t\n ", "two words", "TWO  words", "a b c d e", "A b c d e\n", "Ä b", "ä b", " ", rows[0][1].upper()]
    rows += [(n + i, text, None if i % 2 else "s1", None) for i, text in enumerate(odd)]
    rows += [rows[3], rows[3], (None, rows[5][1], "s0", None)]
    return spark.createDataFrame(rows, DOCS).repartition(4).cache()


def _split(text: str | None) -> list[str]:
    blanks = " \t\n\x0b\x0c\r"
    return "".join("\n" if c in blanks else c for c in text or "").replace("\n", " ").split(" ") if text else []


def _words(text: str | None) -> list[str]:
    return [w for w in _split(text) if w]


def _shingles(text: str | None) -> set[tuple[str, ...]]:
    words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in _words(text)]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(docs):
    rows = [r for r in docs.collect() if r.doc_id is not None]
    parent = {r.doc_id: r.doc_id for r in rows}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    sets = [(r.doc_id, _shingles(r.text)) for r in rows]
    for (a, x), (b, y) in itertools.combinations(sets, 2):
        if x and y and 100 * len(x & y) >= 75 * len(x | y):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    got = minhash_join.near_duplicates(docs).collect()
    assert len(got) == docs.count()
    sizes = dict(sets)
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sizes[r.doc_id]), root(r.doc_id), root(r.doc_id) == r.doc_id)
    kept = minhash_join.first_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in got if r.kept}


def test_long_posting_lists_give_the_same_groups(spark, monkeypatch):
    """Many nearly similar texts: comparing in blocks and in pairs must agree."""
    rng = random.Random(3)
    base = _text(rng, 80).split()
    rows = []
    for n in range(60):
        words = list(base)
        for at in rng.sample(range(80), rng.randint(2, 6)):
            words[at] = f"w{rng.randrange(10**6)}"
        rows.append((n, " ".join(words)))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    pairs = {r.doc_id: r.component_id for r in minhash_join.near_duplicates(table).collect()}
    monkeypatch.setattr(minhash_join, "CROWD", 4)
    monkeypatch.setattr(minhash_join, "BLOCK_DOCS", 6)
    assert {r.doc_id: r.component_id for r in minhash_join.near_duplicates(table).collect()} == pairs


def test_crowded_near_duplicates_take_few_jobs(spark):
    """Made-up texts, all nearly similar, more than are compared without their smallest member first."""
    rng = random.Random(3)
    rows = []
    for n in range(90):
        words = [f"b{i}" for i in range(80)]
        for at in rng.sample(range(80), rng.randint(2, 6)):
            words[at] = f"w{rng.randrange(10**6)}"
        rows.append((n, " ".join(words)))
    context = spark.sparkContext
    context.setJobGroup("crowded", "near duplicates of a crowded table")
    try:
        got = {r.doc_id: r.component_id for r in minhash_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    sets = [_shingles(text) for _, text in rows]
    linked = {n for a, b in itertools.combinations(range(90), 2) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) for n in (a, b)}
    assert linked and {n for n in got if list(got.values()).count(got[n]) > 1} == linked
    assert len(context.statusTracker().getJobIdsForGroup("crowded")) < 68


def _repeated(words: list[str]) -> int:
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in (i, i + 1, i + 2)}
    return len(covered)


def test_quality_counts_match_plain_python(spark, docs):
    """Texts with repeated windows and lines are made up for the test."""
    more = [(900, "a b c a b c a b c d"), (901, "x y z\nx y z\n\n\nx y z"), (902, "a a a a"), (903, "### $5 | <b>\n "), (904, "the of and " * 40)]
    table = docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    texts = sorted(((r.doc_id is None, r.doc_id, r.text or "") for r in table.collect()), key=str)
    got = sorted(quality_rules.judge_quality(table).collect(), key=lambda r: str((r.doc_id is None, r.doc_id)))
    assert len(got) == len(texts)
    by_id = {(i, t) for _, i, t in texts}
    counted = {(i, len(_words(t)), sum(map(len, _words(t))), sum(t.count(c) for c in "#*$%&|<>"),
                len(full := [x for x in t.split("\n") if _words(x)]) - len(set(full)), _repeated(_words(t))) for i, t in by_id}
    assert {tuple(r)[:6] for r in got} == counted
    for r in got:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.kept and r.base_failed)
    passing = quality_rules.passing(table)
    assert passing.columns == table.columns
    assert passing.count() == sum(r.kept for r in got)


def test_mix_meets_targets(spark):
    """Source a is short of text, so that its share is cut to three copies."""
    rng = random.Random(5)
    rows = [(n, _text(rng, rng.randint(1, 80)), s) for n, s in enumerate(["a"] * 40 + ["b"] * 900 + ["c"] * 900 + [None] * 200)]
    table = spark.createDataFrame(rows + [(5000, None, "b"), (5001, "", "zero")], "doc_id long, text string, source string")
    got = mixing.mix_sources(table, (5, 2, 1)).collect()
    source = {r[0]: r[2] for r in rows} | {5000: "b", 5001: "zero"}
    size = {s: sum(r["size"] for r in got if source[r.doc_id] == s) for s in set(source.values())}
    target, weight, total = {}, {"a": 5, "b": 2, "c": 1, "zero": 5, None: 2}, float(sum(size.values()))
    open_, left = set(size), total
    while True:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] >= 3 * size[s]}
        if not full:
            break
        target |= {s: 3.0 * size[s] for s in full}
        left -= sum(3.0 * size[s] for s in full)
        open_ -= full
    target |= share
    for s in size:
        mine = [r for r in got if source[r.doc_id] == s]
        assert all(abs(r.target - target[s]) < 1e-6 * total and r.source_size == size[s] for r in mine)
        assert abs(sum(r.taken for r in mine) - target[s]) <= 160
    assert all(r.taken in (0, r["size"], 2 * r["size"], 3 * r["size"]) for r in got)
    assert sorted(got) == sorted(mixing.mix_sources(table.repartition(7), (5, 2, 1)).collect())
    repeated = mixing.repeat_documents(table, (5, 2, 1))
    assert repeated.columns == table.columns
    counts = {r.doc_id: r["count"] for r in repeated.groupBy("doc_id").count().collect()}
    assert all(counts.get(r.doc_id, 0) * r["size"] == r.taken for r in got)


def test_packing_holds_every_word_once(spark):
    rng = random.Random(11)
    sizes = [rng.choice((0, 1, 5, 30, 90, 260)) for _ in range(400)]
    table = spark.createDataFrame([(n, " ".join(["w"] * k)) for n, k in enumerate(sizes)], "doc_id long, text string")
    rows = best_fit.pack_documents(table, (16, 64, 100)).collect()
    by_doc, by_bin = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append((r.first_word, r.n_words))
        by_bin.setdefault((r.sequence_id, r.sequence_words), []).append((r.offset, r.n_words))
    for n, k in enumerate(sizes):
        ends = [0, *itertools.accumulate(x[1] for x in sorted(by_doc.get(n, [])))]
        assert [x[0] for x in sorted(by_doc.get(n, []))] == ends[:-1] and ends[-1] == k
    assert len({b for b, _ in by_bin}) == len(by_bin)
    for (_, capacity), parts in by_bin.items():
        ends = [0, *itertools.accumulate(x[1] for x in sorted(parts))]
        assert [x[0] for x in sorted(parts)] == ends[:-1]
        assert capacity == min(c for c in (16, 64, 100) if c >= ends[-1])


@pytest.mark.parametrize("operator", [minhash_join.near_duplicates, quality_rules.judge_quality, mixing.mix_sources,
                                      best_fit.pack_documents])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], DOCS)).select(F.col("doc_id")).collect() == []
