"""The Merkle manifest against a tree built in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from callmeter.llm import merkle

DOCS = "doc_id long, source string, lang string, n_chars long, text string, leaf string, row int"


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _leaf(row: tuple) -> str:
    values = [row[0], row[1], row[2], row[3], row[4]]
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(nodes: list[str]) -> tuple[str, list[str]]:
    """Root, and for each node the text of its proof."""
    at, proofs = list(range(len(nodes))), [""] * len(nodes)
    while len(nodes) > 1:
        for i, node in enumerate(at):
            proofs[i] += "".join(nodes[node ^ 1:(node ^ 1) + 1])
            at[i] = node // 2
        nodes = [_hash("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0], proofs


@pytest.fixture(scope="module")
def rows():
    """Made-up rows: one language over several blocks, some of one block, and rows of nulls and empty texts."""
    rows = [(i, "s", "en", i, f"text {i}", "clash", 1) for i in range(700)]
    rows += [(i, None, lang, None, text, None, None) for lang, n, text in
             [("de", 256, "ü"), ("fr", 257, ""), (None, 3, None), ("", 1, "x" * 300_000), ("é", 5, "")] for i in range(n)]
    return rows + [(None, None, None, None, None, None, None)]


def test_matches_plain_tree(spark, rows):
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    groups = {}
    for row in sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0] is not None, r[0] or 0)):
        groups.setdefault(row[2], []).append(row)
    trees = [_tree([_leaf(row) for row in group]) for group in groups.values()]
    root, upper = _tree([subroot for subroot, _ in trees])
    expected = {(row[0], row[2], _leaf(row), subroot, root, proof + top)
                for group, (subroot, proofs), top in zip(groups.values(), trees, upper) for row, proof in zip(group, proofs)}
    manifest = merkle.build_manifest(docs).withColumn("siblings", merkle.proof_text(F.col("siblings")))
    got = [tuple(row) for row in manifest.collect()]
    assert len(got) == len(rows) and set(got) == expected


def test_verification_finds_changed_missing_and_repeated_rows(spark):
    rows = [(i, "s", "en" if i % 3 else None, i, "text", None, None) for i in range(20)] + [(5, "s", "en", 5, "text", None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    copy = docs.filter("doc_id != 7").withColumn("text", F.when(F.col("doc_id") == 4, "Text").otherwise(F.col("text")))
    checked = merkle.verify_rows(copy, merkle.build_manifest(docs))
    assert checked.count() == 21
    assert sorted(r.doc_id for r in checked.filter("NOT verified").collect()) == [4, 7]
    assert checked.filter("verified AND folded_root != root").isEmpty()


def test_one_row_and_none(spark):
    docs = spark.createDataFrame([(1, None, None, None, None, None, None)], DOCS)
    row = merkle.build_manifest(docs).first()
    assert row.leaf == row.subroot == row.root == _leaf((1, None, None, None, None)) and row.siblings == []
    assert merkle.verify_rows(docs, merkle.build_manifest(docs.limit(0))).collect() == []
