"""Near-duplicate documents by an inverted join over signature coordinates.

A document is the set of its word shingles.  Its signature holds, for each of
several hash functions, the least hash of the set; two documents agree in a
coordinate with a chance equal to their similarity.  Documents are posted under
a few coordinates at a time, those that share a posting list are compared, and
the full shingle sets decide.

What keeps the join small:

* Documents with equal sets form one class, and one of them stands for it.
* Posting lists are merged by their smallest member, so that documents that
  share many lists meet once or a few times, not once for each list.
* In a crowded group every document is first compared with the smallest member
  alone.  Those similar to it are not compared with each other.
* The rest is compared block by block, and a task returns no more links than
  its documents need to stay connected.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from callmeter.llm.components import connected_components, stored
from callmeter.llm.words import hash_words, mix, split_words, text_slices

STEP = np.uint64(0x9E3779B97F4A7C15)
BLOCK = 4096
CROWD = 64
BLOCK_DOCS, BLOCK_SHINGLES = 512, 1 << 18


@dataclass(frozen=True)
class JoinSettings:
    """Documents that agree in all ``joint`` coordinates of one posting key are compared.

    The coordinates make ``coordinates / joint`` keys.  At a similarity of
    exactly 0.75 two documents share none of 32 keys about once in forty
    million pairs.
    """

    shingle_words: int = 5
    similarity_pct: int = 75
    coordinates: int = 96
    joint: int = 3
    seed: int = 20260401


def _sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    lower = pc.ascii_lower(texts)
    words = split_words(lower)
    hashes = mix(hash_words(words.vocabulary))[words.codes]
    for start, stop in zip(words.offsets[:-1], words.offsets[1:]):
        own = hashes[start:stop]
        if len(own) < width:
            own = np.concatenate([own, np.zeros(width - len(own), np.uint64)]) if len(own) else own
        count = max(0, len(own) - width + 1)
        shingles = np.zeros(count, np.uint64)
        for j in range(width if count else 0):
            shingles = mix(shingles * STEP + own[j:j + count])
        shingles.sort()
        yield shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])] if count else shingles


def _signature(shingles: np.ndarray, factors: np.ndarray, joint: int) -> np.ndarray:
    """Posting keys of a set: the least hashes of ``joint`` coordinates each, with the key's number."""
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), BLOCK):
        block = shingles[start:start + BLOCK]
        least = np.minimum(least, (factors[:, None] * block[None, :]).min(axis=1))
    keys = np.arange(len(factors) // joint, dtype=np.uint64)
    for column in least[:len(keys) * joint].reshape(-1, joint).T:
        keys = mix(keys * STEP + column)
    return keys.view(np.int64)


def _signature_rows(batches: Iterator[pa.RecordBatch], settings: JoinSettings) -> Iterator[pa.RecordBatch]:
    factors = np.random.default_rng(settings.seed).integers(0, 2**63, settings.coordinates, np.uint64) * np.uint64(2) + np.uint64(1)
    for batch in text_slices(batches):
        sizes, prints, keys = [], [], []
        for shingles in _sets(batch.column(1), settings.shingle_words):
            sizes.append(len(shingles))
            prints.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
            keys.append(_signature(shingles, factors, settings.joint) if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
             pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_print", "keys"])


def _set_rows(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        sets = [s.view(np.int64) for s in _sets(batch.column(1), width)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"])


def _groups(classes: DataFrame) -> DataFrame:
    """Rows ``head, node``: each class with the smallest members of the posting lists that it shares."""
    posts = classes.select("node", F.explode("keys").alias("key"))
    heads = posts.groupBy("key").agg(F.min("node").alias("head"), F.count("*").alias("posted")).filter("posted > 1")
    return posts.join(heads, "key").select("head", "node").distinct()


def _similar(one: str, two: str, similarity_pct: int) -> Column:
    common = F.size(F.array_intersect(one, two))
    return 100 * common >= similarity_pct * (F.size(one) + F.size(two) - common)


def _members(groups: DataFrame, sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Rows ``head, node, shingles, near``; ``near`` marks members of crowded groups that are similar to the head."""
    crowded = groups.groupBy("head").agg(F.count("*").alias("members")).filter(F.col("members") > CROWD)
    heads = (sets.join(crowded, F.col("doc_id") == F.col("head")).groupBy("head")
             .agg(F.min("shingles").alias("head_set")))
    near = F.coalesce(_similar("shingles", "head_set", settings.similarity_pct), F.lit(False))
    return (groups.join(sets, F.col("node") == F.col("doc_id")).join(heads, "head", "left")
            .select("head", "node", "shingles", near.alias("near")))


def _common(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections between two lists of sets."""
    rows = np.repeat(np.arange(len(left) + len(right)), [len(x) for x in (*left, *right)])
    codes, seen = np.unique(np.concatenate([*left, *right]), return_inverse=True, return_counts=True)[1:]
    place = np.where(seen > 1, np.cumsum(seen > 1) - 1, -1)[codes]
    order = np.argsort(place, kind="stable")[np.count_nonzero(place < 0):]
    rows, place = rows[order], place[order]
    total = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(place[-1]) + 1 if len(place) else 0, BLOCK):
        part = slice(*np.searchsorted(place, [start, start + BLOCK]))
        holds = np.zeros((len(left) + len(right), min(BLOCK, int(place[-1]) + 1 - start)), np.float32)
        holds[rows[part], place[part] - start] = 1
        total += holds[:len(left)] @ holds[len(left):].T
    return total


def _spanning(similar: np.ndarray) -> tuple[list[int], list[int]]:
    """Rows and columns of as few entries of a link matrix as keep everything connected."""
    rows, columns = [], []
    open_rows, open_columns = similar.any(axis=1), similar.any(axis=0)
    while open_rows.any():
        todo = [int(open_rows.argmax())]
        open_rows[todo] = False
        while todo:
            row = todo.pop()
            for column in np.flatnonzero(similar[row] & open_columns).tolist():
                open_columns[column] = False
                more = np.flatnonzero(similar[:, column] & open_rows).tolist()
                open_rows[more] = False
                rows += [row, *more]
                columns += [column] * (1 + len(more))
                todo += more
    return rows, columns


def _block_links(docs: pa.Table, similarity_pct: int) -> pa.Table:
    """Links between the documents of two blocks, or within one."""
    slots, nodes = docs["slot"].to_numpy(), docs["node"].to_numpy()
    shingles = docs["shingles"].combine_chunks()
    cuts, flat = shingles.offsets.to_numpy(), shingles.values.to_numpy()
    one, two = np.flatnonzero(slots == docs["low"][0].as_py()), np.flatnonzero(slots == docs["high"][0].as_py())
    left, right = ([flat[cuts[i]:cuts[i + 1]] for i in side] for side in (one, two))
    common = _common(left, right)
    union = np.array([len(x) for x in left])[:, None] + np.array([len(x) for x in right])[None, :] - common
    rows, columns = _spanning(100 * common >= similarity_pct * union)
    return pa.table({"a": pa.array(nodes[one[rows]], pa.int64()), "b": pa.array(nodes[two[columns]], pa.int64())})


def _block_pairs(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Links within groups, other than between two documents that are both near the head.

    Members are dealt into blocks of bounded size, first those that are not
    near the head, and every two blocks that can hold a new link meet in a task.
    """
    share = F.size("shingles") / BLOCK_SHINGLES + 1 / BLOCK_DOCS
    blocks = (members.groupBy("head").agg(
        F.ceil(F.sum(F.when(~F.col("near"), share).otherwise(0.0))).alias("far_blocks"),
        F.ceil(F.sum(F.when(F.col("near"), share).otherwise(0.0))).alias("near_blocks"))
        .filter("far_blocks > 1 or near_blocks > 0"))
    far, near = F.coalesce("far_blocks", F.lit(1)), F.coalesce("near_blocks", F.lit(0))
    slot = F.when(F.col("near"), far + F.pmod(F.xxhash64("node"), near)).otherwise(F.pmod(F.xxhash64("node"), far))
    others = F.when(F.col("near"), far).otherwise(far + near)
    met = (members.join(blocks, "head", "left").filter(far > 0)
           .select("head", "node", "shingles", slot.alias("slot"), F.explode(F.sequence(F.lit(0).cast("long"), others - 1)).alias("other"))
           .select("head", F.least("slot", "other").alias("low"), F.greatest("slot", "other").alias("high"), "slot", "node", "shingles"))
    return met.groupBy("head", "low", "high").applyInArrow(
        lambda docs: _block_links(docs, settings.similarity_pct), "a long, b long")


def near_duplicates(docs: DataFrame, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """Group the documents whose shingle sets are similar, directly or through others.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per input row: ``doc_id, n_shingles, component_id, kept``, where
    ``component_id`` is the smallest ``doc_id`` of the group and ``kept`` marks
    that document.  Upper case A-Z counts as lower case.  A text with fewer
    words than a shingle is one shingle; a null or blank text has none and
    links with nothing.  Rows that share a ``doc_id`` are one document, linked
    wherever one of its texts is.  A row without ``doc_id`` is kept, alone,
    with a null ``component_id``.  An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = stored(texts.mapInArrow(partial(_signature_rows, settings=settings),
                                     "doc_id long, n_shingles long, set_print binary, keys array<long>"))
    usable = signed.filter("doc_id is not null and n_shingles > 0")
    classes = stored(usable.groupBy("set_print").agg(F.min("doc_id").alias("node"), F.any_value("keys").alias("keys")))
    groups = stored(_groups(classes))
    # Texts are read once more for the full sets of the documents that share a posting list.
    sets = stored(texts.join(groups.select("node").distinct(), F.col("doc_id") == F.col("node"), "left_semi").mapInArrow(
        partial(_set_rows, width=settings.shingle_words), "doc_id long, shingles array<long>").filter(F.size("shingles") > 0))
    members = stored(_members(groups, sets, settings))
    links = members.filter("near").select(F.col("head").alias("a"), F.col("node").alias("b"))

    copies = usable.join(classes.select("set_print", "node"), "set_print").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    found = connected_components(links.union(_block_pairs(members, settings)).union(copies))
    component = F.coalesce("component", "doc_id")
    return (signed.select("doc_id", "n_shingles").join(found, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))


def first_of_each(docs: DataFrame, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` keeps, with all their columns."""
    dropped = near_duplicates(docs, settings).filter("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
