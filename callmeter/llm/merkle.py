"""Merkle manifest of a table: one hash for all rows, and for each row a short proof that it belongs there.

Every row becomes a leaf, the SHA-256 of its fields.  The leaves of a group, in
order of their key, are hashed run by run into parents, those into theirs, up to
the group's root; the group roots form the top of the tree in the same way.

A level of the tree is one string of hexadecimal digests, so parents are hashes of
fixed-width substrings, and what stands left and right of a digest within its run
are its siblings.  No string holds a whole level: aligned blocks of ``WIDTH`` leaves
are hashed apart, and their roots are the leaves of the next turn.  A turn leaves
one row in ``WIDTH``, so a few turns reach the root of any table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from callmeter.llm.components import stored
from callmeter.operators.ranking import with_positions

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
DIGEST = 64  # hexadecimal digits of a SHA-256
RUN = 2  # digests under one parent
HEIGHT = 8  # levels hashed in one turn
WIDTH = RUN ** HEIGHT  # leaves of a block
SIBLINGS = "array<struct<left:string,right:string>>"


def hash_row(fields: tuple[str, ...]) -> Column:
    """SHA-256 of the fields: each as its length in bytes, a colon and its text, or ``-`` if it is null."""
    texts = [F.col(field).cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts]), 256)


def _digests(level: Column, start: Column, count: Column) -> Column:
    """``count`` digests of a level from number ``start`` (from 0), fewer at its end."""
    return F.substr(level, start * DIGEST + 1, F.greatest(count, F.lit(0)) * DIGEST)


def _parents(level: Column) -> Column:
    runs = F.ceil(F.length(level) / (DIGEST * RUN)).cast("int")
    return F.array_join(F.transform(F.sequence(F.lit(0), runs - 1),
                                    lambda run: F.sha2(_digests(level, run * RUN, F.lit(RUN)), 256)), "")


def _levels(leaves: Column, block: Column) -> Column:
    """All levels above a block's leaves, theirs first.

    A block is hashed ``HEIGHT`` times, even where one digest is left, because it
    has neighbours.  Only a group's first block may end the group: it stops at one.
    """
    def next_level(levels: Column, _: Column) -> Column:
        top = F.element_at(levels, -1)
        return F.when((block == 0) & (F.length(top) <= DIGEST), levels).otherwise(F.concat(levels, F.array(_parents(top))))

    return F.aggregate(F.sequence(F.lit(1), F.lit(HEIGHT)), F.array(leaves), next_level)


def _siblings(levels: Column, at: Column) -> Column:
    """What stands left and right of leaf ``at`` and of each node above it, within their runs."""
    def flanks(level: Column, height: Column) -> Column:
        node = F.floor(at / F.pow(F.lit(RUN), height)).cast("int")
        first = node - node % RUN
        return F.struct(_digests(level, first, node - first).alias("left"),
                        _digests(level, node + 1, first + RUN - 1 - node).alias("right"))

    return F.transform(F.slice(levels, 1, F.size(levels) - 1), flanks)


def _blocks(nodes: DataFrame, group: list[str]) -> DataFrame:
    """Hash numbered nodes block by block: the members of every block, its levels and its root."""
    block = F.floor(F.col("position") / WIDTH).alias("block")
    members = F.array_sort(F.collect_list(F.struct("position", "digest", "row"))).alias("members")
    leaves = F.array_join(F.transform("members", lambda member: member["digest"]), "")
    return stored(nodes.groupBy(*group, block).agg(members)
                  .withColumn("levels", _levels(leaves, F.col("block")))
                  .withColumn("top", F.element_at("levels", -1)))


def _fold_up(nodes: DataFrame, group: list[str]) -> DataFrame:
    """Root of every group, and the siblings of every node on the way there: ``group, row, digest, root, siblings``."""
    blocks = _blocks(nodes, group)
    if blocks.filter("block > 0").isEmpty():
        above = blocks.select(*group, "block", "members", "levels", F.col("top").alias("root"),
                              F.array().cast(SIBLINGS).alias("higher"))
    else:
        tops = _fold_up(blocks.select(*group, F.col("block").alias("position"), F.col("top").alias("digest"),
                                      F.struct("block").alias("row")), group)
        tops = tops.select(*[F.col(c).alias(f"of_{c}") for c in group], F.col("row.block").alias("of_block"), "root",
                           F.col("siblings").alias("higher"))
        same = reduce(lambda x, y: x & y, [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in group],
                      F.col("block") == F.col("of_block"))
        above = blocks.join(tops, same)
    rows = F.transform("members", lambda member: F.struct(
        member["row"].alias("row"), member["digest"].alias("digest"),
        _siblings(F.col("levels"), (member["position"] % WIDTH).cast("int")).alias("siblings")))
    return above.select(*group, "root", "higher", F.explode(rows).alias("node")).select(
        *group, "node.row", "node.digest", "root", F.concat("node.siblings", "higher").alias("siblings"))


def _numbered(nodes: DataFrame, order: list[Column], group: list[str]) -> DataFrame:
    numbered = with_positions(nodes, order, group, groups_are_few=False)
    return numbered.withColumn("position", F.col("position") - 1)


def build_manifest(docs: DataFrame, fields: tuple[str, ...] = FIELDS, key: str = "doc_id", group: str = "lang") -> DataFrame:
    """Hash tree over all rows: ``key, group, leaf, subroot, root, siblings``, one row per input row.

    Rows of a group are ordered by key, equal keys by their leaf, null first;
    groups by their name in UTF-8 bytes, null first.  ``siblings`` lists the digests left and right of
    the row's node on every level up to the root.  Null and empty fields give
    different leaves, other columns are ignored, and an empty table gives an
    empty manifest.
    """
    leaves = stored(docs.select(F.struct(F.col(key).alias("key")).alias("row"), F.col(group).cast("string").alias("group"),
                                hash_row(fields).alias("digest")))
    ordered = _numbered(leaves, [F.col("row.key").asc_nulls_first(), F.col("digest").asc()], ["group"])
    low = stored(_fold_up(ordered, ["group"]))
    tops = low.groupBy("group").agg(F.first("root").alias("digest")).select(F.struct("group").alias("row"), "digest")
    high = _fold_up(_numbered(tops, [F.col("row.group").asc_nulls_first()], []), [])
    high = high.select(F.col("row.group").alias("of"), F.col("root").alias("whole"), F.col("siblings").alias("higher"))
    return low.join(high, F.col("group").eqNullSafe(F.col("of"))).select(
        F.col("row.key").alias(key), F.col("group").alias(group), F.col("digest").alias("leaf"), F.col("root").alias("subroot"),
        F.col("whole").alias("root"), F.concat("siblings", "higher").alias("siblings"))


def proof_text(siblings: Column) -> Column:
    """The digests of a proof in one string, level by level, from left to right."""
    return F.array_join(F.transform(siblings, lambda level: F.concat(level["left"], level["right"])), "")


def fold_proof(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf leads to with the siblings of its proof."""
    return F.aggregate(siblings, leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def verify_rows(docs: DataFrame, manifest: DataFrame, fields: tuple[str, ...] = FIELDS, key: str = "doc_id") -> DataFrame:
    """Check a copy of the table against its manifest: the manifest with ``folded_root`` and ``verified``.

    Every row of the copy is hashed again and folded with the siblings that the
    manifest holds for its key.  A key without a row in the copy fails.  Where a
    key has several rows, the smallest of their leaves is checked, so that equal
    rows pass and different ones under one key fail, all but one.
    """
    found = docs.select(F.col(key).alias("found_key"), hash_row(fields).alias("found")).groupBy("found_key").agg(
        F.min("found").alias("found"))
    checked = manifest.join(found, F.col(key).eqNullSafe(F.col("found_key")), "left").drop("found_key")
    return (checked.withColumn("folded_root", fold_proof(F.col("found"), F.col("siblings"))).drop("found")
            .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))))
