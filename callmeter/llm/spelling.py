"""Spelling variants: the words one letter away from each word, and its common form.

The distinct words form two tries, one of the words read forward and one of the
words read backward, and every trie node has a number.  A word with one position
skipped is then a pair of integers: the node of the letters before it and the
node of those after it.  Two words with an equal pair differ in that letter only.
A word split between two letters gives a pair, too, which equals that of a word
with one more letter there.  Joining these pairs finds all neighbours and nothing
else, so no two words are ever compared letter by letter.

A pair is shared by at most as many words as there are letters, which bounds the
work for each, however common a beginning or an ending is.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial
from os.path import commonprefix
import string

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from callmeter.llm.components import stored

LETTERS = r"[A-Za-z\x{C0}-\x{FF}]"
# How a pair arose: by skipping a letter, by skipping one that its left neighbour does not equal, by splitting.
SKIPPED, SKIPPED_FIRST, SPLIT = 0, 1, 2
PARTITION_BITS = 40


def count_words(docs: DataFrame, shortest: int = 7, fewest: int = 2) -> DataFrame:
    """``word, n`` for the words of all texts with ``shortest`` letters or more that occur ``fewest`` times or more.

    Words are whole runs of Latin letters, A-Z in lower case.
    """
    run = F.explode(F.regexp_extract_all(F.col("text").cast("string"), F.lit(f"({LETTERS}{{{shortest},}})")))
    lower = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    return (docs.select(run.alias("run")).groupBy(lower.alias("word")).agg(F.count("*").alias("n"))
            .filter(F.col("n") >= fewest))


def _number_nodes(batches: Iterator[pa.RecordBatch], column: str, name: str,
                  shared: Mapping[str, int]) -> Iterator[pa.RecordBatch]:
    previous, path, last = "", [0], 0
    for batch in batches:
        paths = []
        for word, part in zip(batch[column].to_pylist(), batch["part"].to_pylist()):
            del path[len(commonprefix([previous, word])) + 1:]
            last = last or (part + 1) << PARTITION_BITS
            for end in range(len(path), len(word) + 1):
                node = shared.get(word[:end])
                if node is None:
                    node = last = last + 1
                path.append(node)
            paths.append(list(path))
            previous = word
        yield batch.append_column(name, pa.array(paths, pa.list_(pa.int64())))


def number_trie(words: DataFrame, column: str, name: str) -> DataFrame:
    """Add the trie nodes on the path of every distinct word of ``column``, from the root (0) to its end.

    Each task numbers the nodes of a stretch of the sorted words.  Only the
    beginnings of a stretch's first word can belong to two stretches; those are
    numbered beforehand.  One word a partition comes to the driver for that.
    """
    parts = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = stored(words.repartitionByRange(parts, column).sortWithinPartitions(column)
                     .withColumn("part", F.spark_partition_id()))
    firsts = [row[0] for row in ordered.groupBy("part").agg(F.min(column)).select(f"min({column})").collect()]
    beginnings = sorted({word[:end] for word in firsts for end in range(1, len(word) + 1)})
    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in ordered.schema)
    return ordered.mapInArrow(
        partial(_number_nodes, column=column, name=name, shared={text: i for i, text in enumerate(beginnings, 1)}),
        f"{schema}, {name} array<long>").drop("part")


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for every two of the distinct ``words(word, n)`` that are one letter apart, both ways."""
    forward = number_trie(words.select("word", "n"), "word", "before")
    both = number_trie(forward.withColumn("backward", F.reverse("word")), "backward", "after")
    size = F.length("word")

    def letter(at):
        return F.substr(F.col("word"), at, F.lit(1))

    def pair(at, after, kind):
        return F.struct(F.get("before", at).alias("head"), F.get("after", after).alias("tail"), kind.alias("kind"))

    pairs = F.concat(
        F.transform(F.sequence(F.lit(0), size - 1), lambda i: pair(
            i, size - 1 - i, F.when((i > 0) & (letter(i) == letter(i + 1)), SKIPPED).otherwise(SKIPPED_FIRST))),
        F.transform(F.sequence(F.lit(0), size), lambda i: pair(i, size - i, F.lit(SPLIT))))
    keyed = both.select("word", "n", F.explode(pairs).alias("pair")).select("word", "n", "pair.*")
    a, b = keyed.alias("a"), keyed.alias("b")
    replaced = (F.col("a.kind") != SPLIT) & (F.col("b.kind") != SPLIT)
    inserted = F.col("a.kind") + F.col("b.kind") == SKIPPED_FIRST + SPLIT
    links = a.join(b, (F.col("a.head") == F.col("b.head")) & (F.col("a.tail") == F.col("b.tail"))
                   & (F.col("a.word") < F.col("b.word")) & (replaced | inserted))
    return links.select(F.explode(F.array(
        F.struct(F.col("a.word").alias("word"), F.col("b.word").alias("near"), F.col("b.n").alias("near_n")),
        F.struct(F.col("b.word").alias("word"), F.col("a.word").alias("near"), F.col("a.n").alias("near_n")),
    )).alias("link")).select("link.*")


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``forms(word, form)``: the last form reached by going from form to form.

    Every turn doubles the steps taken.  A form is several times as frequent as
    its word, so few steps are ever needed and none leads back.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(onward, "root", "left").select("word", "root", "next"))
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.filter("next IS NOT NULL").isEmpty():
            return roots


def group_spellings(docs: DataFrame, shortest: int = 7, fewest: int = 2, dominance: int = 10) -> DataFrame:
    """Words of all texts with their common form, as ``word, form, root, n, n_near, form_n``.

    ``n`` counts the word and ``n_near`` the words one inserted, deleted or
    replaced letter away.  ``form`` is the most frequent of those (of equal ones
    the first in code-point order) if it is at least ``dominance`` times as
    frequent as the word, else null, and ``form_n`` its count.  ``root`` is the
    last form reached from form to form, or the word itself.

    Null and empty texts have no words, repeated rows count each, other columns
    are ignored, and an empty table gives an empty result.
    """
    words = stored(count_words(docs, shortest, fewest))
    best = (near_words(words).groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")))
    form_n = -F.col("best.rank")
    dominant = form_n >= dominance * F.col("n")
    judged = stored(words.join(best, "word", "left").select(
        "word", F.when(dominant, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(dominant, form_n).alias("form_n")))
    roots = follow_forms(judged.filter("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
