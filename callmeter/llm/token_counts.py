"""Tokens of a text under a unigram vocabulary, counted without making them.

An Aho-Corasick automaton finds every vocabulary piece in the distinct words of
a batch.  Dynamic programming keeps, for each end, the best score and how many
pieces it took; no path is stored.  Ties and unknown letters follow the common
unigram tokenizer: the earlier start wins a tie, a letter that is no piece
itself costs 10 more than the rarest piece, and unknown letters in a row are one
token.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from callmeter.llm.words import split_words, text_slices

SPACE = "▁"
UNKNOWN_PENALTY = 10.0


def ranked_vocabulary(model_file: str) -> dict[str, float]:
    """Unigram scores for the pieces of a tokenizer model that lists them by rank.

    By Zipf's law the chance of a piece falls with its rank, which gives its
    log-probability up to a constant.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    plain = [i for i in range(model.get_piece_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    plain.sort(key=lambda i: (-model.get_score(i), i))
    total = math.log(sum(1 / rank for rank in range(1, len(plain) + 1)))
    return {model.id_to_piece(i): -math.log(rank) - total for rank, i in enumerate(plain, 1)}


def build_automaton(vocabulary: Mapping[str, float]) -> ahocorasick.Automaton:
    """Automaton that yields ``(length, score)`` for every piece found."""
    automaton = ahocorasick.Automaton()
    for piece, score in vocabulary.items():
        if piece:
            automaton.add_word(piece, (len(piece), score))
    automaton.make_automaton()
    return automaton


def count_pieces(word: str, automaton: ahocorasick.Automaton, unknown: float) -> int:
    """Tokens of one word, which starts with the space sign."""
    size = len(word)
    found: list[list[tuple[int, float]]] = [[] for _ in word]
    for end, match in automaton.iter(word):
        found[end].append(match)
    best, pieces, open_unknown = [0.0] * (size + 1), [0] * (size + 1), [False] * (size + 1)
    for end in range(1, size + 1):
        top, single = -math.inf, False
        for length, score in found[end - 1]:
            start = end - length
            single = single or length == 1
            total = score + best[start]
            if total > top:
                top, count = total, pieces[start] + 1
                is_unknown = False
        if not single and unknown + best[end - 1] > top:
            top, count, is_unknown = unknown + best[end - 1], pieces[end - 1] + (not open_unknown[end - 1]), True
        best[end], pieces[end], open_unknown[end] = top, count, is_unknown
    return pieces[size]


def _count_rows(batches: Iterator[pa.RecordBatch], vocabulary: Mapping[str, float]) -> Iterator[pa.RecordBatch]:
    automaton, unknown = build_automaton(vocabulary), min(vocabulary.values()) - UNKNOWN_PENALTY
    for batch in text_slices(batches):
        words = split_words(batch.column(1))
        used = np.unique(words.codes)
        each = np.zeros(len(words.vocabulary), np.int64)
        each[used] = [count_pieces(SPACE + word, automaton, unknown) for word in words.vocabulary.take(pa.array(used)).to_pylist()]
        sums = np.concatenate([[0], np.cumsum(each[words.codes])])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(words.offsets)), pa.array(np.diff(sums[words.offsets]))],
                                         ["doc_id", "n_words", "n_tokens"])


def count_tokens(docs: DataFrame, vocabulary: Mapping[str, float]) -> DataFrame:
    """Count the tokens of every whole text under ``vocabulary`` (piece to log-probability).

    Returns one row ``doc_id, n_words, n_tokens`` per input row.  Any white
    space separates words, and each word carries the space sign before it.  Null
    and blank texts have no tokens; repeated rows are counted each; other
    columns are ignored; an empty table gives an empty result.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        partial(_count_rows, vocabulary=dict(vocabulary)), "doc_id long, n_words long, n_tokens long")
