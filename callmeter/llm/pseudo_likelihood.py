"""Score documents by how well each word is predicted from both its sides.

A small network reads two words to the left and two to the right of a hidden
word and predicts it; the sum of the log-probabilities is the text's masked
pseudo-likelihood.  Words are hashed into buckets.  A bucket is predicted in two
steps, its class and then the bucket among the members of that class,
both from the words beside it, so that probabilities sum to one at little cost.

Counts and training both cover the whole corpus.  Every task trains a copy of
the same first network on its own texts, and the copies are averaged by the
words they have seen.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from callmeter.llm.words import hash_words, mix, split_words, text_slices

SIDES = (-2, -1, 1, 2)
BATCH = 4096
SCORED = 16384  # words scored at once
FAN_IN = 64


@dataclass(frozen=True)
class NetworkSettings:
    """The network's size is fixed, whatever the corpus holds."""

    buckets: int = 8192
    classes: int = 64
    units: int = 16
    rate: float = 0.5
    seed: int = 20260401


@dataclass(frozen=True)
class Model:
    """``slots`` numbers the buckets class by class; ``weights`` holds all parameters in one vector, see ``_parts``."""

    settings: NetworkSettings
    slots: np.ndarray
    weights: np.ndarray


def _members(s: NetworkSettings) -> int:
    """Slots of each class; some may stay empty."""
    return -(-s.buckets // s.classes)


def _parts(weights: np.ndarray, s: NetworkSettings) -> list[np.ndarray]:
    """Views of one word table per side (with a row for "no word"), and of the output matrix and offsets of classes and of members."""
    shapes = [(len(SIDES), s.buckets + 1, s.units), (s.units, s.classes), (s.classes,), (s.classes, s.units, _members(s)), (s.classes, _members(s))]
    cuts = np.cumsum([np.prod(shape) for shape in shapes])
    return [part.reshape(shape) for part, shape in zip(np.split(weights, cuts[:-1]), shapes)]


def _first_weights(s: NetworkSettings, counts: np.ndarray | None = None) -> np.ndarray:
    """Before training, every class and member has its share of ``counts``, which are given by slot."""
    size = len(SIDES) * (s.buckets + 1) * s.units + (s.units + 1) * s.classes * (1 + _members(s))
    weights = np.random.default_rng(s.seed).normal(0, 0.2, size).astype(np.float32)
    _, _, offsets, _, shares = _parts(weights, s)
    held = np.ones(shares.shape) if counts is None else counts.reshape(shares.shape)
    offsets[:] = np.log(held.sum(axis=1) / held.sum())
    shares[:] = np.log(held / held.sum(axis=1, keepdims=True))
    return weights


def _windows(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of each word, the buckets beside it (``buckets`` where the text ends), and word offsets."""
    words = split_words(texts)
    own = (mix(hash_words(words.vocabulary)) % np.uint64(buckets)).astype(np.int64)[words.codes]
    at = np.arange(len(own))
    starts, ends = np.repeat(words.offsets[:-1], np.diff(words.offsets)), np.repeat(words.offsets[1:], np.diff(words.offsets))
    beside = np.full((len(SIDES), len(own)), buckets)
    for k, side in enumerate(SIDES):
        inside = (at + side >= starts) & (at + side < ends)
        beside[k, inside] = own[at[inside] + side]
    return own, beside, words.offsets


def _log_softmax(scores: np.ndarray) -> np.ndarray:
    scores = scores - scores.max(axis=1, keepdims=True)
    scores -= np.log(np.exp(scores).sum(axis=1, keepdims=True))
    return scores


def _softmax(scores: np.ndarray) -> np.ndarray:
    chances = np.exp(scores - scores.max(axis=1, keepdims=True))
    chances /= chances.sum(axis=1, keepdims=True)
    return chances


def _grouped(numbers: np.ndarray, below: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows in order of their number, and where each number's rows begin; short integers sort much faster."""
    order = np.argsort(numbers.astype(np.min_scalar_type(below)), kind="stable")
    held = numbers[order]
    return order, np.flatnonzero(np.concatenate([[len(held) > 0], held[1:] != held[:-1]]))


def _hidden(weights: np.ndarray, s: NetworkSettings, beside: np.ndarray) -> np.ndarray:
    tables = _parts(weights, s)[0]
    total = tables[0].take(beside[0], axis=0)
    for k in range(1, len(SIDES)):
        total += tables[k].take(beside[k], axis=0)
    return np.tanh(total, out=total)


def _log_chances(weights: np.ndarray, s: NetworkSettings, beside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hidden units, and the log-probability of each class."""
    _, out, offsets, _, _ = _parts(weights, s)
    hidden = _hidden(weights, s, beside)
    return hidden, _log_softmax(hidden @ out + offsets)


def _member_chances(weights: np.ndarray, s: NetworkSettings, hidden: np.ndarray, classes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each class that occurs: its number, its rows, and there the log-probability of each member."""
    _, _, _, inner, shares = _parts(weights, s)
    order, firsts = _grouped(classes, s.classes)
    for rows in np.split(order, firsts[1:]):
        if len(rows):
            own = classes[rows[0]]
            yield own, rows, _log_softmax(hidden[rows] @ inner[own] + shares[own])


def _train_step(weights: np.ndarray, s: NetworkSettings, beside: np.ndarray, target: np.ndarray, rate: float) -> None:
    """One step of gradient descent on the mean log-loss, in place."""
    tables, out, offsets, inner, shares = _parts(weights, s)
    hidden = _hidden(weights, s, beside)
    # In order of their classes, the rows of a class are one slice.
    order, _ = _grouped(target, s.classes * _members(s))
    hidden, (classes, members) = hidden[order], np.divmod(target[order], _members(s))
    error = _softmax(hidden @ out + offsets)
    error[np.arange(len(target)), classes] -= 1
    error *= rate / len(target)
    back = error @ out.T
    cuts = np.searchsorted(classes, np.arange(s.classes + 1)).tolist()
    for own, (start, stop) in enumerate(zip(cuts[:-1], cuts[1:])):
        if start == stop:
            continue
        rows, count = slice(start, stop), stop - start
        wrong = _softmax(hidden[rows] @ inner[own] + shares[own])
        wrong[np.arange(count), members[rows]] -= 1
        back[rows] += wrong @ inner[own].T * (rate / len(target))
        # Small classes would hardly move by the mean over a batch.
        wrong *= rate / math.sqrt(count * (count + 16))
        inner[own] -= hidden[rows].T @ wrong
        shares[own] -= wrong.sum(axis=0)
    back *= 1 - hidden ** 2
    out -= hidden.T @ error
    offsets -= error.sum(axis=0)
    for k in range(len(SIDES)):
        words = beside[k][order]
        by_word, firsts = _grouped(words, s.buckets)
        # Rare words would hardly move by the mean over a batch.
        counts = np.diff(np.append(firsts, len(words)))
        scale = (len(target) / (16 * np.sqrt(counts))).astype(np.float32)
        tables[k][words[by_word[firsts]]] -= np.add.reduceat(back[by_word], firsts) * scale[:, None]


def _bucket_rows(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(buckets, np.int64)
    for batch in text_slices(batches, 0):
        words = split_words(batch.column(0))
        own = (mix(hash_words(words.vocabulary)) % np.uint64(buckets)).astype(np.int64)[words.codes]
        counts += np.bincount(own, minlength=buckets)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["bucket", "n"])


def _weight_rows(batches: Iterator[pa.RecordBatch], s: NetworkSettings, slots: np.ndarray, first: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A network trained on this task's texts, in slices, each multiplied by the words seen."""
    weights, seen = first.copy(), 0
    for batch in text_slices(batches, 0):
        own, beside, _ = _windows(batch.column(0), s.buckets)
        order = np.random.default_rng(s.seed).permutation(len(own))
        for start in range(0, len(own), BATCH):
            rows = order[start:start + BATCH]
            _train_step(weights, s, beside[:, rows], slots[own[rows]], s.rate)
        seen += len(own)
    if seen:
        slices = np.array_split(weights.astype(np.float64) * seen, FAN_IN)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(FAN_IN, TaskContext.get().partitionId())), pa.array(np.arange(FAN_IN)), pa.array(np.full(FAN_IN, seen)),
             pa.array([x.astype(np.float32) for x in slices], pa.list_(pa.float32()))], ["task", "slice", "seen", "sums"])


def _add_up(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"task": [key[0]], "slice": [key[1]], "seen": [rows["seen"].sum()],
                         "sums": [np.sum(np.stack(rows["sums"]), axis=0, dtype=np.float64).astype(np.float32)]})


def fit(docs: DataFrame, settings: NetworkSettings = NetworkSettings()) -> Model:
    """Count and train over every text of ``docs``."""
    texts = docs.select(F.col("text").cast("string").alias("text"))
    rows = (texts.mapInArrow(partial(_bucket_rows, buckets=settings.buckets), "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    counts = np.full(settings.buckets, 0.5)
    counts[rows.column("bucket").to_numpy()] += rows.column("n").to_numpy()
    order = np.argsort(-counts, kind="stable")
    slots = np.empty(settings.buckets, np.int64)
    # Dealt by rank, frequent words stand in different classes, and all classes are about equally large.
    rank = np.arange(settings.buckets)
    slots[order] = rank % settings.classes * _members(settings) + rank // settings.classes
    held = np.full(settings.classes * _members(settings), 1e-30)
    held[slots] = counts
    first = _first_weights(settings, held)

    trained = texts.mapInArrow(partial(_weight_rows, s=settings, slots=slots, first=first), "task long, slice long, seen long, sums array<float>")
    tasks = texts.rdd.getNumPartitions()
    while tasks > 1:
        # No group ever holds more than FAN_IN rows, however many tasks there are.
        trained = (trained.groupBy(F.floor(F.col("task") / FAN_IN).alias("group"), "slice")
                   .applyInPandas(_add_up, "task long, slice long, seen long, sums array<float>"))
        tasks = -(-tasks // FAN_IN)
    parts = trained.toPandas().sort_values("slice")
    weights = np.concatenate([np.asarray(x) / n for x, n in zip(parts["sums"], parts["seen"])]) if len(parts) else first
    return Model(settings, slots, weights.astype(np.float32))


def _score_rows(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        own, beside, offsets = _windows(batch.column(1), model.settings.buckets)
        logs = np.zeros(len(own))
        for start in range(0, len(own), SCORED):
            rows = slice(start, start + SCORED)
            hidden, chances = _log_chances(model.weights, model.settings, beside[:, rows])
            classes, members = np.divmod(model.slots[own[rows]], _members(model.settings))
            logs[rows] = chances[np.arange(len(chances)), classes]
            for _, some, inner in _member_chances(model.weights, model.settings, hidden, classes):
                logs[start + some] += inner[np.arange(len(some)), members[some]]
        total = np.diff(np.concatenate([[0], np.cumsum(logs)])[offsets])
        sizes = np.diff(offsets)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes), pa.array(total), pa.array(total / np.maximum(sizes, 1), mask=sizes == 0)],
            ["doc_id", "n_words", "log_likelihood", "mean_log_likelihood"])


def score_likelihood(docs: DataFrame, model: Model) -> DataFrame:
    """Pseudo-likelihood of every whole text.

    Returns one row ``doc_id, n_words, log_likelihood, mean_log_likelihood`` per
    input row; the mean is per word and null for null and blank texts, whose
    sum is 0.  Repeated rows score alike; other columns are ignored; an empty
    table gives an empty result.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        partial(_score_rows, model=model), "doc_id long, n_words long, log_likelihood double, mean_log_likelihood double")
