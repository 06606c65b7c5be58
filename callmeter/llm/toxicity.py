"""Toxic documents, also where their words are disguised.

Noisy channel: a disguised word is read as a lattice of the letters that each
sign may stand for.  Digits and signs may replace letters, letters may be
repeated, words may be broken by points or spread out with spaces.  The Viterbi
path through the lattice under a letter trigram model of the whole corpus is the
word restored.  A document's score is the strongest evidence among its restored
words and their beginnings, as learned from labelled documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from callmeter.llm.attention_classifier import sample_labelled
from callmeter.llm.words import Words, split_words, text_slices

LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâäçèéêëíîïñóôöùúûü"
SIZE = len(LETTERS) + 1
PLACE = {letter: i + 1 for i, letter in enumerate(LETTERS)}
# Signs commonly written for letters.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
BREAKS = ".-_*'"
EDGES = "\"'()[]{}<>,;:.?!*#%&$-_|/\\"
# Signs at a word's edges that stand for no letter.
OUTER = "".join(sign for sign in EDGES if sign not in STANDS_FOR)
# Letters with any other sign among them or beside them, or a letter three times in a row.
DISGUISED = r"\pL[^\pL]|[^\pL]\pL|" + "|".join(f"{letter}{{3}}" for letter in LETTERS)
DOUBLED = "|".join(f"{letter}{{2}}" for letter in LETTERS)
DOUBLE = re.compile(r"(.)\1+", re.DOTALL)
STRETCHED = re.compile(r"(.)\1{2,}", re.DOTALL)
SPREAD = 4
SWAP, REPEAT, BREAK = -1.0, -1.5, -0.2
BEGINNINGS = (3, 4, 5, 6)


@dataclass(frozen=True)
class EvidenceSettings:
    """``max_documents`` bounds the labelled sample; evidence needs ``least`` probability.

    ``caution`` counts as so many more documents with the usual share of toxic ones.
    """

    max_documents: int = 20_000
    least: float = 0.5
    caution: float = 2.0


@dataclass(frozen=True)
class Model:
    """Letter trigram log-probabilities, and per feature kind the known features with their evidence."""

    letters: np.ndarray
    base: float
    evidence: dict[int, tuple[pa.Array, np.ndarray]]


def _letter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Letter trigrams of a task's words, coded as one number each."""
    place = np.zeros(0x250, np.int64)
    for letter, i in PLACE.items():
        place[ord(letter)] = i
    counts = np.zeros(SIZE ** 3)
    for batch in text_slices(batches, 0):
        words = split_words(batch.column(0))
        if not len(words.codes):
            continue
        lower = pc.utf8_trim(pc.utf8_lower(words.vocabulary), EDGES)
        signs = np.frombuffer(("  " + "  ".join(lower.to_pylist()) + " ").encode("utf-32-le"), np.uint32)
        ids = place[np.minimum(signs, len(place) - 1)]
        often = np.repeat(np.bincount(words.codes, minlength=len(lower)), pc.utf8_length(lower).to_numpy() + 2)
        counts += np.bincount((ids[:-2] * SIZE + ids[1:-1]) * SIZE + ids[2:], weights=often[:len(ids) - 2], minlength=SIZE ** 3)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen].astype(np.int64))], ["code", "n"])


def letter_model(docs: DataFrame) -> np.ndarray:
    """Log-probability of a letter after two others, over all texts; 0 stands for a word's edge.

    The table has a fixed size whatever the corpus holds.
    """
    rows = (docs.select(F.col("text").cast("string").alias("text")).mapInArrow(_letter_rows, "code long, n long")
            .groupBy("code").agg(F.sum("n").alias("n")).toArrow())
    counts = np.full(SIZE ** 3, 0.01)
    counts[rows.column("code").to_numpy()] += rows.column("n").to_numpy()
    counts = counts.reshape(SIZE, SIZE, SIZE)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def _written(path: tuple | None) -> str:
    """The letters along a chain of back pointers."""
    letters = []
    while path:
        path, letter = path
        letters.append(letter)
    return "".join(reversed(letters))


def restore(signs: str, letters: np.ndarray, spread: bool = False) -> list[str]:
    """Most probable words behind a string of signs; ``spread`` letters may belong to several words."""
    paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    previous = ""
    # No word has a letter three times in a row.
    for sign in STRETCHED.sub(r"\1\1", signs):
        # Letters of other alphabets stay as they are.
        options = [(sign, 0.0)] if sign.isalpha() else [(letter, SWAP) for letter in STANDS_FOR.get(sign, "")]
        step: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (a, b), (score, path) in paths.items():
            moves = [(b, PLACE.get(letter, 0), score + cost + letters[a, b, PLACE.get(letter, 0)], (path, letter)) for letter, cost in options]
            if sign == previous:
                moves.append((a, b, score + REPEAT, path))
            if sign in BREAKS or not options:
                moves.append((a, b, score + BREAK, path))
            if spread and b:
                ended = score + letters[a, b, 0]
                moves += [(0, PLACE.get(letter, 0), ended + cost + letters[0, 0, PLACE.get(letter, 0)], ((path, " "), letter)) for letter, cost in options]
            for x, y, total, longer in moves:
                if (x, y) not in step or total > step[x, y][0]:
                    step[x, y] = (total, longer)
        paths, previous = step, sign
    return _written(max(((score + letters[a, b, 0], path) for (a, b), (score, path) in paths.items()), key=lambda x: x[0])[1]).split()


def _restored(plain: pa.Array, signs: pa.Array, odd: pa.Array, letters: np.ndarray) -> pa.Array:
    """``plain``, with the words behind ``signs`` where ``odd``."""
    found = ["".join(restore(s, letters)) for s in pc.filter(signs, odd).to_pylist()]
    return pc.replace_with_mask(plain, odd, pa.array(found, plain.type)) if found else plain


def restored_vocabulary(vocabulary: pa.Array, letters: np.ndarray) -> pa.Array:
    """Each word in lower case, without signs at its edges, and restored if it holds other signs or stretched letters."""
    lower = pc.utf8_lower(vocabulary)
    signs = pc.utf8_rtrim(pc.utf8_ltrim(lower, OUTER), EDGES)
    return _restored(pc.utf8_trim(lower, EDGES), signs, pc.match_substring_regex(signs, DISGUISED), letters)


def other_readings(vocabulary: pa.Array, plain: pa.Array, letters: np.ndarray) -> list[pa.Array]:
    """What else each word may say: as written, with a last sign read as a letter, or with doubled letters read once."""
    lower = pc.utf8_lower(vocabulary)
    signs = pc.utf8_trim(lower, OUTER)
    ended = pc.and_(pc.match_substring_regex(signs, r"[^\pL\d]$"), pc.match_substring_regex(signs, r"\pL"))
    doubled = pc.match_substring_regex(plain, DOUBLED)
    single = pa.array([DOUBLE.sub(r"\1", word) for word in pc.filter(plain, doubled).to_pylist()], plain.type)
    return [pc.utf8_trim(lower, EDGES), _restored(plain, signs, ended, letters), _restored(plain, plain, doubled, letters),
            pc.replace_with_mask(plain, doubled, single)]


def spread_words(words: Words, letters: np.ndarray) -> list[tuple[int, str]]:
    """Words written with a space after every letter, each with its text's number."""
    lower = pc.utf8_lower(words.vocabulary)
    plain = pc.utf8_trim(lower, EDGES)
    # A sign that stands for a letter is one, also at a word's edge.
    plain = pc.if_else(pc.is_in(lower, value_set=pa.array(list(STANDS_FOR), lower.type)), lower, plain)
    single = (pc.utf8_length(plain).to_numpy(zero_copy_only=False) == 1)[words.codes]
    text = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    at = np.flatnonzero(single)
    if len(at) < SPREAD:
        return []
    cuts = np.flatnonzero((np.diff(at) != 1) | (np.diff(text[at]) != 0)) + 1
    found = []
    for run in np.split(at, cuts):
        if len(run) >= SPREAD and len(np.unique(words.codes[run])) > 2:
            signs = "".join(plain.take(pa.array(words.codes[run])).to_pylist())
            # Signs at the end may be punctuation.
            for read in {signs, signs.rstrip(EDGES)} if any(map(str.isalnum, signs)) else ():
                found += [(int(text[run[0]]), word) for word in restore(read, letters, spread=True)]
    return found


def _features(plain: pa.Array) -> dict[int, pa.Array]:
    """A word itself (kind 0) and its beginnings, by their length."""
    return {0: plain} | {k: pc.utf8_slice_codeunits(plain, 0, k) for k in BEGINNINGS}


def _evidence_rows(batches: Iterator[pa.RecordBatch], letters: np.ndarray) -> Iterator[pa.RecordBatch]:
    """In how many labelled documents each feature occurs, and in how many toxic ones."""
    for batch in text_slices(batches):
        words = split_words(batch.column(1))
        label = batch.column(0).to_numpy()
        for kind, values in _features(restored_vocabulary(words.vocabulary, letters)).items():
            coded = values.dictionary_encode()
            codes = coded.indices.to_numpy()[words.codes]
            n = len(coded.dictionary)
            both = np.zeros((2, n), np.int64)
            for i, (start, stop) in enumerate(zip(words.offsets[:-1], words.offsets[1:])):
                both[label[i], np.unique(codes[start:stop])] += 1
            yield pa.RecordBatch.from_arrays([pa.array(np.full(n, kind, np.int32)), coded.dictionary.cast(pa.string()), pa.array(both.sum(axis=0)),
                                              pa.array(both[1])], ["kind", "feature", "n", "toxic"])


def _strongest_rows(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    """The feature with the strongest evidence in each text, if it has one."""
    for batch in text_slices(batches):
        words = split_words(batch.column(1))
        features = _features(restored_vocabulary(words.vocabulary, model.letters))
        best = np.zeros(len(batch))
        kinds, names = np.full(len(batch), -1, np.int32), np.full(len(batch), "", object)
        full = np.flatnonzero(np.diff(words.offsets))
        for kind, (known, chance) in model.evidence.items():
            place = pc.fill_null(pc.index_in(features[kind].cast(pa.large_string()), value_set=known), -1).to_numpy()[words.codes]
            each = np.where(place >= 0, np.append(chance, 0)[place], 0)
            for i in full:
                start = words.offsets[i]
                top = start + int(np.argmax(each[start:words.offsets[i + 1]]))
                if each[top] > best[i]:
                    best[i], kinds[i], names[i] = each[top], kind, known[place[top]].as_py()
        yield pa.RecordBatch.from_arrays([pa.array(kinds), pa.array(names, pa.string())], ["kind", "feature"])


def fit(docs: DataFrame, labels: DataFrame, settings: EvidenceSettings = EvidenceSettings()) -> Model:
    """Learn from ``labels(doc_id, label)``, of which a bounded sample is used; rows with a null are passed over."""
    letters = letter_model(docs)
    sample = sample_labelled(docs, labels, settings.max_documents)
    totals = sample.agg(F.count("*"), F.sum("label")).first()
    base = ((totals[1] or 0) + 1) / (totals[0] + 2)
    counted = (sample.mapInArrow(partial(_evidence_rows, letters=letters), "kind int, feature string, n long, toxic long")
               .groupBy("kind", "feature").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")))
    chance = (F.col("toxic") + settings.caution * base) / (F.col("n") + settings.caution)
    strong = counted.filter("toxic > 1 and feature != ''").withColumn("chance", chance).filter(F.col("chance") >= settings.least).toPandas()
    evidence = {int(kind): (pa.array(rows["feature"], pa.large_string()), rows["chance"].to_numpy()) for kind, rows in strong.groupby("kind")}
    model = Model(letters, float(min(base, settings.least)), evidence)
    # Words that merely keep company with toxic ones explain no document themselves.
    needed = (sample.filter("label = 1").mapInArrow(partial(_strongest_rows, model=model), "kind int, feature string")
              .filter("kind >= 0").distinct().toPandas())
    for kind, (known, chance) in evidence.items():
        own = pc.is_in(known, value_set=pa.array(needed["feature"][needed["kind"] == kind], pa.large_string()))
        evidence[kind] = (known.filter(own), chance[own.to_numpy(zero_copy_only=False)])
    return model


def _word_scores(plain: pa.Array, model: Model) -> np.ndarray:
    scores = np.full(len(plain), model.base)
    features = _features(plain)
    for kind, (known, chance) in model.evidence.items():
        place = pc.fill_null(pc.index_in(features[kind].cast(pa.large_string()), value_set=known), -1).to_numpy()
        scores = np.maximum(scores, np.where(place >= 0, np.append(chance, 0)[place], 0))
    return scores


def predict(model: Model, texts: pa.Array) -> np.ndarray:
    """Score of each text; one without words gets the usual share of toxic documents."""
    words = split_words(texts)
    scores = np.full(len(texts), model.base)
    if len(words.codes):
        plain = restored_vocabulary(words.vocabulary, model.letters)
        each = np.maximum.reduce([_word_scores(read, model) for read in (plain, *other_readings(words.vocabulary, plain, model.letters))])[words.codes]
        full = np.flatnonzero(np.diff(words.offsets))
        scores[full] = np.maximum.reduceat(each, words.offsets[full])
        spread = spread_words(words, model.letters)
        if spread:
            np.maximum.at(scores, [i for i, _ in spread], _word_scores(pa.array([w for _, w in spread], pa.large_string()), model))
    return scores


def _score_rows(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(predict(model, batch.column(1)))], ["doc_id", "score"])


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Score the whole text of every document: one row ``doc_id, score`` per input row.

    Only the text is looked at.  Null and blank texts get the usual share of
    toxic documents; repeated rows score alike; an empty table gives an empty
    result.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        partial(_score_rows, model=model), "doc_id long, score double")
