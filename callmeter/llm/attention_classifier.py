"""Text quality from document labels, by attention over passages.

Multiple-instance learning: a document is a bag of passages, and only the bag
has a label.  Each passage is described by the look of its words, encoded, and
given a gated attention weight; the weighted sum of the encodings is scored.
Training runs in numpy on a bounded sample; scoring runs in the scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from callmeter.llm.words import hash_words, split_words, text_slices

SIGNS = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "symbol": b"#*$%&|<>@^~_=+\\/{}[]",
         "stop": b".,;:!?", "other": bytes(range(128, 256))}
HASHED = 24


@dataclass(frozen=True)
class TrainingSettings:
    """``max_documents`` bounds the labelled sample that is brought to the driver."""

    max_documents: int = 6000
    passage_words: int = 64
    units: int = 16
    epochs: int = 12
    batch: int = 128
    rate: float = 0.01
    seed: int = 20260401


@dataclass(frozen=True)
class Model:
    """Trained weights; without them every text gets ``base``."""

    passage_words: int
    base: float
    centre: np.ndarray | None = None
    spread: np.ndarray | None = None
    weights: dict[str, np.ndarray] | None = None


def _word_features(vocabulary: pa.Array) -> np.ndarray:
    """Length, shares of character kinds, and a few hashed places for the word itself."""
    n = len(vocabulary)
    out = np.zeros((n, 2 + len(SIGNS) + HASHED), np.float32)
    if not n:
        return out
    text = vocabulary.cast(pa.large_binary())
    ends = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + n + 1]
    data = np.frombuffer(text.buffers()[2], np.uint8)[ends[0]:ends[-1]]
    starts, sizes = ends[:-1] - ends[0], np.maximum(np.diff(ends), 1)
    out[:, 0], out[:, 1] = 1, np.log(sizes)
    for k, signs in enumerate(SIGNS.values()):
        kind = np.zeros(256, np.float32)
        kind[list(signs)] = 1
        sums = np.concatenate([[0], np.cumsum(kind[data], dtype=np.float64)])
        out[:, 2 + k] = (sums[starts + np.diff(ends)] - sums[starts]) / sizes
    hashes = hash_words(vocabulary)
    sign = np.where(hashes >> np.uint64(63), np.float32(1), np.float32(-1))
    out[np.arange(n), 2 + len(SIGNS) + (hashes % np.uint64(HASHED)).astype(int)] = sign
    return out


def passages(texts: pa.Array, passage_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean word features of each passage, and the first passage of each text.

    A text without words has one passage of zeros.
    """
    words = split_words(texts)
    sizes = np.diff(words.offsets)
    counts = np.maximum(1, -(-sizes // passage_words))
    firsts = np.concatenate([[0], np.cumsum(counts)])
    own = np.arange(firsts[-1]) - np.repeat(firsts[:-1], counts)
    starts = np.repeat(words.offsets[:-1], counts) + own * passage_words
    lengths = np.minimum(passage_words, np.repeat(words.offsets[1:], counts) - starts)
    features = _word_features(words.vocabulary)
    out = np.zeros((len(starts), features.shape[1]), np.float32)
    full = np.flatnonzero(lengths > 0)
    if len(full):
        out[full] = np.add.reduceat(features[words.codes], starts[full], axis=0) / lengths[full, None]
    return out, firsts


def _forward(w: dict[str, np.ndarray], x: np.ndarray, firsts: np.ndarray) -> dict[str, np.ndarray]:
    starts, counts = firsts[:-1], np.diff(firsts)
    h = np.tanh(x @ w["encode"] + w["encode0"])
    a, g = np.tanh(h @ w["attend"]), 1 / (1 + np.exp(-(h @ w["gate"])))
    s = (a * g) @ w["weigh"]
    s = np.exp(s - np.repeat(np.maximum.reduceat(s, starts), counts))
    s /= np.repeat(np.add.reduceat(s, starts), counts)
    z = np.add.reduceat(s[:, None] * h, starts)
    return {"h": h, "a": a, "g": g, "s": s, "z": z, "p": 1 / (1 + np.exp(-(z @ w["score"] + w["score0"])))}


def _gradients(w: dict[str, np.ndarray], x: np.ndarray, firsts: np.ndarray, label: np.ndarray,
               weight: np.ndarray) -> dict[str, np.ndarray]:
    f, starts, counts = _forward(w, x, firsts), firsts[:-1], np.diff(firsts)
    error = (f["p"] - label) * weight / weight.sum()
    up = np.repeat(error[:, None] * w["score"], counts, axis=0)
    pull = (f["h"] * up).sum(axis=1)
    ds = f["s"] * (pull - np.repeat(np.add.reduceat(f["s"] * pull, starts), counts))
    da = ds[:, None] * w["weigh"] * f["g"] * (1 - f["a"] ** 2)
    dg = ds[:, None] * w["weigh"] * f["a"] * f["g"] * (1 - f["g"])
    dh = (f["s"][:, None] * up + da @ w["attend"].T + dg @ w["gate"].T) * (1 - f["h"] ** 2)
    return {"encode": x.T @ dh, "encode0": dh.sum(axis=0), "attend": f["h"].T @ da, "gate": f["h"].T @ dg,
            "weigh": (f["a"] * f["g"]).T @ ds, "score": f["z"].T @ error, "score0": error.sum(keepdims=True)}


def train(x: np.ndarray, firsts: np.ndarray, label: np.ndarray, settings: TrainingSettings = TrainingSettings()) -> Model:
    """Fit the network to labelled bags; both labels count alike however rare one is."""
    ones = label.sum()
    base = float((ones + 1) / (len(label) + 2))
    if not 0 < ones < len(label):
        return Model(settings.passage_words, base)
    rng = np.random.default_rng(settings.seed)
    centre, spread = x.mean(axis=0), x.std(axis=0) + 1e-3
    x = (x - centre) / spread
    n, u = x.shape[1], settings.units
    w = {"encode": rng.normal(0, n ** -0.5, (n, u)), "encode0": np.zeros(u), "attend": rng.normal(0, u ** -0.5, (u, u)),
         "gate": rng.normal(0, u ** -0.5, (u, u)), "weigh": rng.normal(0, u ** -0.5, u), "score": rng.normal(0, u ** -0.5, u),
         "score0": np.zeros(1)}
    weight = np.where(label == 1, len(label) / ones, len(label) / (len(label) - ones))
    first = {k: np.zeros_like(v) for k, v in w.items()}
    second = {k: np.zeros_like(v) for k, v in w.items()}
    steps = max(300, settings.epochs * len(label) // settings.batch)
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(label), min(settings.batch, len(label)))
        counts = np.diff(firsts)[rows]
        cuts = np.concatenate([[0], np.cumsum(counts)])
        take = np.arange(cuts[-1]) - np.repeat(cuts[:-1], counts) + np.repeat(firsts[rows], counts)
        for k, g in _gradients(w, x[take], cuts, label[rows], weight[rows]).items():
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.999 * second[k] + 0.001 * g * g
            w[k] = w[k] - settings.rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    return Model(settings.passage_words, base, centre, spread, w)


def predict(model: Model, texts: pa.Array) -> np.ndarray:
    """Score of each text, between 0 and 1."""
    if model.weights is None:
        return np.full(len(texts), model.base)
    x, firsts = passages(texts, model.passage_words)
    return _forward(model.weights, (x - model.centre) / model.spread, firsts)["p"]


def _passage_rows(batches: Iterator[pa.RecordBatch], passage_words: int) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        x, firsts = passages(batch.column(1), passage_words)
        bags = [x[a:b].ravel() for a, b in zip(firsts[:-1], firsts[1:])]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bags, pa.list_(pa.float32()))], ["label", "bag"])


def _score_rows(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(predict(model, batch.column(1)), pa.float64())],
                                         ["doc_id", "score"])


def _good_rows(batches: Iterator[pa.RecordBatch], model: Model, least: float, column: int) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, column):
        yield batch.filter(pa.array(predict(model, batch.column(column).cast(pa.string())) >= least))


def sample_labelled(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """``label, text`` of at most ``most`` labelled documents, the same ones in every run."""
    named = (labels.filter("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    texts = docs.select(F.col("doc_id").alias("id"), F.col("text").cast("string").alias("text"))
    return texts.join(F.broadcast(named), F.col("id") == F.col("doc_id")).select(F.col("label").cast("int").alias("label"), "text")


def fit(docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()) -> Model:
    """Train on ``labels(doc_id, label)``, of which a bounded sample is used.

    Labels are 0 or 1; rows with a null are passed over.  Without both labels
    the model scores every text with the share of ones.
    """
    rows = sample_labelled(docs, labels, settings.max_documents).mapInArrow(
        partial(_passage_rows, passage_words=settings.passage_words), "label int, bag array<float>").toArrow()
    bags = rows.column("bag").combine_chunks()
    width = 2 + len(SIGNS) + HASHED
    sizes = np.diff(bags.offsets.to_numpy()) // width if len(bags) else np.zeros(0, int)
    x = bags.flatten().to_numpy().reshape(-1, width) if len(bags) else np.zeros((0, width))
    return train(x, np.concatenate([[0], np.cumsum(sizes)]), rows.column("label").to_numpy().astype(float), settings)


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """Score the whole text of every document: one row ``doc_id, score`` per input row.

    Only the text is looked at.  Null, blank and repeated texts are scored like
    any other; an empty table gives an empty result.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        partial(_score_rows, model=model), "doc_id long, score double")


def keep_good(docs: DataFrame, model: Model, least: float) -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more, with all their columns."""
    return docs.mapInArrow(partial(_good_rows, model=model, least=least, column=docs.columns.index("text")), docs.schema)
