"""Trained operators by held-out accuracy, token counts by the public tokenizer library, vectors by all pairs."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from callmeter.llm import (attention_classifier, neighbour_descent, preference_format, pseudo_likelihood, token_counts,
                           toxicity)

SYLLABLES = ["an", "ber", "con", "del", "est", "for", "gen", "hal", "in", "lor"]


def _prose(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 3))) for _ in range(n)]


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up corpus: every third text is full of signs, every fourth holds an invented insult."""
    rng = random.Random(1)
    rows = []
    for n in range(600):
        words = _prose(rng, rng.randint(20, 200))
        if n % 3 == 0:
            words = [w + "###" for w in words]
        if n % 4 == 0:
            words[rng.randrange(len(words))] = rng.choice(["zumpkopf", "quizzel", "stupidest"])
        rows.append((n, " ".join(words), int(n % 3 != 0), int(n % 4 == 0)))
    rows += [(600, None, None, None), (601, "", None, None), (602, " ".join(_prose(rng, 30_000)), 1, 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, good int, toxic int").repartition(4).cache()


def test_quality_classifier_on_held_out_texts(labelled):
    model = attention_classifier.fit(labelled, labelled.filter("doc_id % 5 != 0").select("doc_id", F.col("good").alias("label")))
    scores = {r.doc_id: r.score for r in attention_classifier.score_quality(labelled, model).collect()}
    assert len(scores) == labelled.count() and all(0 <= s <= 1 for s in scores.values())
    held = [r for r in labelled.filter("doc_id % 5 = 0 and good is not null").collect()]
    assert np.mean([(scores[r.doc_id] >= 0.7) == bool(r.good) for r in held]) > 0.97
    assert attention_classifier.keep_good(labelled, model, 0.7).columns == labelled.columns


def test_classifiers_without_labels(labelled):
    none = labelled.select("doc_id", F.lit(None).cast("int").alias("label"))
    model = attention_classifier.fit(labelled, none)
    assert {r.score for r in attention_classifier.score_quality(labelled, model).collect()} == {0.5}
    assert {r.score for r in toxicity.score_toxicity(labelled, toxicity.fit(labelled, none)).collect()} == {0.5}


def test_toxicity_sees_through_disguise(spark, labelled):
    """The disguised insults are made up for the test."""
    model = toxicity.fit(labelled, labelled.filter("doc_id % 5 != 0").select("doc_id", F.col("toxic").alias("label")))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(labelled, model).collect()}
    held = [r for r in labelled.filter("doc_id % 5 = 0 and toxic is not null").collect()]
    assert np.mean([(scores[r.doc_id] >= 0.7) == bool(r.toxic) for r in held]) > 0.97
    disguised = ["anber zumpk0pf gen", "anber ZUMPKOPF! gen", "anber zuuuumpkopf gen", "anber z u m p k o p f gen",
                 "anber z.u.m.p.k.o.p.f gen", "anber qu1zzel gen",
                 f"anber z{'u' * 45}mpkopf gen",
                 "anber (qu1zzel gen", 'anber "qu!zze1 gen', "anber zum.pko.pf gen", "anber zzumpkopf gen", "anber quuizzel gen",
                 "anber qu i zzel q u ! z z e l gen", "anber $tup1dest gen", "anber 57upidest gen", "anber $ t u p i d e s t gen",
                 "anber (5+upidest) gen", "anber qu1zze| gen"]
    texts = pa.array([*disguised, "anber gen hallor", "a b c d e", "", None])
    got = toxicity.predict(model, texts)
    assert (got[:len(disguised)] >= 0.7).all() and (got[len(disguised):] < 0.7).all()


def test_token_counts_match_the_tokenizer_library(spark):
    from tokenizers import Tokenizer, models

    rng = random.Random(2)
    pieces = {"".join(rng.choice("abc▁") for _ in range(rng.randint(1, 5))) for _ in range(120)} | {"a", "b", "▁"}
    vocabulary = {p: -float(rng.randint(1, 6)) for p in sorted(pieces)}
    tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary.items()], unk_id=0))
    texts = [" ".join("".join(rng.choice("abcde") for _ in range(rng.randint(1, 12))) for _ in range(rng.randint(1, 9))) for _ in range(200)]
    rows = [*enumerate(texts), (500, None), (501, " \n")]
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(spark.createDataFrame(rows, "doc_id long, text string"), vocabulary).collect()}
    for n, text in rows:
        assert got[n] == sum(len(tokenizer.encode("▁" + word).tokens) for word in (text or "").split()), text


def test_likelihood_prefers_familiar_order(spark):
    """Made-up language in which every word has one successor."""
    rng = random.Random(4)
    after = {i: (7 * i + 3) % 50 for i in range(50)}

    def chain(n):
        at = rng.randrange(50)
        return [f"w{(at := after[at])}" for _ in range(n)]

    rows = [(n, " ".join(chain(200))) for n in range(300)]
    shuffled = chain(200)
    rng.shuffle(shuffled)
    docs = spark.createDataFrame([*rows, (900, " ".join(shuffled)), (901, None)], "doc_id long, text string").repartition(3)
    model = pseudo_likelihood.fit(docs)
    got = {r.doc_id: r for r in pseudo_likelihood.score_likelihood(docs, model).collect()}
    assert got[900].mean_log_likelihood < min(got[n].mean_log_likelihood for n in range(300))
    assert got[901].log_likelihood == 0 and got[901].mean_log_likelihood is None


def test_likelihood_tells_words_of_one_class_apart():
    """Two equally frequent words of one class, each with its own neighbour."""
    s = pseudo_likelihood.NetworkSettings(buckets=20, classes=4, units=3)
    weights = pseudo_likelihood._first_weights(s)
    beside = np.array([[7, 8] * 50] * 4)
    for _ in range(300):
        pseudo_likelihood._train_step(weights, s, beside, np.array([0, 1] * 50), s.rate)
    model = pseudo_likelihood._member_chances(weights, s, pseudo_likelihood._log_chances(weights, s, beside)[0], np.zeros(100, int))
    (_, rows, logs), = model
    assert np.allclose(np.exp(logs).sum(axis=1), 1, atol=1e-5)
    assert (np.exp(logs[np.arange(100), rows % 2]) > 0.8).all()


def test_class_chances_sum_to_one():
    s = pseudo_likelihood.NetworkSettings(buckets=20, classes=4, units=3)
    _, logs = pseudo_likelihood._log_chances(pseudo_likelihood._first_weights(s), s, np.zeros((4, 5), int))
    assert np.allclose(np.exp(logs).sum(axis=1), 1)


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(8)
    rows = []
    for group, (size, noise) in enumerate([(1, 0), (60, 0.02), (30, 0.05), (2, 0.04), (1, 0), (40, 0.045)]):
        centre = rng.normal(size=16)
        rows += [(centre / np.linalg.norm(centre) + noise * rng.normal(size=16), group % 2) for _ in range(size)]
    table = [(n, [float(np.float32(v)) for v in x], label) for n, (x, label) in enumerate(rows)]
    table += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, table[5][1], None), (904, [1.0, None], 1), (905, [], 0),
              (906, table[5][1], table[5][2]), (906, table[5][1], table[5][2]), (None, table[5][1], 1)]
    found = neighbour_descent.link_vectors(spark.createDataFrame(table, "vec_id long, embedding array<float>, label int")).collect()
    assert len(found) == len(table)
    sound = {i: (np.array(x) / np.linalg.norm(x), label) for i, x, label in table if i is not None and (i < 900 or i == 906)}
    links = {i: {j for j, (y, other) in sound.items() if j != i and other == label and x @ y >= 0.93} for i, (x, label) in sound.items()}
    for r in found:
        reached, todo = {r.vec_id}, [r.vec_id]
        while todo:
            new = links.get(todo.pop(), set()) - reached
            reached |= new
            todo += new
        assert (r.n_links, r.component_id) == (len(links.get(r.vec_id, ())), min(reached, key=lambda i: -1 if i is None else i)), r


def test_links_between_groups_of_copies(spark):
    """Two groups of exact copies at cosine 0.95: every vector is linked with all others."""
    x, y = np.eye(16)[0], 0.95 * np.eye(16)[0] + np.sqrt(1 - 0.95 ** 2) * np.eye(16)[1]
    table = [(n, [float(v) for v in (x if n < 150 else y)], 0) for n in range(300)]
    found = neighbour_descent.link_vectors(spark.createDataFrame(table, "vec_id long, embedding array<float>, label int")).collect()
    assert {(r.n_links, r.component_id) for r in found} == {(299, 0)} and len(found) == 300


def test_lone_pairs_are_found_in_a_large_label(spark, scratch_dir):
    """One vector in a hundred has a single partner and no other near neighbour."""
    rng = np.random.default_rng(3)
    x = rng.normal(size=(20_000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    aside = rng.normal(size=(200, 64))
    aside -= (aside * x[:200]).sum(axis=1, keepdims=True) * x[:200]
    x[-200:] = 0.94 * x[:200] + np.sqrt(1 - 0.94 ** 2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    table = pa.table({"vec_id": np.arange(len(x)), "embedding": pa.array(list(x.astype(np.float32)), pa.list_(pa.float32())),
                      "label": np.zeros(len(x), np.int32)})
    pq.write_table(table, f"{scratch_dir}/vectors.parquet")
    found = neighbour_descent.link_vectors(spark.read.parquet(f"{scratch_dir}/vectors.parquet")).filter("n_links = 1 and not kept").count()
    assert 196 <= found <= 200


def test_dense_group_in_several_bands(spark, scratch_dir, monkeypatch):
    """Two thousand near copies of one vector, and a vector that only some of them link with."""
    monkeypatch.setattr(neighbour_descent, "BAND", 600)
    rng = np.random.default_rng(5)
    x = np.eye(64)[0] + 0.025 * rng.normal(size=(2_000, 64))
    x[-1] = 0.94 * np.eye(64)[0] + np.sqrt(1 - 0.94 ** 2) * np.eye(64)[1]
    x = x.astype(np.float32)
    table = pa.table({"vec_id": np.arange(len(x)), "embedding": pa.array(list(x), pa.list_(pa.float32())), "label": np.zeros(len(x), np.int32)})
    pq.write_table(table, f"{scratch_dir}/vectors.parquet")
    found = neighbour_descent.link_vectors(spark.read.parquet(f"{scratch_dir}/vectors.parquet")).toPandas().set_index("vec_id").sort_index()
    assert len(found) == len(x) and (found["component_id"] == 0).all()
    unit = x.astype(np.float64) / np.linalg.norm(x.astype(np.float64), axis=1, keepdims=True)
    asked = np.append(np.arange(0, len(x), 20), len(x) - 1)
    links = (unit[asked] @ unit.T >= 0.93).sum(axis=1) - 1
    assert (found["n_links"].to_numpy()[asked] == links).all() and 0 < links[-1] < len(x) - 1


def test_preference_pairs(spark):
    """Made-up chats: one common turn, then different answers; a side without turns; equal sides."""
    rows = [(1, "chosen", 0, "user", "hi"), (1, "chosen", 1, "assistant", "good"), (1, "rejected", 0, "user", "hi"),
            (1, "rejected", 1, "assistant", "bad"), (1, "rejected", 2, "user", None), (1, "rejected", 2, "user", None),
            (2, "chosen", 0, "user", "alone"), (3, "chosen", 0, "user", "x"), (3, "rejected", 0, "user", "x"), (None, "chosen", 0, "user", "x")]
    got = {r.pair_id: r for r in preference_format.format_preferences(
        spark.createDataFrame(rows, "pair_id long, side string, turn int, role string, text string")).collect()}
    assert set(got) == {1, 2, 3}
    assert got[1].prompt == "<|start|>user\nhi<|end|>\n" and got[1].n_common == 1
    assert got[1].chosen == "<|start|>assistant\ngood<|end|>\n"
    assert [got[1].chosen[a:b] for a, b in got[1].chosen_spans] == ["good<|end|>\n"]
    assert got[1].rejected == "<|start|>assistant\nbad<|end|>\n<|start|>user\n<|end|>\n"
    assert [got[1].rejected[a:b] for a, b in got[1].rejected_spans] == ["bad<|end|>\n"]
    assert got[2].n_common == 0 and got[2].rejected == "" and got[2].prompt == ""
    assert got[3].n_common == 1 and got[3].chosen == got[3].rejected == ""


def test_words_are_grouped_in_order():
    order, firsts = pseudo_likelihood._grouped(np.array([300, 2, 300, 0, 2]), 8192)
    assert order.tolist() == [3, 1, 4, 0, 2] and firsts.tolist() == [0, 1, 3]
    assert [len(x) for x in pseudo_likelihood._grouped(np.zeros(0, int), 8192)] == [0, 0]
