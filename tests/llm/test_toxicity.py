"""Toxicity on unseen texts; the insults are made up."""

import random

import numpy as np

from shelfwise.llm import toxicity
from shelfwise.llm.nn import sigmoid

BAD = ["snorkwit", "blargface", "zumpfen"]


def made_up(rng, toxic, words):
    text = ["".join(rng.choices(["la", "ko", "mi", "tu", "re", "so"], k=rng.randrange(1, 4))) for _ in range(words)]
    for _ in range(rng.randrange(1, 4) if toxic else 0):
        text[rng.randrange(words)] = rng.choice(BAD) + rng.choice(["", "la", "ko", "ti"])
    return " ".join(text)


def test_unseen_texts_and_odd_rows(spark):
    rng = random.Random(2)
    docs = [(i, made_up(rng, i % 2, rng.choice([5, 60, 300]))) for i in range(500)] + [(900, None), (901, "")]
    labels = [(i, i % 2) for i in range(500)] + [(900, 1), (None, 1), (902, 1), (3, None)]
    model = toxicity.learn(spark.createDataFrame(docs, "doc_id bigint, text string"),
                           spark.createDataFrame(labels, "doc_id bigint, toxic int"))
    unseen = [(i, made_up(rng, i % 2, 5000 if i < 4 else 80)) for i in range(100)] + [(200, None), (201, " . ")]
    df = spark.createDataFrame([(*r, "s") for r in unseen], "doc_id bigint, text string, score string")
    got = {r.doc_id: r.s for r in df.select("doc_id", toxicity.toxicity(model)("text").alias("s")).collect()}
    # The only labelled text without words is toxic.
    assert got.pop(200) == got.pop(201) == 1
    assert all(0 <= s <= 1 for s in got.values()) and sum((s >= 0.5) == (i % 2 == 1) for i, s in got.items()) >= 97


def test_gradients():
    """Every weight's gradient against finite differences."""
    rng = np.random.default_rng(0)
    h, n = toxicity._HIDDEN, toxicity._INPUTS
    w = toxicity.random_weights(rng, wf=(n, 3 * h), uf=(h, 3 * h), bf=(3 * h,), wb=(n, 3 * h), ub=(h, 3 * h), bb=(3 * h,), call=(2 * h, 1), out=(2 * h, 1), bias=(1,))
    w = {k: v.astype(float) for k, v in w.items()}
    table, rows, y = rng.normal(size=(9, n)), rng.integers(1, 9, (6, 3)), np.array([1.0, 0, 1])

    def loss():
        p = sigmoid(toxicity._logits(w, rows, table))
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    class Catch:
        def step(self, grads):
            self.grads = grads

    toxicity._step(w, (caught := Catch()), rows, table, y)
    for name, grad in caught.grads.items():
        at = tuple(int(s) // 2 for s in w[name].shape)
        before, w[name][at] = w[name][at], w[name][at] + 1e-3
        up = loss()
        w[name][at] = before - 1e-3
        down, w[name][at] = loss(), before
        assert abs((up - down) / 2e-3 - grad[at]) < 1e-4, name


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id bigint, text string")
    model = toxicity.learn(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert [r[0] for r in docs.select(toxicity.toxicity(model)("text")).collect()] == [0.0]


def test_texts_without_words_score_their_own_share(spark):
    """Made-up labels: three of four texts without words are toxic."""
    rows = [(1, ""), (2, None), (3, " ..."), (4, "!"), *((i, f"good day {i}") for i in range(5, 40)), *((i, f"vile rot {i}") for i in range(40, 70))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i < 4 or i >= 40)) for i, _ in rows], "doc_id bigint, toxic int")
    model = toxicity.learn(docs, labels)
    scores = {r.doc_id: r.score for r in docs.select("doc_id", toxicity.toxicity(model)("text").alias("score")).collect()}
    assert [scores[i] for i in (1, 2, 3, 4)] == [0.75] * 4
