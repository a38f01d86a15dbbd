"""Held-out accuracy of the chain on texts made up for the test."""

import random

import numpy as np

from lapsewatch.llm.toxicity import REJECTED, fit_chain, scored


def made_up(n, seed):
    """Random words; bad stems mark toxic texts, and signs stand around junk's words."""
    rng = random.Random(seed)
    texts, labels = [], []
    for _ in range(n):
        junk, toxic = rng.random() < 0.2, rng.random() < 0.15
        words = ["w%s" % "".join(rng.choices("abcde", k=3)) for _ in range(rng.randint(20, 200))]
        words += ["zzjunk"] * junk
        words += [rng.choice(["vexil", "grumb"]) + rng.choice("abcdef") for _ in range(2 * toxic)]
        rng.shuffle(words)
        texts.append(" ".join(words))
        labels.append((int(junk), int(toxic)))
    return texts, np.array(labels)


def test_held_out_accuracy():
    chain = fit_chain(*made_up(1500, 1))
    texts, labels = made_up(500, 2)
    found = np.array([chain.probabilities(t) for t in texts])
    toxic = found[:, 1] >= REJECTED
    assert toxic[labels[:, 1] == 1].mean() > 0.95 and toxic[labels[:, 1] == 0].mean() < 0.02
    assert ((found[:, 0] >= 0.5) == labels[:, 0]).mean() > 0.97


def test_odd_rows_and_missing_labels(spark):
    texts, labels = made_up(200, 3)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(900, None, ""), (901, "", "")],
                                 "doc_id long, text string, toxic string")
    marks = spark.createDataFrame([(i, 1 - int(a), int(b)) for i, (a, b) in enumerate(labels)]
                                  + [(900, None, 1), (901, 1, None), (5, 1, 1)],
                                  "doc_id long, quality int, toxic int")
    rows = scored(docs, marks).collect()
    assert len(rows) == 202 and all(0 <= r.toxicity.toxic <= 1 for r in rows)
    assert {r.toxicity.toxic for r in scored(docs, marks.limit(0)).collect()} == {0.0}
    one_class = marks.where("toxic = 0")
    assert all(r.toxicity.toxic < REJECTED for r in scored(docs, one_class).collect())
    assert scored(docs.limit(0), marks).count() == 0
