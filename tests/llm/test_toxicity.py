"""The toxicity model on held-out invented texts, and its gradients against differences."""

import random

import numpy as np
import pytest

from orderlake.llm import toxicity

SCHEMA = "doc_id long, text string, score double, toxic int"
# Made-up stems that mark a text as toxic; each comes with many endings.
STEMS = ["grumbl", "zorkfa"]


def text(rng, toxic, words=120):
    out = ["".join(rng.choices(["ba", "lo", "mi", "tu", "ren", "sk"], k=rng.randrange(1, 5))) for _ in range(words)]
    for _ in range(3 * toxic):
        out[rng.randrange(words)] = rng.choice(STEMS) + "".join(rng.choices("aeiounst", k=3))
    return " ".join(out)


@pytest.fixture(scope="module")
def model():
    rng = random.Random(1)
    labels = [k % 4 == 0 for k in range(240)]
    return toxicity.fit([text(rng, y) for y in labels], [int(y) for y in labels])


def test_held_out_accuracy_and_odd_texts(spark, model):
    rng = random.Random(2)
    rows = [(k, text(rng, k % 2), 9.0, k % 2) for k in range(200)]
    long = text(rng, False, 30_000) + " " + text(rng, True, 40)
    rows += [(200, long, 9.0, 1), (201, None, 9.0, 0), (202, "", 9.0, 0), (203, " ?!", 9.0, 0), (204, "y" * 200_000, 9.0, 0),
             (205, "𝔘𝔫𝔦 ß İstanbul", 9.0, 0), (None, rows[1][1], 9.0, 1), rows[0]]
    found = toxicity.score(spark.createDataFrame(rows, SCHEMA).repartition(3), model).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    toxic = {r[0]: r[3] for r in rows}
    right = [(r.score >= 0.7) == toxic[r.doc_id] for r in found]
    assert np.mean(right) >= 0.97
    assert next(r.worst_word for r in found if r.doc_id == 200) >= 29_900


def test_gradients():
    rng = np.random.default_rng(0)
    net = {"gates": rng.normal(0, 0.5, (2, 4 * toxicity.HIDDEN, toxicity.INPUTS + 1 + toxicity.HIDDEN)) * toxicity._joined(),
           "pool": rng.normal(0, 0.5, (2, 2 * toxicity.HIDDEN)), "base": np.zeros(1)}
    x, wanted = rng.normal(0, 1, (9, 5, toxicity.INPUTS)), np.array([0, 1, 1, 0, 1])
    found = toxicity.gradients(net, x, wanted)

    def loss():
        odds = toxicity.forward(net, x)[0].astype(np.float64)
        return np.mean(np.logaddexp(0, np.where(wanted, -odds, odds)))

    for name, at in (("gates", (0, 3, 1)), ("gates", (1, 9, 6)), ("gates", (1, 20, 2)), ("gates", (0, 28, 9)), ("pool", (0, 3)),
                     ("pool", (1, 12)), ("base", (0,))):
        kept = net[name][at]
        net[name][at] = kept + 1e-2
        above = loss()
        net[name][at] = kept - 1e-2
        slope = (above - loss()) / 2e-2
        net[name][at] = kept
        assert slope == pytest.approx(found[name][at], abs=1e-3)


def test_training_rows(spark):
    rng = random.Random(3)
    documents = spark.createDataFrame([(k, text(rng, k % 2), 0.0, 5) for k in range(40)] + [(50, None, 0.0, 1)], SCHEMA)
    labels = spark.createDataFrame([(k, k % 2) for k in range(60)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    assert toxicity.train(documents, labels).net
    for nothing in (labels.limit(0), labels.where("toxic = 1")):
        known = toxicity.score(documents, toxicity.train(documents, nothing))
        assert {r.score for r in known.collect()} == {0}
