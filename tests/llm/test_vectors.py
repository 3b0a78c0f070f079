"""Vector codes against plain distances to every entry, on invented vectors."""

import math
from collections import Counter

import numpy as np
import pytest

from orderlake.llm import vectors

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error int"


def plainly(numbers, entries, rounds):
    """Codebooks and codes by comparing every part with every entry."""
    books = numbers[:entries].transpose(1, 0, 2).copy()

    def codes():
        far = ((numbers[:, :, None] - books[None]) ** 2).sum(3)
        return far.argmin(2), far.min(2).sum(1)

    for _ in range(rounds):
        found, _ = codes()
        for p in range(books.shape[0]):
            for k in range(books.shape[1]):
                if (own := found[:, p] == k).any():
                    books[p, k] = numbers[own, p].sum(0) // own.sum()
    return books, *codes()


@pytest.mark.parametrize("block", [3, 4096])
def test_nearest_entry_on_the_trie(block, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", block)
    rng = np.random.default_rng(1)
    for size in (0, 1, 400):
        parts, entries = rng.integers(-4, 4, (size, 3)), rng.integers(-4, 4, (20, 3))
        far = ((parts[:, None] - entries) ** 2).sum(2)
        found, error = vectors.nearest(parts, entries)
        assert not size or (found == far.argmin(1)).all() and (error == far.min(1)).all()


def test_codes_equal_plain_distances(spark):
    rng = np.random.default_rng(2)
    values = rng.normal(0, 0.2, (300, 8)).astype(np.float32)
    values[200:] = values[7]  # a third of all rows are one vector
    rows = [(int(k), v.tolist(), [None, 1, 2][k % 3], "x", 1) for k, v in enumerate(values)]
    odd = [(1000, None, 1), (1001, [], 1), (1002, [0.1] * 7 + [None], 1), (1003, [math.nan] * 8, 1), (1004, [math.inf] * 8, 1),
           (1005, [0.1] * 4, 1)]
    table = spark.createDataFrame(rows + [(*o, "x", 1) for o in odd], SCHEMA).repartition(4)
    books, coded = vectors.compress(table, "vec_id", "embedding", parts=4, entries=16)
    found = {r.vec_id: r for r in vectors.with_label_error(coded).collect()}
    numbers = np.floor(values.astype(np.float64) * 256).astype(np.int64).reshape(300, 4, 2)
    own_books, codes, errors = plainly(numbers, 16, 2)
    assert (books == own_books).all() and set(found) == set(range(300))
    by_label = Counter()
    for (_, _, label, *_), error in zip(rows, errors, strict=True):
        by_label[label] += int(error)
    for k, r in found.items():
        assert (list(r.code), r.error, r.label_error) == (codes[k].tolist(), errors[k], by_label[r.label])


def test_no_vectors_and_repeated_rows(spark):
    none = vectors.compress(spark.createDataFrame([], SCHEMA), "vec_id", "embedding")[1]
    assert vectors.with_label_error(none).isEmpty()
    same = spark.createDataFrame([(1, [0.5] * 16, None, "x", 1)] * 3, SCHEMA)
    books, coded = vectors.compress(same, "vec_id", "embedding")
    assert [(bytes(r.code), r.error) for r in coded.collect()] == [(bytes(16), 0)] * 3
    with pytest.raises(ValueError, match="equal parts"):
        vectors.compress(same, "vec_id", "embedding", parts=5)
