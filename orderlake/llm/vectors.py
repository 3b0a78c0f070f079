"""Compress vectors to short codes by parts, with integer codebooks.

Each component becomes a small integer, each vector is cut into equal parts, and every
part position has a codebook of that many entries as a byte can number. A part is stored
as the number of its nearest entry.

The nearest entries are found on a trie over the distinct parts of a batch, in
lexicographic order: a node holds the squared distances to all entries so far, so parts with
common first components share that work. Whole blocks of nodes go down at once, deepest
first, which bounds memory. Only codebooks pass through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.batches import bound_batches, saved

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
# Components count as at most this, so that distances stay exact.
LARGEST = 1 << 23
# Trie nodes handled at once.
BLOCK = 4096
# Totals of this many labels at most are sent to every task.
FEW_LABELS = 10_000


def is_usable(vector: str) -> Column:
    """Whether a vector is there, not empty, and has only finite components."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~odd, F.lit(False))


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(vectors.astype(np.float64) * SCALE), -LARGEST, LARGEST).astype(np.int64)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part and its squared distance; of equal ones, the first."""
    order = np.lexsort(parts.T[::-1])
    rows = parts[order]
    new = np.ones(rows.shape, bool)
    new[1:] = np.logical_or.accumulate(rows[1:] != rows[:-1], axis=1)
    starts = [np.flatnonzero(column) for column in new.T]
    best, far = np.empty(len(rows), np.int64), np.empty(len(rows), np.int64)

    def descend(level: int, nodes: np.ndarray, end: int, so_far: np.ndarray) -> None:
        lo, hi = np.searchsorted(starts[level], (nodes[0], end))
        for at in range(lo, hi, BLOCK):
            below = starts[level][at:min(at + BLOCK, hi)]
            stop = starts[level][at + BLOCK] if at + BLOCK < hi else end
            step = rows[below, level][:, None] - entries[:, level]
            sums = so_far[np.searchsorted(nodes, below, "right") - 1] + step * step
            if level + 1 < len(starts):
                descend(level + 1, below, stop, sums)
            else:
                best[below], far[below] = sums.argmin(1), sums.min(1)

    if len(rows):
        descend(0, np.zeros(1, np.int64), len(rows), np.zeros((1, len(entries)), np.int64))
    leaf = np.maximum.accumulate(np.where(new[:, -1], np.arange(len(rows)), 0))
    out = np.empty((2, len(rows)), np.int64)
    out[:, order] = best[leaf], far[leaf]
    return out[0], out[1]


def _vectors(column: pa.Array, parts: int) -> np.ndarray:
    """``vector, part, position`` of a batch, as whole numbers."""
    return whole_numbers(column.flatten().to_numpy(zero_copy_only=False)).reshape(len(column), parts, -1)


def _refine(kept: DataFrame, books: np.ndarray) -> np.ndarray:
    """Move each entry to the mean of the parts nearest to it, rounded down; unused ones stay."""
    parts, entries, size = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last column counts the parts.
        total = np.zeros((parts, entries, size + 1), np.int64)
        for batch in batches:
            vectors = _vectors(batch.column("vector"), parts)
            for p in range(parts):
                found, _ = nearest(vectors[:, p], books[p])
                np.add.at(total[p], found, np.pad(vectors[:, p], ((0, 0), (0, 1)), constant_values=1))
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total.ravel()[slots])], ["slot", "total"])

    total = np.zeros(parts * entries * (size + 1), np.int64)
    for slot, amount in kept.select("vector").mapInArrow(sums, "slot long, total long") \
            .groupBy("slot").agg(F.sum("total")).collect():  # as many rows as the codebooks have numbers
        total[slot] = amount
    total = total.reshape(parts, entries, size + 1)
    counts = total[..., -1:]
    return np.where(counts > 0, total[..., :-1] // np.maximum(counts, 1), books)


def compress(table: DataFrame, key: str, vector: str, parts: int = PARTS, entries: int = ENTRIES,
             rounds: int = ROUNDS) -> tuple[np.ndarray, DataFrame]:
    """Codebooks (``part, entry, position``) and the table's usable rows with ``code`` and ``error``.

    Codebooks start from the vectors with the smallest keys and are refined ``rounds`` times.
    ``code`` has one byte per part, ``error`` is the squared distance to what the code stands for.
    Null and empty vectors and those with a null or infinite component are left out, and so are
    vectors shorter or longer than the one with the smallest key; ``vector`` itself is dropped, other
    columns stay, but for those named ``code`` and ``error``. Repeated rows stay repeated. With no
    usable row there are no codebooks and no rows. All vectors must divide into ``parts``.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code byte numbers 1 to 256 entries")
    usable = table.where(is_usable(vector))
    first = usable.select(key, vector).orderBy(key, vector).limit(entries).collect()
    length = len(first[0][1]) if first else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    kept = usable.where(F.size(vector) == length)
    if any(len(row[1]) != length for row in first):
        first = kept.select(key, vector).orderBy(key, vector).limit(entries).collect()
    books = whole_numbers(np.array([row[1] for row in first]).reshape(len(first), parts, length // parts)).transpose(1, 0, 2)
    bound_batches(table.sparkSession)
    for _ in range(rounds if first else 0):
        books = _refine(kept.select(F.col(vector).alias("vector")), books)

    others = [c for c in table.columns if c not in (vector, "code", "error")]
    rows = kept.select(*others, F.col(vector).alias("__vector"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _vectors(batch.column("__vector"), parts)
            found = [nearest(vectors[:, p], books[p]) for p in range(parts)]
            codes = np.stack([f[0] for f in found], 1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), pa.array([c.tobytes() for c in codes], pa.binary()),
                 pa.array(sum(f[1] for f in found))], [*others, "code", "error"])

    schema = rows.drop("__vector").schema.add("code", "binary").add("error", "long")
    return books, rows.mapInArrow(encode, schema)


def digest(books: np.ndarray) -> str:
    """SHA-256 of all entries' numbers by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def with_label_error(coded: DataFrame, label: str = "label") -> DataFrame:
    """Add ``label_error``, the error of all rows of the same label; null is a label too."""
    coded = saved(coded)
    totals = saved(coded.groupBy(F.col(label).alias("__label")).agg(F.sum("error").alias("label_error")))
    if totals.count() <= FEW_LABELS:
        totals = F.broadcast(totals)
    return coded.join(totals, F.col(label).eqNullSafe(F.col("__label"))).drop("__label")
