"""Document fingerprints from the phrases of a Lempel-Ziv parse.

Two texts that compress well together share dictionary phrases. The parse cuts a text
into phrases, each the longest one seen before plus one more character; the
smallest hashes of the phrase set stand for the set and estimate its overlap
(Jaccard) with another's.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.batches import map_batches

HASHES = 128


def phrases(text: str) -> set[str]:
    """The phrases of a text's Lempel-Ziv (1978) parse."""
    seen: set[str] = set()
    start, size, end = 0, 1, len(text)
    while start < end:
        # Every beginning of a phrase is a phrase, so the search may start at any length.
        piece = text[start:start + size]
        if piece in seen:
            while piece in seen and start + size < end:
                size += 1
                piece = text[start:start + size]
        else:
            while size > 1 and (shorter := piece[:-1]) not in seen:
                piece, size = shorter, size - 1
        seen.add(piece)
        start += size
    return seen


def signature(text: str) -> np.ndarray:
    """The ``HASHES`` smallest 32-bit hashes of the text's phrases, in order."""
    found = phrases(text)
    hashes = np.unique(np.fromiter(map(xxhash.xxh32_intdigest, found), np.uint32, len(found)))
    return hashes[:HASHES]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common phrases: 1 for equal sets (two empty ones too), 0 for none."""
    both = np.union1d(a, b)[:HASHES]
    if not len(both):
        return 1.0
    return float(np.isin(both, a, assume_unique=True)[np.isin(both, b, assume_unique=True)].sum() / len(both))


def compare(rows: DataFrame, others: list[str], kept: list[str] | None = None) -> DataFrame:
    """Fingerprint ``text`` and the texts in the columns ``others``, and compare them.

    Returns ``doc_id, n_chars, fingerprint`` and, for each other column, ``<column>_fingerprint``
    and ``near_<column>`` (0 to 1), with the string columns ``kept``. Fingerprints are hexadecimal, eight digits a hash.
    Null texts are empty; an empty text has an empty fingerprint and equals only
    another one. Null doc_ids and repeated rows are kept.
    """
    columns, kept = ["text", *others], kept or []

    def make():
        # Neighbouring rows often share a text.
        sign = lru_cache(4)(signature)

        def step(batch: dict) -> dict:
            out = {c: batch[c] for c in kept} | {"doc_id": batch["doc_id"], "n_chars": [len(t or "") for t in batch["text"]]}
            marks = {c: [] for c in columns}
            for row in zip(*(batch[c] for c in columns), strict=True):
                for c, text in zip(columns, row, strict=True):
                    marks[c].append(sign(text or ""))
            for c in columns:
                name = "fingerprint" if c == "text" else f"{c}_fingerprint"
                out[name] = [m.astype(">u4").tobytes().hex() for m in marks[c]]
            for c in others:
                out[f"near_{c}"] = [likeness(a, b) for a, b in zip(marks["text"], marks[c], strict=True)]
            return out
        return step

    schema = "doc_id long, n_chars long, fingerprint string" + "".join(
        f", {c}_fingerprint string, near_{c} double" for c in others) + "".join(f", {c} string" for c in kept)
    return map_batches(rows.select(F.col("doc_id").cast("long"), *columns, *kept), make, schema)
