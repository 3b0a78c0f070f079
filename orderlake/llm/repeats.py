"""Remove long passages that occur more than once anywhere in a corpus.

A passage is a window of consecutive words. Hashing every window would send every
word through a shuffle, so a difference cover thins the first search: a set of
residues such that any two positions, moved on together by fewer than ``PERIOD``
words, both land on covered positions. Two equal windows therefore share at least one
short anchor that starts at a covered position in both. Only text around shared
anchors is compared further: first in long stretches, again at covered positions,
each of which settles many windows at once; then window by window where a match
begins and ends.
"""

from __future__ import annotations

import hashlib

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from orderlake.llm.batches import map_batches

PERIOD = 21
COVER = (0, 1, 4, 14, 16)
_COVERED = np.isin(np.arange(PERIOD), COVER)


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = (a ^ (a >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + b
    return (out ^ (out >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive word hashes, in log(size) steps."""
    n = len(words) - size + 1
    if n <= 0:
        return words[:0]
    out, at, block, width = None, 0, words, 1
    while True:
        if size & width:
            part = block[at:at + n]
            out, at = part if out is None else _mix(out, part), at + width
        if at == size:
            return out
        block, width = _mix(block[:-width], block[width:]), 2 * width


def _word_hashes(text: bytes | None) -> np.ndarray:
    words = (text or b"").split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _spots(found: list, doc_ids: list) -> dict:
    """Rows for hashes and their places. A hash that the batch holds more than once is
    known to be shared: the first row looks for further copies elsewhere, the others go
    wherever their place sends them, so a frequent passage does not fill one task."""
    hashes = np.concatenate([h for h, _ in found] or [np.zeros(0, np.uint64)])
    places = np.concatenate([p for _, p in found] or [np.zeros(0, np.int64)])
    docs = np.repeat(np.arange(len(found)), [len(p) for _, p in found])
    _, first, group, count = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    known = count[group] > 1
    spread = known.copy()
    spread[first] = False
    copy = known.astype(np.int8) + spread
    keys = np.where(spread, _mix(hashes, (docs * (1 << 32) + places).astype(np.uint64)), hashes)
    ids = [doc_ids[d] for d in docs.tolist()] if None in doc_ids else np.array(doc_ids, np.int64)[docs]
    return {"key": keys.view(np.int64), "copy": copy, "doc_id": ids, "place": places.astype(np.int32)}


def _around(places: list | None, first: int, end: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie from ``first`` up to ``end`` after one of ``places``."""
    edges, at = np.zeros(size + 1, np.int64), np.array(places or [], np.int64)
    np.add.at(edges, np.clip(at + first, 0, size), 1)
    np.add.at(edges, np.clip(at + end, 0, size), -1)
    return np.cumsum(edges)[:size] > 0


# ``copy``: 0 for a hash that its batch holds once, 1 for the first of several, 2 for the others.
_SPOT = "key long, copy tinyint, doc_id long, place int"


def _shared(spots: DataFrame, leads: bool = False) -> DataFrame:
    """Per document, the places whose hash occurs anywhere else; if asked, also those
    places that lead their hash, one for each."""
    alike = W.partitionBy("key")
    rows = spots.withColumn("copies", F.count("*").over(alike))
    found = [F.collect_set("place")]
    if leads:
        rows = rows.withColumn("first", F.min(F.struct("doc_id", "place")).over(alike))
        leading = (F.col("copy") < 2) & (F.col("first") == F.struct("doc_id", "place"))
        found.append(F.collect_set(F.when(leading, F.col("place"))))
    return rows.where("copy > 0 or copies > 1").groupBy("doc_id").agg(*found)


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256`` of every document.

    Words are runs without ASCII white space. A word goes if a window of ``window``
    words covers it whose word sequence also starts anywhere else, in the same
    document or another; every copy goes, and windows are judged on the texts as they
    came. The digest is of the kept words, joined by single spaces. Sequences are
    compared by 64-bit hashes.

    A null text has no words. Repeated rows are copies of each other. Where different
    texts share a doc_id, or have none, places found in one are removed in all.
    """
    anchor = window - PERIOD + 1
    if anchor < 1:
        raise ValueError(f"a window has {PERIOD} words at least")
    stretch = window + PERIOD - 1  # holds the windows at PERIOD places
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))

    def anchors():
        def step(rows: dict) -> dict:
            found = []
            for text in rows["text"]:
                words = _word_hashes(text)
                hashes = window_hashes(words, anchor) if len(words) >= window else words[:0]
                places = np.flatnonzero(np.resize(_COVERED, len(hashes)))
                found.append((hashes[places], places))
            return _spots(found, rows["doc_id"])
        return step

    def stretches():
        def step(rows: dict) -> dict:
            found = []
            for text, shared in zip(rows["text"], rows["anchors"], strict=True):
                hashes = window_hashes(_word_hashes(text), stretch)
                places = np.sort(np.array(shared, np.int64))
                places = places[places < len(hashes)]
                found.append((hashes[places], places))
            return _spots(found, rows["doc_id"])
        return step

    def windows():
        def step(rows: dict) -> dict:
            found = []
            for text, shared, settled, leading in zip(
                    rows["text"], rows["anchors"], rows["stretches"], rows["leads"], strict=True):
                hashes = window_hashes(_word_hashes(text), window)
                # Windows with a shared anchor at one of their first places. Of those that repeated
                # stretches hold, one copy is enough for others to be compared with.
                places = np.flatnonzero(_around(leading, 0, PERIOD, len(hashes))
                                        | _around(shared, 1 - PERIOD, 1, len(hashes))
                                        & ~_around(settled, 0, PERIOD, len(hashes)))
                found.append((hashes[places], places))
            return _spots(found, rows["doc_id"])
        return step

    def cut():
        def step(rows: dict) -> dict:
            out: dict[str, list] = {"doc_id": rows["doc_id"], "n_words": [], "n_removed": [], "kept_sha256": []}
            for text, settled, repeated in zip(rows["text"], rows["stretches"], rows["windows"], strict=True):
                kept = words = (text or b"").split()
                if settled or repeated:
                    gone = _around(settled, 0, stretch, len(words)) | _around(repeated, 0, window, len(words))
                    kept = [words[k] for k in np.flatnonzero(~gone).tolist()]
                out["n_words"].append(len(words))
                out["n_removed"].append(len(words) - len(kept))
                out["kept_sha256"].append(hashlib.sha256(b" ".join(kept)).hexdigest())
            return out
        return step

    def beside(how: str, *tables: tuple) -> DataFrame:
        # All joins deal the texts by doc_id, so Spark shuffles them once.
        out = texts
        for found, *names in tables:
            own = found.toDF(f"{names[0]}_id", *names).hint("shuffle_hash")
            out = out.join(own, texts.doc_id.eqNullSafe(own[f"{names[0]}_id"]), how if out is texts else "left")
        return out.select("doc_id", "text", *(name for _, *names in tables for name in names))

    shared = _shared(map_batches(texts, anchors, _SPOT))
    settled = _shared(map_batches(beside("inner", (shared, "anchors")), stretches, _SPOT), leads=True)
    repeated = _shared(map_batches(beside("inner", (shared, "anchors"), (settled, "stretches", "leads")), windows, _SPOT))
    return map_batches(beside("left", (settled, "stretches", "leads"), (repeated, "windows")), cut,
                       "doc_id long, n_words long, n_removed long, kept_sha256 string")
