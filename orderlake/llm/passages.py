"""Find short known texts inside long documents by MinHash containment.

A short item in a long document has little in common with the document as a whole, so
items are partitioned by size, and each document is cut into overlapping windows that fit
a partition: an item of the partition always lies whole in some window. An item and
its window agree on a MinHash value with a probability equal to their overlap, which
the partition's size bounds from below; the number of hashes follows from that bound. Items
that agree with a window on any value are candidates, and exact shingle
containment decides.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.batches import filter_batches, map_batches, saved

SHINGLE_WORDS = 5
CONTAINED = 0.8
# The chance that a window holds enough of an item and still shares no value with it.
MISS = 1e-6
# Items are searched in sets of about this many bytes of text, each sent to the executors once.
SET_BYTES = 32 << 20
_SIGNS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
# In UTF-8: signs of scripts that put no spaces between words, and their punctuation.
_WIDE_SIGNS = re.compile(rb"\xe3\x80[\x80-\xbf]|\xef\xbc[\x81-\x8f\x9a-\xa0]")
_UNSPACED = re.compile(rb"((?:[\xe3-\xe9]|\xe0[\xb8-\xbb]|\xe1[\x80-\x82\x9e\x9f]|\xf0[\xa0-\xb3][\x80-\xbf])[\x80-\xbf]{1,2})")


def word_hashes(text: bytes | None) -> np.ndarray:
    """Hashes of a text's words; letter case and signs don't count.

    Where a script doesn't part its words by spaces, each of its letters is a word.
    """
    text = (text or b"").lower().translate(_SIGNS)
    if not text.isascii():
        text = _UNSPACED.sub(rb" \1 ", _WIDE_SIGNS.sub(b" ", text))
    words = text.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def runs(hashes: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """One hash for every run of ``size`` words."""
    n = max(0, len(hashes) - size + 1)
    out = hashes[:n].copy()
    for k in range(1, size):
        out = (out ^ (out >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + n]
    return out ^ (out >> np.uint64(29))


def shingle_hashes(text: bytes | None) -> np.ndarray:
    """Hashes of all runs of five words."""
    return runs(word_hashes(text))


def hashes_needed(largest: int, smallest: int) -> int:
    """MinHash values for items of these sizes (in shingles) to be found with certainty ``MISS``."""
    held = math.ceil(CONTAINED * smallest)
    window = 2 * largest if largest > 1 else 1
    overlap = held / (window + smallest - held)
    return 1 if overlap >= 1 else math.ceil(math.log(MISS) / math.log(1 - overlap))


# Independent multipliers; related ones would make hashes miss the same items.
_FACTORS = np.random.default_rng(11).integers(1 << 63, size=1 << 10, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _minimum(shingles: np.ndarray, k: int) -> np.ndarray:
    """The k-th hash of each shingle, whose minimum over a set is a MinHash value."""
    return (shingles * _FACTORS[k]) >> np.uint64(20)


class PassageIndex:
    """The MinHash values of one set of items, by size partition.

    Items too short for a shingle are kept as whole sequences of words, if they have ``least_words``.
    """

    def __init__(self, items: list[bytes | None], least_words: int = 1):
        words = [word_hashes(t) for t in items]
        self.short = defaultdict(lambda: defaultdict(list))
        for item, own in enumerate(words):
            if least_words <= len(own) < SHINGLE_WORDS:
                self.short[len(own)][int(runs(own, len(own))[0])].append(item)
        self.shingles = [np.unique(runs(own)) for own in words]
        members = defaultdict(list)
        for item, own in enumerate(self.shingles):
            if len(own):
                members[1 << (len(own) - 1).bit_length()].append(item)
        self.parts = []
        for largest, own in sorted(members.items()):
            values = []
            for k in range(hashes_needed(largest, largest // 2 + 1)):
                lowest = np.array([_minimum(self.shingles[i], k).min() for i in own])
                order = np.argsort(lowest, kind="stable")
                values.append((lowest[order], np.array(own)[order]))
            self.parts.append((largest, values))

    def search(self, texts: list[bytes | None]) -> list[list[tuple[int, float]]]:
        """For each text the items it contains, with the share of their shingles it has."""
        words = [word_hashes(t) for t in texts]
        own = [runs(w) for w in words]
        held = [k for k, s in enumerate(own) if len(s)]
        found: list[set[int]] = [set() for _ in texts]
        if held:
            every = np.concatenate([own[k] for k in held])
            starts = np.cumsum([0] + [len(own[k]) for k in held[:-1]])
            for largest, values in self.parts:
                # Blocks of ``largest`` shingles; a window is a block and the next one of its text,
                # but for items of one shingle, which need only one.
                sizes = [-(-len(own[k]) // largest) for k in held]
                blocks = np.concatenate([s + np.arange(n) * largest for s, n in zip(starts, sizes, strict=True)])
                text = np.repeat(held, sizes)
                joined = np.append(text[1:] == text[:-1], False) & (largest > 1)
                for k, (lowest, items) in enumerate(values):
                    least = np.minimum.reduceat(_minimum(every, k), blocks)
                    # A window's lowest value is the lower one of its two blocks'.
                    least = np.where(joined, np.minimum(least, np.append(least[1:], least[-1:])), least)
                    at = np.searchsorted(lowest, least)
                    for place in np.flatnonzero(lowest[np.minimum(at, len(lowest) - 1)] == least).tolist():
                        first = at[place]
                        last = np.searchsorted(lowest, least[place], side="right")
                        found[text[place]].update(items[first:last].tolist())
        return [[(i, share) for i in sorted(near)
                 if (share := float(np.isin(self.shingles[i], own[k]).mean())) >= CONTAINED] + self._whole(words[k])
                for k, near in enumerate(found)]

    def _whole(self, words: np.ndarray) -> list[tuple[int, float]]:
        """The short items that occur word for word."""
        found = []
        for size, items in self.short.items():
            here = np.intersect1d(runs(words, size), np.fromiter(items, np.uint64, len(items)))
            found += [(i, 1.0) for value in here.tolist() for i in items[value]]
        return sorted(found)


def _item_sets(items: DataFrame, name: str):
    """The items, in sets of bounded size, as (keys, texts) on the driver."""
    rows = items.select(F.col(name).alias("key"), F.col("text").cast("binary").alias("text")).where("text is not null")
    total = rows.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    sets = 1 + total // SET_BYTES
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("key", "text"), F.lit(sets)))
    for k in range(sets):
        found = dealt.where(F.col("part") == k).orderBy("key", "text").collect()
        yield [r.key for r in found], [bytes(r.text) for r in found]


def find_passages(docs: DataFrame, items: DataFrame, name: str = "item_id") -> DataFrame:
    """``doc_id, <name>, containment`` for every item that a document contains.

    An item counts as contained if the document has at least 0.8 of its five-word
    shingles, or, if it is shorter than that, its words in sequence. ``items`` has the columns ``name`` and ``text``; every item is held against
    every document, one bounded set of items after another. Null texts and items
    without words match nothing; repeated documents or items are each
    reported; a null doc_id is reported as null.
    """
    kind = dict(items.dtypes)[name]
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    found = None
    for keys, texts in _item_sets(items, name):
        def make(keys=keys, texts=texts):
            index = PassageIndex(texts)

            def step(batch: dict) -> dict:
                hits = [(doc, keys[i], share) for doc, near in zip(batch["doc_id"], index.search(batch["text"]), strict=True)
                        for i, share in near]
                return {c: [h[k] for h in hits] for k, c in enumerate(("doc_id", name, "containment"))}
            return step
        own = map_batches(rows, make, f"doc_id long, `{name}` {kind}, containment double")
        found = own if found is None else found.union(own)
    return found


def keep_clean(docs: DataFrame, items: DataFrame, name: str = "item_id", least_words: int = 3) -> DataFrame:
    """The documents, unchanged, that contain none of the items.

    Items of fewer than ``least_words`` words take no document away: any text may hold a common word or two.
    The documents are saved between one set of items and the next, so a task holds one set at a time.
    """
    for k, (_, texts) in enumerate(_item_sets(items, name)):
        def make(texts=texts):
            index = PassageIndex(texts, least_words)
            return lambda batch: [not near for near in index.search([t and t.encode() for t in batch])]
        docs = filter_batches(saved(docs) if k else docs, make)
    return docs
