"""Near-duplicate documents by SimHash fingerprints a few bits apart."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.batches import map_batches, saved, unused_names
from orderlake.llm.components import components

BITS = 64
SEED = 42
# A block of fingerprints up to this size is searched in one piece; a larger
# one is first divided by further bits.
BLOCK_ROWS = 4096
LEAF = 32
_CHUNK = 1 << 14


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles, as an unsigned 64-bit number.

    A bit is set if more than half of the shingle hashes have it. Words are runs
    without ASCII white space, with A-Z in lower case. A text shorter than a
    shingle is hashed whole; one without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    n = len(words) - shingle_words + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.dtype("<u8"), n)
    votes = np.zeros(BITS, np.int64)
    for at in range(0, n, _CHUNK):
        octets = hashes[at:at + _CHUNK].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a signed long) of every document."""
    def make():
        def step(rows: dict) -> dict:
            found = np.array([fingerprint(t, shingle_words) for t in rows["text"]], np.uint64)
            return {"doc_id": rows["doc_id"], "fingerprint": found.view(np.int64)}
        return step
    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")),
                       make, "doc_id long, fingerprint long")


def gray_rank(values: np.ndarray) -> np.ndarray:
    """The place of each value in the reflected binary (Gray) code's order."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Fingerprints in Gray order, under nodes that hold the bits their members share.

    Neighbours in Gray order agree on most bits. A leaf node covers ``LEAF`` neighbours
    and an upper node ``LEAF`` leaves; each keeps a mask of the bits on which all
    its members agree, and their pattern. A query's differences under the mask
    are a lower bound for every member, so a node over the limit is skipped whole.
    """

    def __init__(self, values: np.ndarray):
        self.values = values[np.argsort(gray_rank(values), kind="stable")]
        self.leaves = self._nodes(self.values, self.values)
        self.uppers = self._nodes(*self.leaves)

    @staticmethod
    def _nodes(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per ``LEAF`` neighbours: the bits set in all members, and in any."""
        at = np.arange(0, len(low), LEAF)
        return np.bitwise_and.reduceat(low, at), np.bitwise_or.reduceat(high, at)

    @staticmethod
    def _may_hold(nodes: tuple[np.ndarray, np.ndarray], query: np.uint64, most: int) -> np.ndarray:
        in_all, in_any = nodes
        return np.bitwise_count((in_all & ~query) | (query & ~in_any)) <= most

    @staticmethod
    def _members(nodes: np.ndarray, size: int) -> np.ndarray:
        members = (nodes[:, None] * LEAF + np.arange(LEAF)).ravel()
        return members[members < size]

    def near(self, query: np.uint64, most: int) -> np.ndarray:
        """Positions of all values at most ``most`` bits from the query."""
        if len(self.values) <= LEAF:
            rows = np.arange(len(self.values))
        else:
            leaves = self._members(np.flatnonzero(self._may_hold(self.uppers, query, most)), len(self.leaves[0]))
            leaves = leaves[self._may_hold((self.leaves[0][leaves], self.leaves[1][leaves]), query, most)]
            rows = self._members(leaves, len(self.values))
        return rows[np.bitwise_count(self.values[rows] ^ query) <= most]

    def links(self, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs that join all values connected through steps of ``most`` bits.

        Each value is searched once and links to the value that first reached it,
        so a group of n values gives n - 1 pairs.
        """
        reached = np.full(len(self.values), -1)
        for start in range(len(self.values)):
            if reached[start] >= 0:
                continue
            reached[start] = start
            waiting = [start]
            while waiting:
                found = self.near(self.values[waiting.pop()], most)
                new = found[reached[found] < 0]
                reached[new] = start
                waiting.extend(new.tolist())
        linked = np.flatnonzero(reached != np.arange(len(reached)))
        return self.values[linked], self.values[reached[linked]]


def _part_masks(used: int, most: int) -> list[int]:
    """``used`` plus each of ``most`` + 1 groups of the other bits."""
    free = [b for b in range(BITS) if not used >> b & 1]
    return [used | sum(1 << b for b in free[k::most + 1]) for k in range(most + 1)]


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def _links_within(blocks: DataFrame, most: int) -> DataFrame:
    """Search every block, each at most ``BLOCK_ROWS`` fingerprints, by its own Gray index."""
    def make():
        def step(rows: dict) -> dict:
            found = [GrayIndex(np.array(v, np.int64).view(np.uint64)).links(most) for v in rows["members"]]
            return {name: np.concatenate([pair[k] for pair in found] or [np.zeros(0, np.uint64)]).view(np.int64)
                    for k, name in enumerate(("a", "b"))}
        return step
    members = (blocks.groupBy("used", "block").agg(F.collect_list("fingerprint").alias("members"))
               .where(F.size("members") > 1).select("members"))
    return map_batches(members, make, "a long, b long")


def links(values: DataFrame, most: int = 4) -> DataFrame:
    """Pairs ``a, b`` that connect all distinct fingerprints up to ``most`` bits apart.

    Fingerprints at most ``most`` bits apart agree on at least one of ``most`` + 1
    groups of bits, so each meets all its neighbours in the blocks that share such a
    group. A block over ``BLOCK_ROWS`` is divided again by groups of the bits not
    used so far; with 12 bits left no block can be larger, so nothing is cut off.
    """
    waiting, masks, found = values.select("fingerprint", F.lit(0).cast("long").alias("used")), [0], None
    while True:
        children = {m: _part_masks(m, most) for m in masks}
        table = F.create_map(*(x for m, parts in children.items() for x in (
            F.lit(_signed(m)).cast("long"), F.array(*(F.lit(_signed(p)).cast("long") for p in parts)))))
        blocks = (waiting.select("fingerprint", F.explode(F.element_at(table, F.col("used"))).alias("used"))
                  .withColumn("block", F.col("fingerprint").bitwiseAND(F.col("used"))))
        large = saved(blocks.groupBy("used", "block").agg(F.count("*").alias("n"))
                      .where(F.col("n") > BLOCK_ROWS).drop("n"))
        more = not large.isEmpty()
        own = _links_within(blocks.join(large, ["used", "block"], "left_anti") if more else blocks, most)
        found = own if found is None else found.union(own)
        if not more:
            return found.distinct()
        waiting = saved(blocks.join(large, ["used", "block"], "left_semi").select("fingerprint", "used"))
        masks = sorted({p for parts in children.values() for p in parts})


def near_duplicates(docs: DataFrame, shingle_words: int = 4, most: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    Documents whose fingerprints differ in at most ``most`` bits are linked; the
    component is the smallest doc_id reachable over links, the document's own
    included. Null and wordless texts share fingerprint 0 and are linked like any
    other. Rows with a null doc_id take part and never name a component unless
    it has no other rows; repeated rows are returned as often as they come.
    """
    marked = saved(fingerprints(docs, shingle_words))
    values = saved(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = components(links(values, most))
    rooted = (values.join(roots, values.fingerprint == roots.node, "left")
              .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(rooted.join(named, "root").select("fingerprint", "component_id"), "fingerprint") \
        .select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, most: int = 4) -> DataFrame:
    """The documents, unchanged, without those whose group has a smaller doc_id.

    Rows that share a doc_id stay or go together; rows without one stay.
    """
    name, = unused_names(docs, "gone_id")
    gone = (near_duplicates(docs, shingle_words, most).where("component_id < doc_id")
            .select(F.col("doc_id").alias(name)).distinct())
    return docs.join(gone, docs["doc_id"] == gone[name], "left_anti")
