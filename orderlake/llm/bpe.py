"""Byte-pair encoding and decoding as streaming transducers.

Works from a tokenizer file of the ``tokenizers`` library whose BPE model marks
word ends: text in normal form C, lower case, white space dropped.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import re
from bisect import bisect_left
from collections import defaultdict

import numpy as np
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.batches import map_batches

WORD_END = "</w>"
# How a word of printable ASCII divides: contractions, letters, single digits, other signs.
PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")
# str.split() also cuts at these four control characters, which are no white space in a text.
SEPARATORS = re.compile(r"[\x1c-\x1f]")
WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]+")
CACHED = 300_000
_CHUNK = 1 << 16


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in the vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the characters
    from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class Merges:
    """The merge list, with how far to the right a merge can depend on the text."""

    def __init__(self, merges: list):
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in merges]
        self.rank = {pair: k for k, pair in enumerate(pairs)}
        self.lookahead = self._lookahead(pairs)
        self.longest = max((len((a + b).replace(WORD_END, "")) for a, b in pairs), default=1)
        # Long words go through windows of this many symbols.
        self.window = 2 * (self.lookahead + self.longest)

    def _lookahead(self, pairs: list[tuple[str, str]]) -> int:
        """Symbols after a token's end that suffice to know that it stays.

        A token is lost only if its last part merges to the right before the
        token forms, which an earlier merge further right can prevent in turn.
        Such a chain visits merges of ever lower rank, so one pass in rank order
        finds the longest.
        """
        reach: dict[str, tuple[list[int], list[int]]] = defaultdict(lambda: ([], []))
        ends: dict[str, dict[str, int]] = defaultdict(dict)  # part at the right end -> rank that takes it up

        def beyond(part: str, before: int) -> int:
            ranks, far = reach[part]
            k = bisect_left(ranks, before)
            return far[k - 1] if k else 0

        for rank, (left, right) in enumerate(pairs):
            parts = {right: rank} | {p: min(k, rank) for p, k in ends[right].items()}
            size = len(right.replace(WORD_END, ""))
            total = size + max(beyond(part, taken) for part, taken in parts.items())
            ranks, far = reach[left]
            ranks.append(rank)
            far.append(max(total, far[-1] if far else 0))
            own = ends[left + right]
            for part, taken in parts.items():
                own[part] = max(own.get(part, -1), taken)
        return max((far[-1] for _, far in reach.values() if far), default=0)

    def apply(self, symbols: list[str]) -> list[str]:
        """Merge adjacent symbols, lowest rank first and leftmost among equals."""
        rank, none = self.rank.get, len(self.rank)
        ranks = [rank(pair, none) for pair in zip(symbols, symbols[1:], strict=False)]
        while ranks and (least := min(ranks)) < none:
            i = ranks.index(least)
            symbols[i] += symbols.pop(i + 1)
            del ranks[i]
            if i < len(ranks):
                ranks[i] = rank((symbols[i], symbols[i + 1]), none)
            if i:
                ranks[i - 1] = rank((symbols[i - 1], symbols[i]), none)
        return symbols

    def stream(self, word: str):
        """The tokens of one word, each yielded once no later symbol can change it.

        Holds one window of symbols at a time, however long the word is.
        """
        at = 0
        while at < len(word):
            window = list(word[at:at + self.window])
            last = at + len(window) == len(word)
            if last:
                window[-1] += WORD_END
            stable = len(window) if last else len(window) - self.lookahead
            done = 0
            for token in self.apply(window):
                size = len(token) - len(WORD_END) * token.endswith(WORD_END)
                if done + size > stable:
                    break
                done += size
                yield token
            at += done


class Tokenizer:
    """Encodes and decodes by one tokenizer file, given as its JSON text."""

    def __init__(self, source: str):
        spec = json.loads(source)
        self.ids: dict[str, int] = spec["model"]["vocab"]
        self.merges = Merges(spec["model"]["merges"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = "|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))
        self.marks = re.compile(f"({names})") if names else None
        self.alphabet = byte_alphabet()
        self.tokens = {i: t for t, i in (self.ids | self.special).items()}
        self.packed = {t: i.to_bytes(4, "little") for t, i in self.ids.items()}
        # The file's own normal form and character classes, for words beyond ASCII.
        rules = tokenizers.Tokenizer.from_str(source)
        self.normalizer, self.splitter = rules.normalizer, rules.pre_tokenizer
        self._words, self._pieces = _Memory(self._word_ids), _Memory(self._piece_ids)

    def _word_ids(self, word: str) -> bytes:
        """Token ids, as little-endian 32-bit numbers, of a run without white space."""
        if word.isascii() and word.isprintable():
            pieces = PIECES.findall(word.lower())
        else:
            pieces = [p for p, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(word))]
        return b"".join(map(self._pieces.__getitem__, pieces))

    def _piece_ids(self, piece: str) -> bytes:
        if len(piece) <= self.merges.window:
            tokens = self.merges.apply([*piece[:-1], piece[-1] + WORD_END])
        else:
            tokens = self.merges.stream(piece)
        return b"".join([self.packed[t] for t in tokens if t in self.packed])

    def encode(self, text: str):
        """Yield the text's token ids in blocks of little-endian 32-bit numbers."""
        for k, part in enumerate(self.marks.split(text) if self.marks else [text]):
            if k % 2:
                yield np.array([self.special[part]], "<u4").tobytes()
                continue
            words = WHITE_SPACE.split(part) if SEPARATORS.search(part) else part.split()
            for at in range(0, len(words), _CHUNK):
                yield b"".join(map(self._words.__getitem__, words[at:at + _CHUNK]))

    def decoder(self, surface: bool = False) -> Decoder:
        """A fresh decoder. ``surface`` gives the tokens' own spelling, separated by
        spaces, as the library does for a file that names no decoder."""
        if surface:
            return Decoder({i: t.encode() for i, t in self.tokens.items()}, b" ")
        octet = {c: b for b, c in enumerate(self.alphabet)}
        plain = {i: bytes(octet[c] for c in t.removesuffix(WORD_END)) + b" " * t.endswith(WORD_END)
                 for t, i in self.ids.items()}
        return Decoder(plain | {i: t.encode() for t, i in self.special.items()}, b"")


class _Memory(dict):
    """Remembers the ids of strings seen, and starts anew when full."""

    def __init__(self, find):
        super().__init__()
        self.find = find

    def __missing__(self, word: str) -> bytes:
        found = self.find(word)
        if len(word) <= 64:
            if len(self) >= CACHED:
                self.clear()
            self[word] = found
        return found


class Decoder:
    """Turns token ids into text as they come.

    Its state is the bytes of a character not yet complete and whether a separator
    is due, so memory does not grow with the text.
    """

    def __init__(self, octets: dict[int, bytes], separator: bytes):
        self.octets, self.separator = octets, separator
        self.restart()

    def restart(self) -> None:
        self.text, self.started = codecs.getincrementaldecoder("utf-8")("replace"), False

    def feed(self, ids: bytes) -> str:
        """The text that these ids complete."""
        if not ids:
            return ""
        found = self.separator.join(map(self.octets.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        if self.started:
            found = self.separator + found
        self.started = True
        return self.text.decode(found)

    def finish(self) -> str:
        """What an unfinished character at the end gives."""
        rest = self.text.decode(b"", True)
        self.restart()
        return rest


def read_tokenizer(path: str) -> str:
    """The JSON text of a tokenizer file on the driver's disk."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, n_tokens, ids`` (array of int) and ``decoded`` of every document.

    ``decoded`` is the text that the ids stand for, as a model would read it. A null text
    has no ids.
    """
    def make():
        own = Tokenizer(tokenizer)
        decoder = own.decoder()

        def step(rows: dict) -> dict:
            ids, decoded = [], []
            for text in rows["text"]:
                blocks = list(own.encode(text or ""))
                decoded.append("".join(map(decoder.feed, blocks)) + decoder.finish())
                ids.append(np.frombuffer(b"".join(blocks), "<i4"))
            return {"doc_id": rows["doc_id"], "n_tokens": list(map(len, ids)), "ids": ids, "decoded": decoded}
        return step
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), make,
                       "doc_id long, n_tokens long, ids array<int>, decoded string")


def digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode and decode every document and keep only digests of both.

    Returns ``doc_id, n_tokens, ids_sha256`` (of the ids as little-endian 32-bit
    numbers) and ``decoded_sha256`` (of the decoded surface text in UTF-8). Ids go
    from encoder to decoder block by block. A null text counts as empty; null ids
    and repeated rows are kept as they come.
    """
    def make():
        own = Tokenizer(tokenizer)
        decoder = own.decoder(surface=True)

        def one(text: str | None) -> tuple[int, str, str]:
            size, ids, decoded = 0, hashlib.sha256(), hashlib.sha256()
            for block in own.encode(text or ""):
                size += len(block) // 4
                ids.update(block)
                decoded.update(decoder.feed(block).encode())
            decoded.update(decoder.finish().encode())
            return size, ids.hexdigest(), decoded.hexdigest()

        def step(rows: dict) -> dict:
            found = [one(t) for t in rows["text"]]
            return {"doc_id": rows["doc_id"]} | {name: [f[k] for f in found] for k, name in
                                                 enumerate(("n_tokens", "ids_sha256", "decoded_sha256"))}
        return step
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), make,
                       "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
