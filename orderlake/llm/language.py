"""Language identification by unigram models over the pieces of a public vocabulary.

Each language has a probability for every piece. A word's probability is the sum
over all ways to cut it into pieces, by the forward algorithm, so no single
segmentation has to be right. The piece probabilities are learned by expectation
maximisation from all labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter, deque

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.batches import filter_batches, map_batches, saved

UNKNOWN = "und"
ROUNDS = 3
# Longer runs of letters are no words and teach nothing; they are scored all the same.
WORD_LETTERS = 64
# Scores of words that a task remembers, over all languages, and letters that it looks at together.
CACHED = 2_000_000
LETTERS_AT_ONCE = 300_000
# A text is in no language if its letters are this many times as unlikely, against the median of
# labelled texts, as those of the unlikeliest hundredth.
FAR = 12.0
_ASCII_RUN = re.compile("[a-z]+")


def read_pieces(path: str) -> list[str]:
    """The pieces of a SentencePiece vocabulary that consist of letters, in lower case; a
    leading space stands for the start of a word."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    found = {model.id_to_piece(i).replace("▁", " ").lower() for i in range(model.get_piece_size())}
    return sorted(p for p in found if p.removeprefix(" ").isalpha())


def letter_runs(word: str) -> list[str]:
    """The runs of letters in a word, in lower case, each after a space."""
    word = word.lower()
    if word.isalpha():
        return [f" {word}"]
    runs = _ASCII_RUN.findall(word) if word.isascii() else "".join(c if c.isalpha() else " " for c in word).split()
    return [f" {run}" for run in runs]


def _extend(hashes: np.ndarray, letters: np.ndarray) -> np.ndarray:
    out = (hashes ^ letters) * np.uint64(0x9E3779B97F4A7C15)
    return out ^ (out >> np.uint64(32))


def _letters(runs: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The runs' lengths, and their code points by place and run, with zeros after the end."""
    sizes = np.array([len(r) for r in runs], np.int64)
    out = np.zeros((len(runs), int(sizes.max(initial=0))), np.uint64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.frombuffer("".join(runs).encode("utf-32-le"), "<u4")
    return sizes, np.ascontiguousarray(out.T)


class Pieces:
    """Finds pieces by a 64-bit hash of their letters."""

    def __init__(self, pieces: list[str]):
        self.other = len(pieces) + 1
        self.longest = max(map(len, pieces), default=1)
        sizes, letters = _letters(pieces)
        hashes, found = np.zeros(len(pieces), np.uint64), np.zeros(len(pieces), np.uint64)
        for place, row in enumerate(letters, 1):
            hashes = _extend(hashes, row)
            found[sizes == place] = hashes[sizes == place]
        self.order = np.append(np.argsort(found), len(pieces)).astype(np.int32)
        self.keys = np.append(np.sort(found), np.uint64(0))
        # Most letters in a row are no piece; a small table rules most of those out.
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[found >> np.uint64(44)] = True

    def find(self, hashes: np.ndarray, missing: int) -> np.ndarray:
        out = np.full(hashes.shape, missing, np.int32)
        rest = np.nonzero(self.maybe[hashes >> np.uint64(44)])
        likely = hashes[rest]
        at = np.searchsorted(self.keys[:-1], likely)
        out[rest] = np.where(self.keys[at] == likely, self.order[at] + 1, missing)
        return out


class Lattice:
    """All segmentations of some letter runs.

    ``steps`` has, for each place, the pieces that end there: their length, the runs that have one, and which it is.
    """

    def __init__(self, runs: list[str], pieces: Pieces):
        # Id 0 is no piece; the last id is any single letter that is no piece itself.
        self.sizes, letters = _letters(runs)
        self.longest = pieces.longest
        self.steps: list[list[tuple]] = [[] for _ in range(len(letters) + 1)]
        before = np.zeros_like(letters)
        for size in range(1, min(pieces.longest, len(letters)) + 1):
            before = _extend(before, letters[size - 1:])
            ids = pieces.find(before, 0 if size > 1 else pieces.other)
            if size == 1:
                for place, row in enumerate(ids, 1):
                    self.steps[place].append((1, slice(None), row))
            else:
                places, which = np.nonzero(ids)
                cuts = np.flatnonzero(np.diff(places, prepend=-1))
                for at, end in zip(cuts, np.append(cuts, len(places))[1:], strict=True):
                    own = which[at:end]
                    self.steps[places[at] + size].append((size, own, ids[places[at], own]))
            before = before[:-1]

    def forward(self, chances: np.ndarray, raised: np.ndarray | None = None) -> np.ndarray:
        """Probability of each run's first letters in one language, by place and run.

        ``raised``, if given, has the factors for pieces by their length and run.
        """
        out = np.zeros((len(self.steps), len(self.sizes)))
        out[0] = 1
        for place, step in enumerate(self.steps):
            for size, own, ids in step:
                chance = chances[ids] if raised is None else chances[ids] * raised[size, own]
                out[place, own] += out[place - size, own] * chance
        return out

    def log_totals(self, chances: np.ndarray) -> np.ndarray:
        """Log probability of each whole run in every language (``chances`` has a column for each).

        Only the last places are kept, and raised whenever they get too small to tell apart, so runs may be of any length.
        """
        out = np.zeros((len(self.sizes), chances.shape[1]))
        raised = np.zeros_like(out)
        recent = deque([np.ones_like(out)], maxlen=self.longest)
        for place, step in enumerate(self.steps[1:], 1):
            now = np.zeros_like(out)
            for size, own, ids in step:
                now[own] += recent[-size][own] * chances[ids]
            recent.append(now)
            if place % 8 == 0:
                small = (now < 1e-150) & (self.sizes[:, None] > place)
                if small.any():
                    for values in recent:
                        values[small] *= 1e150
                    raised[small] += 150
            done = self.sizes == place
            if done.any():
                out[done] = np.log(now[done]) - raised[done] * np.log(10)
        return out

    def expected(self, chances: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """How often one language uses each piece, over all segmentations by their probability.

        All segmentations of a run have the same letters, so a factor for each letter changes no share. Where a long
        run of rare letters would have too small a probability, the factor makes that of each whole run 1.
        """
        forward, raised = self.forward(chances), None
        back = np.zeros_like(forward)
        ends = self.sizes, np.arange(len(self.sizes))
        if forward[ends].min(initial=1) < 1e-200:
            each = np.exp(-self.log_totals(chances[:, None])[:, 0] / self.sizes)
            raised = each ** np.arange(self.longest + 1)[:, None]
            forward = self.forward(chances, raised)
        back[ends] = weights / forward[ends]
        counts = np.zeros(len(chances))
        for place in range(len(back) - 1, 0, -1):
            for size, own, ids in self.steps[place]:
                through = back[place, own] * (chances[ids] if raised is None else chances[ids] * raised[size, own])
                back[place - size, own] += through
                counts += np.bincount(ids, through * forward[place - size, own], len(counts))
        counts[0] = 0
        return counts


class Model:
    """Piece probabilities per language, and the scoring of whole texts by them.

    ``least`` is the log probability per letter under which a text is in none of the languages.
    """

    def __init__(self, languages: list[str], pieces: list[str], chances: np.ndarray, least: float = -np.inf):
        self.languages, self.pieces, self.chances, self.least = languages, pieces, chances, least

    def scorer(self):
        """A function from texts to (language, score, log probability per letter) that remembers words."""
        places = Pieces(self.pieces)
        width = len(self.languages)
        most = CACHED // max(width, 1)
        known: dict[str, int] = {}
        table = np.zeros((0, width + 1))  # log probabilities and the number of letters
        at_once = LETTERS_AT_ONCE // max(width, 1)

        def learn(words: set[str]) -> None:
            nonlocal table
            if len(known) + len(words) > most:
                known.clear()
                table = table[:0]
            ordered, rows, at = sorted(words, key=len), [], 0
            while at < len(ordered):
                end = at + 1
                while end < len(ordered) and len(ordered[end]) * (end - at) < at_once:
                    end += 1
                runs = [letter_runs(w) for w in ordered[at:end]]
                lattice = Lattice([r for own in runs for r in own], places)
                owner = np.repeat(np.arange(len(runs)), [len(own) for own in runs])
                sums = np.zeros((len(runs), width + 1))
                np.add.at(sums, owner, np.column_stack([lattice.log_totals(self.chances), lattice.sizes]))
                rows.append(sums)
                at = end
            known.update(zip(ordered, range(len(table), len(table) + len(ordered)), strict=True))
            table = np.concatenate([table, *rows])

        def one(words: list[str]) -> tuple[str, float, float]:
            total = np.zeros(width + 1)
            for at in range(0, len(words), 1 << 15):
                part = words[at:at + (1 << 15)]
                if new := set(part).difference(known):
                    if len(known) + len(new) > most:
                        new = set(part)
                    learn(new)
                total += table[np.fromiter(map(known.__getitem__, part), np.int64, len(part))].sum(axis=0)
            if not total[width] or not width:
                return UNKNOWN, 0.0, -np.inf
            odds = np.exp(total[:width] - total[:width].max())
            best = int(odds.argmax())
            return self.languages[best], float(odds[best] / odds.sum()), float(total[best] / total[width])

        def score(texts: list) -> list[tuple[str, float, float]]:
            # One lattice for the new words of many texts is far cheaper than one per text.
            out: list[tuple[str, float, float]] = []
            for at in range(0, len(texts), 500):
                own = [(t or "").split() for t in texts[at:at + 500]]
                new = set().union(*own).difference(known)
                if 0 < len(new) <= most:
                    learn(new)
                out.extend(map(one, own))
            return out
        return score


def train(labelled: DataFrame, pieces: list[str], bounded: bool = True) -> Model:
    """Learn a model from all of ``text, lang``; rows without text or language are left out.

    Spark counts the words of all texts and sums what each round expects; only the piece tables, languages
    times vocabulary, come to the driver. A ``bounded`` model also knows how unlikely a text's letters may be, for
    which every text is scored once; :func:`identify` doesn't need that.
    """
    usable = labelled.where("lang is not null and text is not null").select("lang", "text")
    spread = int(labelled.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def count():
        def step(rows: dict) -> dict:
            words: dict[str, Counter] = {}
            for lang, text in zip(rows["lang"], rows["text"], strict=True):
                words.setdefault(lang, Counter()).update(text.split())
            found: Counter = Counter()
            for lang, own in words.items():
                for word, n in own.items():
                    for run in letter_runs(word):
                        if len(run) <= WORD_LETTERS:
                            found[lang, run] += n
            return {"lang": [k[0] for k in found], "run": [k[1] for k in found], "n": list(found.values())}
        return step
    # The counts are few bytes but much work, so they stay spread over this many tasks.
    runs = saved(map_batches(usable, count, "lang string, run string, n long").repartition(spread, "lang", "run")
                 .groupBy("lang", "run").agg(F.sum("n").alias("n")))
    languages = [r.lang for r in runs.select("lang").distinct().orderBy("lang").collect()]
    rows = len(pieces) + 2
    chances = np.full((rows, len(languages)), 1 / rows)
    chances[0] = 0

    def expect(current: np.ndarray):
        def make():
            places = Pieces(pieces)

            def step(batch: dict) -> dict:
                out: dict[str, list] = {"piece": [], "lang": [], "n": []}
                own, runs, n = (np.array(batch[c], t) for c, t in (("lang", object), ("run", object), ("n", float)))
                for k, lang in enumerate(languages):
                    # Runs of like length together leave little of a lattice empty.
                    rest = np.array(sorted(np.flatnonzero(own == lang), key=lambda i: len(runs[i])), int)
                    for at in range(0, len(rest), 1_000):
                        rows = rest[at:at + 1_000]
                        counts = Lattice(runs[rows].tolist(), places).expected(current[:, k], n[rows])
                        used = np.flatnonzero(counts)
                        out["piece"].extend(used.tolist())
                        out["lang"].extend([k] * len(used))
                        out["n"].extend(counts[used].tolist())
                return out
            return step
        return make
    for _ in range(ROUNDS if languages else 0):
        sums = map_batches(runs, expect(chances), "piece int, lang int, n double").groupBy("piece", "lang").agg(F.sum("n"))
        found = np.array([tuple(r) for r in sums.collect()] or np.zeros((0, 3)))
        counts = np.full_like(chances, 0.1)
        counts[found[:, 0].astype(int), found[:, 1].astype(int)] += found[:, 2]
        counts[0] = 0
        chances = counts / counts.sum(axis=0)
    learned = Model(languages, pieces, chances)
    if not bounded:
        return learned

    def likelihoods():
        score = learned.scorer()
        return lambda batch: {"each": [each for _, _, each in score(batch["text"])]}
    median, low = map_batches(usable, likelihoods, "each double").where("each > double('-inf')") \
        .agg(F.percentile_approx("each", [0.5, 0.01], 10_000)).first()[0] or (-np.inf, 0.0)
    return Model(languages, pieces, chances, median - FAR * (median - low) - 1e-9)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, lang_pred, score`` from the whole text of every document.

    The score is the language's share of the probability of all languages, taken as
    equally frequent. A null text or one without a letter gives ``und`` with score 0,
    and so does a model that learned no language. Rows come back one for one.
    """
    def make():
        score = model.scorer()

        def step(rows: dict) -> dict:
            found = score(rows["text"])
            return {"doc_id": rows["doc_id"], "lang_pred": [x for x, _, _ in found],
                    "score": [s for _, s, _ in found]}
        return step
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), make,
                       "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: Model) -> DataFrame:
    """The documents, unchanged, whose text is in one of the model's languages.

    Texts without a letter go, and those whose letters are far less likely than any labelled text's, such
    as encoded data.
    """
    def make():
        score = model.scorer()
        return lambda texts: [found != UNKNOWN and each >= model.least for found, _, each in score(texts)]
    return filter_batches(docs, make)
