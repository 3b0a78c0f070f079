"""Score texts for toxicity by a bidirectional gated recurrent network.

The network reads windows of words. Of each word it sees how much more often the word, and the runs
of characters in it, occur in toxic training texts than in others; the characters also tell of inflected and
misspelt words that training never had. Attention pools the states of both directions into one score
for the window. All overlapping windows of a text are scored, and the highest score is the text's.

The model is trained in numpy on a bounded sample of labelled documents. Only the highest window of each
document teaches the network, since a toxic text is mostly harmless words.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.batches import map_batches

WINDOW = 32
STRIDE = 24
GRAMS = (3, 4, 5)
BUCKETS = 1 << 19
INPUTS = 3
HIDDEN = 8
# At most this many documents of each label train the model, none of them longer than this.
SAMPLE_PER_LABEL = 1500
SAMPLE_CHARACTERS = 20_000
# Occurrences that a word or run of characters must outweigh to count as a sign of either label.
DOUBT = 2.0
FOLDS = 4
EPOCHS = 10
# A small sample is seen more often than that.
LEAST_STEPS = 400
BATCH = 128
RATE = 0.02
# Windows scored at a time, and words whose inputs a task remembers from one batch to the next.
BLOCK = 1024
REMEMBERED = 200_000

WORD = re.compile(r"[^\W_]+")
_MIX = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0x100000001B3)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return ((hashes ^ (hashes >> np.uint64(29))) * _MIX >> np.uint64(65 - BUCKETS.bit_length())).astype(np.int64)


def buckets(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's bucket, those of its runs of characters, and where each word's runs begin.

    A word counts with a sign before and after it, so its ends have runs of their own. There is a row of runs for each
    sign or letter, with one column per length; -1 stands for a run that would leave the word.
    """
    signs = np.frombuffer(" ".join(["", *words, ""]).encode("utf-32-le", "replace"), np.uint32)[:-1].astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    firsts = np.cumsum(sizes) - sizes
    within = np.arange(len(signs)) - np.repeat(firsts, sizes)
    left = np.repeat(sizes, sizes) - within
    whole = np.add.reduceat((signs + np.uint64(1)) * _MIX * (2 * within + 1).astype(np.uint64) ** np.uint64(3), firsts)
    padded, runs, hashes = np.append(signs, np.full(max(GRAMS), 32, np.uint64)), [], signs
    for k in range(1, max(GRAMS)):
        hashes = hashes * _STEP + padded[k:k + len(signs)]
        if k + 1 in GRAMS:
            runs.append(np.where(left >= k, _bucket(hashes * np.uint64(2 * k + 1)), -1))
    return _bucket(whole), np.stack(runs, 1), firsts


class Numbers(dict):
    """Numbers words in the order in which they first come."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number

    def read(self, text: str | None) -> np.ndarray:
        words = WORD.findall((text or "").lower())
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


@dataclass
class Model:
    """Signs of toxicity by bucket, and the network's weights; without weights every text scores 0."""

    words: np.ndarray
    runs: np.ndarray
    net: dict[str, np.ndarray] | None = None

    def inputs(self, words: list[str]) -> np.ndarray:
        """Per word: its own sign, the strongest of its runs, and their mean."""
        if not words:
            return np.zeros((0, INPUTS), np.float32)
        whole, runs, firsts = buckets(words)
        signs = self.runs[runs]  # the last bucket, which -1 reads, is kept at 0
        top = np.maximum.reduceat(signs.max(1), firsts)
        mean = np.add.reduceat(signs.sum(1), firsts) / np.diff(np.append(firsts, len(runs)))
        return np.stack([self.words[whole], top, mean], 1)


def windows(texts: list[np.ndarray], blank: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts' words in a row, the first word of each window, and the first window of each text.

    A text shorter than a window is filled up with ``blank``. The last window ends with the text.
    """
    words, starts, firsts, used, count = [], [], [], 0, 0
    for text in texts:
        if len(text) < WINDOW:
            text = np.append(text, np.full(WINDOW - len(text), blank))
        last = len(text) - WINDOW
        own = np.append(np.arange(0, last, STRIDE), last)
        words.append(text)
        starts.append(own + used)
        firsts.append(count)
        used, count = used + len(text), count + len(own)
    return np.concatenate(words), np.concatenate(starts), np.array(firsts)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def forward(net: dict[str, np.ndarray], x: np.ndarray, steps: list | None = None) -> tuple[np.ndarray, ...]:
    """Log odds of windows ``x`` (word, window, input), the states, and their attention.

    Both directions run side by side. One product gives the update and reset gates, halved, and the new state's
    parts from the inputs and from the past. ``steps`` collects what training needs.
    """
    h = HIDDEN
    seen = np.zeros((2, INPUTS + 1 + h, x.shape[1]), np.float32)
    seen[:, INPUTS] = 1
    past = seen[:, INPUTS + 1:]
    states = np.empty((len(x), 2 * h, x.shape[1]), np.float32)
    for t in range(len(x)):
        seen[0, :INPUTS], seen[1, :INPUTS] = x[t].T, x[-1 - t].T
        sums = net["gates"] @ seen
        gates = np.tanh(sums[:, :2 * h])
        gates *= 0.5
        gates += 0.5
        new = np.tanh(sums[:, 2 * h:3 * h] + gates[:, h:] * sums[:, 3 * h:])
        if steps is not None:
            steps.append((seen.copy(), gates, new, sums[:, 3 * h:]))
        past -= new
        past *= gates[:, :h]
        past += new
        states[t, :h], states[-1 - t, h:] = past
    heed, said = (net["pool"] @ states).transpose(1, 0, 2)
    heed = np.exp(heed - heed.max(0))
    heed /= heed.sum(0)
    return (heed * said).sum(0) + net["base"], states, heed, said


def verdicts(net: dict[str, np.ndarray], table: np.ndarray, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Log odds of every window; ``table`` has the inputs of each word number."""
    return np.concatenate([forward(net, table[words[starts[at:at + BLOCK] + np.arange(WINDOW)[:, None]]])[0]
                           for at in range(0, len(starts), BLOCK)])


def gradients(net: dict[str, np.ndarray], x: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
    """How the mean cross entropy of windows against 0 and 1 changes with each weight."""
    h, steps = HIDDEN, []
    odds, states, heed, said = forward(net, x, steps)
    off = ((_sigmoid(odds) - wanted) / len(wanted)).astype(np.float32)
    by_pool = np.stack([heed * off * (said - (heed * said).sum(0)), heed * off], 1)
    grad = {"base": off.sum(keepdims=True), "pool": np.einsum("tkb,thb->kh", by_pool, states),
            "gates": np.zeros_like(net["gates"])}
    by_state = net["pool"].T @ by_pool
    carried = np.zeros((2, h, x.shape[1]), np.float32)
    for t in reversed(range(len(x))):
        seen, gates, new, from_past = steps[t]
        update, reset = gates[:, :h], gates[:, h:]
        carried = carried + np.stack([by_state[t, :h], by_state[-1 - t, h:]])
        by_new = carried * (1 - update) * (1 - new * new)
        by_update = carried * (seen[:, INPUTS + 1:] - new) * 2 * update * (1 - update)
        by_reset = by_new * from_past * 2 * reset * (1 - reset)
        by_sums = np.concatenate([by_update, by_reset, by_new, by_new * reset], 1)
        grad["gates"] += by_sums @ seen.transpose(0, 2, 1)
        carried = carried * update + (net["gates"].transpose(0, 2, 1) @ by_sums)[:, INPUTS + 1:]
    grad["gates"] *= _joined()
    return grad


def _joined() -> np.ndarray:
    """Which weights there are: a new state's two parts see only the inputs, and only the past."""
    joined = np.ones((4 * HIDDEN, INPUTS + 1 + HIDDEN), np.float32)
    joined[2 * HIDDEN:3 * HIDDEN, INPUTS + 1:] = 0
    joined[3 * HIDDEN:, :INPUTS + 1] = 0
    return joined


def _signs(counts: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """Log of how much likelier a toxic document holds each bucket; ``counts`` is by label."""
    share = documents / documents.sum()
    signs = np.log((counts[1] + DOUBT * share[1]) / (counts[0] + DOUBT * share[0])) - np.log(share[1] / share[0])
    signs[-1] = 0
    return signs.astype(np.float32)


def fit(texts: list[str], toxic: list[int]) -> Model:
    """Train on texts with labels 0 and 1. Without two texts of each label the model knows nothing."""
    labels = np.array(toxic, np.int64)
    if min(np.bincount(labels, minlength=2)) < 2:
        return Model(np.zeros(BUCKETS, np.float32), np.zeros(BUCKETS, np.float32))
    # A document's own signs would give its label away, so it is read with those of the other folds.
    fold = np.empty(len(labels), np.int64)
    for y in (0, 1):
        fold[labels == y] = np.arange((labels == y).sum()) % FOLDS
    numbers = Numbers()
    read = [numbers.read(text) for text in texts]
    vocabulary = [*numbers, ""]
    whole, runs, firsts = buckets(vocabulary)
    ends = np.append(firsts[1:], len(runs))
    counts = np.zeros((2, FOLDS, 2, BUCKETS), np.float32)  # words and runs, fold, label
    for words, y, f in zip(map(np.unique, read), labels, fold, strict=True):
        sizes = (ends - firsts)[words]
        places = np.arange(sizes.sum()) + np.repeat(firsts[words] - np.cumsum(sizes) + sizes, sizes)
        counts[0, f, y, np.unique(whole[words])] += 1
        counts[1, f, y, np.unique(runs[places])] += 1
    documents = np.array([[((fold == f) & (labels == y)).sum() for y in (0, 1)] for f in range(FOLDS)])
    every, all_documents = counts.sum(1), documents.sum(0)
    table = np.concatenate([
        Model(*(_signs(e - c, all_documents - documents[f]) for e, c in zip(every, counts[:, f], strict=True)))
        .inputs(vocabulary) for f in range(FOLDS)])
    words, starts, first = windows(
        [own + len(vocabulary) * f for own, f in zip(read, fold, strict=True)], len(vocabulary) - 1)
    owner = np.repeat(np.arange(len(texts)), np.diff(np.append(first, len(starts))))
    return Model(*(_signs(e, all_documents) for e in every), _train(table, words, starts, owner, labels))


def _train(table: np.ndarray, words: np.ndarray, starts: np.ndarray, owner: np.ndarray,
           labels: np.ndarray) -> dict[str, np.ndarray]:
    """Teach the network the highest window of each document, chosen anew in every epoch."""
    rng = np.random.default_rng(7)
    net = {"gates": rng.normal(0, 0.3, (2, 4 * HIDDEN, INPUTS + 1 + HIDDEN)).astype(np.float32) * _joined(),
           "pool": rng.normal(0, 0.3, (2, 2 * HIDDEN)).astype(np.float32), "base": np.zeros(1, np.float32)}
    mean, spread = ({k: np.zeros_like(v) for k, v in net.items()} for _ in range(2))
    strongest, step = table[:, :2].sum(1)[words], 0
    odds = np.max([strongest[starts + k] for k in range(WINDOW)], 0)
    passes = max(1, LEAST_STEPS * BATCH // (EPOCHS * len(labels)))
    for epoch in range(EPOCHS):
        order = np.lexsort((-odds, owner))
        top = order[np.append(True, np.diff(owner[order]) > 0)]
        seen = np.concatenate([rng.permutation(top) for _ in range(passes)])
        for at in range(0, len(seen), BATCH):
            chosen = seen[at:at + BATCH]
            grad = gradients(net, table[words[starts[chosen] + np.arange(WINDOW)[:, None]]], labels[owner[chosen]])
            step += 1
            for k, g in grad.items():
                mean[k] += 0.1 * (g - mean[k])
                spread[k] += 0.01 * (g * g - spread[k])
                net[k] -= RATE * (1 - epoch / EPOCHS) * (mean[k] / (1 - 0.9 ** step)) \
                    / (np.sqrt(spread[k] / (1 - 0.99 ** step)) + 1e-6)
        odds = verdicts(net, table, words, starts)
    return net


def train(documents: DataFrame, labels: DataFrame) -> Model:
    """Fit a model to documents (``doc_id, text``) and their labels (``doc_id, toxic``: 0 or 1).

    Takes the first ``SAMPLE_PER_LABEL`` of each label by a hash of the id. Rows without an id, a label or a text don't count.
    """
    known = labels.where("doc_id is not null").select("doc_id", "toxic")
    chosen = [known.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_LABEL)
              for y in (0, 1)]
    sample = documents.select("doc_id", "text").where(F.length("text") <= SAMPLE_CHARACTERS) \
        .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").collect()
    sample.sort(key=lambda r: (r.doc_id, r.text))
    return fit([r.text for r in sample], [r.toxic for r in sample])


def score(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score, worst_word`` per document: 0 to 1, and the number of the word where its worst window begins.

    A null or empty text is scored as one window without words.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def make():
        model, numbers, table = shared.value, Numbers({"": 0}), np.zeros((1, INPUTS), np.float32)

        def step(batch: dict) -> dict:
            nonlocal numbers, table
            if model.net is None:
                zero = [0] * len(batch["doc_id"])
                return {"doc_id": batch["doc_id"], "score": zero, "worst_word": zero}
            if len(numbers) > REMEMBERED:
                numbers, table = Numbers({"": 0}), table[:1]
            words, starts, first = windows([numbers.read(text) for text in batch["text"]], 0)
            table = np.concatenate([table, model.inputs(list(islice(numbers, len(table), None)))])
            odds = verdicts(model.net, table, words, starts)
            tops = np.maximum.reduceat(odds, first)
            highest = np.flatnonzero(odds == np.repeat(tops, np.diff(np.append(first, len(odds)))))
            worst = highest[np.searchsorted(highest, first)]
            return {"doc_id": batch["doc_id"], "score": _sigmoid(tops.astype(np.float64)),
                    "worst_word": starts[worst] - starts[first]}

        return step

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(documents.select("doc_id", "text"), make, f"doc_id {kind}, score double, worst_word long")
