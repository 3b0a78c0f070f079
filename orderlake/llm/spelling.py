"""Group the spelling variants of a corpus's words.

Two words are near if one inserted, deleted or replaced character separates them. A
variable-length gram index finds them:

1. The dictionary holds the grams (runs of characters) that many words share.
2. A word is decomposed into one gram per start. A gram in the dictionary takes in the next
   character, and so on until it is rare: common beginnings don't make long lists.
3. One edit changes only the grams that hold the edited place, at most as many as overlap at any
   place of the word. A near word so shares one of the word's rarest grams, that many and one more.
   Only their lists are merged.
4. The edit distance decides.

A gram keeps its place before the edit and moves by the difference of the lengths after it, so the lists
are kept by gram, place and length of the word.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.batches import bound_batches, saved

LETTERS = "[A-Za-zÀ-ÿ]"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LEAST_LETTERS = 7
LEAST_COUNT = 2
# A word is taken for a misspelling of a near one that is this many times as frequent.
DOMINANT = 10

SHORTEST_GRAM = 3
# The dictionary holds at most this many grams of each length, whatever the corpus.
DICTIONARY = 100_000
# Lists shorter than this are not worth a longer gram.
SHORT_LIST = 32
END = "$"


def count_words(documents: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS,
                least_count: int = LEAST_COUNT) -> DataFrame:
    """``word, n`` of all words with enough letters and occurrences; only A-Z are lower-cased."""
    runs = F.explode(F.regexp_extract_all(text, F.lit(f"{LETTERS}{{{least_letters},}}"), F.lit(0)))
    words = documents.select(runs.alias("word")).select(F.translate("word", CAPITALS, CAPITALS.lower()).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def frequent_grams(words: DataFrame, longest: int) -> dict[str, int]:
    """How many places hold each gram that is frequent enough for the dictionary."""
    marked = F.concat("word", F.lit(END))
    lengths = F.sequence(F.lit(SHORTEST_GRAM), F.lit(longest))
    grams = F.flatten(F.transform(lengths, lambda q: F.transform(
        F.sequence(F.lit(1), F.length(marked) - q + 1), lambda at: F.substring(marked, at, q))))
    counts = saved(words.select(F.explode(grams).alias("gram")).groupBy("gram").agg(F.count("*").alias("n")))
    of_length = counts.groupBy(F.length("gram").alias("size")).agg(
        F.greatest(F.sum("n") / DICTIONARY, F.lit(SHORT_LIST)).alias("least"))
    kept = counts.join(F.broadcast(of_length), F.length("gram") == F.col("size")).where("n > least")
    return {r.gram: r.n for r in kept.select("gram", "n").toLocalIterator()}


def rarest_grams(word: str, frequent: dict[str, int], longest: int) -> list[tuple[str, int]]:
    """The grams of a word, with their starts, of which any near word shares one."""
    marked = word + END
    n, found, over = len(marked), [], [0] * (len(marked) + 1)
    for start in range(n - SHORTEST_GRAM + 1):
        end = start + SHORTEST_GRAM
        while end < n and end - start < longest and marked[start:end] in frequent:
            end += 1
        gram = marked[start:end]
        found.append((frequent.get(gram, 0), gram, start))
        over[start] += 1
        over[end] -= 1
    affected = now = 0
    for change in over:
        now += change
        affected = max(affected, now)
    return [(gram, start) for _, gram, start in sorted(found)[:affected + 1]]


def _decomposed(words: DataFrame, frequent: dict[str, int], longest: int) -> DataFrame:
    bound_batches(words.sparkSession)
    shared = words.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [rarest_grams(w, shared.value, longest) for w in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([[g for g, _ in one] for one in grams], pa.list_(pa.string())),
                 pa.array([[s for _, s in one] for one in grams], pa.list_(pa.int32()))],
                ["word", "n", "gram", "start"])

    return words.select("word", "n").mapInArrow(run, "word string, n long, gram array<string>, start array<int>")


def near_words(words: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """Each pair of near words once: ``word, n, other, other_n``, the shorter word first.

    ``words`` has ``word, n``, without repeats and with no word under ``least_letters``, which must be 5 or more.
    """
    longest = least_letters - SHORTEST_GRAM + 1
    if longest < SHORTEST_GRAM:
        raise ValueError("a word of fewer than five letters can lose all its grams by one edit")
    listed = saved(_decomposed(words, frequent_grams(words, longest), longest)) \
        .select("word", "n", F.length("word").alias("size"), F.explode(F.arrays_zip("gram", "start")).alias("at")) \
        .select("word", "n", "size", "at.*")
    places = [(0, 0), (0, 1), (1, 1)]
    asked = listed.select("word", "n", F.explode(F.array(*(
        F.xxhash64("gram", F.col("start") + moved, F.col("size") + longer) for moved, longer in places))).alias("key"))
    kept = listed.select(F.col("word").alias("other"), F.col("n").alias("other_n"),
                         F.xxhash64("gram", "start", "size").alias("key"))
    ordered = (F.length("word") < F.length("other")) | (F.col("word") < F.col("other"))
    return asked.join(kept, "key").where(ordered & (F.levenshtein("word", "other", 1) == 1)).drop("key").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` of words that have a form: where their forms lead in the end.

    Each form is several times as frequent as its word, so chains are short and have no rings.
    """
    roots = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        beyond = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        further = saved(roots.join(beyond, "root", "left"))
        if further.where("beyond is not null").isEmpty():
            return roots
        roots = further.select("word", F.coalesce("beyond", "root").alias("root"))


def group_variants(documents: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS,
                   least_count: int = LEAST_COUNT) -> DataFrame:
    """Every word of the corpus with its likely right form.

    Returns ``word, n, n_near, form, form_n, root``: how often the word occurs, how many near words it has, the most
    frequent of these if it dominates (of equal ones the first in code-point order), and the form's form and so
    on to the last. A null or empty text has no words; a corpus without words gives no rows.
    """
    words = saved(count_words(documents, text, least_letters, least_count))
    pairs = near_words(words, least_letters)
    turned = F.struct(*(F.col(a).alias(b) for a, b in zip(("other", "other_n", "word", "n"), pairs.columns, strict=True)))
    both = pairs.select(F.inline(F.array(F.struct(*pairs.columns), turned)))
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), F.col("other").alias("word")))
    near = both.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    dominated = -F.col("best.rank") >= DOMINANT * F.col("n")
    found = saved(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(dominated, F.col("best.word")).alias("form"),
        F.when(dominated, -F.col("best.rank")).alias("form_n")))
    return found.join(_roots(found.where("form is not null")), "word", "left") \
        .withColumn("root", F.coalesce("root", "word"))
