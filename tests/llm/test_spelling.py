"""Spelling variants against a comparison of all pairs of words, on small invented texts."""

import random
import re
from collections import Counter

import pytest

from orderlake.llm import spelling

SCHEMA = "doc_id long, text string, word string, n long"


def near(a, b):
    """Whether one inserted, deleted or replaced character turns a into b."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]


def compared(texts, least_letters=7):
    n = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run)
                for t in texts for run in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(run) >= least_letters)
    n = {w: k for w, k in n.items() if k > 1}
    close = {w: [o for o in n if near(w, o)] for w in n}
    best = {w: min(c, key=lambda o: (-n[o], o)) for w, c in close.items() if c}
    form = {w: o for w, o in best.items() if n[o] >= 10 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, n[w], len(close[w]), form.get(w), n.get(form.get(w)), root(w)) for w in n}


def damaged(rng, word):
    at = rng.randrange(len(word))
    return word[:at] + rng.choice(["", "é", "a", word[at] * 2]) + word[at + 1:]


def test_variants_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    base = ["".join(rng.choice(["ation", "inter", "ver", "ö", "Ü", "s", "t"]) for _ in range(rng.randrange(3, 6))) for _ in range(60)]
    base = [w + "abcdefg"[len(w):] for w in base]
    texts = [" ".join(rng.choice([w, w, damaged(rng, w)]) for w in rng.choices(base, k=40)) for _ in range(60)]
    # A chain of forms, ties, repeated rows, odd texts.
    texts += ["formula " * 300 + "formulas " * 30 + "formulass " * 3, "aaaaaaa aaaaaab " * 2, texts[0], None, "", "7 ... ×÷",
              ("y" * 100_000 + " ") * 2]
    documents = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], SCHEMA).repartition(3)
    found = spelling.group_variants(documents).select("word", "n", "n_near", "form", "form_n", "root").collect()
    wanted = compared(texts)
    assert len(found) == len(wanted) and {tuple(r) for r in found} == wanted
    assert ("formulass", 3, 1, "formulas", 30, "formula") in wanted


def test_common_grams_change_no_result(spark, monkeypatch):
    """With every gram in the dictionary, all grams are as long as they may be."""
    monkeypatch.setattr(spelling, "SHORT_LIST", 0)
    rng = random.Random(4)
    texts = [" ".join("".join(rng.choices("ab", k=rng.randrange(7, 10))) for _ in range(600))]
    documents = spark.createDataFrame([(1, texts[0], "x", 1)], SCHEMA)
    found = spelling.group_variants(documents).select("word", "n", "n_near", "form", "form_n", "root").collect()
    assert {tuple(r) for r in found} == compared(texts)


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([(1, "a b", "x", 1)], SCHEMA)).isEmpty()
    assert spelling.group_variants(spark.createDataFrame([], SCHEMA)).isEmpty()
    with pytest.raises(ValueError, match="five letters"):
        spelling.near_words(spark.createDataFrame([("abcd", 2)], "word string, n long"), 4)
