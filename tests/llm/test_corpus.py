"""The corpus operators against brute-force versions and round trips, on small invented texts."""

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from orderlake.llm import bpe, chat, jobs, language, licenses, passages, personal, phrases, repeats, sharding, simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard int, fingerprint string"
ITEMS = [(1, "one two three four five six seven eight"), (2, "short item"), (3, None)]


def words(rng, n, size=400):
    return " ".join(f"w{rng.randrange(size)}" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Invented documents: repeats, near copies, nulls, empty and long texts, unnamed rows."""
    rng = random.Random(5)
    shared, out = words(rng, 60), []
    for k in range(60):
        text = words(rng, rng.randrange(1, 200))
        if k % 4 == 0:
            text += " " + shared + " " + words(rng, 5)
        out.append([k, text, "en", f"s{k % 3 if k % 2 else 0}"])
    near = out[3][1].split() * 3
    out += [[60, " ".join(near), "en", None], [61, " ".join([*near[:-1], "x"]), "en", None], [62, None, None, None],
            [63, "", "en", "a"], [64, " \n\t", "en", "a"], [65, "y" * 300_000, "en", "a"], [66, out[3][1], "en", "a"]]
    out += [list(out[5]), [None, "no name", "en", "a"]]
    return [(*r, len(r[1] or ""), 7, "old") for r in out]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_shards_hold_the_mixture(docs, rows):
    found = sharding.interleave(docs, 4).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == Counter(
        (r[0], len((r[1] or "").encode()) + 1, zlib.crc32((r[1] or "").encode())) for r in rows)
    sizes = Counter(r.shard for r in found)
    assert set(sizes) == {0, 1, 2, 3} and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in found if r.shard == s) == list(range(n)) for s, n in sizes.items())
    source = {r[0]: r[3] for r in rows}
    for name, n in Counter(source.values()).items():
        for s in sizes:
            assert abs(sum(source[r.doc_id] == name for r in found if r.shard == s) - n / 4) <= 2


def test_simhash_components(docs, rows):
    def slow(text):
        w = (text or "").encode().lower().split()
        h = [xxhash.xxh64_intdigest(b" ".join(w[i:i + 4]), 42) for i in range(max(1, len(w) - 3))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
    marks = [(r[0], slow(r[1])) for r in rows]
    group = list(range(len(marks)))
    for i, (_, a) in enumerate(marks):
        for j, (_, b) in enumerate(marks[:i]):
            if (a ^ b).bit_count() <= 4:
                group = [group[j] if g == group[i] else g for g in group]
    first = {g: min((m[0] for m, h in zip(marks, group, strict=True) if h == g and m[0] is not None), default=None)
             for g in group}
    expected = Counter((d, f, first[g]) for (d, f), g in zip(marks, group, strict=True))
    found = simhash.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in found) == expected
    kept = simhash.drop_near_duplicates(docs.withColumn("gone_id", F.lit(0))).collect()
    assert Counter(r.doc_id for r in kept) == Counter(d for (d, _, c), n in expected.items() for _ in range(n) if d is None or d == c)


def test_large_blocks_are_divided(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 8)
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(12)]
    values = sorted({c ^ sum(1 << b for b in rng.sample(range(64), 2)) for c in centres for _ in range(12)})
    table = spark.createDataFrame([(simhash._signed(v),) for v in values], "fingerprint long")
    found = {r.node: r.root for r in simhash.components(simhash.links(table)).collect()}
    root = [found.get(simhash._signed(v), simhash._signed(v)) for v in values]
    for i, a in enumerate(values):
        for j, b in enumerate(values):
            if (a ^ b).bit_count() <= 4:
                assert root[i] == root[j]
    assert len(set(root)) == 12


def test_gray_index_finds_all_neighbours():
    rng = np.random.default_rng(2)
    values = np.unique(rng.integers(0, 1 << 20, 3000, np.uint64))
    index = simhash.GrayIndex(values)
    for query in values[:50]:
        near = index.values[index.near(query, 3)]
        assert sorted(near) == sorted(values[np.bitwise_count(values ^ query) <= 3])


def test_repeated_passages(docs, rows):
    own = [r for r in rows if r[0] is not None]
    starts = Counter()
    for r in own:
        w = (r[1] or "").split()
        starts.update(tuple(w[i:i + 35]) for i in range(len(w) - 34))
    expected = Counter()
    for r in own:
        w = (r[1] or "").split()
        gone = {k for i in range(len(w) - 34) if starts[tuple(w[i:i + 35])] > 1 for k in range(i, i + 35)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        expected[r[0], len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()] += 1
    found = repeats.remove_repeats(docs.where("doc_id is not null")).collect()
    assert Counter(map(tuple, found)) == expected
    assert sum(r.n_removed for r in found) > 500


def test_cover_meets_every_shift():
    covered = {(a - b) % repeats.PERIOD for a in repeats.COVER for b in repeats.COVER}
    assert covered == set(range(repeats.PERIOD))


@pytest.fixture(scope="module")
def tokenizer():
    return jobs.word_tokenizer()


def test_bpe_equals_the_library(tokenizer):
    import tokenizers

    library, own = tokenizers.Tokenizer.from_str(tokenizer), bpe.Tokenizer(tokenizer)
    rng = random.Random(3)
    parts = ["a", "the", "ing", "'s", "'", "S", "Σ", "é", "<|endoftext|>", "<|x", " ", "\n", "12", "!", "\x1c", "日本", "İ"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3000)]
    texts += ["".join(rng.choices("abcdeinrst"[:k], k=5000)) for k in range(1, 11)]
    for text in texts:
        expected = library.encode(text, add_special_tokens=False).ids
        blocks, decoder = list(own.encode(text)), own.decoder(surface=True)
        assert np.frombuffer(b"".join(blocks), "<u4").tolist() == expected
        assert "".join(map(decoder.feed, blocks)) + decoder.finish() == library.decode(expected, skip_special_tokens=False)


def test_bpe_decodes_what_it_read(docs, tokenizer):
    for r in bpe.encode(docs.where("length(text) < 5000"), tokenizer).join(docs.select("doc_id", "text"), "doc_id").collect():
        assert "".join(r.decoded.split()) == "".join(r.text.lower().split())


def test_language_of_held_out_texts(spark):
    rng = random.Random(4)
    common = {"aa": ["the", "thing", "with", "tion"], "bb": ["der", "lich", "schen", "ung"]}
    made = [(k, " ".join("".join(rng.choices(common[x], k=2)) for _ in range(20)), x)
            for k, x in enumerate(rng.choices(["aa", "bb"], k=200))]
    table = spark.createDataFrame([*made, (900, None, "aa"), (901, "12 !", "bb"), (902, "x", None)],
                                  "doc_id long, text string, lang string")
    pieces = language.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_VOCABULARY))
    model = language.train(table.where("doc_id < 100 or doc_id >= 900"), pieces)
    found = {r.doc_id: r for r in language.identify(table, model).collect()}
    assert all(found[k].lang_pred == x and 0 <= found[k].score <= 1 for k, _, x in made if k >= 100)
    assert found[900].lang_pred == found[901].lang_pred == "und"
    # Made-up encoded data goes, as do number signs, which are no letters.
    blob = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=3000))
    odd = spark.createDataFrame([(910, "½ ² ① Ⅷ", "aa"), (911, blob, "aa"), (912, "", "aa")], table.schema)
    assert {r.doc_id for r in language.keep_identified(table.union(odd), model).collect()} == {k for k, _, _ in made}
    assert {r.doc_id: r.lang_pred == "und" for r in language.identify(odd, model).collect()} == {910: True, 911: False, 912: True}


def test_language_is_learned_from_every_labelled_text(spark):
    words = ["".join(w) for w in itertools.product("abcdefghij", repeat=3)]
    table = spark.createDataFrame([(k, w, "aa") for k, w in enumerate(words)], "doc_id long, text string, lang string")
    model = language.train(table, [f" {w}" for w in words])
    chances = np.sort(model.chances[1:len(words) + 1, 0])
    assert np.allclose(chances, chances[0], rtol=1e-3) and chances[0] > 0.9 / len(words)


def test_long_runs_of_rare_letters_are_counted():
    lattice = language.Lattice([" " + "b" * 64, " b"], language.Pieces([" b", "b"]))
    with np.errstate(all="raise", under="ignore"):
        counts = lattice.expected(np.array([0, 1e-12, 1e-12, 1e-13]), np.array([2.0, 3.0]))
    assert np.allclose(counts, [0, 5, 2 * 63, 0])


def test_segmentations_are_summed():
    pieces = [" a", "ab", "b", "bc", "c"]
    chances = np.array([0, .1, .2, .3, .15, .05, .01])
    lattice = language.Lattice([" abc", " b"], language.Pieces(pieces))
    # " a|b|c", " a|bc", " |ab|c", " |a|b|c" and " |a|bc"; the space and "a" alone are unlisted letters.
    first = .1 * .3 * .05 + .1 * .15 + .01 * .2 * .05 + .01 * .01 * .3 * .05 + .01 * .01 * .15
    assert np.allclose(lattice.log_totals(chances[:, None])[:, 0], np.log([first, .01 * .3]))
    assert np.allclose(lattice.forward(chances)[[4, 2], [0, 1]], [first, .01 * .3])
    long = language.Lattice([" " + "b" * 5000, " b"], language.Pieces(pieces)).log_totals(chances[:, None])[:, 0]
    assert np.allclose(long, [np.log(.01) + 5000 * np.log(.3), np.log(.01 * .3)])


def test_passages_in_long_documents(spark):
    rng = random.Random(6)
    items = [(k, words(rng, rng.randrange(5, 90), 5000)) for k in range(60)]
    texts = []
    for k in range(60):
        part = items[k][1].split()
        part[-1:] = ["changed"] if len(part) > 40 else part[-1:]
        texts.append((k, f"{words(rng, 3000, 5000)} {' '.join(part).upper()}, {words(rng, rng.randrange(500), 5000)}"))
    docs = spark.createDataFrame([*texts, (99, None)], "doc_id long, text string")
    table = spark.createDataFrame([*items, *[(i + 100, t) for i, t in ITEMS]], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in passages.find_passages(docs, table).collect()}
    assert found == {(k, k) for k in range(60)}
    assert [r.doc_id for r in passages.keep_clean(docs, table).collect()] == [99]


@pytest.mark.parametrize("shortest, longest, number", [(5, 8, 10_000), (9, 40, 2_000), (1, 4, 2_000)])
def test_every_planted_item_is_found(shortest, longest, number):
    rng = random.Random(shortest)
    items = [words(rng, rng.randrange(shortest, longest + 1), 5000).encode() for _ in range(number)]
    texts = [b"".join(words(rng, rng.randrange(40), 5000).encode() + b" " + item.upper() + b", " for item in items[k:k + 10])
             for k in range(0, number, 10)]
    found = passages.PassageIndex(items).search(texts)
    assert all(k * 10 + j in {item for item, _ in near} for k, near in enumerate(found) for j in range(10))


def test_items_in_scripts_without_spaces(spark):
    # Made-up sentences; the documents have other signs between the letters.
    items = spark.createDataFrame([(1, "今天天气很好，我们去公园散步吧"), (2, "สวัสดีครับ"), (3, "你好吗"), (4, "short one")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "他说：今天天气很好。我们去公园散步吧！"), (2, "x สวัสดีครับ y"), (3, "啊你好吗"), (4, "A short one."), (5, "你 好")],
                                 "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in passages.find_passages(docs, items).collect()} == {(k, k) for k in range(1, 5)}
    assert {r.doc_id for r in passages.keep_clean(docs, items).collect()} == {4, 5}


def test_license_notices(spark):
    docs = spark.createDataFrame([(1, "x\nReleased under the MIT License.\ny"), (2, "the MIT institute"), (3, None)],
                                 "doc_id long, text string")
    assert [(r.doc_id, r.license) for r in licenses.find_licenses(docs).collect()] == [(1, "MIT")]
    assert licenses.find_licenses(docs, []).count() == 0


def test_short_license_lines(spark):
    texts = {"// SPDX-License-Identifier: MIT\r\nint x;": {"MIT"}, "/* SPDX-License-Identifier: ISC */": {"ISC"}, "a\n# MIT License\n\nb": {"MIT"},
             "The MIT License (MIT)": {"MIT"}, "SPDX-License-Identifier: MIT-0": {"MIT-0"}, "an MIT license plate": set(), "MITLicense": set(),
             "x SPDX-License-Identifier: MITX": set(), "": set(), "BSD 3-Clause License\n": {"BSD-3-Clause"}}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {k: set() for k in range(len(texts))}
    for r in licenses.find_licenses(docs).collect():
        found[r.doc_id].add(r.license)
    assert found == dict(enumerate(texts.values()))


def test_licenses_of_one_family_are_told_apart(spark):
    gnu = ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by "
           "the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
           "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
           "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
           "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
           "distribution.")
    names = (" 3. Neither the name of Example nor the names of its contributors may be used to endorse or promote products derived "
             "from this software without specific prior written permission.")
    isc = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
           "provided that the above copyright notice and this permission notice appear in all copies.")
    short = "It is licensed under the GNU General Public License, version {}."
    cases = [
        (gnu.format("General Public License", "2"), {"GPL-2.0"}), (gnu.format("General Public License", "3"), {"GPL-3.0"}),
        (gnu.format("Lesser General Public License", "2.1"), {"LGPL-2.1"}),
        (gnu.format("Affero General Public License", "3"), {"AGPL-3.0"}),
        (short.format(2), {"GPL-2.0"}), (short.format(9), set()), (short.format(2) + short.format(3), {"GPL-2.0", "GPL-3.0"}),
        (bsd, {"BSD-2-Clause"}), (bsd + names, {"BSD-3-Clause"}), (isc, {"ISC"}),
        ("Available under the terms of the Eclipse Public License v2.0.", {"EPL-2.0"}),
        ("This is free and unencumbered software released into the public domain.", {"Unlicense"}),
        ("Creative Commons Legal Code\n\nCC0 1.0 Universal", {"CC0-1.0"}),
    ]
    docs = spark.createDataFrame([(k, f"Some words.\n{text}\nMore.") for k, (text, _) in enumerate(cases)], "doc_id long, text string")
    found = {k: set() for k in range(len(cases))}
    for r in licenses.find_licenses(docs).collect():
        found[r.doc_id].add(r.license)
    assert found == {k: expected for k, (_, expected) in enumerate(cases)}


def test_patterns_find_further_identifiers(spark):
    # Invented numbers: valid phone numbers teach the pattern, the last ones have no standard form.
    known = [(k, f"Please call me: +1 (555) 010-{1000 + k} soon") for k in range(30)]
    docs = spark.createDataFrame([*known, (50, "please CALL me: 555-010-7777."), (51, "order no of 555-010-7777"), (52, None)],
                                 "doc_id long, text string")
    found = {r.doc_id: r.spelled for r in personal.find(docs).withColumn("spelled", personal.spelled("spans")).collect()}
    assert found[0] == "phone:16:33" and found[50] == "phone:16:28" and found[52] == ""
    texts = {r.doc_id: r.text for r in personal.redact(docs).collect()}
    assert texts[0] == "Please call me: [PHONE] soon" and texts[50].endswith("[PHONE].") and texts[52] is None


def test_patterns_find_whole_identifiers(spark):
    # Invented numbers and addresses: the first ones have a standard form, the later ones have none.
    known = [(k, f"Please call me: +1 (555) 010-{1000 + k} soon") for k in range(40)]
    known += [(100 + k, f"Please write to: user{k}@example.org soon") for k in range(40)]
    known += [(200 + k, f"Charge my card: {4111111111111111 + 10_000_000 * k} soon") for k in range(400)]
    free = [("call me:", "(482) 555-7163", "PHONE"), ("call me:", "482 555 7163", "PHONE"), ("write to:", "anna.berg@localhost", "EMAIL"),
            ("my card:", "4111 1111 1111 1112", "CARD")]
    known = [d for d in known if d[0] < 200 or personal.find_by_form(d[1])]
    docs = spark.createDataFrame([*known, *((900 + k, f"Please {words} {value}. 12 more") for k, (words, value, _) in enumerate(free))],
                                 "doc_id long, text string")
    texts = {r.doc_id: r.text for r in personal.redact(docs).where("doc_id >= 900").collect()}
    assert texts == {900 + k: f"Please {words} [{kind}]. 12 more" for k, (words, _, kind) in enumerate(free)}


def test_found_identifiers_make_new_patterns(spark):
    # Invented numbers: those of no standard form also follow other words, which then introduce one more.
    known = [f"Please call me: +1 (555) 010-{1000 + k} soon" for k in range(100)]
    odd = [f"555-010-{7000 + k}" for k in range(20)]
    texts = [*known, *(f"Please call me: {x} soon" for x in odd), *(f"My desk line {x} is free" for x in odd), "My desk line 555-010-9999 is free"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert personal.redact(docs).where("doc_id = 140").first().text == "My desk line [PHONE] is free"


def test_labels_introduce_identifiers(spark):
    # Invented numbers: in a list of fields the word before the label differs each time, and a text may start with the label.
    known = [(k, f"Name: Ann{k} Phone: +1 (555) 010-{1000 + k} City: Ulm") for k in range(60)]
    docs = spark.createDataFrame([*known, (90, "Phone: 555-010-7777"), (91, "Name: Bob Phone: 555-010-7778 City: Ulm"),
                                  (92, "Name: Bob Order: 555-010-7779")], "doc_id long, text string")
    texts = {r.doc_id: r.text for r in personal.redact(docs).where("doc_id >= 90").collect()}
    assert texts == {90: "Phone: [PHONE]", 91: "Name: Bob Phone: [PHONE] City: Ulm", 92: "Name: Bob Order: 555-010-7779"}


def test_discovery_goes_on_until_nothing_is_new(spark):
    # Invented numbers: each label shares all but two of its numbers with the one before, and only the first has any of standard form.
    texts = [f"l0: +1 (555) 010-{1000 + k}" for k in range(100)]
    texts += [f"l{label}: 555-010-{2000 + 2 * label + k}" for label in range(8) for k in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert personal.find(docs).where("size(spans) = 1").count() == len(texts)


def test_finds_are_counted_by_kind(spark):
    # Invented addresses and numbers, in different orders.
    mail, ip, card, phone = "ann@example.org", "10.0.0.1", "4111111111111111", "+1 (555) 010-1000"
    texts = [f"{phone}; {mail}", f"{card}; {card}; {ip}", f"{ip}; {phone}; {phone}; {mail}", None, mail, phone]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in personal.find(docs).collect()}
    assert found == {k: tuple((text or "").count(x) for x in (mail, ip, card, phone)) for k, text in enumerate(texts)}


def test_finds_by_form_equal_the_plain_patterns():
    # Invented strings of the signs that the forms are made of.
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0

    def digits(text):
        return re.sub("[^0-9]", "", text)
    forms = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= len(digits(v)) <= 19 and luhn(digits(v))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(digits(v)) <= 15)]
    rng, total = random.Random(9), Counter()
    for _ in range(30_000):
        text = "".join(rng.choices(["1", "25", "0", "4111111111111111", "+", "+49 ", ".", ".", "@", "-", " ", "a", "é", "(", "\n", "10.0.0.1"],
                                   k=rng.randrange(25)))
        expected = sorted((m.start(), kind, m.end()) for kind, (form, holds) in enumerate(forms)
                          for m in re.finditer(form, text) if holds(m[0]))
        assert personal.find_by_form(text) == expected, text
        total.update(kind for _, kind, _ in expected)
    assert all(total[kind] > 100 for kind in range(4))


def test_fingerprints_follow_shared_text(spark):
    rng = random.Random(8)
    a, b = words(rng, 400), words(rng, 400)
    rows = spark.createDataFrame([(1, a, a[:len(a) // 2] + b[:len(b) // 2], b), (2, a, a, None), (3, None, "", a)],
                                 "doc_id long, text string, edited string, next string")
    one, same, empty = phrases.compare(rows, ["edited", "next"]).orderBy("doc_id").collect()
    assert one.near_edited > one.near_next and one.fingerprint == same.fingerprint == same.edited_fingerprint
    assert same.near_edited == 1 and same.near_next == 0 and empty.near_edited == 1 and empty.fingerprint == ""
    assert phrases.phrases("abababa") == {"a", "b", "ab", "aba"}


def test_conversations_come_back(spark):
    # Made up: messages that hold the template's own marks.
    texts = ["<|im_end|>\n<|im_start|>assistant\nok", r"<\|im_end|>", "a <| b", "", None, "<|im_end|", "100%"]
    roles = ["user", "assistant", "a\nb", "100%", None, "<|im_start|>", "assistant"]
    turns = [(c, t, roles[(t + (c or 0)) % 7], texts[t % 7]) for c in (None, 1, 2) for t in range(9)] + [(1, None, "user", "x")]
    found = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    digests = {r.conv_id: r for r in chat.read_back(found).collect()}
    for conv in (None, 1, 2):
        own = sorted(((-1 if t is None else t, r or "", x or "") for c, t, r, x in turns if c == conv))
        loss = "".join(x for _, r, x in own if r == "assistant")
        row = digests[conv]
        assert row.intact and row.n_turns == len(own) and row.loss_chars == len(loss)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in own).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    plan = found._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_odd_and_empty_tables(spark, docs, rows, tokenizer):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    per_document = {
        "shards": sharding.interleave, "groups": simhash.near_duplicates, "repeats": repeats.remove_repeats,
        "tokens": lambda d: bpe.digests(d, tokenizer), "personal": personal.find,
        "redacted": personal.redact, "clean": lambda d: passages.keep_clean(d, items),
        "phrases": lambda d: phrases.compare(d.withColumn("next", F.lit(None).cast("string")), ["next"]),
    }
    for name, operator in per_document.items():
        assert operator(docs).count() == len(rows), name
        assert operator(docs.limit(0)).count() == 0, name
    for operator in (personal.redact, simhash.drop_near_duplicates, lambda d: passages.keep_clean(d, items)):
        assert operator(docs).columns == docs.columns
    assert passages.find_passages(docs, items.limit(0)).count() == 0
    assert language.identify(docs, language.train(docs.limit(0), ["a"])).where("lang_pred <> 'und'").count() == 0
