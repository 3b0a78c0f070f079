"""Find personal data: by form, and by the words that usually stand before it.

Mail addresses, IP addresses, payment cards and phone numbers are found by their form.
Those finds are the seeds of a bootstrap: the word before each and the two words before it
are patterns, and Spark scores patterns and the instances they introduce in turn. A
pattern that almost always introduces one kind then marks further identifiers after it
that have no standard form, such as a card number with a digit mistyped; these support
new patterns, until no further pattern is found.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.batches import map_batches, saved, unused_names

KINDS = ("email", "ip", "card", "phone")
# A pattern is trusted if at least this share of what it introduces is of one kind ...
CONFIDENT = 0.8
# ... and it introduces at least so many different ones of that kind.
SUPPORT = 8
CONTEXT_WORDS, CONTEXT_CHARS = 2, 80
IDENTIFIER_DIGITS, IDENTIFIER_CHARS = 6, 40
# The most digits that a card number has, and the most characters of a mail address.
MOST_DIGITS, ADDRESS_CHARS = 19, 254

# Possessive repeats and fixed starting places keep the search linear in the text's length.
_MAIL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_MAIL_START = re.compile(rf"(?<![A-Za-z0-9._%+-]){_MAIL}")
_MAIL_HERE = re.compile(_MAIL)
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_MARKED = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
_WORDY = re.compile(r"[^\W0-9]|@")
_BETWEEN = re.compile(r"[^\w@,;:!?\n\r]*+")
_AROUND = ".,;:!?()[]{}<>\"'|*#%&$"


def _mails(text: str):
    at = 0
    while match := (at and _MAIL_HERE.match(text, at)) or _MAIL_START.search(text, at):
        yield match
        at = match.end()


def _is_ip(value: str) -> bool:
    parts = [p.lstrip("0") for p in value.split(".")]
    return all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)


def _is_card(value: str) -> bool:
    digits = [int(c) for c in value if c.isdigit()]
    if not 14 <= len(digits) <= 19:
        return False
    doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def _is_phone(value: str) -> bool:
    return 10 <= sum(c.isdigit() for c in value) <= 15


def find_by_form(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all finds by form, in order; kinds by their place in ``KINDS``."""
    found = [(m.start(), 0, m.end()) for m in _mails(text)] if "@" in text else []
    if _DIGIT.search(text):
        for kind, form, holds in ((1, _IP, _is_ip), (2, _CARD, _is_card), (3, _PHONE, _is_phone)):
            found += [(m.start(), kind, m.end()) for m in form.finditer(text) if holds(m[0])]
    return sorted(found)


def spell(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _bare(text: str, start: int, end: int) -> tuple[int, int]:
    """The place without the signs around it; a bracket stays if its other half is inside."""
    value = text[start:end].strip(_AROUND)
    first = text.index(value, start)
    last = first + len(value)
    if first > start and text[first - 1] == "(" and ")" in value.partition("(")[0]:
        first -= 1
    if last < end and text[last] == ")" and "(" in value.rpartition(")")[2]:
        last += 1
    return first, last


def _identifiers(text: str, taken: list[tuple[int, int]]):
    """(start, end) of what may be an identifier and is no find by form.

    That is a run of digits with spaces, brackets and signs between them, a word with
    enough digits, or a word around an ``@``. ``taken`` has the finds by form, in order.
    """
    k, run, digits = 0, None, 0
    for match in _MARKED.finditer(text):
        word, (start, end) = match[0], match.span()
        first, last = _bare(text, start, end)
        while k < len(taken) and taken[k][1] <= first:
            k += 1
        free = k == len(taken) or taken[k][0] >= last
        own = sum(c.isdigit() for c in word)
        if run and free and not _WORDY.search(word) and digits + own <= MOST_DIGITS and end - run[0] <= IDENTIFIER_CHARS and (
                digits < IDENTIFIER_DIGITS or word[0] not in "(+" and text[run[1] - 1] != ".") and (
                text[run[1] - 1] not in ",;:!?" and _BETWEEN.fullmatch(text, run[1], start)):
            run, digits = (run[0], end), digits + own
            continue
        if run and digits >= IDENTIFIER_DIGITS:
            yield _bare(text, *run)
        run = None
        if free and not _WORDY.search(word):
            run, digits = (start, end), own
        elif free and (own >= IDENTIFIER_DIGITS or "@" in text[first + 1:last - 1]):
            yield first, last
    if run and digits >= IDENTIFIER_DIGITS:
        yield _bare(text, *run)


def _introduced(text: str, base: list[tuple[int, int, int]]) -> list[dict]:
    """Finds by form and other identifiers (kind null), with the words before each."""
    places = [(start, end, kind) for start, kind, end in base]
    if "@" in text or _DIGIT.search(text):
        places += [(start, end, None) for start, end in _identifiers(text, sorted((start, end) for start, _, end in base))
                   if end - start <= (ADDRESS_CHARS if "@" in text[start:end] else IDENTIFIER_CHARS)]
    out = []
    for start, end, kind in places:
        words = text[max(0, start - CONTEXT_CHARS):start].lower().split()[-CONTEXT_WORDS:]
        out += [{"start": start, "end": end, "kind": kind, "pattern": " ".join(words[k:]), "instance": text[start:end]}
                for k in range(len(words))]
    return out


_SPAN = "struct<start:int,kind:int,end:int>"


def scan(docs: DataFrame) -> DataFrame:
    """Finds by form in each document, and everything that patterns may learn from."""
    def make():
        def step(rows: dict) -> dict:
            texts = [t or "" for t in rows["text"]]
            base = [find_by_form(t) for t in texts]
            return {"doc_id": rows["doc_id"], "text_key": rows["text_key"],
                    "base": [[dict(zip(("start", "kind", "end"), s, strict=True)) for s in own] for own in base],
                    "base_sha256": [hashlib.sha256(spell(own).encode()).hexdigest() for own in base],
                    "introduced": [_introduced(t, own) for t, own in zip(texts, base, strict=True)]}
        return step
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text", _text_key()), make,
                       f"doc_id long, text_key long, base array<{_SPAN}>, base_sha256 string, introduced "
                       "array<struct<start:int,end:int,kind:int,pattern:string,instance:string>>")


def _text_key() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key")


def trusted_patterns(introduced: DataFrame) -> DataFrame:
    """``pattern, kind`` of the patterns that introduce one kind almost always.

    ``introduced`` has ``pattern, instance, kind``, kind null where the form tells none. A
    pattern's score for a kind is the number of its different instances known to be of that
    kind over the number of all of them plus one. What a trusted pattern introduces
    is known from then on, so it can make other patterns trusted. This goes on until a turn
    adds none; trust is never withdrawn, so it ends.
    """
    edges = saved(introduced.groupBy("pattern", "instance").agg(F.min("kind").alias("kind")))
    # Patterns that introduce too few instances can never be trusted.
    sizes = saved(edges.groupBy("pattern").agg(F.count("*").alias("size")).where(F.col("size") >= SUPPORT))
    by_form = edges.where("kind is not null").select("pattern", "kind")
    unknown = edges.where("kind is null").select("pattern", "instance")
    known, before = by_form, 0
    while True:
        held = known.groupBy("pattern", "kind").agg(F.count("*").alias("held"))
        trusted = saved(held.where(F.col("held") >= SUPPORT).join(sizes, "pattern")
                        .where(F.col("held") / (F.col("size") + 1) >= CONFIDENT).select("pattern", "kind"))
        number = trusted.count()
        if number == before:
            return trusted
        before = number
        found = unknown.join(trusted, "pattern").select("instance", "kind").distinct()
        known = by_form.unionByName(unknown.join(found, "instance").select("pattern", "kind"))


def _number_of(kind: int) -> Column:
    return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")


def find(docs: DataFrame) -> DataFrame:
    """Personal data in every document.

    Returns ``doc_id, text_key, n_email, n_ip, n_card, n_phone, base_sha256, spans``. The counts
    and the digest cover the finds by form; ``spans`` (start, kind, end; code points, end
    exclusive) also has what trusted patterns add. An added span never overlaps a find by
    form. A null text has no finds; ``text_key`` tells texts under one doc_id apart,
    and repeated rows are each returned.
    """
    scanned = saved(scan(docs))
    seen = scanned.select("doc_id", "text_key", F.explode("introduced").alias("i")).select("doc_id", "text_key", "i.*")
    # Where two patterns introduce one place as different kinds, the longer one decides.
    added = (seen.where("kind is null").drop("kind").join(trusted_patterns(seen), "pattern")
             .groupBy("doc_id", "text_key", "start", "end")
             .agg(F.max_by("kind", F.struct(F.length("pattern"), "kind")).alias("kind"))
             .groupBy(F.col("doc_id").alias("own_id"), F.col("text_key").alias("own_key"))
             .agg(F.collect_list(F.struct("start", "kind", "end")).alias("added")))
    same = scanned.doc_id.eqNullSafe(added.own_id) & (scanned.text_key == added.own_key)
    counts = [_number_of(kind).alias(f"n_{name}") for kind, name in enumerate(KINDS)]
    spans = F.sort_array(F.concat("base", F.coalesce("added", F.array().cast(f"array<{_SPAN}>"))))
    return scanned.join(added, same, "left").select("doc_id", "text_key", *counts, "base_sha256", spans.alias("spans"))


def spelled(spans: str) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def _hide(text: str, spans: list[tuple[int, int, int]]) -> str:
    out, at = [], 0
    for start, kind, end in spans:
        if end > at:
            out += [text[at:max(at, start)], f"[{KINDS[kind].upper()}]" if start >= at else ""]
            at = end
    return "".join([*out, text[at:]])


def _redacted(text: str, spans: list[dict]) -> str:
    """The text without these spans, nor anything that has a form once they are gone."""
    found = [(s["start"], s["kind"], s["end"]) for s in spans]
    while found:
        text = _hide(text, found)
        found = find_by_form(text)
    return text


def redact(docs: DataFrame) -> DataFrame:
    """The documents with ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]`` in place of personal data.

    All other columns stay; ``n_chars``, if there is one, follows the new text. Documents
    without finds are unchanged, null texts stay null.
    """
    own_id, key, spans = unused_names(docs, "own_id", "own_key", "own_spans")
    found = (find(docs).where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_key"])
             .select(F.col("doc_id").alias(own_id), F.col("text_key").alias(key), F.col("spans").alias(spans)))
    same = docs["doc_id"].eqNullSafe(F.col(own_id)) & (_text_key() == F.col(key))
    hide = F.pandas_udf(lambda texts, spans: texts.combine(
        spans, lambda t, s: t if t is None or s is None else _redacted(t, list(s))), "string")
    marked = docs.join(found.hint("shuffle_hash"), same, "left")
    text = F.when(F.col(spans).isNull(), F.col("text")).otherwise(hide("text", spans))
    out = marked.withColumn("text", text)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col(spans).isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return out.select(*docs.columns)
