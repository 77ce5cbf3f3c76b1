"""Removal of personal data and of the words that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
their form.  Other words can reveal whom they belong to: a name that stands
next to one phone number again and again.  How strongly a term reveals an
entity is measured over the whole corpus: of the bits it takes to name the
entity, the share that a reader saves who sees the term in a document.  1 means
that every document with the term also has the entity beside it.  Terms above a
threshold are generalised, terms near certainty are removed, wherever they stand
in the corpus.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections import Counter

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.llm.common import Scratch, fresh, sparing

KINDS = ("email", "ip", "card", "phone", "generalise", "remove")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")
WORD = re.compile(r"\w+")
NEAR, NEAR_LETTERS = 5, 120
GENERALISE, REMOVE = 0.6, 0.8
#: An entity counts for at most so many bits: it is given away by a term that has it in half of its documents
#: (a bit is left to guess), and not by one that mostly occurs elsewhere, however large the corpus.
BITS = 2.5
SUPPORT = 3
BLOCK = 200_000
MENTIONS = pa.schema([("entity", pa.string()), ("term", pa.string()), ("place", pa.int64()), ("first", pa.int64())])


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of card numbers."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of all personal data recognised by form, in order."""
    found, end = [], 0
    if "@" in text:
        for match in DOMAIN.finditer(text):
            start = match.start()
            while start > end and text[start - 1] in LOCAL:
                start -= 1
            if start < match.start():
                found.append((start, 0, end := match.end()))
    if DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256 for part in m[0].split("."))]
        for match in CARD.finditer(text):
            digits = match[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((match.start(), 2, match.end()))
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found)


def as_text(spans) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def mentions(text: str, spans) -> list[dict]:
    """The words around each entity, which might reveal it, and a row without term for each entity of the text.

    ``place`` tells different surroundings apart; ``first`` is 1 once for each entity and term of the text, else 0.
    """
    found, known = [], set()

    def add(entity, term, place):
        found.append({"entity": entity, "term": term, "place": place, "first": int((entity, term) not in known)})
        known.add((entity, term))

    for start, kind, end in spans:
        left = [(m[0], m.start() + max(0, start - NEAR_LETTERS)) for m in WORD.finditer(text[max(0, start - NEAR_LETTERS) : start])]
        right = [(m[0], m.start() + end) for m in WORD.finditer(text[end : end + NEAR_LETTERS])]
        around = left[-NEAR:] + right[:NEAR]
        place = int.from_bytes(hashlib.blake2b(" ".join(w for w, _ in around).encode(), digest_size=7).digest())
        value = f"{KINDS[kind]}:{text[start:end].lower() if kind < 2 else ''.join(DIGIT.findall(text[start:end]))}"
        add(value, None, 0)
        for word, at in around:
            if len(word) > 2 and not any(s < at + len(word) and at < e for s, _, e in spans):
                add(value, word.lower(), place)
    return found


def _mentions(batches):
    for batch in sparing(batches):
        texts = (text.as_py() or "" for text in batch.column("text"))
        yield pa.RecordBatch.from_pylist([m for text in texts for m in mentions(text, base_spans(text))], schema=MENTIONS)


def term_counts(documents: DataFrame, terms: frozenset[str]) -> DataFrame:
    """How many documents hold each of some terms; the row with a null term counts all documents."""

    def run(batches):
        found: Counter = Counter()
        for batch in sparing(batches):
            for text in batch.column("text"):
                found[None] += 1
                found.update(terms.intersection(WORD.findall((text.as_py() or "").lower())))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], names=["term", "n"])

    return documents.select("text").mapInArrow(run, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))


def revealing_terms(documents: DataFrame, near: DataFrame, scratch: Scratch) -> DataFrame:
    """The terms whose disclosure of some entity reaches a threshold, with the strongest kind of treatment.

    A pair needs three different surroundings, so that copies of one passage
    aren't taken for evidence.
    """
    entities = near.where("term is null").groupBy("entity").agg(F.sum("first").alias("n_entity"))
    seen = near.where("term is not null").groupBy("entity", "term", "place").agg(F.sum("first").alias("first"))
    together = seen.groupBy("entity", "term").agg(F.count("*").alias("places"), F.sum("first").alias("together"))
    pairs = scratch.save(together.where(F.col("places") >= SUPPORT), "pairs")
    terms = pairs.select("term").distinct()
    blocks = -(-terms.count() // BLOCK)
    counts = scratch.spark.createDataFrame([], "term string, n long")
    for block in range(blocks):  # a bounded number of terms travels with each scan
        own = terms.where(F.pmod(F.xxhash64("term"), F.lit(blocks)) == block)
        counts = counts.union(term_counts(documents, frozenset(r.term for r in own.collect())))
    counts = scratch.save(counts, "counts")
    total = counts.where(F.col("term").isNull()).agg(F.max("n")).first()[0] or 1
    rated = pairs.join(entities, "entity").join(counts.where(F.col("term").isNotNull()), "term")
    content = F.least(F.lit(BITS), -F.log2(F.col("n_entity") / total))
    disclosure = F.when(content > 0, 1 + F.log2(F.col("together") / F.col("n")) / content)  # an entity of all documents is no secret
    kind = F.when(disclosure >= REMOVE, KINDS.index("remove")).when(disclosure >= GENERALISE, KINDS.index("generalise"))
    return rated.select("term", kind.alias("kind")).where("kind is not null").groupBy("term").agg(F.max("kind").alias("kind"))


def term_spans(text: str, spans, terms: dict[str, int]) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of every occurrence of some terms that touches none of the ordered ``spans``."""
    if terms.keys().isdisjoint(map(str.lower, WORD.findall(text))):
        return []
    found, at, reach = [], 0, 0
    for match in WORD.finditer(text):
        while at < len(spans) and spans[at][0] < match.end():
            reach, at = max(reach, spans[at][2]), at + 1
        if reach <= match.start() and (kind := terms.get(match[0].lower())) is not None:
            found.append((match.start(), kind, match.end()))
    return found


def _marker(terms: dict[str, int]):
    """A function of a text and the spans found before (null at first) that adds those of some terms."""

    def spans(text: str, before: str | None) -> str:
        if before is None:
            known = base_spans(text)
        else:
            known = [(int(start), KINDS.index(kind), int(end)) for kind, start, end in (s.split(":") for s in before.split(",") if s)]
        return as_text(sorted(known + term_spans(text, known, terms)))

    @F.pandas_udf("string")
    def mark(text: pd.Series, before: pd.Series) -> pd.Series:
        return pd.Series([spans(t or "", b) for t, b in zip(text, before)], dtype=object)

    return mark


def mark_private_data(documents: DataFrame, name: str) -> DataFrame:
    """The documents with a new column ``name``: all spans of each text, as ``find_private_data`` gives them."""
    scratch = Scratch(documents.sparkSession, "private-data")
    near = scratch.save(documents.select("text").mapInArrow(_mentions, "entity string, term string, place long, first long"), "mentions")
    terms = scratch.save(revealing_terms(documents, near, scratch), "terms")
    blocks = max(1, -(-terms.count() // BLOCK))
    marked = documents.withColumn(name, F.lit(None).cast("string"))
    for block in range(blocks):  # a bounded number of terms travels with each scan
        if block:
            marked = scratch.save(marked, f"marked{block}")
        own = terms.where(F.pmod(F.xxhash64("term"), F.lit(blocks)) == block)
        marked = marked.withColumn(name, _marker({r.term: r.kind for r in own.collect()})("text", name))
    return marked


def find_private_data(documents: DataFrame) -> DataFrame:
    """Personal data, and terms that reveal it, in every document.

    Returns doc_id, n_email, n_ip, n_card, n_phone, base (the spans found by
    form) and spans (all of them), each span as kind:start:end in characters,
    joined by commas in order of their start.  Null and empty texts have none.
    """
    marked = mark_private_data(documents.select("doc_id", "text"), "spans")
    counts = [(F.size(F.split("spans", f"{kind}:")) - 1).cast("long").alias(f"n_{kind}") for kind in KINDS[:4]]
    base = F.array_join(F.filter(F.split("spans", ","), lambda s: ~s.rlike("^(generalise|remove):")), ",")
    return marked.select("doc_id", *counts, base.alias("base"), "spans")


def redact(text: str, spans: str) -> str:
    """The text with each span replaced by its kind, or cut where the kind is ``remove``; overlaps are joined."""
    parts, at = [], 0
    for kind, start, end in (s.split(":") for s in spans.split(",") if s):
        if int(start) >= at:
            parts += [text[at : int(start)], "" if kind == "remove" else "<TERM>" if kind == "generalise" else f"<{kind.upper()}>"]
        at = max(at, int(end))
    return "".join(parts) + text[at:]


def remove_private_data(documents: DataFrame) -> DataFrame:
    """All documents, with personal data and revealing terms replaced in ``text``; other columns stay as they are."""
    marks = fresh(documents, "private_spans")

    @F.pandas_udf("string")
    def clean(text: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([redact(t, s) if t and s else t for t, s in zip(text, spans)], dtype=object)

    return mark_private_data(documents, marks).withColumn("text", clean("text", marks)).drop(marks)
