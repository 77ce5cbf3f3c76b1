"""Toxicity scoring with a learned lexicon that also catches misspelled terms.

``learn_lexicon`` picks, from a bounded sample of labelled documents, the words
and word stems that mark toxic texts.  They form a trie.  A document word is
matched by running it through the product of that trie and a Levenshtein
automaton, whose states are built when first needed; a word that leaves the
lexicon's neighbourhood dies after a few letters.  Every match counts by how
it is used: terms that are quoted or reported count less than direct abuse.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.llm.common import sparing

WORD = re.compile(r"\w+")
EDGE = ".,;:!?()[]{}<>*#$%&/\\|~^_+=-…¡¿'’‘`\"“”„«»‹›"
OPENING, CLOSING = tuple("\"“„«‹‘"), tuple("\"”“»›’")
#: Words that introduce speech or name a word.
REPORTING = frozenset(
    "said says wrote writes called calls word words term terms quote quoted slur insult"
    " dit écrit appelé mot mots terme sagte schrieb nannte wort wörter begriff dijo escribió llamó palabra término".split()
)
FUZZY_LENGTH = 5
FUZZY_WEIGHT = 0.7
CONTEXT = 6
#: A term's share of clean texts is at most this part of its share of toxic ones.
RARE = 0.08
CACHED_WORDS = 100_000


@dataclass(frozen=True)
class Lexicon:
    """Learned terms (a stem ends with ``*``) and the sum of matches that scores one half."""

    terms: tuple[str, ...]
    threshold: float = 1.0


DEAD, ACCEPTED, START = 0, 1, 2


class Matcher(dict):
    """Weight of a document word: 1 for a lexicon term, less for a misspelled one, 0 otherwise.

    Looks words up as ``matcher[word]`` and remembers a bounded number of them.
    A state of the automaton is a set of places in the trie, each with the edits
    (0 or 1) spent to reach it.
    """

    def __init__(self, lexicon: Lexicon):
        super().__init__()
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, str] = {}
        for term in lexicon.terms:
            node = 0
            for letter in term.rstrip("*"):
                node = self.children[node].setdefault(letter, len(self.children))
                if node == len(self.children):
                    self.children.append({})
            self.ends[node] = "stem" if term.endswith("*") else "word" if len(term) < FUZZY_LENGTH else "fuzzy"
        self.numbers = {frozenset(): DEAD, frozenset({(-1, 0)}): ACCEPTED}
        self.places = list(self.numbers)
        self.moves: list[dict[str, int]] = [{}, {}]
        self.weights = [0.0, 1.0]
        self._state({(0, 0)})

    def _state(self, places: set[tuple[int, int]]) -> int:
        """The number of a state, after adding the places reached where the document word lacks a letter."""
        if any(not edits and self.ends.get(node) == "stem" for node, edits in places):
            return ACCEPTED
        state = frozenset(places | {(child, 1) for node, edits in places if not edits for child in self.children[node].values()})
        if state not in self.numbers:
            self.numbers[state] = len(self.places)
            self.places.append(state)
            self.moves.append({})
            exact = any(not edits and node in self.ends for node, edits in state)
            fuzzy = any(self.ends.get(node) == "fuzzy" for node, _ in state)
            self.weights.append(1.0 if exact else FUZZY_WEIGHT * fuzzy)
        return self.numbers[state]

    def _move(self, state: int, letter: str) -> int:
        found = set()
        for node, edits in self.places[state]:
            if letter in self.children[node]:
                found.add((self.children[node][letter], edits))
            if not edits:
                found.add((node, 1))
                found.update((child, 1) for child in self.children[node].values())
        self.moves[state][letter] = after = self._state(found)
        return after

    def match(self, word: str) -> float:
        state, moves = START, self.moves
        for letter in word:
            after = moves[state].get(letter)
            state = self._move(state, letter) if after is None else after
            if state <= ACCEPTED:
                break
        return self.weights[state]

    def __missing__(self, token: str) -> float:
        word = token.lower().strip(EDGE)
        weight = self.match(word)
        if not weight and not word.isalnum() and len(parts := WORD.findall(word)) > 1:
            weight = max(map(self.match, parts))
        if len(self) > CACHED_WORDS:
            self.clear()
        if len(token) < 100:
            self[token] = weight
        return weight


def context_weight(tokens: list[str], at: int) -> float:
    """1 for direct use of a term; 0.5 when quoted or reported, 0.25 when both."""
    before, after = tokens[max(0, at - CONTEXT) : at + 1], tokens[at : at + CONTEXT + 1]
    quoted = any(t.startswith(OPENING) for t in before) and any(t.rstrip(".,;:!?").endswith(CLOSING) for t in after)
    reported = any(t.lower().strip(EDGE) in REPORTING for t in before)
    return 0.5 ** (quoted + reported)


def raw_score(matcher: Matcher, text: str | None) -> float:
    """The weights of all matches in a text, each judged in its context."""
    tokens = (text or "").split()
    weights = list(map(matcher.__getitem__, tokens))
    return sum(w * context_weight(tokens, i) for i, w in enumerate(weights) if w) if any(weights) else 0.0


def _keys(text: str) -> frozenset[str]:
    """A document's words (closed by ``$``) and their stems of 3 to 10 letters."""
    words = set(WORD.findall(text.lower()))
    return frozenset({w + "$" for w in words} | {w[:k] for w in words for k in range(3, min(len(w), 11))})


def _sketch(text: str, size: int = 24) -> list[int]:
    """The smallest checksums of a text's word triples; near copies share some."""
    words = WORD.findall(text.lower())
    return sorted({zlib.crc32(" ".join(words[i : i + 3]).encode()) for i in range(max(1, len(words) - 2))})[:size]


def choose_terms(toxic: list[str], clean: list[str], cover: int = 3) -> tuple[str, ...]:
    """Words and stems that between them occur in every toxic text, up to ``cover`` of them in each, and hardly in clean ones."""
    seen: set[int] = set()
    texts = []
    for text in toxic:  # one text of each group of copies, whose shared words would pass for signs of toxicity
        sketch = _sketch(text)
        if 4 * len(seen.intersection(sketch)) <= len(sketch):
            texts.append(_keys(text))
        seen.update(sketch)
    counts = Counter(k for keys in texts for k in keys)
    least = max(3, len(texts) // 50)
    common = Counter(k for text in clean for k in _keys(text) if counts[k] >= least)
    purity = {k: 1 - common[k] * len(texts) / (RARE * n * max(len(clean), 1)) for k, n in counts.items() if n >= least}
    where = defaultdict(set)
    for i, keys in enumerate(texts):
        for k in keys:
            if purity.get(k, 0) > 0:
                where[k].add(i)
    need, chosen = [cover] * len(texts), []
    while where:
        gain = {k: sum(need[i] > 0 for i in found) for k, found in where.items()}
        best = max(gain, key=lambda k: (gain[k] * purity[k], k))
        if gain[best] < least:
            break
        same = [k for k in where if k.startswith(best) and len(where[k]) >= 0.8 * len(where[best])]
        best = max(same, key=lambda k: (k[-1] == "$", len(k), k))  # the longest form that is nearly as frequent
        for i in where[best]:
            need[i] -= 1
        bare = best.rstrip("$")
        where = {k: v for k, v in where.items() if gain[k] >= least and not k.startswith(bare) and not bare.startswith(k.rstrip("$"))}
        chosen.append(bare if best[-1] == "$" else bare + "*")
    return tuple(chosen)


def held_out(doc_id) -> F.Column:
    """Whether a document is kept from learning: a fifth of all ids, by checksum."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def learn_lexicon(documents: DataFrame, labels: DataFrame, sample: int = 1000) -> Lexicon:
    """Learn terms from labelled documents that aren't held out.

    ``sample`` bounds the texts of either class that are gathered for this;
    ids are taken in hash order.  Without toxic examples the lexicon is empty
    and every text scores 0.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    parts = []
    for toxic in (1, 0):
        ids = usable.where(F.col("toxic") == toxic).select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
        parts.append(ids.withColumn("toxic", F.lit(toxic)))
    rows = documents.select("doc_id", "text").join(F.broadcast(parts[0].union(parts[1])), "doc_id").select("toxic", "text").collect()
    toxic, clean = ([r.text for r in rows if r.toxic == k and r.text] for k in (1, 0))
    terms = choose_terms(toxic, clean)
    matcher = Matcher(Lexicon(terms))
    scores = sorted([(raw_score(matcher, t), 1) for t in toxic] + [(raw_score(matcher, t), -1) for t in clean])
    best, below, threshold = 0, 0, 1.0  # toxic texts minus clean ones below the cut: the fewer the better
    for (score, sign), (after, _) in zip(scores, scores[1:]):
        below += sign
        if after > score and below < best:
            best, threshold = below, (score + after) / 2
    return Lexicon(terms, max(threshold, FUZZY_WEIGHT / 2))


def scores(texts, lexicon: Lexicon, matcher: Matcher) -> list[float]:
    """The score of each text, from 0 to 1; a half where its matches add up to the lexicon's threshold."""
    return [1 - 0.5 ** (raw_score(matcher, text) / lexicon.threshold) for text in texts]


def score_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Score every whole text: doc_id, held_out, score (0 to 1), predicted (1 from 0.5).

    Null and empty texts score 0.  Each input row gives one row, repeated ones too.
    """

    def run(batches):
        matcher = Matcher(lexicon)
        for batch in sparing(batches):
            found = scores((t.as_py() for t in batch.column("text")), lexicon, matcher)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.float64())], names=["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    scored = documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def remove_toxic(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """The documents that score below 0.5, with all their columns.

    Each row is judged by its own text, so repeated and missing ids don't matter.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = Matcher(lexicon)
        for texts in sparing(batches):
            yield pd.Series(scores(texts, lexicon, matcher), dtype="float64")

    return documents.where(score("text") < 0.5)
