"""Source mixtures, periodic runs and vector codes against brute-force versions, on small rows that include odd ones."""

from __future__ import annotations

import hashlib
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from donorlens.llm import jobs, mixing, vector_codes, word_runs

INF = float("inf")


# Mixtures
def test_targets_reshare_what_small_sources_cannot_take():
    got = mixing.weighted_targets({"a": 10, "b": 100, None: 90}, {"a": 2, "b": 1, None: 1}, 3)
    assert got == {"a": 30.0, "b": 85.0, None: 85.0}
    assert mixing.weighted_targets({"a": 0, "b": 6}, {"a": 5, "b": 1}) == {"a": 0.0, "b": 6.0}
    assert mixing.weighted_targets({}, {}) == {}


def test_flow_is_as_large_and_as_cheap_as_any():
    """All ways to send the words of small overlapping patterns, priced by step of a copy."""
    draw = random.Random(5)
    sets = [frozenset("a"), frozenset("b"), frozenset("ab"), frozenset("bc")]
    for _ in range(60):
        sizes = {p: draw.choice([0, 4, 8]) for p in draw.sample(sets, 3)}
        targets = {s: draw.choice([0, 3, 6, 9]) for s in "abc"}
        taken = mixing.route(sizes, targets, 2)

        def cost(words):  # word by word: the step of a copy it falls into
            return sum(next(t for t in range(1, 9) if w < sizes[p] * t // mixing.STEPS) for p in sizes for w in range(words[p]))

        def possible(words):  # by Hall's condition over all groups of sources
            groups = itertools.chain.from_iterable(itertools.combinations("abc", n) for n in range(4))
            return all(sum(words[p] for p in sizes if p <= set(g)) <= sum(targets[s] for s in g) for g in groups)

        options = [dict(zip(sizes, w)) for w in itertools.product(*(range(2 * n + 1) for n in sizes.values()))]
        best = min((-sum(w.values()), cost(w)) for w in options if possible(w))
        assert possible(taken) and (-sum(taken.values()), cost(taken)) == best


def test_nearest_sum_finds_the_best_subset():
    draw = random.Random(2)
    for _ in range(200):
        sizes, goal = [draw.randint(0, 40) for _ in range(draw.randint(0, 8))], draw.randint(0, 120)
        sums = [sum(c) for n in range(len(sizes) + 1) for c in itertools.combinations(sizes, n)]
        assert abs(sum(sizes[i] for i in mixing.nearest_sum(sizes, goal)) - goal) == min(abs(s - goal) for s in sums)


def test_mixture_of_overlapping_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "INSPECTED", 500)  # so that shares end in one of several buckets
    draw = random.Random(1)
    kinds = [["web"], ["web", "news"], ["news", "web", "web"], [None], ["wiki"], [], None]
    rows = [(i, draw.choice(kinds), draw.randint(1, 50), "clash") for i in range(3000)] + [(None, ["wiki"], None, "x")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, sources array<string>, size long, _key string")
    targets = {"web": 20_000, "news": 15_000, None: 20_000, "wiki": 30_000}
    mixed = mixing.mix_documents(docs, targets)
    got = mixed.collect()
    assert mixed.columns == [*docs.columns, "copies"] and len(got) == len(rows)
    words = {}
    for r in got:
        assert 0 <= r.copies <= 3
        name = frozenset(r.sources or ())
        words[name] = words.get(name, 0) + r.copies * (r.size or 0)
    assert words[frozenset()] == 0
    assert abs(words[frozenset([None])] - 20_000) <= 2 and abs(words[frozenset(["wiki"])] - 30_000) <= 2
    assert abs(words[frozenset(["web"])] + words[frozenset(["web", "news"])] - 35_000) <= 4
    assert mixing.repeated(mixed).count() == sum(r.copies for r in got)
    order = lambda r: (r.doc_id or -1, r.copies)
    assert sorted(mixing.mix_documents(docs.repartition(5), targets).collect(), key=order) == sorted(got, key=order)
    assert mixing.mix_documents(docs.limit(0), targets).count() == 0


# Runs
def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(12, 2 * q):
                found.setdefault((start, i + q), q)
            i += 1
    return sorted(((s, e, q) for (s, e), q in found.items()), key=lambda r: (r[0], r[2]))


def repetitive(draw, letters, most=120):
    words = []
    while len(words) < most:
        if words and draw.random() < 0.5:
            at = draw.randrange(len(words))
            words += (words[at : at + draw.randint(1, 30)] * draw.randint(1, 4))[:80]
        else:
            words += [draw.randrange(letters) for _ in range(draw.randint(1, 9))]
    return words


@pytest.mark.parametrize("letters", [1, 2, 3, 30])
def test_runs_equal_a_direct_search(letters):
    draw = random.Random(letters)
    for _ in range(300):
        words = repetitive(draw, letters)
        assert word_runs.find_runs(words) == plain_runs(words)
        assert word_runs.runs_of_words([b"%d" % w for w in words]) == plain_runs(words)


def test_grammar_spells_the_text():
    words = repetitive(random.Random(9), 4, 500)
    rules, first = word_runs.re_pair(words)

    def spell(name):
        return [name] if name < first else [w for part in rules[name - first] for w in spell(part)]

    assert spell(first + len(rules) - 1) == words and len(rules) < len(words) / 2


def test_run_digests(spark):
    line = "one two  three x\tfour\n"
    texts = [None, "", " \n", "a b c", "a " * 40_000, f"start {line * 3}end end", f"start {line * 3}end end", "é " * 11]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "a " * 12, 2)], "doc_id long, text string, n_words int")
    got = {r.doc_id: r for r in jobs.word_runs(docs).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    assert len(got) == 9 and all(got[i][1:7] == (0, None, None, None, None, empty) for i in (0, 1, 2, 3, 7))
    assert got[0].collapsed_sha256 == empty and got[4][1:6] == (1, 0, 40_000, 1, 40_000_000) and got[None].length == 12
    assert got[5][1:6] == (1, 1, 12, 4, 3000) and got[5][1:] == got[6][1:]
    assert got[5].runs_sha256 == hashlib.sha256(b"1,12,4\n").hexdigest()
    assert got[5].collapsed_sha256 == hashlib.sha256("start one two three x four end end".encode()).hexdigest()
    assert jobs.word_runs(docs.limit(0)).count() == 0


# Vector codes
def plain_codes(vectors, parts, entries, rounds):
    cut = np.floor(4096 * np.array(vectors)).astype(int).reshape(len(vectors), parts, -1)
    books = cut[:entries].transpose(1, 0, 2).copy()
    for number in range(rounds + 1):
        squares = ((cut[:, :, None] - books) ** 2).sum(axis=3)
        code = squares.argmin(axis=2)
        for p, j in itertools.product(range(parts), range(books.shape[1]) if number < rounds else ()):
            if (code[:, p] == j).any():
                books[p, j] = cut[code[:, p] == j, p].sum(axis=0) // (code[:, p] == j).sum()
    return code, squares.min(axis=2).sum(axis=1), books


@pytest.mark.parametrize("entries", [1, 4, 16])
def test_codes_equal_plain_training(spark, entries):
    draw = np.random.default_rng(entries)
    centres = draw.normal(size=(12, 8))
    vectors = (centres[draw.integers(12, size=400)] + 0.1 * draw.normal(size=(400, 8))).tolist()
    vectors[5] = vectors[6] = vectors[0]  # two entries start out equal
    odd = [None, [], [None] * 8, [INF] + [0.0] * 7, [float("nan")] * 8]
    rows = [(i, v, i % 3 or None, 0) for i, v in enumerate(vectors)] + [(-1 - i, v, 1, 0) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, code int").repartition(3)
    coded, books = vector_codes.encode_vectors(table, parts=4, entries=entries)
    code, error, plain = plain_codes(vectors, 4, entries, 6)
    got = sorted(coded.collect())
    assert (books == plain).all() and [r.code for r in got] == code.tolist() and [r.error for r in got] == error.tolist()


def test_bounds_spare_most_comparisons():
    """The nearest entry never changes silently, and settled vectors keep the stamps of early rounds."""
    draw = np.random.default_rng(1)
    centres = 5 * draw.normal(size=(8, 2, 4))
    parts = np.floor(4096 * (centres[draw.integers(8, size=2000)] + 0.1 * draw.normal(size=(2000, 2, 4)))).astype(np.int64)
    history = [np.floor(4096 * centres).astype(np.int64).transpose(1, 0, 2)]
    code, stamp, bound = np.zeros((2000, 2), np.int64), np.full((2000, 2), -1), np.zeros((2000, 2))
    for number in range(5):
        squares = vector_codes.assign(parts, history, code, bound, stamp)
        exact = ((parts[:, :, None] - history[-1]) ** 2).sum(axis=3)
        assert (code == exact.argmin(axis=2)).all() and (squares == exact.min(axis=2)).all()
        history.append(history[-1] + draw.integers(-40, 40, history[-1].shape))
    assert (stamp == 0).mean() > 0.9


def test_codes_of_odd_tables(spark):
    table = spark.createDataFrame([(1, [0.5] * 8, None), (1, [0.5] * 8, None), (2, None, 3)], "vec_id long, embedding array<float>, label int")
    coded, books = vector_codes.encode_vectors(table)
    assert [tuple(r) for r in coded.collect()] == [(1, None, [0] * 8, 0)] * 2 and (books == 2048).all()
    empty, books = vector_codes.encode_vectors(table.limit(0))
    assert empty.columns == coded.columns and empty.count() == 0 and books.size == 0
    with pytest.raises(ValueError, match="scale the vectors"):
        vector_codes.encode_vectors(spark.createDataFrame([(1, [1e9] * 8, 1)], table.schema))
