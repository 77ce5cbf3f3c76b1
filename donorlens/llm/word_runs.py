"""Periodic runs of words, found on a grammar-compressed text.

A run is a stretch that repeats itself: words ``period`` apart are the same.
Re-Pair turns the word ids into a grammar by naming the most frequent pair of
neighbours again and again.  Every run crosses the middle of some rule, so it is
enough to search once around the middle of each rule and to carry what is found
to all places the rule stands for.
"""

from __future__ import annotations

from collections import defaultdict
from heapq import heapify, heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Words of the shortest run.
SHORTEST = 12
#: A run of 12 words or more holds a window of so many words twice.
WINDOW = SHORTEST // 2
MIXER = np.uint64(0x9E3779B97F4A7C15)
RUNS = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def _covered(ids: np.ndarray) -> list[tuple[int, int]]:
    """The stretches (start, end) of ids that lie in a window which occurs twice."""
    n = len(ids) - WINDOW + 1
    if n < 2:
        return []
    mixed = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * MIXER + ids[k : k + n]
    order = np.argsort(mixed)
    ranked = mixed[order]
    same = ranked[1:] == ranked[:-1]
    if not same.any():
        return []
    repeats = np.zeros(n, np.int32)
    repeats[order[1:][same]] = repeats[order[:-1][same]] = 1
    edges = np.zeros(len(ids) + 1, np.int32)
    edges[:n] += repeats
    edges[WINDOW:] -= repeats
    inside = np.concatenate(([0], np.cumsum(edges) > 0)).astype(np.int8)
    change = np.diff(inside)
    return list(zip(np.flatnonzero(change == 1).tolist(), np.flatnonzero(change == -1).tolist()))


def repeating_parts(ids: np.ndarray) -> list[tuple[int, int]]:
    """Parts (start, end) of the words that can hold runs, in no order.

    Each word of a run lies in a window of six words that occurs twice in the run.
    All other words are cut out until only such windows remain, which leaves
    little of ordinary prose.
    """
    parts, open_ = [], [(0, len(ids))]
    while open_:
        at, end = open_.pop()
        for s, e in _covered(ids[at:end]):
            if e - s == end - at:
                parts.append((at, end))
            elif e - s >= SHORTEST:
                open_.append((at + s, at + e))
    return parts


def re_pair(ids: list[int]) -> tuple[list[tuple[int, int]], int]:
    """A grammar of the ids: rules (left, right) and the number of the first rule; the last rule is the whole text.

    Symbols below that number are ids.  Of equally frequent pairs the one seen
    first goes first.  What no longer repeats is paired level by level.
    """
    n, first = len(ids), max(ids) + 1
    symbols, after, before = list(ids), list(range(1, n + 1)), list(range(-1, n - 1))
    places = defaultdict(list)
    for i, pair in enumerate(zip(ids, ids[1:])):
        places[pair].append(i)
    turn = count()
    queue = [(-len(at), next(turn), pair) for pair, at in places.items() if len(at) > 1]
    heapify(queue)
    symbols.append(-1)  # what follows the last word
    rules: list[tuple[int, int]] = []
    while queue:
        seen, _, pair = heappop(queue)
        left, right = pair
        at = [i for i in places.pop(pair, ()) if symbols[i] == left and symbols[after[i]] == right]
        if len(at) < 2:
            continue
        if len(at) < -seen:  # other rules took some of its places
            places[pair] = at
            heappush(queue, (-len(at), next(turn), pair))
            continue
        name, made = first + len(rules), defaultdict(list)
        rules.append(pair)
        for i in at:
            j = after[i]
            if symbols[i] != left or symbols[j] != right:  # overlaps the place before
                continue
            symbols[i], symbols[j] = name, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                made[name, symbols[k]].append(i)
            if (k := before[i]) >= 0:
                made[symbols[k], name].append(k)
        for new, at in made.items():
            if len(at) > 1:
                places[new] = sorted(set(at))
                heappush(queue, (-len(places[new]), next(turn), new))
    rest, i = [], 0
    while i < n:
        rest.append(symbols[i])
        i = after[i]
    while len(rest) > 1:
        level = []
        for pair in zip(rest[::2], rest[1::2]):
            level.append(first + len(rules))
            rules.append(pair)
        rest = level + rest[len(level) * 2 :]
    return rules, first


def shared_starts(ids: list[int]) -> list[int]:
    """For every place, how many ids from there on equal those from the beginning on (Z function)."""
    n, left, right = len(ids), 0, 0
    out, head = [0] * n, ids[0]
    for i in range(1, n):
        if i < right:
            known = out[i - left]
            if known < right - i:
                out[i] = known
                continue
            k = right - i
        elif ids[i] != head:
            continue
        else:
            k = 1
        while i + k < n and ids[k] == ids[i + k]:
            k += 1
        out[i], left, right = k, i, i + k
    return out


def crossing_runs(left: list[int], right: list[int]) -> list[tuple[int, int, int]]:
    """Runs (start, end, period) of left + right that cross the border between them, each as long as it gets there."""
    a, b = len(left), len(right)
    ahead = shared_starts(right + [-1] + left)  # of places in right, then in left: what follows equals the start of right
    back = shared_starts(left[::-1] + [-2] + right[::-1])  # the same backwards from the border
    total, found = a + b + 1, {}
    for q in range(1, b + 1):  # a period that fits to the right of the border
        g = back[total - q]
        if g and g + (f := ahead[q] if q < b else 0) >= q:
            if g == q < a:
                g += back[q]
            if g + q + f >= SHORTEST:
                found.setdefault((a - g, a + q + f), q)
    for q in range(1, a + 1):
        f = ahead[total - q]
        if f and f + (g := back[q] if q < a else 0) >= q:
            if f == q < b:
                f += ahead[q]
            if g + q + f >= SHORTEST:
                run = (a - q - g, a + f)
                found[run] = min(q, found.get(run, q))
    return [(*run, q) for run, q in found.items()]


def find_runs(ids: list[int]) -> list[tuple[int, int, int]]:
    """All maximal runs (start, end, smallest period) of at least 12 ids and two periods, by start, then period."""
    rules, first = re_pair(ids)
    sizes, expanded = [1] * first, {}
    for left, right in rules:
        sizes.append(sizes[left] + sizes[right])
    starts = defaultdict(list)  # where the text of each rule stands
    starts[first + len(rules) - 1] = [0]
    pieces = set()
    for name in range(first + len(rules) - 1, first - 1, -1):
        if sizes[name] < SHORTEST:
            continue
        left, right = rules[name - first]
        at, half, size = starts.pop(name), sizes[left], sizes[name]
        for child, shift in ((left, 0), (right, half)):
            if sizes[child] >= SHORTEST:
                starts[child] += [i + shift for i in at]
        text = ids[at[0] : at[0] + size]
        for s, e, q in crossing_runs(text[:half], text[half:]):
            pieces.update((q, i + s, i + e) for i in at)
    merged: dict[tuple[int, int], int] = {}
    period = start = end = 0
    for q, s, e in [*sorted(pieces), (0, 0, 0)]:
        if q == period and s <= end - q:  # two parts of one run
            end = max(end, e)
            continue
        if period:
            merged[start, end] = min(period, merged.get((start, end), period))
        period, start, end = q, s, e
    return sorted(((s, e, q) for (s, e), q in merged.items()), key=lambda run: (run[0], run[2]))


def runs_of_words(words: list[bytes]) -> list[tuple[int, int, int]]:
    """The runs of a text's words, by start, then period."""
    if len(words) < SHORTEST:
        return []
    numbers = dict(zip(dict.fromkeys(words), count()))
    ids = np.fromiter(map(numbers.__getitem__, words), np.uint64, len(words))
    return [(at + s, at + e, q) for at, end in sorted(repeating_parts(ids)) for s, e, q in find_runs(ids[at:end].astype(np.int64).tolist())]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run only repeats: all after its first period."""
    kept, at = [], 0
    for s, e in sorted((s + q, e) for s, e, q in runs):
        kept += words[at:s]
        at = max(at, e)
    return kept + words[at:]


def find_word_runs(documents: DataFrame) -> DataFrame:
    """The runs of every document and its text without the repetitions.

    Words are what stands between spaces, tabs and line ends.  Returns doc_id,
    n_words, runs (start, length and period in words, by start, then period) and
    ``collapsed``, the remaining words joined by one space.  Null and empty texts
    have no words, no runs and an empty collapsed text; repeated rows give a row each.
    """

    def run(batches):
        for batch in batches:
            columns = [], [], []
            for text in batch.column("text").cast(pa.binary()):
                words = (text.as_py() or b"").split()
                runs = runs_of_words(words)
                columns[0].append(len(words))
                columns[1].append([{"start": s, "length": e - s, "period": q} for s, e, q in runs])
                columns[2].append(b" ".join(collapse(words, runs)))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
            arrays = [batch.column("doc_id"), pa.array(columns[0], pa.int64()), pa.array(columns[1], kind), pa.array(columns[2], pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "n_words", "runs", "collapsed"])

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, RUNS)
