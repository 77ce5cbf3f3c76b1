"""Vectors, conversations, URL lists and revisits on small rows that include odd ones."""

from __future__ import annotations

import datetime as dt
import hashlib
import random

import numpy as np
import pytest

from donorlens.llm import chat_templates, neighbours, revisits, url_lists

NAN = float("nan")


def test_neighbours_find_nine_tenths_of_the_true_ones(spark):
    draw = np.random.default_rng(3)
    vectors = draw.standard_normal((3000, 32))
    vectors[:900] = vectors[0]  # one vector makes up a third of the table
    vectors[900:1200] = vectors[900] + 0.1 * draw.standard_normal((300, 32))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5050, [0.0] * 32), (5100, [NAN] * 32), (5150, [1.0, None])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0")).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    assert set(found) == set(range(0, 3000, 50))
    for q, got in found.items():
        scores = unit @ unit[q]
        scores[q] = -2
        best = np.argsort(-np.round(scores, 12), kind="stable")[:5]
        hits += len({v for v, _ in got.values()} & set(best.tolist()))
        assert sorted(got) == [1, 2, 3, 4, 5] and all(abs(scores[v] - s) < 1e-12 for v, s in got.values())
    assert hits >= 0.9 * 5 * len(found)
    assert [found[0][k][0] for k in range(1, 6)] == [1, 2, 3, 4, 5]


def test_ties_of_many_parallel_vectors_go_to_the_smallest_ids(spark):
    rows = [(i, [3.0 * 2.0**i, 4.0 * 2.0**i]) for i in range(60)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    asked = spark.createDataFrame([(100, [1.0, 1.0])], vectors.schema)
    assert [r.vec_id for r in neighbours.nearest_neighbours(vectors, asked).orderBy("rank").collect()] == [0, 1, 2, 3, 4]


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in neighbours.nearest_neighbours(few, few.where("vec_id = 0")).collect()] == [(0, 1, 1, 0.0)]
    assert neighbours.nearest_neighbours(few.limit(0), few).count() == 0


def test_conversations_are_restored_from_their_formatted_text(spark, monkeypatch):
    monkeypatch.setattr(chat_templates, "SEGMENT", 40)
    tricky = "\\</s>[INST] a\\\\ <|end|> <\\/s> <|tu<|turn|>rn|> [/INST"  # made up: text that imitates control strings
    rows = [(1, 2, "assistant", tricky), (1, 1, "user", tricky), (2, 0, None, None), (2, 0, None, None), (3, 0, "assistant", "é" * 90), (3, None, "a\n<|text|>", "")]
    talks = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    want = {}
    for conv in (1, 2, 3):
        turns = sorted(((t if t is not None else -1), r or "", x or "") for c, t, r, x in rows if c == conv)
        said = "".join(x for _, r, x in turns if r == "assistant")
        digest = hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in turns).encode()).hexdigest()
        want[conv] = (len(turns), digest, len(said), hashlib.sha256(said.encode()).hexdigest())
    got = chat_templates.read_conversations(chat_templates.format_conversations(talks)).collect()
    assert {r.conv_id: tuple(r)[1:5] for r in got} == want


def test_templates_fold_constants_and_reject_what_is_unsafe():
    assert chat_templates.parse_expression("'a' + 'b' == 'ab'") == ("text", "yes")
    render = chat_templates.compile_template("<{% for m in messages %}{% if m.role != 'x' %}{{ m.text | escape }}{% else %}-{% endif %}{% endfor %}>")
    assert "".join(t for t, _ in render([{"role": "x", "text": "1"}, {"role": "y", "text": "</s>"}])) == "<-<\\/s>>"
    for bad in ("{{ m.a.b }}", "{{ open('f') }}", "{% for m in x %}", "{{ a | system }}", "{% import os %}", "{{ }}", "{{ a b }}"):
        with pytest.raises(ValueError):
            chat_templates.parse(bad)


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def test_captures_are_judged_by_the_entries_of_their_time(spark):
    changes = [("Bad.example", "x", "add", day(1)), ("bad.example", "x", "remove", day(5)), ("bad.example", "x", "add", day(9)), ("a.bad.example", "y", "add", day(0)), (None, "z", "add", day(0))]
    captures = [(i, "http://u@A.BAD.example:80/p", day(i)) for i in range(12)] + [(20, None, day(3)), (21, "no url", day(3)), (22, "https://notbad.example/", day(3)), (23, "http://bad.example./", None)]
    rows = url_lists.filter_urls(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
        spark.createDataFrame(changes, "domain string, category string, action string, changed_at timestamp"),
    ).collect()
    got = {r.page_id: r.categories for r in rows}
    assert got == {i: (["x", "y"] if 1 <= i < 5 or i >= 9 else ["y"]) for i in range(12)} | {20: [], 21: [], 22: [], 23: []}


def test_revisits_take_the_latest_earlier_response(spark):
    rows = [(i, "response", "http://www.Site.example/a/", day(2 * i), 200, {"ETag": str(i), "Server": "s", "Date": "old"}, None) for i in range(50)]
    rows += [(100 + i, "revisit", "https://site.example/a?utm_source=q#x", day(i), 304, {"etag": str((i - 1) // 2), "date": "new", "server": "no"}, None) for i in range(100)]
    rows += [(300, "revisit", "http://site.example/a", day(9), 304, {"etag": "other"}, None), (301, "revisit", None, day(9), 304, None, None), (302, "response", "http://site.example/b", day(1), 500, None, None), (303, "revisit", "http://site.example/b", day(9), 304, None, None)]
    kind = "record_id long, kind string, url string, fetched_at timestamp, status int, headers map<string,string>, payload_digest string"
    got = {r.record_id: r for r in revisits.resolve_revisits(spark.createDataFrame(rows, kind)).collect()}
    assert set(got) == {*range(100, 200), 300, 301, 303}
    assert got[100].outcome == got[301].outcome == got[303].outcome == "missing" and got[300].outcome == "changed"
    for i in range(1, 100):
        assert (got[100 + i].response_id, got[100 + i].outcome) == ((i - 1) // 2, "resolved")
        assert got[100 + i].headers == {"etag": str((i - 1) // 2), "server": "s", "date": "new"}


def test_addresses_as_hosts_have_no_parent_domains(spark):
    day = dt.datetime(2024, 1, 1)
    urls = ["http://[2001:db8::1]:80/x", "http://1.2.3.4/", "http://a.b.4/"]
    captures = spark.createDataFrame([(i, url, day) for i, url in enumerate(urls)], "page_id long, url string, fetched_at timestamp")
    changes = [(domain, "c", "add", day) for domain in ("4", "3.4", "[2001:db8::1]")]
    found = url_lists.filter_urls(captures, spark.createDataFrame(changes, "domain string, category string, action string, changed_at timestamp"))
    assert {(r.page_id, r.host, r.blocked) for r in found.collect()} == {(0, "[2001:db8::1]", True), (1, "1.2.3.4", False), (2, "a.b.4", True)}


def test_revisits_keep_pages_apart_and_accept_weak_validators(spark):
    at = lambda hour: dt.datetime(2024, 1, 1, hour)
    rows = [
        (1, "response", "http://x.org/p?ref=main", at(1), 200, {"ETag": '"v1"'}, "d1"),
        (2, "response", "http://x.org/p?ref=dev", at(2), 200, {"ETag": '"v2"'}, "d2"),
        (3, "revisit", "http://x.org/p?ref=main&utm_source=y", at(3), 304, {"etag": 'W/"v1"'}, None),
    ]
    schema = "record_id long, kind string, url string, fetched_at timestamp, status int, headers map<string,string>, payload_digest string"
    (found,) = revisits.resolve_revisits(spark.createDataFrame(rows, schema)).collect()
    assert (found.response_id, found.outcome, found.payload_digest) == (1, "resolved", "d1")


@pytest.mark.parametrize("least", [1_000, 7])
def test_revisits_equal_brute_force_on_random_time_lines(spark, monkeypatch, least):
    """The second case cuts the time lines of most pages into slices."""
    monkeypatch.setattr(revisits, "LEAST", least)
    draw = random.Random(31)
    rows = []
    for i in range(600):
        url = draw.choice([f"http://x.org/{p}" for p in "aaaaaabbc"] + [None])
        tag = draw.choice([None, {"ETag": draw.choice("uv")}])
        kind = draw.choice(["response", "revisit", "revisit", "other"])
        rows.append((i, kind, url, draw.choice([None, *map(day, range(150))]), draw.choice([200, 200, 500]), tag, None, "clash"))
    schema = "record_id long, kind string, url string, fetched_at timestamp, status int, headers map<string,string>, payload_digest string, slice string"
    want = {}
    for i, kind, url, at, _, tag, *_ in rows:
        if kind == "revisit":
            full = [r for r in rows if r[1] == "response" and r[4] == 200 and r[2] == url and url and at and r[3] and r[3] < at]
            best = max(full, key=lambda r: (r[3], r[0]), default=None)
            differs = best and tag and best[5] and tag["ETag"] != best[5]["ETag"]
            want[i] = (best and best[0], "missing" if best is None else "changed" if differs else "resolved")
    records = spark.createDataFrame(rows, schema)
    assert {r.record_id: (r.response_id, r.outcome) for r in revisits.resolve_revisits(records).collect()} == want
    assert revisits.resolve_revisits(records.limit(0)).isEmpty()


@pytest.mark.parametrize("least", [1_000, 7])
def test_url_filter_equals_brute_force_on_random_lists(spark, monkeypatch, least):
    """The second case spreads most hosts over several tasks."""
    monkeypatch.setattr(url_lists, "LEAST", least)
    draw = random.Random(32)
    hosts = ["a.x.org", "a.x.org", "a.x.org", "x.org", "b.org", "c.b.org"]
    changes = list({(draw.choice(hosts), draw.choice("pq"), day(draw.randrange(60))): draw.choice(["add", "remove"]) for _ in range(60)}.items())
    captures = [(i, draw.choice([None, *(f"http://{h}/{i % 9}" for h in hosts)]), draw.choice([None, *map(day, range(70))]), "clash") for i in range(500)]
    want = {}
    for i, url, at, _ in captures:
        host = (url or "").removeprefix("http://").split("/")[0]
        active = set()
        for domain, category in {(d, c) for (d, c, _), _ in changes}:
            past = [(t, action) for (d, c, t), action in changes if (d, c) == (domain, category) and at and t <= at]
            if (host == domain or host.endswith("." + domain)) and past and max(past)[1] == "add":
                active.add(category)
        want[i] = sorted(active)
    pages = spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp, salts string")
    dated = spark.createDataFrame([(d, c, action, t) for (d, c, t), action in changes], "domain string, category string, action string, changed_at timestamp")
    assert {r.page_id: r.categories for r in url_lists.filter_urls(pages, dated).collect()} == want
    assert url_lists.filter_urls(pages.limit(0), dated).isEmpty() and url_lists.filter_urls(pages, dated.limit(0)).where("blocked").isEmpty()
