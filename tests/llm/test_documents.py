"""The document operators against brute-force versions, on small rows that include odd ones."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from donorlens.llm import contamination, near_duplicates, packing, private_data, token_files, toxicity
from donorlens.llm.tokens import Encoder

DOCS = "doc_id long, text string, source string, score string"
ODD = [None, "", "   ", "x", "!!! ???", "日本語 テキスト", "a " * 3000]


def table(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t, "s", "clash") for i, t in enumerate(texts)], DOCS)


def prose(draw: random.Random, n: int) -> str:
    return " ".join("".join(draw.choice(["ta", "ri", "mo", "ke", "lu"]) for _ in range(draw.randint(1, 4))) for _ in range(n))


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


# Toxicity.  The insults are invented words; nothing here is real speech.
@pytest.mark.parametrize(("word", "weight"), [("grumwit", 1.0), ("grumwt", 0.7), ("Grumvit!", 0.7), ("grumwixx", 0.0), ("zobbing", 1.0), ("oak", 1.0), ("oa", 0.0)])
def test_matcher_accepts_one_edit_of_long_words(word, weight):
    assert toxicity.Matcher(toxicity.Lexicon(("grumwit", "zob*", "oak")))[word] == weight


def test_matcher_agrees_with_edit_distance():
    draw = random.Random(3)
    terms = ("abcab", "bacbac", "ccabba")
    matcher = toxicity.Matcher(toxicity.Lexicon(terms))

    def one_edit(a, b):
        if abs(len(a) - len(b)) > 1:
            return False
        i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        return a[i + 1 :] == b[i + 1 :] or a[i:] == b[i + 1 :] or a[i + 1 :] == b[i:]

    for _ in range(3000):
        word = "".join(draw.choice("abc") for _ in range(draw.randint(3, 8)))
        want = 1.0 if word in terms else 0.7 if any(one_edit(word, t) for t in terms) else 0.0
        assert matcher.match(word) == want, word


def test_quotation_scores_less_than_abuse():
    matcher = toxicity.Matcher(toxicity.Lexicon(("grumwit",)))
    direct, quoted = (toxicity.raw_score(matcher, t) for t in ("you are a grumwit indeed", 'he wrote the word "grumwit" there'))
    assert direct == 1.0 and quoted == 0.25


def test_toxicity_is_learned_from_labels_that_are_not_held_out(spark):
    draw = random.Random(1)
    texts = [prose(draw, 60) + (" grumwit snarfle grumwit" if i % 4 == 0 else "") for i in range(400)] + ODD
    docs = table(spark, texts)
    held = {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in range(len(texts))}
    wrong = [(i, int(i % 4 == 0) if not held[i] else 1 - int(i % 4 == 0)) for i in range(400)]  # held-out labels are turned round
    lexicon = toxicity.learn_lexicon(docs, spark.createDataFrame(wrong, "doc_id long, toxic int"))
    assert set(lexicon.terms) == {"grumwit", "snarfle"}
    rows = {r.doc_id: r for r in toxicity.score_toxicity(docs, lexicon).collect()}
    assert [rows[i].predicted for i in range(400)] == [int(i % 4 == 0) for i in range(400)]
    assert all(rows[i].held_out == held[i] for i in rows) and all(rows[i].score == 0 for i in range(400, len(texts)))
    kept = toxicity.remove_toxic(docs, lexicon)
    assert kept.columns == docs.columns and kept.count() == 300 + len(ODD)


def test_no_labels_and_no_documents(spark):
    empty = table(spark, [])
    lexicon = toxicity.learn_lexicon(empty, spark.createDataFrame([], "doc_id long, toxic int"))
    assert lexicon.terms == () and toxicity.score_toxicity(empty, lexicon).count() == 0


def classes_by_force(texts):
    sets = {}
    for i, text in enumerate(texts):
        words = re.findall(r"\w+", (text or "").lower())
        if words:
            sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))}
    label = {i: i for i in range(len(texts))}
    for i in sets:
        for j in sets:
            if j < i and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = {k: low if v == high else v for k, v in label.items()}
    return label


def test_near_duplicate_classes_equal_brute_force(spark):
    draw = random.Random(5)
    base = [prose(draw, draw.randint(1, 120)) for _ in range(40)] + [prose(draw, 400)]
    texts = base + ODD + [None, ""]
    for text in base + [base[-1]] * 60:
        words = text.split()
        for _ in range(draw.randint(0, 8)):
            words[draw.randrange(len(words))] = "new" + str(draw.randint(0, 99))
        texts.append(" ".join(words).upper() + ".")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(table(spark, texts)).collect()}
    assert got == classes_by_force(texts)
    kept = near_duplicates.keep_one_of_each(table(spark, texts))
    assert {r.doc_id for r in kept.collect()} == set(got.values())
    assert near_duplicates.near_duplicate_classes(table(spark, [])).count() == 0


def test_one_row_stays_of_repeated_rows_and_rows_without_id(spark):
    draw = random.Random(13)
    one, two, three = (prose(draw, 50) for _ in range(3))
    rows = [(None, one), (4, one), (4, one), (9, one), (None, two), (None, two), (4, three), (None, None), (5, "")]
    kept = near_duplicates.keep_one_of_each(spark.createDataFrame([(*r, "s", "x") for r in rows], DOCS)).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == sorted([(4, one), (0, two), (4, three), (0, ""), (5, "")])


def test_close_pairs_within_a_large_template_family_are_linked(spark):
    draw = random.Random(12)  # all share the template; only the two texts of a pair are similar enough
    template, texts = prose(draw, 300), []
    for _ in range(250):
        pair = " ".join(f"p{draw.getrandbits(40)}" for _ in range(9))
        texts += [" ".join([template, pair, *(f"o{draw.getrandbits(40)}" for _ in range(35))]) for _ in range(2)]
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(table(spark, texts)).collect()}
    assert got == {i: i - i % 2 for i in range(500)}


def test_signatures_estimate_probability_jaccard():
    draw = np.random.default_rng(2)
    elements = draw.integers(0, 2**63, 300, dtype=np.uint64)
    x, y = draw.uniform(0.5, 4, 300), draw.uniform(0.5, 4, 300)
    x[:60], y[-60:] = 0, 0
    both = (x > 0) & (y > 0)
    exact = sum(1 / np.maximum(x / x[i], y / y[i]).sum() for i in np.flatnonzero(both))
    signs = [near_duplicates.signatures(elements[w > 0], w[w > 0], np.zeros((w > 0).sum(), np.int64), 1, 1000)[0] for w in (x, y)]
    assert abs((signs[0] == signs[1]).mean() - exact) < 0.05


def plain_spans(text):
    found = []
    for kind, pattern in enumerate((r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([ -]?[0-9])+", r"\+[0-9][ ().0-9-]+[0-9]")):
        for m in re.finditer(pattern, text):
            digits = [int(d) for d in re.findall("[0-9]", m[0])]
            odd, even = digits[-1::-2], [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
            good = (True, all(int(p) < 256 for p in m[0].split(".")) if kind == 1 else True, 12 <= len(digits) <= 19 and sum(odd + even) % 10 == 0, 9 <= len(digits) <= 15)
            if good[kind]:
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_personal_data_is_found_as_by_plain_patterns():
    draw = random.Random(9)  # the addresses and numbers are made up
    parts = ["a.b", "@", "x-1", ".", "com", " ", "4539578763621486", "10.0.0.1", "999", "+1 (212) 555-0100", "-", "é", "+", "_", "4", "0"]
    for _ in range(20_000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(1, 12)))
        assert private_data.base_spans(text) == plain_spans(text), text


def test_words_that_give_an_entity_away_are_treated(spark):
    draw = random.Random(4)  # an invented person and number
    texts = [f"{prose(draw, 30)} Zembrowski {draw.choice(['at', 'or'])} +1 212 555 0100 {prose(draw, 30)}" for _ in range(12)]
    docs = table(spark, texts + [prose(draw, 80) for _ in range(200)] + ODD)
    rows = {r.doc_id: r for r in private_data.find_private_data(docs).collect()}
    for i, text in enumerate(texts):
        at = text.index("Zembrowski")
        assert f":{at}:{at + 10}" in rows[i].spans and rows[i].base in rows[i].spans and rows[i].n_phone == 1
    assert all(rows[i].spans == "" for i in range(12, len(rows)))
    cleaned = private_data.remove_private_data(docs)
    assert cleaned.columns == docs.columns and cleaned.count() == docs.count()
    assert not any("Zembrowski" in r.text or "555" in r.text for r in cleaned.where("doc_id < 12").collect())


def test_words_that_give_an_entity_away_are_treated_wherever_they_stand(spark):
    draw = random.Random(14)  # an invented person and number
    texts = [f"Zembrowski {prose(draw, 60)} Zembrowski at +1 212 555 0100 {prose(draw, 30)}" for _ in range(12)]
    texts += [f"{prose(draw, 30)} (ZEMBROWSKI) {prose(draw, 30)}"] + [prose(draw, 80) for _ in range(200)]
    cleaned = private_data.remove_private_data(table(spark, texts)).collect()
    assert len(cleaned) == len(texts) and not any("zembrowski" in r.text.lower() for r in cleaned)


def test_personal_data_goes_from_rows_without_id(spark):
    rows = [(None, "write to a.b@example.com", "s", "x"), (1, "call +1 212 555 0100", "s", "x"), (1, "no data", "s", "x")]  # made up
    cleaned = private_data.remove_private_data(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(r.text for r in cleaned) == ["call <PHONE>", "no data", "write to <EMAIL>"]


def contamination_by_force(texts, items):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    result = {}
    for i, text in enumerate(texts):
        words, hit, found = split(text), set(), set()
        for item, passage in items:
            wanted = split(passage)
            n = min(13, len(wanted))
            windows = {tuple(wanted[k : k + n]) for k in range(len(wanted) - n + 1)} if n else ()
            for k in range(len(words) - n + 1 if n else 0):
                if tuple(words[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found.add(str(item))
        result[i] = (len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words))
    return result


def test_contamination_equals_brute_force(spark):
    draw = random.Random(6)
    items = [(i, prose(draw, n)) for i, n in enumerate((30, 13, 14, 5, 1))] + [(10, "É Straße K tail"), (11, None), (12, "..."), (2, prose(draw, 15))]
    texts = [prose(draw, 40) + " " + draw.choice(items[:6])[1].title() + "; " + prose(draw, draw.randint(0, 900)) for _ in range(60)]
    texts += ODD + ["É STRAßE K tail", "é straße k tail", items[0][1] * 2]
    bench = spark.createDataFrame(items, "item_id long, text string")
    want = contamination_by_force(texts, items)
    for block in (200_000, 10):  # the second splits the benchmark over many scans
        rows = contamination.find_contamination(table(spark, texts), bench, block_grams=block).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in rows} == want
    kept = {r.doc_id for r in contamination.remove_contaminated(table(spark, texts), bench).collect()}
    assert kept == {i for i, w in want.items() if not w[3]}
    assert contamination.find_contamination(table(spark, texts), bench.limit(0)).where("n_hit > 0").isEmpty()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_the_library(name):
    draw, encoder = random.Random(8), Encoder(tokenizer(name))
    plain = Tokenizer.from_file(tokenizer(name))
    plain.encode_special_tokens = True
    parts = ["a", "b'", "'s", " ", " ", "\n", "\t", "é", "12", "!", "日", "\u0301", "Ab", "<|endoftext|>", ",", "\u00a0"]
    for _ in range(3000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 25)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_new_words_skip_the_slow_steps_of_the_library(name):
    encoder, whole, sent = Encoder(tokenizer(name)), Tokenizer.from_file(tokenizer(name)), []
    slow = encoder._ids
    encoder._ids = lambda text: sent.append(text) or slow(text)
    text = "Kelu " + " ".join(f"{word}, {word.title()}.\nÉ{word}" for word in prose(random.Random(5), 300).split())
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
    assert set(sent) <= {"Kelu", "kelu", ",", ".\n"}


def test_encoders_share_the_vocabulary_but_no_chunks():
    one, other = Encoder(tokenizer("word_bpe_49k.json")), Encoder(tokenizer("word_bpe_49k.json"))
    one.encode("some text of words")
    assert one.tokenizer is other.tokenizer
    assert one and not other


def test_token_file_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK", 64)
    draw = random.Random(2)
    texts = [prose(draw, draw.randint(0, 200)) for _ in range(50)] + ODD
    path = str(tmp_path / "ids")
    name = tokenizer("byte_bpe_50k.json")
    token_files.write_token_file(table(spark, texts).orderBy("text"), name, path)
    encoder, start, want = Encoder(name), 0, []
    for i, text in enumerate(texts):
        ids = encoder.encode(text) + bytes(4)
        want.append((i, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert sorted(map(tuple, token_files.token_index(spark.read.parquet(path)).collect())) == want


def test_coder_restores_any_ids_and_learns():
    draw = np.random.default_rng(1)
    blocks = [draw.integers(0, top, n) for top, n in ((2, 900), (1000, 500), (65536, 300), (5, 0), (65536, 1))] + [np.full(2000, 65535)]
    payloads = token_files.compress(blocks, 1 << 16)
    assert all(map(np.array_equal, blocks, token_files.expand(payloads, [len(b) for b in blocks], 1 << 16)))
    assert len(payloads[-1]) < 100 and len(payloads[0]) < 500


def test_lanes_of_a_block_are_coded_side_by_side(monkeypatch):
    steps, mix = [], token_files.Model.mix
    monkeypatch.setattr(token_files.Model, "mix", lambda *args: steps.append(1) or mix(*args))
    block = np.tile(np.random.default_rng(3).integers(0, 65536, 1000), 40)
    (payload,) = token_files.compress([block], 1 << 16)
    (found,) = token_files.expand([payload], [len(block)], 1 << 16)
    assert np.array_equal(found, block)
    assert len(steps) < 2 * len(block) / 30


def test_packing_is_complete_tight_and_gapless(spark):
    draw = random.Random(7)
    texts = [prose(draw, draw.randint(0, 150)) for _ in range(300)] + ODD
    name = tokenizer("word_bpe_49k.json")
    rows = packing.pack_documents(table(spark, texts), name, sequence=128, island=100).collect()
    encoder, sequences = Encoder(name), {}
    for i, text in enumerate(texts):
        ids, own = encoder.encode(text) + bytes(4), sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.start for r in own] == list(range(0, len(ids) // 4, 128))
        assert [r.ids_crc32 for r in own] == [zlib.crc32(ids[k : k + 512]) for k in range(0, len(ids), 512)]
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for inside in sequences.values():
        ends = [0]
        for offset, length in sorted(inside):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 128
    assert len(sequences) <= 1.01 * sum(r.length for r in rows) / 128 + 1
    assert packing.pack_documents(table(spark, []), name).count() == 0


def planted_lengths(n: int) -> tuple[list[int], int]:
    """Lengths that fill ``n`` sequences of 1000 exactly, three in each."""
    draw, lengths = random.Random(n), []
    for _ in range(n):
        one = draw.randint(380, 490)
        two = draw.randint(251, (1000 - one) // 2)
        lengths += [one, two, 1000 - one - two]
    draw.shuffle(lengths)
    return lengths, len(packing.best_fit(range(3 * n), lengths, [], 1000))


@pytest.mark.parametrize(("n", "found"), [(5, 5), (10, 10), (40, 42)])
def test_evolution_needs_fewer_sequences_than_best_fit(n, found):
    lengths, plain = planted_lengths(n)
    bins = packing.evolve(lengths, 2, sequence=1000)
    assert sorted(i for b in bins for i in b) == list(range(3 * n)) and max(sum(lengths[i] for i in b) for b in bins) <= 1000
    assert packing.fewest(lengths, 1000) == n <= len(bins) <= found < plain
    assert packing.evolve(lengths, 3, [sorted(lengths[i] for i in b) for b in bins], 1000, bins) is not None


def test_repeated_rows_are_packed_once_each(spark):
    docs = table(spark, ["some words here"]).crossJoin(spark.range(500).select("id")).withColumn("piece", F.lit("clash"))
    rows = packing.pack_documents(docs, tokenizer("word_bpe_49k.json"), sequence=64, island=50).collect()
    length = rows[0].length
    assert len(rows) == 500 and len({(r.sequence_id, r.offset) for r in rows}) == 500
    assert len({r.sequence_id for r in rows}) <= -(-500 // (64 // length)) + 1


def test_addresses_with_very_long_parts_are_judged_by_value():
    zeros, nines = "0" * 5000, "9" * 5000  # made up
    assert private_data.base_spans(f"1.2.3.{zeros}7") == [(0, 1, 5007)]
    assert private_data.base_spans(f"1.2.3.{zeros}") == [(0, 1, 5006)]
    assert private_data.base_spans(f"1.2.3.{nines}") == []


def test_filters_judge_each_row_by_its_own_text(spark):
    """Repeated and missing ids neither save a bad text nor condemn a good one.  The insult is an invented word."""
    passage = prose(random.Random(21), 30)
    good = prose(random.Random(22), 40)
    insult = "you are a grumwit"
    rows = [(1, good), (1, insult), (None, insult), (None, good), (1, passage), (None, passage), (2, None), (2, "")]
    docs = spark.createDataFrame([(*r, "s", "x") for r in rows], DOCS).selectExpr("*", "1 as w", "2 as hits", "3 as `row`")
    bench = spark.createDataFrame([("q", passage)], "item_id string, text string")
    count = lambda df: sorted((r.doc_id or 0, r.text or "") for r in df.collect())
    left = lambda gone: sorted((i or 0, t or "") for i, t in rows if t != gone)
    kept = toxicity.remove_toxic(docs, toxicity.Lexicon(("grumwit",)))
    assert count(kept) == left(insult) and kept.columns == docs.columns
    for block_grams in (200_000, 7):
        kept = contamination.remove_contaminated(docs, bench, block_grams=block_grams)
        assert count(kept) == left(passage) and kept.columns == docs.columns


def test_shingles_are_made_for_all_wanted_texts_and_few_others(spark):
    docs = spark.range(0, 20_000).selectExpr("id as doc_id", "concat('a b c d e f ', id) as text")
    wanted = docs.where("doc_id % 10 = 0").select("doc_id")
    found = {r.doc_id for r in near_duplicates.shingle_sets(docs, wanted).collect()}
    assert found >= set(range(0, 20_000, 10)) and len(found) < 2_100
    assert near_duplicates.shingle_sets(docs, wanted.limit(0)).count() == 0
