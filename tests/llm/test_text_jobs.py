"""Corpus operators on small tables against plain Python versions.

All texts are invented for these tests.
"""

from __future__ import annotations

import collections
import os
import random
import re

import numpy as np
import pytest

from reelrank.llm import (line_dedup, near_duplicates, packing, quality_model, quality_rules, repeated_passages,
                          source_mix, token_files, url_filter)
from reelrank.llm.tokens import RunEncoder, tokenizer_json

SPACE = "[\x20\x09-\x0d]+"
WORDS = [a + b for a in "ka lo mi nu pe ra".split() for b in "ba ce di fo gu hy za".split()]


def words_of(text):
    return [w for w in re.split(SPACE, text or "") if w]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    """Random texts with copies, near copies, shared passages and lines, periodic and empty texts, and odd characters."""
    rng = random.Random(7)

    def some(n):
        return [rng.choice(WORDS) + rng.choice(["", "", ".", "É"]) for _ in range(n)]

    passage, line = " ".join(some(90)), "A line that is Common " + " ".join(some(4))
    out = [None, "", " \n\t ", "one two", "One  TWO", "x" * 900, "é" * 500, "ab " * 400, "a\x1cb\xa0c\u2003d <|endoftext|>"]
    for _ in range(12):
        own = some(rng.randint(30, 160))
        out.append(" ".join(own))
        near = list(own)
        near[rng.randrange(len(near))] = "changed"
        out += [" ".join(near), " ".join(own)]
        out.append(" ".join(some(20)) + "\n " + line.upper() + "\n" + passage + "\n" + " ".join(some(20)))
    return dict(enumerate(out, start=100))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "own") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score string").repartition(3)


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("false")


def test_repeated_passages_match_counting_every_string(docs, texts, no_docs, monkeypatch):
    counts = collections.Counter(b[i:i + 400] for t in texts.values() for b in [(t or "").encode()] for i in range(len(b) - 399))
    expected = {}
    for doc_id, text in texts.items():
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 399):
            if counts[data[i:i + 400]] > 1:
                gone[i:i + 400] = True
        expected[doc_id] = bytes(np.frombuffer(data, np.uint8)[~gone])
    assert any(len(kept) < len((texts[i] or "").encode()) for i, kept in expected.items())
    # With the smaller bound, common passages are counted instead of indexed.
    for bound in (400, 2):
        monkeypatch.setattr(repeated_passages, "MAX_OF_ANCHOR", bound)
        found = {r.doc_id: bytes(r.kept) for r in repeated_passages.remove_repeats(docs).collect()}
        assert found == expected
    assert repeated_passages.remove_repeats(no_docs).count() == 0


def test_little_is_sent_about_long_repeated_passages(docs, monkeypatch):
    sent, beside = [], repeated_passages._beside

    def recorded(docs, rows, *how):
        sent.append(rows)
        return beside(docs, rows, *how)

    monkeypatch.setattr(repeated_passages, "_beside", recorded)
    monkeypatch.setattr(repeated_passages, "MAX_SENT_BYTES", 0)  # texts are shuffled instead
    removed = [r.n_spans for r in repeated_passages.remove_repeats(docs).collect() if r.n_spans]
    assert sum(len(r.spans) for r in sent[1].collect()) == sum(removed) > 0


def test_near_duplicates_match_comparing_all_pairs(docs, texts, no_docs):
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
            for i, t in texts.items() for w in [words_of(lower(t))]}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
        if all(component[component[i]] == component[i] for i in sets):
            break
    rows = near_duplicates.group_near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), component[i]) for i in sets}
    kept = near_duplicates.keep_representatives(docs)
    assert {r.doc_id for r in kept.collect()} == {i for i in sets if component[i] == i} and kept.columns == docs.columns
    assert near_duplicates.group_near_duplicates(no_docs).count() == 0


def test_near_duplicates_among_texts_of_very_common_shingles(spark):
    rng = random.Random(3)
    texts = {i: " ".join(rng.choices(["ka", "lo"], k=rng.randint(9, 16))) for i in range(250)}
    sets = {i: {tuple(w[k:k + 5]) for k in range(len(w) - 4)} for i, t in texts.items() for w in [t.split()]}
    component = {i: i for i in sets}
    links = [(a, b) for a in sets for b in range(a) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for a, b in links:
        low, high = sorted((component[a], component[b]))
        component = {i: low if c == high else c for i, c in component.items()}
    rows = near_duplicates.group_near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == component and 20 < len(set(component.values())) < 240


def test_candidates_must_share_rare_shingles_under_every_order(spark):
    rng = random.Random(4)
    base = rng.choices(WORDS, k=400)
    near, half = base[:390] + rng.choices(WORDS, k=10), base[:200] + rng.choices(WORDS, k=200)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate([base, near, half])], "doc_id long, text string")
    counts = near_duplicates.shingle_counts(docs)
    pairs = spark.createDataFrame([(1, 0), (2, 0), (2, 1)], "a long, b long")
    kept = near_duplicates.candidate_pairs(pairs, near_duplicates.other_prefixes(docs, counts))
    assert [tuple(r) for r in kept.collect()] == [(1, 0)]


def test_line_dedup_matches_a_dictionary_of_lines(docs, texts, no_docs):
    def key(line):
        return lower(line.strip(" \t\n\v\f\r"))

    holders = collections.defaultdict(set)
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(i)
    expected = {i: "\n".join(x for x in (t or "").split("\n") if len(holders[key(x)]) < 3 or max(holders[key(x)]) == i)
                for i, t in texts.items()}
    result = line_dedup.drop_repeated_lines(docs)
    assert {r.doc_id: r.text for r in result.collect()} == expected
    assert result.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert line_dedup.drop_repeated_lines(no_docs).count() == 0


def test_quality_rules_count_as_stated(spark, docs, texts, no_docs):
    trusted = spark.createDataFrame([(i,) for i in list(texts)[9:]] + [(None,)], "doc_id long")
    rows = {r.doc_id: r for r in quality_rules.apply_quality_rules(docs, trusted).collect()}
    for i, t in texts.items():
        w = words_of(t)
        seen = collections.Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        repeated = {k + j for k in range(len(w) - 4) if seen[tuple(w[k:k + 5])] > 1 for j in range(5)}
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
        assert rows[i].base_failed == (len(w) < 10 or 100 * len(repeated) > 20 * len(w))
        assert not (rows[i].base_failed and rows[i].kept)
    assert quality_rules.apply_quality_rules(no_docs, trusted).count() == 0
    assert quality_rules.apply_quality_rules(docs, trusted.where("false")).count() == len(texts)


def test_every_trusted_document_is_counted(docs):
    assert {r.score for r in quality_rules.apply_quality_rules(docs, docs).collect()} == {0.0}


def test_trusted_documents_are_judged_by_the_counts_of_the_others():
    buckets, others, corpus = np.array([1, 3, 3, 0]), np.array([5, 0, 2, 1]), np.array([9, 3, 4, 8])
    trusted = others + np.bincount(buckets, minlength=4)
    alone = quality_rules.without_own_counts(quality_rules.log_ratios(trusted, corpus), buckets, trusted)
    assert np.allclose(alone, quality_rules.log_ratios(others, corpus)[buckets])


def test_pair_term_of_the_model_equals_the_sum_over_pairs():
    rng = np.random.default_rng(3)
    model = quality_model.FactorisationMachine(0.5, rng.normal(size=9), rng.normal(size=(9, quality_model.RANK)))
    at, x = np.array([1, 4, 7, 8]), rng.normal(size=4)
    pairs = sum(model.factors[at[i]] @ model.factors[at[j]] * x[i] * x[j] for i in range(4) for j in range(i))
    margin, _ = model.sums(at, x, np.array([0]))
    assert np.isclose(margin[0], 0.5 + model.weights[at] @ x + pairs)


def test_quality_model_on_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choice(WORDS).upper() + "!!" if i % 2 else rng.choice(WORDS) for _ in range(40)), i % 2 == 0) for i in range(400)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, None), (1000, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(good)) for i, _, good in rows[:300]] + [(5, None)], "doc_id long, label int")
    model = quality_model.train_quality_model(docs, labels)
    scores = {r.doc_id: r.score for r in quality_model.score_quality(docs, model).collect()}
    assert len(scores) == 402 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] > 0.5) == good for i, _, good in rows[300:])


def test_source_mix_repeats_by_rate(spark, docs, texts, no_docs):
    u = (np.arange(200_000) + 0.5) / 200_000
    for rate in (0.3, 1.0, 7.5, 2000.0):
        counts = source_mix.poisson_inverse(u, rate)
        assert abs(counts.mean() - rate) < 0.01 * rate and abs(counts.var() - rate) < 0.02 * rate
    weights = spark.createDataFrame([("s0", 3.0), ("s1", 1.0), ("s2", -1.0)], "source string, weight double")
    rates = {r.source: r.rate for r in source_mix.source_rates(docs, weights).collect()}
    sizes = collections.Counter()
    for r in docs.collect():
        sizes[r.source] += len(r.text or "")
    assert np.isclose(rates["s0"] * sizes["s0"], 3 * rates["s1"] * sizes["s1"]) and rates["s2"] == rates[None] == 0
    mixed = source_mix.mix_sources(docs, weights, size=20)
    copies = collections.defaultdict(list)
    for r in mixed.collect():
        copies[r.doc_id].append(r.copy)
        assert r.text == texts[r.doc_id]
    assert copies and all(sorted(c) == list(range(len(c))) for c in copies.values())
    assert source_mix.mix_sources(no_docs).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_run_by_run_equals_encoding_whole_texts(texts, name):
    encoder = RunEncoder(tokenizer_json(os.path.join(os.environ["TOKENIZER_DIR"], name)))
    odd = ["", "a  b\n\n c \t", "  lead", "don't  stop…  \u3000 ß", "é\u0301 a\u0301", "1 22 333\r\n!!! ??", *(t or "" for t in texts.values())]
    rng, parts = random.Random(5), ["word", "Straße", "ÉTÉ", "x", "7", "'s", ".", "#", "*!", "'", "\u0301", "×", "ª", " ", " ", "\n", "\t", "\r\n", "\u3000"]
    odd += ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(3000)]
    whole = [encoder.tokenizer.encode(t, add_special_tokens=False).ids + [0] for t in odd]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode([t.encode() for t in odd], 0)] == whole


def test_token_files_round_trip(spark, docs, texts, no_docs, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(docs, str(tmp_path / "t"), path, end_id=0, n_shards=3)
    rows = token_files.read_token_files(spark, str(tmp_path / "t")).orderBy("start").collect()
    assert [r.doc_id for r in rows] == sorted(texts)
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    decoder = RunEncoder(tokenizer_json(path)).tokenizer
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids[-1] == 0 and decoder.decode(ids[:-1], skip_special_tokens=False) == (texts[r.doc_id] or "")
    (one,) = token_files.read_token_files(spark, str(tmp_path / "t"), doc_ids=[110]).collect()
    assert one in rows
    token_files.write_token_files(no_docs, str(tmp_path / "none"), path, end_id=0)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_packing_is_gapless_and_tight(docs, texts, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = packing.pack_documents(docs, path, end_id=0, length=128).collect()
    assert {r.doc_id for r in rows} == set(texts)
    filled = collections.defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id] and len(r.ids) == 4 * r.length
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 128 and len(filled) <= 1.1 * sum(filled.values()) / 128 + 1
    assert packing.cut(300, 128) == [(0, 44), (44, 128), (172, 128)] and packing.cut(256, 128) == [(0, 128), (128, 128)]
    assert packing.pack_documents(no_docs, path, end_id=0).count() == 0


def test_the_fullest_sequence_closes_first():
    bins = packing.BestFit(length=10, max_open=2)
    assert [bins.place(n) for n in (7, 6, 9)] == [(0, 0), (1, 0), (2, 0)]
    assert bins.place(3) == (1, 6)  # sequence 0 had less space and was closed


@pytest.mark.parametrize("case", ["filters", "join", "many path lengths"])
def test_url_rules_match_trying_every_rule(spark, monkeypatch, case):
    if case == "join":
        monkeypatch.setattr(url_filter, "MAX_RULES", 0)
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.b", "", "block"), ("a.b", "/x", "allow"), ("a.b", "/x", "block")]
    urls = [None, "", "no scheme", "http://", "http://NET/", "http://x.net", "https://www.example.net/en/1?q#f", "http://example.net/EN/",
            "http://q.a.b", "http://a.b/xy", "ftp://a.b?/x", "http://xa.b/x", "a://b://a.b/x", *(f"http://h{i}.example.net/en/{i}" for i in range(300))]
    if case == "many path lengths":
        rules += [("example.net", "/en/" + "1" * n, "block" if n % 2 else "allow") for n in range(50)]
        urls += [f"http://example.net/en/{'1' * n}{tail}" for n in range(55) for tail in ("", "2")]
    pages = spark.createDataFrame([(u, "old") for u in urls], "url string, rule string")
    rows = url_filter.judge_urls(pages, spark.createDataFrame(rules, url_filter.RULE_SCHEMA)).collect()
    assert len(rows) == len(urls)
    for r in rows:
        rest = (r.url or "").partition("://")[2]
        host, path = re.match("[^/?#]*", rest)[0].lower(), re.match("[^/?#]*([^?#]*)", rest)[1]
        fitting = [(len(h + p), v == "block", h + p, v) for h, p, v in rules if ("." + host).endswith("." + h) and host and path.startswith(p)]
        best = max(fitting, default=(0, 0, None, "allow"))
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, best[2], best[3])
    empty = spark.createDataFrame([], url_filter.RULE_SCHEMA)
    assert {r.verdict for r in url_filter.judge_urls(pages, empty, default="block").collect()} == {"block"}


def test_cascade_is_exact_for_its_universe(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "FIRST_BITS_PER_KEY", 2)
    monkeypatch.setattr(url_filter, "BITS_PER_KEY", 2)  # many false positives, so several levels
    universe = spark.range(3000).selectExpr("CAST(id AS STRING) AS key")
    cascade = url_filter.FilterCascade(universe.where("key % 10 = 0"), universe)
    assert len(cascade.levels) > 2
    wrong = universe.where(cascade.contains(universe["key"]) != (universe["key"].cast("int") % 10 == 0))
    assert wrong.count() == 0
