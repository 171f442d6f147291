"""The licence scan against comparing every notice with every place.

All texts are invented for these tests; the notices in them are the standard ones.
"""

from __future__ import annotations

import random
import re

import numpy as np

from reelrank.llm import licence_scan as L
from reelrank.llm.licence_texts import NAMES, NOTICES


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def places(words, phrase):
    return [i for i in range(len(words) - len(phrase) + 1) if words[i:i + len(phrase)] == phrase]


def some_files():
    rng = random.Random(2)
    filler = "the of and this software code in any to license under with é1 or permission work gnu".split()
    files = [None, "", "...", "MIT\n * License", "the mit license; the Apache license, or General Public License! MIT License", "mit licenses"]
    for _, _, notice in NOTICES:
        own = notice.split(" ")
        for _ in range(4):
            changed = [rng.choice(filler) if rng.random() < rng.choice([0, 0.1, 0.5]) else word for word in own]
            start = rng.choice([0, 0, rng.randrange(len(own))])
            files.append(" ".join(rng.choices(filler, k=rng.randint(0, 40)) + changed[start:] + rng.choices(filler, k=5)))
    files.append("\n".join(notice for _, _, notice in NOTICES))
    files.append(" ".join(rng.choices(filler, k=60_000)) + " Licensed under CC BY-NC 4.0.")
    return files


def test_scan_matches_comparing_every_place(spark):
    files = some_files()
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(files)], "doc_id long, text string, labels string").repartition(3)
    rows = {r.doc_id: r for r in L.scan_licences(docs).collect()}
    assert len(rows) == len(files)

    words = [words_of(text) for text in files]
    n = {w: sum(w in own for own in map(set, words)) for _, _, notice in NOTICES for w in words_of(notice)}
    weight = {w: np.log1p((len(files) + 1) / (held + 1)) for w, held in n.items()}
    quoted = 0
    for i, own in enumerate(words):
        named = sorted((at, label) for phrase, label in NAMES for at in places(own, phrase.split()))
        labels, best = {label for _, label in named}, 0.0
        for label, phrases, notice in NOTICES:
            text = words_of(notice)
            weights = np.array([weight[w] for w in text])
            if not {w for phrase in phrases for w in phrase.split()} <= set(own):
                continue
            starts = {at - k for phrase in phrases[:1] for at in places(own, phrase.split()) for k in range(len(text))}
            for start in starts:
                share = sum(w for k, w in enumerate(weights) if 0 <= start + k < len(own) and own[start + k] == text[k]) / weights.sum()
                inside = own[max(0, start):max(0, start + len(text))]
                if share >= L.MIN_SHARE and all(places(inside, phrase.split()) for phrase in phrases):
                    labels.add(label)
                    best = max(best, share)
                    quoted += 1
        row = rows[i]
        assert (row.n_words, row.n_base) == (len(own), len(named))
        assert (row.first_word, row.last_word) == ((named[0][0], named[-1][0]) if named else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in named})) and row.labels == ",".join(sorted(labels))
        assert abs(row.score - best) < 1e-9
    assert quoted > 40
    assert set(rows[len(files) - 2].labels.split(",")) == {label for label, _, _ in NOTICES}
    assert rows[len(files) - 1].labels == "cc-by-nc"


def test_scan_of_no_files(spark):
    assert L.scan_licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0
