"""Token alignment against encoding whole texts and listing every link.

All texts are invented for these tests.
"""

from __future__ import annotations

import collections
import hashlib
import os
import random
import tracemalloc

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelrank.llm import token_alignment as T

BYTE_LEVEL, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def some_texts():
    rng = random.Random(5)
    words = ["The", "unbelievable", "naïve", "don't", "x86", "Überraschung,", "日本語の", "𓀀𓀁", "🙂🙂🏽", "été", "}\r", "a b", "<|endoftext|>",
             "<s>", "http://x.org/a?b=c", "…!", "1234567", "\x1c", "　", "zzzzzzzzzzzzzzzzzzzz", "ﬁn", "\x00"]
    texts = [None, "", " ", "\n", "  \n ", " a", "a ", "a \n", "a\n b\r\n\r\nc", "}\r\n x", "marked▁here", "tab\tseparated\t\tcells", "  two  spaces   three", "word " * 4000]
    return texts + ["".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\n", "\r\n", ""]) for _ in range(rng.randint(1, 60))) for _ in range(60)]


def groups_of(text, a, b, bytes_a):
    """Groups from the decoded bytes of both encodings of the whole text."""
    if not text:
        return []
    data = (" " + text).encode()
    sides = []
    for ids, spell in ((a.encode(" " + text, add_special_tokens=False).ids, bytes_a), (b.encode(text), bytes_of_pieces(b))):
        joined, ends = b"", {}
        for at, i in enumerate(ids):
            joined += spell[i]
            ends[len(joined)] = at + 1
        if joined != data:
            return []
        sides.append((ids, ends))
    (ids_a, ends_a), (ids_b, ends_b) = sides
    cuts = sorted(set(ends_a) & set(ends_b))
    return [(ids_a[ends_a.get(x, 0):ends_a[y]], ids_b[ends_b.get(x, 0):ends_b[y]]) for x, y in zip([0, *cuts], cuts)]


def bytes_of_pieces(b):
    return [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in range(b.get_piece_size()) for p in [b.id_to_piece(i)]]


@pytest.mark.parametrize("block_bytes", [3000, 8 << 20])
def test_alignment_matches_listing_every_link(spark, block_bytes):
    a, b = Tokenizer.from_file(BYTE_LEVEL), SentencePieceProcessor(model_file=PIECES)
    a.encode_special_tokens = True
    character = {byte: c for c, byte in T.byte_level_characters().items()}
    assert sorted(character) == list(range(256))
    of = {c: bytes([byte]) for byte, c in character.items()}
    bytes_a = {i: b"".join(of.get(c, c.encode()) for c in entry) for entry, i in a.get_vocab().items()}
    texts = some_texts()
    groups = [groups_of(text, a, b, bytes_a) for text in texts]
    links = [[(x, y) for ids_a, ids_b in own for x in ids_a for y in ids_b] for own in groups]
    counts = collections.Counter(pair for own in links for pair in set(own))
    highest = collections.defaultdict(int)
    for (x, _), n in counts.items():
        highest[x] = max(highest[x], n)
    expected = {}
    for i, (own, linked) in enumerate(zip(groups, links)):
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in own)
        expected[i] = (sum(len(x) for x, _ in own), sum(len(y) for _, y in own), len(own), len(linked),
                       sum(counts[pair] == highest[pair[0]] for pair in linked), sum(counts[pair] for pair in linked),
                       hashlib.sha256(text.encode()).hexdigest() if own else "")
    assert any(len(x) > 1 and len(y) > 1 for own in groups for x, y in own) and sum(not own for own in groups) == 3

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3)
    result = T.align_tokenizers(docs, BYTE_LEVEL, PIECES, block_bytes=block_bytes)
    assert {row.doc_id: tuple(row)[1:] for row in result.collect()} == expected


def test_alignment_of_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "one two"), (7, "one two"), (7, "one two")], "doc_id long, text string")
    rows = T.align_tokenizers(docs, BYTE_LEVEL, PIECES).collect()
    assert {(row.n_links, row.n_best, row.count_sum) for row in rows} == {(2, 2, 6)} and len(rows) == 3
    assert T.align_tokenizers(docs.where("false"), BYTE_LEVEL, PIECES).count() == 0


def test_repeated_words_take_little_memory():
    with open(BYTE_LEVEL, encoding="utf-8") as byte_level, open(PIECES, "rb") as pieces:
        aligner = T.TokenAligner(byte_level.read(), pieces.read())
    texts = ["some words that come again " * 400] * 600
    tracemalloc.start()
    found = T.align_block(texts, aligner)
    used = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found["n_pairs"].tolist() == [found["n_pairs"][0]] * len(texts)
    assert used < 20 * len(texts) * len(texts[0])
