"""Encode texts with a ready-made tokenizer inside Arrow tasks.

Byte-pair tokenizers cut a text into pieces before they merge anything, and no
piece reaches from a visible character into the white space after it.  Texts
can therefore be encoded run by run (white space and the word behind it), and
a run that comes again is looked up.  A word and the ASCII punctuation after it
are never merged either, so the two are encoded apart.  A run of letters alone
goes straight to the tokenizer's merges where they work on bytes.  ``tests/llm``
compares this with encoding whole texts.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from operator import attrgetter

import numpy as np

# White space as Unicode defines it; Python's own class also counts U+001C to U+001F.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
RUNS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
# White space before a space: there, cutting at every space would part a run.
WIDE_SPACE = re.compile(f"[{SPACE}] ")
# A line break beside other white space: there, cutting at every line break would.
WIDE_BREAK = re.compile(f"[{SPACE}]\n|\n[{SPACE}]")
# Marks where a text is cut; no UTF-8 text can hold it.
CUT = "\ud800"
MARKS = ".,;:!?|*%&#$"
PUNCTUATED = re.compile(f"(.*[A-Za-zÀ-ÖØ-öø-ÿ])([{MARKS}]+)", re.DOTALL)
# Words of Latin letters, which no tokenizer cuts before it merges.
WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
LOWER_WORD = re.compile("[a-zß-öø-ÿ]+")
ASCII_SPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
# About 70 MB in every worker process.
MAX_KNOWN_RUNS = 300_000
RUNS_JOINED = 500


def tokenizer_json(path: str) -> str:
    """The tokenizer file's content, which tasks get in place of the path."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def byte_level_characters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class RunEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as bytes."""

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        # Nothing merges across these, so they can part many runs in one text.
        self.special = {i: token.content for i, token in self.tokenizer.get_added_tokens_decoder().items()
                        if token.special and not (token.lstrip or token.rstrip or token.single_word)}
        self.known: dict[str, bytes] = {}
        # Some tokenizers ignore case and white space; then fewer runs are different.
        self.folds = self._each(["Ab\n CD"]) == self._each(["ab cd"])
        self.parts_lines = self._each(["ab\ncd"])[0] == b"".join(self._each(["ab", "\n", "cd"]))
        self.characters = {byte: ord(character) for character, byte in byte_level_characters().items()}
        self.word = LOWER_WORD if self.folds else WORD
        samples = ["straße", "hören"] if self.folds else [" Straße", "hören"]
        self.merges_bytes = self._merged(samples) == self._each(samples)

    def _each(self, runs: list[str]) -> list[bytes]:
        self.tokenizer.encode_special_tokens = True  # special tokens spelled out in a text are text
        return [array("I", found.ids).tobytes() for found in self.tokenizer.encode_batch_fast(runs, add_special_tokens=False)]

    def _joined(self, runs: list[str]) -> list[bytes]:
        """The same as ``_each``, with many runs to a text, which takes less time."""
        self.tokenizer.encode_special_tokens = False
        (found,) = self.tokenizer.encode_batch_fast([next(iter(self.special.values())).join(runs)], add_special_tokens=False)
        ids = np.array(found.ids, "<u4")
        ends = (4 * np.flatnonzero(np.isin(ids, list(self.special)))).tolist()
        if len(ends) != len(runs) - 1:  # some run has a special token's text in it
            return self._each(runs)
        data = ids.tobytes()
        return [data[start:end] for start, end in zip([0, *(end + 4 for end in ends)], [*ends, len(data)])]

    def _merged(self, words: list[str]) -> list[bytes]:
        """The same as ``_each`` for words of letters, if the tokenizer merges bytes."""
        spelled = "\n".join(words).encode().decode("latin-1").translate(self.characters).split(chr(self.characters[10]))
        merge, number = self.tokenizer.model.tokenize, attrgetter("id")
        return [array("I", map(number, merge(word))).tobytes() for word in spelled]

    def _runs(self, doc: bytes) -> list[str]:
        if self.folds:
            return doc.lower().translate(ASCII_SPACE_TO_SPACE).decode("utf-8", "replace").split(" ")
        text = doc.decode("utf-8", "replace")
        if WIDE_SPACE.search(text):
            return RUNS.findall(text)
        if self.parts_lines and not WIDE_BREAK.search(text):
            text = text.replace("\n", CUT + "\n" + CUT)
        return text.replace(" ", CUT + " ").split(CUT)

    def _learn(self, runs: set[str]) -> None:
        """Add runs that aren't known yet."""
        parted = {run: found.groups() for run in runs if run[-1:] in MARKS and (found := PUNCTUATED.fullmatch(run))}
        parts = [*{part for both in parted.values() for part in both}.union(runs.difference(parted)).difference(self.known)]
        if self.merges_bytes:
            words = [part for part in parts if self.word.fullmatch(part)]
            if words:
                self.known.update(zip(words, self._merged(words)))
                parts = [part for part in parts if part not in self.known]
        encode = self._joined if self.special else self._each
        for start in range(0, len(parts), RUNS_JOINED):
            some = parts[start:start + RUNS_JOINED]
            self.known.update(zip(some, encode(some)))
        self.known.update((run, self.known[word] + self.known[marks]) for run, (word, marks) in parted.items())

    def encode(self, docs: list[bytes], end_id: int) -> list[bytes]:
        """The ids of every text, followed by ``end_id``."""
        runs = [self._runs(doc) for doc in docs]
        different = set().union(*runs)
        if len(self.known) > MAX_KNOWN_RUNS:  # the most common runs are in every few texts
            self.known = {run: self.known[run] for run in different.intersection(self.known)}
        self._learn(different.difference(self.known))
        end = array("I", [end_id]).tobytes()
        return [b"".join([*map(self.known.__getitem__, own), end]) for own in runs]


def shared_encoder(tokenizer: str) -> RunEncoder:
    """The worker process's encoder, which keeps its known runs from task to task."""
    encoders = sys.modules.setdefault("_corpus_encoders", {})
    if tokenizer not in encoders:
        encoders.clear()
        encoders[tokenizer] = RunEncoder(tokenizer)
    return encoders[tokenizer]
