"""Find licence notices in files with a positional index of their rarest words.

The index lists, for every word of the standard notices, in which notices and
at which places it stands.  A notice counts as quoted where words with at least
half of its weight stand in place; a word weighs as much as it is rare in the
corpus.  Such a quote has at least one of the notice's heaviest words in
place, those that together weigh more than half.  Only these are looked up:
each place of one in a file, minus its place in the notice, says where the
notice would have to start.  The other words are then compared at these starts
only, and phrases that no copy can lack must stand inside.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.licence_texts import NAMES, NOTICES
from reelrank.llm.text import ALPHANUMERIC_WORDS, slices

MIN_SHARE = 0.5
ADDED = {"n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
         "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64()}


def words_of(text: str) -> list[bytes]:
    return ALPHANUMERIC_WORDS.findall(text.encode().lower())


def vocabulary(names: list[tuple], notices: list[tuple]) -> dict[bytes, int]:
    """A number from 1 for every word of the names, notices and their phrases."""
    texts = [phrase for phrase, _ in names] + [text for _, phrases, notice in notices for text in (*phrases, notice)]
    return {word: number for number, word in enumerate(dict.fromkeys(w for t in texts for w in words_of(t)), start=1)}


@dataclass
class FileWords:
    """The words of several files, one after another, as vocabulary numbers (0 for all others)."""

    ids: np.ndarray
    ends: np.ndarray  # where each file starts, and where the last ends
    files: np.ndarray  # the file of every word

    @classmethod
    def read(cls, docs: list[bytes], known: dict[bytes, int]) -> FileWords:
        found = [[known.get(word, 0) for word in ALPHANUMERIC_WORDS.findall(doc.lower())] for doc in docs]
        ends = np.cumsum([0, *map(len, found)])
        return cls(np.array([i for own in found for i in own], np.int32), ends, np.repeat(np.arange(len(docs)), np.diff(ends)))

    def phrase_starts(self, phrase: np.ndarray) -> np.ndarray:
        """Where the words of a phrase stand one after another in one file."""
        starts = np.flatnonzero(self.ids == phrase[0])
        starts = starts[starts + len(phrase) <= len(self.ids)]
        for place in range(1, len(phrase)):
            starts = starts[self.ids[starts + place] == phrase[place]]
        return starts[self.files[starts] == self.files[starts + len(phrase) - 1]]


class Notice:
    """One notice with its words' weights and the few of them that are looked up."""

    def __init__(self, words: np.ndarray, phrases: list[np.ndarray], weights: np.ndarray, min_share: float):
        self.words, self.phrases, self.min_share = words, phrases, min_share
        self.weights = weights[words] / weights[words].sum()
        heaviest = np.argsort(-self.weights, kind="stable")
        n_needed = int(np.searchsorted(np.cumsum(self.weights[heaviest]), 1 - min_share + 1e-9)) + 1
        self.looked_up = heaviest[:n_needed]

    def shares(self, files: FileWords) -> tuple[np.ndarray, np.ndarray]:
        """(file, share of the notice's weight in place) for every quote."""
        starts, owners = [], []
        for place in self.looked_up:
            at = np.flatnonzero(files.ids == self.words[place])
            starts.append(at - place)
            owners.append(files.files[at])
        keys = np.unique(np.concatenate(owners) << 40 | np.concatenate(starts) + len(self.words))
        owners, starts = keys >> 40, (keys & (1 << 40) - 1) - len(self.words)
        low, high = files.ends[owners], files.ends[owners + 1]
        share = np.zeros(len(starts))
        for place, (word, weight) in enumerate(zip(self.words, self.weights)):
            at = starts + place
            inside = (at >= low) & (at < high)
            share += weight * (inside & (files.ids[np.where(inside, at, 0)] == word))
        kept = share >= self.min_share - 1e-9
        for phrase in self.phrases:
            found = np.append(files.phrase_starts(phrase), np.iinfo(np.int64).max)
            first = found[np.searchsorted(found, np.maximum(starts, low))]
            kept &= first <= np.minimum(starts + len(self.words), high) - len(phrase)
        return owners[kept], np.minimum(share[kept], 1.0)


def rarity(docs: DataFrame, known: dict[bytes, int]) -> np.ndarray:
    """The weight of every vocabulary word: the logarithm of how few texts of ``docs`` hold it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known) + 1, np.int64)  # the first counts all texts
        for batch in batches:
            total[0] += batch.num_rows
            for _, texts in slices(batch.column("text")):
                for doc in texts:
                    for word in known.keys() & set(ALPHANUMERIC_WORDS.findall(doc.lower())):
                        total[known[word]] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["word", "n"])

    n = np.zeros(len(known) + 1)
    for row in docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        n[row.word] = row.n
    return np.log1p((n[0] + 1) / (n + 1))


def scan_licences(docs: DataFrame, *, names: list[tuple] = NAMES, notices: list[tuple] = NOTICES,
                  min_share: float = MIN_SHARE) -> DataFrame:
    """Every row of ``docs`` (text and more) with the licences that its text names or quotes.

    The text is dropped.  Added columns: n_words; n_base, the places where a
    licence is named, with first_word and last_word, the first and last of
    them counted in words from 0; base_labels, the licences named; labels,
    these and the ones whose notice is quoted; score, the greatest share of a
    notice that is in place, 0 without any.  Labels are sorted and joined by
    commas.  A null or empty text has no words and no labels; long texts are
    read whole.  Input columns named like the added ones are replaced.
    """
    docs = docs.drop(*ADDED)
    kept = [f for f in docs.schema if f.name != "text"]
    known = vocabulary(names, notices)
    weights = rarity(docs, known)

    def numbers(text: str) -> np.ndarray:
        return np.array([known[word] for word in words_of(text)])

    phrases = [(numbers(phrase), label) for phrase, label in names]
    index = [(Notice(numbers(text), [numbers(p) for p in inside], weights, min_share), label) for label, inside, text in notices]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column("text")):
                files = FileWords.read(texts, known)
                places, base, labels = [[] for _ in texts], [set() for _ in texts], [set() for _ in texts]
                scores = np.zeros(len(texts))
                for phrase, label in phrases:
                    for start in files.phrase_starts(phrase):
                        owner = files.files[start]
                        places[owner].append(int(start - files.ends[owner]))
                        base[owner].add(label)
                for notice, label in index:
                    owners, shares = notice.shares(files)
                    np.maximum.at(scores, owners, shares)
                    for owner in np.unique(owners):
                        labels[owner].add(label)
                added = [np.diff(files.ends), [len(p) for p in places], [min(p, default=None) for p in places],
                         [max(p, default=None) for p in places], [",".join(sorted(b)) for b in base],
                         [",".join(sorted(b | x)) for b, x in zip(base, labels)], scores]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(f.name).slice(first, len(texts)) for f in kept), *(pa.array(c, t) for c, t in zip(added, ADDED.values()))],
                    [*(f.name for f in kept), *ADDED])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept),
                        "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"])
    return docs.select(*(f.name for f in kept), "text").mapInArrow(scan, schema)
