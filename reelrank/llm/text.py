"""Words, hashes and bounded slices of text columns inside Arrow tasks.

Texts are handled as UTF-8 bytes: ``bytes.split()`` and ``bytes.strip()`` act
on exactly the white space U+0020 and U+0009 to U+000D, and ``bytes.lower()``
changes exactly A-Z.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# In lower-cased text: runs of ASCII letters, ASCII digits and all characters beyond ASCII.
ALPHANUMERIC_WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")
# Bytes of text whose words are held as Python objects at one time.
SLICE_BYTES = 1 << 20


def as_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of every text; nulls become empty."""
    return [t or b"" for t in column.cast(pa.large_binary()).to_pylist()]


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """(first row, texts) for consecutive runs of about ``max_bytes`` of text."""
    lengths = pa.compute.fill_null(pa.compute.binary_length(column), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(lengths, dtype=np.int64) // max_bytes
    starts = np.flatnonzero(np.diff(run, prepend=-1)) if len(run) else []
    for start, stop in zip(starts, [*starts[1:], len(column)]):
        yield int(start), as_bytes(column.slice(start, stop - start))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of every word, the same on every machine."""
    if not words:
        return np.empty(0, np.uint64)
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for every ``width`` consecutive word hashes, in order."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    combined = hashes[:n].copy()
    for k in range(1, width):
        combined = mix(combined) + hashes[k:n + k]
    return mix(combined)


def split_slice(docs: list[bytes]) -> tuple[list[list[bytes]], np.ndarray, np.ndarray]:
    """(words of each text, hashes of all words, where each text's hashes start and end)."""
    words = [doc.split() for doc in docs]
    ends = np.cumsum([0, *map(len, words)])
    return words, word_hashes([w for own in words for w in own]), ends


def lowest_hashes(df: DataFrame, n: int) -> DataFrame:
    """The ``n`` rows whose doc_id has the lowest hash.

    A bound on the hash that about twice as many rows pass keeps the others
    from being sorted and sent to one task.
    """
    place = F.xxhash64("doc_id")
    share = (2 * n + 100) / max(1, df.count())
    if share < 1:
        df = df.where(place < F.lit(round((share - 0.5) * 2**64)))
    return df.orderBy(place, "doc_id").limit(n)
