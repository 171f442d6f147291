"""Keep documents whose word n-grams look like trusted text.

Two multinomials over hashed words and word pairs are counted: one from
documents known to be good, one from the whole corpus.  A document's score is
the mean, over its n-grams, of the log-likelihood ratio between the two, so
that long and short documents compare.  The same threshold decides for every
document, and a plain set of rules on repetition and length comes first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.text import mix, slices, split_slice, window_hashes
from reelrank.operators.joins import broadcast_if_small

N_BUCKETS = 1 << 16
# Mean log-likelihood ratio below which a document is rejected.
MIN_SCORE = -0.15
# Scores are told apart to so many decimals when the threshold is set, which bounds the values to count.
SCORE_DECIMALS = 4
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"

STATISTICS = {"n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(),
              "n_dup_lines": pa.int64(), "n_repeat_words": pa.int64(),
              "base_failed": pa.bool_(), "score": pa.float64(), "kept": pa.bool_()}
STATISTICS_DDL = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                  "n_repeat_words long, base_failed boolean, score double, kept boolean")


def _ngram_buckets(hashes: np.ndarray, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every word, and of every pair of it and the next word."""
    n = np.uint64(n_buckets)
    return (mix(hashes) % n).astype(np.int64), (window_hashes(hashes, 2) % n).astype(np.int64)


def ngram_counts(texts: DataFrame, n_buckets: int = N_BUCKETS) -> np.ndarray:
    """How often each bucket's n-grams occur in column ``text``, over all rows.

    Every task adds up its own rows first, so ``n_buckets`` rows leave it.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for _, docs in slices(batch.column("text")):
                _, hashes, ends = split_slice(docs)
                words, pairs = _ngram_buckets(hashes, n_buckets)
                inside = np.ones(len(pairs) + 1, bool)
                inside[ends[ends > 0] - 1] = False  # a text's last word starts no pair
                total += np.bincount(words, minlength=n_buckets)
                total += np.bincount(pairs[inside[:-1]], minlength=n_buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    rows = (texts.select("text").mapInArrow(count, "bucket long, n long")
                 .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(n_buckets, np.int64)
    counts[rows["bucket"]] = rows["n"]
    return counts


def log_ratios(trusted: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of every bucket; one is added to each count."""
    return (np.log((trusted + 1) / (trusted.sum() + len(trusted)))
            - np.log((corpus + 1) / (corpus.sum() + len(corpus))))


def without_own_counts(ratios: np.ndarray, buckets: np.ndarray, trusted: np.ndarray) -> np.ndarray:
    """``ratios`` of a trusted document's n-grams, as if it had not been counted in ``trusted``."""
    _, place, times = np.unique(buckets, return_inverse=True, return_counts=True)
    total = trusted.sum() + len(trusted)
    return (ratios[buckets] + np.log((trusted[buckets] - times[place] + 1) / (trusted[buckets] + 1))
            - np.log((total - len(buckets)) / total))


def repeated_words(hashes: np.ndarray, width: int = REPEAT_WINDOW) -> int:
    """Words inside a window of ``width`` words that occurs twice or more in the document."""
    windows = window_hashes(hashes, width)
    if len(windows) < 2:
        return 0
    order = np.argsort(windows, kind="stable")
    same = np.diff(windows[order]) == 0
    if not same.any():
        return 0
    starts = np.zeros(len(hashes) + 1, np.int64)
    twice = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
    starts[twice] += 1
    starts[twice + width] -= 1
    return int(np.count_nonzero(np.cumsum(starts)))


def _statistics(doc: bytes, words: list[bytes], hashes: np.ndarray, ratios: np.ndarray, min_score: float) -> tuple:
    """The columns STATISTICS of one text; ``ratios`` are those of its n-grams."""
    lines = [line for line in doc.split(b"\n") if line.strip()]
    n_repeat = repeated_words(hashes)
    failed = len(words) < MIN_WORDS or 100 * n_repeat > MAX_REPEAT_PERCENT * len(words)
    score = float(ratios.mean()) if words else 0.0
    return (len(words), len(b"".join(words).decode("utf-8", "replace")),
            len(doc) - len(doc.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
            n_repeat, failed, score, not failed and score >= min_score)


def _judged(docs: DataFrame, ratios: np.ndarray, min_score: float, counted: np.ndarray | None = None) -> DataFrame:
    """``docs`` with the columns STATISTICS, judged by the log-likelihood ratio of every bucket.

    ``counted`` are the trusted counts when ``docs`` are trusted documents; each is then judged without its own.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, texts in slices(batch.column("text")):
                words, hashes, ends = split_slice(texts)
                of_words, of_pairs = _ngram_buckets(hashes, len(ratios))
                for doc, own, start, end in zip(texts, words, ends, ends[1:]):
                    buckets = np.concatenate([of_words[start:end], of_pairs[start:max(start, end - 1)]])
                    own_ratios = ratios[buckets] if counted is None else without_own_counts(ratios, buckets, counted)
                    found.append(_statistics(doc, own, hashes[start:end], own_ratios, min_score))
            columns = zip(*found) if found else [[] for _ in STATISTICS]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(c, t) for c, t in zip(columns, STATISTICS.values()))],
                [*batch.schema.names, *STATISTICS])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), STATISTICS_DDL])
    return docs.mapInArrow(judge, schema)


def apply_quality_rules(docs: DataFrame, trusted: DataFrame, *, min_score: float = MIN_SCORE,
                        n_buckets: int = N_BUCKETS) -> DataFrame:
    """Every row of ``docs`` (doc_id, text and more) with its statistics and verdict.

    ``trusted`` has the doc_id of documents known to be good; repeats, nulls
    and unknown ids are fine.  Without any trusted text all scores are those of
    an empty model, and only the rules on length and repetition decide.

    All trusted documents are counted.  Few trusted texts lack many n-grams of
    other good texts, so each is also scored by the counts of all the others;
    where more than 1 % of them would be rejected at ``min_score``, the
    threshold is lowered to theirs.

    Added columns: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, score and kept; input columns of these names are replaced.  A
    null or empty text has no words and fails; long texts are read whole.
    Repeated rows are judged alike, as are rows without a doc_id.
    """
    known = trusted.select(F.col("doc_id").cast("long").alias("doc_id")).where("doc_id IS NOT NULL").distinct()
    docs = docs.drop(*STATISTICS)
    good = docs.select("doc_id", "text").join(broadcast_if_small(known), "doc_id", "left_semi")
    trusted_counts = ngram_counts(good, n_buckets)
    if not trusted_counts.any():
        return _judged(docs, np.zeros(n_buckets), min_score)
    ratios = log_ratios(trusted_counts, ngram_counts(docs, n_buckets))
    step = 10**SCORE_DECIMALS
    rounded = F.floor(F.col("score") * step) / step
    least = (_judged(good, ratios, min_score, trusted_counts).where("NOT base_failed")
             .agg(F.percentile(rounded, F.lit(0.01)).alias("least")).first().least)
    return _judged(docs, ratios, min_score if least is None else min(min_score, least))
