"""A factorisation machine that tells good documents from junk.

Features are hashed words, shares that describe a text's structure, and
numeric metadata.  Besides a weight, every feature has a short vector; the
inner product of two such vectors is the weight of the pair.  The sum over all
pairs is half of (square of the sum minus sum of the squares), so a document
is scored in time linear in its number of features.

The model is fitted on a bounded sample of labelled documents and scores all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.text import slices, split_slice

WORD_BUCKETS = 1 << 12
RANK = 8
EPOCHS = 8
# The model is fitted on at most this many documents, chosen by a hash of their id.
MAX_LABELLED = 12_000
UPPER_CASE = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MARKS = (UPPER_CASE, b"0123456789", b"#*$%&<>", b"|", b"!", b".,;:?")
FEATURES_DDL = "at array<int>, x array<float>"


def _features(doc: bytes, words: list[bytes], buckets: np.ndarray, metadata: list[float]) -> tuple[np.ndarray, np.ndarray]:
    """(positions, values) of a document's features: distinct word buckets, then structure and metadata."""
    distinct = np.unique(buckets)
    n_bytes, n_words = max(1, len(doc)), max(1, len(words))
    structure = [*(min(1.0, 4 * (len(doc) - len(doc.translate(None, m))) / n_bytes) for m in MARKS),
                 1 - len(set(words)) / n_words, min(1.0, len(doc) / n_words / 20), np.log1p(len(words)) / 12,
                 min(1.0, 10 * doc.count(b"\n") / n_words), float(not words)]
    values = np.concatenate([np.full(len(distinct), 1 / np.sqrt(max(1, len(distinct)))), structure,
                             [np.log1p(abs(m)) / 12 for m in metadata]])
    return np.concatenate([distinct, WORD_BUCKETS + np.arange(len(structure) + len(metadata))]), values


def _featurize(batch: pa.RecordBatch, metadata: list[str]) -> Iterator[tuple[int, list[tuple[np.ndarray, np.ndarray]]]]:
    numbers = [np.nan_to_num(batch.column(m).to_numpy(zero_copy_only=False).astype(float), posinf=0, neginf=0) for m in metadata]
    for first, docs in slices(batch.column("text")):
        words, hashes, ends = split_slice(docs)
        buckets = (hashes % np.uint64(WORD_BUCKETS)).astype(np.int64)
        yield first, [_features(doc, own, buckets[start:end], [n[first + i] for n in numbers])
                      for i, (doc, own, start, end) in enumerate(zip(docs, words, ends, ends[1:]))]


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray  # one for each feature
    factors: np.ndarray  # a row of RANK numbers for each feature

    def sums(self, at: np.ndarray, x: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(margin, sum of x * factors) of documents whose features lie one after another."""
        parts = self.factors[at] * x[:, None]
        total = np.add.reduceat(parts, starts)
        pairs = (total ** 2 - np.add.reduceat(parts ** 2, starts)).sum(axis=1) / 2
        return self.bias + np.add.reduceat(self.weights[at] * x, starts) + pairs, total

    def scores(self, docs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Probability of a good document; every document has some feature."""
        margins, _ = self.sums(np.concatenate([d[0] for d in docs]), np.concatenate([d[1] for d in docs]), _starts(docs))
        return 1 / (1 + np.exp(-np.clip(margins, -30, 30)))


def _starts(docs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    return np.cumsum([0, *(len(d[0]) for d in docs)])[:-1]


def fit(docs: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, n_features: int, *, epochs: int = EPOCHS,
        rate: float = 0.02, penalty: float = 1e-5, batch: int = 128, seed: int = 0) -> FactorisationMachine:
    """Minimize the logistic loss with Adam over shuffled batches."""
    random = np.random.default_rng(seed)
    prior = (labels.sum() + 1) / (len(labels) + 2)
    model = FactorisationMachine(float(np.log(prior / (1 - prior))), np.zeros(n_features), random.normal(0, 0.05, (n_features, RANK)))
    table = np.zeros((n_features, RANK + 1))  # gradient: factors, then the weight
    first, second, step = np.zeros_like(table), np.zeros_like(table), 0
    for _ in range(epochs):
        order = random.permutation(len(docs))
        for chosen in np.split(order, range(batch, len(order), batch)):
            own = [docs[i] for i in chosen]
            at, x, starts = np.concatenate([d[0] for d in own]), np.concatenate([d[1] for d in own]), _starts(own)
            margins, total = model.sums(at, x, starts)
            error = (1 / (1 + np.exp(-np.clip(margins, -30, 30))) - labels[chosen]) / len(own)
            lengths = np.diff([*starts, len(at)])
            slope = np.repeat(error, lengths) * x
            spread = slope[:, None] * (np.repeat(total, lengths, axis=0) - model.factors[at] * x[:, None])
            for column in range(RANK):
                table[:, column] = np.bincount(at, spread[:, column], n_features) + penalty * model.factors[:, column]
            table[:, RANK] = np.bincount(at, slope, n_features) + penalty * model.weights
            step += 1
            first = 0.9 * first + 0.1 * table
            second = 0.999 * second + 0.001 * table ** 2
            change = rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
            model.factors -= change[:, :RANK]
            model.weights -= change[:, RANK]
            model.bias -= rate * error.sum()
    return model


def train_quality_model(docs: DataFrame, labels: DataFrame, *, metadata: tuple[str, ...] = (),
                        max_labelled: int = MAX_LABELLED) -> FactorisationMachine:
    """Fit on documents whose ``labels`` row (doc_id, label) says 1 for good or 0 for junk.

    Null labels are left out; of contradicting labels the larger counts.
    Without any label every score is one half.
    """
    chosen = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("label").cast("int").alias("label"))
                    .where("doc_id IS NOT NULL AND label IN (0, 1)").groupBy("doc_id").agg(F.max("label").alias("_label"))
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    names = list(metadata)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, found in _featurize(batch, names):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("_label").slice(first, len(found)), pa.array([f[0] for f in found], pa.list_(pa.int32())),
                     pa.array([f[1] for f in found], pa.list_(pa.float32()))], ["label", "at", "x"])

    rows = (docs.select("doc_id", "text", *names).join(F.broadcast(chosen), "doc_id")
                .select("text", "_label", *names).mapInArrow(read, f"label int, {FEATURES_DDL}").toArrow())
    n_features = WORD_BUCKETS + len(MARKS) + 5 + len(names)
    if not rows.num_rows:
        return FactorisationMachine(0.0, np.zeros(n_features), np.zeros((n_features, RANK)))
    rows = rows.combine_chunks()
    at, x = (rows.column(c).chunk(0) for c in ("at", "x"))
    cuts = at.offsets.to_numpy()[1:-1]
    pairs = list(zip(np.split(at.values.to_numpy(), cuts), np.split(x.values.to_numpy().astype(np.float64), cuts)))
    return fit(pairs, rows.column("label").to_numpy().astype(float), n_features)


def score_quality(docs: DataFrame, model: FactorisationMachine, *, metadata: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with the probability that each is good, as ``score``.

    Null and empty texts are scored by their metadata and by being empty.  An
    input column named score is replaced.
    """
    docs, names = docs.drop("score"), list(metadata)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.scores(found) for _, found in _featurize(batch, names)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([np.empty(0), *scores]))],
                                             [*batch.schema.names, "score"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), "score double"])
    return docs.mapInArrow(score, schema)
