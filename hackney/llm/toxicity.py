"""Score texts for toxicity with a sparse linear model over hashed word n-grams and skip-grams.

The model is a logistic regression trained by FTRL-proximal: every coordinate has a
learning rate of its own, which falls as its gradients add up, and an L1 penalty keeps
coordinates at exactly zero until the evidence outweighs it.  What remains are a few
thousand weights, small enough to send to every task whatever the corpus holds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.llm.text_arrays import LOWER, NOT_LETTERS, hashed_words, runs, span_hashes
from hackney.sources.tables import read_table
from hackney.sources.workspace import checkpoint_root

FEATURES = 1 << 20
STEM_BYTES = 5
#: Labelled documents to learn from, at most; they are chosen by a hash of the id.
TRAINING_ROWS = 20_000
#: Times the learner meets each of them.
PASSES = 4
TOXIC_FROM = 0.3


def text_features(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of texts as (first row, number of texts, feature numbers, text of each feature).

    Features are single words, word pairs, pairs with one word left out between them, and
    the first letters of each word, which carry what is learned to other endings.
    """
    for words in hashed_words(texts, separators=NOT_LETTERS):
        stems = span_hashes(LOWER[words.data], words.starts, np.minimum(words.ends, words.starts + STEM_BYTES))
        grams = [runs(words, 1), runs(words, 2), runs(words, 2, step=2), (~stems, words.doc)]
        numbers = np.concatenate([g for g, _ in grams]) % np.uint64(FEATURES)
        yield words.first_row, words.n_docs, numbers.astype(np.int64), np.concatenate([d for _, d in grams])


def labelled_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, int]]:
    """Distinct feature numbers, the intercept's included, and the label of each text of ``text``, ``toxic`` rows."""
    for batch in batches:
        labels = batch.column("toxic").to_pylist()
        for row, n_texts, numbers, text in text_features(batch.column("text")):
            distinct = np.unique(text * (FEATURES + 1) + numbers)
            parts = np.split(distinct % (FEATURES + 1), np.searchsorted(distinct, np.arange(1, n_texts) * (FEATURES + 1)))
            yield from ((np.append(part, FEATURES), label) for part, label in zip(parts, labels[row : row + n_texts]))


def train_ftrl(examples: Iterable[tuple[np.ndarray, int]], alpha: float = 0.5, beta: float = 1.0, l1: float = 6.0, l2: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression over sets of feature numbers; the last weight is the intercept.

    Each example is met once and then forgotten, so any number of them can stream through.
    """
    z, n = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)

    def weights_at(features: np.ndarray) -> np.ndarray:
        pull = np.where(features == FEATURES, 0.0, l1)
        zi = z[features]
        return np.where(np.abs(zi) > pull, (np.sign(zi) * pull - zi) / ((beta + np.sqrt(n[features])) / alpha + l2), 0.0)

    for features, label in examples:
        weights, before = weights_at(features), n[features]
        gradient = 1 / (1 + np.exp(-np.clip(weights.sum(), -30, 30))) - label
        z[features] += gradient - (np.sqrt(before + gradient**2) - np.sqrt(before)) / alpha * weights
        n[features] += gradient**2
    return weights_at(np.arange(FEATURES + 1))


def fit_toxicity(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS, passes: int = PASSES) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and weights of the features that count, learned from ``labels`` (``doc_id``, ``toxic``).

    At most ``training_rows`` labelled documents are used.  They are stored once, in mixed
    order, and stream ``passes`` times through one task, which holds a single batch of texts
    at a time, however long they are together.  Rows without a label or a document are
    ignored; without any, all weights are zero.
    """
    checkpoint_root(docs.sparkSession)
    chosen = labels.where("toxic is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").repartition(1)
    mixed_up = known.sortWithinPartitions(F.xxhash64("doc_id", F.lit(1)), "doc_id", "toxic", "text").select("text", "toxic").checkpoint()

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = train_ftrl(labelled_examples(batches))
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], names=["feature", "weight"])

    repeated = reduce(DataFrame.unionAll, [mixed_up] * passes).coalesce(1)
    model = repeated.mapInArrow(train, "feature long, weight double").toPandas()
    return model["feature"].to_numpy(dtype=np.int64), model["weight"].to_numpy(dtype=np.float64)


def score_toxicity(docs: DataFrame, features: np.ndarray, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; a text without words, or NULL, scores as the intercept says."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense = np.zeros(FEATURES + 1)
        dense[features] = weights
        for batch in batches:
            for row, n_texts, numbers, text in text_features(batch.column("text")):
                weighty = dense[numbers] != 0
                distinct = np.unique(text[weighty] * (FEATURES + 1) + numbers[weighty])
                total = np.bincount(distinct // (FEATURES + 1), weights=dense[distinct % (FEATURES + 1)], minlength=n_texts)
                scores = 1 / (1 + np.exp(-np.clip(total + dense[FEATURES], -30, 30)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, n_texts), pa.array(scores)], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of ids whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from the labelled ones that are not held out."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    scores = score_toxicity(docs, *fit_toxicity(docs, labels.where(~held_out())))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
