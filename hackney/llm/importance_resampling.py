"""Choose documents that read like trusted text, by importance resampling.

Two generative models over hashed n-grams, one of target text and one of the whole raw
corpus, give each document a log importance weight: how much likelier the target model
is to produce it.  Adding Gumbel noise to the log weights and keeping the ``k`` largest
sums draws ``k`` documents without replacement in proportion to their weights: that is what
``resample`` does when it is told how many documents to keep.

N-grams are words, word pairs, runs of punctuation and immediate repeats of any word, so
both vocabulary and layout junk count.  Without a given number, ``resample`` serves as a quality
filter.  Log weights are sums that grow with a text's length, so each is first lowered by what
nearly all target text of that length has.  All documents with something left are kept, give
or take those at the edge, where the noise decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hackney.llm.text_arrays import AS_IS, NOT_LETTERS, NOT_SIGNS, runs, text_chunks, words_of
from hackney.sources.tables import read_table
from hackney.sources.workspace import checkpoint_root

BUCKETS = 1 << 16
PRIOR_COUNT = 10.0
#: Target documents to learn from, at most; they are chosen by a hash of the id.
TARGET_ROWS = 20_000
#: What scores lower than all but this share of the target text, less some room for the noise, is not counted as like it.
MISSED_TARGET = 0.0005
NOISE_ROOM = 5.0
#: N-grams without any weight that each text counts as having besides its own, as a few say little about the rest.
NEUTRAL_GRAMS = 32
#: Rows per unit of log weight are counted in this many steps to find the k-th largest key.
KEY_STEPS = 64


def text_buckets(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of texts as (first row, number of texts, bucket of each n-gram, text of each n-gram)."""
    for row, data, bounds in text_chunks(texts):
        letters = words_of(row, data, bounds, fold=AS_IS, separators=NOT_LETTERS)
        signs = words_of(row, data, bounds, separators=NOT_SIGNS)
        signs.hashes = ~signs.hashes
        again = (letters.hashes[1:] == letters.hashes[:-1]) & (letters.doc[1:] == letters.doc[:-1])
        repeats = np.zeros(int(again.sum()), dtype=np.uint64), letters.doc[1:][again]
        grams = [runs(letters, 1), runs(letters, 2), runs(signs, 1), repeats]
        buckets = np.concatenate([g for g, _ in grams]) % np.uint64(BUCKETS)
        yield row, len(bounds) - 1, buckets.astype(np.int64), np.concatenate([d for _, d in grams])


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all texts; each task sends one count per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for _, _, buckets, _ in text_buckets(batch.column("text")):
                total += np.bincount(buckets, minlength=BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["bucket", "n"])

    rows = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(BUCKETS)
    counts[rows["bucket"].to_numpy(dtype=np.int64)] = rows["n"]
    return counts


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log ratio of the two models' probability of each bucket.

    Both models start from the same ``PRIOR_COUNT`` occurrences per bucket, so n-grams that
    the target text is too small to have shown count for nothing.
    """
    expected = raw * (target.sum() / max(raw.sum(), 1.0))
    return np.log(target + PRIOR_COUNT) - np.log(expected + PRIOR_COUNT)


def log_weights(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``doc_id``, ``log_weight`` and ``n_grams`` of every row; a text without any n-gram has a NULL weight."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, n_texts, buckets, text in text_buckets(batch.column("text")):
                total = np.bincount(text, weights=ratios[buckets], minlength=n_texts)
                n_grams = np.bincount(text, minlength=n_texts)
                ids = batch.column("doc_id").slice(row, n_texts)
                yield pa.RecordBatch.from_arrays([ids, pa.array(total, mask=n_grams == 0), pa.array(n_grams)], names=["doc_id", "log_weight", "n_grams"])

    return docs.select("doc_id", "text").mapInArrow(weigh, "doc_id long, log_weight double, n_grams long")


def gumbel_top_k(weighted: DataFrame, k: int, seed: int = 0, weight: str = "log_weight") -> DataFrame:
    """Add ``kept``: true for the ``k`` rows with the largest log weight (column ``weight``) plus Gumbel noise.

    The noise is a function of ``doc_id``, so a recomputed task draws the same.  Counts of
    coarse key steps locate the k-th largest key; only the rows of that step are ranked.
    """
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keyed = weighted.withColumn("key", F.col(weight) - F.log(-F.log(uniform)))
    bounded = F.greatest(F.least("key", F.lit(1e6)), F.lit(-1e6))  # these two skip NULL
    keyed = keyed.withColumn("step", F.when(F.col("key").isNotNull(), F.floor(bounded * KEY_STEPS)))
    above = Window.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, -1)
    steps = keyed.where("key is not null").groupBy("step").count().withColumn("above", F.coalesce(F.sum("count").over(above), F.lit(0)))
    edge = steps.where((F.col("above") < k) & (F.col("above") + F.col("count") >= k)).first()
    if edge is None:  # fewer rows than k, or none wanted
        return keyed.withColumn("kept", F.col("key").isNotNull() & F.lit(k > 0)).drop("step")
    ranked = keyed.where(F.col("step") == edge["step"]).withColumn(
        "kept", F.row_number().over(Window.orderBy(F.desc("key"), "doc_id")) <= k - edge["above"]
    )
    others = keyed.where("step is null or step <> %d" % edge["step"]).withColumn("kept", F.coalesce(F.col("step") > edge["step"], F.lit(False)))
    return others.unionByName(ranked).drop("step")


def resample(
    docs: DataFrame, target_ids: DataFrame, n_kept: int | None = None, target_rows: int = TARGET_ROWS, missed_target: float = MISSED_TARGET
) -> DataFrame:
    """Decide which documents of ``docs`` (``doc_id``, ``text``) to keep.

    ``target_ids`` names trusted documents.  ``n_kept`` documents are drawn in proportion to
    their importance; without it, those are kept that read like nearly all trusted text.
    Returns ``doc_id``, ``log_weight``, ``key`` (what the decision ranks, noise included) and
    ``kept``, one row per row of ``docs``.  Texts without words or signs, and NULL ones, are never kept.  Without any target document there is nothing to compare with, and
    every other text is kept.
    """
    checkpoint_root(docs.sparkSession)
    target = target_ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(target_rows).checkpoint()
    judges = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0  # not learned from, so they score like unseen text
    trusted = docs.select("doc_id", "text").join(F.broadcast(target.where(~judges)), "doc_id")
    ratios = log_ratios(bucket_counts(trusted), bucket_counts(docs))
    weighted = log_weights(docs, ratios).checkpoint()
    if n_kept is not None:
        return gumbel_top_k(weighted, n_kept).drop("n_grams")
    known = weighted.join(F.broadcast(target.where(judges)), "doc_id")
    length = F.col("n_grams") + NEUTRAL_GRAMS
    least = known.agg(F.percentile_approx(F.col("log_weight") / length, missed_target, 10_000)).first()[0]
    excess = weighted.withColumn("excess", F.col("log_weight") - (least or 0.0) * length)
    k = excess.where(F.col("excess") >= (-NOISE_ROOM if least is not None else float("-inf"))).count()
    return gumbel_top_k(excess, k, weight="excess").drop("n_grams", "excess")


def quality_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the ``documents`` that read like those labelled as good."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return resample(docs, labels.where("quality = 1"))
