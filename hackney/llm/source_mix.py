"""Sample a corpus so that its tokens follow target shares per source, language and topic.

The corpus is a table of cells (source x language x topic) with a token count each.
Iterative proportional fitting rakes the cells: it scales them to the source shares, then to
the language shares, then to the topic shares, and again until all three hold.  A cell's
scaled weight over its tokens tells how much its documents are wanted.  Divided by a ratio
that only the rarest cells exceed, it is the probability with which each of them is kept;
those rarest cells give all they have.

Topics are not given, so they are learned: clusters of documents that use the same words.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hackney.llm.text_arrays import NOT_LETTERS, hashed_words
from hackney.sources.tables import read_table
from hackney.sources.workspace import checkpoint_root, run_folder

#: Shares of tokens wanted for the values of a margin.
Targets = Mapping[str, Mapping[str, float]]

N_TOPICS = 8
WORD_BUCKETS = 512
#: Documents that give the topics their starting points, at most; they are chosen by a hash of the id.
START_ROWS = 5_000
TOPIC_ROUNDS = 20
#: The topics stand once a round turns no centre by more than this, in cosine distance.
LEAST_TURN = 1e-9
#: Profiles are added up in steps of one part in so many, so that sums are exact and do not depend on their order.
PROFILE_STEPS = 1 << 20
MARGINS = ("source", "lang", "topic")
#: Target share of a value: its natural share to this power, rescaled.  Below 1, rare values gain.
EVENNESS = 0.7
ROUNDS = 10
#: The cells wanted most, above this share of all tokens, give all their documents.
ALL_KEPT_FROM = 0.98


def word_counts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Words in each bucket, one row per text, with the place of the first text."""
    for words in hashed_words(texts, separators=NOT_LETTERS):
        cells = words.doc * WORD_BUCKETS + (words.hashes % np.uint64(WORD_BUCKETS)).astype(np.int64)
        yield words.first_row, np.bincount(cells, minlength=words.n_docs * WORD_BUCKETS).reshape(words.n_docs, WORD_BUCKETS)


def profiles_of(counts: np.ndarray) -> np.ndarray:
    """Unit vectors of damped word counts."""
    damped = np.sqrt(counts)
    return damped / np.maximum(np.linalg.norm(damped, axis=1, keepdims=True), 1e-12)


def topic_sums(profiles: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Sum of the profiles nearest to each centre, in profile steps."""
    nearest = np.argmax(profiles @ centres.T, axis=1)
    return (nearest == np.arange(len(centres))[:, None]).astype(float) @ np.rint(profiles * PROFILE_STEPS)


def moved(centres: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Centres in the direction of their sums; one without any document stays."""
    sizes = np.linalg.norm(sums, axis=1, keepdims=True)
    return np.where(sizes > 0, sums / np.maximum(sizes, 1e-12), centres)


def store_word_counts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``counts`` (32-bit, per bucket) of every text with words, stored so that no round reads texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, counts in word_counts(batch.column("text")):
                some = np.flatnonzero(counts.any(axis=1))
                packed = pa.array([c.tobytes() for c in counts[some].astype(np.uint32)], type=pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row + some)), packed], names=["doc_id", "counts"])

    folder = run_folder(docs.sparkSession, "word-counts")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, counts binary").write.parquet(folder)
    return docs.sparkSession.read.schema("doc_id long, counts binary").parquet(folder)


def stored_profiles(batch: pa.RecordBatch, rows: int = 2_000) -> Iterator[np.ndarray]:
    for first in range(0, batch.num_rows, rows):
        packed = b"".join(batch.column("counts").slice(first, rows).to_pylist())
        yield profiles_of(np.frombuffer(packed, dtype=np.uint32).reshape(-1, WORD_BUCKETS))


def learn_topics(docs: DataFrame, n_topics: int = N_TOPICS, start_rows: int = START_ROWS) -> np.ndarray:
    """Centres of ``n_topics`` clusters of the word profiles of all documents.

    Clusters of at most ``start_rows`` documents are the starting points.  In each round,
    every task sums up the profiles nearest to each centre, and Spark adds up these sums.
    """
    stored = store_word_counts(docs)
    chosen = stored.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(start_rows)

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, ids = [np.zeros((0, WORD_BUCKETS))], []
        for batch in batches:
            ids += batch.column("doc_id").to_pylist()
            parts += stored_profiles(batch)
        profiles = np.concatenate(parts)[np.argsort(ids, kind="stable")]
        if len(profiles):
            centres = profiles[np.linspace(0, len(profiles) - 1, n_topics).astype(int)]
            for _ in range(TOPIC_ROUNDS):
                centres = moved(centres, topic_sums(profiles, centres))
            yield pa.RecordBatch.from_arrays([pa.array(list(centres), type=pa.list_(pa.float64()))], names=["centre"])

    found = stored.join(F.broadcast(chosen), "doc_id").repartition(1).mapInArrow(start, "centre array<double>").collect()
    if not found:
        return np.zeros((1, WORD_BUCKETS))
    centres = np.array([row[0] for row in found])
    for _ in range(TOPIC_ROUNDS):
        before, centres = centres, moved(centres, summed_profiles(stored, centres))
        if (1 - (before * centres).sum(axis=1)).max() < LEAST_TURN:  # centres are unit vectors
            break
    return centres


def summed_profiles(stored: DataFrame, centres: np.ndarray) -> np.ndarray:
    """``topic_sums`` over all stored documents."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(centres.size, dtype=np.int64)
        for batch in batches:
            for profiles in stored_profiles(batch):
                total += topic_sums(profiles, centres).astype(np.int64).ravel()
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], names=["cell", "total"])

    rows = stored.select("counts").mapInArrow(add, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).toPandas()
    sums = np.zeros(centres.size)
    sums[rows["cell"].to_numpy(dtype=np.int64)] = rows["total"]
    return sums.reshape(centres.shape)


def with_topics(docs: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add ``topic`` and ``n_tokens`` (words) to ``docs``; a text without words has topic 0 and no tokens."""

    def assign(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            found = [(np.argmax(profiles_of(counts) @ centres.T, axis=1), counts.sum(axis=1)) for _, counts in word_counts(column)]
            topics, sizes = (np.concatenate([np.zeros(0, dtype=np.int64), *side]) for side in (zip(*found) if found else ((), ())))
            yield pa.StructArray.from_arrays([pa.array(topics.astype(np.int32)), pa.array(sizes.astype(np.int64))], names=["topic", "n_tokens"])

    assigned = F.arrow_udf(assign, "topic int, n_tokens long")("text")
    return docs.withColumn("_assigned", assigned).withColumns({"topic": F.col("_assigned.topic"), "n_tokens": F.col("_assigned.n_tokens")}).drop("_assigned")


def with_targets(cells: DataFrame, margins: Sequence[str], evenness: float, targets: Targets | None = None) -> DataFrame:
    """Add ``target_<margin>``: tokens wanted for the cell's value, as many over all values as the corpus has.

    ``targets`` gives a margin's values their shares; they are rescaled over the values that
    occur, and values without a share get none.  Other margins are evened out.
    """
    cells = cells.coalesce(1)
    everything = Window.partitionBy()
    for m in margins:
        natural = F.sum("tokens").over(Window.partitionBy(m))
        if targets and m in targets:
            shares = F.create_map(*[F.lit(part) for value, share in targets[m].items() for part in (str(value), float(share))])
            damped = F.coalesce(F.element_at(shares, F.col(m)), F.lit(0.0))
        else:
            damped = F.pow(natural, F.lit(evenness))
        # each cell adds its part of its value's damped share, so every value counts once
        cells = cells.withColumns({"_damped": damped, "_part": damped * F.col("tokens") / natural})
        scale = F.sum("tokens").over(everything) / F.sum("_part").over(everything)
        cells = cells.withColumn(f"target_{m}", F.col("_damped") * scale).drop("_damped", "_part")
    return cells


def rake(cells: DataFrame, margins: Sequence[str], rounds: int = ROUNDS) -> DataFrame:
    """Scale ``tokens`` of the cells to every margin's targets in turn, ``rounds`` times: adds ``weight``.

    ``cells`` has a column ``target_<margin>`` for each margin, the tokens wanted for the
    cell's value.  The table has a row per cell, never per document, so its many small
    steps run in one task, which can spill.
    """
    raked = cells.coalesce(1).withColumn("weight", F.col("tokens").cast("double"))
    for margin in [*margins] * rounds:
        now = F.sum("weight").over(Window.partitionBy(margin))
        raked = raked.withColumn("weight", F.coalesce(F.try_divide(F.col("weight") * F.col(f"target_{margin}"), now), F.lit(0.0)))
    return raked


def wanted_cells(known: DataFrame, margins: Sequence[str], evenness: float, targets: Targets | None, all_kept_from: float) -> DataFrame:
    """Every cell's ``tokens``, the ``weight`` wanted for it and the ``rate`` at which its documents are kept.

    ``rate`` never exceeds 1.  Where it is 1, the cell may hold less than its targets want.
    """
    cells = known.groupBy(*(F.coalesce(F.col(m).cast("string"), F.lit("")).alias(m) for m in margins))
    cells = cells.agg(F.sum("n_tokens").alias("tokens")).where("tokens > 0")
    raked = rake(with_targets(cells, margins, evenness, targets), margins)
    wanted = raked.withColumn("ratio", F.col("weight") / F.col("tokens")).checkpoint()
    most = wanted.agg(F.percentile("ratio", F.lit(all_kept_from), F.col("tokens"))).first()[0] or 1.0
    return wanted.withColumn("rate", F.least(F.col("ratio") / most, F.lit(1.0)))


def mix_report(mixed: DataFrame, margins: Sequence[str] = MARGINS, targets: Targets | None = None) -> DataFrame:
    """How the sample of ``mix_sources`` turned out: ``margin``, ``value``, ``share``, ``sampled_share`` and ``target_share``.

    Shares are of tokens, before and after sampling.  ``target_share`` is NULL for margins without
    targets.  A value whose cells give all they have can stay below its target; the others
    then lie above theirs.
    """
    report = None
    for m in margins:
        value = F.coalesce(F.col(m).cast("string"), F.lit(""))
        sampled = F.sum(F.when(F.col("kept"), F.col("n_tokens")).otherwise(0))
        sizes = mixed.groupBy(value.alias("value")).agg(F.sum("n_tokens").alias("tokens"), sampled.alias("sampled"))
        whole = Window.partitionBy()
        shares = {str(v): s / sum(targets[m].values()) for v, s in targets[m].items()} if targets and m in targets else {}
        wanted = F.element_at(F.create_map(*[F.lit(x) for pair in shares.items() for x in pair]), F.col("value")) if shares else F.lit(None)
        part = sizes.select(
            F.lit(m).alias("margin"),
            "value",
            F.try_divide("tokens", F.sum("tokens").over(whole)).alias("share"),
            F.try_divide("sampled", F.sum("sampled").over(whole)).alias("sampled_share"),
            wanted.cast("double").alias("target_share"),
        )
        report = part if report is None else report.unionAll(part)
    return report


def mix_sources(
    docs: DataFrame,
    margins: Sequence[str] = MARGINS,
    evenness: float = EVENNESS,
    targets: Targets | None = None,
    all_kept_from: float = ALL_KEPT_FROM,
) -> DataFrame:
    """Add ``topic``, ``n_tokens``, ``probability`` and ``kept`` to ``docs``.

    ``targets`` maps a margin to the token shares wanted for its values, such as
    ``{"lang": {"en": 0.5, "de": 0.5}}``; values it does not name are left out of the sample.
    Margins without targets move towards equal shares by ``evenness``.  With
    ``all_kept_from`` at 1, no cell gives less than its targets want, at the price of a
    smaller sample; ``mix_report`` shows what came out.

    ``docs`` needs ``doc_id``, ``text``, ``source`` and ``lang``; columns with the names that
    are added are replaced, others stay.  A NULL source or language counts like an empty one.
    Texts without words have probability 0.  Whether a document is kept depends on its id
    alone, so repeated rows share their fate and recomputed tasks agree.
    """
    known = with_topics(docs, learn_topics(docs))
    keys = {m: F.coalesce(F.col(m).cast("string"), F.lit("")) for m in margins}
    checkpoint_root(docs.sparkSession)
    cells = wanted_cells(known, margins, evenness, targets, all_kept_from)
    rates = cells.select(*(F.col(m).alias(f"_{m}") for m in margins), F.col("rate").alias("_rate"))
    on = [keys[m] == F.col(f"_{m}") for m in margins]
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(4)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rate = F.when(F.col("n_tokens") > 0, F.coalesce("_rate", F.lit(0.0))).otherwise(0.0)
    return (
        known.join(rates, on, "left")
        .withColumns({"probability": rate, "kept": uniform < rate})
        .drop("_rate", *(f"_{m}" for m in margins))
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampling probability and decision for all ``documents``, with sources, languages and topics evened out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source", "lang")
    return mix_sources(docs).select("doc_id", "source", "lang", "topic", "n_tokens", "probability", "kept")
