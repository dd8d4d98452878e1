"""Store token ids as byte-aligned, variable-length codes and read them back.

Ids are first replaced by their frequency rank in the whole corpus, so that the
commonest 256 tokens take one byte and nearly all others two.  The byte lengths lie
apart from the bytes: one control byte holds the lengths of four ids (two bits
each), so a reader looks up all lengths in a table and gathers the bytes with numpy,
without a branch per id.

A token file is a folder with two Parquet datasets, which every store that Spark
writes to can hold and whose writes survive lost executors:

* ``ranks``: ``rank``, ``id``, ``count`` of every id that occurs;
* ``blocks``: documents in ascending ``doc_id`` order, cut into blocks of whole
  documents: ``shard`` (files in order), ``start`` (ids before the block in its
  shard), ``doc_ids``, ``counts`` (ids per document), ``control`` and ``data``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hackney.llm.packing import slices
from hackney.llm.token_ids import encoded, read_definition, tokenizer_file
from hackney.sources.tables import read_table
from hackney.sources.workspace import run_folder

END_ID = 2
BLOCKS = "shard int, start long, doc_ids array<long>, counts array<long>, control binary, data binary"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"
#: Byte lengths (1 to 4) of the four ids that each control byte describes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of a run of ranks below 2**32."""
    spread = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    data = spread[np.arange(4) <= extra[:, None]]
    extra = np.append(extra, np.zeros(-len(extra) % 4, dtype=np.uint8)).reshape(-1, 4)
    return (extra << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(axis=1, dtype=np.uint8).tobytes(), data.tobytes()


def decode_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` ranks that ``encode_ranks`` wrote."""
    lengths = LENGTHS[np.frombuffer(control, dtype=np.uint8)].reshape(-1)[:count]
    at = np.cumsum(lengths) - lengths
    source = np.append(np.frombuffer(data, dtype=np.uint8), np.zeros(4, dtype=np.uint8))
    ranks = source[at].astype(np.uint32)
    for byte in range(1, 4):
        longer = np.flatnonzero(lengths > byte)
        ranks[longer] |= source[at[longer] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return ranks


def count_ids(docs: DataFrame, definition: str, end_id: int) -> DataFrame:
    """How often each token id occurs over all documents; each task sends one count per id."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for _, _, ids in encoded(batches, definition, end_id):
            more = np.bincount(ids, minlength=len(total))
            more[: len(total)] += total
            total = more
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["id", "count"])

    counts = docs.select("doc_id", "text").mapInArrow(count, "id long, count long")
    return counts.groupBy("id").agg(F.sum("count").alias("count"))


def write_token_file(docs: DataFrame, folder: str, definition: str, end_id: int = END_ID) -> None:
    """Tokenize ``text`` of all ``docs`` and store the ids under ``folder``, in ascending ``doc_id`` order.

    The texts are tokenized twice, once to count ids and once to write them: that
    costs less than storing all ids in between.  NULL texts are empty and hold the
    end id alone; repeated rows are stored as often as they occur.
    """
    spark = docs.sparkSession
    ranked = count_ids(docs, definition, end_id).withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("count"), "id")) - 1
    )
    ranked.select("rank", "id", "count").write.parquet(f"{folder}/ranks")
    ids_by_rank = _ids_by_rank(spark, folder)
    rank_of = np.zeros(int(ids_by_rank.max(initial=0)) + 1, dtype=np.uint32)
    rank_of[ids_by_rank] = np.arange(len(ids_by_rank), dtype=np.uint32)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start = TaskContext.get().partitionId(), 0
        for doc_ids, counts, ids in encoded(batches, definition, end_id):
            control, data = encode_ranks(rank_of[ids])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([shard], type=pa.int32()),
                    pa.array([start], type=pa.int64()),
                    pa.array([doc_ids.to_pylist()], type=pa.list_(pa.int64())),
                    pa.array([counts], type=pa.list_(pa.int64())),
                    pa.array([control], type=pa.binary()),
                    pa.array([data], type=pa.binary()),
                ],
                names=["shard", "start", "doc_ids", "counts", "control", "data"],
            )
            start += len(ids)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, BLOCKS).write.parquet(f"{folder}/blocks")


def _ids_by_rank(spark: SparkSession, folder: str) -> np.ndarray:
    """Token ids from the commonest on; at most as many as the vocabulary has."""
    ranks = spark.read.schema("rank int, id long, count long").parquet(f"{folder}/ranks").select("rank", "id").toPandas()
    return ranks.sort_values("rank")["id"].to_numpy(dtype=np.int64)


def read_token_file(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a token file: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers.  The files are decoded where
    they lie; only one total per shard (one per writing task) is sent to
    every task, to place the shards one after another.
    """
    ids_by_rank = _ids_by_rank(spark, folder).astype("<u4")
    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    places = (
        blocks.select("shard", F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
        .groupBy("shard")
        .agg(F.sum("n").alias("n"))
        .select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_offset"))
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                start, doc_ids, counts, control, data = (batch.column(c)[i] for c in range(5))
                counts = counts.values.to_numpy(zero_copy_only=False)
                ends = np.cumsum(counts)
                ids = ids_by_rank[decode_ranks(control.as_buffer(), data.as_buffer(), int(ends[-1]))]
                yield pa.RecordBatch.from_arrays(
                    [
                        doc_ids.values,
                        pa.array(start.as_py() + ends - counts),
                        pa.array(counts),
                        pa.array(slices(ids, ends), type=pa.binary()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    placed = blocks.join(F.broadcast(places), "shard").select(
        (F.col("shard_offset") + F.col("start")).alias("start"), "doc_ids", "counts", "control", "data"
    )
    return placed.mapInArrow(read, DOCUMENTS)


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all ``documents`` to a token file, read it back and give each document's place, length and checksum."""
    folder = run_folder(spark, "token-file")
    write_token_file(read_table(spark, tables_dir, "documents"), folder, read_definition(tokenizer_file()))
    return read_token_file(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
