"""Pack tokenized documents into training sequences of a fixed length, by concatenating and cutting.

All documents form one long stream of token ids, each closed by an end id, and the
stream is cut every ``length`` ids.  Only the last sequence can need padding.

Nothing passes through one task.  The first pass tokenizes each input partition,
stores its ids and counts them.  Prefix sums over the partitions' totals (one row
per partition) then place every partition in the stream, and the second pass cuts
each partition by itself.  A document that crosses a sequence boundary gives one
record on each side of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hackney.llm.token_ids import encoded, read_definition, tokenizer_file
from hackney.sources.tables import read_table
from hackney.sources.workspace import run_folder

SEQUENCE_TOKENS = 1024
END_ID = 0

STORED = "part int, part_start long, doc_id long, doc_tokens long, ids binary"
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def slices(ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """The bytes of consecutive runs of ids, given where each run ends."""
    data, width = ids.tobytes(), ids.itemsize
    stops = (ends * width).tolist()
    return [data[a:b] for a, b in zip([0, *stops], stops)]


def store_ids(docs: DataFrame, folder: str, definition: str, end_id: int) -> DataFrame:
    """Tokenize each document once and store its ids with its place in its partition's own stream."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for doc_ids, counts, ids in encoded(batches, definition, end_id):
            ends = np.cumsum(counts)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(counts), part, dtype=np.int32)),
                    pa.array(start + ends - counts),
                    doc_ids.cast(pa.int64()),
                    pa.array(counts),
                    pa.array(slices(ids.astype("<u2") if ids.max() < 65536 else ids, ends), type=pa.binary()),
                ],
                names=["part", "part_start", "doc_id", "doc_tokens", "ids"],
            )
            start += int(ends[-1])

    docs.select("doc_id", "text").mapInArrow(tokenize, STORED).write.option("compression", "zstd").parquet(folder)
    return docs.sparkSession.read.schema(STORED).parquet(folder)


def pack(docs: DataFrame, definition: str, length: int = SEQUENCE_TOKENS, end_id: int = END_ID, folder: str | None = None) -> DataFrame:
    """Pieces of documents, each with its place in a sequence of at most ``length`` ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``start`` (ids of the document before the piece), ``length``, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens`` (ids of the whole document with its
    end id), ``sequence_id`` and ``offset`` (place in that sequence).  An empty or NULL
    text is its end id alone.  Repeated rows are packed as often as they occur.  An
    empty table gives no pieces.
    """
    stored = store_ids(docs, folder or run_folder(docs.sparkSession, "packed-ids"), definition, end_id)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    places = (
        stored.groupBy("part")
        .agg(F.sum("doc_tokens").alias("part_tokens"))
        .select("part", F.coalesce(F.sum("part_tokens").over(before), F.lit(0)).alias("part_offset"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            place, tokens = (batch.column(c).to_numpy() for c in ("place", "doc_tokens"))
            first, last = place // length, (place + tokens - 1) // length
            pieces = last - first + 1
            doc = np.repeat(np.arange(len(place)), pieces)
            sequence = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces) + first[doc]
            begin = np.maximum(sequence * length, place[doc])
            end = np.minimum((sequence + 1) * length, (place + tokens)[doc])
            start, size = begin - place[doc], end - begin
            for at in range(0, len(doc), 4096):
                some = slice(at, at + 4096)
                ids = []
                for d, a, n in zip(doc[some].tolist(), start[some].tolist(), size[some].tolist()):
                    raw = batch.column("ids")[d].as_buffer()
                    width = raw.size // int(tokens[d])
                    ids.append(np.frombuffer(raw, dtype=f"<u{width}", count=n, offset=a * width).astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(doc[some])),
                        pa.array(start[some]),
                        pa.array(size[some]),
                        pa.array(ids, type=pa.binary()),
                        pa.array(tokens[doc[some]]),
                        pa.array(sequence[some]),
                        pa.array(begin[some] - sequence[some] * length),
                    ],
                    names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
                )

    placed = stored.join(F.broadcast(places), "part").select(  # one row per writing task
        "doc_id", "doc_tokens", "ids", (F.col("part_offset") + F.col("part_start")).alias("place")
    )
    return placed.mapInArrow(cut, PIECES)


def sequences(pieces: DataFrame) -> DataFrame:
    """Whole sequences: ``sequence_id`` and its ``ids``, the pieces joined by offset (at most one sequence's ids a group)."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda done, piece: F.concat(done, piece["ids"]))
    return pieces.groupBy("sequence_id").agg(joined.alias("ids"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of ``documents`` packed into sequences of 1,024 ids, with a checksum in place of each piece's ids."""
    pieces = pack(read_table(spark, tables_dir, "documents"), read_definition(tokenizer_file()))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
