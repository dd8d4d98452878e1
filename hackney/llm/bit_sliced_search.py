"""Exact top-k search by inner product over a bit-sliced index.

Vectors hold whole numbers.  A block of vectors is stored by bits: for every component
and every binary digit, one bitmap tells which vectors have that digit.  A query's inner
products with all vectors of a block are sums of these bitmaps, computed for 64 vectors
at a time by full adders, and come out as bitmaps again.  Reading them from the most
significant one downward gives the k-th largest sum without computing any single sum.

The lowest digits are left out of the index.  How far that can move a sum is known, so
the vectors within that reach of the k-th sum, the boundary, are resolved by exact inner
products.  The result is exact, ties included.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hackney.sources.tables import read_table

SCALE = 1024
TOP_K = 10
QUERY_EVERY = 100
#: Vectors and queries that meet in one task.
BLOCK_ROWS = 50_000
BLOCK_QUERIES = 10_000
#: Vectors in one index; more would leave the processor's cache.
INDEX_ROWS = 16_384
#: Binary digits left out of the index.
DROPPED_BITS = 2


def packed(flags: np.ndarray) -> np.ndarray:
    """Bitmaps of 64-bit words along the last axis."""
    padded = np.concatenate([flags, np.zeros((*flags.shape[:-1], -flags.shape[-1] % 64), dtype=bool)], axis=-1)
    return np.packbits(padded, axis=-1, bitorder="little").view(np.uint64)


def added(columns: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Add up bitmaps: ``columns[i]`` holds stacks of bitmaps worth ``2**i``; returns one bitmap per digit of the sums."""
    digits = []
    place = 0
    while place < len(columns):
        stack = np.concatenate(columns[place]) if columns[place] else np.zeros((1, digits[0].shape[-1]), dtype=np.uint64)
        carried = []
        while len(stack) > 1:
            third = len(stack) // 3
            if third:
                a, b, c = stack[:third], stack[third : 2 * third], stack[2 * third : 3 * third]
                either = a ^ b
                carried.append(a & b | either & c)
                stack = np.concatenate([either ^ c, stack[3 * third :]])
            else:
                carried.append(stack[:1] & stack[1:])
                stack = stack[:1] ^ stack[1:]
        if carried:
            if place + 1 == len(columns):
                columns.append([])
            columns[place + 1] = columns[place + 1] + carried
        digits.append(stack[0])
        place += 1
    return digits


class BitSlicedIndex:
    """Bitmaps of the digits of whole-number vectors, one vector per row of ``values``."""

    def __init__(self, values: np.ndarray, dropped_bits: int = DROPPED_BITS):
        self.values, self.dropped = values, dropped_bits
        raised = (values - values.min(axis=0)) >> dropped_bits
        n_digits = max(1, int(raised.max()).bit_length())
        digits = raised.T[:, None, :] >> np.arange(n_digits)[:, None] & 1
        self.slices = packed(digits.astype(bool))  # component, digit, word
        self.all = packed(np.ones(len(values), dtype=bool))

    def largest(self, query: np.ndarray, k: int) -> np.ndarray:
        """Rows that can be among the ``k`` largest inner products with ``query``, ties included."""
        if len(self.values) <= k or not query.any():
            return np.arange(len(self.values))
        # a negative weight times a digit is a positive weight times the opposite digit, less a constant
        slices = np.where((query < 0)[:, None, None], ~self.slices, self.slices)
        weights = np.abs(query)
        n_digits = slices.shape[1]
        columns: list[list[np.ndarray]] = [[] for _ in range(int(weights.max()).bit_length() + n_digits - 1)]
        for bit in range(int(weights.max()).bit_length()):
            having = slices[(weights >> bit & 1).astype(bool)]
            for digit in range(n_digits if len(having) else 0):
                columns[bit + digit].append(having[:, digit])
        while columns and not columns[0]:
            columns.pop(0)  # all weights share a power of two
            weights = weights >> 1
        sums = added(columns)
        above, open_, kth = 0, self.all, 0
        for digit in reversed(sums):
            ones = open_ & digit
            count = int(np.bitwise_count(ones).sum())
            kth *= 2
            if above + count >= k:
                open_, kth = ones, kth + 1
            else:
                above, open_ = above + count, open_ & ~digit
        reach = -(-int(weights.sum()) * ((1 << self.dropped) - 1) // (1 << self.dropped))
        return self._at_least(sums, kth - reach)

    def _at_least(self, sums: list[np.ndarray], bound: int) -> np.ndarray:
        if bound <= 0:
            return np.arange(len(self.values))
        more, same = np.zeros_like(self.all), self.all
        for place in reversed(range(len(sums))):
            if bound >> place & 1:
                same = same & sums[place]
            else:
                more, same = more | same & sums[place], same & ~sums[place]
        return np.flatnonzero(np.unpackbits((more | same).view(np.uint8), bitorder="little")[: len(self.values)])


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id`` and ``vector`` of components ``floor(scale * x)``, without rows that hold NULL or non-finite values."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    doubles = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    usable = doubles.where(F.col("embedding").isNotNull() & F.forall("embedding", finite))
    return usable.select("vec_id", F.transform("embedding", lambda x: F.floor(x * scale)).alias("vector"))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled with zeros."""
    lists = column.combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width), dtype=np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def top_k_products(
    vectors: DataFrame, queries: DataFrame, k: int = TOP_K, block_rows: int = BLOCK_ROWS, block_queries: int = BLOCK_QUERIES
) -> DataFrame:
    """The ``k`` largest inner products of each query with all vectors but its own.

    Both tables have ``vec_id`` and ``vector`` (whole numbers).  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller ``vec_id``.  Vectors of
    different lengths are compared as if filled with zeros.  Vectors and queries are dealt
    into blocks of bounded size, and each pair of blocks is searched by itself and sends on
    at most ``k`` rows per query.
    """
    n_blocks = -(-max(vectors.count(), 1) // block_rows)
    n_groups = -(-max(queries.count(), 1) // block_queries)
    every = F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1))).alias("query_block")
    rows = vectors.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).alias("block"), every)
    asked = queries.select(
        "vec_id",
        "vector",
        F.explode(F.expr(f"sequence(0L, {n_blocks - 1}L)")).alias("block"),
        F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(n_groups)).cast("int").alias("query_block"),
    )

    def search(table: pa.Table, sought: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if table.num_rows and sought.num_rows:
            width = max(int(max(t.column("vector").combine_chunks().value_lengths().to_pylist())) for t in (table, sought))
            ids, values = table.column("vec_id").to_numpy(), _matrix(table.column("vector"), width)
            order = np.argsort(ids, kind="stable")
            for at in range(0, len(order), INDEX_ROWS):
                some = order[at : at + INDEX_ROWS]
                index, own = BitSlicedIndex(values[some]), ids[some]
                for query_id, query in zip(sought.column("vec_id").to_numpy(), _matrix(sought.column("vector"), width)):
                    near = index.largest(query, k + int((own == query_id).sum()))
                    near = near[own[near] != query_id]
                    scores = index.values[near] @ query
                    best = np.argsort(-scores, kind="stable")[:k]  # rows ascend by id, so ties do too
                    found["query_id"].append(np.full(len(best), query_id))
                    found["vec_id"].append(own[near[best]])
                    found["score"].append(scores[best])
        return pa.table({c: np.concatenate([np.zeros(0, dtype=np.int64), *parts]) for c, parts in found.items()})

    pairs = rows.groupBy("block", "query_block").cogroup(asked.groupBy("block", "query_block"))
    partial = pairs.applyInArrow(search, "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return partial.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best partners of every hundredth vector of ``embeddings``, among all vectors."""
    vectors = whole_vectors(read_table(spark, tables_dir, "embeddings"), SCALE)
    return top_k_products(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
