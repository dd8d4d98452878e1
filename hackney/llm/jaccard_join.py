"""Link documents whose sets of word n-grams are nearly the same, at any scale.

Two documents link when the Jaccard similarity of their distinct n-word shingles is
at least ``percent`` percent.  The work goes in four steps:

1. Documents with equal shingle sets collapse into one, by a 128-bit set hash.
2. *Routing.*  A linked pair of sets differs in few shingles.  Cut the hash space into
   pieces, and the two sets agree on some whole piece.  Sets that agree on a piece, directly
   or through others, form a search group; no link crosses groups.  Short sets get so many
   pieces that one must agree.  Longer sets get fewer, larger ones, so that texts which only
   quote the same passage hardly ever agree on a piece; the chance that a linked pair
   agrees on none is below ``MISS_CHANCE``.
3. *T-occurrence search* inside each group, over an inverted index from shingle to
   documents.  A partner of a document with ``n`` shingles must occur on at least
   ``T = percent * n / 100`` of its lists.  As in DivideSkip, the longest lists are set
   aside, the short ones are merged and counted, and the documents that can still reach
   ``T`` are looked up in the long lists by binary search.  Each found document leaves the
   index, so a group of thousands of near copies takes little more than one search.
4. The links' connected components are the classes.

Groups too large for one task are cut into blocks; see ``search_links``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hackney.llm.components import connected_components
from hackney.llm.text_arrays import Words, hashed_words, mixed, runs
from hackney.sources.tables import read_table
from hackney.sources.workspace import checkpoint_root

SHINGLE_WORDS = 4
PERCENT = 85
#: Shingles that one search task holds in its index, at some 60 bytes each.
BLOCK_SHINGLES = 750_000
#: Accepted chance that the search overlooks a pair that only just links; far pairs are safer still.
MISS_CHANCE = 1e-12
#: Routing tells sets apart that have this share of their text in common, such as a quoted passage.
PASSAGE = 1 / 3
#: Routing keys of a set, or a quarter of its shingles if that is more.
MOST_KEYS = 150
MOST_IN_PIECE, NO_LIMIT = 15, 1 << 40
#: Long lists probed before the sets that can no longer link are dropped.
PROBED_LISTS = 16


def shingle_sets(words: Words, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of each document of a chunk, one after another, and where each set starts.

    A document with fewer words has one shingle, the whole sequence; one without words has none.
    """
    shingles, doc = runs(words, n_words)
    counts = np.diff(words.word_bounds())
    for n in np.unique(counts[(counts > 0) & (counts < n_words)]).tolist():
        short, owner = runs(words, n)
        own = counts[owner] == n
        shingles, doc = np.concatenate([shingles, short[own]]), np.concatenate([doc, owner[own]])
    order = np.lexsort((shingles, doc))
    shingles, doc = shingles[order], doc[order]
    first = np.ones(len(doc), dtype=bool)
    first[1:] = (shingles[1:] != shingles[:-1]) | (doc[1:] != doc[:-1])
    return shingles[first], np.searchsorted(doc[first], np.arange(words.n_docs + 1))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum modulo 2**64 of each segment, 0 for empty ones."""
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(values, dtype=np.uint64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def set_hashes(shingles: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit hashes of each set."""
    return (
        mixed(segment_sums(mixed(shingles), bounds)).view(np.int64),
        mixed(segment_sums(mixed(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5)), bounds)).view(np.int64),
    )


@dataclass(frozen=True)
class Routing:
    """How sets of each size class, and of the next one, are cut into pieces to find each other."""

    low: np.ndarray  # smallest size of each class
    pieces: np.ndarray  # pieces of one cut; 0 where linked sets are equal
    cuts: np.ndarray  # cuts by independent hashes
    least: np.ndarray  # shingles that a piece needs to give a key
    spare: np.ndarray  # pieces that may be empty; sets with more give keys for those too


def chance_at_least(mean: np.ndarray, most: int) -> np.ndarray:
    """Chance that a Poisson count of each ``mean`` reaches 0, 1, ... ``most``; one row per mean."""
    counts = np.arange(most + 60)
    logs = np.concatenate([[0.0], np.cumsum(np.log(counts[1:]))])
    chance = np.exp(np.log(mean)[:, None] * counts - mean[:, None] - logs)
    return np.cumsum(chance[:, ::-1], axis=1)[:, ::-1][:, : most + 1]


@lru_cache(maxsize=None)
def routing_of_class(low: int, high: int, percent: int) -> tuple[int, int, int, int]:
    """``pieces``, ``cuts``, ``least`` and ``spare`` for pairs whose smaller set has ``low`` to ``high`` shingles.

    *Exact*: if ``k`` shingles can differ, more than ``k`` pieces always leave one that agrees.
    *By chance*: fewer and larger pieces, cut anew by several hashes until the chance that two
    linked sets agree on none of them falls below ``MISS_CHANCE``.  The way and the sizes are
    those with which the fewest sets agree that only have ``PASSAGE`` of their text in common.
    """
    differ = (high + high * 100 // percent) * (100 - percent) // (100 + percent)
    if not differ:
        return 0, 1, 1, 0
    # pieces that chance leaves empty in the smallest set of the class, with room for bad luck
    empty = (differ + 1) * np.exp(-low / (differ + 1))
    spare = int(np.ceil(1 + 1.3 * empty + 4 * np.sqrt(empty)))
    pieces = differ + 1 + spare

    def strangers(pieces: np.ndarray) -> np.ndarray:
        """Chance, by least shingles, that the part in common fills a piece of both sets alone."""
        alone = np.exp(-2 * (1 - PASSAGE) * low / pieces)
        return alone[:, None] * chance_at_least(PASSAGE * low / pieces, MOST_IN_PIECE)

    exact = pieces * strangers(np.array([float(pieces)]))[0, 1]
    sizes = low / np.arange(1.5, 16, 0.5)
    sizes = np.unique(np.round(sizes[sizes >= 2]))
    if not len(sizes):
        return pieces, 1, 1, spare
    share, both = percent / (100 + percent), np.array([2 * low, high + high * 100 // percent])
    agree = np.min(
        [np.exp(-total * (1 - 2 * share) / sizes)[:, None] * chance_at_least(total * share / sizes, MOST_IN_PIECE) for total in both], axis=0
    )
    cuts = np.ceil(np.log(MISS_CHANCE) / (sizes[:, None] * np.log1p(-np.clip(agree, 1e-12, 1 - 1e-12))))
    keys = cuts * sizes[:, None] * chance_at_least(high / sizes, MOST_IN_PIECE)
    found = np.where((keys <= max(MOST_KEYS, low / 4)) & (cuts <= 12), cuts * sizes[:, None] * strangers(sizes), np.inf)
    found[:, 0] = np.inf
    size, least = np.unravel_index(np.argmin(found), found.shape)
    if found[size, least] > exact / 2:
        return pieces, 1, 1, spare
    return int(sizes[size]), int(cuts[size, least]), int(least), NO_LIMIT


@lru_cache(maxsize=None)
def routing(largest: int, percent: int) -> Routing:
    """Size classes up to ``largest``, such that linked sets lie in one class or two neighbouring ones."""
    low, rest = [1], []
    while low[-1] <= largest:
        low.append(low[-1] * 100 // percent + 1)
        rest.append(routing_of_class(low[-2], low[-1] - 1, percent))
    return Routing(np.array(low[:-1]), *np.array(rest).T)


def classes_of(sizes: np.ndarray, percent: int) -> tuple[Routing, np.ndarray]:
    """The routing for sets of these sizes, and the size class of each."""
    plan = routing(1 << int(sizes.max(initial=1)).bit_length(), percent)
    return plan, np.searchsorted(plan.low, sizes, side="right") - 1


def piece_hashes(shingles: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Routing keys: a hash of each piece of each set, the set's index, and the size class of the pairs it can find."""
    sizes = np.diff(bounds)
    plan, own_class = classes_of(sizes, percent)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    content = mixed(shingles ^ np.uint64(0x5BF03635D3A52C11))
    low, high = (content & np.uint64(0xFFFFFFFF)).astype(float), (content >> np.uint64(32)).astype(float)
    keys, sets, groups = [], [], []
    for step, cut in product((0, 1), range(int(plan.cuts.max(initial=1)))):  # as the smaller and as the larger set of a pair
        group = np.maximum(own_class - step, 0)
        taking = (own_class >= step) & (sizes > 0) & (plan.pieces[group] > 0) & (plan.cuts[group] > cut)
        if not taking.any():
            continue
        pieces = np.where(taking, plan.pieces[group], 0)
        first = np.cumsum(pieces) - pieces
        used = taking[owner]
        spread = shingles[used] if not cut else mixed(shingles[used] + np.uint64(cut))
        cell = first[owner[used]] + ((spread >> np.uint64(32)) * pieces[owner[used]].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        n = int(pieces.sum())
        filled = np.bincount(cell, minlength=n)
        doc = np.repeat(np.arange(len(sizes)), pieces)
        place = group[doc] * (1 << 36) + cut * (1 << 32) + np.arange(n) - first[doc]
        # sums of 32-bit halves are exact in doubles for pieces of up to two million shingles
        halves = [np.bincount(cell, weights=half[used], minlength=n).astype(np.uint64) for half in (low, high)]
        n_empty = np.bincount(doc[filled == 0], minlength=len(sizes))
        give = (filled >= plan.least[group][doc]) | ((filled == 0) & (n_empty > plan.spare[group])[doc])
        keys.append(mixed(mixed(halves[0][give] + mixed(halves[1][give])) + mixed(place[give].astype(np.uint64))))
        sets.append(doc[give])
        groups.append(group[doc[give]])
    if not keys:
        return (np.zeros(0, dtype=np.int64),) * 3
    return np.concatenate(keys).view(np.int64), np.concatenate(sets), np.concatenate(groups)


class ShingleIndex:
    """Inverted lists from shingle to sets, for T-occurrence searches that remove what they find."""

    def __init__(self, shingles: np.ndarray, bounds: np.ndarray, percent: int):
        self.percent, self.sizes, self.bounds = percent, np.diff(bounds), bounds
        order = np.argsort(shingles, kind="stable")  # sets stay in order within each list
        lists = np.zeros(len(shingles), dtype=np.int32)
        ranked = shingles[order]
        np.cumsum(ranked[1:] != ranked[:-1], out=lists[1:])
        del ranked
        self.n_lists = int(lists[-1]) + 1 if len(lists) else 0
        self.list_of = np.empty_like(lists)
        self.list_of[order] = lists
        self.left = np.ones(len(self.sizes), dtype=bool)
        self._keep(lists, np.repeat(np.arange(len(self.sizes), dtype=np.int32), self.sizes)[order])

    def _keep(self, lists: np.ndarray, sets: np.ndarray) -> None:
        self.lists, self.sets = lists, sets
        self.keys = lists.astype(np.int64) * len(self.sizes) + sets  # ascending: by list, then by set
        self.starts = np.searchsorted(lists, np.arange(self.n_lists + 1, dtype=lists.dtype))
        self.indexed = int(self.left.sum())

    def remove(self, found: np.ndarray) -> None:
        self.left[found] = False
        if 2 * int(self.left.sum()) < self.indexed:
            kept = self.left[self.sets]
            self._keep(self.lists[kept], self.sets[kept])

    def partners(self, query: int) -> np.ndarray:
        """Remaining sets that link with the set ``query``."""
        lists = self.list_of[self.bounds[query] : self.bounds[query + 1]]
        lengths = self.starts[lists + 1] - self.starts[lists]
        lists, lengths = lists[lengths > 0], lengths[lengths > 0]
        n = int(self.sizes[query])
        needed = -(-self.percent * n // 100)
        if len(lists) < needed or not n:
            return np.zeros(0, dtype=np.int64)
        order = np.argsort(lengths, kind="stable")
        lists, lengths = lists[order], lengths[order]
        n_long = min(needed - 1, int(needed / (0.0085 * np.log2(lengths[-1] + 1) + 1)))
        n_short = len(lists) - n_long
        short, sizes = self.starts[lists[:n_short]], lengths[:n_short]
        put = np.cumsum(sizes) - sizes
        merged = self.sets[np.repeat(short - put, sizes) + np.arange(int(sizes.sum()))]
        counts = np.bincount(merged, minlength=len(self.sizes))
        hopeful = np.flatnonzero((counts >= needed - n_long) & self.left)
        hopeful = hopeful[(self.sizes[hopeful] * 100 >= self.percent * n) & (self.sizes[hopeful] * self.percent <= 100 * n)]
        # a larger partner has to share more than the fewest lists that any partner needs
        least = -(-self.percent * (n + self.sizes[hopeful]) // (100 + self.percent))
        shared = counts[hopeful]
        for at in range(n_short, len(lists), PROBED_LISTS):
            able = shared + len(lists) - at >= least
            hopeful, least, shared = hopeful[able], least[able], shared[able]
            if not len(hopeful):
                break
            sought = lists[at : at + PROBED_LISTS, None].astype(np.int64) * len(self.sizes) + hopeful
            found = np.minimum(np.searchsorted(self.keys, sought), len(self.keys) - 1)
            shared = shared + (self.keys[found] == sought).sum(axis=0)
        return hopeful[shared >= least]


def group_links(shingles: np.ndarray, bounds: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each class of two or more linked sets: one of them and all the others."""
    index = ShingleIndex(shingles, bounds, percent)
    for root in range(len(index.sizes)):
        if not index.left[root]:
            continue
        index.remove(np.array([root]))
        waiting, members = [root], []
        while waiting and index.left.any():
            found = index.partners(waiting.pop())
            index.remove(found)
            waiting += found.tolist()
            members.append(found)
        if any(map(len, members)):
            yield root, np.concatenate(members)


def _sets_of(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    parts = [shingle_sets(words, n_words) for words in hashed_words(texts)]
    sizes = np.concatenate([np.diff(bounds) for _, bounds in parts])
    return np.concatenate([shingles for shingles, _ in parts]), np.concatenate([[0], np.cumsum(sizes)])


def distinct_sets(docs: DataFrame, n_words: int, percent: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``size_class`` and the two halves of the set's hash for every row."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column("text")):
                shingles, bounds = shingle_sets(words, n_words)
                one, two = set_hashes(shingles, bounds)
                sizes = np.diff(bounds)
                _, classes = classes_of(sizes, percent)
                ids = batch.column("doc_id").slice(words.first_row, words.n_docs)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(sizes), pa.array(classes), pa.array(one), pa.array(two)],
                    names=["doc_id", "n_shingles", "size_class", "set", "set2"],
                )

    return docs.select("doc_id", "text").mapInArrow(describe, "doc_id long, n_shingles long, size_class long, set long, set2 long")


def search_groups(docs: DataFrame, n_words: int, percent: int) -> DataFrame:
    """Sets that may have links, by group: ``member`` (a hash of set and size class) and ``search_group``.

    A set takes part once with sets of its own size class or the next, and once with those of
    the class before.  Groups stay apart by size class, as no link reaches further.
    """

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column("text")):
                shingles, bounds = shingle_sets(words, n_words)
                sets, _ = set_hashes(shingles, bounds)
                keys, owner, classes = piece_hashes(shingles, bounds, percent)
                _, first = np.unique(sets, return_index=True)
                new = np.isin(owner, first)  # copies within the chunk would send the same keys
                columns = [pa.array(keys[new]), pa.array(sets[owner[new]]), pa.array(classes[new])]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "set", "size_class"])

    keys = docs.select("text").mapInArrow(route, "key long, set long, size_class long")
    keys = keys.select("key", F.xxhash64("set", "size_class").alias("a"))
    agreeing = keys.select("a", F.min("a").over(Window.partitionBy("key")).alias("b"))
    groups = connected_components(agreeing.where("a <> b"))
    return groups.select(F.col("node").alias("member"), F.col("component").alias("search_group"))


def search_cells(docs: DataFrame, cells: DataFrame, n_words: int, percent: int) -> DataFrame:
    """Links found by searching each cell: ``a`` and ``b``, enough of them to connect every class.

    ``cells`` names the documents of each cell: ``doc_id``, ``search_group``, ``block``, ``other``.
    """

    def search(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        pairs = [(np.full(len(found), ids[root]), ids[found]) for root, found in group_links(*_sets_of(table.column("text"), n_words), percent)]
        a, b = (np.concatenate([np.zeros(0, dtype=np.int64), *side]) for side in (zip(*pairs) if pairs else ((), ())))
        return pa.table({"a": a, "b": b})

    texts = docs.select("doc_id", "text").join(cells, "doc_id")
    return texts.groupBy("search_group", "block", "other").applyInArrow(search, "a long, b long")


def search_links(docs: DataFrame, members: DataFrame, n_words: int, percent: int, block_shingles: int) -> DataFrame:
    """Links between the documents of each search group: ``a``, ``b``.

    ``members`` has ``doc_id``, ``n_shingles`` and ``search_group``.  A group of more than
    ``block_shingles`` shingles is cut into blocks by a hash of the id.  Each block is
    searched together with a few documents that all blocks of the group share, which
    connects nearly everything that belongs together.  Documents outside the group's
    largest class are then searched against every block.  Links inside the largest class
    need no further search, so no link that matters is left out.
    """
    spread = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    sizes = members.groupBy("search_group").agg(F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("blocks"))
    placed = members.join(sizes, "search_group").withColumn("block", F.pmod(spread, "blocks").cast("int")).checkpoint()
    shared = F.floor(spread / F.col("blocks")) % (8 * F.col("blocks")) == 0
    own = placed.select("doc_id", "search_group", "block", F.lit(0).alias("other"))
    guests = placed.where((F.col("blocks") > 1) & shared).select(
        "doc_id", "search_group", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(0).alias("other")
    )
    links = search_cells(docs, own.unionAll(guests).distinct(), n_words, percent).checkpoint()
    large = placed.where("blocks > 1")
    if large.isEmpty():
        return links
    classes = large.join(connected_components(links).withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    largest = (
        classes.groupBy("search_group", "component")
        .count()
        .groupBy("search_group")
        .agg(F.max_by("component", F.struct("count", "component")).alias("largest"))
    )
    outside = classes.join(largest, "search_group").where("component <> largest").drop("largest", "component").checkpoint()
    parts = outside.groupBy("search_group").agg(F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("parts"))
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    all_parts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    own = large.join(parts, "search_group").select("doc_id", "search_group", "block", all_parts)
    visiting = outside.join(parts, "search_group").select(
        "doc_id", "search_group", all_blocks, F.pmod(F.floor(spread / F.col("blocks")), "parts").cast("int").alias("other")
    )
    return links.unionAll(search_cells(docs, own.unionAll(visiting).distinct(), n_words, percent))


def jaccard_classes(
    docs: DataFrame, n_words: int = SHINGLE_WORDS, percent: int = PERCENT, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Class of every document under links of at least ``percent`` percent Jaccard similarity.

    ``docs`` needs a whole-number ``doc_id`` and ``text``; other columns are ignored.
    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest ``doc_id`` reachable through links.  Words are runs of bytes without white
    space, A-Z lower-cased.  A text with fewer than ``n_words`` words is one shingle.  NULL,
    empty and blank texts have no shingles and stand alone.  An empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    sets = distinct_sets(docs, n_words, percent).checkpoint()
    equal = sets.where("n_shingles > 0").groupBy("set", "set2", "n_shingles").agg(F.min("doc_id").alias("first_id"), F.max("size_class").alias("size_class"))
    groups = search_groups(docs, n_words, percent)
    as_member = F.array(F.xxhash64("set", "size_class"), F.xxhash64("set", F.col("size_class") - 1))
    members = equal.select(F.col("first_id").alias("doc_id"), "n_shingles", F.explode(as_member).alias("member")).join(groups, "member")
    classes = connected_components(search_links(docs, members.drop("member"), n_words, percent, block_shingles))
    named = equal.join(classes, F.col("first_id") == F.col("node"), "left").select(
        "set", "set2", "n_shingles", F.coalesce("component", "first_id").alias("component_id")
    )
    joined = sets.join(named, ["set", "set2", "n_shingles"], "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of ``documents`` that share at least 85% of their four-word shingles."""
    return jaccard_classes(read_table(spark, tables_dir, "documents"))
