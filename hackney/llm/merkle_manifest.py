"""Digests that prove what a dataset holds: one Merkle tree per group of rows, and one tree over all groups.

A row's digest covers all of its fields.  In each group the rows are put in order, and
every two neighbours become one node, level by level, until one digest is left: the
group's.  The groups' digests form a tree of the same kind, whose top is the digest of
the whole dataset.  Whoever knows that top can check a single row with the few sibling
digests on its way up (``steps``), without the other rows.

No group of rows passes through one task.  Places come from range partitions and their
prefix sums.  The tree is then built in tiers of blocks of ``2 ** BLOCK_LEVELS``
neighbours.  Inside a block, the binary digits of the place are grouped away one after
another, and each grouping nests the structs of two children in their parent.  All these
groupings keep the partitioning by block, so a tier shuffles once.  On the way back, one
expression walks the nested structs of a block and gives every row its siblings.  Only
whole blocks are joined with the steps above them, never single rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hackney.sources.tables import read_table
from hackney.sources.workspace import checkpoint_root

#: Levels of one block: 256 rows or nodes, some 100 KB with all their digests.
BLOCK_LEVELS = 8

_STEPS = "array<struct<left: string, right: string>>"


def row_digest(*fields: str | Column) -> Column:
    """SHA-256 over all fields: ``-`` for NULL, else the length in UTF-8 bytes, a colon and the value."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(digest: str | Column, steps: str | Column) -> Column:
    """The digest at the top that follows from a row's digest and its steps."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(steps, start, lambda own, step: F.sha2(F.concat(step["left"], own, step["right"]), 256))


def sibling_digests(steps: str | Column) -> Column:
    """All sibling digests of a row in one text, from the lowest level up and from left to right."""
    return F.array_join(F.transform(steps, lambda step: F.concat(step["left"], step["right"])), "")


def in_places(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Number the nodes of each tree from 0 in the given order: adds ``place`` and ``size``, the tree's nodes.

    Equal neighbours under ``order`` may swap, which changes no digest when ``order`` ends with it.
    """
    ranged = nodes.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()).checkpoint()
    inside = ranged.withColumn("row", F.row_number().over(Window.partitionBy("part", "tree").orderBy(*order)) - 1)
    tree = Window.partitionBy("tree")
    starts = (  # one row for each range partition and tree that meet
        ranged.groupBy("tree", "part")
        .count()
        .withColumn("start", F.sum("count").over(tree.orderBy("part")) - F.col("count"))
        .withColumn("size", F.sum("count").over(tree))
        .select(F.col("tree").alias("start_tree"), F.col("part").alias("start_part"), "start", "size")
    )
    here = F.col("tree").eqNullSafe(F.col("start_tree")) & (F.col("part") == F.col("start_part"))
    placed = inside.join(starts, here).withColumn("place", F.col("start") + F.col("row"))
    return placed.select("tree", "place", "size", "digest", "item")


def rolled_up(nodes: DataFrame, levels: int = BLOCK_LEVELS) -> DataFrame:
    """One row for each block of ``2 ** levels`` neighbours: its digest and, nested under ``below``, all nodes in it."""
    digits = [f"digit{level}" for level in range(levels)]
    rows = nodes.select(
        "tree",
        F.shiftright("place", levels).alias("block"),
        "size",
        *[F.shiftright("place", level).bitwiseAND(F.lit(1)).alias(digit) for level, digit in enumerate(digits)],
        "digest",
        F.col("item").alias("below"),
    ).repartition("tree", "block")
    for level, digit in enumerate(digits):
        pair = F.sort_array(F.collect_list(F.struct(digit, "digest", "below")))
        rows = rows.groupBy("tree", "block", "size", *digits[level + 1 :]).agg(pair.alias("below"))
        joined = F.sha2(F.array_join(F.col("below")["digest"], ""), 256)
        rows = rows.withColumn("digest", F.when(F.col("size") > 2**level, joined).otherwise(F.col("below")[0]["digest"]))
    return rows


def with_steps(blocks: DataFrame, levels: int = BLOCK_LEVELS) -> DataFrame:
    """Take blocks apart again: each ``item`` with its ``steps`` to the top; ``blocks`` brings the steps above the block."""

    def walk(pair: Column, level: int, above: Column) -> Column:
        digests = pair["digest"]

        def child(node: Column, place: Column) -> Column:
            step = F.struct(
                F.array_join(F.slice(digests, F.lit(1), place), "").alias("left"),
                F.array_join(F.slice(digests, place + 2, F.lit(1)), "").alias("right"),
            )
            steps = F.when(F.col("size") > 2**level, F.concat(F.array(step), above)).otherwise(above)
            if level:
                return walk(node["below"], level - 1, steps)
            return F.struct(node["below"].alias("item"), steps.alias("steps"))

        nodes = F.transform(pair, child)
        return F.flatten(nodes) if level else nodes

    rows = F.explode(walk(F.col("below"), levels - 1, F.col("steps"))).alias("row")
    return blocks.select("tree", "top", rows).select("tree", "top", "row.item", "row.steps")


def tiers_of(placed: DataFrame, levels: int = BLOCK_LEVELS) -> list[DataFrame]:
    """Blocks of the given nodes, blocks of those blocks and so on, until every tree fits one block."""
    tiers = [rolled_up(placed, levels).checkpoint()]
    while not tiers[-1].where(F.col("size") > 2**levels).isEmpty():
        size = F.shiftright(F.col("size") - 1, levels) + 1
        nodes = tiers[-1].select("tree", F.col("block").alias("place"), size.alias("size"), "digest", F.struct("block").alias("item"))
        tiers.append(rolled_up(nodes, levels).checkpoint())
    return tiers


def way_down(tiers: list[DataFrame], tops: DataFrame, levels: int = BLOCK_LEVELS) -> DataFrame:
    """The lowest nodes of all tiers with their steps; ``tops`` has the ``steps`` above each whole ``tree``, and its ``top``."""
    above = tops.withColumn("block", F.lit(0).cast("long"))
    for tier in reversed(tiers[1:]):
        rows = with_steps(tier.drop("digest").join(above, ["tree", "block"]), levels)
        above = rows.select("tree", "item.block", "steps", "top")
    return with_steps(tiers[0].drop("digest").join(above, ["tree", "block"]), levels)


def manifest(
    rows: DataFrame, digest: Column, group: str, order: str, carried: Sequence[Column] = (), levels: int = BLOCK_LEVELS
) -> DataFrame:
    """One row per row of ``rows``: ``order``, ``leaf``, ``subroot``, ``root``, ``steps`` and the ``carried`` columns.

    ``digest`` gives a row's own digest, for instance ``row_digest`` of its fields.  Rows
    of each ``group`` value ascend by ``order``, NULL first, equal ones by digest; the
    groups ascend by their value, NULL first.  A lone row's digest is its group's.
    ``steps`` lists the digests to the left and right at each level (empty where there
    are none); ``folded`` leads from a row's digest through them to ``root``.  Repeated
    rows are leaves of their own.  An empty table gives no rows.
    """
    checkpoint_root(rows.sparkSession)
    # a struct around the group makes NULL a value like any other, also in joins
    leaves = rows.select(F.struct(F.col(group).alias("name")).alias("tree"), F.col(order).alias("key"), digest.alias("digest"), *carried)
    names = leaves.columns[3:]
    leaves = leaves.checkpoint()  # small rows: the range partitions below must not read the texts again
    nodes = leaves.select("tree", "key", "digest", F.struct("key", F.col("digest").alias("leaf"), *names).alias("item"))
    tiers = tiers_of(in_places(nodes, ["key", "digest"]), levels)

    groups = tiers[-1].select(
        F.struct(F.lit("all").alias("name")).alias("tree"),
        F.col("tree").alias("group"),
        "digest",
        F.struct(F.col("tree").alias("group"), F.col("digest").alias("subroot")).alias("item"),
    )
    group_tiers = tiers_of(in_places(groups, ["group"]), levels)
    whole = group_tiers[-1].select("tree", F.array().cast(_STEPS).alias("steps"), F.col("digest").alias("top"))
    tops = way_down(group_tiers, whole, levels).select(
        F.col("item.group").alias("tree"), "steps", F.struct("item.subroot", F.col("top").alias("root")).alias("top")
    )
    found = way_down(tiers, tops, levels)
    return found.select(
        F.col("item.key").alias(order), "item.leaf", "top.subroot", "top.root", "steps", *[f"item.{name}" for name in names]
    )


def proven_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of ``documents`` by language, and whether each row still fits it after some lengths were altered.

    ``n_chars`` grows by one where 7 divides the CRC-32 of the id, as a stored row might change unnoticed;
    such rows must fail (``verified``) while all others pass.
    """
    docs = read_table(spark, tables_dir, "documents")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    longer = row_digest("doc_id", "source", "lang", F.try_add("n_chars", F.lit(1)), "text")
    found = manifest(
        docs,
        row_digest("doc_id", "source", "lang", "n_chars", "text"),
        group="lang",
        order="doc_id",
        carried=[F.when(altered, longer).alias("altered_leaf")],
    )
    top = folded(F.coalesce("altered_leaf", "leaf"), "steps")
    checked = found.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(sibling_digests("steps"), 256).alias("proof_sha256"), top.alias("folded_root")
    )
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
