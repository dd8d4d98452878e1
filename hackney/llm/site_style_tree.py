"""Extract the main text of web pages with a style tree for each site.

The pages of one host share a template.  Merging their element trees gives the host's
style tree: a node for each path of tags and classes.  Over all pages that have a node,
entropy tells what the node is for:

* *content*: a text found on one page only is content, one found on all of them is
  template.  A text on ``c`` of ``m`` pages has the normalised entropy ``ln c / ln m``, and
  a node's content importance is one minus the mean over its texts;
* *presentation*: a node laid out differently from page to page holds written material;
  its importance is the normalised entropy of its layouts.

Branches that are unimportant in both respects leave every page of the host.  From what is
left go branches that their markup names an advert, a form or comments, unless the article
is in them, so a host with a single page is cleaned too.  A page never loses all its text to
the tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.llm.page_blocks import Block, main_blocks, page_blocks
from hackney.sources.tables import read_table
from hackney.sources.workspace import run_folder

LEAST_IMPORTANCE = 0.2
#: Importance a node starts from, as if one more page had shown it: the fewer pages have the node, the clearer they must be.
FIRST_IMPORTANCE = 0.5
PAGE, TEXT, LAYOUT = range(3)
FEATURES = pa.list_(pa.struct([("node", pa.int64()), ("kind", pa.int32()), ("feature", pa.int64())]))
#: Pages of a host whose longest blocks, this many, are equal show the same article and count as one.
ARTICLE_BLOCKS = 3


def node_features(blocks: list[Block]) -> set[tuple[int, int, int]]:
    """What a page says about the nodes of its site: (node, kind, feature)."""
    found = set()
    layouts: dict[int, list[int]] = {}
    for block in blocks:
        text = hash_text(block.text)
        for node in (block.node, block.parent):
            found |= {(node, PAGE, 0), (node, TEXT, text)}
        layouts.setdefault(block.parent, []).append(block.node)
    return found | {(node, LAYOUT, crc32(repr(nodes).encode())) for node, nodes in layouts.items()}


def article_hash(blocks: list[Block]) -> int:
    """Tells pages with different articles apart, whatever surrounds the articles."""
    return hash_text("\n".join(sorted({b.text for b in blocks}, key=lambda text: (-len(text), text))[:ARTICLE_BLOCKS]))


def hash_text(text: str) -> int:
    data = text.encode("utf-8", "replace")
    return crc32(data) << 31 | crc32(data[::-1]) >> 1


def unimportant_nodes(pages: DataFrame) -> DataFrame:
    """``host`` and its ``nodes`` that hold template rather than content; needs ``host`` and ``html``."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple[str, int], list[tuple[int, int, int]]] = {}
            for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                blocks = page_blocks(html or "")[0]
                page, key = sorted(node_features(blocks)), (host, article_hash(blocks))
                found[key] = min(found.get(key, page), page)
            hosts, articles = zip(*found) if found else ((), ())
            features = [[dict(zip(("node", "kind", "feature"), f)) for f in page] for page in found.values()]
            columns = [pa.array(hosts, pa.string()), pa.array(articles, pa.int64()), pa.array(features, FEATURES)]
            yield pa.RecordBatch.from_arrays(columns, names=["host", "article", "features"])

    schema = "host string, article long, features array<struct<node: long, kind: int, feature: long>>"
    seen = pages.select("host", "html").mapInArrow(features, schema).groupBy("host", "article").agg(F.min("features").alias("features"))
    counted = seen.select("host", F.explode("features").alias("f")).groupBy("host", "f.node", "f.kind", "f.feature").agg(F.count("*").alias("c"))
    m = F.max(F.when(F.col("kind") == PAGE, F.col("c")))
    most = F.log(F.greatest(m, F.lit(2)))  # a node on one page is not judged
    content = 1 - F.avg(F.when(F.col("kind") == TEXT, F.log("c"))) / most
    layouts = F.when(F.col("kind") == LAYOUT, F.col("c"))
    layout = F.coalesce(F.log(m) - F.sum(layouts * F.log(layouts)) / m, F.lit(0.0)) / most
    nodes = counted.groupBy("host", "node").agg(m.alias("m"), content.alias("content"), layout.alias("layout"))
    importance = (F.col("m") * F.greatest("content", "layout") + FIRST_IMPORTANCE) / (F.col("m") + 1)
    poor = nodes.where((F.col("m") > 1) & (importance < LEAST_IMPORTANCE))
    return poor.groupBy("host").agg(F.collect_list("node").alias("nodes"))


def main_texts(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text``, one line per block.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.  NULL or
    empty pages, and pages without main text, give an empty text.  Pages without a URL
    count as one site.  Repeated rows are kept.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    sited = pages.select("page_id", "url", host.alias("host"), "html")
    folder = folder or run_folder(pages.sparkSession, "style-tree")
    unimportant_nodes(sited).write.parquet(folder)
    # stored, the table's size is known: Spark sends it to all tasks if it is small and else joins by host
    poor = pages.sparkSession.read.schema("host string, nodes array<long>").parquet(folder)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, nodes in zip(batch.column("html").to_pylist(), batch.column("nodes").to_pylist()):
                blocks, around = page_blocks(html or "")
                template = set(nodes or ())
                kept = [b for b in blocks if b.node not in template and b.parent not in template]
                texts.append("\n".join(b.text for b in main_blocks(kept, around) or main_blocks(blocks, around)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, type=pa.string())], names=["page_id", "url", "text"]
            )

    return sited.join(poor, "host", "left").select("page_id", "url", "html", "nodes").mapInArrow(extract, "page_id long, url string, text string")


def extracted_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all ``pages`` with its length in characters."""
    return main_texts(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
