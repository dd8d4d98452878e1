"""Drop lines that many documents share, such as notices, menus and licence texts.

Every line gets a key: the line without white space at its ends, A-Z lower-cased.  A
key of at least ``least_chars`` characters that occurs in at least ``least_documents``
documents stays only in the document with the smallest id; all other documents lose
their lines with that key.

Only built-in Spark expressions are used.  Keys travel as 128-bit hashes, never as text:

1. Hashes are grouped to count distinct documents and to find the first one.  Partial
   aggregates in every map task keep a line that all documents share small.
2. The lines are matched with the repeated hashes.  The documents of a hash are dealt
   over ``DEALS`` groups, and the match is by hash and group, so no single line
   gathers in one task, however common it is.
3. The positions to drop, one small array a document, are joined to the texts, which
   are shuffled this once and put together again by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.sources.tables import read_table

LEAST_CHARS = 10
LEAST_DOCUMENTS = 2
#: Groups that the documents of a line are dealt over; one bit each of a 64-bit number.
DEALS = 63

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """A-Z lower-cased, all other characters as they are."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def split_lines(text: Column) -> Column:
    """The lines of a text; an empty or NULL text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_keys(docs: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """One row per line that is long enough to count: document, version of its text, position and hashed key."""
    key = F.btrim("line", F.lit(_WHITE_SPACE))
    lines = docs.select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(split_lines(ascii_lower(F.col("text")))).alias("position", "line"))
    return lines.select("doc_id", "version", "position", key.alias("key")).where(F.char_length("key") >= least_chars).select(
        "doc_id",
        "version",
        "position",
        F.xxhash64("key").alias("hash"),
        F.xxhash64(F.lit(1), "key").alias("hash2"),
        F.pmod(F.xxhash64("doc_id"), F.lit(DEALS)).cast("int").alias("deal"),
    )


def repeated_keys(keys: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Hashes found in enough documents: the first document, and one row for every deal that holds some."""
    counted = keys.groupBy("hash", "hash2").agg(
        F.count_distinct("doc_id").alias("n_documents"),
        F.min("doc_id").alias("first_id"),
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), "deal")).alias("deals"),
    )
    deals = F.filter(F.sequence(F.lit(0), F.lit(DEALS - 1)), lambda deal: F.getbit("deals", deal) == 1)
    return counted.where(F.col("n_documents") >= least_documents).select("hash", "hash2", "first_id", F.explode(deals).alias("deal"))


def drop_repeated_lines(docs: DataFrame, least_chars: int = LEAST_CHARS, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Texts without the lines that an earlier document holds: ``doc_id``, ``text``, ``n_lines``, ``n_dropped``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  There is one
    result row per input row.  ``n_lines`` counts the lines before dropping.  NULL and
    empty texts are one empty line and stay so.  A text that loses all lines is empty.
    Rows that share an id count as one document.  Rows without an id count towards no
    line and keep all of theirs.  An empty table gives no rows.
    """
    keys = line_keys(docs, least_chars)
    dropped = (
        keys.join(repeated_keys(keys, least_documents), ["hash", "hash2", "deal"])
        .where("doc_id <> first_id")
        .groupBy(F.col("doc_id").alias("id"), "version")
        .agg(F.collect_set("position").alias("dropped"))
    )
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_version"))
    joined = texts.join(dropped, (F.col("doc_id") == F.col("id")) & (F.col("text_version") == F.col("version")), "left")
    lines = joined.select("doc_id", split_lines(F.col("text")).alias("lines"), F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    text = F.when(F.size("dropped") == 0, F.array_join("lines", "\n")).otherwise(
        F.array_join(F.transform(kept, lambda position: F.get("lines", position)), "\n")
    )
    return lines.select(
        "doc_id", text.alias("text"), F.size("lines").cast("long").alias("n_lines"), F.size("dropped").cast("long").alias("n_dropped")
    )


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of ``documents``: its lines, those dropped, and a checksum of the text that is left."""
    docs = drop_repeated_lines(read_table(spark, tables_dir, "documents"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


DEDUPLICATED_LINES_SQL = """
WITH lines AS (
  SELECT doc_id, position, line,
         translate(regexp_replace(regexp_replace(line, '^[ \\t\\n\\x0B\\f\\r]+', ''), '[ \\t\\n\\x0B\\f\\r]+$', ''),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
        FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents))
),
repeated AS (
  SELECT key, min(doc_id) AS first_id FROM lines WHERE length(key) >= 10 GROUP BY key HAVING count(DISTINCT doc_id) >= 2
),
marked AS (
  SELECT lines.*, coalesce(lines.doc_id <> repeated.first_id, false) AS dropped FROM lines LEFT JOIN repeated USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (WHERE NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
