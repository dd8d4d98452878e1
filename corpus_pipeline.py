"""Prepare a document table for language-model training, stage by stage.

Each stage takes the session, the documents that the stage before kept, and the folder of
the input tables, and returns a DataFrame.  ``run`` writes every stage's result as Parquet
and reads it back, so a lost executor never costs more than the stage at work.  All
stages but the last return the columns of ``documents``.

``doc_id`` names a document in every decision.  Rows without one therefore leave with the
first stage.  If several rows share an id, they are kept or dropped together by the first
stage, and only the one whose text comes first in order stays after near copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.llm.importance_resampling import resample
from hackney.llm.jaccard_join import jaccard_classes
from hackney.llm.packing import pack
from hackney.llm.pii_spans import mask_private_spans
from hackney.llm.source_mix import mix_sources
from hackney.llm.token_ids import read_definition, tokenizer_file
from hackney.sources.tables import read_table
from hackney.sources.workspace import run_folder

#: Near copies share this percentage of their five-word shingles.
COPY_WORDS, COPY_PERCENT = 5, 80


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that do not read like those labelled as good."""
    decided = resample(docs, read_table(spark, tables_dir, "labels").where("quality = 1"))
    return docs.join(decided.where("kept").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every class of copies and near copies."""
    classes = jaccard_classes(docs, n_words=COPY_WORDS, percent=COPY_PERCENT)
    first = classes.where("doc_id = component_id").select("doc_id")
    others = [c for c in docs.columns if c != "doc_id"]
    row = F.min(F.struct("text", *(c for c in others if c != "text"))).alias("row")
    kept = docs.join(first, "doc_id", "left_semi").groupBy("doc_id").agg(row)
    return kept.select("doc_id", *(f"row.{c}" for c in others)).select(*docs.columns)


def mask_private_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data and secrets by their kind, and count characters anew."""
    masked = mask_private_spans(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def even_out_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sample documents so that no source, language or topic dominates."""
    return mix_sources(docs).where("kept").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into training sequences."""
    return pack(docs, read_definition(tokenizer_file()))


STAGES = [
    ("quality classifier", keep_good_text),
    ("near copies", keep_one_of_each),
    ("private data", mask_private_data),
    ("source mix", even_out_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the pieces of the packed sequences."""
    docs = read_table(spark, tables_dir, "documents")
    folder = run_folder(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
