"""The corpus pipeline: from raw documents to token ids of a clean, mixed corpus.

Each stage takes all documents that the stage before it kept.  What a stage
returns is written as Parquet to the cluster's shared folder and read back, so
a lost executor or a restart never repeats earlier stages' work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accesslens.llm import documents, line_dedup, mixing, sentencepiece_codec, simhash, toxicity

SHINGLE_WORDS = 4
MAX_BITS = 4


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the toxicity model rejects."""
    return toxicity.drop_toxic(docs, documents.read(spark, tables_dir, "labels"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that repeat, also with small changes, and keep their first occurrence."""
    return line_dedup.drop_repeated(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one(docs, SHINGLE_WORDS, MAX_BITS)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw the sources to their target weights; a document may be drawn up to three times."""
    return mixing.mix(docs)


def tokenised(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with its source."""
    model = sentencepiece_codec.read_model(spark)
    return sentencepiece_codec.encode(docs, model, ["doc_id", "source"])


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("mixing", mixed),
    ("tokens", tokenised),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = documents.read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = documents.stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
