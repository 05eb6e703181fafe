"""From crawled documents to packed training sequences.

    from corpus_pipeline import run
    run(spark, "/path/to/tables")      # documents.parquet and benchmark.parquet

Each stage works on what the one before it kept, written as Parquet in between.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidmart.llm import decontaminate, line_dedup, packing, quality, simhash
from vidmart.llm.common import read_table, stored, tokenizer_file


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that break none of the quality rules."""
    return quality.drop_low_quality(docs, language_col="lang")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without line runs that stand earlier in the corpus; one that loses all its words goes."""
    found = line_dedup.dedup_lines(docs)
    found = found.where((F.col("lines_removed") == 0) | F.col("text").rlike("[^ \\t-\\r]"))
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each piece of each remaining document with its place in a training sequence."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("line deduplication", without_repeated_lines),
    ("near-duplicates", one_of_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stage(spark, docs, sf_dir)
        if number < len(STAGES):
            docs = stored(docs, f"corpus-stage-{number}")
    return docs
