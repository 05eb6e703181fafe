"""The operators applied to the stored tables, each returning its full result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidmart.llm import (
    decontaminate, html_text, likelihood, line_dedup, packing, quality, resampling, sharding, simhash, token_counts,
)
from vidmart.llm import personal_data as personal
from vidmart.llm.common import read_table, tokenizer_file
from vidmart.session import new_run_dir


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those inside a benchmark passage, and which benchmark items they come from."""
    found = decontaminate.benchmark_matches(read_table(spark, data_dir, "documents"),
                                            read_table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.filter("matches.item_id", lambda i: i.isNotNull())))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "matches")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes, tokens, and whether it is longer than 1,024 tokens."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence of 4,096 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the line runs that an earlier document, or an earlier place in it, already has."""
    return line_dedup.dedup_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: SimHash fingerprint and the smallest document id that near-duplicate links lead to."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: what the quality rules count, which rules it breaks, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = quality.quality_verdicts(docs, language_col="lang")
    base_failed = F.arrays_overlap("failed_rules", F.array(*map(F.lit, quality.BASE_RULES)))
    return found.select("doc_id", "counts.*", base_failed.alias("base_failed"),
                        (F.size("failed_rules") == 0).alias("kept"), "failed_rules")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per web page: its main text without the site's template, and how long it is."""
    found = html_text.main_texts(read_table(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how much personal data of each kind it holds, and where."""
    found = personal.personal_spans(read_table(spark, data_dir, "documents"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("exact", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    every = personal.by_kind(F.concat("exact", "learned"))
    return found.select(
        "doc_id", *map(count, personal.KINDS),
        F.sha2(joined(F.col("exact")), 256).alias("base_sha256"), joined(every).alias("spans"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its log10 probability under word counts alone and under the subword lattice.

    A tenth of the documents, picked by a checksum of the id, is held out of the counts.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.encode(F.col("doc_id").cast("string"), "utf-8")) % 10 == 0
    return likelihood.document_likelihoods(docs.withColumn("held_out", held_out), tokenizer_file("piece_bpe_32k.model"),
                                           language_col="lang")


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how much it looks like the benchmark, its score, and its rank if it is among those drawn."""
    return resampling.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def run_digests(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per row: number of periodic runs, the longest one, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    text = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[c].cast("string") for c in (
        "start", "length", "period"))), F.lit("\n")))
    words = F.trim(F.regexp_replace(F.coalesce("collapsed", F.lit("")), "[\t-\r ]+", " "))
    return found.select("*", longest.alias("longest")).select(
        id_col, F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(text, ""), 256).alias("runs_sha256"), F.sha2(words, 256).alias("collapsed_sha256"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its place in eight written shards of nearly equal bytes."""
    docs, path = read_table(spark, data_dir, "documents"), new_run_dir(spark, "shards")
    sharding.write_shards(docs, path)
    return sharding.read_shards(spark, path, docs.schema).select(
        "doc_id", sharding.text_bytes().alias("size"), F.crc32(F.encode(F.coalesce("text", F.lit("")), "utf-8"))
        .alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
