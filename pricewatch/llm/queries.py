"""One ``(spark, tables_dir)`` entry point per operation, with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.llm import (
    collocations,
    decontamination,
    embedding_dedup,
    fill_in_middle,
    html_text,
    license_scan,
    line_dedup,
    mixing,
    ngram_join,
    packing,
    passage_dedup,
    token_counts,
    toxicity,
)
from pricewatch.llm.tables import Workspace, read_table


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur more than once."""
    found = passage_dedup.without_repeats(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score, with the labelled examples that led to it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.learn(docs, read_table(spark, tables_dir, "labels"))
    scored = toxicity.score_documents(docs, model)
    return scored.select(
        "doc_id",
        toxicity.held_out("doc_id").alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "evidence",
    )


MAX_TOKENS = 2048


def token_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document and whether it exceeds a context of ``MAX_TOKENS``.

    Each run keeps its counts in a new table, so its result never depends on earlier runs.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    cache = os.path.join(Workspace(spark, "token-counts").path, "counts")
    counted = token_counts.count_tokens(docs, tokenizer, cache, blank_separated=True)
    return counted.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copies among the vectors of each label, at a cosine of 0.93 or more."""
    return embedding_dedup.near_duplicates(read_table(spark, tables_dir, "embeddings"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_text(read_table(spark, tables_dir, "pages"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices found in every document."""
    return license_scan.find_licenses(read_table(spark, tables_dir, "documents"))


def repeated_lines_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that repeat an earlier passage of three or more lines."""
    return line_dedup.without_repeated_lines(read_table(spark, tables_dir, "documents"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents in training order, drawn from sources by the square root of their size."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"))


def ngram_jaccard_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped by 3-word shingle sets that are at least 90% similar."""
    docs = read_table(spark, tables_dir, "documents")
    return ngram_join.similar_documents(docs, size=3, percent=90)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document lies inside passages of the benchmark."""
    docs, items = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    found = decontamination.contamination(docs, items)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def fill_in_middle_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nine in ten documents rearranged for filling in the middle, and whether each can be restored."""
    done = fill_in_middle.fill_in_middle(read_table(spark, tables_dir, "documents"))
    restored = fill_in_middle.restored_text(F.col("output"), F.col("form"))
    return done.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of ``MAX_TOKENS`` tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer, MAX_TOKENS)


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest fixed phrases of each language."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"))
