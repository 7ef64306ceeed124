"""Turn raw documents into a training mix, one table per stage.

Each stage takes ``(spark, docs, tables_dir)``, works on everything its predecessor kept and
returns a DataFrame with the columns of ``documents`` (the last adds the mix order).

Rows are judged one by one, also when ids are null or repeat.  Null and empty texts are clean and
unlike any other.  Other columns come through unchanged, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.llm import decontamination, line_dedup, mixing, ngram_join, toxicity
from pricewatch.llm.tables import Workspace, read_table


def _packed(docs: DataFrame) -> DataFrame:
    """Id and text, with all other columns in one, so that no name clashes with an operator's own."""
    others = F.struct(F.lit(True).alias("row"), *(F.col(c) for c in docs.columns if c not in ("doc_id", "text")))
    return docs.select("doc_id", "text", others.alias("others"))


def _unpacked(packed: DataFrame, docs: DataFrame) -> DataFrame:
    own = ("doc_id", "text")
    return packed.select(*(F.col(c) if c in own else F.col("others")[c].alias(c) for c in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = toxicity.learn(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return _unpacked(toxicity.score_documents(_packed(docs), model).where("score < 0.5"), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove passages that stand earlier in the corpus; documents left without text go."""
    cleaned = line_dedup.without_repeated_lines(_packed(docs))
    kept = cleaned.where((F.col("n_removed_lines") == 0) | (F.trim(F.translate("text", "\n", " ")) != ""))
    return _unpacked(kept, docs).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: the one with the smallest id, nulls last.

    Rows are told apart by id and text, so a text that shares its id with a copy stays.  Of rows
    that are equal in both, one stays.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("digest"))
    keyed = docs.select(key.alias("__key"), "*")
    groups = ngram_join.similar_documents(keyed, "__key", size=5, percent=80)
    copies = groups.groupBy("__key").agg(F.count(F.lit(1)).alias("rows"), F.min("component_id").alias("kept"))
    copies = copies.where("rows > 1 or kept <> __key")
    alone = keyed.join(copies, "__key", "left_anti")
    repeated = keyed.join(copies.where("kept = __key"), "__key", "left_semi").dropDuplicates(["__key"])
    return alone.unionAll(repeated).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.without_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put documents in training order, with small sources lifted."""
    return mixing.mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written and read again."""
    work = Workspace(spark, "corpus-pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = work.keep(stage(spark, docs, tables_dir), f"stage-{number}")
    return docs
