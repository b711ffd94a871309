"""Cleans a text corpus and packs it for training, stage by stage.

Each stage takes the session, what the stage before it kept and the folder of Parquet tables. All
but the last return rows with the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoseq.llm.decontamination import without_items
from chronoseq.llm.grading import fit_grades, grade_text
from chronoseq.llm.packing import pack_documents
from chronoseq.llm.queries import LEAST_CHANCE, text_grade, tokenizer_file
from chronoseq.llm.rules import passes, rule_ledger
from chronoseq.llm.simhash import near_copy_groups
from chronoseq.llm.token_ids import count_tokens
from chronoseq.session import new_output_dir
from chronoseq.sources.tables import table_path


def spare(docs: DataFrame, name: str) -> str:
    """A column name like ``name`` that the documents don't have."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the newest rule policy."""
    ledger = spare(docs, "_ledger")
    return rule_ledger(docs, ledger_col=ledger).where(passes(f"{ledger}.failed")).drop(ledger)


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that probably have the best grade: neither toxic nor poor."""
    model = fit_grades(docs, spark.read.parquet(table_path(sf_dir, "labels")), text_grade())
    grade = spare(docs, "_grade")
    graded = docs.withColumn(grade, grade_text(F.col("text"), model))
    return graded.where(F.col(f"{grade}.best_grade_chance") >= LEAST_CHANCE).drop(grade)


def near_copy_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies: that with the smallest id.

    Rows are stored with a number of their own, as ids may be missing or repeated."""
    folder = new_output_dir(spark, "numbered-documents")
    row = spare(docs, "_row")
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    groups = near_copy_groups(rows.select(F.struct("doc_id", F.col(row).alias("row")).alias("key"), "text"), id_col="key")
    first = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id.row").alias(row))
    return rows.join(first, row, "left_semi").drop(row)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark item."""
    return without_items(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents left in training sequences."""
    return pack_documents(docs, count_tokens(F.col("text"), tokenizer_file()))


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near-copy removal", near_copy_removal),
    ("benchmark decontamination", benchmark_decontamination),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        folder = new_output_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
