"""The text jobs as queries over a folder of Parquet tables, each over its whole table.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html),
``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding). Vocabulary files are read
from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoseq.llm.decontamination import contaminated
from chronoseq.llm.extraction import main_text
from chronoseq.llm.grading import fit_grades, grade_text
from chronoseq.llm.jaccard import similar_documents
from chronoseq.llm.packing import pack_documents
from chronoseq.llm.rules import only_rule, passes, rule_ledger
from chronoseq.llm.sharding import shuffle_into_shards
from chronoseq.llm.simhash import near_copy_groups
from chronoseq.llm.token_count import token_count
from chronoseq.llm.token_ids import count_tokens, token_store_digest
from chronoseq.llm.url_rules import judge_urls
from chronoseq.llm.whitening import whiten
from chronoseq.sources.tables import table_path

#: A text whose chance of the best grade is lower is not selected.
LEAST_CHANCE = 0.5
CONTEXT_TOKENS = 1024
SHARDS = 8
END_ID = 2


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def text_grade() -> Column:
    """Grades of labelled documents: 0 toxic, 1 poor, 2 good; NULL unless both labels are there."""
    return (F.when(F.col("toxic").isNull() | F.col("quality").isNull(), None)
            .when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).otherwise(2))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return main_text(_table(spark, folder, "pages"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the context length."""
    text = F.coalesce("text", F.lit(""))
    counted = _table(spark, folder, "documents").select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), token_count(F.col("text"), tokenizer_file()).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, its chance of the best grade, and whether it is selected."""
    docs = _table(spark, folder, "documents")
    model = fit_grades(docs, _table(spark, folder, "labels"), text_grade())
    return (docs.select("doc_id", grade_text(F.col("text"), model).alias("g")).select("doc_id", "g.*")
            .withColumn("kept", F.col("best_grade_chance") >= LEAST_CHANCE))


def document_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to packed shard files and list what the files hold."""
    return token_store_digest(_table(spark, folder, "documents"), tokenizer_file(), END_ID)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document in training sequences of several permitted lengths."""
    return pack_documents(_table(spark, folder, "documents"), count_tokens(F.col("text"), tokenizer_file()))


def document_rule_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements and failed rules of every document, the verdict of the newest policy, and the rule that alone rejects it."""
    ledger = rule_ledger(_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "ledger.*")
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~passes("failed", 1)).alias("base_failed"), passes("failed").alias("kept"),
                         "n_lines", "failed", only_rule("failed").alias("only_rule"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The rule and verdict for every page's URL."""
    return judge_urls(_table(spark, folder, "pages").select("page_id", "url")).drop("url")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle all documents into shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = shuffle_into_shards(rows, SHARDS, ["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id of its group of near-copies."""
    groups = near_copy_groups(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding on the first four principal directions, with unit variance."""
    return whiten(_table(spark, folder, "embeddings"))


def shingle_components(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share nine tenths of their word shingles: set size and smallest linked id of every document."""
    return similar_documents(_table(spark, folder, "documents"))
