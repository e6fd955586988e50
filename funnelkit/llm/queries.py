"""The operators applied to whole tables, with the digests that make results easy to compare.

Each function takes a session and the folder that holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.llm.byte_bpe import encode_texts
from funnelkit.llm.decontaminate import find_benchmark_text
from funnelkit.llm.embeddings import embedding_groups
from funnelkit.llm.html_text import extract_text
from funnelkit.llm.language_net import find_language, fit_language
from funnelkit.llm.quality_trees import fit_quality, score_quality
from funnelkit.llm.simhash import simhash_groups
from funnelkit.llm.suffix_dedup import remove_repeated_text
from funnelkit.llm.token_alignment import align_tokens
from funnelkit.sources.tables import table_path

ACCEPTED = 0.3
"""Score from which a text counts as good."""


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def digest(column: str) -> Column:
    return F.sha2(F.col(column).cast("binary"), 256)


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how much of it strings of 400 bytes that occur twice cover, and a digest of the rest."""
    return remove_repeated_text(table(spark, folder, "documents")).select("doc_id", "n_bytes", "n_removed", "n_spans", digest("kept").alias("kept_sha256"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its number of tokens and digests of the tokens and of the text they decode to."""
    return encode_texts(table(spark, folder, "documents"), tokenizer_file()).select("doc_id", "n_tokens", digest("ids").alias("ids_sha256"), digest("decoded").alias("decoded_sha256"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its SimHash and the group of near copies it belongs to."""
    return simhash_groups(table(spark, folder, "documents")).select("doc_id", "fingerprint", "component_id")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its quality score; a fifth of the labels, by a hash of the id, is held out from training."""
    docs = table(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    forest = fit_quality(docs, table(spark, folder, "labels"), training=~held_out)
    return score_quality(docs, forest).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the words it shares with benchmark items in windows of ten words, and which items these are."""
    found = find_benchmark_text(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    items = F.array_join("items", ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"), F.sha2(items, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: its main text and how long it is."""
    return extract_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector: its links to near copies with the same label and the group they form."""
    return embedding_groups(table(spark, folder, "embeddings"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its language; a third of the documents, by a hash of the id, is held out from training."""
    docs = table(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    return find_language(docs, fit_language(docs, training=~held_out)).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def token_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how the tokens of two tokenizers align, how common their links are and a digest of the groups."""
    found = align_tokens(table(spark, folder, "documents"), tokenizer_file(), tokenizer_file("piece_bpe_32k.model"))
    return found.withColumn("groups_sha256", F.when(F.col("n_a") > 0, digest("groups")).otherwise("")).drop("groups")
