"""From raw documents to tokens: low quality, near copies, repeated text and benchmark passages go.

Each stage takes a session, the documents the stage before kept and the folder of
the tables, and returns documents with the same columns; the last adds the tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.llm.byte_bpe import encode_texts
from funnelkit.llm.decontaminate import find_benchmark_text
from funnelkit.llm.quality_trees import fit_quality, score_quality
from funnelkit.llm.queries import ACCEPTED, table, tokenizer_file
from funnelkit.llm.shared import written
from funnelkit.llm.simhash import simhash_groups
from funnelkit.llm.suffix_dedup import remove_repeated_text

REPEATED_BYTES = 250
"""Length from which a repeated string goes; passages of some fifty short words are hardly longer."""


def packed(docs: DataFrame) -> DataFrame:
    """The documents with all columns but id and text in one, so that no name clashes with an operator's."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("others"))


def unpacked(found: DataFrame, text: str, docs: DataFrame) -> DataFrame:
    """Documents with their old columns and the text of column ``text``; ``n_chars`` follows the text."""
    columns = {"doc_id": F.col("doc_id"), "text": F.col(text)} | {"n_chars": F.length(text).cast("bigint")}
    return found.select(*(columns.get(c, F.col(f"others.`{c}`")).alias(c) for c in docs.columns))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; empty and null texts are scored like others."""
    forest = fit_quality(docs, table(spark, sf_dir, "labels"))
    whole = docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    return score_quality(whole, forest, keep=["row"]).where(F.col("score") >= ACCEPTED).select("row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id; blank texts are a group too."""
    key = F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"))
    kept = simhash_groups(docs).where("keeper").select(F.struct(F.col("doc_id").alias("id"), "text_hash").alias("key"))
    whole = docs.select(key.alias("key"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    return whole.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings of ``REPEATED_BYTES`` and more that occur twice; a document of nothing else stays with an empty text."""
    return unpacked(remove_repeated_text(packed(docs), min_bytes=REPEATED_BYTES, keep=["others"]), "kept_text", docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the words that a document shares with benchmark items."""
    found = find_benchmark_text(packed(docs), table(spark, sf_dir, "benchmark"), with_text=True, keep=["others"])
    return unpacked(found, "clean_text", docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the remaining texts: the id, the number of tokens and the packed ids."""
    return encode_texts(docs, tokenizer_file()).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("quality classifier", keep_good),
    ("near copies", keep_one_of_near_copies),
    ("repeated text", cut_repeated_text),
    ("benchmark passages", cut_benchmark_passages),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's result is written before the next one reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
