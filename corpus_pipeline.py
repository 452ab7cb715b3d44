"""Prepare a document corpus for language-model training, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame that is
written as Parquet and read again as the next stage's documents. All stages
but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalwise.llm.components import stored
from petalwise.llm.language import UNDETERMINED, language_of, train_language_model
from petalwise.llm.mixing import mix_sources
from petalwise.llm.secrets import redact_secrets
from petalwise.llm.shingles import link_documents
from petalwise.llm.tokens import encode_documents, read_ranks
from petalwise.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language (null text or no letters); fill missing labels."""
    language = language_of(train_language_model(docs), "text")["lang_pred"]
    known = docs.select(F.struct("*").alias("row"), language.alias("found")).where(F.col("found") != UNDETERMINED)
    return known.select(
        *[F.coalesce("row.lang", "found").alias("lang") if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns]
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, one with the smallest id, of each group of near copies.

    Rows are told apart by id and text, so different texts under one id are judged each by itself.
    """
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("key"))
    groups = link_documents(keyed.select(F.col("key").alias("doc_id"), "row.text"))
    placed = stored(groups.groupBy(F.col("doc_id").alias("key")).agg(F.min("component_id").alias("group"), F.count("*").alias("rows")), "groups")
    named = placed.join(keyed.select("key", "row.doc_id"), "key").groupBy("group").agg(F.min(F.struct("doc_id", "key")).alias("kept"))
    kept = stored(placed.join(named.select(F.col("kept.key").alias("key")), "key", "left_semi"), "kept")
    once = keyed.join(kept.where("rows = 1"), "key", "left_semi")
    repeated = keyed.join(kept.where("rows > 1"), "key", "left_semi")
    return once.select("row.*").union(repeated.select("row.*").dropDuplicates(["doc_id", "text"]))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a marker."""
    clean = docs.withColumn("text", redact_secrets("text"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def interleave_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Order the corpus so that every stretch of it holds the sources at their target weights."""
    return mix_sources(docs).repartitionByRange("slot").sortWithinPartitions("slot", "place").select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document; documents of a block stay together and in order."""
    return encode_documents(docs, read_ranks()).select(
        "doc_id", F.expr("cast(length(ids) div 4 as bigint)").alias("n_tokens"), "ids"
    )


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", remove_secrets),
    ("mixture", interleave_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the tokenised corpus."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
