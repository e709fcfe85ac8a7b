"""From raw documents to packed training sequences.

Documents that break quality rules go first, then all but one of each group of near
duplicates; personal data is masked, and what is left is packed into sequences. Each
stage takes (spark, docs, tables_dir) and returns a DataFrame; run() stores every
result and gives it to the next stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.llm.host_quality import keep_good_documents
from delayscope.llm.packing import pack_documents
from delayscope.llm.personal_data import redact_documents
from delayscope.llm.similarity_join import drop_near_duplicates
from delayscope.llm.tables import corpus_table, stored, tokenizer_file


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that break no quality rule and come from a host that isn't blocked."""
    return keep_good_documents(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of exact and near copies."""
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with personal data masked in their texts and n_chars to match."""
    masked = redact_documents(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_quality),
    ("near duplicates", one_of_each),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = corpus_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
