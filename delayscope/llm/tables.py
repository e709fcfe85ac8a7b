"""Reading corpus tables and storing intermediate ones in the shared folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from delayscope.session import scratch_path


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The stored table `name` (documents, pages, embeddings, ...) of a corpus folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once to a fresh folder under the shared checkpoint folder and read
    it back, so later passes neither repeat the work nor depend on lost executors."""
    path = scratch_path(df.sparkSession, f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in `folder`, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
