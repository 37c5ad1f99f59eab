"""Helpers for reading corpus tables from a data directory and locating tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from earnmark import files
from earnmark.errors import MissingInputError
from earnmark.operators.sizing import repartition_for_parallelism


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return repartition_for_parallelism(
        spark.read.parquet(files.join(data_dir, "documents.parquet"))
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `quality` and `toxic` labels (0 or 1), which cover a subset of `doc_id`s."""
    return spark.read.parquet(files.join(data_dir, "labels.parquet"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: `vec_id` and `embedding`."""
    return spark.read.parquet(files.join(data_dir, "embeddings.parquet"))


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise MissingInputError(
            f"name the folder that holds {filename}, or set TOKENIZER_DIR"
        )
    return os.path.join(tokenizer_dir, filename)
