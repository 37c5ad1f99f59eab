"""Preprocess raw documents into a tokenized training data mix."""

import argparse

from pyspark.sql import DataFrame, SparkSession

from earnmark.llm import stages
from earnmark.session import build_session

PIPELINE_STAGES = [
    ("toxicity", stages.remove_toxic),
    ("near_duplicates", stages.remove_near_duplicates),
    ("personal_data", stages.redact),
    ("source_mix", stages.mix),
    ("bpe_encoding", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all pipeline stages on the documents in `sf_dir` and return the training mix as token IDs."""
    return stages.run_stages(spark, sf_dir, PIPELINE_STAGES, output_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the result of every stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.output)
