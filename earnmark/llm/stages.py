"""Corpus preparation stages. Each takes the previous stage's output and the data directory for labels."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark import files
from earnmark.llm import bpe, jaccard, mixing, pii, toxicity
from earnmark.llm.inputs import read_documents, read_labels, get_tokenizer_path
from earnmark.llm.queries import BPE_TOKENIZER, STANDARD_MIX, quality_weights
from earnmark.llm.steps import shuffle_cleanup
from earnmark.scratch import create_scratch_folder, scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels outside the held-out fold and drop the documents it flags."""
    train_labels = read_labels(spark, data_dir).filter(~toxicity.is_held_out())
    return toxicity.drop_toxic(docs, toxicity.train_toxicity(docs, train_labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one document from each group of near-duplicates."""
    return jaccard.drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`."""
    redacted = pii.redact_personal_data(docs)
    return redacted.withColumn("n_chars", F.char_length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source meets its target in the standard mix."""
    return mixing.mix_sources(
        docs, STANDARD_MIX, quality_weights(read_labels(spark, data_dir))
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each text as token `ids` and add the token count."""
    codec = bpe.BytePairCodec(get_tokenizer_path(BPE_TOKENIZER))
    encoded = bpe.encode_texts(docs, codec, keep=["doc_id", "lang", "source"])
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


def run_stages(
    spark: SparkSession,
    data_dir: str,
    stages: Sequence[tuple[str, Stage]],
    output_dir: str | None = None,
) -> DataFrame:
    """Run the named stages in order, writing each output as Parquet for the next stage to read.

    Results go to `<output_dir>/<number>-<name>`, which must not exist yet, or to a scratch directory.
    A stage's intermediate tables are deleted as soon as its output is written.
    """
    output_dir = output_dir or create_scratch_folder(spark, "corpus")
    docs = read_documents(spark, data_dir)
    for stage_number, (name, stage) in enumerate(stages, 1):
        output_path = files.join(output_dir, f"{stage_number}-{name}")
        with scratch_scope():
            result = stage(spark, docs, data_dir)
            with shuffle_cleanup(spark):
                result.write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs
