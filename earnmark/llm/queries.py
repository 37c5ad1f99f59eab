"""Queries that apply the corpus operators to the tables in a data directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark.llm import bpe, licenses, mixing, pii, sharding, toxicity
from earnmark.llm.embedding_dedup import find_near_duplicate_vectors
from earnmark.llm.inputs import (
    read_documents,
    read_embeddings,
    read_labels,
    get_tokenizer_path,
)
from earnmark.llm.jaccard import JaccardJoin
from earnmark.llm.neighbour_search import NeighbourIndex
from earnmark.llm.pii_mentions import KINDS
from earnmark.llm.steps import materialize_step
from earnmark.llm.token_counts import UnigramModel, count_tokens
from earnmark.scratch import create_scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
BPE_TOKENIZER = "word_bpe_49k.json"
STANDARD_MIX = mixing.MixConfig(
    mixing.cyclic_weights([3, 1, 2]), volume=1.5, max_epochs=2
)


def quality_weights(labels: DataFrame) -> DataFrame:
    """Return sampling weights: high-quality documents get twice the weight of unlabelled ones, low-quality ones half."""
    weight = F.when(F.col("quality") == 1, 2.0).when(F.col("quality") == 0, 0.5)
    return labels.select("doc_id", weight.alias("weight"))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's most likely SentencePiece segmentation."""
    model = UnigramModel(get_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return count_tokens(
        read_documents(spark, data_dir), model, keep=["doc_id", "lang", "source"]
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document, along with its source's target."""
    weights = quality_weights(read_labels(spark, data_dir))
    plan = mixing.plan_mix(read_documents(spark, data_dir), STANDARD_MIX, weights)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document; return its token count and digests of both results."""
    codec = bpe.BytePairCodec(get_tokenizer_path(BPE_TOKENIZER, tokenizer_dir))
    return bpe.round_trip(
        read_documents(spark, data_dir), codec, keep=["doc_id"]
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses that each document names or quotes, and the similarity of its closest match."""

    def format_labels(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(spans["label"])), ",")

    name_spans = F.filter("spans", lambda span: span["is_name"])
    return licenses.scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(name_spans).cast("long").alias("n_base"),
        F.array_min(name_spans["first_word"]).alias("first_word"),
        F.array_max(name_spans["first_word"]).alias("last_word"),
        format_labels(name_spans).alias("base_labels"),
        format_labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max("spans.similarity"), F.lit(0.0)).alias("score"),
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, shards: int = 24, map_dir: str | None = None
) -> DataFrame:
    """Save a slot map that balances shards by byte size; return each document's shard and its position in it."""
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    docs_with_size = sharding.add_size_and_text_hash(read_documents(spark, data_dir))
    records = materialize_step(
        docs_with_size.select("doc_id", "size", "text_group", checksum)
    )
    map_store = sharding.SlotMapStore(
        spark, map_dir or create_scratch_folder(spark, "slot-maps")
    )
    map_store.save(sharding.build_slot_map(records, shards))
    return sharding.add_shard_positions(
        sharding.assign_shards(records, map_store.load())
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 5-word shingle count and its near-duplicate group at a Jaccard threshold of 0.75."""
    groups = JaccardJoin.of(read_documents(spark, data_dir)).groups()
    return groups.select("doc_id", F.col("size").alias("n_shingles"), "component_id")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans in each document, plus per-kind counts and a digest of the rule-based ones."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_rule_spans(kind: str) -> Column:
        return (
            F.size(F.filter(rule_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    rule_spans = F.filter("spans", lambda span: span["by_rule"])
    return pii.find_personal_data(read_documents(spark, data_dir)).spans.select(
        "doc_id",
        *map(count_rule_spans, KINDS),
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and group at a cosine threshold of 0.9, and whether to keep it."""
    return find_near_duplicate_vectors(read_embeddings(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the held-out fold."""
    docs = read_documents(spark, data_dir)
    model = toxicity.train_toxicity(
        docs, read_labels(spark, data_dir).filter(~toxicity.is_held_out())
    )
    return toxicity.score_toxicity(docs, model, keep=["doc_id"]).select(
        "doc_id",
        toxicity.is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, every: int = 100
) -> DataFrame:
    """Index all vectors; return the ten nearest neighbours of each vector whose id is divisible by `every`."""
    embeddings = read_embeddings(spark, data_dir)
    return NeighbourIndex.build(embeddings).nearest(
        embeddings.filter(F.col("vec_id") % every == 0)
    )
