"""Small test corpora and brute-force reference implementations."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import create_df, write_rows

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>",
}

# Synthetic edge cases: blank texts, very long texts, texts without whitespace and unusual Unicode.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "ONE",
    "a" * 30_001,
    "ha " * 40_000,
    "İstanbul ΟΔΟΣ straße ẹ́ K 漢字 🙂‍🙂 \x00\x1c\x85\xa0  ▁x",
    "It's 2024, they'll say:\n\n  (don't)  <|endoftext|>x <|ENDOFTEXT|>  ",
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "size",
    "score",
    "ids",
    "n_tokens",
    "spans",
    "row",
    "words",
    "copies",
    "turn",
    "_source",
    "_text_key",
)


def documents(
    spark: SparkSession, texts: Sequence[str | None], ids: Iterable | None = None
) -> DataFrame:
    rows = [
        (n, text, None, "web", text and len(text) or None)
        for n, text in zip(ids or range(len(texts)), texts)
    ]
    return create_df(spark, rows, TABLE_SCHEMAS["documents"])


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def random_words(
    rng: random.Random, num_words: int, vocab_size: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def write_corpus(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write the corpus tables as Parquet and return the directory; omitted tables are written empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        write_rows(
            data_dir / f"{name}.parquet", tables.get(name, ()), StructType.fromDDL(ddl)
        )
    return str(data_dir)


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
