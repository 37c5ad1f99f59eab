"""Test the corpus queries against their reference SQL and on empty tables."""

import duckdb
import pytest

from earnmark.llm import queries
from earnmark.llm.definitions import sql_definitions
from tests.llm.support import TABLE_SCHEMAS, write_corpus
from tests.support import assert_same_rows, rows_of

ROW_LEVEL_QUERIES = [
    queries.token_counts,
    queries.jaccard_groups,
    queries.source_mix,
    queries.bpe_round_trip,
    queries.personal_data_spans,
    queries.embedding_duplicates,
    queries.toxicity_scores,
    queries.license_scan,
    queries.balanced_shards,
]


@pytest.mark.parametrize("name", sql_definitions())
def test_query_matches_reference_sql(spark, folders, name):
    result_df = getattr(queries, name)(spark, folders["medium"])
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{folders['medium']}/{table}.parquet'"
            )
        expected = connection.sql(sql_definitions()[name])
        assert result_df.columns == expected.columns
        assert_same_rows(rows_of(result_df), expected.fetchall())


@pytest.mark.parametrize("query", [*ROW_LEVEL_QUERIES, queries.nearest_neighbours])
def test_empty_tables_produce_empty_result(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("query", ROW_LEVEL_QUERIES)
def test_id_only_rows_each_produce_one_result_row(spark, tmp_path, query):
    id_only_rows = [(1,), (2,)]
    result_df = query(
        spark,
        write_corpus(
            tmp_path,
            documents=id_only_rows,
            labels=id_only_rows,
            embeddings=id_only_rows,
        ),
    )
    assert [row[:1] for row in rows_of(result_df)] == id_only_rows
