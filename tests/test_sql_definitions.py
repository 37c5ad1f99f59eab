"""Tests that compare each query with its SQL definition on typical, edge-case and empty tables."""

import uuid
from pathlib import Path

import pytest

from earnmark.definitions import load_sql_definitions
from earnmark.queries import discover_queries
from tests.support import assert_matches_sql, run_ahead

QUERIES = discover_queries()
DEFINITIONS = load_sql_definitions()
QUERIES_WITH_SQL = [
    name for name in QUERIES if name in DEFINITIONS or f"{name}_core" in DEFINITIONS
]


@pytest.fixture(scope="module")
def results(request, spark, folders):
    def publish_isolated(session, data_dir: str):
        """Publish under a unique prefix, since test cases run concurrently and all sessions share one catalog."""
        return QUERIES["lake_catalog_publish"](
            session, data_dir, prefix=f"case_{uuid.uuid4().hex}_"
        )

    with run_ahead(
        request, spark, folders, QUERIES | {"lake_catalog_publish": publish_isolated}
    ) as futures:
        yield futures


def test_every_definition_belongs_to_a_query():
    assert {name.removesuffix("_core") for name in DEFINITIONS} == set(QUERIES_WITH_SQL)


def test_readme_lists_every_query():
    readme = Path(__file__).parent.with_name("README.md").read_text()
    assert [name for name in QUERIES if f"| `{name}` |" not in readme] == []


@pytest.mark.parametrize("data", ["small", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(results, folders, name, data):
    has_full_definition = name in DEFINITIONS
    sql = DEFINITIONS[name if has_full_definition else f"{name}_core"]
    assert_matches_sql(
        results[name, data].result(), folders[data], sql, has_full_definition
    )


@pytest.mark.parametrize("data", ["awkward", "empty"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_query_without_sql_returns_rows_only_for_nonempty_input(results, name, data):
    assert (results[name, data].result().num_rows == 0) == (data == "empty")
