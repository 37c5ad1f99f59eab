"""Brute-force DuckDB SQL for the corpus queries whose results can be fully expressed in SQL."""

from pathlib import Path


def sql_definitions() -> dict[str, str]:
    """Load the SQL statements, keyed by query name, to run against views of the corpus tables."""
    return {
        path.stem: path.read_text()
        for path in sorted(Path(__file__).with_name("sql").glob("*.sql"))
    }
