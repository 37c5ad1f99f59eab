"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each file is named after its query and stored in the `sql` folder of that query's package. They
favour clarity over speed and share no code with the Spark jobs, which are tested against them.
A file ending in `_core` covers only the deterministic columns of its query.
"""

from pathlib import Path

from earnmark.queries import PACKAGES

_PACKAGE_DIR = Path(__file__).parent


def with_shared_ctes(statement: str) -> str:
    """Wrap a SQL statement with the shared CTEs, such as `sales`, `silver`, `gold` and `records`."""
    return f"{(_PACKAGE_DIR / 'shared_tables.sql').read_text()}SELECT * FROM (\n{statement}\n)"


def load_sql_definitions(root: Path = _PACKAGE_DIR) -> dict[str, str]:
    """Load the SQL definitions under `root`, keyed by name and ready to run on views of the input tables."""
    paths = (
        path
        for package in ("sources", *PACKAGES)
        for path in sorted(root.glob(f"{package}/sql/*.sql"))
    )
    return {path.stem: with_shared_ctes(path.read_text()) for path in paths}
