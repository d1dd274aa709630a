"""Reference implementations of the jobs in plain DuckDB SQL.

Each `<package>/sql/<job>.sql` defines that job's expected output as simply as possible, ignoring
scalability, over views named after the source tables. The tests compare the jobs against them.
"""

from pathlib import Path

from ledgerloom.catalog import CATALOG

_PACKAGE_DIR = Path(__file__).parent


def prepend_shared_ctes(query: str) -> str:
    """Make a query self-contained by prepending the shared CTEs."""
    shared_ctes = (_PACKAGE_DIR / "sources" / "shared_terms.sql").read_text()
    return f"{shared_ctes}\nSELECT * FROM (\n{query})"


def load_sql_definitions() -> dict[str, str]:
    """Return the reference query for each catalog job that has one, keyed by job name."""
    paths = sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))
    return {
        path.stem: prepend_shared_ctes(path.read_text())
        for path in paths
        if path.stem in CATALOG
    }
