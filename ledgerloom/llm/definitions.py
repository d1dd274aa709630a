"""Reference implementations in plain DuckDB SQL, not designed to scale. Tests compare job output against them."""

from pathlib import Path


def load_sql_definition(name: str) -> str:
    """Return the query in `sql/<name>.sql`, which reads from views named after the corpus tables."""
    return (Path(__file__).with_name("sql") / f"{name}.sql").read_text()
