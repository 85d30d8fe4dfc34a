"""Reference SQL implementations of the queries, used to validate the Spark jobs.

The statements use the DuckDB dialect and favour simplicity over scalability, for example an
inequality join or a window over an entire key. ``{{name}}`` inlines another statement.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def load_sql(name: str) -> str:
    """Load ``sql/<name>.sql`` and expand includes. Expects views named after the source tables."""
    template = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", template)


def has_sql(name: str) -> bool:
    """Return whether ``sql/<name>.sql`` exists."""
    return (_SQL_DIR / f"{name}.sql").is_file()
