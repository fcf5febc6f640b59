"""Load the DuckDB reference queries in ``sql/``, which independently define expected results.

They require a connection set to UTC, with each input registered as a view under its table name.
"""

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def load_sql(name: str) -> str:
    """Load ``sql/<name>.sql``, recursively expanding each ``{{other}}`` include as a subquery."""
    sql = (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_sql(match[1])})", sql)
