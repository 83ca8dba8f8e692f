"""Reference implementations of the jobs in plain DuckDB SQL over the same tables.

The queries favour clarity over speed and share no code with the jobs; the tests compare their
results. A ``{{name}}`` placeholder in a file expands to the query ``name`` as a subquery.
"""

from __future__ import annotations

import re
from importlib import resources


def names() -> list[str]:
    """Return the sorted names of all reference queries."""
    filenames = (entry.name for entry in resources.files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def load_sql(name: str) -> str:
    """Load the query ``name`` and recursively expand its subquery placeholders."""
    template = (
        resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", template)
