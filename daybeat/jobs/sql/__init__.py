"""Reference DuckDB queries for the jobs that produce exact results, at the default report date.

These queries define each job's expected output and are not optimized for scale. The tests compare
the Spark jobs against them. They read the input tables as views, and a ``{{name}}`` placeholder
inlines another SQL file as a subquery.
"""

from __future__ import annotations

import re
from importlib import resources


def load_sql(name: str) -> str:
    """Load ``<name>.sql`` and recursively expand its subquery placeholders."""
    template = (
        resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", template)
