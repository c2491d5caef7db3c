"""Reference DuckDB SQL for each job's output with default arguments.

The queries in ``sql/`` favor readability over scalability. The tests compare every job with its
reference query. ``${name}`` inlines another query as a subquery. ``run`` is a single-row CTE of
settings, which a query may override for all the subqueries it includes.
"""

from __future__ import annotations

from importlib.resources import files
from string import Template

_SQL_DIR = files(__package__) / "sql"


def has_sql_definition(name: str) -> bool:
    """Return whether the job has a reference query. Approximate and ML-based jobs do not."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_sql_definition(name: str) -> str:
    """Return the job's reference SQL as a self-contained query over views named after the input tables."""
    return f"WITH run AS {_render_subquery('default_run')}\nSELECT * FROM {_render_subquery(name)}"


def _render_subquery(name: str) -> str:
    template = Template((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))
    return f"(\n{template.safe_substitute({identifier: _render_subquery(identifier) for identifier in template.get_identifiers()})})"
