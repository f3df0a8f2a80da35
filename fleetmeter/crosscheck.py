"""Reference SQL queries for cross-checking job results against a second engine.

Each query is stored in ``sql/<job name>.sql`` next to the job's module. Queries target DuckDB and
expect each raw table to be registered as a view of the same name.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def get_crosscheck_sql(job: Callable) -> str | None:
    """Return the job's reference query, or None if the job has no SQL equivalent."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
