"""Independent DuckDB SQL reference implementations used to test the queries.

Each query's SQL file is named after the query and stored in the `sql` directory next to its module.
A `{{name}}` placeholder expands to the statement of that name, looked up first in the same
directory and then in this shared one.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

SHARED_SQL_DIR = Path(__file__).parent


def get_query_sql(query: Callable) -> str | None:
    """Return the reference SQL for `query`, or `None` if it has none."""
    sql_dir = Path(inspect.getfile(query)).parent / "sql"
    return (
        load_sql(query.__name__, sql_dir)
        if (sql_dir / f"{query.__name__}.sql").exists()
        else None
    )


def load_sql(name: str, sql_dir: Path = SHARED_SQL_DIR) -> str:
    local_path = sql_dir / f"{name}.sql"
    path = local_path if local_path.exists() else SHARED_SQL_DIR / local_path.name
    template = path.read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_sql(match[1], path.parent)})",
        template,
    )
