"""Reference DuckDB SQL for each query, used to cross-check results on a second engine.

Each statement is in a `.sql` file next to the code it describes, and expects the input tables to be
registered as views with the same names. A `${other}` placeholder expands to the statement in `other.sql`.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_sql(name: str) -> str:
    """Load the statement in `<name>.sql`, recursively expanding its placeholders."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    return template.substitute(
        {
            placeholder: load_sql(placeholder)
            for placeholder in template.get_identifiers()
        }
    )
