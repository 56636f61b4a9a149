"""Reference SQL for validating the queries against DuckDB on a small snapshot.

Each query's SQL file is named after the query and stored in its package's ``sql`` directory. It expects the
snapshot's datasets as views, and may use the definitions in ``catalogue.sql`` and the macros below.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable

_SPACE = "[[:space:]]"

# Single-argument SQL macros. ``{0}`` is the placeholder for the argument, which must not contain parentheses.
MACROS = {
    "is_blank": f"regexp_full_match({{0}}, '{_SPACE}*')",
    "stripped": f"regexp_replace({{0}}, '^{_SPACE}+|{_SPACE}+$', '', 'g')",
    "folded": f"lower(trim(regexp_replace({{0}}, '{_SPACE}+', ' ', 'g'), ' '))",
    "lenient_int": (
        rf"CASE WHEN regexp_full_match({{0}}, '{_SPACE}*[+-]?(\d+\.?\d*|\.\d*){_SPACE}*') "
        rf"THEN TRY_CAST(regexp_replace({{0}}, '(?s)^{_SPACE}*([+-]?)(\d*).*', '\10\2') AS INT)::BIGINT END"
    ),
    "lenient_score": (
        rf"TRY_CAST(regexp_extract({{0}}, '^{_SPACE}*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?){_SPACE}*$', 1) "
        "AS FLOAT)::DOUBLE"
    ),
}
_MACRO_CALL_PATTERN = re.compile(rf"\b({'|'.join(MACROS)})\(([^()]+)\)")


def sql_file(query: Callable) -> Traversable:
    """Return the path to the query's SQL file, which may not exist."""
    package = query.__module__.rpartition(".")[0]
    return files(package or query.__module__) / "sql" / f"{query.__name__}.sql"


def with_definitions(statement: str) -> str:
    """Build a self-contained query by prepending the shared definitions and expanding macros."""
    definitions = (files(__name__) / "catalogue.sql").read_text()
    full_sql = f"{definitions}SELECT * FROM (\n{statement}\n)"
    return _MACRO_CALL_PATTERN.sub(
        lambda match: MACROS[match[1]].format(match[2]), full_sql
    )


def get_query_sql(query: Callable) -> str:
    """Return self-contained SQL that produces the same rows as the query function."""
    return with_definitions(sql_file(query).read_text())
