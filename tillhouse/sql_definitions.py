"""Reference implementations of each job's output in plain DuckDB SQL.

The queries live in ``sql/`` directories next to the jobs, one file per result. They share no code
with the Spark jobs and favour clarity over scalability, which makes them good documentation and an
independent check. A query may select from the archive's tables and from any other query by name,
and may call the ``read_*`` macros below on a column.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
_TIME_PATTERN = (
    r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?"
)
_TIMESTAMP_PATTERN = rf" *[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([T ]{_TIME_PATTERN})? *"
_PARSE_DOUBLE_SQL = (
    f"CASE WHEN regexp_full_match(@, '{_NUMBER_PATTERN}') AND isfinite(TRY_CAST(@ AS DOUBLE)) "
    "THEN TRY_CAST(@ AS DOUBLE) END"
)
_PARSE_TIMESTAMP_SQL = (
    f"CASE WHEN NOT regexp_full_match(@, '{_TIMESTAMP_PATTERN}') THEN NULL "
    "WHEN regexp_matches(@, ':.*[Z+-]') "
    "THEN timezone('UTC', TRY_CAST(trim(@, ' ') AS TIMESTAMPTZ)) "
    "ELSE TRY_CAST(trim(@, ' ') AS TIMESTAMP) END"
)
_SQL_MACROS = {
    "read_double": _PARSE_DOUBLE_SQL,
    "read_int": f"TRY_CAST(trunc({_PARSE_DOUBLE_SQL}) AS INTEGER)",
    "read_boolean": "CASE lower(trim(@, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END",
    "read_timestamp": _PARSE_TIMESTAMP_SQL,
    "read_date": f"CAST({_PARSE_TIMESTAMP_SQL} AS DATE)",
    "read_lower": "lower(trim(@, ' '))",
    "read_upper": "upper(trim(@, ' '))",
    "read_utc": "make_timestamp(epoch_us(@))",
    "read_exact": "CAST(@ AS DECIMAL(24, 6))",
}


@cache
def _find_sql_files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def names() -> list[str]:
    """List the names of all results that have a SQL definition."""
    return list(_find_sql_files())


def build_query(name: str) -> str:
    """Build a self-contained query for the named result, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_render_sql(dep)})" for dep in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    """Return the query's transitive dependencies in topological order, followed by its own name."""
    inputs = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _find_sql_files()[name].read_text())
    dependencies = [
        dep
        for table in inputs
        if table in _find_sql_files()
        for dep in _resolve_dependencies(table)
    ]
    return list(dict.fromkeys([*dependencies, name]))


def _render_sql(name: str) -> str:
    def expand_macro(match: re.Match) -> str:
        return _SQL_MACROS[match[1]].replace("@", match[2])

    return re.sub(
        r"\b(read_\w+)\(([\w.]+)\)", expand_macro, _find_sql_files()[name].read_text()
    )
