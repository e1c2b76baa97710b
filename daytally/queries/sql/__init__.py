"""What each query returns, stated a second time in plain DuckDB SQL to check it against.

``NAME.sql`` belongs to the query of that name; files that start with an underscore are shared
steps. ``@NAME`` in a file stands for another file as a subquery, and ``@NAME(column)`` for one of
the ``EXPRESSIONS``. The SQL favours the obvious formulation over the fast one.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources

from daytally.measures import MEASURES
from daytally.models.features import PLANNING_INPUTS
from daytally.queries import TODAY

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]+"

# Expressions over one argument, written as $.
SQL_MACROS = {
    "trimmed": f"regexp_replace($, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}\\z', '', 'g')",
    "folded": "translate($, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')",
    "normalised": "translate(lower(@trimmed($)), '- ', '__')",
    "date": (
        r"CASE WHEN regexp_full_match(@trimmed($), '\d{4}-\d\d?-\d\d?') "
        "AND @trimmed($) NOT LIKE '0000%' THEN try_cast(@trimmed($) AS DATE) END"
    ),
    "target_date": "CASE WHEN coalesce($, '') = '' THEN issued_at::DATE ELSE @date($) END",
    "minute": (
        r"CASE WHEN regexp_full_match(@trimmed($), '([01]?\d|2[0-3]):[0-5]?\d') "
        "THEN try_cast(split_part(@trimmed($), ':', 1) AS INT) * 60 "
        "+ try_cast(split_part(@trimmed($), ':', 2) AS INT) END"
    ),
    "clock": "printf('%02d:%02d', ($) // 60, ($) % 60)",
    "scheduled": (
        "($ >= start_date AND CASE schedule WHEN 'weekdays' THEN isodow($) <= 5 "
        "WHEN 'weekends' THEN isodow($) > 5 ELSE true END)"
    ),
    "hours": "round(coalesce(sum(minutes) FILTER ($), 0) / 60, 4)",
    "score": "(CASE WHEN $ < 0 THEN 0 WHEN $ > 100 THEN 100 ELSE $ END)",
    "last_written": "(last($ ORDER BY step) FILTER ($ IS NOT NULL OR list_contains(cleared, '$')))",
    "measure_columns": ", ".join(
        f"max($) FILTER (measure_name = '{name}') AS {name}" for name in MEASURES
    ),
    "in_planning": f"$ IN {tuple(PLANNING_INPUTS)}",
    "json_text": "CASE WHEN json_type($) = 'VARCHAR' THEN ($) ->> '' END",
    "json_number": (
        "CASE WHEN json_type($) IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
        "THEN nullif(try_cast($ AS DOUBLE), 'NaN'::DOUBLE) END"
    ),
    "json_count": "CASE WHEN @json_number($) % 1 = 0 THEN try_cast($ AS BIGINT) END",
    "today": f"DATE '{TODAY}'",
}

_MACRO_PATTERN = re.compile(r"@(\w+)(?:\(([^()]*)\))?")


def load_statements() -> dict[str, str]:
    """The self-contained SQL of every query that has some, by query name."""
    return {
        name: expand_macros(text)
        for name, text in _read_sql_files().items()
        if not name.startswith("_")
    }


def expand_macros(text: str) -> str:
    """Replace every ``@NAME`` in a piece of SQL."""

    def replacement(mention: re.Match[str]) -> str:
        name, argument = mention.groups()
        if name in SQL_MACROS:
            return expand_macros(SQL_MACROS[name].replace("$", argument or ""))
        return f"(\n{expand_macros(_read_sql_files()[name])})"

    return _MACRO_PATTERN.sub(replacement, text)


@cache
def _read_sql_files() -> dict[str, str]:
    entries = sorted(
        resources.files(__package__).iterdir(), key=lambda entry: entry.name
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in entries
        if entry.name.endswith(".sql")
    }
