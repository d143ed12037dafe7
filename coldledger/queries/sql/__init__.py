"""DuckDB reference queries that the tests use to verify the reports.

Each file holds one SELECT over the feed tables and may reference other files here by name.
The queries favour readability over speed and share no code with the Spark jobs. ``@name(a, b)``
expands the named macro below once per argument, substituting the argument for ``#``.
"""

from __future__ import annotations

import re
from pathlib import Path

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]+"
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"

_SQL_MACROS = {
    "cell": "CASE WHEN typeof(#) <> 'DOUBLE' OR #::VARCHAR NOT LIKE '%nan'"
    f" THEN nullif(regexp_replace(#::VARCHAR, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g'), '') END",
    "digits": r"regexp_extract(@cell(#), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')",
    "text": "@cell(raw.#) AS #",
    "number": "try_cast(@digits(raw.#) AS DECIMAL(18,6))::DECIMAL(19,6) AS #",
    "integer": "CASE WHEN try_cast(@digits(raw.#) AS DECIMAL(38,18)) % 1 = 0"
    " THEN try_cast(try_cast(@digits(raw.#) AS DECIMAL(38,18)) AS BIGINT) END AS #",
    "date": r"CASE WHEN regexp_full_match(raw.#, '\d{4}-\d\d-\d\d|\d{8}')"
    " THEN try_strptime(replace(raw.#, '-', ''), '%Y%m%d')::DATE END AS #",
    "local_time": f"CASE WHEN regexp_full_match(raw.#, '{_TIMESTAMP_PATTERN}')"
    " THEN try_cast(raw.# AS TIMESTAMP) END AS #",
    "instant": rf"CASE WHEN regexp_full_match(raw.#, '{_TIMESTAMP_PATTERN}(Z|[+-]([01]\d|2[0-3]):?[0-5]\d)')"
    " THEN make_timestamp(epoch_us(try_cast(raw.# AS TIMESTAMPTZ))) END AS #",
    "missing": "CASE WHEN # IS NULL THEN 'MISSING:#' END",
    "invalid": "CASE WHEN # IS NULL AND @cell(raw.#) IS NOT NULL THEN 'INVALID_TYPE:#' END",
    "negative": "CASE WHEN # < 0 THEN 'NEGATIVE_REVIEW:#' END",
    "joined": "coalesce(array_to_string(list_sort(list_distinct(#)), ','), '') AS #",
    "double": "#::VARCHAR::DOUBLE AS #",
    "kolkata_date": "timezone('Asia/Kolkata', timezone('UTC', #))::DATE",
    "in_default_period": "# BETWEEN DATE '2025-01-01' AND DATE '2026-06-30'",
}


def load_statement(name: str, *extra_folders: Path) -> str:
    """Load the named SQL file as a self-contained statement, with its dependencies as CTEs."""
    folders = (Path(__file__).parent, *extra_folders)
    sql_files = {path.stem: path for folder in folders for path in folder.glob("*.sql")}
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text().strip()
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if dependency in sql_files and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS (\n{_expand_macros(sql)}\n)"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"


def _expand_macros(sql: str) -> str:
    def expand_match(match: re.Match) -> str:
        arguments = (argument.strip() for argument in match[2].split(","))
        return ", ".join(
            _expand_macros(_SQL_MACROS[match[1]].replace("#", name))
            for name in arguments
        )

    return re.sub(r"@(\w+)\(([^()]*)\)", expand_match, sql)
