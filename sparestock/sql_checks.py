"""DuckDB reference queries, written independently of the Spark code to validate job output.

Each statement is a ``.sql`` file next to the jobs, named after its result, and reads the source
tables as views. A ``-- uses: a, b`` line declares dependencies on other statements. The macros
``stripped(column)`` and ``text_key(column)`` trim whitespace; ``text_key`` also uppercases.
"""

import re
from functools import cache
from pathlib import Path

USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
MACRO_PATTERN = re.compile(r"\b(stripped|text_key)\(([\w.]+)\)")
OUTER_WHITE_SPACE = r"^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$"


def build_check_sql(name: str) -> str:
    """Build a self-contained query with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_statements()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return MACRO_PATTERN.sub(_expand_macro, f"WITH {ctes}\nSELECT * FROM {name}")


def list_statement_names() -> set[str]:
    """Return the names of all statements, including job queries and their dependencies."""
    return set(_load_statements())


@cache
def _load_statements() -> dict[str, str]:
    paths = Path(__file__).parent.rglob("*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in USES_PATTERN.findall(_load_statements()[name])
        for dep in line.split(", ")
    ]
    return [
        *dict.fromkeys(
            [
                *(
                    cte_name
                    for dep in direct_deps
                    for cte_name in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    ]


def _expand_macro(call: re.Match) -> str:
    trim_sql = f"regexp_replace({call[2]}, '{OUTER_WHITE_SPACE}', '', 'g')"
    return trim_sql if call[1] == "stripped" else f"upper({trim_sql})"
