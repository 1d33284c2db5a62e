"""Reference SQL implementations of the named queries, for DuckDB.

A file in ``sql/`` may select from the input tables and reference any other file by name, as a
view. The statements favour readability over scalability; they exist to validate the Spark plans.
Timestamps are timezone-naive and represent UTC.
"""

import re
from functools import cache
from importlib.resources import files

_TABLE_REFERENCE_PATTERN = re.compile(r"(?<=FROM |JOIN )\w+")
_USING_DIRECTIVE_PATTERN = re.compile(r"^-- using: (\w+) = (\w+)$", re.MULTILINE)


@cache
def _load_views() -> dict[str, str]:
    sql_dir = files(__package__) / "sql"
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8").strip()
        for file in sql_dir.iterdir()
        if file.name.endswith(".sql")
    }


def has_statement(name: str) -> bool:
    """Return whether the query ``name`` has a reference SQL statement."""
    return name in _load_views()


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for ``name``, with the views it depends on as CTEs.

    A ``-- using: a = b`` directive replaces ``a`` with the view ``b`` in the file and all of its
    dependencies, so one chain of views can be reused with different inputs and settings.
    """
    ctes: dict[str, str] = {}

    def resolve_view(view: str, overrides: dict[str, str]) -> str:
        if view in overrides:
            return resolve_view(overrides[view], {})
        if view not in _load_views():
            return view
        sql = _load_views()[view]
        overrides = overrides | dict(_USING_DIRECTIVE_PATTERN.findall(sql))
        alias = "_using_".join([view, *overrides.values()])
        if alias not in ctes:
            body = _TABLE_REFERENCE_PATTERN.sub(
                lambda match: resolve_view(match[0], overrides), sql
            )
            ctes[alias] = f"{alias} AS (\n{body}\n)"
        return alias

    root_alias = resolve_view(name, {})
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {root_alias}"
