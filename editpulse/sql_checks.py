"""DuckDB reference SQL for independently validating the results of exact queries.

Each package has a `sql` folder with one file per query, named after the query. The SQL favours
readability over performance. Shared relations are defined in `sources/sql/relations`.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_RELATIONS_DIR = _PACKAGE_DIR / "sources" / "sql" / "relations"


def names() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql"))


def build_statement(query_name: str) -> str:
    """Build a self-contained SQL statement over views named after the source tables."""
    (path,) = _PACKAGE_DIR.glob(f"*/sql/{query_name}.sql")
    body = path.read_text(encoding="utf-8")
    relations = _resolve_relations(body)
    if not relations:
        return body
    ctes = ",\n".join(f"{relation} AS (\n{sql})" for relation, sql in relations.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{body})"


def _resolve_relations(sql: str) -> dict[str, str]:
    """Recursively resolve the shared relations referenced by `sql`, in dependency order."""
    relations = {}
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
        path = _RELATIONS_DIR / f"{name}.sql"
        if path.exists():
            definition = path.read_text(encoding="utf-8")
            relations |= _resolve_relations(definition) | {name: definition}
    return relations
