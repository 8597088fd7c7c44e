"""Reference DuckDB SQL for each job. The tests compare job output against these queries.

``<name>.sql`` reads the input tables and any other statements listed after ``-- uses:``.
"""

import re
from functools import cache
from importlib.resources import files


@cache
def _load_statements() -> dict[str, str]:
    folders = (files("rxlantern.plans") / "sql", files("rxlantern.streaming") / "sql")
    sql_files = (
        file
        for folder in folders
        for file in folder.iterdir()
        if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }


def _resolve_dependencies(query: str) -> dict[str, str]:
    """Return the transitive dependencies of ``query`` in topological order."""
    dependencies = {}
    for name in re.findall(r"\w+", " ".join(re.findall(r"-- uses:(.*)", query))):
        dependencies |= _resolve_dependencies(_load_statements()[name]) | {
            name: _load_statements()[name]
        }
    return dependencies


def with_dependencies(query: str) -> str:
    """Inline a query's dependencies as CTEs so that it needs only the input tables."""
    ctes = [
        f"{name} AS (\n{body})" for name, body in _resolve_dependencies(query).items()
    ]
    return (
        "WITH "
        + ",\n".join([*ctes, f"answer AS (\n{query})"])
        + "\nSELECT * FROM answer"
    )


def list_statement_names() -> set[str]:
    return set(_load_statements())


def statement(name: str) -> str:
    """Return a job's reference SQL with its dependencies inlined."""
    return with_dependencies(_load_statements()[name])
