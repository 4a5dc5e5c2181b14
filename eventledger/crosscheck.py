"""Reference SQL for cross-checking query results with DuckDB.

Each package has one file per result in its ``sql`` directory, written for clarity rather than scale. A file
references the input tables by name and may start with these directives:

- ``-- uses: a, b`` makes the results of files ``a`` and ``b`` available as CTEs;
- ``-- input: table = c`` overrides an input table with the result of ``c`` when computing those results.
"""

from functools import cache
from pathlib import Path


def build_crosscheck_sql(name: str, *extra_roots: Path) -> str:
    """Build a self-contained query for the result ``name``, also searching packages under ``extra_roots`` for SQL."""
    return _build_cte_query(
        _resolve_dependencies(
            name, _load_sql_statements(Path(__file__).parent, *extra_roots)
        ),
        name,
    )


@cache
def _load_sql_statements(*roots: Path) -> dict[str, str]:
    return {
        file.stem: file.read_text(encoding="utf-8")
        for root in roots
        for file in root.glob("*/sql/*.sql")
    }


def _resolve_dependencies(name: str, statements: dict[str, str]) -> dict[str, str]:
    """Return the CTEs needed to compute ``name``, in dependency order."""
    input_overrides, ctes = {}, {}
    for line in statements[name].splitlines():
        directive, _, argument = line.partition(": ")
        if directive == "-- uses":
            for dependency in argument.split(", "):
                ctes |= _resolve_dependencies(dependency, statements)
        elif directive == "-- input":
            table, source = argument.split(" = ")
            input_overrides |= _resolve_dependencies(source, statements) | {
                table: f"SELECT * FROM {source}"
            }
    ctes[name] = statements[name]
    # Nest the CTEs so that an input override does not leak into other results.
    return (
        {name: _build_cte_query(input_overrides | ctes, name)}
        if input_overrides
        else ctes
    )


def _build_cte_query(ctes: dict[str, str], name: str) -> str:
    definitions = ",\n".join(
        f"{cte_name} AS (\n{statement})" for cte_name, statement in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
