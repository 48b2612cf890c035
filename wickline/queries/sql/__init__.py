"""Independent reference implementations of the queries, written in DuckDB SQL over the input tables.

A file named after a query produces that query's full result. The others define shared steps, or the part
of a result that does not depend on tree models or approximations. SQL cannot unzip, so archive queries also
need the tables ``unzipped`` (the extracted lines) and ``unreadable`` (the ``fetch_id`` of each corrupt archive).

A file can reference other files as tables by declaring them in a ``-- uses:`` line. In that line,
``candle_features with candles from hourly_candles as hourly`` runs one file on the result of another.
"""

import re
from importlib.resources import files


def build_statement(name: str, **table_overrides: str) -> str:
    """Return the named file's SQL with its dependencies as CTEs. Keyword arguments override input tables."""
    ctes = {
        table: f"SELECT * FROM {source}\n" for table, source in table_overrides.items()
    } | _resolve_dependencies(name)
    definitions = ",\n".join(f"{table} AS (\n{sql}\
)" for table, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM {name}\n"


def names() -> set[str]:
    """Return the names of all SQL files, without the extension."""
    return {
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    }


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    header = " ".join(re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE))
    ctes: dict[str, str] = {}
    for dependency, table, source, alias in re.findall(
        r"(\w+)(?: with (\w+) from (\w+) as (\w+))?", header
    ):
        ctes |= _resolve_dependencies(source or dependency)
        if source:
            ctes[alias] = build_statement(dependency, **{table: source})
    return ctes | {name: sql}
