"""Reference DuckDB SQL that the tests use to verify query results.

Each statement lives in ``sql/<name>.sql`` next to the code it describes and reads the snapshot's tables by name.
A ``-- uses: a, b`` directive makes the results of other files available as CTEs with those names.
"""

import re
from pathlib import Path

_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(_files())


def statement(name: str) -> str:
    """Build a self-contained SQL statement with all of its dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}
    _resolve_dependencies(name, _files(), ctes)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _resolve_dependencies(
    name: str, files: dict[str, Path], ctes: dict[str, str]
) -> None:
    if name not in ctes:
        sql = files[name].read_text(encoding="utf-8")
        for directive in _USES_DIRECTIVE_PATTERN.findall(sql):
            for dependency in directive.split(","):
                _resolve_dependencies(dependency.strip(), files, ctes)
        ctes[name] = sql
