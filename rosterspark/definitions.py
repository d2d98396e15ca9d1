"""Reference implementations of the queries in DuckDB SQL, so tests can check Spark against a second engine.

Each definition is a file ``<package>/sql/<name>.sql`` next to the query's code. It references source
tables by name and other definitions as ``$name``. ``${name with this as that}`` expands to the
definition ``name`` with references to ``that`` replaced by ``this``; multiple substitutions are
comma-separated. ``$SPACE`` expands to a string of all whitespace characters.
"""

import re
from functools import cache
from importlib import resources

from rosterspark.functions.text import WHITE_SPACE

_WHITESPACE_SQL = (
    "(" + " || ".join(f"chr({ord(character)})" for character in WHITE_SPACE) + ")"
)
_REFERENCE_PATTERN = re.compile(r"\$(\w+)|\$\{(\w+) with ([\w ,]+)\}")


def render_definition(name: str, **overrides: str) -> str:
    """Render a definition as one self-contained SQL statement. ``overrides`` maps CTE names to replacement SQL."""
    ctes: dict[str, str] = {}

    def register_cte(cte_name: str) -> str:
        if cte_name not in ctes:
            ctes[cte_name] = overrides.get(cte_name) or _REFERENCE_PATTERN.sub(
                resolve_reference,
                _load_sql_files()[cte_name].replace("$SPACE", _WHITESPACE_SQL),
            )
        return cte_name

    def resolve_reference(match: re.Match[str]) -> str:
        cte_name, base_name, substitutions = match.groups()
        if cte_name:
            return register_cte(cte_name)
        nested_overrides = {
            target: render_definition(replacement)
            for replacement, target in re.findall(r"(\w+) as (\w+)", substitutions)
        }
        return f"({render_definition(base_name, **nested_overrides)})"

    register_cte(name)
    clauses = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM {name}"


def list_definition_names() -> set[str]:
    """Return the names of all definitions."""
    return set(_load_sql_files())


@cache
def _load_sql_files() -> dict[str, str]:
    folders = [
        package / "sql"
        for package in resources.files(__package__).iterdir()
        if package.is_dir()
    ]
    files = [file for folder in folders if folder.is_dir() for file in folder.iterdir()]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }
