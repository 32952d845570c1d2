"""DuckDB SQL reference implementations for cross-checking query results.

Each file is one ``SELECT`` over the input tables. A ``-- uses: a, b as c`` directive includes
other files as CTEs under those names.
"""

import re
from importlib.resources import files


def render_statement(name: str, salt: str = "") -> str:
    """Render ``<name>.sql`` as one self-contained statement, substituting ``$salt``."""
    ctes: dict[str, str] = {}
    _add_cte(name, name, ctes)
    cte_definitions = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
    quoted_salt = "'{}'".format(salt.replace("'", "''"))
    return f"WITH {cte_definitions}\nSELECT * FROM {name}".replace("$salt", quoted_salt)


def _add_cte(name: str, alias: str, ctes: dict[str, str]) -> None:
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    for directive in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in directive.split(", "):
            dependency_name, _, dependency_alias = dependency.partition(" as ")
            _add_cte(dependency_name, dependency_alias or dependency_name, ctes)
    ctes.setdefault(alias, sql)
