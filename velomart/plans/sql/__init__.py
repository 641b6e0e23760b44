"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<name>.sql`` file computes the query of that name straight from the
landed tables, registered as views under their own names.  A file may use
another query's result as ``{other_name}``, which is inlined as a subquery.
Tests compare the Spark plans with these statements.
"""

from __future__ import annotations

import re
from importlib import resources

_REF = re.compile(r"\{(_?[a-z][a-z_]*)\}")


def names() -> list[str]:
    """Queries that have reference SQL (files starting with ``_`` are shared parts)."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))


def reference_sql(name: str) -> str:
    """The reference statement for ``name`` with every ``{other}`` inlined."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()

    def inline(match: re.Match) -> str:
        return "(\n" + reference_sql(match.group(1)) + "\n)"

    return _REF.sub(inline, text)
