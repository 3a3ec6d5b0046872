"""Reference SQL definitions of the job outputs.

Each package keeps them in its ``sql`` directory, one file per result, written in DuckDB SQL against the shop's
tables. They are not optimized for scale, so they are short enough to serve as a specification, and the tests
validate the Spark jobs against them. A ``${name}`` placeholder expands to the statement in ``name.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_sql_definition(name: str) -> str:
    """Return the SQL definition of ``name`` with all placeholders expanded."""
    path = next(_PACKAGE_DIR.glob(f"*/sql/{name}.sql"), None)
    if path is None:
        raise KeyError(f"no SQL definition of {name}")
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"(\n{load_sql_definition(match[1])})",
        path.read_text("utf-8"),
    )
