"""Reference SQL definitions of the jobs and reports.

Each package stores them in its `sql` directory, in the DuckDB dialect. They are written for clarity
rather than for scale, so they serve as documentation and as an independent check of the Spark
code. A `${name}` placeholder expands to the definition with that name, as a subquery.
"""

import re
from pathlib import Path

_PLACEHOLDER = re.compile(r"\$\{(\w+)\}")


def get_definition(name: str) -> str:
    """Return the SQL definition called `name`, with all placeholders expanded."""
    for path in Path(__file__).parent.glob(f"*/sql/{name}.sql"):
        return expand_placeholders(path.read_text(encoding="utf-8"))
    raise KeyError(f"there is no SQL definition called {name!r}")


def expand_placeholders(sql: str) -> str:
    """Replace each `${name}` in `sql` with that definition in parentheses."""
    return _PLACEHOLDER.sub(lambda match: f"(\n{get_definition(match[1])})", sql)
