"""Reference SQL for each result, written in DuckDB's dialect with the presets' dates.

Each package stores these in its `sql` directory, one file per result. They define the expected
output without regard for scale and never run on Spark. Tests validate the Spark code against them,
and they are not installed with the package. `${name}` expands to the statement with that name.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_statement(name: str) -> str:
    """Return the fully expanded SQL for the result called `name`."""
    return expand_statements(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_statements(sql: str) -> str:
    """Recursively replace each `${name}` placeholder in `sql` with the statement it references."""
    template = Template(sql.strip())
    return template.substitute(
        {name: load_statement(name) for name in template.get_identifiers()}
    )
