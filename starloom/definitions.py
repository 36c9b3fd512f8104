"""Reference SQL definitions, in the DuckDB dialect, that the tests compare job results against.

Each package stores its definitions in its `sql` folder, one file per result. They favour readability over
performance. Within a statement, `${name}` expands to another definition as a subquery.
"""

import re
from pathlib import Path

_PACKAGE_ROOT = Path(__file__).parent


def find_definition_files(*extra_roots: Path) -> dict[str, Path]:
    """Map each definition name to its SQL file, searching the library's packages and those under `extra_roots`."""
    return {
        path.stem: path
        for root in (_PACKAGE_ROOT, *extra_roots)
        for path in root.glob("*/sql/*.sql")
    }


def load_definition(name: str, *extra_roots: Path) -> str:
    """Return the named definition as a single statement over the source tables, with all references expanded."""
    files = find_definition_files(*extra_roots)

    def expand(definition_name: str) -> str:
        sql = files[definition_name].read_text(encoding="utf-8").strip()
        return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{expand(match[1])}\n)", sql)

    return expand(name)
