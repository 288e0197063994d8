"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each file computes one job's result from the raw tables, registered as views
under their table names; ``@name@`` includes another file as a subquery. Tests run them with DuckDB and compare with the
Spark jobs.
"""

from __future__ import annotations

import re
from importlib import resources


def load(name: str) -> str:
    """The text of ``<name>.sql`` with ``@other@`` includes expanded."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    return re.sub(r"@([a-z_]+)@", lambda m: load(m.group(1)), text)


def available() -> list[str]:
    """Names of all reference queries."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
