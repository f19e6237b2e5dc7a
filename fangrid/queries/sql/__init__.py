"""Reference implementations of the exact queries in plain DuckDB SQL, not optimized for scale.

The tests compare the Spark queries against these statements. `{{name}}` includes `name.sql` as a subquery.
"""

import re
from importlib import resources


def has_statement(name: str) -> bool:
    return resources.files(__name__).joinpath(f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    """Load `name.sql` and expand its includes into a self-contained SELECT over the raw tables."""
    template = (
        resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", template
    )
