"""Plain DuckDB SQL for the queries, written independently of them, to test them against.

Each file states one result. It may read the input tables and, by name, the other files.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def has_sql(name: str) -> bool:
    """Whether there is SQL for this result."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_sql(name: str) -> str:
    """One self-contained statement over the input tables that gives this result."""
    definitions: dict[str, str] = {}

    def include(part: str) -> None:
        text = (_SQL_DIR / f"{part}.sql").read_text(encoding="utf-8")
        for used in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", text):
            if used not in definitions and has_sql(used):
                include(used)
        definitions[part] = f"{part} AS (\n{text})"

    include(name)
    return "WITH " + ",\n".join(definitions.values()) + f"\nSELECT * FROM {name}"
