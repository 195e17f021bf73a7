"""What the named queries compute, stated in plain DuckDB SQL. The tests compare the two.

``<query>.sql`` reads the tables of a dataset by name, and may use the definitions in ``shared/``. The SQL is
the most direct statement of each result and makes no attempt to scale.
"""

import re
from importlib.resources import files

# Each definition may use those before it.
SHARED_CTES = (
    "stored",
    "filled",
    "label_indexes",
    "segment_points",
    "decoded_messages",
    "export_cells",
    "export_records",
    "chart_requests",
)


def names() -> list[str]:
    """The queries that have SQL."""
    entries = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in entries if name.endswith(".sql")
    )


def prepend_shared_ctes(statement: str) -> str:
    """Put the shared definitions that ``statement`` needs in front of it."""
    definitions = []
    for name in reversed(SHARED_CTES):
        if re.search(rf"\b(FROM|JOIN) {name}\b", "\n".join([statement, *definitions])):
            text = (files(__name__) / "shared" / f"{name}.sql").read_text(
                encoding="utf-8"
            )
            definitions.insert(0, f"{name} AS (\n{text})")
    return (
        f"WITH {', '.join(definitions)}\nSELECT * FROM (\n{statement})"
        if definitions
        else statement
    )


def load(name: str) -> str:
    """The complete statement of one query."""
    return prepend_shared_ctes(
        (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    )
