"""Column expressions built only from Spark built-ins, so they stay in generated code."""

from emberstar.functions.dates import (
    calendar_columns,
    date_parts,
    incident_timestamp,
)
from emberstar.functions.hashing import hash_expr
from emberstar.functions.text import fold_text, trim_space

__all__ = [
    "calendar_columns",
    "date_parts",
    "fold_text",
    "hash_expr",
    "incident_timestamp",
    "trim_space",
]
