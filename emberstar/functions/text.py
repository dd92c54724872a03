"""Text normalisation used to merge spelling variants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (?U) makes \s match every Unicode white-space character, including the
# no-break space that some deliveries append to names.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_INNER_SPACE = r"(?U)\s+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: Column | str) -> Column:
    """Remove white space (any Unicode white space) from both ends; NULL stays NULL."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def fold_text(c: Column | str, collapse_inner: bool = True) -> Column:
    """Fold a spelling: trim, make inner white-space runs one space, upper-case.

    Empty text folds to ''; NULL stays NULL.
    """
    t = trim_space(c)
    if collapse_inner:
        t = F.regexp_replace(t, _INNER_SPACE, " ")
    return F.upper(t)
