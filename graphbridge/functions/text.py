"""Text predicates on keys; all stay inside Spark's generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex with Unicode classes: \s then matches every Unicode White_Space character.
_PADDED = r"(?U)^\s|\s$"
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def has_padding(col: Column) -> Column:
    """True when the text starts or ends with Unicode white space."""
    return col.rlike(_PADDED)


def name_normal_form(col: Column) -> Column:
    """Leading and trailing Unicode white space removed, then lower-cased; inner spaces kept."""
    return F.lower(F.regexp_replace(col, _EDGE_SPACE, ""))
