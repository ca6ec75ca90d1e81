"""Decoding of codes into labels and derived name fields."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gender labels decoded by the customer view: only these two codes are rewritten.
GENDER_LABELS_KEEP = {"M": "Male", "F": "Female"}

# Gender dictionary with its fallback label for every other value.
GENDER_LABELS = {"M": "Male", "F": "Female", "O": "Other"}
GENDER_UNKNOWN = "Unknown"


def decode_or_keep(column: str, mapping: Mapping[str, str] = GENDER_LABELS_KEEP) -> Column:
    """Exact-match decode; any other value, NULL included, passes through."""
    expr: Column | None = None
    for code, label in mapping.items():
        cond = F.col(column) == F.lit(code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.col(column)
    return expr.otherwise(F.col(column))


def _map_literal(mapping: Mapping[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for pair in mapping.items() for x in pair])


def decode_or_default(column: str, mapping: Mapping[str, str] = GENDER_LABELS, default: str = GENDER_UNKNOWN) -> Column:
    """Exact-match decode through a map literal; anything else, NULL included, gets ``default``."""
    return F.coalesce(F.try_element_at(_map_literal(mapping), F.col(column)), F.lit(default))


def is_known_code(column: str, mapping: Mapping[str, str] = GENDER_LABELS) -> Column:
    """TRUE when the value is exactly one of the dictionary's codes; NULL never matches."""
    return F.coalesce(F.col(column).isin(list(mapping)), F.lit(False))


def full_name(first: str = "first_name", last: str = "last_name") -> Column:
    """``first + ' ' + last`` without trimming; NULL when either part is NULL."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))
