"""Row keys and fingerprints over a list of tracked columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def composite_key(columns: Sequence[str], sep: str = "|") -> Column:
    """Non-NULL values joined with ``sep``. NULLs vanish without a placeholder, so two
    different rows can share a key; use :func:`json_fingerprint` when that matters."""
    return F.concat_ws(sep, *[F.col(c) for c in columns])


def sha256_hex(text: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes of ``text``."""
    return F.sha2(text, 256)


def row_hash(columns: Sequence[str], sep: str = "|") -> Column:
    """SHA-256 of :func:`composite_key`."""
    return sha256_hex(composite_key(columns, sep))


def json_object(columns: Sequence[str]) -> Column:
    """The columns as a compact JSON object in column order, NULLs written as null."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})


def json_fingerprint(columns: Sequence[str]) -> Column:
    """SHA-256 of :func:`json_object`: unambiguous, NULL kept apart from any text."""
    return sha256_hex(json_object(columns))
