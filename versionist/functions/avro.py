"""Avro binary encoding as Spark column expressions.

Each message value is one raw Avro datum (no container header, no schema id), the
form a Kafka producer writes with a plain Avro serializer. The encoders below build
the bytes with built-in expressions, so encoding runs inside whole-stage code
generation on the executors. Covered types: long, int, date (days since the epoch),
string, boolean, and ``[null, T]`` unions of those; flat records concatenate their
fields' encodings in schema order.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# The encoders take and give SQL text: Spark parses one expression per record, where building
# the same tree column by column takes longer than encoding many rows.


def _varint(value: str) -> str:
    """A non-negative number (as 64 unsigned bits) in groups of seven bits, lowest first; every
    byte but the last has its top bit set."""

    def group(k: int, more: bool, place: int) -> str:
        return f"shiftleft(shiftrightunsigned({value}, {7 * k}) & 127L | {128 if more else 0}L, {8 * place})"

    # Up to eight bytes form one number, so most values take a single conversion.
    cases = " ".join(
        f"WHEN shiftrightunsigned({value}, {7 * n}) = 0 THEN lpad(hex({' | '.join(group(k, k < n - 1, n - 1 - k) for k in range(n))}), {2 * n}, '0')"
        for n in range(1, 9)
    )
    eight = f"hex({' | '.join(group(k, True, 7 - k) for k in range(8))})"
    rest = f"shiftrightunsigned({value}, 56)"
    return (
        f"unhex(CASE {cases} WHEN {rest} < 128 THEN concat({eight}, lpad(hex({rest}), 2, '0'))"
        f" ELSE concat({eight}, hex(shiftleft({rest} & 127L | 128L, 8) | shiftrightunsigned({rest}, 7))) END)"
    )


def avro_long(value: str) -> str:
    """Zig-zag varint of a long (0 -> 00, -1 -> 01, 1 -> 02, 64 -> 8001)."""
    number = f"CAST({value} AS BIGINT)"
    return _varint(f"(shiftleft({number}, 1) ^ shiftright({number}, 63))")


def avro_int(value: str) -> str:
    """An Avro int; for values in int range its bytes equal those of the long."""
    return avro_long(f"CAST({value} AS INT)")


def avro_date(value: str) -> str:
    """A date as the Avro int count of days since 1970-01-01."""
    return avro_long(f"unix_date(CAST({value} AS DATE))")


def avro_string(value: str) -> str:
    """UTF-8 byte length as an Avro long, followed by the bytes."""
    return f"concat({_varint(f'(2L * octet_length({value}))')}, encode({value}, 'UTF-8'))"


def avro_boolean(value: str) -> str:
    return f"CASE WHEN {value} THEN X'01' ELSE X'00' END"


_ENCODERS = {
    "long": avro_long,
    "int": avro_int,
    "date": avro_date,
    "string": avro_string,
    "boolean": avro_boolean,
}


def avro_nullable(encoded: str, value: str) -> str:
    """``[null, T]`` union: branch index 0 for NULL, else index 1 and the value."""
    return f"CASE WHEN {value} IS NULL THEN X'00' ELSE concat(X'02', {encoded}) END"


@dataclass(frozen=True)
class AvroField:
    """One record field: its Avro name, the column that feeds it, its type and nullability."""

    name: str
    source: str
    type: str
    nullable: bool = False


def avro_record(fields: Sequence[AvroField]) -> Column:
    """Raw binary datum of a flat record: the fields' encodings in order."""
    parts = []
    for field in fields:
        if field.type not in _ENCODERS:
            raise ValueError(f"unsupported Avro type {field.type!r} for field {field.name!r}")
        value = "`" + field.source.replace("`", "``") + "`"
        encoded = _ENCODERS[field.type](value)
        parts.append(avro_nullable(encoded, value) if field.nullable else encoded)
    return F.expr(f"concat({', '.join(parts)})")


def avro_schema_json(record_name: str, fields: Sequence[AvroField]) -> str:
    """The Avro schema text that :func:`avro_record` writes, for consumers of the topic."""

    def avro_type(field: AvroField):
        base = {"type": "int", "logicalType": "date"} if field.type == "date" else field.type
        return ["null", base] if field.nullable else base

    return json.dumps(
        {"type": "record", "name": record_name, "fields": [{"name": f.name, "type": avro_type(f)} for f in fields]}
    )
