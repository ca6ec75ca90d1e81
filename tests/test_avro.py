"""Avro encoding: published byte vectors, and a round trip through a plain decoder."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from versionist.functions.avro import AvroField, avro_long, avro_record, avro_schema_json, avro_string


def _read_long(buf: bytes, pos: int) -> tuple[int, int]:
    shift, acc = 0, 0
    while True:
        b = buf[pos]
        pos += 1
        acc |= (b & 0x7F) << shift
        shift += 7
        if not b & 0x80:
            break
    return (acc >> 1) ^ -(acc & 1), pos


def _decode(buf: bytes, fields: list[AvroField]) -> dict:
    pos, out = 0, {}
    for f in fields:
        if f.nullable:
            branch, pos = _read_long(buf, pos)
            if branch == 0:
                out[f.name] = None
                continue
        if f.type in ("long", "int"):
            out[f.name], pos = _read_long(buf, pos)
        elif f.type == "date":
            days, pos = _read_long(buf, pos)
            out[f.name] = dt.date(1970, 1, 1) + dt.timedelta(days=days)
        elif f.type == "string":
            n, pos = _read_long(buf, pos)
            out[f.name] = buf[pos : pos + n].decode("utf-8")
            pos += n
        elif f.type == "boolean":
            out[f.name] = bool(buf[pos])
            pos += 1
    assert pos == len(buf)
    return out


def test_long_byte_vectors(spark):
    values = [0, 1, -1, 63, 64, 1499, 2**55 - 1, 2**55, 2**62 - 1, 2**63 - 1, -(2**63)]
    expected = ["00", "02", "01", "7E", "8001", "B617", "FEFFFFFFFFFFFF7F", "808080808080808001", "FEFFFFFFFFFFFFFF7F", "FEFFFFFFFFFFFFFFFF01", "FFFFFFFFFFFFFFFFFF01"]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = [r[0] for r in df.select(F.hex(F.expr(avro_long("v")))).collect()]
    assert got == expected


def test_string_byte_vector(spark):
    df = spark.createDataFrame([("customer1",)], "s string")
    assert df.select(F.hex(F.expr(avro_string("s")))).first()[0] == "12637573746F6D657231"


def test_record_round_trip(spark):
    rnd = random.Random(7)
    fields = [
        AvroField("id", "id", "long"),
        AvroField("day", "day", "date", nullable=True),
        AvroField("name", "name", "string", nullable=True),
        AvroField("flag", "flag", "boolean"),
    ]
    rows = []
    for i in range(300):
        rows.append(
            (
                rnd.choice([0, -1, 1, 2**62, -(2**40), rnd.randint(-(2**63), 2**63 - 1)]),
                rnd.choice([None, dt.date(1970, 1, 1), dt.date(1969, 12, 31), dt.date(2059, 12, 31)]),
                # made-up names, including empty text and multi-byte characters
                rnd.choice([None, "", "Zoë", "李小龍", "o'brien", "x" * 300]),
                rnd.random() < 0.5,
            )
        )
    df = spark.createDataFrame(rows, "id long, day date, name string, flag boolean")
    encoded = df.select("id", "day", "name", "flag", avro_record(fields).alias("value")).collect()
    for r in encoded:
        assert _decode(bytes(r.value), fields) == {"id": r.id, "day": r.day, "name": r.name, "flag": r.flag}


def test_schema_text_names_unions():
    text = avro_schema_json("Customer", [AvroField("customer_id", "party_number", "long"), AvroField("email", "email", "string", True)])
    assert '"name": "email", "type": ["null", "string"]' in text
