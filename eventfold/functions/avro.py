"""Registry-framed Avro messages: decoded in Arrow batches, encoded mostly with column expressions.

A framed message is byte 0, a four-byte big-endian schema id, then the Avro
binary body.  The id chooses the writer schema, so one topic may mix several.

Supported field types are the ones the feeds use: ``int``, ``long``
(zig-zag varints), ``float``, ``double``, ``boolean``, ``string``
(length-prefixed UTF-8) and the nullable union ``["null", T]``.

Decoding takes a whole Arrow batch through one field after the other with
numpy, since every field starts where the one before it ended.  It is strict:
a body must be consumed exactly (no bytes short, none left over), strings must
be valid UTF-8, ints must fit 32 bits and a union branch must be 0 or 1.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventfold.functions.time import instant

HEADER_BYTES = 5
# Longest varint read for each use.  A string length is a long on the wire,
# but no Spark value can exceed 2^31 bytes, so five bytes (35 bits) cover
# every readable string; a union branch must be 0 or 1, a single byte.
_MAX_VARINT = {"int": 5, "long": 10, "length": 5, "branch": 1}
_FIXED = {"float": np.dtype("<f4"), "double": np.dtype("<f8"), "boolean": np.dtype("u1")}
_SPARK_TYPES = {"long": "bigint"}

# Reasons a framed record does not decode.
NULL_VALUE, UNKNOWN_SCHEMA, BAD_BODY = "null_value", "unknown_schema", "bad_body"


def frame_header(schema_id: int) -> bytearray:
    """The five header bytes of a message written with ``schema_id``."""
    return bytearray(b"\x00" + int(schema_id).to_bytes(4, "big"))


# ---------------------------------------------------------------- decoding

class _Bodies:
    """Avro bodies that are read side by side, field by field.

    Body ``i`` runs from ``at[i]`` to ``end[i]`` of ``data``.  Where ``ok`` is false a
    body has turned out not to fit, and what is read from it means nothing.
    """

    def __init__(self, data: np.ndarray, at: np.ndarray, end: np.ndarray):
        self.data, self.at, self.end = data, at, end
        self.ok = np.ones(len(at), bool)

    def varint(self, kind: str) -> np.ndarray:
        value = np.zeros(len(self.at), np.uint64)
        going = self.ok.copy()
        for k in range(_MAX_VARINT[kind]):
            inside = going & (self.at < self.end)
            if not inside.any():
                break
            byte = self.data[np.where(inside, self.at, 0)]
            value |= np.where(inside, byte & 127, 0).astype(np.uint64) << np.uint64(7 * k)
            self.at = self.at + inside
            going &= ~(inside & (byte < 128))
        self.ok &= ~going
        if kind in ("int", "length"):
            self.ok &= value < 1 << 32
        return (value >> np.uint64(1)).astype(np.int64) ^ -(value & np.uint64(1)).astype(np.int64)

    def string(self) -> pa.Array:
        length = self.varint("length")
        self.ok &= (length >= 0) & (length <= self.end - self.at)
        length = np.where(self.ok, length, 0)
        starts, self.at = self.at, self.at + length
        offsets = np.concatenate([[0], np.cumsum(length)])
        taken = self.data[np.repeat(starts - offsets[:-1], length) + np.arange(offsets[-1])]
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(taken)]
        found = pa.Array.from_buffers(pa.large_binary(), len(length), buffers)
        try:
            return found.cast(pa.string())
        except pa.ArrowInvalid:  # at least one is no UTF-8
            texts = [_text(value) for value in found.to_pylist()]
            self.ok &= np.array([text is not None for text in texts])
            return pa.array(texts, pa.string())

    def fixed(self, kind: str) -> pa.Array:
        """A number of fixed size, or a boolean."""
        size = _FIXED[kind].itemsize
        self.ok &= self.at + size <= self.end
        starts = np.where(self.ok, self.at, 0)
        inside = np.minimum(starts[:, None] + np.arange(size), len(self.data) - 1)
        value = self.data[inside].view(_FIXED[kind]).reshape(-1)
        self.at = self.at + size * self.ok
        if kind == "boolean":
            self.ok &= value < 2
            value = value == 1
        return pa.array(value)

    def nullable(self, branches: list) -> pa.Array:
        if len(branches) != 2 or branches[0] != "null":
            raise ValueError("only unions of the form ['null', T] are supported")
        branch = self.varint("branch")
        self.ok &= (branch == 0) | (branch == 1)
        before, given = self.ok, branch == 1
        self.ok = before & given
        value = self.read(branches[1])  # moves on only where a value is given
        self.ok = np.where(given, self.ok, before)
        return pc.if_else(pa.array(given), value, pa.scalar(None, value.type))

    def read(self, avro_type) -> pa.Array:
        if isinstance(avro_type, list):
            return self.nullable(avro_type)
        if avro_type in ("int", "long"):
            value = self.varint(avro_type)
            return pa.array(value.astype(np.int32) if avro_type == "int" else value)
        if avro_type == "string":
            return self.string()
        if avro_type in _FIXED:
            return self.fixed(avro_type)
        raise ValueError(f"unsupported Avro type {avro_type!r}")

    def record(self, fields: list) -> list[pa.Array]:
        """All fields; afterwards ``ok`` tells which bodies hold exactly one record."""
        found = [self.read(avro_type) for _, avro_type in fields]
        self.ok &= self.at == self.end
        return found


def _text(value: bytes) -> str | None:
    try:
        return value.decode()
    except UnicodeDecodeError:
        return None


def _read_frames(frames: pa.Array, schemas: dict[int, list]) -> tuple[pa.Array, pa.Array, dict[int, list[pa.Array]]]:
    """Schema id and reason of every frame, and for each schema its fields, null where it does not apply."""
    frames = frames.cast(pa.large_binary())
    buffers, n = frames.buffers(), len(frames)
    offsets = np.frombuffer(buffers[1], np.int64)[frames.offset:frames.offset + n + 1] if n else np.zeros(1, np.int64)
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] else np.zeros(0, np.uint8)
    data = data if len(data) else np.zeros(1, np.uint8)  # there is always a first byte to look at
    start, end, missing = offsets[:-1], offsets[1:], np.array(frames.is_null(), bool)
    framed = (end - start >= HEADER_BYTES) & ~missing
    head = data[np.where(framed, start, 0)[:, None] + np.arange(HEADER_BYTES) * framed[:, None]]
    framed &= head[:, 0] == 0
    ids = np.ascontiguousarray(head[:, 1:]).view(">u4").reshape(-1).astype(np.int64)
    decoded, found = np.zeros(n, bool), {}
    for schema_id, fields in schemas.items():
        rows = np.flatnonzero(framed & (ids == schema_id))
        bodies = _Bodies(data, start[rows] + HEADER_BYTES, end[rows])
        columns = bodies.record(fields)
        good = np.flatnonzero(bodies.ok)
        decoded[rows[good]] = True
        place = np.full(n, -1)
        place[rows[good]] = good
        found[schema_id] = [column.take(pa.array(place, mask=place < 0)) for column in columns]
    known = framed & np.isin(ids, list(schemas))
    reason = np.select([missing, ~known, ~decoded], [NULL_VALUE, UNKNOWN_SCHEMA, BAD_BODY], "")
    return pa.array(ids, mask=~framed), pa.array(reason, pa.string(), mask=decoded), found


def _ddl(fields: list) -> str:
    types = [t[1] if isinstance(t, list) else t for _, t in fields]
    return ", ".join(f"`{name}`: {_SPARK_TYPES.get(t, t)}" for (name, _), t in zip(fields, types, strict=True))


def _struct(columns: list[pa.Array], names: list[str], mask: pa.Array | None = None) -> pa.Array:
    return pa.StructArray.from_arrays(columns, names, mask=mask)


def _add(df: DataFrame, decoded: Column, new: list[str]) -> DataFrame:
    """``df`` with the members of a decoded struct as columns.

    A one-row generator keeps later filters on them above the decoding, which so runs once.
    """
    return df.select(*[c for c in df.columns if c not in new], F.inline(F.array(decoded)))


def decode_frame(df: DataFrame, value_col: str, schema_id: int, fields: list, *, prefix: str = "",
                 reason_col: str = "reason", event_time: tuple[str, int] | None = None) -> DataFrame:
    """Decode a framed Avro column, adding the fields and a ``reason`` column.

    ``reason`` is null for a decoded record, else ``null_value``,
    ``unknown_schema`` (first byte not 0 or a different id) or ``bad_body``
    (too short, bytes left over, invalid UTF-8, bad union branch).
    ``event_time`` names the key column and its schema id; the time in it is then
    decoded in the same pass, see :func:`decode_event_time`.
    """
    fields = [(prefix + name, avro_type) for name, avro_type in fields]
    names = [name for name, _ in fields]
    if not event_time:
        @F.arrow_udf(f"struct<{_ddl([*fields, (reason_col, 'string')])}>")
        def decode(values: pa.Array) -> pa.Array:
            _, reason, found = _read_frames(values, {schema_id: fields})
            return _struct([*found[schema_id], reason], [*names, reason_col])
        return _add(df, decode(F.col(value_col)), [*names, reason_col])

    key_col, key_id = event_time

    @F.arrow_udf(f"struct<{_ddl([*fields, (reason_col, 'string'), ('_millis', 'long')])}>")
    def decode_both(values: pa.Array, keys: pa.Array) -> pa.Array:
        _, reason, found = _read_frames(values, {schema_id: fields})
        millis = _read_frames(keys, {key_id: [("ms", "long")]})[2][key_id]
        return _struct([*found[schema_id], reason, *millis], [*names, reason_col, "_millis"])
    out = _add(df, decode_both(F.col(value_col), F.col(key_col)), [*names, reason_col, "event_time"])
    return out.withColumn("event_time", instant(F.col("_millis"))).drop("_millis")


def decode_by_schema(df: DataFrame, value_col: str, schemas: dict[int, list], *, reason_col: str = "reason",
                     event_time: tuple[str, list[int]] | None = None) -> DataFrame:
    """Decode a column whose frames were written with different schemas, each by the id it carries.

    Adds ``schema_id`` (null without a frame header), ``reason`` as :func:`decode_frame` does,
    and for each schema a struct ``schema_<id>``, null in records of the others.
    ``event_time`` names the key column and the schema ids that its times may have.
    """
    names = [f"schema_{i}" for i in schemas]
    structs = [f"{name}: struct<{_ddl(fields)}>" for name, fields in zip(names, schemas.values(), strict=True)]
    key_col, key_ids = event_time or (value_col, [])

    @F.arrow_udf(f"struct<schema_id: bigint, {reason_col}: string, _millis: bigint, {', '.join(structs)}>")
    def decode(values: pa.Array, keys: pa.Array) -> pa.Array:
        ids, reason, found = _read_frames(values, schemas)
        other = pc.is_valid(reason)
        rows = [_struct(columns, [name for name, _ in schemas[i]], pc.or_(other, pc.not_equal(ids, i).fill_null(True)))
                for i, columns in found.items()]
        times = _read_frames(keys, {i: [("ms", "long")] for i in key_ids})[2]
        millis = pc.coalesce(*[time for (time,) in times.values()], pa.nulls(len(values), pa.int64()))
        return _struct([ids, reason, millis, *rows], ["schema_id", reason_col, "_millis", *names])
    out = _add(df, decode(F.col(value_col), F.col(key_col)), ["schema_id", reason_col, *names])
    return (out.withColumn("event_time", instant(F.col("_millis"))) if event_time else out).drop("_millis")


def decode_event_time(df: DataFrame, key_col: str, schema_id: int, out: str = "event_time") -> DataFrame:
    """The message key, an Avro record of one ``long`` in epoch milliseconds, as a UTC instant."""
    @F.arrow_udf("struct<_millis: bigint>")
    def decode(keys: pa.Array) -> pa.Array:
        return _struct(_read_frames(keys, {schema_id: [("ms", "long")]})[2][schema_id], ["_millis"])
    return _add(df, decode(F.col(key_col)), [out]).withColumn(out, instant(F.col("_millis"))).drop("_millis")


# ---------------------------------------------------------------- encoding

def zigzag(v: Column) -> Column:
    """Zig-zag map of a signed long to an unsigned one (as a bigint)."""
    v = v.cast("bigint")
    return F.shiftleft(v, 1).bitwiseXOR(F.shiftright(v, 63))


def varint(v: Column, max_bytes: int = 10) -> Column:
    """Avro varint bytes of a signed int (``max_bytes=5``) or long."""
    z = zigzag(v)
    parts = []
    for k in range(max_bytes):
        group = F.shiftrightunsigned(z, 7 * k).bitwiseAND(F.lit(127))
        # The JVM masks shift distances to 6 bits, so the last byte is tested apart.
        more = F.shiftrightunsigned(z, 7 * (k + 1)) != 0 if k + 1 < max_bytes else F.lit(False)
        byte = F.lpad(F.hex(F.when(more, group.bitwiseOR(F.lit(128))).otherwise(group)), 2, "0")
        # Byte k is written when it is the first one or some bits remain.
        parts.append(byte if k == 0 else F.when(F.shiftrightunsigned(z, 7 * k) != 0, byte))
    return F.unhex(F.concat_ws("", *parts))


def avro_string(s: Column) -> Column:
    """Avro string bytes: varint length, then UTF-8."""
    return F.concat(varint(F.octet_length(s)), F.encode(s, "UTF-8"))


def ieee(c: Column, avro_type: str) -> Column:
    """The bytes of the nearest ``float`` or ``double``, little-endian."""
    kind = _FIXED[avro_type]

    @F.arrow_udf("binary")
    def to_bytes(numbers: pa.Array) -> pa.Array:
        with np.errstate(over="ignore"):  # too large for a float: infinite
            raw = numbers.fill_null(0).to_numpy(zero_copy_only=False).astype(kind).tobytes()
        found = pa.FixedSizeBinaryArray.from_buffers(pa.binary(kind.itemsize), len(numbers), [None, pa.py_buffer(raw)])
        return pc.if_else(numbers.is_valid(), found.cast(pa.binary()), pa.scalar(None, pa.binary()))
    return to_bytes(c.cast("double"))


def encode_field(c: Column, avro_type) -> Column:
    if isinstance(avro_type, list):
        inner = encode_field(c, avro_type[1])
        return F.when(c.isNull(), F.lit(bytearray(b"\x00"))).otherwise(F.concat(F.lit(bytearray(b"\x02")), inner))
    if avro_type in ("int", "long"):
        return varint(c, _MAX_VARINT[avro_type])
    if avro_type == "string":
        return avro_string(c)
    if avro_type == "boolean":
        return F.when(c, F.lit(bytearray(b"\x01"))).otherwise(F.lit(bytearray(b"\x00")))
    if avro_type in ("float", "double"):
        return ieee(c, avro_type)
    raise ValueError(f"encoding of Avro type {avro_type!r} is not supported")


def encode_frame(schema_id: int, fields: list, columns: dict[str, Column] | None = None) -> Column:
    """A framed Avro message built from columns named like the fields."""
    parts = [F.lit(frame_header(schema_id))]
    for name, avro_type in fields:
        c = columns[name] if columns and name in columns else F.col(name)
        parts.append(encode_field(c, avro_type))
    return F.concat(*parts)


__all__ = ["decode_frame", "decode_by_schema", "decode_event_time", "encode_frame", "varint", "zigzag", "avro_string",
           "ieee", "frame_header", "NULL_VALUE", "UNKNOWN_SCHEMA", "BAD_BODY"]
