"""Plain-Python versions of the transit jobs, record by record, used as test baselines.

They read the Parquet tables with pyarrow and fold the records sequentially,
sharing no code with the Spark jobs.
"""

from __future__ import annotations

import datetime as dt
import os
import struct

import pyarrow.parquet as pq


def load(base_dir: str, name: str) -> list[dict]:
    """Rows as dicts; timestamps as naive UTC datetimes, as Spark returns them in a UTC session."""
    rows = pq.read_table(os.path.join(base_dir, f"{name}.parquet")).to_pylist()
    for r in rows:
        t = r.get("timestamp")
        if t is not None and getattr(t, "tzinfo", None) is not None:
            r["timestamp"] = t.replace(tzinfo=None) - (t.utcoffset() or dt.timedelta(0))
    return rows


def once(rows: list[dict]) -> list[dict]:
    seen, out = set(), []
    for r in rows:
        k = (r["topic"], r["partition"], r["offset"])
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


class Bad(Exception):
    pass


def _varint(buf: bytes, pos: int, max_bytes: int) -> tuple[int, int]:
    shift, acc = 0, 0
    for i in range(max_bytes):
        if pos >= len(buf):
            raise Bad("short")
        b = buf[pos]
        pos += 1
        acc |= (b & 0x7F) << shift
        shift += 7
        if not b & 0x80:
            if max_bytes == 5 and acc >= 1 << 32:
                raise Bad("int too large")
            return (acc >> 1) ^ -(acc & 1), pos
    raise Bad("varint too long")


def _read(buf: bytes, pos: int, t):
    if isinstance(t, list):
        branch, pos = _varint(buf, pos, 10)
        if branch == 0:
            return None, pos
        if branch != 1:
            raise Bad("branch")
        return _read(buf, pos, t[1])
    if t == "int":
        return _varint(buf, pos, 5)
    if t == "long":
        return _varint(buf, pos, 10)
    if t == "string":
        n, pos = _varint(buf, pos, 10)
        if n < 0 or pos + n > len(buf):
            raise Bad("short string")
        try:
            return buf[pos:pos + n].decode("utf-8"), pos + n
        except UnicodeDecodeError as e:
            raise Bad("utf8") from e
    if t == "float":
        if pos + 4 > len(buf):
            raise Bad("short float")
        return struct.unpack("<f", buf[pos:pos + 4])[0], pos + 4
    raise ValueError(t)


def decode(value: bytes | None, schema_id: int, fields: list) -> tuple[dict | None, str | None]:
    """(fields, None) for a decoded frame, else (None, reason)."""
    if value is None:
        return None, "null_value"
    if len(value) < 5 or value[0] != 0 or int.from_bytes(value[1:5], "big") != schema_id:
        return None, "unknown_schema"
    pos, out = 5, {}
    try:
        for name, t in fields:
            out[name], pos = _read(value, pos, t)
    except Bad:
        return None, "bad_body"
    if pos != len(value):
        return None, "bad_body"
    return out, None


TURNSTILE = [("station_id", "int"), ("station_name", "string"), ("line", "string")]
ARRIVAL = [("station_id", "int"), ("train_id", "string"), ("direction", "string"), ("line", "string"),
           ("train_status", "string"), ("prev_station_id", ["null", "int"]), ("prev_direction", ["null", "string"])]
WEATHER = [("temperature", "float"), ("status", "string")]


def event_ms(key: bytes | None, schema_id: int) -> int | None:
    d, _ = decode(key, schema_id, [("ms", "long")])
    return d["ms"] if d else None


def turnstile_summary(base_dir: str) -> dict[int, int]:
    counts: dict[int, int] = {}
    for r in once(load(base_dir, "turnstile_log")):
        d, _ = decode(r["value"], 2, TURNSTILE)
        if d:
            counts[d["station_id"]] = counts.get(d["station_id"], 0) + 1
    return counts


def slot_occupancy(base_dir: str) -> dict[tuple, str]:
    """Apply every decoded move in log order to a dict of slots."""
    moves = []
    for r in once(load(base_dir, "arrival_log")):
        d, _ = decode(r["value"], 4, ARRIVAL)
        if d:
            moves.append(((r["timestamp"], r["topic"], r["partition"], r["offset"]), d))
    moves.sort(key=lambda m: m[0])
    slots: dict[tuple, str] = {}
    ab = lambda x: "a" if x == "a" else "b"
    for _, m in moves:
        if m["prev_station_id"] is not None and m["prev_direction"] is not None:
            slots.pop((m["line"], m["prev_station_id"], ab(m["prev_direction"])), None)
        slots[(m["line"], m["station_id"], ab(m["direction"]))] = m["train_id"]
    return slots


def current_weather(base_dir: str) -> tuple[int, str]:
    best = None
    for r in once(load(base_dir, "weather_log")):
        d, _ = decode(r["value"], 6, WEATHER)
        if d:
            k = (r["timestamp"], r["topic"], r["partition"], r["offset"])
            if best is None or k > best[0]:
                best = (k, d)
    if best is None:
        return 70, "Sunny"
    t = int(best[1]["temperature"])
    s = " ".join(w[:1].upper() + w[1:].lower() for w in best[1]["status"].replace("_", " ").split(" "))
    return t, s


def _zz(v: int) -> bytes:
    z = (v << 1) ^ (v >> 63)
    z &= (1 << 64) - 1
    out = bytearray()
    while True:
        b = z & 0x7F
        z >>= 7
        if z:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def encode(schema_id: int, fields: list, record: dict) -> bytes:
    """A framed Avro message, written by hand for building test rows."""
    out = bytearray(b"\x00" + schema_id.to_bytes(4, "big"))
    for name, t in fields:
        v = record[name]
        if isinstance(t, list):
            if v is None:
                out += _zz(0)
                continue
            out += _zz(1)
            t = t[1]
        if t in ("int", "long"):
            out += _zz(v)
        elif t == "string":
            b = v.encode("utf-8")
            out += _zz(len(b)) + b
        elif t == "float":
            out += struct.pack("<f", v)
    return bytes(out)
