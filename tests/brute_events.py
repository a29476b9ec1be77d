"""A plain-Python model of the message queries, row by row, for tests.

It reads the Parquet file with pyarrow and follows the rules literally,
with the standard ``json`` module: the text must start (after white space)
with one complete JSON object, text after it is ignored, the last
occurrence of a key wins, and ids and times must be whole numbers within
signed 64 bits.
"""

from __future__ import annotations

import json
import math
from decimal import Decimal
from collections import defaultdict

import pyarrow.parquet as pq

FIELDS = ("id", "name", "price", "tags", "time")
I64_MIN, I64_MAX = -(1 << 63), (1 << 63) - 1
SEC = 1_000_000


class _Obj(list):
    """Key/value pairs of a JSON object, in text order."""


def _no_constant(text):
    raise ValueError(f"not JSON: {text}")


_DECODER = json.JSONDecoder(object_pairs_hook=_Obj, parse_constant=_no_constant)


def _plain(value):
    if isinstance(value, _Obj):
        return {k: _plain(v) for k, v in value}
    if isinstance(value, list):
        return [_plain(v) for v in value]
    return value


def _text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(_plain(value), separators=(",", ":"), ensure_ascii=False)


def screen(raw: bytes | None):
    """(reason, fields) where fields maps present keys to raw JSON values."""
    if raw is None:
        return "null_payload", None
    text = raw.decode("utf-8", errors="replace")
    if len(text) < 2:
        return "too_short", None
    start = len(text) - len(text.lstrip(" \t\n\r"))
    try:
        value, _ = _DECODER.raw_decode(text, start)
    except ValueError:
        return "malformed", None
    if not isinstance(value, _Obj):
        return "malformed", None
    fields = {}
    for key, item in value:
        if key in FIELDS:
            fields[key] = item
    for key in ("id", "time"):
        item = fields.get(key)
        if item is not None and (isinstance(item, bool) or not isinstance(item, int)
                                 or not I64_MIN <= item <= I64_MAX):
            return "bad_field", fields
    price = fields.get("price")
    if price is not None and (isinstance(price, bool) or not isinstance(price, (int, float))):
        return "bad_field", fields
    tags = fields.get("tags")
    if tags is not None and not isinstance(tags, list):
        return "bad_field", fields
    return None, fields


def decode(fields: dict, default_price: bool) -> dict:
    price = fields.get("price")
    if price is not None:
        price = float(price)
    if default_price and "price" not in fields:
        price = 0.0
    tags = fields.get("tags")
    return {
        "id": fields.get("id"),
        "name": _text(fields.get("name")),
        "price": price,
        "tags": None if tags is None else [_text(t) for t in tags],
        "time": fields.get("time"),
    }


def load(tables_dir: str) -> list[dict]:
    table = pq.read_table(f"{tables_dir}/messages.parquet")
    rows = []
    for r in table.to_pylist():
        ts = r["timestamp"]
        r["ts_us"] = int(round(ts.timestamp() * SEC)) if ts is not None else None
        r["reason"], fields = screen(r["value"])
        if r["reason"] is None:
            r["event"] = decode(fields, default_price=False)
            r["event_dp"] = decode(fields, default_price=True)
        rows.append(r)
    return rows


def accepted(rows):
    return [r for r in rows if r["reason"] is None]


def windows_of(ts_us: int, length_s: int = 30, slide_s: int = 10):
    first = (ts_us // (slide_s * SEC)) * slide_s * SEC
    return [(first - k * slide_s * SEC, first - k * slide_s * SEC + length_s * SEC)
            for k in range(length_s // slide_s)]


def revenue(price):
    return price if price is not None and price > 0 else 0.0


def key_text(v):
    return "null" if v is None else str(v)


def window_results(rows):
    """(window_start_us, id, time) -> dict(count, revenue, name, price, tags, window_end)."""
    groups = defaultdict(lambda: {"count": 0, "revenue": Decimal(0), "first": None})
    for r in accepted(rows):
        e = r["event_dp"]
        order = (r["ts_us"], r["topic"], r["partition"], r["offset"])
        for start, end in windows_of(r["ts_us"]):
            g = groups[(start, e["id"], e["time"])]
            g["count"] += 1
            g["revenue"] += Decimal(repr(revenue(e["price"])))
            g["window_end"] = end
            if g["first"] is None or order < g["first"][0]:
                g["first"] = (order, e)
    out = {}
    for key, g in groups.items():
        e = g["first"][1]
        out[key] = {"window_end": g["window_end"], "count": g["count"],
                    "revenue": float(g["revenue"]),
                    "name": e["name"], "price": e["price"], "tags": e["tags"]}
    return out


def java_double(value) -> str:
    """Double text as the JVM writes it: shortest digits, E form outside [1e-3, 1e7)."""
    if value is None:
        return "null"
    if math.isnan(value):
        return "NaN"
    if math.isinf(value):
        return "Infinity" if value > 0 else "-Infinity"
    if value == 0:
        return "-0.0" if math.copysign(1, value) < 0 else "0.0"
    sign = "-" if value < 0 else ""
    mag = abs(value)
    digits, exp = _shortest(mag)
    if 1e-3 <= mag < 1e7:
        point = exp + 1
        if point <= 0:
            return f"{sign}0.{'0' * -point}{digits}"
        if point >= len(digits):
            return f"{sign}{digits}{'0' * (point - len(digits))}.0"
        return f"{sign}{digits[:point]}.{digits[point:]}"
    frac = digits[1:] or "0"
    return f"{sign}{digits[0]}.{frac}E{exp}"


def _shortest(mag: float):
    text = repr(mag)
    mantissa, _, exponent = text.partition("e")
    exp10 = int(exponent) if exponent else 0
    whole, _, frac = mantissa.partition(".")
    digits = (whole + frac).lstrip("0")
    lead = len(whole.lstrip("0")) if whole.strip("0") else -(len(frac) - len(frac.lstrip("0")))
    exp = exp10 + (lead - 1 if whole.strip("0") else lead - 1)
    digits = digits.rstrip("0") or "0"
    return digits, exp
