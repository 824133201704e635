"""A plain-Python statement of the refine rules, used to check the Spark job.

It parses each payload with Python's json module, keeping decimal text
exact, and applies the field rules one record at a time. It is slow and
meant only for test-sized tables.
"""

import datetime as dt
import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
EPOCH_MIN, EPOCH_MAX = Decimal(-62135596800), Decimal(253402300800)
ISO = re.compile(
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
)
NUMERIC = re.compile(r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$")
UTC = dt.timezone.utc
STRING_FIELDS = ("symbol", "broker", "currency", "exchange")


class Open(Exception):
    """The record falls in a case the rules leave open."""


def _is_number(v):
    return isinstance(v, (int, float, Decimal)) and not isinstance(v, bool)


def _epoch(seconds: Decimal):
    seconds = seconds.quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    if not (EPOCH_MIN <= seconds < EPOCH_MAX):
        return None
    micros = int(seconds * 1_000_000)
    return dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(microseconds=micros)


def _iso(text: str):
    if not ISO.match(text):
        return None
    t = text.replace(" ", "T", 1)
    frac = re.search(r"[.]([0-9]+)", t)
    if frac and len(frac.group(1)) > 6:
        t = t.replace(frac.group(0), "." + frac.group(1)[:6])
    try:
        parsed = dt.datetime.fromisoformat(t)
    except ValueError:
        return None  # shaped like a date-time, but no such date or time
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=UTC)
    return parsed.astimezone(UTC)


def trade_time(v):
    if v is None:
        return None
    if _is_number(v):
        if isinstance(v, float) and (math.isnan(v) or math.isinf(v)):
            return None
        return _epoch(Decimal(v) if isinstance(v, int) else v)
    if isinstance(v, str):
        if NUMERIC.match(v):
            try:
                return _epoch(Decimal(v.strip()))
            except InvalidOperation:
                return None
        return _iso(v)
    return None


def native_trade_time(v):
    """JSON integers are epoch seconds, ISO strings instants, and dates their midnight."""
    if isinstance(v, int) and not isinstance(v, bool):
        t = _epoch(Decimal(v))
        if t is None:
            raise Open("integer trade time beyond the supported years")
        return t
    if isinstance(v, str):
        if re.fullmatch(r"[0-9]{4}(-[0-9]{2}(-[0-9]{2})?)?", v):
            return _iso(v + "0000-01-01"[len(v):] + "T00:00:00Z")
        return _iso(v)
    return None


def _round_price(v: float):
    if math.isnan(v) or math.isinf(v):
        return v
    return float(Decimal(repr(v)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def refine_record(key: bytes | None, value: bytes | None, native: bool = False) -> tuple:
    """The nine silver values of one record (trade time as an aware UTC datetime)."""
    k = None if key is None else key.decode("utf-8").strip(" ")
    fields = dict.fromkeys(("id", "symbol", "price", "broker", "quantity", "currency",
                            "exchange", "timestamp"))
    try:
        text = None if value is None else value.decode("utf-8")
    except UnicodeDecodeError:
        raise Open("invalid UTF-8") from None
    try:
        obj = json.loads(text, parse_float=Decimal) if text else None
    except ValueError:
        obj = None
    if isinstance(obj, dict):
        v = obj.get("id")
        fields["id"] = v if isinstance(v, int) and not isinstance(v, bool) and INT_MIN <= v <= INT_MAX else None
        for name in ("price", "quantity"):
            v = obj.get(name)
            fields[name] = _round_price(float(v)) if name == "price" and _is_number(v) else (
                float(v) if _is_number(v) else None)
        for name in STRING_FIELDS:
            v = obj.get(name)
            if isinstance(v, str):
                fields[name] = v.strip(" ")
            elif v is None:
                fields[name] = None
            elif isinstance(v, bool):
                fields[name] = "true" if v else "false"
            elif isinstance(v, int):
                fields[name] = str(v)
            elif isinstance(v, (dict, list)):
                fields[name] = None
            else:
                raise Open(f"{name} holds a fractional number")
        reading = native_trade_time if native else trade_time
        fields["timestamp"] = reading(obj.get("timestamp"))
    return (k, *fields.values())
