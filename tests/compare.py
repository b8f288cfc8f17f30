"""Row comparison helpers for tests: order-free, NULL-aware, with a float tolerance of 1e-7.

Two engines can sum the same doubles in a different order, so a mean that sits exactly on a rounding tie may come
out one unit apart in its last digit. Where a result has such rounded columns, a test names the
digits, and values that far apart are equal too.
"""

from __future__ import annotations

import math
from datetime import date, datetime, timezone
from decimal import Decimal


def _norm(v):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None).isoformat()
    if isinstance(v, (datetime, date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _equal(a, b, unit: float = 0.0) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-7 * max(1.0, abs(a), abs(b)) + unit
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_equal(x, y, unit) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple((x is None, round(x, 1) if isinstance(x, float) else str(x)) for x in row)


def _exact_part(row):
    return tuple(None if isinstance(x, float) else x for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(got, expected, label: str = "", digits: int | None = None) -> None:
    """Fail unless both have the same rows; `digits` allows one unit in that decimal place."""
    unit = 0.0 if digits is None else 10.0**-digits
    g, e = normalized(got), normalized(expected)
    groups: dict = {}
    for r in e:
        groups.setdefault(_exact_part(r), []).append(r)
    unmatched_got = []
    for r in g:
        bucket = groups.get(_exact_part(r), [])
        hit = next((i for i, x in enumerate(bucket) if _equal(r, x, unit)), None)
        if hit is None:
            unmatched_got.append(r)
        else:
            bucket.pop(hit)
    unmatched_exp = [r for bucket in groups.values() for r in bucket]
    if unmatched_got or unmatched_exp:
        raise AssertionError(
            f"{label}: got {len(g)} rows, expected {len(e)}\n only got: {unmatched_got[:5]}\n"
            f" only expected: {unmatched_exp[:5]}"
        )
