"""Plain-Python statement of the payload rule, used as a brute-force check."""

from __future__ import annotations

import json
import math
import re

_INT_TEXT = re.compile(r"^[ \t\n\x0b\f\r]*[+-]?[0-9]+[ \t\n\x0b\f\r]*$")


def _value(v):
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        if isinstance(v, float) and not math.isfinite(v):
            return None
        return int(v) != 0
    if isinstance(v, str):
        return bool(re.search("[1-9]", v)) if _INT_TEXT.match(v) else None
    return None


def _refuse(name):
    raise ValueError(f"{name} is no JSON number")


def parse_payload(text):
    """Flags of one payload by the rule, or None when it is no JSON object."""
    if text is None:
        return None
    try:
        obj = json.loads(text.replace("'", '"'), object_pairs_hook=lambda pairs: pairs, parse_constant=_refuse)
    except ValueError:
        return None
    if not isinstance(obj, list) or (obj and not isinstance(obj[0], tuple)):
        return None
    out = {}
    for key, value in obj:
        stripped = key.strip("$")
        out.pop(stripped, None)
        out[stripped] = _value(value)
    return out
