"""Strict JSON parsing without Spark's limits on key length, number length and nesting depth."""

from __future__ import annotations

import json
import re

# When nesting is truncated, values beyond this depth are validated but parsed as null.
MAX_PARSE_DEPTH = 100

_STRING_OR_BRACKET = re.compile(r'("(?:[^"\\]++|\\.)*+"?|[][{}])', re.DOTALL)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _loads(text: str) -> object:
    return json.loads(text, parse_int=float, parse_constant=_reject_constant)


def _truncate_nesting(text: str) -> str:
    """Validate deeply nested values and replace them with null, innermost first, to bound recursion depth."""
    stack, depth = [[]], 0
    for token in _STRING_OR_BRACKET.split(text):
        if token in ("[", "{") and (depth := depth + 1) % MAX_PARSE_DEPTH == 0:
            stack.append([])
        stack[-1].append(token)
        if (
            token in ("]", "}")
            and (depth := depth - 1) % MAX_PARSE_DEPTH == MAX_PARSE_DEPTH - 1
            and len(stack) > 1
        ):
            _loads("".join(stack.pop()))
            stack[-1].append(" null ")
    (root_tokens,) = stack
    return "".join(root_tokens)


def parse_object(text: str | None) -> dict | None:
    """Parse a single JSON object, or return None. Duplicate keys keep the last value; numbers are parsed as floats."""
    try:
        try:
            value = _loads(text or "")
        except RecursionError:
            value = _loads(_truncate_nesting(text))
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def get_string_field(obj: dict, key: str) -> str | None:
    """Return a field's value if it is a string, else None. Unpaired surrogates become ``?``, matching Spark."""
    value = obj.get(key)
    return value.encode(errors="replace").decode() if isinstance(value, str) else None
