"""Single-pass removal of members from valid JSON text, at any nesting depth."""

import json
import re
import sys
from collections.abc import Callable
from functools import lru_cache, partial
from json.encoder import encode_basestring

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from forgepulse.functions.json_nodes import LITERAL, STRING

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes a member's key and path pattern, and returns the reason to drop it, or None to keep it.
DropReasonFn = Callable[[str, str], str | None]

DECISION_CACHE_SIZE = 4096

# Matches a scalar or a bracket, optionally preceded by its member name.
_ITEM = re.compile(rf",?(?:({STRING})\s*+:\s*+)?({STRING}|{LITERAL}|[\[\]{{}}])")
_DEPTH_DELTAS = {"[": 1, "{": 1, "]": -1, "}": -1}
_ESCAPE = re.compile(r"(\\\\|\\u00)((?<=0)..|)")
_REDACTION_RESULT_TYPE = pa.struct(
    {"cell": pa.string(), "reasons": pa.list_(pa.string())}
)


def drop_members(json_text: Column, reason: DropReasonFn) -> Column:
    """Drop members at any depth, returning a struct of the redacted `cell` and the drop `reasons`.

    `reason` receives each member's key and path pattern, which is its path with `[]` in place of
    each array index. Values keep their source text. The input must be valid JSON or null.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        classify = lru_cache(DECISION_CACHE_SIZE)(partial(_classify_item, reason))
        redacted = (
            _redact_json(text.as_py(), classify) if text.is_valid else None
            for text in texts
        )
        return pa.array(redacted, _REDACTION_RESULT_TYPE, size=len(texts))

    return arrow_udf(redact_batch, from_arrow_type(_REDACTION_RESULT_TYPE))(json_text)


def normalize_escapes(text: str) -> str:
    """Uppercase the hex digits in Unicode escapes from Python's JSON encoder to match Spark's `to_json`."""
    return (
        _ESCAPE.sub(lambda match: match[1] + match[2].upper(), text)
        if "\\u" in text
        else text
    )


def _classify_item(
    reason: DropReasonFn, parent: str | None, name: str
) -> tuple[str, str, str | None]:
    """Return an item's key prefix, path pattern and drop reason. `parent` is None for the root."""
    if not name:
        return "", "" if parent is None else f"{parent}[]", None
    key = json.loads(name).encode(errors="replace").decode()
    pattern = f"{parent}.{key}" if parent else key
    return (
        f"{normalize_escapes(encode_basestring(key))}:",
        pattern,
        reason(key, pattern),
    )


def _redact_json(text: str, classify: Callable) -> tuple[str, list[str]]:
    output_parts = []
    reasons = []
    pattern_stack = [None]
    separator, skip_depth = "", 0
    for name, token in _ITEM.findall(text):
        depth_delta = _DEPTH_DELTAS.get(token[0], 0)
        if skip_depth:
            skip_depth += depth_delta
        elif depth_delta < 0:
            pattern_stack.pop()
            output_parts.append(token)
            separator = ","
        else:
            key_prefix, pattern, drop_reason = classify(pattern_stack[-1], name)
            if drop_reason is not None:
                reasons.append(drop_reason)
                skip_depth = depth_delta
                continue
            output_parts.append(f"{separator}{key_prefix}{token}")
            separator = "" if depth_delta else ","
            if depth_delta:
                pattern_stack.append(pattern)
    return "".join(output_parts), reasons
