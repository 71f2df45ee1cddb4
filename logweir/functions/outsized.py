"""Fallback parser for the rare JSON documents that are valid but exceed Spark's parser limits."""

import json
import re
import sys
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle the UDF helpers by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Spark caps nesting depth and digits at 1,000, and key and string lengths much higher. Shorter text cannot hit a limit.
SAFE_LENGTH = 1_000

# Beyond this depth only a value's type matters: the most deeply nested fields are those of the events in a batch.
_MAX_NESTING_DEPTH = 3

_JSON_FRAGMENT_PATTERN = re.compile(
    r"""(?:[^"\[\]{}]++|"(?:[^"\\]++|\\.)*+"?)++|.""", re.DOTALL
)


def shrink_json(text: Column) -> Column:
    """Return a struct of an equivalent `text` within the parser limits and its `long_strings`; null if not strict JSON.

    Each long string is replaced by its index in `long_strings`. Numbers and booleans, which no field accepts,
    become empty arrays, as do deeply nested containers. Entries with long keys match no field and are dropped.
    """
    return F.arrow_udf(_shrink_json_batch, "text string, long_strings array<string>")(
        text
    )


def _shrink_json_batch(texts: pa.Array) -> pa.Array:
    result_type = pa.struct(
        {"text": pa.string(), "long_strings": pa.list_(pa.string())}
    )
    if texts.null_count == len(texts):
        return pa.nulls(len(texts), result_type)
    return pa.array(
        [text and _shrink_json_text(text) for text in texts.to_pylist()], result_type
    )


def _shrink_json_text(text: str) -> tuple[str, list[bytes]] | None:
    long_strings = []

    def shrink_value(value: Any) -> Any:
        if isinstance(value, dict):
            return {
                key: shrink_value(child)
                for key, child in value.items()
                if len(key) <= SAFE_LENGTH
            }
        if isinstance(value, list):
            return [shrink_value(element) for element in value]
        if isinstance(value, str) and len(value) > SAFE_LENGTH:
            long_strings.append(value.encode(errors="replace"))
            return len(long_strings) - 1
        return [] if isinstance(value, bool) else value

    try:
        return (
            json.dumps(shrink_value(_load_strict_json(_prune_deep_nesting(text)))),
            long_strings,
        )
    except ValueError:
        return None


def _prune_deep_nesting(text: str) -> str:
    """Validate each deeply nested array or object and replace it with `[]`, using a stack to avoid recursion."""
    stack: list[list[str]] = [[]]
    for fragment in _JSON_FRAGMENT_PATTERN.findall(text):
        if fragment in ("[", "{"):
            stack.append([])
        stack[-1].append(fragment)
        if fragment in ("]", "}") and len(stack) > 1:
            container_json = "".join(stack.pop())
            if len(stack) > _MAX_NESTING_DEPTH:
                _load_strict_json(container_json)
                container_json = "[]"
            stack[-1].append(container_json)
    if len(stack) > 1:
        raise ValueError("a bracket is left open")
    return "".join(stack[0])


def _load_strict_json(text: str) -> Any:
    """Parse JSON, converting numbers to booleans. `int` rejects NaN and Infinity, which Python accepts by default."""
    return json.loads(text, parse_int=bool, parse_float=bool, parse_constant=int)
