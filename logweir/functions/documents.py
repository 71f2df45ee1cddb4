"""Strict JSON parsing built on Spark's variant type.

`from_json` cannot distinguish a missing key from a null value, and it coerces numbers to strings. Both distinctions
affect how an event is handled, and a variant preserves them: SQL null means missing, variant null means JSON null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions import ColumnOrName, as_column
from logweir.functions.outsized import SAFE_LENGTH, shrink_json


def parse_framed(rows: DataFrame, text: str) -> DataFrame:
    """Add `_frame`, the parsed `[text, checksum of text]` with the document at `$[0]`, and its `_long_strings`.

    Spark stops parsing after the first JSON value, so it accepts `{"id": "a"} junk`. The checksum is the array's
    second element only if `text` is exactly one value, so a single parse also validates it. The Python fallback
    parser only receives text that fails to parse and is long enough to have hit one of Spark's parser limits.
    """

    def parse_with_checksum(document: ColumnOrName) -> Column:
        checksum = F.xxhash64(text).cast("string")
        return F.try_parse_json(
            F.concat(F.lit("["), document, F.lit(","), checksum, F.lit("]"))
        )

    oversized_text = F.when(
        F.col("_frame").isNull() & (F.octet_length(text) > SAFE_LENGTH), F.col(text)
    )
    return (
        rows.withColumn("_frame", parse_with_checksum(text))
        .withColumn("_shrunk", shrink_json(oversized_text))
        .select(
            *rows.columns,
            F.coalesce("_frame", parse_with_checksum("_shrunk.text")).alias("_frame"),
            F.col("_shrunk.long_strings").alias("_long_strings"),
        )
    )


def is_well_formed(frame: ColumnOrName, text: ColumnOrName) -> Column:
    """Check whether the `text` that `frame` was parsed from is exactly one strict JSON value."""
    return F.try_variant_get(frame, "$[1]", "bigint").eqNullSafe(F.xxhash64(text))


def extract_object_fields(
    document: ColumnOrName, path: str, **field_to_key: str
) -> Column:
    """Extract a struct of variants, one per `field=JSON key` argument; null if there is no object at `path`."""

    def build_struct_ddl(fields) -> str:
        return f"struct<{', '.join(f'`{field}`: variant' for field in fields)}>"

    return F.try_variant_get(
        document, path, build_struct_ddl(field_to_key.values())
    ).cast(build_struct_ddl(field_to_key))


def string_value(value: ColumnOrName) -> Column:
    """Extract the string from a `parse_framed` variant; null for other types, since only strings cast to binary."""
    value = as_column(value)
    return F.coalesce(
        value.try_cast("binary").cast("string"),
        F.get("_long_strings", value.try_cast("int")),
    )


def is_wrong_type(value: ColumnOrName, text: ColumnOrName) -> Column:
    """Check whether `value` is present but neither a string nor null. `text` is its `string_value`."""
    return (
        as_column(text).isNull()
        & as_column(value).isNotNull()
        & ~F.is_variant_null(value)
    )


def normalize_key_case(text: ColumnOrName, keys: Sequence[str]) -> Column:
    """Rewrite JSON keys that match one of `keys` case-insensitively to that canonical casing.

    This must run before parsing: a variant sorts its keys, losing track of which casing came last.
    """

    def build_letter_pattern(letter: str) -> str:
        high, low = divmod(ord(letter.upper()), 16)
        return rf"(?:[{letter.lower()}{letter.upper()}]|\\u00[{high}{high + 2}][{low:x}{low:X}])"

    text = normalized = as_column(text)
    for key in keys:
        key_pattern = "".join(map(build_letter_pattern, key))
        normalized = F.regexp_replace(
            normalized, rf'"{key_pattern}"(?=\s*:)', f'"{key}"'
        )
    # Most documents contain only canonical keys, so one upfront check avoids a regex pass per key.
    has_noncanonical_keys = text.rlike(rf'"(?!(?:{"|".join(keys)})")[\w\\]++"\s*:')
    return F.when(has_noncanonical_keys, normalized).otherwise(text)
