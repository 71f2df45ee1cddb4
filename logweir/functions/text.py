"""String helpers that follow the store's rules for blank values, collation and length."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweir.functions import ColumnOrName, as_column


def is_blank(text: ColumnOrName) -> Column:
    """Check whether `text` is null, empty or only Unicode whitespace. `trim` would miss tabs and no-break spaces."""
    return ~F.coalesce(as_column(text).rlike(r"\P{IsWhite_Space}"), F.lit(False))


def folded(text: ColumnOrName) -> Column:
    """Normalize `text` to match the store's collation: case-insensitive, accent-sensitive, trailing spaces ignored."""
    return F.lower(F.rtrim(text))


def utf8_length(text: ColumnOrName) -> Column:
    """Return the length in UTF-8 bytes; 0 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def utf16_length(text: ColumnOrName) -> Column:
    """Return the length in UTF-16 code units, as the store measures it. A non-BMP character counts as two."""
    return F.shiftright(F.octet_length(F.encode(text, "UTF-16LE")), 1)


def exceeds_utf16(text: ColumnOrName, limit: int) -> Column:
    """Check whether `text` exceeds `limit` UTF-16 code units. A cheap byte-length check short-circuits most rows."""
    return (utf8_length(text) > limit) & (utf16_length(text) > limit)


def truncate_utf16(text: ColumnOrName, limit: int) -> Column:
    """Truncate `text` to at most `limit` UTF-16 code units without splitting a surrogate pair."""
    text = as_column(text)
    valid_lengths = F.filter(
        F.sequence(F.lit(1), F.lit(limit)),
        lambda n: utf16_length(F.left(text, n)) <= limit,
    )
    return F.when(
        exceeds_utf16(text, limit), F.left(text, F.size(valid_lengths))
    ).otherwise(text)


def deterministic_uuid(namespace: str, *parts: ColumnOrName) -> Column:
    """Generate a name-based (version 3) UUID. Unlike a random UUID, it is stable across task retries and job reruns."""
    digest = F.md5(F.concat_ws(":", F.lit(namespace), *parts))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
