"""Column functions for comparing and converting strings reported by servers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    when,
)

GUID_PATTERN = r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}"


def fold(text: Column | str) -> Column:
    """Normalize a name for comparison by lowercasing it and trimming trailing spaces."""
    return lower(rtrim(text))


def fold_columns(*column_names: str) -> list[Column]:
    """Normalize the given columns, preserving their names."""
    return [fold(name).alias(name) for name in column_names]


def is_true(flag: Column | str) -> Column:
    """Check whether a normalized flag equals ``true``. Returns false for ``1`` and null."""
    return fold(flag).eqNullSafe("true")


def has_prefix(text: Column | str, prefix: str) -> Column:
    """Check whether ``text`` starts with the literal ``prefix``, ignoring case."""
    return lower(text).startswith(prefix.lower())


def to_int(text: Column) -> Column:
    """Parse a decimal 32-bit integer, returning null for any other input."""
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("int"))


def first_match(text: Column | str, pattern: str) -> Column:
    """Extract group 1 of the first match. Unlike ``regexp_extract``, return null on no match."""
    return get(regexp_extract_all(text, lit(pattern), 1), 0)


def mask_ids(text: Column | str) -> Column:
    """Replace each GUID, then each remaining sequence of digits, with ``#``."""
    return regexp_replace(regexp_replace(text, GUID_PATTERN, "#"), "[0-9]+", "#")
