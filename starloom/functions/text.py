"""Column expressions for strings."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import concat, length, lit, rtrim, translate, trim


def full_name(
    first_name: Column | str = "first_name", last_name: Column | str = "last_name"
) -> Column:
    """Concatenate first and last name with a space, untrimmed. Return null if either is null, to avoid partial names."""
    return concat(first_name, lit(" "), last_name)


def normalize_text(text: Column | str) -> Column:
    """Trim spaces and lowercase ASCII letters, independent of locale."""
    return translate(trim(text), ascii_uppercase, ascii_lowercase)


def varchar_length(text: Column | str) -> Column:
    """Return the length that counts toward a ``VARCHAR`` limit: code points, excluding trailing spaces."""
    return length(rtrim(text))
