"""UUID keys, as specified in RFC 9562."""

from __future__ import annotations

from uuid import NAMESPACE_OID, UUID

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    encode,
    expr,
    lit,
    octet_length,
    sha1,
    translate,
    when,
)

# Maps each hex digit to the same digit with its two high bits set to the standard variant, 10.
_HEX_DIGITS = "0123456789abcdef"
_VARIANT_DIGITS = "89ab89ab89ab89ab"


def stable_uuid(text: Column | str, namespace: UUID = NAMESPACE_OID) -> Column:
    """Return the version 5 UUID of the text's UTF-8 bytes, or null if the text is null or empty."""
    digest = sha1(concat(lit(namespace.bytes), encode(text, "UTF-8")))
    variant = translate(digest.substr(17, 1), _HEX_DIGITS, _VARIANT_DIGITS)
    groups = (
        digest.substr(1, 8),
        digest.substr(9, 4),
        concat(lit("5"), digest.substr(14, 3)),
        concat(variant, digest.substr(18, 3)),
        digest.substr(21, 12),
    )
    # A null separator makes the result null. Unlike a surrounding CASE, it lets Spark hash only once.
    separator = when(octet_length(text) > 0, "-")
    return call_function("concat_ws", separator, *groups)


def random_uuid() -> Column:
    """Return a random version 4 UUID. Materialize it before use: recomputing the plan may change the values."""
    return expr("uuid()")
