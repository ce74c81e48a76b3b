"""Hash expressions for row fingerprints and keys."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, sha2


def concat_identity_parts(*parts: Column | str) -> Column:
    """Concatenate the parts without a separator, returning null if any part is null.

    Existing fingerprints were computed this way, so `('ab', 'c')` and `('a', 'bc')` must still collide.
    """
    return concat(*parts)


def fingerprint(text: Column | str) -> Column:
    """Return the SHA-256 hash of the text's UTF-8 bytes as lower-case hex."""
    return sha2(text, 256)


def digest(*columns: str) -> Column:
    """Return a non-null hash key that differs whenever any of the string columns differs.

    Values are length-prefixed to distinguish column boundaries, nulls and empty strings.
    Grouping by this key instead of the columns avoids shuffling long strings.
    """
    parts = ", ".join(
        f"coalesce(octet_length(`{name}`), -1), `{name}`" for name in columns
    )
    return expr(f"sha2(concat_ws(':', {parts}), 256)")
