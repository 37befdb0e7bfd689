"""Email and device join keys, and HMAC-based pseudonymization."""

import hashlib

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.tables import literal_table

# Block size and padding bytes of HMAC-SHA256 (RFC 2104).
BLOCK_BYTES = 64
INNER_PAD = 0x36
OUTER_PAD = 0x5C


def email_key(column: Column | str) -> Column:
    """Trim and lowercase an email. Blank values become null so they never match in a join."""
    return F.nullif(F.lower(F.trim(column)), F.lit(""))


def device_key(column: Column | str = "device_id") -> Column:
    """Return the device id as is. Empty values become null so they never match in a join."""
    return F.nullif(column, F.lit(""))


def hmac_sha256(spark: SparkSession, value: Column, secret: str) -> Column:
    """Return the hex-encoded HMAC-SHA256 of a string, or null for null input.

    Logged query plans expose literals, so the key is read from a single-row table instead.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    key = secret.encode()
    if len(key) > BLOCK_BYTES:
        key = hashlib.sha256(key).digest()

    def digest(pad: int, message: Column) -> Column:
        padded_key = bytes(byte ^ pad for byte in key.ljust(BLOCK_BYTES, b"\0"))
        return F.sha2(
            F.concat(
                literal_table(spark, [[padded_key]], "key binary").scalar(), message
            ),
            256,
        )

    return digest(OUTER_PAD, F.unhex(digest(INNER_PAD, value.cast("binary"))))
