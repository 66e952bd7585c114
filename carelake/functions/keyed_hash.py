"""Keyed hashing (HMAC), so that hashed values cannot be brute-forced without the secret key."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from carelake.functions.frames import create_literal_df

# The SHA-256 block size and the ipad and opad bytes from RFC 2104.
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def keyed_hash(spark: SparkSession, key: bytes, message: Column) -> Column:
    """Return the first 64 bits of the message's HMAC-SHA256 as a signed bigint.

    The key is passed to tasks through a scalar subquery. A literal would expose it in every printed or logged plan.
    """
    key_block = (
        hashlib.sha256(key).digest() if len(key) > _BLOCK_BYTES else key
    ).ljust(_BLOCK_BYTES, b"\0")

    def digest(pad: int, content: Column) -> Column:
        padded_key = create_literal_df(
            spark, "padded_key binary", [(bytes(byte ^ pad for byte in key_block),)]
        )
        return F.sha2(F.concat(padded_key.scalar(), content), 256)

    hmac_hex = digest(_OUTER_PAD, F.unhex(digest(_INNER_PAD, message.cast("binary"))))
    return F.conv(F.substring(hmac_hex, 1, 16), 16, -10).cast("bigint")
