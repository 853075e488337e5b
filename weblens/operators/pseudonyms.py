"""Pseudonyms that keep visitors countable and that only the holder of a key can check."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_BLOCK = 64


def keyed_digest(message: Column, key: bytes) -> Column:
    """HMAC-SHA256 of a text column in lowercase hex, from built-in functions."""
    if not key:
        raise ValueError("an empty key protects nothing")
    padded = (hashlib.sha256(key).digest() if len(key) > HASH_BLOCK else key).ljust(HASH_BLOCK, b"\0")
    inner, outer = (F.lit(bytearray(x ^ pad for x in padded)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(message, "UTF-8")), 256))), 256)


def pseudonymise(logs: DataFrame, key: bytes, columns: tuple[str, ...] = ("client", "user")) -> DataFrame:
    """``logs`` with the values of ``columns`` replaced; NULL and ``-`` (nobody) stay.

    Equal values of a column share a pseudonym, and each column has its own. The
    key never reaches the output, but the query plan holds it: keep Spark's event
    logs as safe as the key.
    """
    hidden = {name: F.when(F.col(name) == "-", "-").otherwise(keyed_digest(F.concat(F.lit(f"{name}:"), name), key)) for name in columns}
    return logs.withColumns(hidden)
