"""Release of claims tables to analysts, with lasting pseudonyms in place of classified identifiers.

A pseudonym is the HMAC-SHA-256 of the column's name and the identifier, under a
secret. It is the same in every table and run that uses the secret, so released
tables still join. Without the secret, trying all identifiers leads nowhere.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimgate.functions import domains as D

_BLOCK_BYTES = 64


def pseudonym(column: str, secret: str) -> Column:
    """The pseudonym of an identifier, as 64 hex digits; NULL stays NULL.

    Spark has no HMAC function, so it is put together from two SHA-256 digests,
    each over the key XORed with a fixed byte and the message.
    """
    key = secret.encode()
    if not key:
        raise ValueError("the secret for pseudonyms is empty")
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK_BYTES else key).ljust(_BLOCK_BYTES, b"\0")
    inner, outer = [F.lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C)]
    message = F.concat(F.lit(f"{column}\0".encode()), F.col(column).cast("binary"))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)


def with_pseudonyms(rows: DataFrame, secret: str) -> DataFrame:
    """Rows with every identifier that has a sensitivity class replaced by its pseudonym.

    The key is part of the query plan, so keep the plans and event logs of such a
    job as private as the secret.
    """
    return rows.withColumns({name: pseudonym(name, secret) for name in D.COLUMN_CLASSIFICATION if name in rows.columns})


def shareable_events(event_fact: DataFrame, secret: str) -> DataFrame:
    """The event fact for release: without notes, as free text can name people."""
    return with_pseudonyms(event_fact.drop("note"), secret)
