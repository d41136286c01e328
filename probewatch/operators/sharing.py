"""Tracks for sharing: device addresses become tokens that change every day."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probewatch.functions.timecols import utc_day

HASH_BLOCK_BYTES = 64


def hmac_sha256(text: Column, secret: str) -> Column:
    """HMAC-SHA256 of ``text`` under ``secret``, as lower-case hex digits."""
    key = secret.encode()
    if len(key) > HASH_BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    key = key.ljust(HASH_BLOCK_BYTES, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def anonymous_tracks(minutes: DataFrame, secret: str) -> DataFrame:
    """Per-minute tracks with a token instead of the address.

    A device has one token per UTC day, the same at every sensor. Without the secret,
    tokens of different days cannot be told to belong together.
    """
    day = utc_day(F.col("minute_ms"))
    token = hmac_sha256(F.concat_ws("|", day.cast("string"), "co_mac"), secret)
    return minutes.select(day.alias("day"), "id_counter", token.alias("device_token"),
                          "minute_ms", "qt_rssi", "qt_tracks")
