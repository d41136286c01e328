"""Removing persons' devices from stored data.

Addresses are found anywhere in a text, also in lines that never became probes.
Every stretch of a text that could be an address is cut out once and looked up,
so the search costs the same for one address as for thousands.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from probewatch.functions import series_json
from probewatch.operators.series import TIME_UNITS
from probewatch.session import ship_package

ADDRESS = "[0-9A-Fa-f]{2}(?::[0-9A-Fa-f]{2}){5}"


def addresses_of(watchlist: DataFrame, persons: list[str]) -> list[str]:
    """The persons' full addresses in upper case; partial patterns are left aside.

    There are as many as the persons asking for erasure have devices.
    """
    own = F.upper(F.trim("mac_pattern"))
    rows = (watchlist.where(F.col("person").isin(*persons)).select(own.alias("address"))
            .where(F.col("address").rlike(rf"\A{ADDRESS}\z")).distinct().collect())
    return sorted(row.address for row in rows)


def holds_address(text: Column, addresses: list[str]) -> Column:
    """Whether ``text`` contains one of the addresses, in capitals or not; false for null."""
    # A look-ahead also finds addresses that overlap other hex pairs.
    found = F.regexp_extract_all(text, F.lit(f"(?=({ADDRESS}))"), F.lit(1))
    wanted = F.array(*[F.lit(a) for a in addresses]).cast("array<string>")
    return F.coalesce(F.arrays_overlap(F.transform(found, F.upper), wanted), F.lit(False))


def without_points(body: Column, addresses: list[str]) -> Column:
    """A payload's body without the points that hold an address; null if it cannot be decoded."""
    session = SparkSession.getActiveSession()
    if session is not None:
        ship_package(session)

    @F.pandas_udf("string")
    def remove(bodies: pd.Series) -> pd.Series:
        return bodies.map(lambda text: series_json.drop_points(
            text, lambda point: any(address in point.upper() for address in addresses)))

    return remove.asNondeterministic()(body)


def erase_from_payloads(payloads: DataFrame, addresses: list[str], hit: str) -> DataFrame:
    """``payloads`` whose rows marked ``hit`` keep all points without an address.

    A hit payload goes whole if it cannot be decoded, or if an address stands
    outside its points.
    """
    decodable = F.col(hit) & (F.col("time_precision").isNull() | F.col("time_precision").isin(*TIME_UNITS))
    cleared = without_points(F.when(decodable, F.col("body")), addresses)
    return (payloads.withColumn("cleared", cleared)
            .where(~F.col(hit) | (F.col("cleared").isNotNull() & ~holds_address(F.col("cleared"), addresses)))
            .withColumn("body", F.when(F.col(hit), F.col("cleared")).otherwise(F.col("body"))).drop("cleared"))
