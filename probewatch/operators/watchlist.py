"""Watch-list matching: which watched person, if any, a device address belongs to.

An entry matches an address when its pattern occurs in the address as written
(case-sensitive, no trimming); among matching entries the smallest priority
wins. Substring matching is turned into an equi-join: every address is cut into
its substrings of each length the watch list uses, and those join the patterns
by value. That avoids a nested-loop join, works for a watch list of any size
and lets Spark choose broadcast or shuffle by the sides' sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probewatch.functions.addresses import ADDRESS_LENGTH, FULL_ADDRESS_PATTERN


def pattern_lengths(watchlist: DataFrame, max_len: int = ADDRESS_LENGTH) -> list[int]:
    """Distinct pattern lengths that can occur inside an address (at most ``max_len`` values)."""
    rows = (watchlist.select(F.length("mac_pattern").alias("n"))
            .where(F.col("n") <= max_len)
            .distinct().collect())
    return sorted(r["n"] for r in rows)


def address_substrings(mac: F.Column, lengths: list[int], max_len: int = ADDRESS_LENGTH) -> F.Column:
    """Distinct substrings of an address with each of the given lengths.

    Length 0 stands for the empty pattern, which every address contains.
    """
    parts = [F.lit("") if n == 0 else F.substring(mac, pos, n)
             for n in lengths for pos in range(1, max_len - max(n, 1) + 2)]
    if not parts:
        return F.array().cast("array<string>")
    subs = F.array(*parts)
    return F.array_distinct(subs)


class PreparedWatchlist:
    """A watch list with its pattern lengths worked out once.

    Streaming jobs match every micro-batch against the same list; preparing it
    once saves a small job per batch.
    """

    def __init__(self, watchlist: DataFrame):
        self.entries = watchlist.select("priority", "mac_pattern", "person")
        self.lengths = pattern_lengths(self.entries)


def match_devices(devices: DataFrame, watchlist: DataFrame | PreparedWatchlist) -> DataFrame:
    """(co_mac, person, priority) for every address matched by some entry."""
    prepared = watchlist if isinstance(watchlist, PreparedWatchlist) else PreparedWatchlist(watchlist)
    cut = devices.select("co_mac", F.explode(address_substrings(F.col("co_mac"), prepared.lengths))
                         .alias("mac_pattern"))
    matched = cut.join(prepared.entries, "mac_pattern")
    win = F.min(F.struct("priority", "person"))
    return (matched.groupBy("co_mac").agg(win.alias("w"))
            .select("co_mac", F.col("w.person").alias("person"),
                    F.col("w.priority").alias("priority")))


def watchlist_match(sightings: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Sightings of watched devices, tagged with the winning person and priority.

    Matching runs once per distinct address; the (small) table of matched
    addresses then joins the sightings on ``co_mac``.
    """
    devices = sightings.select("co_mac").distinct()
    return sightings.join(match_devices(devices, watchlist), "co_mac")


def unknown_devices(sightings: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Sightings of devices that no entry matches."""
    devices = sightings.select("co_mac").distinct()
    return sightings.join(match_devices(devices, watchlist), "co_mac", "left_anti")


def watchlist_validation(watchlist: DataFrame) -> DataFrame:
    """Entries that can never win: shadowed duplicates and patterns that are not full addresses."""
    first = Window.partitionBy("mac_pattern").orderBy("priority")
    issue = (F.when(F.row_number().over(first) > 1, F.lit("duplicate_pattern"))
             .when(~F.coalesce(F.col("mac_pattern").rlike(FULL_ADDRESS_PATTERN), F.lit(False)),
                   F.lit("not_full_address")))
    return (watchlist.select("priority", "mac_pattern", "person", issue.alias("issue"))
            .where(F.col("issue").isNotNull()))
