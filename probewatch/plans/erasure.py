"""Erasure of persons from all stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from probewatch.operators.erasure import addresses_of, erase_from_payloads, holds_address
from probewatch.session import work_path
from probewatch.sources import tables

DEFAULT_PERSONS = ["resident_a", "living_room_tv"]
# The column of each table in which addresses are looked for.
SEARCHED = {"capture_lines": "value", "quarantined_lines": "value", "topic_records": "value",
            "series_payloads": "body", "watchlist": "mac_pattern"}


def person_erasure(spark: SparkSession, tables_dir: str, persons: list[str] | None = None,
                   out: str | None = None) -> DataFrame:
    """Write every table anew into ``out`` without the persons' devices; report rows read and hit.

    Rows that contain one of the persons' addresses go. Series payloads that can be
    decoded lose only the points with an address. Of the watch list, all rows of
    the persons go too. The tables in ``tables_dir`` stay as they are.
    """
    persons = DEFAULT_PERSONS if persons is None else persons
    out = out or work_path(spark, "erased")
    addresses = addresses_of(tables.watchlist(spark, tables_dir), persons)
    report = []
    for name, column in SEARCHED.items():
        hit = holds_address(F.col(column).cast("string"), addresses)
        if name == "watchlist":
            hit = hit | F.coalesce(F.col("person").isin(*persons), F.lit(False))
        counts = Observation()
        rows = (tables.read_table(spark, tables_dir, name).withColumn("hit", hit)
                .observe(counts, F.count("*").alias("n_rows"), F.count_if("hit").alias("n_hit")))
        rows = erase_from_payloads(rows, addresses, "hit") if name == "series_payloads" else rows.where("not hit")
        rows.drop("hit").write.parquet(f"{out}/{name}.parquet")
        report.append((name, counts.get["n_rows"], counts.get["n_hit"]))
    return spark.createDataFrame(report, "table_name string, n_rows long, n_hit long")
