"""probewatch: presence analytics on Wi-Fi probe-request captures, built on Spark.

Sensors log the probe requests that phones and other devices broadcast. This
package validates and parses those capture lines, rolls them up into per-second
signal and activity series, matches devices against a watch list, raises an
alert when a watched person returns after an absence, and keeps a store of
time-series points. Every job is a DataFrame transformation, so the same code
runs over stored history (batch) and over live micro-batches (Structured
Streaming).

Layout:

* ``functions``  column expressions: the probe line pattern, parsing, address
  and network-name helpers.
* ``operators``  DataFrame -> DataFrame building blocks (rollups, sessions,
  watch-list matching, series payload codecs, sketches).
* ``sources``    readers and writers: stored tables, gzip capture folders,
  message topics, the series store.
* ``streaming``  Structured Streaming jobs: ingest, rollup, alarm, quarantine.
* ``plans``      whole jobs over a folder of tables, ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
