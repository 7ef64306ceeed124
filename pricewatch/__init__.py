"""pricewatch: an auction-market price monitor built on Spark DataFrames.

The package turns landed manifest polls and snapshot documents into a
validated listings table, publishes one JSON message per item and snapshot,
reduces each message to a price, and compares every item's latest price with
its sliding-window mean to raise rise and drop alerts.  The same operators run
over batch history and over Structured Streaming, always on event time.

Layout:

* ``functions`` - column expressions: strict JSON decoding, item keys, the
  alert arithmetic.
* ``sources`` - readers and writers for the landed tables, the item topic and
  the notification table.
* ``operators`` - ``DataFrame -> DataFrame`` steps: manifests, snapshots,
  messages, prices, windows, alerts and reports.
* ``plans`` - whole jobs composed from operators (ingest, loader, monitor).
* ``streaming`` - the continuous forms of the jobs.
* ``jobs`` - one ``(spark, tables_dir)`` entry point per named job.
"""

__version__ = "0.1.0"
