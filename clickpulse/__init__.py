"""clickpulse: real-time clickstream analytics on Spark DataFrames and Structured Streaming.

Click lines of the form ``yyyy-MM-dd HH:mm:ss,<country>,<city>`` arrive on a message
topic or in landed text files. The package parses them (leniently, the way the producers'
timestamps are read), adds calendar attributes, keeps all-time counters by time and place,
counts clicks per event-time second under a watermark, maintains replay-safe serving tables
with a 600-second expiry, and answers the trailing-window queries behind a live dashboard.

Sub-packages:

- ``functions``: column expressions (field split, lenient time, calendar, wire encoding).
- ``sources``: table, topic, landed-file and synthetic-click readers.
- ``sinks``: topic publishing and the serving tables (raw, counters, per-second counts).
- ``operators``: DataFrame-to-DataFrame building blocks.
- ``streaming``: the long-running jobs.
- ``plans``: ready-made queries of ``(spark, tables_dir)`` over the stored tables.
"""

__version__ = "0.1.0"
