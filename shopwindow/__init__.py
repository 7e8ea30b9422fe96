"""shopwindow: e-commerce event-time window metrics on Spark.

The package turns online-shop events (a CSV log or a topic of JSON-quoted CSV
lines) into per-window counts of events, views, cart additions, sales and
revenue; stores every revision of a window; announces it on a notification
topic; and turns stored windows into reports, gap-filled hourly series and
stream-versus-batch audits.

Layout:

* ``functions`` - column expressions (decoding, parsing, formatting).
* ``sources``   - tables, CSV logs, topics and the metrics table.
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - named jobs that read a folder of tables and return a result.
* ``streaming`` - Structured Streaming jobs (metrics stream, report stream,
  growing log folders).
"""

__version__ = "0.1.0"
