"""innsight: hotel KPI pipelines and a metric layer on Apache Spark.

The package turns operational snapshots (hotel master, bookings, a booking
change feed, a control table of web-service endpoints) and a landing zone of
daily JSON payloads into a cleaned bronze/silver/gold model, and answers KPI
questions from one shared metric definition.

Subpackages:

* ``sources``   - declared table schemas, table writes, the JSON landing zone,
                  payload typing and the web-service fan-out.
* ``functions`` - column expressions for the KPIs (RevPAR, profit proxy, ...).
* ``operators`` - reusable DataFrame operators: quality rules, deduplication,
                  change-feed apply, the metric view, period comparisons.
* ``plans``     - the hotel model: stage definitions, reports and whole jobs.
* ``streaming`` - incremental ingest and upserts with Structured Streaming.
"""

__version__ = "0.1.0"
