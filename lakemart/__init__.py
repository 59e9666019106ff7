"""lakemart: data-lake ingestion and analytics marts as composable Spark jobs.

Subpackages:

* ``functions``  - column-level helpers: rule sets, dates, Avro decoding.
* ``operators``  - ``DataFrame -> DataFrame`` building blocks (web traffic,
  e-mail campaigns, entity matching, star schema, nested normalisation,
  approximate aggregates, generic relational helpers).
* ``sources``    - readers: lake tables, delimited files, JDBC, topic logs,
  the paged web-analytics service.
* ``sinks``      - writers: table overwrite/append/partition overwrite,
  delimited staging, topic publishing.
* ``state``      - high-water marks, topic offsets, API cursors and audit logs.
* ``plans``      - end-to-end jobs that read, transform, write and audit.
* ``streaming``  - Structured Streaming variants of the incremental jobs.
"""

__all__ = ["functions", "operators", "sources", "sinks", "state", "plans", "streaming"]
