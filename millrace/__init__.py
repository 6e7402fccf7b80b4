"""millrace: classic large-scale data jobs written as Spark DataFrame plans.

Modules:

* ``sources``   - explicit schemas and readers for the raw input tables.
* ``functions`` - column expressions (log-line parsing, tokenizing, URL and
  address handling, fixed-width records, vector checks).
* ``operators`` - reusable DataFrame operators (latest-row merge, top-k,
  skew-safe sessionization, sketches, graph iterations, ordered writes).
* ``plans``     - the batch jobs, one function per report, grouped by domain.
* ``streaming`` - Structured Streaming versions of the ingest and alert jobs.
"""

__version__ = "0.1.0"
