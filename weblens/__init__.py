"""weblens: web-server access-log analytics on Spark DataFrames.

Loads W3C extended log files (whose field layout is declared in-band and may
change mid-file) into a typed request table, and answers the reports a web
team asks of it: busiest and slowest endpoints per month, drill-downs by day,
hour and minute, chart-ready series, and operational analytics.

Subpackages:

* ``functions``  -- Column expressions (time parsing and buckets, period
  validation, search patterns, display values).
* ``sources``    -- explicit-schema readers for the stored tables and raw logs.
* ``operators``  -- DataFrame -> DataFrame building blocks (ingest stages,
  filters, reports, rollups, analytics, sketches).
* ``plans``      -- named jobs over a folder of tables, plus the versioned
  table store the ingest jobs write to.
* ``streaming``  -- Structured Streaming jobs (continuous ingest, rollup,
  alerts).
"""

from weblens.schema import KEYS, LOG_COLUMNS, STORED_LOG_SCHEMA

__all__ = ["KEYS", "LOG_COLUMNS", "STORED_LOG_SCHEMA"]
