"""Named jobs over a folder of tables.

Each public job takes ``(spark, folder)`` -- a folder holding the Parquet
tables ``request_log``, ``log_lines``, ``uploads`` and ``report_requests`` --
and returns a DataFrame. The reports use the application's standard
arguments (endpoint ``/api/cart`` with no query string, status 200,
February 2024 and its busiest day and hour); the ``operators`` functions
take any arguments.
"""
