"""Built-in reports. Each is a function ``(spark, folder) -> DataFrame``.

``folder`` contains the server's tables as ``<table>.parquet``. Each module has a companion ``_sql``
module with equivalent, unoptimised DuckDB queries that the tests use as a reference.
"""
