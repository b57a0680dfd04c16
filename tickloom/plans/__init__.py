"""End-to-end jobs over a folder of input tables.

Each job is a function ``job(spark, tables_dir) -> DataFrame``.  ``tables_dir``
holds one Parquet table per input (``bar_history``, ``tick_prints``,
``quote_polls``, ``watchlist``, ``wide_lines``, ``ledger_lines``,
``position_docs``).  Jobs that maintain a table write it under the shared
folder named by ``spark.checkpoint.dir`` and return it read back.

Several jobs carry a reference SQL text (a module constant ending in
``_SQL``) that states the same result for DuckDB over the same tables; the
test suite compares the two.
"""
