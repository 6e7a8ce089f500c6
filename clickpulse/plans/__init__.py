"""Ready-made queries of ``(spark, tables_dir)`` over the stored tables, with plain SQL (DuckDB) beside
the ones whose result SQL can state."""
