"""Jobs: each reads a folder of Parquet tables, runs operators and writes
the sinks the job calls for.  Every job function takes ``(spark,
tables_dir)`` and returns a DataFrame of its result."""
