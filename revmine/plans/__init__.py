"""End-to-end jobs. Each ``*_job(spark, data_dir, ...)`` reads the tables it
needs from ``data_dir`` and returns its result as a DataFrame; the functions
without ``_job`` take DataFrames, so jobs compose without files in between."""
