"""End-to-end jobs. Each job is a function of ``(spark, data_dir)`` plus keyword
parameters, reads the Parquet tables of ``data_dir`` and returns a DataFrame."""
