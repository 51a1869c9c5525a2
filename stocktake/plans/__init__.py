"""End-to-end jobs. Each public job takes ``(spark, base_dir)``: the folder holding the
Parquet tables, and returns a lazy DataFrame."""
