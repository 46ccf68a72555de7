"""Jobs: each takes ``(spark, data_dir)``, reads the raw feeds under ``data_dir``,
writes any side tables under the shared checkpoint folder and returns its
main result as a DataFrame."""
