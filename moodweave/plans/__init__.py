"""Named jobs over the study tables; each takes ``(spark, data_dir)``."""
