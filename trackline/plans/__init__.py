"""Jobs composed from the operators; each job function takes ``(spark, source_dir)``."""
