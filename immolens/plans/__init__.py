"""End-to-end jobs. Each ``run_*`` function takes ``(spark, landing_dir)``, reads
the landed raw tables it needs, stores what the job stores and returns its
result as a DataFrame."""
