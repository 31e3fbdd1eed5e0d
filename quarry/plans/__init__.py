"""End-to-end jobs. Each takes ``(spark, root)``, reads the named tables under ``root`` and
returns a DataFrame; optional keyword parameters carry the job's settings."""
