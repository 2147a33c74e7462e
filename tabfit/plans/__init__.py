"""End-to-end jobs, one function of ``(spark, data_dir)`` per job, grouped by data set."""
