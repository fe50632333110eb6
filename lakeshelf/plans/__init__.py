"""End-to-end jobs. Each public job is a function of ``(spark, data_dir)`` returning a lazy
DataFrame; jobs that write tables write them below a fresh workspace folder and return the
result read back from storage."""
