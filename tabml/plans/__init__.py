"""End-to-end jobs.  Each public function takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder of Parquet tables (``job_records``, ``job_lines``,
``unit_readings``, ``reading_lines``).  Files the jobs write (exports, saved
models, quarantines) go under the shared folder named by ``spark.checkpoint.dir``.
"""
