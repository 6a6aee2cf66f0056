"""Jobs: each reads the tables under one folder, runs a plan and returns its result.

A job function takes ``(spark, data_dir)``, where ``data_dir`` holds the
tables as ``<name>.parquet``. Jobs that store something write it as a new
folder under the session's shared checkpoint folder and return what they
stored, read back.
"""
