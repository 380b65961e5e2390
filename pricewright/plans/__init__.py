"""End-to-end jobs and named queries.

Jobs (``*_job``) take input and output locations and a write ``mode``
(default: refuse existing outputs). Named queries take ``(spark,
tables_dir)``, where ``tables_dir`` holds one ``<table>.parquet`` per input
table, and return a DataFrame; queries that write outputs write them under
the session's shared work folder first and return what was written.
"""
