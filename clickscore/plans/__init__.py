"""End-to-end jobs and queries over a folder of tables.

Every public function here takes ``(spark, tables_dir)`` first, reads the
tables it needs from that folder (``<tables_dir>/<name>.parquet``) and returns
a DataFrame; optional keyword parameters carry the job's defaults.
"""
