"""Named queries: each function takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding one Parquet dataset per raw table. The
functions only wire operators to tables and fix the documented defaults.
"""
