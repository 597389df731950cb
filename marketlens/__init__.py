"""marketlens: shop, app and recommender analytics as Spark DataFrame jobs.

Operators live in ``marketlens.operators`` and take and return DataFrames.
``marketlens.plans`` wires them to the raw tables of a folder, one function
per named query taking ``(spark, tables_dir)``. ``marketlens.streaming`` holds
the Structured Streaming jobs, ``marketlens.sources`` readers and sinks, and
``marketlens.functions`` reusable column expressions.
"""

__version__ = "0.1.0"
