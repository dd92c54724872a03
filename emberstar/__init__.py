"""emberstar: a PySpark library that turns flat daily incident extracts into a
dimensional warehouse (refined day-partitioned Parquet, staged tables kept by
upsert, surrogate-keyed dimensions, a calendar and a fact table) and reports on it.

Every step is a DataFrame or Spark SQL operation, so Catalyst plans it and the
work runs on the executors; the driver only handles scalars and file paths.
"""

__version__ = "0.1.0"
