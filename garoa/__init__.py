"""garoa: a Spark-native weather analytics engine.

Collects daily and hourly observations per location, lands them as
date-partitioned Parquet, and refines them through bronze, silver and gold
tables with DataFrames and Structured Streaming.
"""

__version__ = "0.1.0"
