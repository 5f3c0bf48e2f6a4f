"""squall: weather-sensor streams and alert-risk analytics on Apache Spark.

Raw sensor readings arrive as JSON messages.  The library parses them,
pseudonymizes sensor ids, keeps the readings that carry an alert text,
classifies that text into a weather event and a risk level, stores the
result as a Parquet table and answers dashboard, trend and sensor-health
questions over it.  Everything is expressed with the DataFrame API so that
Catalyst plans it and the same operators serve batch and streaming jobs.
"""

__version__ = "0.1.0"
