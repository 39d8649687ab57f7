"""carelog: clinic operations analytics on Spark.

The package loads a patient registry, a room catalog and two event logs, keeps
them as flat tables and as nested per-patient / per-room documents, answers the
operational questions (age bands, genders, room use, busiest days) from either
form, checks the data against the declared constraints, and summarises query
latency logs.  Every operator is a function from DataFrames to a DataFrame;
nothing collects table data to the driver.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
