"""Structured Streaming jobs whose results do not depend on arrival order, batching or restarts.

Events can arrive weeks late and must not be dropped, so there are no watermarks and state is never evicted.
Keyed state is therefore stored in RocksDB, where a micro-batch reads only its own keys. Results are plain Parquet
tables partitioned by event time, and each micro-batch overwrites only the affected partitions, so its cost does
not grow with the length of the history.

Each job has a ``start_`` function, which takes streaming DataFrames and a ``target`` folder for its tables and
checkpoint, and a ``read_`` function for the current result. Restarting a job with the same target resumes it.
"""
