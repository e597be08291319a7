"""Structured Streaming jobs that keep tables up to date between pulls.

Contacts can arrive weeks late and files can be redelivered, and neither may affect the results.
The jobs therefore set no watermark and keep a small amount of state for every key they have seen.
State is stored in RocksDB, off the executor heap. Lookup tables are partitioned by key or by date,
so each micro-batch reads only the partitions it needs.
"""
