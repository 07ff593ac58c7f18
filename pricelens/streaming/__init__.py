"""Structured Streaming jobs over the observation feed.

Every job keeps its progress in a checkpoint folder and can be stopped and
restarted from it.  Results are published as Parquet tables.  A table whose
rows change is kept by ``store``: it is read with ``store.read_table``, and a
micro-batch replayed after a failure changes nothing.
"""
