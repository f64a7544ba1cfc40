"""Structured Streaming versions of the loads and monitors, reading folders of incoming parquet files.

Rows can arrive weeks late and none may be dropped, so there are no watermarks. State from earlier batches, such as
the ids seen so far, is looked up by key in Spark's on-disk state store. The cost of a batch therefore depends on its
size, not on the length of the history. Results don't depend on batch boundaries, arrival order or restarts.
"""
