"""Structured Streaming jobs. Each has a ``start`` function and keeps its output in a table store.

A reading counts however late it comes, so no job has a watermark. Its state therefore lives in
partitioned tables, of which a batch reads only the dates or buckets that it touches.
"""
