"""Structured Streaming jobs: continuous ingest of 2-gram records and page deliveries.

Each ``start_*`` function takes a streaming DataFrame and sink and checkpoint
folders and returns the running ``StreamingQuery``; restarting with the same
checkpoint folder resumes where the query stopped, without losing or
repeating rows.  ``read_*`` functions read a sink's final contents as a batch
DataFrame.
"""
