"""Structured Streaming forms of the event-time jobs.

Every function here takes streaming DataFrames and returns a streaming
DataFrame or starts a query; :mod:`eventide.streaming.runner` runs a query
to the end of the available input with a checkpoint, so a stopped job
restarts where it left off without losing or repeating rows.
"""
