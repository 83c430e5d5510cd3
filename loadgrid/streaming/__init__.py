"""Structured Streaming versions of the planning jobs.

Task lists arrive as streams of fetched records. State lives in Spark's
checkpointed state store, and sinks log each micro-batch under its number, so a
restarted query neither loses nor repeats rows.
"""
