"""Structured Streaming jobs that incrementally update tables as files arrive.

Searches can arrive days late and must not be dropped, so no job uses a watermark. Low-cardinality
aggregates use Spark's state store. State that grows with search volume is stored in tables
partitioned by event time, where each micro-batch rewrites only the affected files.
"""
